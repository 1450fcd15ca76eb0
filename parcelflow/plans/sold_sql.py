"""Reference SQL (DuckDB) for the cleaning queries, used by the tests as an independent
statement of what each query returns. Tables are read as views named after them."""

from __future__ import annotations

from parcelflow.plans import duckdb_text as d

DATES = ("CloseDate", "PurchaseContractDate", "ListingContractDate", "ContractStatusChangeDate")
REMOVAL = ("invalid_close_price_flag", "invalid_living_area_flag", "invalid_days_on_market_flag",
           "invalid_bedrooms_flag", "invalid_bathrooms_flag", "missing_close_date_flag",
           "missing_listing_contract_date_flag", "negative_timeline_flag", "sold_status_not_closed_flag")
FLAGS = (tuple(f"{c}_parse_failed_flag" for c in DATES) + (
    "invalid_close_price_flag", "invalid_living_area_flag", "invalid_days_on_market_flag",
    "invalid_bedrooms_flag", "invalid_bathrooms_flag", "missing_close_date_flag",
    "missing_listing_contract_date_flag", "listing_after_close_flag", "purchase_after_close_flag",
    "purchase_before_listing_flag", "negative_timeline_flag", "missing_coordinates_flag",
    "zero_coordinates_flag", "longitude_positive_flag", "implausible_ca_coordinates_flag",
    "invalid_coordinates_flag", "sold_status_not_closed_flag"))
GEO = ("missing_coordinates_flag", "zero_coordinates_flag", "longitude_positive_flag",
       "implausible_ca_coordinates_flag", "invalid_coordinates_flag")
NUMBERS = ("ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea", "LotSizeAcres",
           "LotSizeSquareFeet", "BedroomsTotal", "BathroomsTotalInteger", "DaysOnMarket", "YearBuilt",
           "Latitude", "Longitude", "AssociationFee")
FILLED = ("PropertySubType", "CountyOrParish", "City", "PostalCode", "MLSAreaMajor", "ListOfficeName",
          "BuyerOfficeName", "ListAgentFirstName", "ListAgentLastName", "BuyerAgentFirstName",
          "BuyerAgentLastName", "MlsStatus")

_typed_cols = ",\n    ".join(
    ["source_file", "ListingKey", f"{d.text('ListingId')} AS ListingId", "PropertyType",
     f"{d.text('UnparsedAddress')} AS UnparsedAddress", f"{d.text('AssociationFeeFrequency')} AS AssociationFeeFrequency",
     "BuyerAgentMlsId"]
    + [f"{d.date(c)} AS {c}" for c in DATES]
    + [f"NOT {d.missing(c)} AND {d.date(c)} IS NULL AS {c}_parse_failed_flag" for c in DATES]
    + [f"{d.money(c)} AS {c}" for c in NUMBERS]
    + [f"{d.fill(c)} AS {c}" for c in FILLED]
    + [f"{d.fill('ListAgentFirstName')} || ' ' || {d.fill('ListAgentLastName')} AS ListAgentFullName",
       f"{d.fill('BuyerAgentFirstName')} || ' ' || {d.fill('BuyerAgentLastName')} AS BuyerAgentFullName"])

_flag_exprs = """
    coalesce(ClosePrice IS NULL OR ClosePrice <= 0, false) AS invalid_close_price_flag,
    coalesce(LivingArea IS NULL OR LivingArea <= 0, false) AS invalid_living_area_flag,
    coalesce(DaysOnMarket IS NULL OR DaysOnMarket < 0, false) AS invalid_days_on_market_flag,
    coalesce(BedroomsTotal < 0, false) AS invalid_bedrooms_flag,
    coalesce(BathroomsTotalInteger < 0, false) AS invalid_bathrooms_flag,
    CloseDate IS NULL AS missing_close_date_flag,
    ListingContractDate IS NULL AS missing_listing_contract_date_flag,
    coalesce(ListingContractDate > CloseDate, false) AS listing_after_close_flag,
    coalesce(PurchaseContractDate > CloseDate, false) AS purchase_after_close_flag,
    coalesce(PurchaseContractDate < ListingContractDate, false) AS purchase_before_listing_flag,
    coalesce(ListingContractDate > CloseDate, false) OR coalesce(PurchaseContractDate > CloseDate, false)
      OR coalesce(PurchaseContractDate < ListingContractDate, false) AS negative_timeline_flag,
    Latitude IS NULL OR Longitude IS NULL AS missing_coordinates_flag,
    coalesce(Latitude = 0 OR Longitude = 0, false) AS zero_coordinates_flag,
    coalesce(Longitude > 0, false) AS longitude_positive_flag,
    coalesce(Latitude IS NOT NULL AND Longitude IS NOT NULL AND NOT (Latitude BETWEEN 32 AND 42.5
      AND Longitude BETWEEN -124.5 AND -114), false) AS implausible_ca_coordinates_flag,
    Latitude IS NULL OR Longitude IS NULL OR coalesce(Latitude = 0 OR Longitude = 0, false)
      OR coalesce(Longitude > 0, false) OR coalesce(Latitude IS NOT NULL AND Longitude IS NOT NULL
      AND NOT (Latitude BETWEEN 32 AND 42.5 AND Longitude BETWEEN -124.5 AND -114), false)
      AS invalid_coordinates_flag,
    coalesce(NOT lower(MlsStatus) IN ('closed', 'sold'), true) AS sold_status_not_closed_flag"""

# Typed, enriched and flagged sold rows, with the analysis-ready marker and removal reasons.
FLAGGED_CTE = f"""
monthly AS (
  SELECT strftime(dt, '%Y-%m') AS year_month, avg(rate) AS rate_30yr_fixed,
         count(*) AS observations, count(*) FILTER (WHERE rate IS NULL) AS missing
  FROM (SELECT {d.iso_date('observation_date')} AS dt, {d.number('rate')} AS rate FROM rate_observations)
  WHERE dt IS NOT NULL GROUP BY 1),
typed AS (
  SELECT
    {_typed_cols}
  FROM sold_extracts),
flags AS (
  SELECT typed.*, strftime(CloseDate, '%Y-%m') AS year_month, {_flag_exprs}
  FROM typed),
flagged AS (
  SELECT flags.*, monthly.rate_30yr_fixed,
         NOT ({' OR '.join(REMOVAL)}) AS analysis_ready
  FROM flags LEFT JOIN monthly USING (year_month))"""

_count_flags = ", ".join(f"count(*) FILTER (WHERE {f}) AS {f}" for f in FLAGS)
_count_geo = ", ".join(f"count(*) FILTER (WHERE {f}) AS {f}" for f in GEO)

SOLD_FLAG_COUNTS_SQL = f"""
WITH {FLAGGED_CTE},
counts AS (SELECT count(*) AS n, {_count_flags} FROM flagged)
SELECT flag, true_count, true_count / n AS true_pct
FROM (UNPIVOT counts ON {', '.join(FLAGS)} INTO NAME flag VALUE true_count)
ORDER BY true_count DESC, flag"""

SOLD_GEO_COUNTS_SQL = f"""
WITH {FLAGGED_CTE},
counts AS (SELECT count(*) AS n, {_count_geo} FROM flagged)
SELECT flag AS geo_check, issue_count, issue_count / n AS issue_pct
FROM (UNPIVOT counts ON {', '.join(GEO)} INTO NAME flag VALUE issue_count)"""

SOLD_FLAGS_PER_ROW_SQL = f"""
WITH {FLAGGED_CTE}
SELECT source_file, ListingKey, ListAgentFullName, BuyerAgentFullName, {', '.join(FLAGS)}
FROM flagged"""

ANALYSIS_READY_ROWS_SQL = f"""
WITH {FLAGGED_CTE}
SELECT source_file, ListingKey, ListingId, PropertyType, PropertySubType, MlsStatus, CloseDate,
       PurchaseContractDate, ListingContractDate, ContractStatusChangeDate, ClosePrice, ListPrice,
       OriginalListPrice, LivingArea, LotSizeAcres, LotSizeSquareFeet, BedroomsTotal,
       BathroomsTotalInteger, DaysOnMarket, YearBuilt, Latitude, Longitude, CountyOrParish, City,
       PostalCode, MLSAreaMajor, ListAgentFirstName, ListAgentLastName, ListAgentFullName,
       BuyerAgentFirstName, BuyerAgentLastName, BuyerAgentFullName, ListOfficeName, BuyerOfficeName,
       year_month, rate_30yr_fixed
FROM flagged WHERE analysis_ready"""

GEO_VALID_ROWS_SQL = f"""
WITH {FLAGGED_CTE}
SELECT source_file, ListingKey, PropertyType, CloseDate, ClosePrice, LivingArea, City,
       CountyOrParish, PostalCode, Latitude, Longitude
FROM flagged WHERE analysis_ready AND NOT invalid_coordinates_flag"""

REMOVED_SALES_REASONS_SQL = f"""
WITH {FLAGGED_CTE}
SELECT source_file, ListingKey,
       list_sort(list_filter([{', '.join(f"CASE WHEN {f} THEN '{f}' END" for f in REMOVAL)}], lambda x: x IS NOT NULL)) AS reasons
FROM flagged WHERE NOT analysis_ready"""

FLAG_COUNTS_PER_FILE_SQL = f"""
WITH {FLAGGED_CTE},
counts AS (SELECT source_file, count(*) AS rows, {_count_flags} FROM flagged GROUP BY source_file)
SELECT source_file, flag, rows, true_count
FROM (UNPIVOT counts ON {', '.join(FLAGS)} INTO NAME flag VALUE true_count)"""

OFFICE_QUALITY_SQL = f"""
WITH {FLAGGED_CTE}
SELECT ListOfficeName, count(*) AS rows, count(*) FILTER (WHERE NOT analysis_ready) AS removed,
       count(*) FILTER (WHERE invalid_coordinates_flag) AS geo_invalid,
       count(*) FILTER (WHERE NOT analysis_ready) / count(*) AS removed_share
FROM flagged GROUP BY ListOfficeName"""

ENRICHED_SALES_SQL = f"""
WITH {FLAGGED_CTE}
SELECT s.source_file, s.ListingKey, s.CloseDate, strftime({d.date('s.CloseDate')}, '%Y-%m') AS year_month,
       m.rate_30yr_fixed
FROM sold_extracts s LEFT JOIN monthly m ON m.year_month = strftime({d.date('s.CloseDate')}, '%Y-%m')"""

UNMATCHED_RATE_MONTHS_SQL = f"""
WITH {FLAGGED_CTE}
SELECT f.year_month, count(*) AS sales,
       CASE WHEN f.year_month IS NULL THEN 'no_close_date'
            WHEN max(m.observations) IS NULL THEN 'no_observation' ELSE 'all_missing' END AS reason
FROM flagged f LEFT JOIN monthly m USING (year_month)
WHERE f.rate_30yr_fixed IS NULL GROUP BY f.year_month"""

MONTHLY_RATE_MEAN_SQL = f"""
WITH {FLAGGED_CTE}
SELECT year_month, rate_30yr_fixed, observations, missing FROM monthly"""

RATE_SERIES_SQL = f"""
SELECT {d.iso_date('observation_date')} AS date, {d.number('rate')} AS rate_30yr_fixed
FROM rate_observations"""

CLEANING_SUMMARY_SQL = f"""
WITH {FLAGGED_CTE}
SELECT count(*) AS rows_in, count(*) FILTER (WHERE NOT analysis_ready) AS rows_removed,
       count(*) FILTER (WHERE analysis_ready) AS rows_clean,
       count(*) FILTER (WHERE analysis_ready AND NOT invalid_coordinates_flag) AS rows_geo_valid
FROM flagged"""
