"""Reference SQL (DuckDB) for the raw-history, listing and page queries, used by the tests."""

from __future__ import annotations

from parcelflow.plans import duckdb_text as d
from parcelflow.plans.schema import declared_type

_FILE_MONTH = "regexp_extract(source_file, '([0-9]{6})', 1)"

SEGMENT_COUNTS_SQL = """
SELECT 'sold' AS feed, count(*) AS rows_total, count(*) FILTER (WHERE PropertyType = 'Residential') AS rows_residential
FROM sold_extracts
UNION ALL
SELECT 'listed', count(*), count(*) FILTER (WHERE PropertyType = 'Residential') FROM listing_extracts"""

PROPERTY_TYPE_COUNTS_SQL = """
WITH c AS (SELECT PropertyType, count(*) AS count FROM sold_extracts GROUP BY 1)
SELECT PropertyType, count, count / sum(count) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count DESC, PropertyType ASC NULLS LAST) AS INT) AS rank
FROM c"""

WINDOW_CHECK_SQL = f"""
WITH s AS (SELECT source_file, strftime({d.date('CloseDate')}, '%Y%m') AS cm, {_FILE_MONTH} AS fm FROM sold_extracts)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE cm = fm) AS in_month,
       count(*) FILTER (WHERE cm < fm) AS closed_earlier, count(*) FILTER (WHERE cm > fm) AS closed_later,
       count(*) FILTER (WHERE cm IS NULL) AS no_date
FROM s GROUP BY source_file"""

EXACT_DUPLICATES_SQL = """
SELECT source_file, ListingKey, occurrences FROM (
  SELECT *, count(*) AS occurrences FROM sold_extracts GROUP BY ALL) WHERE occurrences > 1"""

DUPLICATE_KEYS_SQL = """
WITH v AS (SELECT DISTINCT * FROM sold_extracts),
r AS (SELECT ListingKey, count(*) AS rows, count(DISTINCT source_file) AS files FROM sold_extracts GROUP BY 1)
SELECT r.ListingKey, r.rows, r.files, count(*) AS distinct_versions, count(*) = 1 AS identical
FROM r JOIN v USING (ListingKey) WHERE r.rows > 1 GROUP BY r.ListingKey, r.rows, r.files"""

ROW_COUNTS_SQL = """
SELECT 'sold' AS feed, source_file, count(*) AS rows, count(DISTINCT ListingKey) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sold_extracts x WHERE x.source_file = s.source_file)) AS exact_repeats
FROM sold_extracts s GROUP BY source_file
UNION ALL
SELECT 'listed', source_file, count(*), count(DISTINCT ListingKey),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listing_extracts x WHERE x.source_file = l.source_file))
FROM listing_extracts l GROUP BY source_file"""

YN_COLUMNS = ("ViewYN", "WaterfrontYN", "BasementYN", "PoolPrivateYN", "AttachedGarageYN", "FireplaceYN",
              "NewConstructionYN")
_YN = f"lower({d.strip('v')})"
_YN_LONG = " UNION ALL ".join(f"SELECT '{c}' AS col, {c} AS v FROM sold_extracts" for c in YN_COLUMNS)
YN_COUNTS_SQL = f"""
WITH l AS ({_YN_LONG})
SELECT col AS "column",
       count(*) FILTER (WHERE {_YN} = 'true') AS true_count,
       count(*) FILTER (WHERE {_YN} = 'false') AS false_count,
       count(*) FILTER (WHERE {_YN} IS DISTINCT FROM 'true' AND {_YN} IS DISTINCT FROM 'false') AS missing_count
FROM l GROUP BY col"""

LATE_RESTATEMENT_SQL = f"""
WITH s AS (SELECT strftime({d.date('CloseDate')}, '%Y-%m') AS close_month,
                  substr({_FILE_MONTH}, 1, 4) || '-' || substr({_FILE_MONTH}, 5, 2) AS file_month
           FROM sold_extracts),
b AS (SELECT min(file_month) AS first, max(file_month) AS last FROM s),
k AS (SELECT s.* FROM s, b WHERE close_month IS NOT NULL AND close_month BETWEEN b.first AND b.last),
g AS (SELECT DISTINCT close_month, strftime(UNNEST(generate_series(CAST(close_month || '-01' AS DATE),
             CAST((SELECT last FROM b) || '-01' AS DATE), INTERVAL 1 MONTH)), '%Y-%m') AS as_of_month FROM k),
c AS (SELECT g.close_month, g.as_of_month,
             (SELECT count(*) FROM k WHERE k.close_month = g.close_month AND k.file_month <= g.as_of_month) AS known_sales
      FROM g)
SELECT close_month, as_of_month, known_sales,
       known_sales / max(known_sales) OVER (PARTITION BY close_month) AS final_share
FROM c"""

LISTING_STATUS_COUNTS_SQL = f"""
SELECT {_FILE_MONTH} AS extract_month, MlsStatus, count(*) AS count FROM listing_extracts GROUP BY 1, 2"""

REPEATED_HEADERS_SQL = """
SELECT 'PropertyType_1' AS "column", count(*) AS rows, count(*) FILTER (WHERE PropertyType_1 IS DISTINCT FROM PropertyType) AS differing FROM listing_extracts
UNION ALL SELECT 'ListPrice_1', count(*), count(*) FILTER (WHERE ListPrice_1 IS DISTINCT FROM ListPrice) FROM listing_extracts
UNION ALL SELECT 'Latitude_1', count(*), count(*) FILTER (WHERE Latitude_1 IS DISTINCT FROM Latitude) FROM listing_extracts
UNION ALL SELECT 'Longitude_1', count(*), count(*) FILTER (WHERE Longitude_1 IS DISTINCT FROM Longitude) FROM listing_extracts"""

LISTING_COORDINATES_SQL = f"""
WITH c AS (SELECT source_file, ListingKey, {d.money('Latitude')} AS lat, {d.money('Longitude')} AS lon FROM listing_extracts)
SELECT source_file, ListingKey,
       lat IS NULL OR lon IS NULL AS missing_coordinates_flag,
       coalesce(lat = 0 OR lon = 0, false) AS zero_coordinates_flag,
       coalesce(lon > 0, false) AS longitude_positive_flag,
       coalesce(lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat BETWEEN 32 AND 42.5 AND lon BETWEEN -124.5 AND -114), false)
         AS implausible_ca_coordinates_flag,
       lat IS NULL OR lon IS NULL OR coalesce(lat = 0 OR lon = 0, false) OR coalesce(lon > 0, false)
         OR coalesce(lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat BETWEEN 32 AND 42.5 AND lon BETWEEN -124.5 AND -114), false)
         AS invalid_coordinates_flag
FROM c"""

LISTING_HISTORY_SQL = f"""
SELECT {_FILE_MONTH} AS extract_month, * EXCLUDE (PropertyType_1, ListPrice_1, Latitude_1, Longitude_1)
FROM listing_extracts"""

_PAGES = """
p AS (SELECT *, coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS valid,
             json_type(CASE WHEN json_valid(body) THEN body END, '$.value') = 'ARRAY' AS has_value FROM api_pages)"""

BAD_PAGES_SQL = f"""
WITH {_PAGES}
SELECT page_id, feed, window_start, page_no,
       CASE WHEN http_status <> 200 THEN 'http_status' WHEN NOT valid THEN 'invalid_json' ELSE 'no_value' END AS reason
FROM p WHERE http_status <> 200 OR NOT valid OR NOT coalesce(has_value, false)"""

PAGE_AUDIT_SQL = f"""
WITH {_PAGES},
f AS (SELECT feed, window_start, page_no, arg_min(page_id, page_id) AS page_id,
             arg_min(CASE WHEN has_value THEN json_array_length(CASE WHEN valid THEN body END, '$.value') ELSE 0 END, page_id) AS n
      FROM p WHERE http_status = 200 AND valid GROUP BY 1, 2, 3),
last AS (SELECT feed, window_start, max(page_no) AS last_page FROM p GROUP BY 1, 2),
closes AS (SELECT DISTINCT p.feed, p.window_start FROM p JOIN last USING (feed, window_start)
           WHERE p.page_no = last.last_page AND p.http_status = 200 AND p.valid
             AND json_extract(CASE WHEN p.valid THEN p.body END, '$."@odata.nextLink"') IS NULL)
SELECT p.feed, p.window_start, count(DISTINCT p.page_no) AS pages, count(*) AS fetches,
       count(*) - count(DISTINCT p.page_no) AS refetches,
       count(*) FILTER (WHERE http_status <> 200) AS error_pages,
       count(*) FILTER (WHERE http_status = 200 AND NOT valid) AS corrupt_pages,
       count(*) FILTER (WHERE http_status = 200 AND valid AND NOT coalesce(has_value, false)) AS empty_pages,
       coalesce((SELECT sum(n) FROM f WHERE f.feed = p.feed AND f.window_start = p.window_start), 0)::BIGINT AS records,
       (SELECT count(*) FROM closes c WHERE c.feed = p.feed AND c.window_start = p.window_start) > 0 AS complete
FROM p GROUP BY p.feed, p.window_start"""


# Column lists of the landed extracts, in table order (the missing-value reports follow it).
SOLD_COLUMNS = (
    "source_file", "ListingKey", "ListingId", "ListingKeyNumeric", "MlsStatus", "PropertyType",
    "PropertySubType", "CloseDate", "ClosePrice", "ListPrice", "OriginalListPrice",
    "PurchaseContractDate", "ListingContractDate", "ContractStatusChangeDate", "DaysOnMarket",
    "LivingArea", "BuildingAreaTotal", "AboveGradeFinishedArea", "TaxAnnualAmount", "TaxYear",
    "CoveredSpaces", "FireplacesTotal", "BusinessType", "ElementarySchoolDistrict",
    "MiddleOrJuniorSchoolDistrict", "BelowGradeFinishedArea", "LotSizeAcres", "LotSizeSquareFeet",
    "LotSizeArea", "LotSizeDimensions", "BedroomsTotal", "MainLevelBedrooms", "BathroomsTotalInteger",
    "YearBuilt", "Stories", "Levels", "ParkingTotal", "GarageSpaces", "Flooring", "ViewYN",
    "WaterfrontYN", "BasementYN", "PoolPrivateYN", "AttachedGarageYN", "FireplaceYN",
    "NewConstructionYN", "UnparsedAddress", "StreetNumberNumeric", "City", "CountyOrParish",
    "StateOrProvince", "PostalCode", "MLSAreaMajor", "SubdivisionName", "Latitude", "Longitude",
    "ElementarySchool", "MiddleOrJuniorSchool", "HighSchool", "HighSchoolDistrict", "AssociationFee",
    "AssociationFeeFrequency", "BuilderName", "ListAgentFirstName", "ListAgentLastName",
    "ListAgentFullName", "ListAgentEmail", "ListAgentAOR", "ListOfficeName", "CoListAgentFirstName",
    "CoListAgentLastName", "CoListOfficeName", "BuyerAgentMlsId", "BuyerAgentFirstName",
    "BuyerAgentLastName", "BuyerAgentAOR", "BuyerOfficeName", "BuyerOfficeAOR",
    "CoBuyerAgentFirstName", "OriginatingSystemName", "OriginatingSystemSubName",
    "BuyerAgencyCompensation", "BuyerAgencyCompensationType",
)
LISTING_COLUMNS = (
    "source_file", "ListingKey", "ListingId", "ListingKeyNumeric", "MlsStatus", "PropertyType",
    "PropertySubType", "ListingContractDate", "ListPrice", "OriginalListPrice", "CloseDate",
    "ClosePrice", "PurchaseContractDate", "ContractStatusChangeDate", "DaysOnMarket", "LivingArea",
    "LotSizeAcres", "BedroomsTotal", "BathroomsTotalInteger", "YearBuilt", "UnparsedAddress", "City",
    "CountyOrParish", "StateOrProvince", "PostalCode", "Latitude", "Longitude", "ListAgentFirstName",
    "ListAgentLastName", "ListAgentFullName", "ListOfficeName", "BuyerOfficeName", "AssociationFee",
    "NewConstructionYN",
)


def _missing_report(table: str, columns, where: str = "true") -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE {d.missing(c)}) AS {c}" for c in columns)
    order = ", ".join(f"'{c}'" for c in columns)
    return f"""
WITH c AS (SELECT count(*) AS n, {counts} FROM {table} WHERE {where}),
l AS (UNPIVOT c ON {', '.join(columns)} INTO NAME "column" VALUE missing_count)
SELECT "column", missing_count, CASE WHEN n > 0 THEN missing_count / n END AS missing_pct,
       coalesce(n > 0 AND missing_count / n > 0.9, false) AS flag_gt_90pct_missing
FROM l ORDER BY list_position([{order}], "column")"""


RESIDENTIAL_MISSING_SQL = _missing_report("sold_extracts", SOLD_COLUMNS, "PropertyType = 'Residential'")
LISTING_MISSING_SQL = _missing_report("listing_extracts", LISTING_COLUMNS)

CATEGORY_COLUMNS = ("PropertySubType", "CountyOrParish", "City", "PostalCode", "MLSAreaMajor", "ListOfficeName",
                    "BuyerOfficeName", "ListAgentFirstName", "ListAgentLastName", "BuyerAgentFirstName",
                    "BuyerAgentLastName", "MlsStatus")
CATEGORY_FILL_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE coalesce({d.strip(c)}, '') = '') AS filled_count,
       count(DISTINCT coalesce(nullif({d.strip(c)}, ''), 'Unknown')) AS distinct_after_fill FROM sold_extracts""" for c in CATEGORY_COLUMNS)

_MEASURES = ("ClosePrice", "LivingArea", "DaysOnMarket")
_STATS = (("count", "CAST(count({m}) AS DOUBLE)"), ("mean", "avg({m})"), ("std", "stddev_samp({m})"),
          ("min", "min({m})"), ("1%", "quantile_cont({m}, 0.01)"), ("5%", "quantile_cont({m}, 0.05)"),
          ("25%", "quantile_cont({m}, 0.25)"), ("50%", "quantile_cont({m}, 0.5)"),
          ("75%", "quantile_cont({m}, 0.75)"), ("95%", "quantile_cont({m}, 0.95)"),
          ("99%", "quantile_cont({m}, 0.99)"), ("max", "max({m})"))
_per_stat = " UNION ALL ".join(
    f"SELECT {i} AS k, '{name}' AS statistic, "
    + ", ".join(f"(SELECT {agg.format(m=m)} FROM r) AS {m}" for m in _MEASURES)
    for i, (name, agg) in enumerate(_STATS))
SOLD_NUMERIC_SUMMARY_SQL = f"""
WITH r AS (SELECT {', '.join(f'{d.number(m)} AS {m}' for m in _MEASURES)}
           FROM sold_extracts WHERE PropertyType = 'Residential')
SELECT statistic, ClosePrice, LivingArea, DaysOnMarket FROM ({_per_stat}) ORDER BY k"""

_DRIFT_COLUMNS = [c for c in SOLD_COLUMNS if c != "source_file"]
SCHEMA_DRIFT_SQL = f"""
WITH per_file AS (SELECT source_file, count(*) AS rows, {', '.join(f'count({c}) AS {c}' for c in _DRIFT_COLUMNS)}
                  FROM sold_extracts GROUP BY source_file),
l AS (UNPIVOT per_file ON {', '.join(_DRIFT_COLUMNS)} INTO NAME "column" VALUE non_null),
w AS (SELECT *, max(non_null) OVER (PARTITION BY "column") AS anywhere FROM l)
SELECT source_file, "column", rows FROM w WHERE non_null = 0 AND anywhere > 0"""


def _typed(c: str) -> str:
    t = declared_type(c)
    if c in ("source_file", "ListingKey", "ListingKeyNumeric"):
        return c
    if t == "double":
        return f"{d.money(c)} AS {c}"
    if t == "date":
        return f"{d.date(c)} AS {c}"
    if t == "boolean":
        return f"{d.yes_no(c)} AS {c}"
    return f"{d.text(c)} AS {c}"


LISTING_TYPED_SQL = f"SELECT {', '.join(_typed(c) for c in LISTING_COLUMNS)} FROM listing_extracts"

SOLD_LISTING_COVERAGE_SQL = """
SELECT source_file, count(*) AS sales,
       count(*) FILTER (WHERE ListingKey IN (SELECT ListingKey FROM listing_extracts)) AS with_listing,
       count(*) FILTER (WHERE ListingKey IN (SELECT ListingKey FROM listing_extracts)) / count(*) AS coverage
FROM sold_extracts GROUP BY source_file"""
