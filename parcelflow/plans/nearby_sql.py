"""Reference SQL (DuckDB) for estimates from nearby places and for homes on the market, used by the tests."""

from __future__ import annotations

from parcelflow.plans import duckdb_text as d
from parcelflow.plans.sold_sql import FLAGGED_CTE


def _km(a: str, b: str) -> str:
    return (f"2 * 6371 * asin(sqrt(pow(sin(radians({b}.Latitude - {a}.Latitude) / 2), 2) + cos(radians({a}.Latitude)) "
            f"* cos(radians({b}.Latitude)) * pow(sin(radians({b}.Longitude - {a}.Longitude) / 2), 2)))")


# One typed row per listing, from its latest file.
_CURRENT = f"""cur AS (
SELECT ListingKey, lower({d.strip(d.text('MlsStatus'))}) AS status, {d.text('PropertyType')} AS PropertyType,
       {d.strip(d.text('PropertySubType'))} AS kind, {d.fill('CountyOrParish')} AS CountyOrParish,
       {d.date('ListingContractDate')} AS listed, {d.date('PurchaseContractDate')} AS bought, {d.date('CloseDate')} AS closed,
       {d.date('ContractStatusChangeDate')} AS changed, {d.money('LivingArea')} AS LivingArea,
       {d.money('ListPrice')} AS ListPrice, {d.money('DaysOnMarket')} AS days,
       {d.money('Latitude')} AS Latitude, {d.money('Longitude')} AS Longitude
FROM listing_extracts
QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY regexp_extract(source_file, '([0-9]{{6}})', 1) DESC) = 1)"""

COMPARABLES_SQL = f"""
WITH {FLAGGED_CTE}, {_CURRENT},
home AS (SELECT * FROM cur WHERE PropertyType = 'Residential' AND status = 'active' AND listed IS NOT NULL
         AND LivingArea > 0 AND Latitude BETWEEN 32 AND 42.5 AND Longitude BETWEEN -124.5 AND -114),
sale AS (SELECT * FROM flagged WHERE analysis_ready AND NOT invalid_coordinates_flag AND PropertyType = 'Residential'
         QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY CloseDate DESC, ClosePrice DESC, LivingArea DESC) = 1),
m AS (SELECT h.ListingKey, count(*) AS n, quantile_cont(s.ClosePrice / s.LivingArea, 0.5) AS ppsf
      FROM home h JOIN sale s ON s.ListingKey <> h.ListingKey AND s.PropertySubType = h.kind AND h.kind <> 'Unknown'
       AND 5 * abs(s.LivingArea - h.LivingArea) <= h.LivingArea AND date_diff('day', s.CloseDate, h.listed) BETWEEN 1 AND 365
       AND {_km('h', 's')} <= 3 GROUP BY 1)
SELECT ListingKey, coalesce(n, 0) AS comparables, ppsf AS median_ppsf, ppsf * LivingArea AS estimated_price,
       ListPrice / (ppsf * LivingArea) AS list_to_estimate FROM home LEFT JOIN m USING (ListingKey)"""

DISTRICTS_SQL = f"""
WITH {FLAGGED_CTE},
own AS (SELECT ListingKey, source_file, {d.strip(d.text('HighSchoolDistrict'))} AS district FROM sold_extracts
        QUALIFY row_number() OVER (PARTITION BY ListingKey, source_file) = 1),
sale AS (SELECT f.source_file, f.ListingKey, Latitude, Longitude, district FROM flagged f
         JOIN own USING (ListingKey, source_file) WHERE analysis_ready AND NOT invalid_coordinates_flag),
near AS (SELECT a.ListingKey, a.source_file, min({{'km': {_km('a', 'b')}, 'district': b.district}}) AS best
         FROM sale a, sale b WHERE a.district IS NULL AND b.district IS NOT NULL GROUP BY 1, 2)
SELECT source_file, ListingKey, coalesce(district, best.district) AS HighSchoolDistrict, district IS NULL AS inferred,
       CASE WHEN district IS NULL THEN best.km ELSE 0 END AS distance_km
FROM sale LEFT JOIN near USING (ListingKey, source_file)"""

SUPPLY_SQL = f"""
WITH {FLAGGED_CTE}, {_CURRENT},
b AS (SELECT min(m) AS lo, max(m) AS hi FROM (
      SELECT strptime(regexp_extract(source_file, '([0-9]{{6}})', 1) || '01', '%Y%m%d')::DATE AS m FROM listing_extracts)),
months AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS m FROM b),
stay AS (SELECT *, CASE WHEN status = 'active' THEN DATE '9999-01-01' ELSE least(bought, closed, changed) END AS gone
         FROM cur WHERE PropertyType = 'Residential' AND listed IS NOT NULL),
h AS (SELECT CountyOrParish, strftime(m, '%Y-%m') AS month, count(*) AS for_sale FROM stay JOIN months
      ON listed <= last_day(m) AND gone > last_day(m) GROUP BY 1, 2),
s AS (SELECT CountyOrParish, year_month AS month, count(*) AS sales FROM flagged
      WHERE analysis_ready AND PropertyType = 'Residential' AND year_month IN (SELECT strftime(m, '%Y-%m') FROM months)
      GROUP BY 1, 2)
SELECT CountyOrParish, month, coalesce(for_sale, 0) AS for_sale, coalesce(sales, 0) AS sales,
       coalesce(for_sale, 0) / sales AS months_of_supply
FROM h FULL JOIN s USING (CountyOrParish, month)"""

DAYS_BY_STATUS_SQL = f"""
WITH {_CURRENT}
SELECT strftime(listed, '%Y-%m') AS listed_month, status, count(*) AS listings, count(*) FILTER (WHERE days >= 0) AS with_days,
       {', '.join(f"quantile_cont(days, {p}) FILTER (WHERE days >= 0) AS p{int(p * 100)}" for p in (0.25, 0.5, 0.75, 0.9))}
FROM cur GROUP BY 1, 2"""
