"""Reference SQL (DuckDB) for contract-date rates, listing versions and time on the market, used by the tests."""

from __future__ import annotations

from parcelflow.functions.text import INNER_SPACE
from parcelflow.plans import duckdb_text as d

_MONTH = "regexp_extract(source_file, '([0-9]{6})', 1)"

RATE_AT_CONTRACT_SQL = f"""
WITH r AS (SELECT {d.iso_date('observation_date')} AS day, avg({d.number('rate')}) AS rate FROM rate_observations
           WHERE {d.iso_date('observation_date')} IS NOT NULL AND {d.number('rate')} IS NOT NULL GROUP BY 1),
s AS (SELECT source_file, ListingKey, {d.date('PurchaseContractDate')} AS PurchaseContractDate FROM sold_extracts)
SELECT source_file, ListingKey, PurchaseContractDate, day AS observation_date, rate AS rate_30yr_fixed
FROM s ASOF LEFT JOIN r ON s.PurchaseContractDate >= r.day"""


def _reports(table: str, rank: int, status: str) -> str:
    return f"""SELECT ListingKey, substr({_MONTH}, 1, 4) || '-' || substr({_MONTH}, 5, 2) AS month, {rank} AS rank,
    lower({d.strip(d.text(status))}) AS status, {d.money('ListPrice')} AS ListPrice, {d.date('CloseDate')} AS CloseDate,
    {d.money('ClosePrice')} AS ClosePrice FROM {table}"""


VERSIONS_SQL = f"""
WITH a AS ({_reports('sold_restatements', 3, 'StandardStatus')} UNION ALL {_reports('sold_extracts', 2, 'MlsStatus')}
           UNION ALL {_reports('listing_extracts', 1, 'MlsStatus')}),
m AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY ListingKey, month ORDER BY rank DESC,
      ClosePrice DESC NULLS LAST, CloseDate DESC NULLS LAST, ListPrice DESC NULLS LAST, status NULLS LAST) = 1),
c AS (SELECT * FROM m WINDOW w AS (PARTITION BY ListingKey ORDER BY month) QUALIFY row_number() OVER w = 1 OR (status, ListPrice, CloseDate, ClosePrice) IS DISTINCT FROM
      (lag(status) OVER w, lag(ListPrice) OVER w, lag(CloseDate) OVER w, lag(ClosePrice) OVER w))
SELECT ListingKey, month AS valid_from, lead(month) OVER (PARTITION BY ListingKey ORDER BY month) AS valid_to,
       status, ListPrice, CloseDate, ClosePrice FROM c"""

# One row per listing, from its latest file.
_CURRENT = f"""cur AS (
SELECT ListingKey, lower({d.strip('MlsStatus')}) AS status, {d.text('PropertyType')} AS PropertyType,
       {d.date('ListingContractDate')} AS listed, {d.date('PurchaseContractDate')} AS bought, {d.date('CloseDate')} AS closed,
       {d.date('ContractStatusChangeDate')} AS changed, {d.text('UnparsedAddress')} AS address, {d.text('PostalCode')} AS postal
FROM listing_extracts QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY {_MONTH} DESC) = 1)"""

TIME_TO_SALE_SQL = f"""
WITH {_CURRENT},
z AS (SELECT last_day(strptime(max({_MONTH}) || '01', '%Y%m%d')::DATE) AS seen FROM listing_extracts),
s AS (SELECT {d.strip('PropertyType')} AS PropertyType, coalesce(status IN ('closed', 'sold'), false) AS sold,
             date_diff('day', listed, CASE WHEN status IN ('closed', 'sold') THEN closed
                WHEN status IN ('expired', 'withdrawn', 'canceled') THEN changed ELSE seen END)::INT AS days FROM cur, z),
r AS (SELECT a.PropertyType, a.days, count(*) AS at_risk FROM (SELECT DISTINCT PropertyType, days FROM s WHERE sold AND days >= 0) a
      JOIN s ON s.PropertyType IS NOT DISTINCT FROM a.PropertyType AND s.days >= a.days GROUP BY 1, 2),
e AS (SELECT PropertyType, days, count(*) AS sold FROM s WHERE sold AND days >= 0 GROUP BY 1, 2)
SELECT r.PropertyType, r.days, at_risk, sold,
       product(1 - sold / at_risk) OVER (PARTITION BY r.PropertyType ORDER BY r.days) AS unsold_share
FROM r JOIN e ON r.PropertyType IS NOT DISTINCT FROM e.PropertyType AND r.days = e.days"""

RELISTED_SQL = f"""
WITH {_CURRENT},
s AS (SELECT upper(regexp_replace({d.strip('address')}, '{INNER_SPACE}', ' ', 'g')) || '|' || substr({d.strip('postal')}, 1, 5) AS property,
             listed, CASE WHEN status = 'active' THEN DATE '9999-12-31' ELSE least(bought, closed, changed) END AS gone
      FROM cur WHERE PropertyType = 'Residential' AND upper(regexp_replace({d.strip('address')}, '{INNER_SPACE}', ' ', 'g')) <> 'UNDISCLOSED ADDRESS'),
k AS (SELECT * FROM s WHERE property IS NOT NULL AND gone >= listed),
n AS (SELECT *, coalesce(listed - max(gone) OVER (PARTITION BY property ORDER BY listed, gone
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 30, true)::INT AS fresh FROM k),
g AS (SELECT *, sum(fresh) OVER (PARTITION BY property ORDER BY listed, gone ROWS UNBOUNDED PRECEDING) AS spell FROM n)
SELECT property, min(listed) AS on_market, nullif(max(gone), DATE '9999-12-31') AS off_market, count(*) AS listings,
       (nullif(max(gone), DATE '9999-12-31') - min(listed))::INT AS days_on_market FROM g GROUP BY property, spell"""
