"""Reference SQL (DuckDB) for restated sales, used by the tests."""

from __future__ import annotations

from parcelflow.plans import duckdb_text as d

_MONTH = "regexp_extract(source_file, '([0-9]{6})', 1)"


def _latest(table: str, status: str) -> str:
    return f"""
SELECT ListingKey, source_file, {_MONTH} AS month, {d.date('CloseDate')} AS CloseDate, {d.money('ClosePrice')} AS ClosePrice,
       {d.text('PropertyType')} AS PropertyType, {d.text('City')} AS City,
       coalesce(lower({d.strip(status)}) NOT IN ('closed', 'sold'), true) AS open
FROM {table}
QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY month DESC, {d.money('ClosePrice')} DESC NULLS LAST) = 1"""


# Ties between different rows of one month and price are open, so only the settled columns are compared.
CORRECTED_SALES_SQL = f"""
WITH s AS ({_latest('sold_extracts', 'MlsStatus')}), r AS ({_latest('sold_restatements', 'StandardStatus')})
SELECT coalesce(s.ListingKey, r.ListingKey) AS ListingKey,
       CASE WHEN s.month > r.month OR r.month IS NULL THEN s.source_file ELSE r.source_file END AS source_file,
       CASE WHEN s.month > r.month OR r.month IS NULL THEN s.ClosePrice ELSE r.ClosePrice END AS ClosePrice,
       CASE WHEN s.month IS NULL THEN 'added' WHEN r.month >= s.month THEN 'restated' ELSE 'none' END AS change
FROM s FULL JOIN r ON s.ListingKey = r.ListingKey"""

PRICE_HISTORY_SQL = f"""
WITH a AS (SELECT ListingKey, source_file, 0 AS feed, {d.money('ClosePrice')} AS price FROM sold_extracts
           UNION ALL SELECT ListingKey, source_file, 1, {d.money('ClosePrice')} FROM sold_restatements),
f AS (SELECT ListingKey, source_file, min(feed) AS feed, max(price) AS ClosePrice,
             substr({_MONTH}, 1, 4) || '-' || substr({_MONTH}, 5, 2) AS file_month FROM a GROUP BY 1, 2)
SELECT ListingKey, source_file, file_month, ClosePrice, lag(ClosePrice) OVER w AS previous_price,
       row_number() OVER w > 1 AND ClosePrice IS DISTINCT FROM lag(ClosePrice) OVER w AS price_changed
FROM f WINDOW w AS (PARTITION BY ListingKey ORDER BY file_month, feed)"""
