"""Reference SQL (DuckDB) for the market figures, used by the tests."""

from __future__ import annotations

from parcelflow.plans import duckdb_text as d
from parcelflow.plans.sold_sql import FLAGGED_CTE

_RES = f"""WITH {FLAGGED_CTE},
res AS (SELECT * FROM flagged WHERE analysis_ready AND PropertyType = 'Residential')"""

MONTHLY_MARKET_SQL = f"""{_RES}
SELECT year_month, count(*) AS sales, quantile_cont(ClosePrice, 0.5) AS median_close_price,
       quantile_cont(ClosePrice / LivingArea, 0.5) AS median_price_per_sqft,
       avg(DaysOnMarket) AS mean_days_on_market,
       quantile_cont(CASE WHEN ListPrice > 0 THEN ClosePrice / ListPrice END, 0.5) AS median_sale_to_list,
       max(rate_30yr_fixed) AS rate_30yr_fixed
FROM res GROUP BY year_month"""

AFFORDABILITY_SQL = f"""{_RES},
m AS (SELECT year_month, quantile_cont(ClosePrice, 0.5) AS median_close_price,
             max(rate_30yr_fixed) AS rate_30yr_fixed FROM res GROUP BY year_month)
SELECT year_month, median_close_price, rate_30yr_fixed,
       0.8 * median_close_price * (rate_30yr_fixed / 1200)
         / (1 - pow(1 + rate_30yr_fixed / 1200, -360)) AS monthly_payment
FROM m"""

COUNTY_ROLLUP_SQL = f"""{_RES}
SELECT CASE grouping(CountyOrParish, year_month) WHEN 0 THEN 'county_month' WHEN 1 THEN 'county' ELSE 'all' END AS level,
       CountyOrParish, year_month, count(*) AS sales, sum(ClosePrice) AS volume,
       quantile_cont(ClosePrice, 0.5) AS median_close_price
FROM res GROUP BY ROLLUP (CountyOrParish, year_month)"""

YOY_SQL = f"""{_RES},
m AS (SELECT CountyOrParish, year_month, quantile_cont(ClosePrice, 0.5) AS med FROM res GROUP BY ALL)
SELECT a.CountyOrParish, a.year_month, a.med AS median_close_price, b.med AS prior_year_median,
       a.med / b.med - 1 AS yoy_change
FROM m a LEFT JOIN m b ON a.CountyOrParish = b.CountyOrParish
 AND strftime(CAST(a.year_month || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m') = b.year_month"""

ROLLING_3M_SQL = f"""{_RES},
c AS (SELECT upper(City) AS city, year_month, CAST(year_month || '-01' AS DATE) AS m, ClosePrice FROM res),
active AS (SELECT DISTINCT city, year_month, m FROM c)
SELECT a.city, a.year_month, count(*) AS sales_3m, quantile_cont(c.ClosePrice, 0.5) AS median_3m
FROM active a JOIN c ON a.city = c.city AND c.m BETWEEN a.m - INTERVAL 2 MONTH AND a.m
GROUP BY a.city, a.year_month"""

CITY_PPSF_SQL = f"""{_RES}
SELECT upper(City) AS city, count(*) AS sales, quantile_cont(ClosePrice / LivingArea, 0.25) AS p25,
       quantile_cont(ClosePrice / LivingArea, 0.5) AS median, quantile_cont(ClosePrice / LivingArea, 0.75) AS p75
FROM res WHERE LivingArea > 0 GROUP BY 1"""

POSTAL_SQL = f"""{_RES},
p AS (SELECT *, substr({d.strip('PostalCode')}, 1, 5) AS p5 FROM res)
SELECT CASE WHEN regexp_full_match(p5, '[0-9]{{5}}') THEN p5 ELSE 'Unknown' END AS postal5, count(*) AS sales,
       quantile_cont(ClosePrice, 0.5) AS median_close_price,
       quantile_cont(CASE WHEN LivingArea > 0 THEN ClosePrice / LivingArea END, 0.5) AS median_price_per_sqft
FROM p GROUP BY 1"""

OFFICE_SHARE_SQL = f"""{_RES},
o AS (SELECT ListOfficeName, count(*) AS sales, sum(ClosePrice) AS volume FROM res GROUP BY 1)
SELECT ListOfficeName, sales, volume, sales / sum(sales) OVER () AS sales_share,
       volume / sum(volume) OVER () AS volume_share, CAST(rank() OVER (ORDER BY volume DESC) AS INT) AS rank
FROM o"""

TOP_AGENTS_SQL = f"""{_RES},
a AS (SELECT CountyOrParish, ListAgentFullName AS agent, count(*) AS sales, sum(ClosePrice) AS volume
      FROM res GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY CountyOrParish ORDER BY volume DESC) AS INT) AS rank FROM a)
SELECT * FROM r WHERE rank <= 10"""

DOM_PERCENTILES_SQL = f"""WITH {FLAGGED_CTE}
SELECT PropertyType, count(*) AS sales, quantile_cont(DaysOnMarket, 0.25) AS p25,
       quantile_cont(DaysOnMarket, 0.5) AS p50, quantile_cont(DaysOnMarket, 0.75) AS p75,
       quantile_cont(DaysOnMarket, 0.9) AS p90
FROM flagged WHERE analysis_ready GROUP BY PropertyType"""

PRICE_BANDS_SQL = f"""{_RES}
SELECT CountyOrParish, CAST(least(floor(ClosePrice / 250000) * 250000, 5000000) AS DOUBLE) AS band_low,
       count(*) AS sales
FROM res GROUP BY 1, 2"""

GEO_GRID_SQL = f"""{_RES}
SELECT floor(Latitude * 10) / 10 AS cell_lat, floor(Longitude * 10) / 10 AS cell_lon, count(*) AS sales,
       quantile_cont(ClosePrice, 0.5) AS median_close_price
FROM res WHERE NOT invalid_coordinates_flag GROUP BY 1, 2"""

COBROKE_SQL = f"""{_RES}
SELECT ListOfficeName, BuyerOfficeName, count(*) AS sales, sum(ClosePrice) AS volume,
       ListOfficeName = BuyerOfficeName AS in_house
FROM res GROUP BY 1, 2"""

LEASE_RENT_SQL = f"""WITH {FLAGGED_CTE}
SELECT upper(City) AS city, BedroomsTotal AS bedrooms, count(*) AS leases,
       quantile_cont(ClosePrice, 0.5) AS median_rent,
       quantile_cont(CASE WHEN LivingArea > 0 THEN ClosePrice / LivingArea END, 0.5) AS median_rent_per_sqft
FROM flagged WHERE analysis_ready AND PropertyType = 'ResidentialLease' GROUP BY 1, 2"""

HOA_SQL = f"""{_RES},
f AS (SELECT upper(City) AS city,
             CASE WHEN AssociationFee > 0 THEN AssociationFee / CASE lower({d.strip('AssociationFeeFrequency')})
                  WHEN 'monthly' THEN 1 WHEN 'quarterly' THEN 3 WHEN 'semi-annually' THEN 6
                  WHEN 'annually' THEN 12 END END AS fee
      FROM res)
SELECT city, count(*) AS sales, count(fee) AS with_fee, quantile_cont(fee, 0.5) AS median_monthly_fee
FROM f GROUP BY city"""


OUTLIER_SQL = f"""{_RES},
p AS (SELECT source_file, ListingKey, CountyOrParish, PropertySubType, ClosePrice / LivingArea AS ppsf
      FROM res WHERE LivingArea > 0),
q AS (SELECT CountyOrParish, PropertySubType, quantile_cont(ppsf, 0.25) AS q1, quantile_cont(ppsf, 0.75) AS q3
      FROM p GROUP BY 1, 2)
SELECT source_file, ListingKey, ppsf,
       ppsf < q1 - 1.5 * (q3 - q1) OR ppsf > q3 + 1.5 * (q3 - q1) AS is_outlier
FROM p JOIN q USING (CountyOrParish, PropertySubType)"""

SUMMARY_BY_TYPE_SQL = f"""WITH {FLAGGED_CTE},
t AS (SELECT PropertyType, ClosePrice, LivingArea, DaysOnMarket
      FROM flagged WHERE analysis_ready),
l AS (UNPIVOT t ON ClosePrice, LivingArea, DaysOnMarket INTO NAME measure VALUE v)
SELECT PropertyType, measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.5) AS p50, max(v) AS max
FROM l GROUP BY 1, 2"""
