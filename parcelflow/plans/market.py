"""Market figures over analysis-ready sales.

Every figure is a grouped aggregate: Spark combines partial aggregates on each partition
before shuffling on the group key, so a hot county, office or city is reduced map-side.
Medians and quartiles are exact (linear interpolation, as ``percentile``) and come from
the two-pass bucketed operator of ``operators.quantiles``, whose shuffles are keyed by
(group, value bucket), so a hot group is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions import file_month
from parcelflow.functions.sql import ident
from parcelflow.functions.text import fill_category_sql, strip_sql
from parcelflow.operators.quantiles import aggregate_with_percentiles, group_percentiles
from parcelflow.plans.listings import current_listings, residential_new_listings
from parcelflow.plans.sold import analysis_ready_sales, flagged_sales, geo_valid_rows
from parcelflow.sources import tables


def price() -> F.Column:
    return F.col("ClosePrice")


def ppsf() -> F.Column:
    """Price per square foot."""
    return F.try_divide(F.col("ClosePrice"), F.col("LivingArea"))


def residential(df: DataFrame) -> DataFrame:
    return df.where(F.col("PropertyType") == "Residential")


def res_sales(spark: SparkSession, root: str) -> DataFrame:
    return residential(analysis_ready_sales(spark, root))


def monthly_market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly residential sales, median price and price per square foot, mean days on
    market, median sale-to-list ratio and the month's mortgage rate."""
    s = res_sales(spark, root)
    to_list = F.when(F.col("ListPrice") > 0, F.col("ClosePrice") / F.col("ListPrice"))
    out = aggregate_with_percentiles(
        s, ["year_month"],
        [F.count(F.lit(1)).alias("sales"), F.avg("DaysOnMarket").alias("mean_days_on_market"),
         F.max("rate_30yr_fixed").alias("rate_30yr_fixed")],
        {"median_close_price": (price(), 0.5), "median_price_per_sqft": (ppsf(), 0.5),
         "median_sale_to_list": (to_list, 0.5)})
    return out.select("year_month", "sales", "median_close_price", "median_price_per_sqft",
                      "mean_days_on_market", "median_sale_to_list", "rate_30yr_fixed")


def affordability_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payment on 80% of the median price over 30 years at the month's rate."""
    s = res_sales(spark, root)
    m = aggregate_with_percentiles(s, ["year_month"], [F.max("rate_30yr_fixed").alias("rate_30yr_fixed")],
                                   {"median_close_price": (price(), 0.5)})
    i = F.col("rate_30yr_fixed") / 1200
    loan = 0.8 * F.col("median_close_price")
    payment = F.try_divide(loan * i, 1 - F.pow(1 + i, -360))
    return m.select("year_month", "median_close_price", "rate_30yr_fixed", payment.alias("monthly_payment"))


def county_monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Sales, volume and median price per county and month, per county, and overall.

    Each sale is expanded into its three grouping levels (as ``rollup`` does), so all
    levels come out of one aggregation pipeline.
    """
    s = res_sales(spark, root).select("CountyOrParish", "year_month", "ClosePrice")
    none = F.lit(None).cast("string")
    levels = F.array(
        F.struct(F.lit("county_month").alias("level"), F.col("CountyOrParish").alias("c"), F.col("year_month").alias("m")),
        F.struct(F.lit("county").alias("level"), F.col("CountyOrParish").alias("c"), none.alias("m")),
        F.struct(F.lit("all").alias("level"), none.alias("c"), none.alias("m")))
    expanded = s.select(F.explode(levels).alias("_l"), "ClosePrice").select(
        F.col("_l.level").alias("level"), F.col("_l.c").alias("CountyOrParish"), F.col("_l.m").alias("year_month"),
        "ClosePrice")
    out = aggregate_with_percentiles(
        expanded, ["level", "CountyOrParish", "year_month"],
        [F.count(F.lit(1)).alias("sales"), F.sum(price()).alias("volume")], {"median_close_price": (price(), 0.5)})
    return out.select("level", "CountyOrParish", "year_month", "sales", "volume", "median_close_price")


def median_price_yoy_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Monthly median price per county against the same month a year earlier."""
    s = res_sales(spark, root)
    m = group_percentiles(s, ["CountyOrParish", "year_month"], {"median_close_price": (price(), 0.5)})
    # One row per county and month: the window looks back exactly twelve calendar months.
    month_no = F.substring("year_month", 1, 4).cast("int") * 12 + F.substring("year_month", 6, 2).cast("int")
    year_ago = Window.partitionBy("CountyOrParish").orderBy("_month").rangeBetween(-12, -12)
    out = m.withColumn("_month", month_no).withColumn("prior_year_median", F.max("median_close_price").over(year_ago))
    return out.select("CountyOrParish", "year_month", "median_close_price", "prior_year_median",
                      (F.try_divide(F.col("median_close_price"), F.col("prior_year_median")) - 1).alias("yoy_change"))


def rolling_3m_median_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Median price per city over each month and the two calendar months before it.

    Each sale is emitted into the three windows it belongs to and the windows are grouped
    like any other key, so no window holds a city's whole history in one task.
    """
    s = res_sales(spark, root).select(F.upper(F.col("City")).alias("city"), "year_month", "ClosePrice")
    start = F.to_date(F.concat("year_month", F.lit("-01")))
    spread = s.select("city", "ClosePrice", F.explode(F.array(
        *[F.date_format(F.add_months(start, k), "yyyy-MM") for k in range(3)])).alias("window_month"))
    windows = aggregate_with_percentiles(spread, ["city", "window_month"], [F.count(F.lit(1)).alias("sales_3m")],
                                         {"median_3m": (price(), 0.5)})
    active = s.select("city", F.col("year_month").alias("window_month")).distinct()
    return windows.join(active, ["city", "window_month"], "left_semi").select(
        "city", F.col("window_month").alias("year_month"), "sales_3m", "median_3m")


def city_price_per_sqft(spark: SparkSession, root: str) -> DataFrame:
    """Residential price per square foot per city, with quartiles."""
    s = res_sales(spark, root).where(F.col("LivingArea") > 0).withColumn("city", F.upper(F.col("City")))
    return aggregate_with_percentiles(
        s, ["city"], [F.count(F.lit(1)).alias("sales")],
        {"p25": (ppsf(), 0.25), "median": (ppsf(), 0.5), "p75": (ppsf(), 0.75)}).select(
        "city", "sales", "p25", "median", "p75")


def postal_code_summary(spark: SparkSession, root: str) -> DataFrame:
    """Residential sales, median price and price per square foot per five-digit postal code."""
    s = res_sales(spark, root)
    first5 = F.substring(F.expr(strip_sql(ident("PostalCode"))), 1, 5)
    s = s.withColumn("postal5", F.when(first5.rlike(r"^[0-9]{5}$"), first5).otherwise(F.lit("Unknown")))
    return aggregate_with_percentiles(
        s, ["postal5"], [F.count(F.lit(1)).alias("sales")],
        {"median_close_price": (price(), 0.5),
         "median_price_per_sqft": (F.when(F.col("LivingArea") > 0, ppsf()), 0.5)}).select(
        "postal5", "sales", "median_close_price", "median_price_per_sqft")


def office_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Each listing office's share of residential sales and volume, ranked by volume."""
    s = res_sales(spark, root)
    per = s.groupBy("ListOfficeName").agg(F.count(F.lit(1)).alias("sales"), F.sum(price()).alias("volume"))
    # The window runs over one row per office, not over sales.
    everything = Window.partitionBy()
    return per.select(
        "ListOfficeName", "sales", "volume",
        (F.col("sales") / F.sum("sales").over(everything)).alias("sales_share"),
        F.try_divide(F.col("volume"), F.sum("volume").over(everything)).alias("volume_share"),
        F.rank().over(Window.orderBy(F.desc("volume"))).alias("rank"))


def top_list_agents_by_county(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Top listing agents by closed residential volume per county (ties share a rank)."""
    s = res_sales(spark, root)
    per = s.groupBy("CountyOrParish", F.col("ListAgentFullName").alias("agent")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum(price()).alias("volume"))
    rank = F.rank().over(Window.partitionBy("CountyOrParish").orderBy(F.desc("volume")))
    return per.withColumn("rank", rank).where(F.col("rank") <= top)


def dom_percentiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Days on market quartiles and 90th percentile per raw property type."""
    s = analysis_ready_sales(spark, root)
    dom = F.col("DaysOnMarket")
    return aggregate_with_percentiles(
        s, ["PropertyType"], [F.count(F.lit(1)).alias("sales")],
        {f"p{int(p * 100)}": (dom, p) for p in (0.25, 0.5, 0.75, 0.9)}).select(
        "PropertyType", "sales", "p25", "p50", "p75", "p90")


def price_band_histogram(spark: SparkSession, root: str, width: float = 250_000,
                         top: float = 5_000_000) -> DataFrame:
    """Residential sales per county in fixed price bands, the last band open-ended."""
    s = res_sales(spark, root)
    band = F.least(F.floor(price() / width) * width, F.lit(top)).cast("double")
    return s.groupBy("CountyOrParish", band.alias("band_low")).agg(F.count(F.lit(1)).alias("sales"))


def geo_grid_counts(spark: SparkSession, root: str) -> DataFrame:
    """Residential map-ready sales and median price per tenth-degree cell."""
    s = residential(geo_valid_rows(flagged_sales(spark, root)))
    s = s.withColumns({"cell_lat": F.floor(F.col("Latitude") * 10) / 10,
                       "cell_lon": F.floor(F.col("Longitude") * 10) / 10})
    return aggregate_with_percentiles(s, ["cell_lat", "cell_lon"], [F.count(F.lit(1)).alias("sales")],
                                      {"median_close_price": (price(), 0.5)}).select(
        "cell_lat", "cell_lon", "sales", "median_close_price")


def office_cobroke_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Residential sales and volume per (listing office, buyer office) pair."""
    s = res_sales(spark, root)
    return s.groupBy("ListOfficeName", "BuyerOfficeName").agg(
        F.count(F.lit(1)).alias("sales"), F.sum(price()).alias("volume")).withColumn(
        "in_house", F.col("ListOfficeName") == F.col("BuyerOfficeName"))


def lease_rent_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rents of closed residential leases per city and bedroom count."""
    s = analysis_ready_sales(spark, root).where(F.col("PropertyType") == "ResidentialLease")
    s = s.withColumns({"city": F.upper(F.col("City")), "bedrooms": F.col("BedroomsTotal")})
    return aggregate_with_percentiles(
        s, ["city", "bedrooms"], [F.count(F.lit(1)).alias("leases")],
        {"median_rent": (price(), 0.5),
         "median_rent_per_sqft": (F.when(F.col("LivingArea") > 0, ppsf()), 0.5)}).select(
        "city", "bedrooms", "leases", "median_rent", "median_rent_per_sqft")


# Divisors that turn an association fee of each frequency into a monthly fee.
FEE_FREQUENCY_DIVISORS = {"monthly": 1.0, "quarterly": 3.0, "semi-annually": 6.0, "annually": 12.0}


def monthly_hoa_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Median monthly association fee per city, after normalising the fee frequency."""
    s = res_sales(spark, root)
    freq = F.lower(F.expr(strip_sql(ident("AssociationFeeFrequency"))))
    divisor = F.create_map(*[x for k, v in FEE_FREQUENCY_DIVISORS.items() for x in (F.lit(k), F.lit(v))])[freq]
    s = s.withColumns({"city": F.upper(F.col("City")),
                       "_fee": F.when(F.col("AssociationFee") > 0, F.col("AssociationFee") / divisor)})
    return aggregate_with_percentiles(
        s, ["city"], [F.count(F.lit(1)).alias("sales"), F.count("_fee").alias("with_fee")],
        {"median_monthly_fee": (F.col("_fee"), 0.5)}).select("city", "sales", "with_fee", "median_monthly_fee")


def approx_price_quantiles_by_county(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile prices per county (bounded-memory sketch)."""
    s = res_sales(spark, root)
    q = F.percentile_approx(price(), [0.1, 0.5, 0.9], accuracy)
    return s.groupBy("CountyOrParish").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "CountyOrParish", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"))


def approx_distinct_buyer_agents_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyer agents (by MLS id) active each month, a HyperLogLog sketch."""
    s = res_sales(spark, root)
    agent = F.upper(F.expr(strip_sql(ident("BuyerAgentMlsId"))))
    agent = F.when(agent != "", agent)
    return s.groupBy("year_month").agg(F.approx_count_distinct(agent, 0.01).alias("distinct_agents"))


def supply_demand_by_county(spark: SparkSession, root: str) -> DataFrame:
    """New residential listings against residential sales per county and month."""
    listings = residential_new_listings(spark, root).where(F.col("month").isNotNull()).groupBy(
        "CountyOrParish", "month").agg(F.count(F.lit(1)).alias("new_listings"))
    sales = res_sales(spark, root).groupBy("CountyOrParish", F.col("year_month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"))
    out = listings.join(sales, ["CountyOrParish", "month"], "full").fillna(0, ["new_listings", "sales"])
    return out.select("CountyOrParish", "month", "new_listings", "sales",
                      F.when(F.col("sales") > 0, F.col("new_listings") / F.col("sales")).alias("listings_per_sale"))


def months_of_supply_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Homes for sale at each month's end per county, and how many months of sales they would last.

    A listing adds one home in its first month and takes it away in the month it leaves the
    market; running totals of these changes count the homes without a row per listing and month.
    """
    listed = tables.listing_extracts(spark, root)
    bounds = listed.agg(*[F.to_date(f(file_month("source_file")), "yyyyMM") for f in (F.min, F.max)]).first()
    first, last = (F.lit(day).cast("date") for day in bounds)
    cur = current_listings(listed, ["PropertyType", "CountyOrParish", "MlsStatus", "ListingContractDate",
                                    "PurchaseContractDate", "CloseDate", "ContractStatusChangeDate"])
    active = F.coalesce(F.lower("MlsStatus") == "active", F.lit(False))
    after = F.add_months(last, 1)
    left = F.when(active, after).otherwise(
        F.least("PurchaseContractDate", "CloseDate", "ContractStatusChangeDate"))
    stays = cur.where((F.col("PropertyType") == "Residential") & F.col("ListingContractDate").isNotNull()).select(
        F.expr(fill_category_sql(ident("CountyOrParish"))).alias("CountyOrParish"),
        F.greatest(first, F.trunc("ListingContractDate", "month")).alias("start"),
        F.when(left.isNotNull(), F.least(after, F.trunc(left, "month"))).alias("end")).where("start < end")
    changes = stays.select("CountyOrParish", F.inline(F.array(
        F.struct(F.col("start").alias("month"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("month"), F.lit(-1).alias("change"))))).groupBy(
        "CountyOrParish", "month").agg(F.sum("change").alias("change"))
    by_month = Window.partitionBy("CountyOrParish").orderBy("month")
    # A total holds until the county's next change.
    for_sale = changes.select("CountyOrParish", "month", F.sum("change").over(by_month).alias("for_sale"),
                              F.lead("month").over(by_month).alias("next")).where("for_sale > 0").select(
        "CountyOrParish", "for_sale",
        F.explode(F.sequence("month", F.add_months("next", -1), F.expr("INTERVAL 1 MONTH"))).alias("month")).select(
        "CountyOrParish", F.date_format("month", "yyyy-MM").alias("month"), "for_sale")
    sales = (res_sales(spark, root)
             .where(F.col("year_month").between(F.date_format(first, "yyyy-MM"), F.date_format(last, "yyyy-MM")))
             .groupBy("CountyOrParish", F.col("year_month").alias("month")).agg(F.count(F.lit(1)).alias("sales")))
    out = for_sale.join(sales, ["CountyOrParish", "month"], "full").fillna(0, ["for_sale", "sales"])
    return out.select("CountyOrParish", "month", "for_sale", "sales",
                      F.try_divide(F.col("for_sale"), F.col("sales")).alias("months_of_supply"))


def price_outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    """Residential sales whose price per square foot lies outside 1.5 IQR of its county
    and property subtype. Group quartiles are a small per-group table joined back on the
    group key; adaptive execution broadcasts it when its measured size allows."""
    s = res_sales(spark, root).where(F.col("LivingArea") > 0).select(
        "source_file", "ListingKey", "CountyOrParish", "PropertySubType", ppsf().alias("ppsf"))
    q = group_percentiles(s, ["CountyOrParish", "PropertySubType"],
                          {"q1": (F.col("ppsf"), 0.25), "q3": (F.col("ppsf"), 0.75)})
    j = s.join(q, ["CountyOrParish", "PropertySubType"])
    iqr = F.col("q3") - F.col("q1")
    out = (F.col("ppsf") < F.col("q1") - 1.5 * iqr) | (F.col("ppsf") > F.col("q3") + 1.5 * iqr)
    return j.select("source_file", "ListingKey", "ppsf", F.coalesce(out, F.lit(False)).alias("is_outlier"))


MEASURES = ("ClosePrice", "LivingArea", "DaysOnMarket")


def numeric_summary_by_type(spark: SparkSession, root: str) -> DataFrame:
    """n, mean, sample std, min, median and max of price, area and days on market per
    property type of the cleaned sales, the type as it was sent (null a type of its own)."""
    s = analysis_ready_sales(spark, root)
    long = s.select("PropertyType", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])).alias("e")).select(
        "PropertyType", "e.measure", "e.value")
    v = F.col("value")
    return aggregate_with_percentiles(
        long, ["PropertyType", "measure"],
        [F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
         F.max(v).alias("max")],
        {"p50": (v, 0.5)}).select("PropertyType", "measure", "n", "mean", "std", "min", "p50", "max")
