"""Price quantiles of any period, from one stored sketch per county and month.

A sketch holds a bounded number of prices, with which it gives every quantile to within a quarter
percent of the ranks or so, and sketches of several months merge into one. So a new month costs only its own
sales, and a report over any months reads no sales at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.plans.market import res_sales
from parcelflow.session import run_folder

#: Prices that a sketch keeps at its finest level; the error in ranks falls in proportion.
SKETCH_SIZE = 2048
MONTHS = 12
SKETCH_SCHEMA = "CountyOrParish string, prices binary, month string"


def store_price_sketches(sales: DataFrame, path: str) -> None:
    """Write the price sketches of the months that ``sales`` hold; a month sent again replaces its old one."""
    sketches = sales.groupBy("CountyOrParish", F.col("year_month").alias("month")).agg(
        F.kll_sketch_agg_double("ClosePrice", SKETCH_SIZE).alias("prices"))
    (sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def stored_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SKETCH_SCHEMA).parquet(path)


def period_quantiles(sketches: DataFrame, *by: str) -> DataFrame:
    """``n`` and approximate ``p10``, ``p50``, ``p90`` of all prices behind the sketches of each group."""
    merged = sketches.groupBy("CountyOrParish", *by).agg(F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("all"))
    return merged.select("CountyOrParish", *by, F.kll_sketch_get_n_double("all").alias("n"), *[
        F.kll_sketch_get_quantile_double("all", F.lit(q)).alias(name) for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))])


def rolling_quantiles(sketches: DataFrame, months: int = MONTHS) -> DataFrame:
    """Price quantiles per county over the ``months`` that end with each month in which it had sales."""
    first = F.to_date(F.concat("month", F.lit("-01")))
    windows = sketches.select("CountyOrParish", "prices", F.explode(F.array(*[
        F.date_format(F.add_months(first, k), "yyyy-MM") for k in range(months)])).alias("month"))
    return period_quantiles(windows, "month").join(
        sketches.select("CountyOrParish", "month").distinct(), ["CountyOrParish", "month"], "left_semi")


def rolling_year_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Price quantiles of each county's last twelve months, month by month, from freshly stored sketches."""
    path = run_folder(spark, "price_sketches")
    store_price_sketches(res_sales(spark, root), path)
    return rolling_quantiles(stored_sketches(spark, path)).select("CountyOrParish", "month", "n", "p10", "p50", "p90")
