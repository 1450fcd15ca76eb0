"""The monthly refresh: landed pages become the month's sold extract, and the tables follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions import file_month
from parcelflow.plans.cleaning import dropped_columns, write_tier
from parcelflow.plans.extracts import extract_month_job, read_extract
from parcelflow.plans.sold import enrich_with_rates, flag_enriched, removed
from parcelflow.session import run_folder
from parcelflow.sources import tables

COUNTS = ("rows", "rows_without_rate", "rows_removed", "rows_clean", "rows_geo_valid")


def with_new_month(sold: DataFrame, extract: DataFrame, month: str) -> DataFrame:
    """The raw sold history with all rows of ``month`` replaced by its extract.

    The extract's typed values become text again, which the history's parsers read back to the
    same values, so old and new rows are cleaned alike. Columns that pages lack are null.
    """
    types = dict(sold.dtypes)
    new = extract.select("extract_month", *[F.col(c).cast(types[c]).alias(c) for c in extract.columns if c in types])
    old = sold.withColumn("extract_month", file_month("source_file"))
    return old.where(~F.col("extract_month").eqNullSafe(F.lit(month))).unionByName(new, allowMissingColumns=True)


def refresh_job(spark: SparkSession, root: str, out_dir: str, month: str | None = None) -> DataFrame:
    """Bring one month (``yyyyMM``, by default the latest landed sold window) into the history.

    Writes the month's extract, its unusable pages, the enriched history and the cleaned tables
    under ``out_dir``; refreshing a month again replaces them by the same. Returns row counts per
    month, with zeros for a refreshed month without sales.
    """
    pages = tables.api_pages(spark, root)
    if month is None:
        month = pages.where("feed = 'sold'").agg(F.date_format(F.max("window_start"), "yyyyMM")).first()[0]
    if month is None:
        raise ValueError("no sold pages have landed")
    extract_month_job(spark, pages, "sold", out_dir, month)
    extract = read_extract(spark, out_dir, "sold").where(F.col("extract_month") == month)

    history = with_new_month(tables.sold_extracts(spark, root), extract, month)
    enriched = enrich_with_rates(history, tables.rate_observations(spark, root))
    enriched.write.mode("overwrite").parquet(f"{out_dir}/history")
    enriched = spark.read.schema(enriched.schema).parquet(f"{out_dir}/history")
    flag_enriched(enriched).write.mode("overwrite").parquet(f"{out_dir}/flagged")
    flagged = spark.read.parquet(f"{out_dir}/flagged")
    dropped = [r["column"] for r in dropped_columns(flagged).collect()]
    for tier in ("analysis_ready", "geo_valid"):
        write_tier(flagged, tier, dropped, out_dir)

    clean = ~removed(flagged)
    counts = flagged.groupBy("extract_month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("rate_30yr_fixed").isNull()).alias("rows_without_rate"),
        F.count_if(~clean).alias("rows_removed"), F.count_if(clean).alias("rows_clean"),
        F.count_if(clean & ~F.col("invalid_coordinates_flag")).alias("rows_geo_valid"))
    empty = spark.createDataFrame([(month, *[0] * len(COUNTS))], counts.schema)
    return counts.unionByName(empty).groupBy("extract_month").agg(*[F.sum(c).alias(c) for c in COUNTS])


def refresh_sold_month(spark: SparkSession, root: str) -> DataFrame:
    return refresh_job(spark, root, run_folder(spark, "refresh"))
