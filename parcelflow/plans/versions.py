"""Versions of listings: what the service said about each listing, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions import file_month
from parcelflow.functions.text import null_if_missing, strip_text
from parcelflow.operators.typing import typed_column
from parcelflow.session import run_folder
from parcelflow.sources import tables

FACTS = ("status", "ListPrice", "CloseDate", "ClosePrice")


def monthly_reports(raw: DataFrame, rank: int, status: str) -> DataFrame:
    """The facts of each row with its file month; feeds with a higher ``rank`` count first."""
    month = file_month("source_file")
    return raw.withColumn("_status", null_if_missing(status)).select(
        "ListingKey", F.concat_ws("-", F.substring(month, 1, 4), F.substring(month, 5, 2)).alias("month"),
        F.lit(rank).alias("rank"), typed_column("ClosePrice", "double"), typed_column("CloseDate", "date"),
        typed_column("ListPrice", "double"), F.lower(strip_text("_status")).alias("status"))


def listing_versions_of(reports: DataFrame) -> DataFrame:
    """One row per listing and version, with the month it began (``valid_from``) and the month the next
    one began (``valid_to``, null for the current version).

    One report a month counts: that of the highest rank, then the largest close price, the latest close date
    and the largest list price (nulls last), then the first status. Months that say the same are one
    version. Rows are reduced to one per listing and month before any listing is put in order.
    """
    # Equal rows go first, which also leaves the first status of otherwise equal ones.
    facts = [c for c in reports.columns if c != "status"]
    distinct = reports.groupBy(*facts).agg(F.min("status").alias("status"))
    best = F.max(F.struct("rank", "ClosePrice", "CloseDate", "ListPrice", "status")).alias("report")
    monthly = distinct.groupBy("ListingKey", "month").agg(best).select(
        "ListingKey", "month", F.struct(*[f"report.{c}" for c in FACTS]).alias("facts"))
    in_order = Window.partitionBy("ListingKey").orderBy("month")
    changed = monthly.withColumn("before", F.lag("facts").over(in_order)).where(~F.col("facts").eqNullSafe(F.col("before")))
    return changed.select("ListingKey", F.col("month").alias("valid_from"),
                          F.lead("month").over(in_order).alias("valid_to"), "facts.*")


def as_known_in(versions: DataFrame, month: str) -> DataFrame:
    """The listings as known in ``month`` (``yyyy-MM``): one row for each that was reported by then."""
    return versions.where((F.col("valid_from") <= month) & (F.col("valid_to").isNull() | (F.col("valid_to") > month)))


def write_versions(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the versions of all listings that any feed reports to ``path`` and read them back."""
    reports = (monthly_reports(tables.sold_restatements(spark, root), 3, "StandardStatus")
               .union(monthly_reports(tables.sold_extracts(spark, root), 2, "MlsStatus"))
               .union(monthly_reports(tables.listing_extracts(spark, root), 1, "MlsStatus")))
    versions = listing_versions_of(reports)
    versions.write.mode("overwrite").parquet(path)
    return spark.read.schema(versions.schema).parquet(path)


def listing_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every listing with the months it was valid."""
    return write_versions(spark, root, run_folder(spark, "listing_versions"))
