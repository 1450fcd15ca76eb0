"""Reading the landed Parquet tables of the listing service by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOLD = "sold_extracts"
RESTATED = "sold_restatements"
LISTED = "listing_extracts"
PAGES = "api_pages"
RATES = "rate_observations"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def sold_extracts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SOLD)


def sold_restatements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RESTATED)


def listing_extracts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LISTED)


def api_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PAGES)


def rate_observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RATES)
