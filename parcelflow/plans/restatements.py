"""Sales that the service sends again with corrections: the corrected history and its price trail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions import file_month
from parcelflow.functions.sql import ident
from parcelflow.functions.text import strip_sql
from parcelflow.operators.typing import typed_column
from parcelflow.plans.history import latest_sales
from parcelflow.session import run_folder
from parcelflow.sources import tables
from parcelflow.sources.reports import write_report

FACTS = ("source_file", "CloseDate", "ClosePrice", "PropertyType", "City")


def not_closed(status: str) -> Column:
    """True unless a status reads closed or sold, whatever its case and outer white space."""
    return F.coalesce(~F.expr(f"lower({strip_sql(ident(status))})").isin("closed", "sold"), F.lit(True))


def latest_facts(raw: DataFrame) -> DataFrame:
    """The latest record of each listing: one struct of its facts, file month and status flag."""
    status = "StandardStatus" if "StandardStatus" in raw.columns else "MlsStatus"
    latest = latest_sales(raw, [*FACTS, status])
    return latest.select("ListingKey", F.struct(
        *FACTS, not_closed(status).alias("sold_status_not_closed_flag"),
        file_month("source_file").alias("file_month")).alias("record"))


def with_restatements(sold: DataFrame, restated: DataFrame) -> DataFrame:
    """One row per listing of either table, from the later of its sale and its restatement.

    A restatement in the sale's own month wins. ``change`` tells whether the sale was
    ``restated``, ``added`` by a restatement, or stands (``none``).
    """
    sales = latest_facts(sold).withColumnRenamed("record", "sale")
    both = sales.join(latest_facts(restated), "ListingKey", "full")
    change = (F.when(F.col("sale").isNull(), "added")
              .when(F.col("record.file_month") >= F.col("sale.file_month"), "restated").otherwise("none"))
    both = both.withColumn("change", change)
    counts = F.when(F.col("change") == "none", F.col("sale")).otherwise(F.col("record"))
    return both.select("ListingKey", "change", counts.alias("r")).select(
        "ListingKey", *[f"r.{c}" for c in FACTS], "change", "r.sold_status_not_closed_flag")


def apply_restatements_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the corrected history and a report of the restated, added and flagged sales.

    Returns the corrected history."""
    corrected = with_restatements(tables.sold_extracts(spark, root), tables.sold_restatements(spark, root))
    corrected.write.mode("overwrite").parquet(f"{out_dir}/sales")
    sales = spark.read.schema(corrected.schema).parquet(f"{out_dir}/sales")
    write_report(sales.agg(F.count_if(F.col("change") == "restated").alias("restated"),
                           F.count_if(F.col("change") == "added").alias("added"),
                           F.count_if("sold_status_not_closed_flag").alias("flagged")), f"{out_dir}/reports/changes")
    return sales


def apply_sold_restatements(spark: SparkSession, root: str) -> DataFrame:
    return apply_restatements_job(spark, root, run_folder(spark, "corrected_sales"))


def sold_price_history(spark: SparkSession, root: str) -> DataFrame:
    """The close price of each listing as each monthly file reported it, and whether it changed.

    Rows are reduced to one per listing and file first, so a listing's window holds one row a file.
    """
    def prices(raw: DataFrame, feed_order: int) -> DataFrame:
        return raw.select("ListingKey", "source_file", typed_column("ClosePrice", "double"),
                          F.lit(feed_order).alias("_feed"))

    reported = prices(tables.sold_extracts(spark, root), 0).unionByName(
        prices(tables.sold_restatements(spark, root), 1))
    per_file = reported.groupBy("ListingKey", "source_file").agg(
        F.max("ClosePrice").alias("ClosePrice"), F.min("_feed").alias("_feed"))
    month = file_month("source_file")
    files = Window.partitionBy("ListingKey").orderBy("file_month", "_feed", "source_file")
    return (per_file
            .withColumn("file_month", F.concat_ws("-", F.substring(month, 1, 4), F.substring(month, 5, 2)))
            .withColumn("previous_price", F.lag("ClosePrice").over(files))
            .withColumn("_first", F.row_number().over(files) == 1)
            .select("ListingKey", "source_file", "file_month", "ClosePrice", "previous_price",
                    (~F.col("_first") & ~F.col("ClosePrice").eqNullSafe(F.col("previous_price"))).alias("price_changed")))
