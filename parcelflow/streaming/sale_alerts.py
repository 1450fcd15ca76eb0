"""Alerts for listings that have sold, while listing files and sold files both arrive.

A sale matches a listing of its key when its file is from SALE_BEFORE months older to SALE_AFTER months
newer than the listing's. Both streams carry their file month as event time, so rows that can no longer
match leave the state, and the state stays as large as the months that are still open. Either stream may run
ahead: what it brings waits for the other one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions import file_month
from parcelflow.operators.typing import typed_column

SALE_BEFORE, SALE_AFTER = 2, 36
#: A batch without rows would copy all open listings and sales only to drop some, which the next batch with
#: rows does as well; and only their latest version stays in memory.
SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false",
            "spark.sql.streaming.maxBatchesToRetainInMemory": "1"}
ALERT_SCHEMA = ("ListingKey bigint, ListPrice double, CloseDate date, ClosePrice double, "
                "listed_at timestamp, sold_at timestamp")


def month_as_time(source_file: str) -> Column:
    """The file month as an event time with one day per month, so that a number of months is always the
    same interval."""
    month = file_month(source_file).cast("int")
    return F.timestamp_seconds((F.floor(month / 100) * 12 + month % 100 - 1) * 86400)


def month_of_time(time: Column) -> Column:
    """``yyyy-MM`` of an event time."""
    number = F.floor(F.unix_seconds(time) / 86400)
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def arriving(spark: SparkSession, landing: str, files_per_trigger: int) -> DataFrame:
    schema = spark.read.parquet(landing).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def matches(listed: DataFrame, sold: DataFrame) -> DataFrame:
    """Listings joined with their sales. Files of a stream must arrive in month order; one day of the event
    time lets a month come in several files."""
    listings = listed.select("ListingKey", typed_column("ListPrice", "double"),
                             month_as_time("source_file").alias("listed_at")).withWatermark("listed_at", "1 day")
    sales = sold.select(F.col("ListingKey").alias("sold_key"), typed_column("CloseDate", "date"),
                        typed_column("ClosePrice", "double"),
                        month_as_time("source_file").alias("sold_at")).withWatermark("sold_at", "1 day")
    return listings.join(sales, F.expr(
        f"ListingKey = sold_key AND sold_at >= listed_at - INTERVAL {SALE_BEFORE} DAYS "
        f"AND sold_at <= listed_at + INTERVAL {SALE_AFTER} DAYS")).drop("sold_key")


def start(spark: SparkSession, listed_landing: str, sold_landing: str, checkpoint: str, out: str,
          files_per_trigger: int = 8, available_now: bool = True):
    """Write matches to ``out``. The checkpoint and the log of written files let a stopped stream go on
    without a lost or doubled match."""
    found = matches(arriving(spark, listed_landing, files_per_trigger), arriving(spark, sold_landing, files_per_trigger))
    writer = found.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    # A query keeps the settings that its session has when it starts.
    before = {name: spark.conf.get(name) for name in SETTINGS}
    try:
        for name, value in SETTINGS.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def alerts(spark: SparkSession, out: str) -> DataFrame:
    """One alert for each listing, list price and sale, in the first month in which both were known; rows
    that were sent again raise no second one."""
    found = spark.read.schema(ALERT_SCHEMA).parquet(out)
    sale = ["ListingKey", "ListPrice", "CloseDate", "ClosePrice"]
    first = found.groupBy(*sale).agg(F.min(F.greatest("listed_at", "sold_at")).alias("known_at"))
    return first.select(*sale, month_of_time(F.col("known_at")).alias("alert_month"),
                        F.try_divide("ClosePrice", "ListPrice").alias("sale_to_list"))


def run(spark: SparkSession, listed_landing: str, sold_landing: str, checkpoint: str, out: str,
        files_per_trigger: int = 8) -> DataFrame:
    start(spark, listed_landing, sold_landing, checkpoint, out, files_per_trigger).awaitTermination()
    return alerts(spark, out)
