"""Running closed-sale counts and volume by close month as sold files stream in.

A sale is counted in the month it closed, whatever file reports it, so late-reported
sales raise earlier months. The aggregation state lives in the streaming checkpoint: a
stopped query restarted on the same checkpoint resumes without losing or recounting a
file. Each trigger rewrites the result table from the complete state (an idempotent
overwrite, so a replayed trigger changes nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions import parse_date, parse_money


def counts_by_close_month(sold: DataFrame) -> DataFrame:
    """Sales and summed close price per close month (``unknown`` when the date is unreadable)."""
    month = F.coalesce(F.date_format(parse_date("CloseDate"), "yyyy-MM"), F.lit("unknown"))
    return sold.groupBy(month.alias("close_month")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum(parse_money("ClosePrice")).alias("volume"))


def start(spark: SparkSession, landing: str, checkpoint: str, result: str,
          files_per_trigger: int = 8, available_now: bool = True):
    """Start the stream over Parquet sold files in ``landing``; returns the query handle."""
    schema = spark.read.parquet(landing).schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    writer = (counts_by_close_month(stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run(spark: SparkSession, landing: str, checkpoint: str, result: str,
        files_per_trigger: int = 8) -> DataFrame:
    """Process every file that has landed, then return the current counts."""
    q = start(spark, landing, checkpoint, result, files_per_trigger)
    q.awaitTermination()
    return spark.read.parquet(result)
