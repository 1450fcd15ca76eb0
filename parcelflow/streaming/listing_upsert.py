"""Keep the current listing table up to date as listing files stream in.

Each micro-batch is folded into a keyed table by listing key (the latest file month
wins). The streaming checkpoint records which files were read; the table's ledger
records which batches were merged, so a batch replayed after a crash is skipped and a
restart neither loses nor doubles a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions import file_month
from parcelflow.functions.sql import ident
from parcelflow.functions.text import strip_sql
from parcelflow.operators.upsert import KeyedTable
from parcelflow.plans.listings import type_listings

STATUS_COLUMNS = ("ListingKey", "source_file", "MlsStatus", "ListingContractDate", "ListPrice", "copies")


def status_rows(listed: DataFrame) -> DataFrame:
    """Typed listing rows reduced to the status columns plus the file month they order by."""
    typed = type_listings(listed, as_is=["MlsStatus"])
    return typed.select("ListingKey", file_month("source_file").alias("_file_month"), "source_file",
                        F.expr(strip_sql(ident("MlsStatus"))).alias("MlsStatus"),
                        "ListingContractDate", "ListPrice")


def table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, "ListingKey",
                      ["_file_month", "source_file", "MlsStatus", "ListingContractDate", "ListPrice"])


def start(spark: SparkSession, landing: str, checkpoint: str, table_root: str,
          files_per_trigger: int = 8, available_now: bool = True):
    schema = spark.read.parquet(landing).schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing))
    current = table(spark, table_root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Batches count from 0 in every new checkpoint, whose own id tells them apart.
        stream_id = spark.read.json(f"{checkpoint}/metadata").first()["id"]
        current.merge(status_rows(batch), f"batch-{stream_id}-{batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_status(spark: SparkSession, table_root: str) -> DataFrame:
    cur = table(spark, table_root).current()
    return cur.select(*STATUS_COLUMNS)


def run(spark: SparkSession, landing: str, checkpoint: str, table_root: str,
        files_per_trigger: int = 8) -> DataFrame:
    start(spark, landing, checkpoint, table_root, files_per_trigger).awaitTermination()
    return current_status(spark, table_root)
