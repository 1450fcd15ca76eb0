"""Extract records continuously from API pages as they land, into both feeds' extracts.

Each micro-batch parses its pages once and writes two outputs under paths named by the
batch id: the typed records of usable pages and the unusable pages with a reason. A
replayed batch overwrites its own folders, so output is exactly-once together with the
streaming checkpoint. A page fetched twice is resolved when the extract is read: only
records of the first copy (smallest page id) of each page count, even if that copy
arrives after another one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.plans.extracts import in_window
from parcelflow.sources.pages import page_problem, page_records, parse_envelope

EXTRACT_COLUMNS = ("feed", "extract_month", "page_id", "ListingKey", "MlsStatus", "CloseDate",
                   "ClosePrice", "ListPrice", "ListingContractDate")


def bind_output(spark: SparkSession, out_root: str, checkpoint: str) -> None:
    """Tie ``out_root`` to one checkpoint: batch folders are named by batch id, so a second
    query with its own checkpoint would overwrite them. Raise when that is attempted."""
    marker = f"{out_root}/_checkpoint"
    try:
        bound = [r[0] for r in spark.read.text(marker).collect()]
    except Exception:
        bound = []
    if bound and bound[0] != checkpoint:
        raise ValueError(f"{out_root} is written by the stream checkpointed at {bound[0]}")
    if not bound:
        spark.createDataFrame([(checkpoint,)], "value string").coalesce(1).write.mode("overwrite").text(marker)


def start(spark: SparkSession, landing: str, checkpoint: str, out_root: str,
          files_per_trigger: int = 4, available_now: bool = True):
    bind_output(spark, out_root, checkpoint)
    schema = spark.read.parquet(landing).schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing))

    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_envelope(batch).withColumn("reason", page_problem()).drop("body")
        parsed = parsed.persist()
        try:
            # As in the batch extract, a first copy without records still counts as the page.
            usable = parsed.where((F.col("http_status") == 200) & F.col("valid_json"))
            (page_records(usable).write.mode("overwrite")
             .parquet(f"{out_root}/records/batch={batch_id}"))
            (usable.select("page_id", "feed", "window_start", "page_no").write.mode("overwrite")
             .parquet(f"{out_root}/pages/batch={batch_id}"))
            (parsed.where(F.col("reason").isNotNull())
             .select("page_id", "feed", "window_start", "page_no", "reason")
             .write.mode("overwrite").parquet(f"{out_root}/quarantine/batch={batch_id}"))
        finally:
            parsed.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def extracts(spark: SparkSession, out_root: str) -> DataFrame:
    """The monthly extracts of both feeds from everything landed so far."""
    pages = spark.read.parquet(f"{out_root}/pages")
    first = pages.groupBy("feed", "window_start", "page_no").agg(F.min("page_id").alias("page_id"))
    records = spark.read.parquet(f"{out_root}/records").drop("batch")
    kept = records.join(first.select("page_id"), "page_id", "left_semi")
    return in_window(kept).select(
        "feed", F.date_format("window_start", "yyyyMM").alias("extract_month"),
        *[c for c in EXTRACT_COLUMNS if c not in ("feed", "extract_month")])


def quarantined(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/quarantine").drop("batch")


def run(spark: SparkSession, landing: str, checkpoint: str, out_root: str,
        files_per_trigger: int = 4) -> DataFrame:
    start(spark, landing, checkpoint, out_root, files_per_trigger).awaitTermination()
    return extracts(spark, out_root)
