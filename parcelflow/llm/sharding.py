"""Put a corpus into shards in random order with a two-pass external shuffle.

The first pass scatters the rows with seeded hashes into buckets small enough for memory. The
second shuffles each bucket (Fisher-Yates, Spark's ``shuffle``) and numbers its rows, so that a
shard read from slot 0 on is a random order of its rows. No step sorts the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcelflow.llm.common import documents, written

N_SHARDS = 40
ROW_BYTES = 16
BUCKET_BYTES = 32 << 20
SEED = 20240607


def shard_of(key: Column, n_shards: int, seed: int = SEED) -> Column:
    """The shard whose seeded hash with ``key`` is largest.

    Only the key and the shard count decide, and one more shard takes rows from all others but
    moves none between them. Null keys share one shard.
    """
    draws = [F.struct(F.xxhash64(key, F.lit(seed + s)).alias("draw"), F.lit(s).alias("shard"))
             for s in range(n_shards)]
    return F.array_max(F.array(*draws))["shard"]


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus a fixed cost per row; a null text has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def in_buckets(docs: DataFrame, n_shards: int, key: str = "doc_id", text: str = "text",
               bucket_bytes: int = BUCKET_BYTES, seed: int = SEED) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its ``shard``, ``bucket`` and ``part`` of the bucket.

    Each shard has buckets for its own size, chosen by key and text, so rows that share a key or
    have none are spread. Copies of one text still meet in a bucket; a bucket that they fill beyond
    twice ``bucket_bytes`` is split by the place where each row was read. The rows are written with
    that place, so a task that runs again splits them the same way.
    """
    rows = written(docs.select(
        shard_of(F.col(key), n_shards, seed).alias("shard"), F.xxhash64(F.lit(seed), key, text).alias("order"),
        F.monotonically_increasing_id().alias("place"), text_bytes(F.col(text)).alias("size"),
        F.struct(*[docs[c] for c in docs.columns]).alias("row")), "shards")
    fills = lambda size: F.ceil(F.sum(size) / bucket_bytes)
    n_buckets = rows.groupBy("shard").agg(fills("size").alias("n_buckets"))
    rows = (rows.join(F.broadcast(n_buckets), "shard")
            .withColumn("bucket", F.pmod("order", "n_buckets")).drop("n_buckets"))
    large = (rows.groupBy("shard", "bucket").agg(fills("size").alias("n_parts")).where("n_parts > 2"))
    part = F.pmod(F.xxhash64("place"), F.coalesce("n_parts", F.lit(1)))
    return rows.join(F.broadcast(large), ["shard", "bucket"], "left").withColumn("part", part).drop("n_parts")


def shard_documents(docs: DataFrame, n_shards: int, key: str = "doc_id", text: str = "text",
                    bucket_bytes: int = BUCKET_BYTES, seed: int = SEED) -> DataFrame:
    """Every row of ``docs`` with its ``shard`` (int) and its ``slot`` (long) in the shard.

    Slots run from 0 without gaps in each shard. Input columns named ``shard`` or ``slot`` are
    replaced. Rows with a null key or a null text are placed like any other; rows that repeat a key
    share its shard. An empty table gives an empty result.
    """
    rows = in_buckets(docs.drop("shard", "slot"), n_shards, key, text, bucket_bytes, seed)
    bucket = ["shard", "bucket", "part"]
    before = F.sum("n").over(W.partitionBy("shard").orderBy("bucket", "part")) - F.col("n")
    first_slots = rows.groupBy(*bucket).agg(F.count("*").alias("n")).select(*bucket, before.alias("first"))
    # A fixed order before the shuffle lets a task that runs again give the same slots.
    scattered = (rows.select(*bucket, "order", "place", "row").repartition(*bucket)
                 .sortWithinPartitions(*bucket, "order", "place"))
    shuffled = (scattered.groupBy(*bucket).agg(F.collect_list("row").alias("rows"))
                .join(first_slots, bucket)
                .select("shard", "first", F.shuffle("rows", F.lit(seed)).alias("rows")))
    return (shuffled.select("shard", "first", F.posexplode("rows").alias("at", "row"))
            .select("row.*", "shard", (F.col("first") + F.col("at")).alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder under ``path``, rows in slot order within a file."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Where each document goes: its shard, its slot there, and its shard if there were one more."""
    sharded = shard_documents(documents(spark, root), N_SHARDS)
    return sharded.select(
        "doc_id", text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "slot", shard_of(F.col("doc_id"), N_SHARDS + 1).alias("grown_shard"))
