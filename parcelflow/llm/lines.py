"""Remove lines that many sites repeat, such as menus and notices.

A HyperLogLog sketch per line counts the distinct sites that show it. Sketches merge by
aggregation, so a line shown everywhere costs no more than a rare one. Where the estimate is near
the threshold, the line's sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.common import documents, written

MIN_SITES = 5
#: The sketch's relative error is about 1.04 / 2**(SKETCH_BITS / 2), 1.6% here.
SKETCH_BITS = 12
#: Estimates within this share of the threshold are settled by exact counts: over six errors.
NEAR = 0.1


def _line_hash(line: Column) -> Column:
    """Two hashes of a line without outer blanks, enough to tell lines apart at any size."""
    clean = F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    return F.struct(F.xxhash64(clean).alias("h1"), F.hash(clean, F.lit(7)).alias("h2"))


def _lines(docs: DataFrame, row: Column, text: str, *more: Column) -> DataFrame:
    """One row per line that holds a word."""
    split = docs.select(row.alias("row_hash"), *more, F.posexplode(F.split(text, "\n")).alias("at", "line"))
    return split.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("line", _line_hash(F.col("line")))


def cross_site_lines(lines: DataFrame, min_sites: int = MIN_SITES, near: float = NEAR) -> DataFrame:
    """The ``line`` values that ``min_sites`` distinct non-null ``site`` values show, once each."""
    spread = lines.where("site is not null").groupBy("line").agg(
        F.hll_sketch_agg(F.xxhash64("site"), F.lit(SKETCH_BITS)).alias("sketch"))
    spread = written(spread.select("line", F.hll_sketch_estimate("sketch").alias("sites"))
                     .where(F.col("sites") >= min_sites * (1 - near) - 1), "lines")
    sure = spread.where(F.col("sites") > min_sites * (1 + near) + 1).select("line")
    unsure = spread.where(F.col("sites") <= min_sites * (1 + near) + 1).select("line")
    exact = (lines.join(unsure, "line", "left_semi").select("line", "site").distinct()
             .where("site is not null").groupBy("line").count().where(F.col("count") >= min_sites).select("line"))
    return sure.union(exact)


def drop_cross_site_lines(docs: DataFrame, site: str = "source", key: str = "doc_id", text: str = "text",
                          min_sites: int = MIN_SITES) -> DataFrame:
    """One row per row of ``docs``: the key, ``n_lines``, ``n_removed`` and ``clean_text``.

    A line goes if at least ``min_sites`` sites show it, outer blanks aside. Blank lines stay and
    count as lines; a null text has none and stays null. A null site supports no line but its rows
    are cleaned too. Repeated rows are cleaned alike and all returned. Other columns are not read.
    """
    row = F.xxhash64(key, text)
    light = written(_lines(docs, row, text, F.col(site).alias("site")), "lines")
    common = written(cross_site_lines(light.select("line", "site"), min_sites), "lines")
    gone = (light.join(common, "line", "left_semi").groupBy("row_hash").agg(F.collect_set("at").alias("gone")))
    parts = F.split(text, "\n")
    rows = docs.select(key, text, row.alias("row_hash")).join(gone, "row_hash", "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "gone")
    clean = F.when(F.col("gone").isNull(), F.col(text)).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col("parts"), i)), "\n"))
    return (rows.withColumn("parts", parts)
            .select(key, F.when(F.col(text).isNull(), 0).otherwise(F.size("parts")).cast("long").alias("n_lines"),
                    F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"), clean.alias("clean_text")))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that many sources repeat."""
    return drop_cross_site_lines(documents(spark, root))
