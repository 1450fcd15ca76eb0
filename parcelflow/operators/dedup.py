"""Keyed deduplication and repeat detection.

"Latest record per key" is an aggregate of ``max(struct(order keys..., row))`` rather
than a window ranking: the aggregate combines on each partition before the shuffle, so a
key that holds a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column],
                   count_col: str | None = "copies") -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple; ties take any row.

    ``order`` entries are compared left to right (use ``col.isNotNull()`` before a value to
    put nulls last). ``count_col`` counts the input rows of the key.
    """
    payload = [c for c in df.columns if c != key]
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                          *[F.col(c) for c in payload])).alias("_best")
    aggs = [best] + ([F.count(F.lit(1)).alias(count_col)] if count_col else [])
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_best.{c}").alias(c) for c in payload]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)


def exact_repeats(df: DataFrame, count_col: str = "occurrences") -> DataFrame:
    """Distinct whole rows (nulls equal) with their number of occurrences, only those > 1."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def duplicate_keys(df: DataFrame, key: str, file_col: str) -> DataFrame:
    """Keys with more than one row: ``rows``, distinct ``files``, distinct whole-row
    ``distinct_versions`` and whether all copies are ``identical``.

    Keys are counted first, so whole rows are compared, and shuffled, only for keys that repeat.
    Every stage combines map-side and none holds all copies of a key in memory.
    """
    repeated = (df.groupBy(F.col(key).alias("_repeated")).agg(F.count(F.lit(1)).alias("_n"))
                .where("_n > 1").select("_repeated"))
    versions = df.join(repeated, F.col(key).eqNullSafe(F.col("_repeated")), "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_file = versions.groupBy(key, file_col).agg(F.sum("_n").alias("_rows"),
                                                   F.count(F.lit(1)).alias("_versions"))
    per_key = per_file.groupBy(key).agg(F.sum("_rows").alias("rows"),
                                        F.count(F.lit(1)).alias("files"),
                                        F.sum("_versions").alias("distinct_versions"))
    return per_key.select(key, F.col("rows").cast("bigint"), F.col("files").cast("bigint"),
                          F.col("distinct_versions").cast("bigint"),
                          (F.col("distinct_versions") == 1).alias("identical"))
