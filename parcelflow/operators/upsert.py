"""A keyed current-state table maintained by upserts, safe to rerun and to restart.

The table is a series of Parquet deltas ``<root>/v=<n>`` plus a ledger of commits
``<root>/_ledger``. A merge reduces only the new rows, with the same
``max(struct(order..., row))`` aggregate as :func:`latest_per_key`, writes them as delta
``n + 1`` and only then appends its ledger row, so its cost follows the new rows and not the
table. Readers fold all committed deltas; :meth:`KeyedTable.compact` folds them into one from
time to time. A merge whose commit id is already in the ledger does nothing, and a crash
between the two writes leaves an uncommitted delta that the retry overwrites, so every batch
lands exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

#: ``first_version``: the oldest delta that the table consists of since this commit.
LEDGER_SCHEMA = "version bigint, commit_id string, first_version bigint, committed_at timestamp"


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, key: str, order: Sequence[str],
                 count_col: str = "copies"):
        """``order``: payload columns compared left to right to pick the winning row."""
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.order, self.count_col = list(order), count_col

    def ledger(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.root}/_ledger")
        except AnalysisException:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def committed(self) -> dict[str, int]:
        """Commit ids already merged, with their versions (a few rows per merged batch)."""
        return {r["commit_id"]: r["version"] for r in self.ledger().collect()}

    def _deltas(self) -> list[str]:
        """Paths of the committed deltas that make up the table."""
        ledger = self.ledger().select("version", "first_version").distinct().collect()
        first = max((r.first_version for r in ledger), default=0)
        return [f"{self.root}/v={v}" for v in sorted({r.version for r in ledger}) if v >= first]

    def current(self) -> DataFrame | None:
        """One row per key, or None before the first merge."""
        paths = self._deltas()
        if not paths:
            return None
        rows = self.spark.read.parquet(*paths)
        return rows if len(paths) == 1 else self._folded(rows)

    def merge(self, updates: DataFrame, commit_ids: str | Sequence[str]) -> bool:
        """Upsert ``updates`` (one row per input record, ``count_col`` optional) as the
        commits ``commit_ids`` (for example the months the rows come from). Returns False,
        changing nothing, when those commits were all merged before.

        Several pending commits may be merged at once: the fold is associative, so the
        result equals merging them one after another.
        """
        ids = [commit_ids] if isinstance(commit_ids, str) else list(commit_ids)
        done = self.committed()
        if all(i in done for i in ids):
            return False
        if any(i in done for i in ids):
            raise ValueError("a merge must not mix merged and pending commits")
        if self.count_col not in updates.columns:
            updates = updates.withColumn(self.count_col, F.lit(1).cast("bigint"))
        self._commit(updates, ids, max(done.values(), default=-1) + 1, first=0)
        return True

    def compact(self) -> None:
        """Fold all deltas into one, so that later reads have less to fold.

        The old deltas stay on disk for readers that started before.
        """
        paths = self._deltas()
        if len(paths) > 1:
            version = max(self.committed().values()) + 1
            self._commit(self.spark.read.parquet(*paths), [f"compaction-{uuid.uuid4().hex}"], version, first=version)

    def _folded(self, rows: DataFrame) -> DataFrame:
        return fold_latest(rows, self.key, [F.col(c) for c in self.order], self.count_col)

    def _commit(self, rows: DataFrame, ids: Sequence[str], version: int, first: int) -> None:
        self._folded(rows).write.mode("overwrite").parquet(f"{self.root}/v={version}")
        (self.spark.range(0, 1, 1, 1)
         .select(F.lit(version).cast("bigint").alias("version"), F.explode(F.array(*map(F.lit, ids))).alias("commit_id"),
                 F.lit(first).cast("bigint").alias("first_version"), F.current_timestamp().alias("committed_at"))
         .write.mode("append").parquet(f"{self.root}/_ledger"))


def fold_latest(rows: DataFrame, key: str, order: Sequence[Column], count_col: str) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple; ``count_col`` summed."""
    payload = [c for c in rows.columns if c not in (key, count_col)]
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                          *[F.col(c) for c in payload])).alias("_best")
    out = rows.groupBy(key).agg(best, F.sum(count_col).cast("bigint").alias(count_col))
    return out.select(key, *[F.col(f"_best.{c}").alias(c) for c in payload], count_col)
