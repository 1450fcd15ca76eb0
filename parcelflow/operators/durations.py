"""Durations: the share still going after a time, and spells that belong together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survival_curve(df: DataFrame, by: Sequence[str], days: str, ended: str, out: str) -> DataFrame:
    """The product-limit estimate: the share ``out`` that lasts longer than each number of ``days``.

    A row with ``ended`` false was still going when it was last seen: it counts among those ``at_risk`` up to
    its ``days`` and never as ended. One row per ``by`` and number of days on which some ended. Rows
    are counted per day first, so the running totals run over days, never over rows.
    """
    by = list(by)
    per_day = df.groupBy(*by, days).agg(F.count(F.lit(1)).alias("_all"), F.count_if(ended).alias(ended))
    later = Window.partitionBy(*by).orderBy(F.desc(days))
    earlier = Window.partitionBy(*by).orderBy(days)
    counted = per_day.withColumn("at_risk", F.sum("_all").over(later)).where(F.col(ended) > 0)
    return counted.withColumn(out, F.product(1 - F.col(ended) / F.col("at_risk")).over(earlier)).select(
        *by, days, "at_risk", ended, out)


def joined_spells(df: DataFrame, by: Sequence[str], start: str, end: str, gap_days: int, count: str) -> DataFrame:
    """Spells of a key that overlap, or follow within ``gap_days``, as one, with their number.

    ``start`` is never null; a null ``end`` is a spell that still runs. A key's spells are put in order in one
    task, so keys should have few.
    """
    by = list(by)
    far = F.lit("9999-12-31").cast("date")
    in_order = Window.partitionBy(*by).orderBy(start, "_end")
    before = F.max("_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.datediff(start, before) > gap_days, F.lit(True))
    numbered = (df.withColumn("_end", F.coalesce(end, far)).withColumn("_begins", begins.cast("int"))
                .withColumn("_spell", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    last = F.max("_end")
    return numbered.groupBy(*by, "_spell").agg(
        F.min(start).alias(start), F.when(last != far, last).alias(end), F.count(F.lit(1)).alias(count)).drop("_spell")
