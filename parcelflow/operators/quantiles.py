"""Exact percentiles that scale with skewed groups.

Spark's ``percentile`` is exact, but it merges a group's whole map of distinct values in
one task, so a group holding a large share of rows with mostly distinct values (price per
square foot in one busy month) needs that many map entries in one place. This operator
gets the same answer (linear interpolation between order statistics) in two passes:

1. Equal values of a group are counted once, the only pass over the rows. The counts make a
   histogram per group over log-scale buckets (64 per factor of two, so a bucket spans
   about 1% of value). Each group's histogram is small; its running counts tell which
   bucket holds each order statistic the percentiles need.
2. Only the counts in those buckets are kept and ranked within the bucket, which gives the
   values at the needed ranks.

Every shuffle is keyed by (group, value) or (group, bucket) and holds counts, so neither a hot
group nor a common value lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_OCTAVE = 64


def _bucket(v: Column) -> Column:
    """A bucket number that never decreases as ``v`` grows (log scale, sign-aware)."""
    mag = F.floor((F.log2(F.abs(v)) + F.lit(1100)) * BUCKETS_PER_OCTAVE) + 1
    return F.when(v == 0, F.lit(0)).when(v > 0, mag).otherwise(-mag).cast("bigint")


def group_percentiles(df: DataFrame, keys: Sequence[str], specs: dict[str, tuple[Column, float]]) -> DataFrame:
    """``keys`` plus one double per ``specs`` entry ``name -> (value, p)``: the exact
    percentile ``p`` of the non-null values, linearly interpolated (as ``percentile``).

    Specs over the same value share one histogram; all values run as one pipeline with
    the value's slot as an extra key. A group whose values are all null gets no row here
    (callers left-join onto their aggregate). Null keys form a group of their own.
    """
    keys = list(keys)
    names = list(specs)
    slots: dict[str, int] = {}
    values = []
    for n in names:
        label = str(specs[n][0])
        if label not in slots:
            slots[label] = len(values)
            values.append(specs[n][0])
    wanted = [(i, slots[str(specs[n][0])], float(specs[n][1])) for i, n in enumerate(names)]
    long = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(j).alias("_s"), v.cast("double").alias("_v")) for j, v in enumerate(values)
    ])).alias("_e")).select(*keys, "_e._s", "_e._v")
    out = _percentiles(long.where(F.col("_v").isNotNull()), keys, wanted)
    return out.groupBy(*keys).agg(*[F.max(F.when(F.col("_q") == i, F.col("_pct"))).alias(n)
                                    for i, n in enumerate(names)])


def join_on_keys(a: DataFrame, b: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join two per-group results on their keys with null keys matching each other."""
    keys = list(keys)
    other = [c for c in b.columns if c not in keys]
    b = b.select(*[F.col(k).alias(f"_j{i}") for i, k in enumerate(keys)], *other)
    cond = [F.col(k).eqNullSafe(F.col(f"_j{i}")) for i, k in enumerate(keys)]
    joined = a.join(b, cond, how)
    return joined.select(*[F.coalesce(F.col(k), F.col(f"_j{i}")).alias(k) for i, k in enumerate(keys)],
                         *[c for c in a.columns if c not in keys], *other)


def aggregate_with_percentiles(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                               specs: dict[str, tuple[Column, float]]) -> DataFrame:
    """``df.groupBy(keys).agg(aggs)`` plus the exact percentiles of ``specs`` per group.

    With no keys the whole table is one group, which has its row even if the table is empty.
    """
    if keys:
        return join_on_keys(df.groupBy(*keys).agg(*aggs), group_percentiles(df, keys, specs), keys)
    base = df.agg(*aggs).withColumn("_all", F.lit(1))
    return join_on_keys(base, group_percentiles(df.withColumn("_all", F.lit(1)), ["_all"], specs),
                        ["_all"]).drop("_all")


def _percentiles(vals: DataFrame, keys: list[str], wanted: list[tuple[int, int, float]]) -> DataFrame:
    """``keys``, ``_q`` (spec number) and ``_pct`` from non-null ``_v`` in value slots ``_s``.

    ``wanted`` lists (spec number, slot, p).
    """
    gkeys = keys + ["_s"]
    counts = (vals.groupBy(*gkeys, "_v").agg(F.count(F.lit(1)).alias("_k"))
              .withColumn("_b", _bucket(F.col("_v"))))
    gw = Window.partitionBy(*gkeys)
    hist = counts.groupBy(*gkeys, "_b").agg(F.sum("_k").alias("_c"))
    hist = (hist.withColumn("_end", F.sum("_c").over(gw.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_n", F.sum("_c").over(gw)))
    spec_list = F.array(*[F.struct(F.lit(q).alias("q"), F.lit(slot).alias("s"), F.lit(p).alias("p"))
                          for q, slot, p in wanted])
    mine = F.filter(spec_list, lambda x: x["s"] == F.col("_s"))
    per_spec = hist.select(*gkeys, "_b", "_c", "_end", "_n", F.explode(mine).alias("_w"))
    h = (F.col("_n") - 1) * F.col("_w.p")
    ranks = F.array(F.floor(h).cast("bigint"), F.ceil(h).cast("bigint"))
    targets = (per_spec.select(*gkeys, "_b", "_c", "_end", "_n", F.col("_w.q").alias("_q"),
                               F.col("_w.p").alias("_p"), F.posexplode(ranks).alias("_side", "_rank"))
               .where((F.col("_rank") >= F.col("_end") - F.col("_c")) & (F.col("_rank") < F.col("_end")))
               .select(*[F.col(k).alias(f"_t{i}") for i, k in enumerate(gkeys)], F.col("_b").alias("_tb"),
                       "_q", "_p", "_side", (F.col("_rank") - (F.col("_end") - F.col("_c"))).alias("_r"), "_n"))
    wanted_buckets = targets.select(*[f"_t{i}" for i in range(len(gkeys))], "_tb").distinct()
    key_match = [F.col(k).eqNullSafe(F.col(f"_t{i}")) for i, k in enumerate(gkeys)] + [F.col("_b") == F.col("_tb")]
    near = counts.join(wanted_buckets, key_match, "left_semi")
    bw = Window.partitionBy(*gkeys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = near.withColumn("_to", F.sum("_k").over(bw))
    pick = key_match + [F.col("_r") >= F.col("_to") - F.col("_k"), F.col("_r") < F.col("_to")]
    chosen = ranked.join(targets, pick).select(*keys, "_q", "_p", "_side", "_n", "_v")
    per_spec_value = chosen.groupBy(*keys, "_q").agg(
        F.max("_n").alias("_n"), F.max("_p").alias("_p"),
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_hi"))
    h = (F.col("_n") - 1) * F.col("_p")
    frac = h - F.floor(h)
    return per_spec_value.select(*keys, "_q", (F.col("_lo") + frac * (F.col("_hi") - F.col("_lo"))).alias("_pct"))
