"""Which columns of a table determine others, allowing for a share of exceptions.

Column pairs are first measured by what the counts of single columns say about them, which rules
out most: a column of five values cannot determine one of a thousand. Only the remaining pairs are
counted, in one pass that combines equal pairs of values before it shuffles them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.operators.materialize import materialized

#: Share of the rows without the dependent's most frequent value that may be exceptions.
TOLERANCE = 0.1


def dependencies(df: DataFrame, columns: Sequence[str], tolerance: float = TOLERANCE) -> DataFrame:
    """``determinant``, ``dependent``, ``rows`` and ``exceptions`` of each pair of columns where the
    first determines the second.

    Only ``rows`` with both values count. ``exceptions`` is the fewest of them to take away so that
    every value of the determinant has one value of the dependent. A determinant has at most half as
    many values as rows, and a dependent has two at least. Values are compared by 64-bit hashes.
    """
    hashed = materialized(df.select(F.array(*[F.when(F.col(c).isNotNull(), F.xxhash64(c)) for c in columns]).alias("v")),
                          "dependencies")
    numbers = possible_pairs(hashed, len(columns), tolerance)
    schema = "determinant string, dependent string, rows long, exceptions long"
    if not numbers:
        return df.sparkSession.createDataFrame([], schema)
    counts = materialized(_pair_values(hashed, numbers).groupBy("a", "b", "p", "q").agg(F.count("*").alias("n")), "dependencies")
    both_ways = counts.unionByName(counts.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("q").alias("p"),
                                                 F.col("p").alias("q"), "n"))
    sides = materialized(both_ways.groupBy("a", "b", "p").agg(F.sum("n").alias("n"), F.max("n").alias("kept"))
                         .groupBy("a", "b").agg(F.sum("n").alias("rows"), F.count("*").alias("values"),
                                                F.max("n").alias("mode"), F.sum("kept").alias("kept")), "dependencies")
    dependent = sides.select(F.col("a").alias("b"), F.col("b").alias("a"), F.col("values").alias("outcomes"),
                             F.col("mode").alias("usual"))
    name = lambda c: F.element_at(F.array(*map(F.lit, columns)), F.col(c) + 1)
    exceptions = F.col("rows") - F.col("kept")
    return (sides.join(dependent, ["a", "b"])
            .where((2 * F.col("values") <= F.col("rows")) & (F.col("outcomes") >= 2)
                   & (exceptions <= tolerance * (F.col("rows") - F.col("usual"))))
            .select(name("a").alias("determinant"), name("b").alias("dependent"), "rows", exceptions.alias("exceptions")))


def _pair_values(hashed: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """One row per row and pair of column numbers (``a``, ``b``) with both values (``p``, ``q``) present."""
    numbers = F.lit([a << 16 | b for a, b in pairs])
    a, b = F.shiftright("pair", 16), F.col("pair").bitwiseAND(0xFFFF)
    return (hashed.select("v", F.explode(numbers).alias("pair"))
            .select(a.alias("a"), b.alias("b"), F.get("v", a).alias("p"), F.get("v", b).alias("q"))
            .where("p IS NOT NULL AND q IS NOT NULL"))


def possible_pairs(hashed: DataFrame, n_columns: int, tolerance: float) -> list[tuple[int, int]]:
    """Pairs of column numbers that may hold a dependency either way, by the counts of single columns.

    Exact bounds: none of the pairs left out is a dependency. The result has at most one entry per pair.
    """
    values = hashed.select(F.posexplode("v").alias("c", "p")).where("p IS NOT NULL").groupBy("c", "p").agg(
        F.count("*").alias("n"))
    # Few counts differ, so a column's values by falling count are summed over few rows.
    steps = materialized(values.groupBy("c", "n").agg(F.count("*").alias("m")), "dependencies")
    falling = Window.partitionBy("c").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, 0)
    top = steps.select("c", "n", F.sum("m").over(falling).alias("values"), F.sum(F.col("n") * F.col("m")).over(falling).alias("rows"))
    per_column = steps.groupBy("c").agg(F.sum(F.col("n") * F.col("m")).alias("rows"), F.sum("m").alias("values"), F.max("n").alias("mode"))
    filled = hashed.groupBy(F.transform("v", lambda p: p.isNotNull()).alias("has")).agg(F.count("*").alias("n"))
    every = F.lit([a << 16 | b for a, b in combinations(range(n_columns), 2)])
    a, b = F.shiftright("pair", 16), F.col("pair").bitwiseAND(0xFFFF)
    shared = (filled.select("has", "n", F.explode(every).alias("pair")).where(F.get("has", a) & F.get("has", b))
              .groupBy("pair").agg(F.sum("n").alias("both")).select(a.alias("a"), b.alias("b"), "both"))
    ways = materialized(shared.unionByName(shared.select(F.col("b").alias("a"), F.col("a").alias("b"), "both")), "dependencies")

    def of(side: str) -> DataFrame:
        return per_column.select(F.col("c").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("rows", "values", "mode")])

    known = ways.join(of("a"), "a").join(of("b"), "b").where(
        (2 * (F.col("a_values") - F.col("a_rows") + F.col("both")) <= F.col("both")) & (F.col("b_values") >= 2))
    # Each determinant value keeps one dependent value, so at most the a_values most frequent are kept.
    reached = top.select(F.col("c").alias("b"), "n", F.col("values").alias("top_values"), F.col("rows").alias("top_rows"))
    sure = F.when(F.col("top_values") >= F.col("a_values"),
                  F.col("top_rows") - F.col("n") * (F.col("top_values") - F.col("a_values")))
    kept = known.join(reached, "b").groupBy("a", "b", "both", "b_rows", "b_mode").agg(
        F.coalesce(F.min(sure), F.col("b_rows")).alias("kept"))
    usual = F.greatest(F.lit(0), F.col("b_mode") - F.col("b_rows") + F.col("both"))
    found = kept.where(F.col("both") - F.col("kept") <= tolerance * (F.col("both") - usual)).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return sorted((r.a, r.b) for r in found.collect())


def exceptions_of(df: DataFrame, found: DataFrame) -> DataFrame:
    """Each determinant value with several dependent values: ``determinant``, ``dependent``,
    ``value``, ``dependent_value`` and the ``rows`` of each.

    ``found`` is what :func:`dependencies` returns, one row per pair of columns.
    """
    pairs = [(r.determinant, r.dependent) for r in found.where("exceptions > 0").select("determinant", "dependent").collect()]
    entry: list[Column] = [F.struct(F.lit(a).alias("determinant"), F.lit(b).alias("dependent")) for a, b in pairs]
    values = F.create_map(*[x for c in sorted({c for p in pairs for c in p}) for x in (F.lit(c), F.col(c))]) if pairs else F.create_map()
    pair_type = "array<struct<determinant:string,dependent:string>>"
    rows = (df.select(values.cast("map<string,string>").alias("v"), F.explode(F.array(*entry).cast(pair_type)).alias("pair"))
            .select("pair.*", F.try_element_at("v", F.col("pair.determinant")).alias("value"),
                    F.try_element_at("v", F.col("pair.dependent")).alias("dependent_value"))
            .where("value IS NOT NULL AND dependent_value IS NOT NULL"))
    key = ["determinant", "dependent", "value"]
    counts = materialized(rows.groupBy(*key, "dependent_value").agg(F.count("*").alias("rows")), "dependencies")
    several = counts.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return counts.join(several, key).select(*key, "dependent_value", "rows")
