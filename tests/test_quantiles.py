"""The bucketed exact percentile against Spark's own exact percentile."""

import random

from pyspark.sql import functions as F

from parcelflow.operators.quantiles import aggregate_with_percentiles, group_percentiles

PS = {"p0": 0.0, "p1": 0.01, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p100": 1.0}


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= 1e-9 * max(1.0, abs(b)))


def test_matches_percentile_with_skew_ties_signs_and_null_keys(spark):
    rng = random.Random(5)
    # One hot group holding most rows, repeated values, zeros, negatives, huge and tiny values.
    rows = [("hot", rng.choice([0.0, -3.5, 7.0, 1e-300, -1e300, round(rng.uniform(-1e6, 1e6), 3)]))
            for _ in range(4000)]
    rows += [(rng.choice(["a", "b", None]), rng.choice([None, 2.0, rng.uniform(0, 10)])) for _ in range(500)]
    rows += [("single", 42.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    specs = {n: (F.col("v"), p) for n, p in PS.items()}
    got = {r.g: r for r in aggregate_with_percentiles(df, ["g"], [F.count("*").alias("rows")], specs).collect()}
    want = {r.g: r for r in df.groupBy("g").agg(*[F.percentile("v", p).alias(n) for n, p in PS.items()]).collect()}
    assert set(got) == set(want)
    for g in want:
        for n in PS:
            assert close(got[g][n], want[g][n]), (g, n, got[g][n], want[g][n])


def test_whole_table_and_several_values(spark):
    df = spark.createDataFrame([(float(i), float(i % 7)) for i in range(1, 101)] + [(None, 3.0)], "a double, b double")
    got = aggregate_with_percentiles(df, [], [F.count("*").alias("n")],
                                     {"a50": (F.col("a"), 0.5), "b75": (F.col("b"), 0.75)}).first()
    want = df.agg(F.percentile("a", 0.5), F.percentile("b", 0.75)).first()
    assert got.n == 101 and close(got.a50, want[0]) and close(got.b75, want[1])


def test_groups_without_values_are_absent_from_the_raw_result(spark):
    df = spark.createDataFrame([("x", None), ("y", 1.0)], "g string, v double")
    assert [r.g for r in group_percentiles(df, ["g"], {"m": (F.col("v"), 0.5)}).collect()] == ["y"]
