"""Dependencies between columns, on made-up rows and against plain pandas."""

import os
from itertools import permutations

import numpy as np
import pandas as pd

from parcelflow.operators import dependencies as operator
from parcelflow.plans import column_rules
from parcelflow.plans.sold import sold_typed


def by_counting(table, tolerance=0.1):
    found = set()
    for a, b in permutations(table.columns, 2):
        both = table[[a, b]].dropna()
        sizes = both.value_counts()
        if not len(both) or both[b].nunique() < 2 or 2 * both[a].nunique() > len(both):
            continue
        exceptions = len(both) - sizes.groupby(level=0).max().sum()
        if exceptions <= tolerance * (len(both) - both[b].value_counts().max()):
            found.add((a, b, len(both), int(exceptions)))
    return found


def test_made_up_columns(spark):
    rng = np.random.default_rng(3)
    code = rng.integers(0, 40, 2000)
    table = pd.DataFrame({"code": code, "city": code // 4, "loose": np.where(rng.random(2000) < 0.05, 99, code // 8),
                          "same": 1, "key": np.arange(2000), "random": rng.integers(0, 5, 2000),
                          "none": None, "rare": np.where(rng.random(2000) < 0.02, code, None)}).astype(object)
    table = table.map(lambda v: None if v is None else str(v))
    table.loc[rng.random(2000) < 0.3, "city"] = None
    df = spark.createDataFrame(table.values.tolist(), ", ".join(f"{c} string" for c in table))
    found = {tuple(r) for r in operator.dependencies(df, df.columns).collect()}
    assert found == by_counting(table)
    assert {("code", "city"), ("code", "loose")} <= {f[:2] for f in found}


def test_exceptions_name_the_values(spark):
    df = spark.createDataFrame([("1", "a")] * 3 + [("1", "b"), ("2", "b"), ("2", None), (None, "a")], "code string, city string")
    found = spark.createDataFrame([("code", "city", 5, 1)], "determinant string, dependent string, rows long, exceptions long")
    assert {tuple(r) for r in operator.exceptions_of(df, found).collect()} == {
        ("code", "city", "1", "a", 3), ("code", "city", "1", "b", 1)}
    assert operator.exceptions_of(df, found.where("false")).count() == 0


def test_no_rows(spark):
    df = spark.createDataFrame([], "a string, b string")
    assert operator.dependencies(df, df.columns).collect() == []


def test_sold_history(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    found = {tuple(r) for r in column_rules.column_dependencies_job(spark, root, scratch).collect()}
    texts = column_rules.comparable_texts(sold_typed(spark, root)).toPandas()
    assert found == by_counting(texts.astype(object).where(texts.notna(), None))
    listed = spark.read.parquet(f"{scratch}/exceptions").select("determinant", "dependent").distinct()
    assert {tuple(r) for r in listed.collect()} == {f[:2] for f in found if f[3]}
