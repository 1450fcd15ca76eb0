"""Upserts and streaming jobs: reruns, restarts and agreement with the batch results."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelflow.functions import file_month
from parcelflow.operators.upsert import KeyedTable
from parcelflow.plans import history, listings
from parcelflow.sources import tables
from parcelflow.streaming import close_month_counts, listing_upsert


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stopped_and_resumed_month_upsert_equals_latest_per_key(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    sold = tables.sold_extracts(spark, root)
    months = sorted(r[0] for r in sold.select(file_month("source_file")).distinct().collect())
    table = os.path.join(scratch, "a")
    some = history.merge_sold_months(spark, sold, table, months[:3])
    assert {r[0] for r in some.select(file_month("source_file")).distinct().collect()} <= set(months[:3])
    resumed = history.merge_sold_months(spark, sold, table)
    expected = history.sold_latest_per_key(spark, root)
    cols = ["ListingKey", "source_file", "copies", "CloseDate", "ClosePrice"]
    assert rows_of(resumed, cols) == rows_of(expected, cols)
    # Each month wrote its own keys only, not the table.
    last = spark.read.parquet(os.path.join(table, f"v={len(months) - 1}"))
    assert {r[0] for r in last.select(file_month("source_file")).distinct().collect()} == {months[-1]}


def test_compaction_keeps_the_table_and_its_ledger(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "t"), "k", ["m"])
    table.merge(spark.createDataFrame([(1, 1), (1, 1), (2, 1)], "k int, m int"), "m1")
    table.merge(spark.createDataFrame([(1, 2)], "k int, m int"), "m2")
    table.compact()
    assert rows_of(table.current(), ["k", "m", "copies"]) == [(1, 2, 3), (2, 1, 1)]
    assert table.merge(spark.createDataFrame([(1, 2)], "k int, m int"), "m2") is False
    table.merge(spark.createDataFrame([(2, 3)], "k int, m int"), "m3")
    assert rows_of(table.current(), ["k", "m", "copies"]) == [(1, 2, 3), (2, 3, 2)]


def test_rerun_and_interrupted_merge_change_nothing(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "t"), "k", ["m"])
    first = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "k int, m int, v string")
    second = spark.createDataFrame([(1, 2, "c")], "k int, m int, v string")
    assert table.merge(first, "m1") is True
    # A crash after writing the next version but before its ledger row leaves an orphan.
    second.withColumn("copies", F.lit(1).cast("bigint")).write.parquet(os.path.join(scratch, "t", "v=1"))
    assert table.merge(second, "m2") is True
    assert table.merge(second, "m2") is False
    assert table.merge(first, "m1") is False
    assert rows_of(table.current(), ["k", "m", "v", "copies"]) == [(1, 2, "c", 2), (2, 1, "b", 1)]


def land_by_month(df, folder, months):
    for m in months:
        df.where(file_month("source_file") == m).coalesce(1).write.mode("append").parquet(folder)


def test_close_month_stream_restart_equals_batch(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    sold = tables.sold_extracts(spark, root)
    months = sorted(r[0] for r in sold.select(file_month("source_file")).distinct().collect())
    landing, ckpt, result = (os.path.join(scratch, x) for x in ("landing", "ckpt", "result"))
    land_by_month(sold, landing, months[:10])
    close_month_counts.run(spark, landing, ckpt, result, files_per_trigger=3)
    land_by_month(sold, landing, months[10:])
    got = close_month_counts.run(spark, landing, ckpt, result, files_per_trigger=3)
    expected = close_month_counts.counts_by_close_month(sold)
    assert rows_of(got, ["close_month", "sales"]) == rows_of(expected, ["close_month", "sales"])
    g = got.toPandas().set_index("close_month").volume.sort_index()
    e = expected.toPandas().set_index("close_month").volume.sort_index()
    pd.testing.assert_series_equal(g, e)
    assert g.index.str.match(r"^\d{4}-\d{2}$|^unknown$").all()


def test_listing_stream_restart_equals_current_status(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    listed = tables.listing_extracts(spark, root)
    months = sorted(r[0] for r in listed.select(file_month("source_file")).distinct().collect())
    landing, ckpt, table = (os.path.join(scratch, x) for x in ("landing", "ckpt", "table"))
    land_by_month(listed, landing, months[::2])
    listing_upsert.run(spark, landing, ckpt, table)
    land_by_month(listed, landing, months[1::2])
    got = listing_upsert.run(spark, landing, ckpt, table)
    expected = listings.listing_current_status(spark, root)
    assert rows_of(got, ["ListingKey", "copies"]) == rows_of(expected, ["ListingKey", "copies"])
    latest = [F.col("ListingKey"), file_month("source_file")]
    assert rows_of(got, latest) == rows_of(expected, latest)
