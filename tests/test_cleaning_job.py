"""The cleaning job end to end: its tables, reports and the invariants between them."""

import os

from parcelflow.plans import cleaning, sold_sql
from tests.compare import duckdb_rows


def test_clean_sold_job_outputs_and_invariants(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "clean")
    summary = cleaning.clean_sold_job(spark, root, out).first().asDict()
    _, [ref] = duckdb_rows(sold_sql.CLEANING_SUMMARY_SQL, root)
    assert (summary["rows_in"], summary["rows_removed"], summary["rows_clean"], summary["rows_geo_valid"]) == ref
    assert summary["rows_in"] == summary["rows_removed"] + summary["rows_clean"]
    assert summary["columns_final"] == summary["columns_in"] + 22 - summary["columns_dropped"]

    ready = spark.read.parquet(os.path.join(out, "analysis_ready"))
    geo = spark.read.parquet(os.path.join(out, "geo_valid"))
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert ready.count() == summary["rows_clean"] and geo.count() == summary["rows_geo_valid"]
    assert quarantine.count() == summary["rows_removed"]
    assert len(ready.columns) == summary["columns_final"]

    reports = os.path.join(out, "reports")
    dropped = spark.read.option("header", True).csv(os.path.join(reports, "dropped_columns"))
    assert dropped.count() == summary["columns_dropped"]
    assert not set(r["column"] for r in dropped.collect()) & set(ready.columns)
    flags = spark.read.option("header", True).csv(os.path.join(reports, "flag_counts"))
    expected = [(r.flag, r.true_count) for r in cleaning.sold_flag_report(spark, root).collect()]
    assert [(r.flag, int(r.true_count)) for r in flags.collect()] == expected
    lines = [r.value for r in spark.read.text(os.path.join(reports, "cleaning_summary")).collect()]
    assert sum(1 for line in lines if line.startswith("- ")) == 21
    types = spark.read.option("header", True).csv(os.path.join(reports, "data_types_after_cleaning"))
    assert [r.column for r in types.orderBy(types.position.cast("int")).collect()] == ready.columns
