"""Job steps that write: rerunnable month extracts and the partitioned listing history."""

import os

import pytest
from pyspark.sql import functions as F

from parcelflow.plans import listings
from parcelflow.sources import tables


def test_listing_history_months_and_partitions(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    listed = tables.listing_extracts(spark, root)
    with pytest.raises(ValueError):
        listings.listing_history(listed, ["209912"])
    some = listings.listing_history(listed, ["202401", "202402"])
    expected = listed.where(F.col("source_file").isin("listed202401.csv", "listed202402.csv")).count()
    assert some.count() == expected and not [c for c in some.columns if c.endswith("_1")]
    path = os.path.join(scratch, "history")
    listings.write_listing_history(some, path)
    parts = sorted(p for p in os.listdir(path) if p.startswith("extract_month="))
    assert parts == ["extract_month=202401", "extract_month=202402"]


def test_profile_job_writes_every_report(spark, data_root, scratch):
    from parcelflow.plans import history

    root = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "profile")
    report = history.profile_sold_job(spark, root, out)
    sold = tables.sold_extracts(spark, root)

    def read(name):
        return spark.read.option("header", True).csv(os.path.join(out, name))

    shape = read("shape").first()
    assert int(shape.rows) == sold.count() and int(shape.columns) == len(sold.columns)
    assert [r.column for r in read("dtypes").collect()] == sold.columns
    assert sum(int(r["count"]) for r in read("property_type_counts").collect()) == sold.count()
    assert [r.statistic for r in read("numeric_summary").collect()][:4] == ["count", "mean", "std", "min"]
    assert read("missing_report").count() == len(sold.columns) == report.count()
