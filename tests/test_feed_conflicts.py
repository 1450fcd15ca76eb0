"""Conflicts between the feeds, on made-up listings and against plain pandas."""

import os

from parcelflow.plans import feed_conflicts, listings
from parcelflow.plans.history import sold_latest
from parcelflow.sources import tables


def test_each_outcome_is_counted(spark):
    columns = "ListingKey long, City string, ClosePrice double, MlsStatus string"
    a = [(1, " Arbor", 5.0, "Closed"), (2, "Arbor", None, None), (3, None, 1.0, " NA "), (9, "x", 1.0, "x")]
    b = [(1, "ARBOR ", 5.0, "Sold"), (2, "Bay", 2.0, None), (3, None, None, None), (8, "x", 1.0, "x")]
    found = feed_conflicts.compared_columns(spark.createDataFrame(a, columns), spark.createDataFrame(b, columns),
                                            ["City", "ClosePrice", "MlsStatus"]).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {
        "City": (1, 1, 0, 0, 1), "ClosePrice": (1, 0, 1, 1, 0), "MlsStatus": (0, 1, 0, 0, 2)}


def test_counts_match_pandas(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    found = {r[0]: tuple(r)[1:] for r in feed_conflicts.feed_conflicts(spark, root).collect()}
    columns = ["ClosePrice", "CloseDate", "City", "PropertyType"]
    a = listings.current_listings(tables.listing_extracts(spark, root), columns).toPandas()
    both = a.merge(sold_latest(spark, root, columns).toPandas(), on="ListingKey")
    assert {sum(counts) for counts in found.values()} == {len(both)}
    for c in columns:
        x, y = ([None if v is None or v != v else str(v).strip().lower() for v in both[f"{c}_{side}"]] for side in "xy")
        assert found[c][0] == sum(p is not None and p == q for p, q in zip(x, y))
        assert found[c][1] == sum(p is not None and q is not None and p != q for p, q in zip(x, y))
