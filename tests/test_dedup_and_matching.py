"""Keyed deduplication and listing-to-sale matching against plain pandas versions."""

import os

import pandas as pd

from parcelflow.plans import history, listings

RAW = "sold_extracts.parquet"


def _file_month(s):
    return s.str.extract(r"([0-9]{6})", expand=False)


def test_sold_latest_per_key_matches_pandas(spark, data_root):
    root = os.path.join(data_root, "odd")
    got = history.sold_latest_per_key(spark, root).toPandas().set_index("ListingKey").sort_index()
    typed = history.sold_latest(spark, root).toPandas().set_index("ListingKey")
    raw = pd.read_parquet(os.path.join(root, RAW))
    raw["fm"] = _file_month(raw["source_file"])
    # Brute force: copies per key; the chosen row is from the latest file month.
    copies = raw.groupby("ListingKey").size()
    latest = raw.groupby("ListingKey")["fm"].max()
    assert (got["copies"] == copies.loc[got.index]).all()
    assert (_file_month(got["source_file"]) == latest.loc[got.index]).all()
    assert set(got.index) == set(raw["ListingKey"])
    assert len(typed) == len(got)


def test_sold_latest_prefers_largest_price_within_month(spark):
    rows = [("sold202401.csv", 1, "100"), ("sold202402.csv", 1, "90"), ("sold202402.csv", 1, "$95"),
            ("sold202402.csv", 1, None), ("sold202401.csv", 2, None)]
    df = spark.createDataFrame(rows, "source_file string, ListingKey bigint, ClosePrice string")
    from parcelflow.operators.dedup import latest_per_key
    from parcelflow.functions import file_month, parse_money
    typed = df.withColumn("ClosePrice", parse_money("ClosePrice"))
    out = {r.ListingKey: r for r in latest_per_key(
        typed, "ListingKey", [file_month("source_file"), typed.ClosePrice.isNotNull(), typed.ClosePrice]).collect()}
    assert out[1].ClosePrice == 95.0 and out[1].copies == 4 and out[2].ClosePrice is None


def test_listing_current_status_matches_pandas(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = listings.listing_current_status(spark, root).toPandas().set_index("ListingKey").sort_index()
    raw = pd.read_parquet(os.path.join(root, "listing_extracts.parquet"))
    raw["fm"] = _file_month(raw["source_file"])
    assert len(got) == raw["ListingKey"].nunique()
    assert (got["copies"] == raw.groupby("ListingKey").size().loc[got.index]).all()
    assert (_file_month(got["source_file"]) == raw.groupby("ListingKey")["fm"].max().loc[got.index]).all()


def test_listing_to_sale_match_brute_force(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = listings.listing_to_sale(spark, root).toPandas().set_index("ListingKey")
    sold_keys = set(pd.read_parquet(os.path.join(root, RAW))["ListingKey"])
    assert (got["sold"] == got.index.isin(sold_keys)).all()
    cur = listings.listing_current_status(spark, root).toPandas().set_index("ListingKey")
    sales = history.sold_latest_per_key(spark, root).toPandas().set_index("ListingKey")
    both = got.join(cur).join(sales[["CloseDate", "ClosePrice"]], how="left")
    sold = both[both["close_date"].notna()]
    days = (pd.to_datetime(sold["close_date"]) - pd.to_datetime(sold["ListingContractDate"])).dt.days
    assert (days.dropna() == sold["days_to_close"].dropna()).all()
    ratio = both["ClosePrice"] / both["ListPrice"].where(both["ListPrice"] != 0)
    pd.testing.assert_series_equal(ratio.rename("r"), both["close_to_list"].rename("r"), check_exact=False)
