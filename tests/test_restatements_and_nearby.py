"""Restated sales, the monthly refresh and estimates from nearby places."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parcelflow.plans import listings, market, nearby, nearby_sql, refresh, restatements, restatements_sql
from parcelflow.sources import tables
from tests.compare import diff

CASES = {
    "corrected": (restatements.apply_sold_restatements, restatements_sql.CORRECTED_SALES_SQL,
                  ["ListingKey", "source_file", "ClosePrice", "change"]),
    "prices": (restatements.sold_price_history, restatements_sql.PRICE_HISTORY_SQL, ["*"]),
    "comparables": (nearby.comparable_sales_estimate, nearby_sql.COMPARABLES_SQL, ["*"]),
    "supply": (market.months_of_supply_by_county, nearby_sql.SUPPLY_SQL, ["*"]),
    "days": (listings.listing_days_on_market_by_status, nearby_sql.DAYS_BY_STATUS_SQL, ["*"]),
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, data_root, name):
    query, sql, columns = CASES[name]
    root = os.path.join(data_root, "sf0.01")
    assert diff(query(spark, root).select(*columns), sql, root) == ""


def test_districts_match_reference_sql(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = nearby.school_district_by_location(spark, root).withColumn("distance_km", F.round("distance_km", 6))
    sql = f"SELECT * REPLACE (round(distance_km, 6) AS distance_km) FROM ({nearby_sql.DISTRICTS_SQL})"
    assert diff(got, sql, root) == ""


def test_comparables_of_a_dense_town_come_as_one_row_per_home():
    draw = np.random.default_rng(6)

    def made(n, first_key, last_day):
        return pa.table({"Latitude": draw.normal(37, 0.02, n), "Longitude": draw.normal(-118, 0.02, n),
                         "day": draw.integers(0, last_day, n), "area": draw.integers(800, 3000, n).astype(float),
                         "ListingKey": np.arange(first_key, first_key + n), "ppsf": draw.uniform(100, 900, n)})
    homes, sold = made(400, 0, 900), made(3000, 300, 900)
    want, s = {}, sold.to_pandas()
    for h in homes.to_pandas().itertuples():
        a = (np.sin(np.radians(s.Latitude - h.Latitude) / 2) ** 2 + np.cos(np.radians(h.Latitude))
             * np.cos(np.radians(s.Latitude)) * np.sin(np.radians(s.Longitude - h.Longitude) / 2) ** 2)
        like = s[(2 * 6371 * np.arcsin(np.sqrt(a)) <= 3) & (s.ListingKey != h.ListingKey) & (h.day - s.day).between(1, 365)
                 & (5 * (s.area - h.area).abs() <= h.area)]
        if len(like):
            want[h.ListingKey] = (len(like), like.ppsf.median())
    found = nearby.comparables(homes, sold).to_pylist()
    assert {r["ListingKey"]: (r["comparables"], r["median_ppsf"]) for r in found} == want and len(found) == len(want) > 300


def test_far_places_and_ties_find_their_district(spark):
    columns = "source_file string, ListingKey int, Latitude double, Longitude double, HighSchoolDistrict string"
    rows = [("f", 1, 33.0, -117.0, " B "), ("f", 2, 33.0, -117.0, "A"), ("f", 3, 42.0, -124.0, None),
            ("f", 4, 33.0, -117.0, "")]
    got = {r.ListingKey: r for r in nearby.with_districts(spark.createDataFrame(rows, columns)).collect()}
    assert [(got[k].HighSchoolDistrict, got[k].inferred) for k in (1, 2, 3, 4)] == [
        ("B", False), ("A", False), ("A", True), ("A", True)]
    assert got[3].distance_km > 1000 and got[4].distance_km == 0
    alone = nearby.with_districts(spark.createDataFrame(rows[2:3], columns)).first()
    assert (alone.HighSchoolDistrict, alone.inferred, alone.distance_km) == (None, False, None)


def test_refresh_replaces_the_month_and_repeats(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    first = sorted(map(tuple, refresh.refresh_job(spark, root, scratch, "202605").collect()))
    assert sorted(map(tuple, refresh.refresh_job(spark, root, scratch, "202605").collect())) == first
    extract = spark.read.parquet(os.path.join(scratch, "sold")).count()
    history = spark.read.parquet(os.path.join(scratch, "history"))
    others = tables.sold_extracts(spark, root).where(~F.col("source_file").contains("202605")).count()
    assert history.count() == extract + others
    assert {r[0]: r[1] for r in first}["202605"] == extract
