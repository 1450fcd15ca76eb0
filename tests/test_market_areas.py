"""Market areas, on made-up places and against a brute-force version that compares all pairs."""

import os

import numpy as np
import pytest

from parcelflow.plans import market_areas
from parcelflow.plans.sold import flagged_sales, geo_valid_rows


def by_all_pairs(places, km, least):
    """Areas of ``(key, latitude, longitude)`` rows from the whole matrix of distances."""
    keys = np.array([p[0] for p in places])
    lat, lon = (np.radians([p[i] for p in places]) for i in (1, 2))
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    distance = 2 * 6371 * np.arcsin(np.sqrt(half))
    core = (distance <= km).sum(1) >= least
    area = {}
    for start in np.argsort(keys):
        todo = [start] if core[start] and start not in area else []
        while todo:
            i = todo.pop()
            if i not in area:
                area[i] = int(keys[start])
                todo.extend(np.flatnonzero(core & (distance[i] <= km)))
    found = {}
    for i, key in enumerate(keys.tolist()):
        hosts = [(distance[i, j], keys[j], area[j]) for j in np.flatnonzero(core & (distance[i] <= km))]
        found[key] = (area[i] if core[i] else min(hosts)[2] if hosts else None, bool(core[i]))
    return found


def areas_of(spark, places, **limits):
    sales = spark.createDataFrame(places, "ListingKey long, Latitude double, Longitude double")
    return {r.ListingKey: (r.area, r.core) for r in market_areas.dense_areas(sales, **limits).collect()}


@pytest.mark.parametrize("spread, least", [(0.05, 10), (0.12, 4), (0.02, 40)])
def test_areas_match_all_pairs(spark, spread, least):
    rng = np.random.default_rng(least)
    places = np.concatenate([rng.normal((34, -118), spread, (500, 2)), rng.normal((41.9, -120), spread / 4, (200, 2)),
                             np.repeat([[36.0, -119.0]], 30, 0)])
    rows = [(int(k), float(a), float(b)) for k, (a, b) in zip(rng.permutation(len(places)), places)]
    assert areas_of(spark, rows, least=least) == by_all_pairs(rows, 1.0, least)


def test_full_cells_joined_by_inner_sales_only(spark):
    """Two cells whose outermost sales are too far apart are joined by one pair of sales between them."""
    size = 1.0 / 6371 * 57.29 / 1.42
    y, x = np.ceil(34 / size) * size, np.ceil(-118 / size) * size
    low = [(0.05, 0.05), (0.05, 0.95), (0.6, 0.02), (0.9, 0.5)]
    high = [(2.3, 0.5), (2.95, 0.05), (2.95, 0.95), (2.6, 0.98)]
    rows = [(i, float(y + a * size), float(x + b * size)) for i, (a, b) in enumerate(low + high)]
    assert areas_of(spark, rows, least=3) == by_all_pairs(rows, 1.0, 3)


def test_no_sales_have_no_areas(spark):
    assert areas_of(spark, []) == {}


def test_areas_of_the_sold_history(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    found = {r.ListingKey: (r.area, r.core) for r in market_areas.dense_market_areas(spark, root).collect()}
    sales = geo_valid_rows(flagged_sales(spark, root)).where("PropertyType = 'Residential'").select(
        "ListingKey", "CloseDate", "ClosePrice", "LivingArea", "Latitude", "Longitude").toPandas()
    latest = sales.sort_values(["CloseDate", "ClosePrice", "LivingArea"]).drop_duplicates("ListingKey", keep="last")
    assert found == by_all_pairs(latest[["ListingKey", "Latitude", "Longitude"]].values.tolist(), 1.0, 10)
