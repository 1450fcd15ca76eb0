"""Nearest places, against comparing all of them."""

import numpy as np
import pandas as pd
import pytest

from parcelflow.operators import nearest


@pytest.mark.parametrize("tile", [40, 100_000])
def test_nearest_places_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(nearest, "TILE", tile)
    draw = np.random.default_rng(3)

    def made(n):
        """A dense town, places all over the globe and both sides of the date line."""
        return np.concatenate([draw.normal((37, -118), 0.001, (n, 2)), draw.uniform((-90, -180), (90, 180), (40, 2)),
                               [[0.5, 179.9 - n / 1e4], [0.5, -179.95]]]).round(6)
    places, known = made(700), made(900)
    found = nearest.nearest_places(spark.createDataFrame(pd.DataFrame(places, columns=["Latitude", "Longitude"])),
                                   spark.createDataFrame(pd.DataFrame(known, columns=["lat", "lon"]).assign(label="x"))).toPandas()
    at = lambda a, b: nearest.on_sphere(found[a].to_numpy(), found[b].to_numpy())
    got = found.assign(apart=np.linalg.norm(at("Latitude", "Longitude") - at("lat", "lon"), axis=1)).groupby(["Latitude", "Longitude"]).apart.min()
    every = np.linalg.norm(nearest.on_sphere(*places.T)[:, None] - nearest.on_sphere(*known.T), axis=2).min(1)
    want = pd.DataFrame(places, columns=["Latitude", "Longitude"]).assign(apart=every).groupby(["Latitude", "Longitude"]).apart.min()
    assert len(got) == len(want) and np.allclose(got, want, atol=1e-12)


def test_a_dense_town_gives_few_candidates(spark, monkeypatch):
    """What is found grows with the places, not with the pairs of them that lie close together."""
    monkeypatch.setattr(nearest, "TILE", 1000)
    draw = np.random.default_rng(4)
    town = lambda n: [tuple(map(float, p)) for p in draw.normal((37, -118), 0.002, (n, 2))]
    found = nearest.nearest_places(spark.createDataFrame(town(5000), "Latitude double, Longitude double"),
                                   spark.createDataFrame([(*p, "x") for p in town(5000)], "lat double, lon double, label string"))
    assert 5000 <= found.count() < 10_000
