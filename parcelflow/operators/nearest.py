"""Nearest neighbours on the globe, without comparing every two places.

Known places are dealt into tiles of about equal numbers, so a dense city becomes many small tiles. A place
is compared inside the tile nearest to it first; what it finds there tells which other tiles can hold
something nearer. Distances are straight lines between points of the unit sphere, which sort like great circles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.operators.materialize import materialized

#: Known places in a tile, about.
TILE = 100_000
#: Known places that the borders of the tiles are taken from. Borders decide the speed only, not the result.
SAMPLE = 50_000
BLOCK = 64
#: About 6 mm: more than rounding can shift a distance, so that exact distances decide between close finds.
SLACK = 1e-9


def on_sphere(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)


def blocks(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers of neighbouring points, in blocks of ``size`` at most: halves of halves along the longest side."""
    todo, done = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        side = np.argmax(np.ptp(points[rows], 0))
        half = len(rows) // 2
        rows = rows[np.argpartition(points[rows, side], half)]
        todo += [rows[:half], rows[half:]]
    return done


def boxes(points: np.ndarray, parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([points[p].min(0) for p in parts]), np.array([points[p].max(0) for p in parts])


def gaps(low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Distance between each box of the first kind (a point, if ``low`` is ``high``) and each of the second."""
    total = np.zeros((len(low), len(lows)))
    for i in range(3):
        apart = np.maximum(lows[:, i] - high[:, i, None], low[:, i, None] - highs[:, i])
        total += np.maximum(apart, 0) ** 2
    return np.sqrt(total)


def nearest_rows(places: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers of places and of their nearest known points, ties included, and their distances."""
    parts = blocks(known, BLOCK)
    lows, highs = boxes(known, parts)
    found = []
    for rows in blocks(places, BLOCK):
        some = places[rows]
        gap = gaps(some.min(0)[None], some.max(0)[None], lows, highs)[0]

        def distances(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            near = np.concatenate([parts[i] for i in chosen])
            return near, gaps(some, some, known[near], known[near])

        first = np.argpartition(gap, 2)[:3] if len(gap) > 3 else np.arange(len(gap))
        reach = distances(first)[1].min(1).max()
        near, apart = distances(np.flatnonzero(gap <= reach + SLACK))
        a, b = np.nonzero(apart <= apart.min(1, keepdims=True) + SLACK)
        found.append((rows[a], near[b], apart[a, b]))
    return tuple(np.concatenate(x) for x in zip(*found))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches small enough to compare each row with all tiles."""
    for batch in batches:
        yield from (batch.slice(start, 4096) for start in range(0, len(batch), 4096))


def places_of(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The points of rows that start with latitude and longitude."""
    return on_sphere(rows.column(0).to_numpy(), rows.column(1).to_numpy())


def dealt(df: DataFrame, tiles: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> DataFrame:
    """Rows that start with latitude and longitude, with the number of the tile nearest to them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            at = places_of(rows)
            yield rows.append_column("tile", pa.array(tiles[gaps(at, at, lows, highs).argmin(1)]))

    return df.mapInArrow(run, ", ".join(f"{c} {t}" for c, t in df.dtypes) + ", tile long")


def nearest_places(places: DataFrame, known: DataFrame) -> DataFrame:
    """``Latitude, Longitude`` of each of ``places`` with the ``lat, lon, label`` of the nearest ``known`` one.

    Places less than a few millimetres farther, and the nearest ones of neighbouring tiles, may come too: the
    caller picks by exact distance. Coordinates are degrees and never null. Without known places nothing is found.
    """
    known = materialized(known.select("lat", "lon", "label"), "nearest")
    n = known.count()
    pairs = "Latitude double, Longitude double, lat double, lon double, label string"
    if n == 0:
        return places.sparkSession.createDataFrame([], pairs)
    sample = known.select("lat", "lon").sample(min(1.0, SAMPLE / n), seed=1).toArrow()
    points = on_sphere(*(c.to_numpy() for c in sample.columns))
    borders = boxes(points, blocks(points, -(-len(points) // -(-n // TILE))))
    tiled = materialized(dealt(known, np.arange(len(borders[0])), *borders), "nearest")
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    # One row per tile.
    extent = np.array(tiled.groupBy("tile").agg(*[f(a) for f in (F.min, F.max) for a in axes]).collect())
    tiles, lows, highs = extent[:, 0].astype(np.int64), extent[:, 1:4], extent[:, 4:]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        at, near, apart = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if len(left) and len(right):
            at, near, apart = nearest_rows(places_of(left), places_of(right))
        left, right = left.take(at), right.take(near)
        return pa.table([*left.columns[:2], *right.columns[:3], left["tile"], pa.array(apart)],
                        names=["Latitude", "Longitude", "lat", "lon", "label", "tile", "apart"])

    def searched(df: DataFrame) -> DataFrame:
        return df.groupBy("tile").cogroup(tiled.groupBy("tile")).applyInArrow(search, f"{pairs}, tile long, apart double")

    def elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            at, own, apart = places_of(rows), rows.column(2).to_numpy(), rows.column(3).to_numpy()
            row, tile = np.nonzero((gaps(at, at, lows, highs) <= apart[:, None] + SLACK) & (tiles != own[:, None]))
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in rows.columns[:2]), pa.array(tiles[tile])],
                                             names=["Latitude", "Longitude", "tile"])

    first = materialized(searched(dealt(places.select("Latitude", "Longitude"), tiles, lows, highs)), "nearest")
    others = first.select("Latitude", "Longitude", "tile", "apart").mapInArrow(
        elsewhere, "Latitude double, Longitude double, tile long")
    return first.unionByName(searched(others)).drop("tile", "apart")
