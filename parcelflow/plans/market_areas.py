"""Market areas of any shape: places where homes sell close together.

Density clustering on a grid. A cell's corners are less than ``AREA_KM`` apart, so a cell with
enough sales is dense as a whole and needs no comparison inside. Only sales of thin cells are
compared with their neighbours, which keeps the pairs in proportion to the sales.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators.components import components
from parcelflow.operators.dedup import latest_per_key
from parcelflow.operators.materialize import materialized
from parcelflow.plans.nearby import EARTH_KM, cell, distance_km
from parcelflow.plans.sold import flagged_sales, geo_valid_rows

AREA_KM = 1.0
AREA_SALES = 10
#: Degrees in an angle of one, rounded down and up, so that cells are small enough and margins wide enough.
DEGREES_LOW, DEGREES_HIGH = 57.29, 57.3


def dense_market_areas(spark: SparkSession, root: str) -> DataFrame:
    """The market area of every map-ready residential sale; sales outside all areas have none."""
    sales = geo_valid_rows(flagged_sales(spark, root)).where(F.col("PropertyType") == "Residential")
    latest = latest_per_key(sales.select("ListingKey", "CloseDate", "ClosePrice", "LivingArea", "Latitude", "Longitude"),
                            "ListingKey", [F.col("CloseDate"), F.col("ClosePrice"), F.col("LivingArea")], count_col=None)
    return dense_areas(latest.select("ListingKey", "Latitude", "Longitude"))


def _neighbours(cells: DataFrame, km: float, size: float) -> DataFrame:
    """Each cell (``y``, ``x``) with the cells (``near_y``, ``near_x``) that may hold places within ``km``."""
    rows = int(km / EARTH_KM * DEGREES_HIGH / size) + 1
    # A degree of longitude is shortest at the edge that is farther from the equator.
    edge = F.greatest(F.abs(F.col("y") - rows), F.abs(F.col("y") + rows + 1)) * F.lit(size)
    reach = F.floor(F.degrees(F.asin(F.sin(F.lit(km / EARTH_KM)) / F.cos(F.radians(edge)))) / size) + 1
    return (cells.withColumn("near_y", F.explode(F.sequence(F.col("y") - rows, F.col("y") + rows)))
            .withColumn("near_x", F.explode(F.sequence(F.col("x") - reach, F.col("x") + reach))))


def _km() -> Column:
    return distance_km("Latitude", "Longitude", "lat", "lon")


def dense_areas(sales: DataFrame, km: float = AREA_KM, least: int = AREA_SALES) -> DataFrame:
    """``ListingKey``, its ``area`` and whether it is ``core``, for sales with one row per key.

    A sale is core when ``least`` sales, itself included, lie within ``km``. Core sales within ``km``
    of each other share an area, named by its smallest core key. Other sales join the area of the
    nearest core sale within ``km`` (the smallest key among equally near ones), or have none.
    Places lie between 80 degrees south and north, and areas do not reach across the date line.
    """
    size = km / EARTH_KM * DEGREES_LOW / 1.42  # the diagonal stays below km
    placed = materialized(sales.select("ListingKey", "Latitude", "Longitude", cell("Latitude", size).alias("y"),
                                       cell("Longitude", size).alias("x")), "market_areas")
    cells = materialized(placed.groupBy("y", "x").agg(F.count("*").alias("n")), "market_areas")
    thin = placed.join(cells.where(F.col("n") < least).select("y", "x"), ["y", "x"])
    others = placed.select(F.col("ListingKey").alias("key"), F.col("Latitude").alias("lat"), F.col("Longitude").alias("lon"),
                           F.col("y").alias("near_y"), F.col("x").alias("near_x"))
    near = _neighbours(thin, km, size).join(others, ["near_y", "near_x"]).where(_km() <= km)
    lone_core = near.groupBy("ListingKey").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    core = materialized(
        placed.join(cells.where(F.col("n") >= least).select("y", "x"), ["y", "x"]).select(placed.columns)
        .unionByName(thin.join(lone_core.select("ListingKey"), "ListingKey").select(placed.columns)), "market_areas")
    areas = materialized(_cell_areas(core, km, size), "market_areas")

    inside = core.join(areas, ["y", "x"]).select("ListingKey", "area", F.lit(True).alias("core"))
    rest = materialized(thin.join(core.select("ListingKey"), "ListingKey", "left_anti"), "market_areas")
    hosts = core.join(areas, ["y", "x"]).select(F.col("ListingKey").alias("key"), F.col("Latitude").alias("lat"),
                                                F.col("Longitude").alias("lon"), "area", F.col("y").alias("near_y"),
                                                F.col("x").alias("near_x"))
    nearest = (_neighbours(rest, km, size).join(hosts, ["near_y", "near_x"]).where(_km() <= km)
               .groupBy("ListingKey").agg(F.min(F.struct(_km().alias("km"), "key", "area")).alias("host")))
    return inside.unionByName(rest.join(nearest, "ListingKey", "left").select(
        "ListingKey", F.col("host.area").alias("area"), F.lit(False).alias("core")))


def _cell_areas(core: DataFrame, km: float, size: float) -> DataFrame:
    """The area of each cell (``y``, ``x``) with core sales.

    Neighbouring cells are joined by their outermost sales first, which settles nearly all of them.
    Only cells that are still apart are compared sale by sale, and only where their bounds are close.
    """
    ends = [f(F.struct("Latitude", "Longitude"), F.struct(*order)) for order in (("Latitude", "Longitude"), ("Longitude", "Latitude"))
            for f in (F.min_by, F.max_by)]
    cells = materialized(core.groupBy("y", "x").agg(
        F.array_distinct(F.array(*ends)).alias("ends"), F.min("ListingKey").alias("first"), F.min("Latitude").alias("south"),
        F.max("Latitude").alias("north"), F.min("Longitude").alias("west"), F.max("Longitude").alias("east")), "market_areas")
    node = F.struct("y", "x")
    near = F.struct(F.col("near_y").alias("y"), F.col("near_x").alias("x"))
    other = cells.select(F.col("y").alias("near_y"), F.col("x").alias("near_x"), F.col("ends").alias("near_ends"),
                         *[F.col(c).alias(f"near_{c}") for c in ("south", "north", "west", "east")])
    pairs = materialized(_neighbours(cells, km, size).where(node < near).join(other, ["near_y", "near_x"]), "market_areas")
    by_ends = (pairs.select(node.alias("a"), near.alias("b"), F.explode("ends").alias("p"), "near_ends")
               .select("a", "b", "p.*", F.explode("near_ends").alias("q"))
               .select("a", "b", "Latitude", "Longitude", F.col("q.Latitude").alias("lat"), F.col("q.Longitude").alias("lon"))
               .where(_km() <= km).select("a", "b").distinct())
    links = materialized(by_ends, "market_areas")
    joined = components(links)
    group = lambda c: F.coalesce(F.col(f"{c}_found.component"), F.col(c))
    apart = (pairs.select("*", node.alias("a"), near.alias("b"))
             .join(joined.alias("a_found"), F.col("a") == F.col("a_found.node"), "left")
             .join(joined.alias("b_found"), F.col("b") == F.col("b_found.node"), "left").where(group("a") != group("b")))
    # A sale can only link two cells if it is within km of the other cell's bounds in latitude.
    margin = km / EARTH_KM * DEGREES_HIGH
    one = apart.select("a", "b", "y", "x", "near_y", "near_x", "south", "north", "near_south", "near_north").join(
        core.select("y", "x", "Latitude", "Longitude"), ["y", "x"]).where(
        F.col("Latitude").between(F.col("near_south") - margin, F.col("near_north") + margin))
    late = one.join(core.select(F.col("y").alias("near_y"), F.col("x").alias("near_x"), F.col("Latitude").alias("lat"),
                                F.col("Longitude").alias("lon")), ["near_y", "near_x"]).where(
        F.col("lat").between(F.col("south") - margin, F.col("north") + margin) & (_km() <= km)).select("a", "b").distinct()
    found = components(reduce(DataFrame.unionByName, [links, late]))
    grouped = cells.select("y", "x", "first", node.alias("node")).join(found, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    return grouped.join(grouped.groupBy("component").agg(F.min("first").alias("area")), "component").select("y", "x", "area")
