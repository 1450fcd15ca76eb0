"""Estimates from what lies nearby: comparable sales, and school districts of neighbours.

Only what lies in the same or in neighbouring tiles is compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.text import fill_category, strip_text
from parcelflow.operators.dedup import latest_per_key
from parcelflow.operators.nearest import blocks, nearest_places, places_of
from parcelflow.operators.quality import apply_rules
from parcelflow.plans.listings import current_listings
from parcelflow.plans.sold import coordinate_rules, flagged_sales, geo_valid_rows
from parcelflow.sources import tables

EARTH_KM = 6371.0

NEAR_KM = 3.0
#: At least NEAR_KM in both directions at every latitude of the state.
REACH_LAT, REACH_LON = 0.027, 0.037
#: Side of a tile of homes, in reaches.
TILE = 4
WINDOW_DAYS = 365


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance between two places given in degrees."""
    half_lat = F.sin(F.radians(F.col(lat2) - F.col(lat1)) / 2)
    half_lon = F.sin(F.radians(F.col(lon2) - F.col(lon1)) / 2)
    a = half_lat * half_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_lon * half_lon
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def cell(value: str, size: float) -> Column:
    return F.floor(F.col(value) / size)


# ---------------------------------------------------------------- comparable sales

def comparable_sales_estimate(spark: SparkSession, root: str) -> DataFrame:
    """What each active home should sell for: the median price per square foot of similar homes
    sold nearby in the year before it was listed, times its area."""
    homes = active_homes(tables.listing_extracts(spark, root))
    sales = geo_valid_rows(flagged_sales(spark, root)).where(F.col("PropertyType") == "Residential")
    return estimates(homes, sales)


def active_homes(listed: DataFrame) -> DataFrame:
    """Active residential listings with a contract date, an area and usable coordinates."""
    cur = current_listings(listed, ["MlsStatus", "PropertyType", "PropertySubType", "ListingContractDate",
                                    "LivingArea", "ListPrice", "Latitude", "Longitude"])
    placed = apply_rules(cur, coordinate_rules()).where(~F.col("invalid_coordinates_flag"))
    return placed.where((F.col("PropertyType") == "Residential") & (F.lower("MlsStatus") == "active")
                        & F.col("ListingContractDate").isNotNull() & (F.col("LivingArea") > 0))


def estimates(homes: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per home with its comparables' number and what they suggest as its price."""
    order = [F.col("CloseDate"), F.col("ClosePrice"), F.col("LivingArea")]
    sold = latest_per_key(sales.select("ListingKey", "CloseDate", "ClosePrice", "LivingArea", "PropertySubType",
                                       "Latitude", "Longitude"), "ListingKey", order, count_col=None)
    day = F.unix_date("CloseDate")
    # A sale goes to each tile that a home within reach may lie in. The days for which it counts touch two periods.
    sold = (sold.where(F.col("PropertySubType") != "Unknown").select(
        "Latitude", "Longitude", day.alias("day"), F.col("LivingArea").alias("area"), "ListingKey",
        (F.col("ClosePrice") / F.col("LivingArea")).alias("ppsf"), F.col("PropertySubType").alias("kind"),
        F.explode(F.array_distinct(F.array(*[F.floor((day + d) / WINDOW_DAYS) for d in (1, WINDOW_DAYS)]))).alias("period"))
        .withColumn("tile_lat", tiles_around("Latitude", REACH_LAT)).withColumn("tile_lon", tiles_around("Longitude", REACH_LON)))
    day = F.unix_date("ListingContractDate")
    wanted = homes.select(
        "Latitude", "Longitude", day.alias("day"), F.col("LivingArea").alias("area"), "ListingKey",
        strip_text("PropertySubType").alias("kind"), F.floor(day / WINDOW_DAYS).alias("period"),
        cell("Latitude", TILE * REACH_LAT).alias("tile_lat"), cell("Longitude", TILE * REACH_LON).alias("tile_lon")).where("kind IS NOT NULL")
    tile = ["kind", "period", "tile_lat", "tile_lon"]
    found = wanted.groupBy(*tile).cogroup(sold.groupBy(*tile)).applyInArrow(
        comparables, "ListingKey long, comparables long, median_ppsf double")
    price = F.col("median_ppsf") * F.col("LivingArea")
    return (homes.select("ListingKey", "LivingArea", "ListPrice").join(found, "ListingKey", "left")
            .select("ListingKey", F.coalesce("comparables", F.lit(0).cast("bigint")).alias("comparables"),
                    "median_ppsf", price.alias("estimated_price"),
                    F.try_divide(F.col("ListPrice"), price).alias("list_to_estimate")))


def tiles_around(value: str, reach: float) -> Column:
    """The tiles that ``value`` lies in or within reach of, one row each."""
    first, last = (F.floor((F.col(value) + d) / (TILE * reach)) for d in (-reach, reach))
    return F.explode(F.sequence(first, last))


def comparables(homes: pa.Table, sold: pa.Table) -> pa.Table:
    """Number and median price per square foot of each home's comparables, for homes that have any.

    Pairs never leave this function: in a dense town they outnumber homes and sales by far. Neighbouring
    homes of like size and date share a preselection of sales.
    """
    found = []
    if len(homes) and len(sold):
        sold = sold.sort_by("area")
        (at, day, area, key), (sold_at, sold_day, sold_area, sold_key) = (
            (places_of(t), *(t[c].to_numpy() for c in ("day", "area", "ListingKey"))) for t in (homes, sold))
        ppsf, reach = sold["ppsf"].to_numpy(), 2 * np.sin(NEAR_KM / EARTH_KM / 2)
        # In widths of what counts as near, late and large enough.
        widths = np.column_stack([at / reach, day / WINDOW_DAYS, np.log(area) / 0.4])
        for rows in blocks(widths, 128):
            low, high = at[rows].min(0), at[rows].max(0)
            some = slice(*np.searchsorted(sold_area, [0.79 * area[rows].min(), 1.21 * area[rows].max()]))
            near = (sold_day[some] < day[rows].max()) & (sold_day[some] >= day[rows].min() - WINDOW_DAYS)
            for i in range(3):
                near &= (sold_at[some, i] >= low[i] - reach) & (sold_at[some, i] <= high[i] + reach)
            some = np.flatnonzero(near) + some.start
            places, days, areas, keys, prices = (x[some] for x in (sold_at, sold_day, sold_area, sold_key, ppsf))
            for row in rows.tolist():
                part = slice(*np.searchsorted(areas, [0.79 * area[row], 1.21 * area[row]]))
                like = ((5 * np.abs(areas[part] - area[row]) <= area[row]) & (days[part] < day[row])
                        & (days[part] >= day[row] - WINDOW_DAYS) & (keys[part] != key[row]))
                like &= ((places[part] - at[row]) ** 2).sum(1) <= reach * reach
                if like.any():
                    found.append((key[row], np.count_nonzero(like), np.median(prices[part][like])))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else ([], [], []), (pa.int64(), pa.int64(), pa.float64()))],
                    names=["ListingKey", "comparables", "median_ppsf"])


# ---------------------------------------------------------------- school districts

def school_district_by_location(spark: SparkSession, root: str) -> DataFrame:
    """The high-school district of every map-ready sale, taken from the nearest one if unknown."""
    return with_districts(geo_valid_rows(flagged_sales(spark, root)))


def with_districts(sales: DataFrame) -> DataFrame:
    """Sales with their own district, or that of the nearest sale that has one.

    Among equally near sales the district that sorts first counts.
    """
    own = F.when(fill_category("HighSchoolDistrict", "") != "", strip_text("HighSchoolDistrict"))
    sales = sales.select("source_file", "ListingKey", "Latitude", "Longitude", own.alias("own"))
    nearest = nearest_districts(
        sales.where(F.col("own").isNull()).select("Latitude", "Longitude").distinct(),
        sales.where(F.col("own").isNotNull()).groupBy("Latitude", "Longitude").agg(F.min("own").alias("district")))
    found = sales.join(nearest, ["Latitude", "Longitude"], "left")
    known = F.col("own").isNotNull()
    return found.select(
        "source_file", "ListingKey", F.coalesce("own", "district").alias("HighSchoolDistrict"),
        (~known & F.col("district").isNotNull()).alias("inferred"),
        F.when(known, F.lit(0.0)).otherwise(F.col("km")).alias("distance_km"))


def nearest_districts(places: DataFrame, known: DataFrame) -> DataFrame:
    """``Latitude, Longitude, km, district`` of the nearest known place of each place.

    With no known place at all the result is empty.
    """
    near = nearest_places(places, known.select(F.col("Latitude").alias("lat"), F.col("Longitude").alias("lon"),
                                               F.col("district").alias("label")))
    best = F.min(F.struct(distance_km("Latitude", "Longitude", "lat", "lon").alias("km"), F.col("label").alias("district")))
    return near.groupBy("Latitude", "Longitude").agg(best.alias("best")).select("Latitude", "Longitude", "best.*")
