"""How long homes really stay on the market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions import file_month
from parcelflow.functions.text import strip_text
from parcelflow.operators.durations import joined_spells, survival_curve
from parcelflow.plans.listings import current_listings
from parcelflow.plans.models import property_key
from parcelflow.sources import tables

SOLD = ("closed", "sold")
GIVEN_UP = ("expired", "withdrawn", "canceled")

#: A home entered again within so many days was on the market all along.
RELISTED_WITHIN_DAYS = 30


def time_to_sale_curve(spark: SparkSession, root: str) -> DataFrame:
    """The share of listings still unsold after each number of days, per property type.

    Listings that were given up or are still open count as unsold for as long as they were seen;
    leaving them out would make homes seem to sell faster than they do.
    """
    listed = tables.listing_extracts(spark, root)
    seen_until = listed.agg(F.last_day(F.to_date(F.max(file_month("source_file")), "yyyyMM"))).first()[0]
    cur = current_listings(listed, ["MlsStatus", "PropertyType", "ListingContractDate", "CloseDate",
                                    "ContractStatusChangeDate"])
    status = F.lower("MlsStatus")
    until = (F.when(status.isin(*SOLD), F.col("CloseDate"))
             .when(status.isin(*GIVEN_UP), F.col("ContractStatusChangeDate")).otherwise(F.lit(seen_until).cast("date")))
    stays = cur.select(strip_text("PropertyType").alias("PropertyType"),
                       F.datediff(until, "ListingContractDate").alias("days"),
                       F.coalesce(status.isin(*SOLD), F.lit(False)).alias("sold"))
    return survival_curve(stays.where("days >= 0"), ["PropertyType"], "days", "sold", "unsold_share")


def off_market_date() -> Column:
    """When a listing that is no longer active left the market: the first sign of it."""
    return F.least("PurchaseContractDate", "CloseDate", "ContractStatusChangeDate")


def relisted_homes(spark: SparkSession, root: str) -> DataFrame:
    """Each home's periods on the market, listings under new keys joined to the ones before."""
    cur = current_listings(tables.listing_extracts(spark, root), [
        "MlsStatus", "PropertyType", "UnparsedAddress", "PostalCode", "ListingContractDate", "PurchaseContractDate",
        "CloseDate", "ContractStatusChangeDate"])
    active = F.coalesce(F.lower("MlsStatus") == "active", F.lit(False))
    spells = cur.where(F.col("PropertyType") == "Residential").select(
        property_key().alias("property"), F.col("ListingContractDate").alias("on_market"), active.alias("open"),
        F.when(~active, off_market_date()).alias("off_market")).where(
        "property IS NOT NULL AND on_market IS NOT NULL AND (open OR off_market >= on_market)")
    homes = joined_spells(spells, ["property"], "on_market", "off_market", RELISTED_WITHIN_DAYS, "listings")
    return homes.select("property", "on_market", "off_market", "listings",
                        F.datediff("off_market", "on_market").alias("days_on_market"))
