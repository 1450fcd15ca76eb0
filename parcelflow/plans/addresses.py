"""Addresses of one home that the two feeds spell differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.text import INNER_SPACE, null_if_missing, strip_text
from parcelflow.operators.materialize import materialized
from parcelflow.operators.near_text import near_texts
from parcelflow.plans.models import PLACEHOLDER_ADDRESSES

MAX_EDITS = 2


def home_addresses(raw: DataFrame) -> DataFrame:
    """``ListingKey``, ``postal_code`` (five characters), ``address`` (upper case, single spaces) and its
    ``digits``, without rows that lack either or hide the address."""
    known = raw.select("ListingKey", null_if_missing("UnparsedAddress").alias("_address"),
                       null_if_missing("PostalCode").alias("_postal"))
    address = F.upper(F.regexp_replace(strip_text("_address"), INNER_SPACE, " "))
    homes = known.select("ListingKey", F.substring(strip_text("_postal"), 1, 5).alias("postal_code"), address.alias("address"))
    usable = F.col("postal_code").isNotNull() & ~F.col("address").isin(*PLACEHOLDER_ADDRESSES)
    return homes.where(usable).withColumn("digits", F.regexp_replace("address", "[^0-9]", "")).distinct()


def misspelt_addresses(sold: DataFrame, listed: DataFrame) -> DataFrame:
    """Sold addresses that no listing has, each with the listed addresses it may stand for.

    Those lie in the same postal code, have the same digits (another number is another home) and
    differ in two characters at most. ``same_listing`` tells whether a listing key confirms the pair.
    """
    sales, listings = (materialized(home_addresses(t), "addresses") for t in (sold, listed))
    home = ["postal_code", "digits", "address"]
    known = listings.select(*home).distinct()
    unknown = sales.select(*home).distinct().join(known, home, "left_anti").withColumnRenamed("address", "sold_address")
    pairs = near_texts(unknown, known.withColumnRenamed("address", "listed_address"), "sold_address", "listed_address",
                       ["postal_code", "digits"], MAX_EDITS)
    confirmed = (sales.select("ListingKey", "postal_code", F.col("address").alias("sold_address"))
                 .join(listings.select("ListingKey", "postal_code", F.col("address").alias("listed_address")),
                       ["ListingKey", "postal_code"])
                 .where("sold_address != listed_address").select("postal_code", "sold_address", "listed_address")
                 .distinct().withColumn("same_listing", F.lit(True)))
    return pairs.join(confirmed, ["postal_code", "sold_address", "listed_address"], "left").select(
        "postal_code", "sold_address", "listed_address", "edits", F.coalesce("same_listing", F.lit(False)).alias("same_listing"))
