"""The weekly 30-year fixed mortgage rate series and its monthly means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions import parse_iso_date, parse_number
from parcelflow.operators.asof import latest_known
from parcelflow.operators.enrich import monthly_mean
from parcelflow.operators.typing import typed_column
from parcelflow.sources import tables


def typed_rates(rates: DataFrame) -> DataFrame:
    """``date`` parsed as ``yyyy-MM-dd`` and ``rate_30yr_fixed`` as a plain decimal.

    A date that does not parse and a rate of ``.``, empty or anything non-numeric become null.
    """
    return rates.select(parse_iso_date("observation_date").alias("date"),
                        parse_number("rate").alias("rate_30yr_fixed"))


def monthly_rates(rates: DataFrame) -> DataFrame:
    """``year_month, rate_30yr_fixed, observations, missing`` for months with observations.

    Each observation row is one term of the mean, so a repeated row counts twice.
    """
    return monthly_mean(typed_rates(rates), "date", "rate_30yr_fixed", "rate_30yr_fixed")


def rate_series(spark: SparkSession, root: str) -> DataFrame:
    """Weekly rate series read with its date parsed and its value coerced to a number."""
    return typed_rates(tables.rate_observations(spark, root))


def monthly_rate_mean(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean rate; months without observation rows give no row."""
    out = monthly_rates(tables.rate_observations(spark, root))
    return out.select("year_month", "rate_30yr_fixed", "observations", "missing").orderBy("year_month")


def rate_at_contract_date(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with the mortgage rate its buyers knew when they signed."""
    return with_known_rate(tables.sold_extracts(spark, root), tables.rate_observations(spark, root))


def with_known_rate(sold: DataFrame, rates: DataFrame) -> DataFrame:
    """Sold rows with the last rate published on or before their purchase contract date.

    Dates without a value are passed over; several values of one date are averaged. The rate is looked up
    once per contract date: a table of one row per calendar day at most, which is broadcast.
    """
    published = (typed_rates(rates).where("date IS NOT NULL AND rate_30yr_fixed IS NOT NULL")
                 .groupBy(F.col("date").alias("PurchaseContractDate"))
                 .agg(F.avg("rate_30yr_fixed").alias("rate_30yr_fixed")))
    sales = sold.select("source_file", "ListingKey", typed_column("PurchaseContractDate", "date"))
    known = latest_known(sales, published, "PurchaseContractDate").select(
        F.col("PurchaseContractDate").alias("_signed"), "known")
    return sales.join(F.broadcast(known), sales["PurchaseContractDate"] == known["_signed"], "left").select(
        "source_file", "ListingKey", "PurchaseContractDate",
        F.col("known.PurchaseContractDate").alias("observation_date"), "known.rate_30yr_fixed")
