"""The sold history: typing, mortgage-rate enrichment, quality flags and cleaning tiers.

Every step up to the flagged table is a narrow projection of the scan plus one broadcast
join to the monthly rate dimension (one row per calendar month), so the sales themselves
are never shuffled. Reports are single aggregates over the flagged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions import parse_date
from parcelflow.functions.dates import parse_date_sql
from parcelflow.functions.sql import ident
from parcelflow.functions.text import fill_missing_sql, is_missing_sql, strip_sql
from parcelflow.operators.enrich import attach_by_month
from parcelflow.operators.quality import Rule, any_flag, any_flag_sql, apply_rules
from parcelflow.operators.typing import apply_declared_types, stripped_name, typed_from_stripped_sql, with_stripped
from parcelflow.plans import schema
from parcelflow.plans.rates import monthly_rates
from parcelflow.session import run_folder
from parcelflow.sources import tables
from parcelflow.sources.reports import write_report

PARSE_FLAGS = tuple(f"{c}_parse_failed_flag" for c in schema.DATE_COLUMNS)

COORDINATE_FLAGS = (
    "missing_coordinates_flag",
    "zero_coordinates_flag",
    "longitude_positive_flag",
    "implausible_ca_coordinates_flag",
    "invalid_coordinates_flag",
)

# Flags whose rows are removed from the analysis-ready table.
REMOVAL_FLAGS = (
    "invalid_close_price_flag",
    "invalid_living_area_flag",
    "invalid_days_on_market_flag",
    "invalid_bedrooms_flag",
    "invalid_bathrooms_flag",
    "missing_close_date_flag",
    "missing_listing_contract_date_flag",
    "negative_timeline_flag",
    "sold_status_not_closed_flag",
)

# California bounding box, edges inside.
CA_LAT = (32.0, 42.5)
CA_LON = (-124.5, -114.0)


def coordinate_rules(lat: str = "Latitude", lon: str = "Longitude") -> list[Rule]:
    """The five coordinate checks; all take their defaults when either column is absent."""
    both = (lat, lon)

    def outside(c):
        return (f"NOT ({c(lat)} BETWEEN {CA_LAT[0]} AND {CA_LAT[1]} "
                f"AND {c(lon)} BETWEEN {CA_LON[0]} AND {CA_LON[1]})")

    return [
        Rule("missing_coordinates_flag", both, lambda c: f"{c(lat)} IS NULL OR {c(lon)} IS NULL", True),
        Rule("zero_coordinates_flag", both, lambda c: f"{c(lat)} = 0 OR {c(lon)} = 0"),
        Rule("longitude_positive_flag", both, lambda c: f"{c(lon)} > 0"),
        Rule("implausible_ca_coordinates_flag", both,
             lambda c: f"{c(lat)} IS NOT NULL AND {c(lon)} IS NOT NULL AND {outside(c)}"),
        Rule("invalid_coordinates_flag", COORDINATE_FLAGS[:4],
             lambda c: any_flag_sql(COORDINATE_FLAGS[:4], c)),
    ]


def status_rule(columns: list[str]) -> Rule:
    """Status must read ``closed`` or ``sold`` (any case, stripped); a null status is flagged.

    The rule reads ``StandardStatus`` when the table has it, else ``MlsStatus``.
    """
    col = "StandardStatus" if "StandardStatus" in columns else "MlsStatus"
    return Rule("sold_status_not_closed_flag", (col,),
                lambda c: f"coalesce(NOT lower({strip_sql(c(col))}) IN ('closed', 'sold'), true)",
                False, True)


def sale_rules(columns: list[str]) -> list[Rule]:
    """The 17 row rules of a sale, in report order (parse-failure flags come from typing)."""
    timeline = ("listing_after_close_flag", "purchase_after_close_flag",
                "purchase_before_listing_flag")
    return [
        Rule("invalid_close_price_flag", ("ClosePrice",),
             lambda c: f"{c('ClosePrice')} IS NULL OR {c('ClosePrice')} <= 0", True, True),
        Rule("invalid_living_area_flag", ("LivingArea",),
             lambda c: f"{c('LivingArea')} IS NULL OR {c('LivingArea')} <= 0", True, True),
        Rule("invalid_days_on_market_flag", ("DaysOnMarket",),
             lambda c: f"{c('DaysOnMarket')} IS NULL OR {c('DaysOnMarket')} < 0", True, True),
        Rule("invalid_bedrooms_flag", ("BedroomsTotal",), lambda c: f"{c('BedroomsTotal')} < 0",
             False, True),
        Rule("invalid_bathrooms_flag", ("BathroomsTotalInteger",),
             lambda c: f"{c('BathroomsTotalInteger')} < 0", False, True),
        Rule("missing_close_date_flag", ("CloseDate",), lambda c: f"{c('CloseDate')} IS NULL",
             True, True),
        Rule("missing_listing_contract_date_flag", ("ListingContractDate",),
             lambda c: f"{c('ListingContractDate')} IS NULL", True, True),
        Rule("listing_after_close_flag", ("ListingContractDate", "CloseDate"),
             lambda c: f"{c('ListingContractDate')} > {c('CloseDate')}"),
        Rule("purchase_after_close_flag", ("PurchaseContractDate", "CloseDate"),
             lambda c: f"{c('PurchaseContractDate')} > {c('CloseDate')}"),
        Rule("purchase_before_listing_flag", ("PurchaseContractDate", "ListingContractDate"),
             lambda c: f"{c('PurchaseContractDate')} < {c('ListingContractDate')}"),
        Rule("negative_timeline_flag", timeline, lambda c: any_flag_sql(timeline, c), False, True),
        *coordinate_rules(),
        status_rule(columns),
    ]


def rule_flag_names(columns: list[str]) -> list[str]:
    return [r.flag for r in sale_rules(columns)]


def all_flag_names(columns: list[str]) -> list[str]:
    """The 21 flags in table order: four parse-failure flags, then the 17 rule flags."""
    return [f for f in PARSE_FLAGS if f.replace("_parse_failed_flag", "") in columns] + \
        rule_flag_names(columns)


# ---------------------------------------------------------------- typed and enriched

def type_sold(raw: DataFrame) -> DataFrame:
    """Raw sold rows with every column parsed to its declared type, in table order."""
    return apply_declared_types(raw, schema.declared_type, keep=schema.KEEP_COLUMNS)


def enrich_with_rates(sold: DataFrame, rates: DataFrame) -> DataFrame:
    """All sold columns (raw), then ``year_month`` of the parsed close date and the mean
    30-year rate of that month (null when the month has none)."""
    return attach_by_month(sold, monthly_rates(rates), parse_date("CloseDate"), ["rate_30yr_fixed"])


def add_mortgage_rate(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with the monthly mean mortgage rate of its close month, written to a fresh folder."""
    return add_mortgage_rate_job(spark, root, run_folder(spark, "enriched_sales")).select(
        "source_file", "ListingKey", "CloseDate", "year_month", "rate_30yr_fixed")


def add_mortgage_rate_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the enriched sales, all their columns, and a report of how many have no rate.

    Returns the written sales."""
    enriched = enrich_with_rates(tables.sold_extracts(spark, root), tables.rate_observations(spark, root))
    enriched.write.mode("overwrite").parquet(f"{out_dir}/sales")
    sales = spark.read.schema(enriched.schema).parquet(f"{out_dir}/sales")
    write_report(unmatched_rate_count(sales), f"{out_dir}/reports/sales_without_rate")
    return sales


def unmatched_rate_count(enriched: DataFrame) -> DataFrame:
    """Number of enriched sales left without a rate."""
    return enriched.agg(F.count_if(F.col("rate_30yr_fixed").isNull()).alias("unmatched"))


# ---------------------------------------------------------------- flagged table

def flag_enriched(enriched: DataFrame) -> DataFrame:
    """The flagged table: typed columns with categories filled and agent full names rebuilt,
    ``year_month`` and ``rate_30yr_fixed``, four parse-failure flags, ``BuyerAgentFullName``
    and the 17 rule flags. Two projections over the scan; no shuffle."""
    cols = enriched.columns
    categories = set(schema.CATEGORY_COLUMNS)
    as_is = {"year_month", "rate_30yr_fixed", "PropertyType", *schema.KEEP_COLUMNS}
    parsed = [c for c in cols if c not in as_is]
    staged = with_stripped(enriched, {c: schema.declared_type(c) for c in parsed})

    def s(c: str) -> str:
        return ident(stripped_name(c))

    def name_of(first: str, last: str) -> str:
        return f"concat_ws(' ', {fill_missing_sql(s(first))}, {fill_missing_sql(s(last))})"

    select = []
    for c in cols:
        if c not in parsed:
            select.append(ident(c))
        elif c in categories:
            select.append(f"{fill_missing_sql(s(c))} AS {ident(c)}")
        elif c == "ListAgentFullName" and {"ListAgentFirstName", "ListAgentLastName"} <= set(cols):
            select.append(f"{name_of('ListAgentFirstName', 'ListAgentLastName')} AS {ident(c)}")
        else:
            select.append(f"{typed_from_stripped_sql(c, schema.declared_type(c))} AS {ident(c)}")
    for d, flag in zip(schema.DATE_COLUMNS, PARSE_FLAGS):
        if d in cols:
            select.append(f"NOT {is_missing_sql(s(d), True)} AND ({parse_date_sql(s(d), stripped=True)}) IS NULL AS {flag}")
    if {"BuyerAgentFirstName", "BuyerAgentLastName"} <= set(cols):
        select.append(f"{name_of('BuyerAgentFirstName', 'BuyerAgentLastName')} AS BuyerAgentFullName")
    projected = staged.selectExpr(*select)
    return apply_rules(projected, sale_rules(projected.columns))


def flagged_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every sold row, enriched, typed, filled and flagged.

    Nothing is stored: a caller that needs few columns reads and parses only those."""
    return flag_enriched(enrich_with_rates(tables.sold_extracts(spark, root),
                                           tables.rate_observations(spark, root)))


def removed(df: DataFrame) -> F.Column:
    """True for rows that cleaning removes (any of the nine removal flags)."""
    return any_flag([f for f in REMOVAL_FLAGS if f in df.columns])


def analysis_ready_rows(flagged: DataFrame) -> DataFrame:
    """Flagged rows that pass all nine removal rules; coordinate and parse flags remove nothing."""
    return parsed_once(flagged, ~removed(flagged))


def parsed_once(flagged: DataFrame, condition: F.Column) -> DataFrame:
    """Flagged rows that meet a condition on parsed columns.

    The optimizer would move the filter below the parsing and so run each parser once per flag that
    uses it. It leaves a filter in place that refers to a row number.
    """
    numbered = flagged.withColumn("_row", F.monotonically_increasing_id())
    return numbered.where(condition & (F.col("_row") >= 0)).drop("_row")


def geo_valid_rows(flagged: DataFrame) -> DataFrame:
    """Analysis-ready rows whose coordinates pass every coordinate check."""
    return parsed_once(flagged, ~removed(flagged) & ~F.col("invalid_coordinates_flag"))


GEO_VALID_COLUMNS = (
    "source_file", "ListingKey", "PropertyType", "CloseDate", "ClosePrice", "LivingArea",
    "City", "CountyOrParish", "PostalCode", "Latitude", "Longitude",
)


def analysis_ready_sales(spark: SparkSession, root: str) -> DataFrame:
    """Analysis-ready sales, all columns of the flagged sales available."""
    return analysis_ready_rows(flagged_sales(spark, root))


def residential_sales(spark: SparkSession, root: str) -> DataFrame:
    """Analysis-ready sales whose raw ``PropertyType`` is exactly ``Residential``."""
    return analysis_ready_sales(spark, root).where(F.col("PropertyType") == "Residential")


def sold_typed(spark: SparkSession, root: str) -> DataFrame:
    """Raw sold rows parsed to their declared types."""
    return type_sold(tables.sold_extracts(spark, root))


def unmatched_rate_months(spark: SparkSession, root: str) -> DataFrame:
    """Close months whose sales get no mortgage rate, with the number of sales and why:
    no readable close date, no observation that month, or only missing values."""
    rates = monthly_rates(tables.rate_observations(spark, root))
    enriched = enrich_with_rates(tables.sold_extracts(spark, root), tables.rate_observations(spark, root))
    gaps = enriched.where(F.col("rate_30yr_fixed").isNull()).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("sales"))
    # One row per calendar month on the rate side.
    known = F.broadcast(rates.select("year_month", F.lit(True).alias("_observed")))
    out = gaps.join(known, "year_month", "left")
    reason = (F.when(F.col("year_month").isNull(), "no_close_date")
              .when(F.col("_observed").isNull(), "no_observation").otherwise("all_missing"))
    return out.select("year_month", "sales", reason.alias("reason"))
