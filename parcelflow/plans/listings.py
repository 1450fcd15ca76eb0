"""The listing history: stacking monthly files, typing, current status and outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions import file_month, year_month
from parcelflow.functions.sql import ident
from parcelflow.functions.text import fill_category_sql, null_if_missing, strip_sql
from parcelflow.operators.dedup import latest_per_key
from parcelflow.operators.quantiles import aggregate_with_percentiles
from parcelflow.operators.quality import apply_rules
from parcelflow.operators.typing import apply_declared_types, typed_column
from parcelflow.plans import schema
from parcelflow.plans.history import sold_latest
from parcelflow.plans.sold import COORDINATE_FLAGS, coordinate_rules
from parcelflow.session import run_folder
from parcelflow.sources import tables


def without_repeats(df: DataFrame) -> DataFrame:
    """Drop each ``<name>_1`` column whose first copy ``<name>`` exists."""
    cols = df.columns
    suffix = schema.REPEAT_SUFFIX
    return df.drop(*[c for c in cols if c.endswith(suffix) and c[: -len(suffix)] in cols])


def type_listings(raw: DataFrame, as_is: Sequence[str] = ()) -> DataFrame:
    """Raw listing rows typed by the declared schema, repeated header copies dropped.

    Columns in ``as_is`` keep their raw text."""
    return apply_declared_types(without_repeats(raw), schema.declared_type, keep=[*schema.KEEP_COLUMNS, *as_is])


def listing_typed(spark: SparkSession, root: str) -> DataFrame:
    return type_listings(tables.listing_extracts(spark, root))


def listing_history(listed: DataFrame, months: Sequence[str] | None = None) -> DataFrame:
    """Stack monthly listing rows by name, resolving repeated headers, with ``extract_month``.

    ``months`` (``yyyyMM``) selects files; a requested month without rows is an error.
    Raw values and exact repeats are kept.
    """
    out = without_repeats(listed).withColumn("extract_month", file_month("source_file"))
    out = out.select("extract_month", *[c for c in out.columns if c != "extract_month"])
    if months is None:
        return out
    months = [str(m) for m in months]
    out = out.where(F.col("extract_month").isin(months))
    found = {r["extract_month"] for r in out.groupBy("extract_month").count().collect()}
    missing = sorted(set(months) - found)
    if missing:
        raise ValueError(f"no listing file for month(s): {', '.join(missing)}")
    return out


def build_listing_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the listing history of all months into a fresh folder and return it."""
    history = listing_history(tables.listing_extracts(spark, root))
    path = run_folder(spark, "listing_history")
    write_listing_history(history, path)
    return spark.read.schema(history.schema).parquet(path).select(*history.columns)


def write_listing_history(history: DataFrame, path: str) -> None:
    """Write the history partitioned by ``extract_month``, replacing only the months written.

    Rebalancing keeps a month in few files but splits one too large for a task."""
    (history.hint("rebalance", F.col("extract_month")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("extract_month").parquet(path))


def repeated_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows where a repeated header copy differs from its first copy (null-safe)."""
    listed = tables.listing_extracts(spark, root)
    cols = listed.columns
    suffix = schema.REPEAT_SUFFIX
    pairs = [(c, c[: -len(suffix)]) for c in cols if c.endswith(suffix) and c[: -len(suffix)] in cols]
    counts = listed.agg(F.count(F.lit(1)).alias("rows"),
                        *[F.count_if(~F.col(a).eqNullSafe(F.col(b))).alias(a) for a, b in pairs])
    return counts.unpivot(["rows"], [a for a, _ in pairs], "column", "differing").select(
        "column", "rows", "differing")


def listing_coordinate_flags(spark: SparkSession, root: str) -> DataFrame:
    """The five coordinate checks applied to every listing row (first coordinate copies)."""
    listed = tables.listing_extracts(spark, root)
    coords = listed.select("source_file", "ListingKey", typed_column("Latitude", "double"),
                           typed_column("Longitude", "double"))
    return apply_rules(coords, coordinate_rules()).select("source_file", "ListingKey", *COORDINATE_FLAGS)


def listing_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (file month, raw status), null a status of its own."""
    listed = tables.listing_extracts(spark, root)
    return listed.groupBy(file_month("source_file").alias("extract_month"), "MlsStatus").agg(
        F.count(F.lit(1)).alias("count"))


def current_listings(listed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One typed row per listing from its latest file month, with ``copies``. Its status is the raw
    one, trimmed: blanks and texts such as 'NA' are statuses too.

    ``columns`` limits the typed payload to what the caller needs (all by default)."""
    if columns is not None:
        listed = listed.select("ListingKey", "source_file", *[c for c in columns if c not in ("ListingKey", "source_file")])
    typed = type_listings(listed, as_is=["MlsStatus"])
    if "MlsStatus" in typed.columns:
        typed = typed.withColumn("MlsStatus", F.expr(strip_sql(ident("MlsStatus"))))
    return latest_per_key(typed, "ListingKey", [file_month("source_file")])


def listing_current_status(spark: SparkSession, root: str) -> DataFrame:
    return current_listings(tables.listing_extracts(spark, root),
                            ["MlsStatus", "ListingContractDate", "ListPrice"]).select(
        "ListingKey", "source_file", "MlsStatus", "ListingContractDate", "ListPrice", "copies")


def listing_to_sale(spark: SparkSession, root: str) -> DataFrame:
    """Each listing followed to its sale: sold or not, close date, days to close and the
    sale-to-list price ratio. Both sides hold one row per key, so this is a plain
    shuffle join on the key with no skew."""
    listings = current_listings(tables.listing_extracts(spark, root), ["ListingContractDate", "ListPrice"]).select(
        "ListingKey", "ListingContractDate", F.col("ListPrice").alias("_list_price"))
    sales = sold_latest(spark, root, ["CloseDate", "ClosePrice"]).select(
        "ListingKey", F.lit(True).alias("_sold"), F.col("CloseDate").alias("close_date"),
        F.col("ClosePrice").alias("_close_price"))
    m = listings.join(sales, "ListingKey", "left")
    ratio = F.when(F.col("_list_price") != 0, F.col("_close_price") / F.col("_list_price"))
    return m.select(
        "ListingKey",
        year_month("ListingContractDate").alias("listed_month"),
        F.coalesce(F.col("_sold"), F.lit(False)).alias("sold"),
        "close_date",
        F.datediff("close_date", "ListingContractDate").alias("days_to_close"),
        ratio.alias("close_to_list"))


def listing_conversion_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's new listings that sold, with the median days to close."""
    m = listing_to_sale(spark, root).where(F.col("listed_month").isNotNull())
    out = aggregate_with_percentiles(
        m, ["listed_month"], [F.count(F.lit(1)).alias("new_listings"), F.count_if("sold").alias("sold")],
        {"median_days_to_close": (F.col("days_to_close"), 0.5)})
    return out.select("listed_month", "new_listings", "sold", "median_days_to_close",
                      (F.col("sold") / F.col("new_listings")).alias("conversion"))


def price_reduction_share(spark: SparkSession, root: str) -> DataFrame:
    """How often and how deeply current listings cut their price, per listing month."""
    cur = current_listings(tables.listing_extracts(spark, root),
                           ["ListingContractDate", "ListPrice", "OriginalListPrice"])
    cur = cur.withColumn("listed_month", year_month("ListingContractDate")).where(
        F.col("listed_month").isNotNull())
    reduced = (F.col("ListPrice") < F.col("OriginalListPrice"))
    cut = F.when(reduced, 1 - F.try_divide(F.col("ListPrice"), F.col("OriginalListPrice")))
    out = aggregate_with_percentiles(
        cur, ["listed_month"],
        [F.count(F.lit(1)).alias("listings"), F.count_if(F.coalesce(reduced, F.lit(False))).alias("reduced")],
        {"median_cut": (cut, 0.5)})
    return out.select("listed_month", "listings", "reduced",
                      (F.col("reduced") / F.col("listings")).alias("reduced_share"), "median_cut")


def listing_days_on_market_by_status(spark: SparkSession, root: str) -> DataFrame:
    """How long current listings have been on the market, per listing month and status."""
    cur = current_listings(tables.listing_extracts(spark, root), ["MlsStatus", "ListingContractDate", "DaysOnMarket"])
    cur = cur.select(year_month("ListingContractDate").alias("listed_month"), F.lower(null_if_missing("MlsStatus")).alias("status"),
                     F.when(F.col("DaysOnMarket") >= 0, F.col("DaysOnMarket")).alias("days"))
    return aggregate_with_percentiles(
        cur, ["listed_month", "status"],
        [F.count(F.lit(1)).alias("listings"), F.count("days").alias("with_days")],
        {f"p{int(p * 100)}": (F.col("days"), p) for p in (0.25, 0.5, 0.75, 0.9)})


def residential_new_listings(spark: SparkSession, root: str) -> DataFrame:
    """Current residential listings with their filled county and listing month."""
    cur = current_listings(tables.listing_extracts(spark, root),
                           ["PropertyType", "CountyOrParish", "ListingContractDate"]).where(
        F.col("PropertyType") == "Residential")
    return cur.select(F.expr(fill_category_sql(ident("CountyOrParish"))).alias("CountyOrParish"),
                      year_month("ListingContractDate").alias("month"))


def sold_listing_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly sold file: sales, sales whose listing key occurs in the listing history,
    and that share. A low share means the listing feed misses listings that later sold.

    Sold rows are first reduced to (file, key) counts, so repeated copies of one key are
    combined before the join; the join is on distinct listing keys, so no key is hot.
    """
    sold = tables.sold_extracts(spark, root).groupBy("source_file", "ListingKey").agg(
        F.count(F.lit(1)).alias("_rows"))
    listed = tables.listing_extracts(spark, root).select("ListingKey").distinct().withColumn(
        "_listed", F.lit(True))
    joined = sold.join(listed, "ListingKey", "left")
    out = joined.groupBy("source_file").agg(
        F.sum("_rows").cast("bigint").alias("sales"),
        F.sum(F.when(F.col("_listed"), F.col("_rows")).otherwise(0)).cast("bigint").alias("with_listing"))
    return out.withColumn("coverage", F.col("with_listing") / F.col("sales"))
