"""Profiling and bookkeeping of the raw sold and listing histories.

These jobs read the extracts as landed (raw text): row counts per file, repeats, drift
between monthly headers, property-type mix, missing values and numeric spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions import file_month, parse_date, parse_number
from parcelflow.functions.sql import ident
from parcelflow.functions.text import strip_sql
from parcelflow.operators.dedup import duplicate_keys, exact_repeats, latest_per_key
from parcelflow.operators.profile import dtype_report, missing_report, numeric_summary, table_shape, value_counts
from parcelflow.operators.upsert import KeyedTable
from parcelflow.plans import schema
from parcelflow.plans.sold import type_sold
from parcelflow.session import run_folder
from parcelflow.sources import tables
from parcelflow.sources.reports import read_report, write_report

RESIDENTIAL = "Residential"
SUMMARY_MEASURES = ("ClosePrice", "LivingArea", "DaysOnMarket")


def residential_rows(df: DataFrame) -> DataFrame:
    """Rows whose raw ``PropertyType`` is exactly ``Residential`` (case and spaces matter)."""
    return df.where(F.col("PropertyType") == RESIDENTIAL)


def residential_segment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each feed before and after keeping residential property."""
    def counts(df: DataFrame, feed: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows_total"),
                      F.count_if(F.col("PropertyType") == RESIDENTIAL).alias("rows_residential")
                      ).select(F.lit(feed).alias("feed"), "rows_total", "rows_residential")
    return counts(tables.sold_extracts(spark, root), "sold").unionByName(
        counts(tables.listing_extracts(spark, root), "listed"))


def property_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency, share and rank of each raw property type, null included, largest first."""
    counts = tables.sold_extracts(spark, root).groupBy("PropertyType").agg(F.count(F.lit(1)).alias("count"))
    # One row per distinct property type: a small window over the aggregate, not the table.
    w = Window.orderBy(F.desc("count"), F.asc_nulls_last("PropertyType"))
    total = F.sum("count").over(Window.partitionBy())
    return (counts.select("PropertyType", "count", (F.col("count") / total).alias("share"),
                          F.row_number().over(w).alias("rank"))
            .orderBy("rank"))


def sold_missing_report(sold: DataFrame) -> DataFrame:
    """Missing-value report over residential rows, one row per column in table order."""
    return missing_report(residential_rows(sold))


def sold_numeric_summary_of(sold: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, seven exact percentiles and max of close price,
    living area and days on market over residential rows. Values are the raw text read as
    a plain decimal: ``$`` or ``,`` make a value null here."""
    res = residential_rows(sold)
    return numeric_summary(res, {m: parse_number(m) for m in SUMMARY_MEASURES})


def sold_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    return sold_numeric_summary_of(tables.sold_extracts(spark, root))


def profile_sold_history(spark: SparkSession, root: str) -> DataFrame:
    """Run the full profile into a fresh folder; return the missing-value report of residential sales."""
    return profile_sold_job(spark, root, run_folder(spark, "sold_profile"))


def profile_sold_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the whole profile: shape and types over all rows, property-type frequencies,
    the residential numeric summary and the residential missing-value report."""
    sold = tables.sold_extracts(spark, root)
    write_report(table_shape(sold), f"{out_dir}/shape")
    write_report(dtype_report(spark, sold), f"{out_dir}/dtypes")
    write_report(value_counts(sold, "PropertyType"), f"{out_dir}/property_type_counts")
    write_report(sold_numeric_summary_of(sold), f"{out_dir}/numeric_summary")
    report = sold_missing_report(sold)
    write_report(report, f"{out_dir}/missing_report")
    return read_report(spark, f"{out_dir}/missing_report", report.schema)


def listing_missing_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value report over all listing rows, the repeated ``_1`` header copies excluded."""
    listed = tables.listing_extracts(spark, root)
    return missing_report(listed, [c for c in listed.columns if not _is_repeat(c, listed.columns)])


def yn_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """True, false and missing counts of every ``*YN`` column of the sold history."""
    sold = tables.sold_extracts(spark, root)
    yn = [c for c in sold.columns if c.endswith("YN")]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in yn:
        v = F.expr(f"lower({strip_sql(ident(c))})")
        aggs += [F.count_if(v == "true").alias(f"{c}__t"), F.count_if(v == "false").alias(f"{c}__f")]
    counts = F.array(*[F.struct(
        F.lit(c).alias("column"), F.col(f"{c}__t").alias("true_count"), F.col(f"{c}__f").alias("false_count"),
        (F.col("rows") - F.col(f"{c}__t") - F.col(f"{c}__f")).alias("missing_count")) for c in yn])
    return sold.agg(*aggs).select(F.inline(counts))


def category_fill_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many null or blank values of each category column become ``Unknown``, and the
    distinct values after trimming and filling (case kept)."""
    sold = tables.sold_extracts(spark, root)
    present = [c for c in schema.CATEGORY_COLUMNS if c in sold.columns]
    long = sold.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.expr(f"coalesce({strip_sql(ident(c))}, '')").alias("value"))
        for c in present])).alias("e")).select(
        "e.column", F.when(F.col("e.value") == "", "Unknown").otherwise(F.col("e.value")).alias("value"),
        (F.col("e.value") == "").alias("was_filled"))
    # Distinct (column, value) pairs first: a partial aggregate bounded by the distinct values.
    per_value = long.groupBy("column", "value").agg(F.count_if("was_filled").alias("filled"))
    return per_value.groupBy("column").agg(F.sum("filled").cast("bigint").alias("filled_count"),
                                           F.count(F.lit(1)).alias("distinct_after_fill"))


def _is_repeat(c: str, columns: list[str]) -> bool:
    return c.endswith(schema.REPEAT_SUFFIX) and c[: -len(schema.REPEAT_SUFFIX)] in columns


# ---------------------------------------------------------------- files and repeats

def extract_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct listings and exact repeat rows per monthly file of both feeds."""
    def per_file(df: DataFrame, feed: str) -> DataFrame:
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = versions.groupBy("source_file", "ListingKey").agg(
            F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
        return per_key.groupBy("source_file").agg(
            F.sum("_rows").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("exact_repeats"),
        ).select(F.lit(feed).alias("feed"), "source_file", "rows", "distinct_keys", "exact_repeats")
    return per_file(tables.sold_extracts(spark, root), "sold").unionByName(
        per_file(tables.listing_extracts(spark, root), "listed"))


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Whole sold rows that occur more than once, with their number of occurrences."""
    return exact_repeats(tables.sold_extracts(spark, root)).select("source_file", "ListingKey", "occurrences")


def duplicate_listing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Listings with more than one sold row: rows, files, distinct versions, identical copies."""
    return duplicate_keys(tables.sold_extracts(spark, root), "ListingKey", "source_file")


def schema_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """(file, column) pairs where a column is entirely null in that file yet has values
    in some other file: the header drift of the monthly extracts."""
    sold = tables.sold_extracts(spark, root)
    cols = [c for c in sold.columns if c != "source_file"]
    per_file = sold.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c)).alias(c) for c in cols])
    long = per_file.unpivot(["source_file", "rows"], cols, "column", "non_null")
    anywhere = F.max("non_null").over(Window.partitionBy("column"))
    # per_file holds one row per file, so this window runs over (files x columns) rows only.
    return (long.withColumn("_anywhere", anywhere)
            .where((F.col("non_null") == 0) & (F.col("_anywhere") > 0))
            .select("source_file", "column", F.col("rows").cast("bigint")))


def extract_window_check(spark: SparkSession, root: str) -> DataFrame:
    """Per sold file: rows closing in the file's month, earlier, later, or with no date."""
    sold = tables.sold_extracts(spark, root)
    close = parse_date("CloseDate")
    close_key = F.date_format(close, "yyyyMM")
    fm = file_month("source_file")
    return sold.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(close_key == fm).alias("in_month"),
        F.count_if(close_key < fm).alias("closed_earlier"),
        F.count_if(close_key > fm).alias("closed_later"),
        F.count_if(close.isNull()).alias("no_date"))


def late_sales_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How each close month's sale count grows as later files report late sales.

    Counts are aggregated per (close month, file month) first, so the running totals run
    over a grid of months, never over sales.
    """
    sold = tables.sold_extracts(spark, root)
    fm = file_month("source_file")
    file_ym = F.concat(F.substring(fm, 1, 4), F.lit("-"), F.substring(fm, 5, 2))
    with_months = sold.select(F.date_format(parse_date("CloseDate"), "yyyy-MM").alias("close_month"),
                              file_ym.alias("file_month"))
    bounds = with_months.agg(F.min("file_month").alias("first"), F.max("file_month").alias("last"))
    counts = (with_months.where(F.col("close_month").isNotNull())
              .groupBy("close_month", "file_month").agg(F.count(F.lit(1)).alias("n")))
    counts = counts.join(F.broadcast(bounds), (F.col("close_month") >= F.col("first"))
                         & (F.col("close_month") <= F.col("last")))
    # The month grid: every as-of month from the close month through the last file month.
    grid = (counts.select("close_month", "last").distinct()
            .select("close_month", F.explode(F.sequence(
                F.to_date(F.concat(F.col("close_month"), F.lit("-01"))),
                F.to_date(F.concat(F.col("last"), F.lit("-01"))),
                F.expr("INTERVAL 1 MONTH"))).alias("as_of")))
    grid = grid.select("close_month", F.date_format("as_of", "yyyy-MM").alias("as_of_month"))
    # A sale reported in a file before its close month is known from its close month on.
    per_month = (counts.select("close_month", F.greatest("file_month", "close_month").alias("as_of_month"), "n")
                 .groupBy("close_month", "as_of_month").agg(F.sum("n").alias("n")))
    joined = grid.join(per_month, ["close_month", "as_of_month"], "left").fillna(0, ["n"])
    w = Window.partitionBy("close_month").orderBy("as_of_month")
    known = F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0))
    final = F.sum("n").over(Window.partitionBy("close_month"))
    return (joined.select("close_month", "as_of_month", known.cast("bigint").alias("known_sales"),
                          final.alias("_final"))
            .select("close_month", "as_of_month", "known_sales",
                    F.try_divide(F.col("known_sales"), F.col("_final").cast("double")).alias("final_share")))


# ---------------------------------------------------------------- latest record per key

def latest_sales(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One typed row per listing of raw sales: latest file month, then largest close price
    (nulls last); ``copies`` counts the key's input rows. ``columns`` limits the typed
    payload to what the caller needs (all columns by default)."""
    if columns is not None:
        raw = raw.select(*dict.fromkeys(["ListingKey", "source_file", "ClosePrice", *columns]))
    order = [file_month("source_file"), F.col("ClosePrice").isNotNull(), F.col("ClosePrice")]
    return latest_per_key(type_sold(raw), "ListingKey", order)


def sold_latest(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The latest record of each listing in the sold history (see :func:`latest_sales`)."""
    return latest_sales(tables.sold_extracts(spark, root), columns)


LATEST_COLUMNS = ["source_file", "CloseDate", "ClosePrice", "PropertyType", "City", "ListOfficeName"]


def sold_latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    return sold_latest(spark, root, LATEST_COLUMNS).select(
        "ListingKey", "source_file", "copies", "CloseDate", "ClosePrice", "PropertyType", "City", "ListOfficeName")


# ---------------------------------------------------------------- current sold table

SOLD_ORDER = ["_file_month", "_has_price", "ClosePrice"]


def sold_upsert_rows(sold: DataFrame) -> DataFrame:
    """Typed sold rows with the columns the current table orders by."""
    typed = type_sold(sold)
    return typed.select("ListingKey", file_month("source_file").alias("_file_month"),
                        F.col("ClosePrice").isNotNull().alias("_has_price"),
                        *[c for c in typed.columns if c != "ListingKey"])


def merge_sold_months(spark: SparkSession, sold: DataFrame, table_root: str,
                      months: list[str] | None = None) -> DataFrame:
    """Upsert monthly sold files into the current sold table, one after another in month order.

    The table is keyed by listing; a later file replaces a key's row and a new key is
    inserted. Months already in the table's ledger are skipped, so rerunning a month or
    resuming after a stop changes nothing. Each merge reads and writes its own month only.
    """
    table = KeyedTable(spark, table_root, "ListingKey", SOLD_ORDER)
    files: dict[str, list[str]] = {}
    for r in sold.select("source_file", file_month("source_file").alias("month")).distinct().collect():
        files.setdefault(r.month, []).append(r.source_file)
    for m in sorted(files if months is None else set(months) & set(files)):
        # Naming the files lets the scan skip row groups of other months.
        table.merge(sold_upsert_rows(sold.where(F.col("source_file").isin(files[m]))), f"month-{m}")
    return table.current()


def merge_sold_month_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Build the current sold table month by month under the checkpoint root."""
    sold = tables.sold_extracts(spark, root).select("ListingKey", *LATEST_COLUMNS)
    cur = merge_sold_months(spark, sold, run_folder(spark, "sold_current"))
    return cur.select("ListingKey", "source_file", "copies", "CloseDate", "ClosePrice",
                      "PropertyType", "City", "ListOfficeName")
