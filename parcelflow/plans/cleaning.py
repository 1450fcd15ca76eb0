"""Cleaning the enriched sold history into three tiers with audit reports.

The flagged table is written once as Parquet. One aggregate over it yields every null,
flag and tier count; only that single row reaches the driver, where it decides which
columns to drop (a schema decision no lazy plan can express). The analysis-ready and
geo-valid tiers are then pruned, filtered scans of the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.sql import ident
from parcelflow.operators.quality import counted, flag_counts, flag_report, geo_report
from parcelflow.plans import schema
from parcelflow.plans.sold import (
    COORDINATE_FLAGS,
    GEO_VALID_COLUMNS,
    REMOVAL_FLAGS,
    all_flag_names,
    analysis_ready_rows,
    flagged_sales,
    geo_valid_rows,
    removed,
)
from parcelflow.session import run_folder
from parcelflow.sources.reports import write_report, write_text


def dropped_columns(flagged: DataFrame, protected=schema.PROTECTED_COLUMNS,
                    listed=schema.LISTED_DROP_COLUMNS,
                    threshold: float = schema.SPARSE_THRESHOLD) -> DataFrame:
    """``column, reason, missing_pct`` for each column the cleaned table drops.

    Sparse: null share strictly above ``threshold``, not protected, not a flag. Listed:
    present among ``listed``. A column that is both gets the sparsity reason. Sparse
    columns come first in table order, then listed ones in list order.
    """
    listed_pos = {c: i for i, c in enumerate(listed)}
    # Columns that stay in any case are neither read nor parsed.
    cols = [c for c in flagged.columns if c in listed_pos or not (c in protected or c.endswith("_flag"))]
    nulls = counted(flagged, cols, lambda c: f"{ident(c)} IS NULL", "column", "missing", "missing_pct")
    may_be_sparse = F.col("column").isin([c for c in cols if c not in protected and not c.endswith("_flag")])
    listed_position = F.element_at(F.create_map(*[x for c, i in listed_pos.items() for x in (F.lit(c), F.lit(i))]),
                                   F.col("column"))
    report = (nulls.withColumn("listed_position", listed_position)
              .withColumn("sparse", may_be_sparse & F.coalesce(F.col("missing_pct") > threshold, F.lit(False)))
              .where(F.col("sparse") | F.col("listed_position").isNotNull()))
    return (report
            .withColumn("reason", F.when(F.col("sparse"), F.lit(schema.SPARSE_REASON))
                        .otherwise(F.lit(schema.LISTED_REASON)))
            .orderBy(F.when(F.col("sparse"), 0).otherwise(1),
                     F.when(F.col("sparse"), F.col("position")).otherwise(F.col("listed_position")))
            .select("column", "reason", "missing_pct"))


def cleaned_type_report(spark: SparkSession, flagged: DataFrame, dropped: list[str]) -> DataFrame:
    """``position, column, dtype_after_cleaning`` of the analysis-ready table."""
    kept = [(name, t) for name, t in flagged.dtypes if name not in set(dropped)]
    rows = [(i + 1, name, t) for i, (name, t) in enumerate(kept)]
    return spark.createDataFrame(rows, "position int, column string, dtype_after_cleaning string")


def summary_lines(summary: dict, flags: list[tuple[str, int, float | None]]) -> list[str]:
    """Plain-text cleaning summary: tier counts, column counts, one line per flag."""
    lines = [
        "Sold data cleaning summary",
        f"Rows in: {summary['rows_in']}",
        f"Rows removed: {summary['rows_removed']}",
        f"Rows analysis-ready: {summary['rows_clean']}",
        f"Rows geo-valid: {summary['rows_geo_valid']}",
        f"Columns in: {summary['columns_in']}",
        f"Columns dropped: {summary['columns_dropped']}",
        f"Columns final: {summary['columns_final']}",
        "Flag counts (before removal):",
    ]
    for name, n, pct in flags:
        share = 0.0 if pct is None else pct * 100
        lines.append(f"- {name}: {n} ({share:.2f}%)")
    return lines


SUMMARY_SCHEMA = ("rows_in bigint, rows_removed bigint, rows_clean bigint, rows_geo_valid bigint, "
                  "columns_in bigint, columns_dropped bigint, columns_final bigint")


def clean_sold_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the flagged, analysis-ready, geo-valid and quarantine tables plus the flag,
    geographic, dropped-column and type reports and a text summary under ``out_dir``.

    Returns the one-row summary of row and column counts.
    """
    flagged_path = f"{out_dir}/flagged"
    flagged_sales(spark, root).write.mode("overwrite").parquet(flagged_path)
    flagged = spark.read.parquet(flagged_path)
    flags = all_flag_names(flagged.columns)

    drop_rows = dropped_columns(flagged).collect()
    dropped = [r["column"] for r in drop_rows]

    ready = ~removed(flagged)
    tiers = flagged.select(*flags, ready.alias("_clean"),
                           (ready & ~F.col("invalid_coordinates_flag")).alias("_geo_valid"))
    totals = flag_counts(tiers, flags + ["_clean", "_geo_valid"]).first()
    columns_in = len(flagged.columns) - 22
    summary = {
        "rows_in": totals["rows"],
        "rows_removed": totals["rows"] - totals["_clean"],
        "rows_clean": totals["_clean"],
        "rows_geo_valid": totals["_geo_valid"],
        "columns_in": columns_in,
        "columns_dropped": len(dropped),
        "columns_final": columns_in + 22 - len(dropped),
    }

    for tier in TIERS:
        write_tier(flagged, tier, dropped, out_dir)

    # The four reports are small; they are built from the single count row above.
    n = totals["rows"]
    share = (lambda k: None if n == 0 else k / n)
    flag_rows = sorted(((f, totals[f], share(totals[f])) for f in flags), key=lambda r: (-r[1], r[0]))
    geo_rows = [(f, totals[f], share(totals[f])) for f in COORDINATE_FLAGS]
    write_report(spark.createDataFrame(flag_rows, "flag string, true_count bigint, true_pct double"),
                 f"{out_dir}/reports/flag_counts")
    write_report(spark.createDataFrame(geo_rows, "geo_check string, issue_count bigint, issue_pct double"),
                 f"{out_dir}/reports/geographic_quality")
    write_report(spark.createDataFrame([tuple(r) for r in drop_rows], "column string, reason string, missing_pct double"),
                 f"{out_dir}/reports/dropped_columns")
    write_report(cleaned_type_report(spark, flagged, dropped), f"{out_dir}/reports/data_types_after_cleaning")
    write_text(spark, summary_lines(summary, flag_rows), f"{out_dir}/reports/cleaning_summary")
    return spark.createDataFrame([tuple(summary.values())], SUMMARY_SCHEMA)


def quarantine_rows(flagged: DataFrame) -> DataFrame:
    """Removed sales with the sorted names of the removal rules each one broke."""
    present = [f for f in REMOVAL_FLAGS if f in flagged.columns]
    reasons = F.array_sort(F.filter(
        F.array(*[F.when(F.col(f), F.lit(f)) for f in present]), lambda x: x.isNotNull()))
    return flagged.where(removed(flagged)).select("source_file", "ListingKey", reasons.alias("reasons"))


TIERS = {"analysis_ready": analysis_ready_rows, "geo_valid": geo_valid_rows, "quarantine": quarantine_rows}


def write_tier(flagged: DataFrame, tier: str, dropped: list[str], out_dir: str) -> DataFrame:
    """Write one of TIERS under ``out_dir``, without the dropped columns, and read it back."""
    rows = TIERS[tier](flagged).drop(*dropped)
    rows.write.mode("overwrite").parquet(f"{out_dir}/{tier}")
    return flagged.sparkSession.read.schema(rows.schema).parquet(f"{out_dir}/{tier}")


def written_tiers(spark: SparkSession, root: str, *tiers: str) -> list[DataFrame]:
    """Clean the sales and write the named tiers side by side into a fresh folder."""
    flagged, out = flagged_sales(spark, root), run_folder(spark, "cleaned_sales")
    dropped = [r["column"] for r in dropped_columns(flagged).collect()]
    return [write_tier(flagged, tier, dropped, out) for tier in tiers]


# ---------------------------------------------------------------- registered queries

def clean_sold(spark: SparkSession, root: str) -> DataFrame:
    """Run the full cleaning job into a fresh folder under the checkpoint root; return the summary."""
    return clean_sold_job(spark, root, run_folder(spark, "clean_sold"))


def sold_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    flagged = flagged_sales(spark, root)
    return flagged.select("source_file", "ListingKey", "ListAgentFullName", "BuyerAgentFullName",
                          *all_flag_names(flagged.columns))


def sold_analysis_ready(spark: SparkSession, root: str) -> DataFrame:
    """Write the analysis-ready sales; return their core columns."""
    ready, = written_tiers(spark, root, "analysis_ready")
    return ready.select(*schema.PROTECTED_COLUMNS)


def sold_geo_valid(spark: SparkSession, root: str) -> DataFrame:
    """Write the map-ready sales; return what a map needs of them."""
    valid, = written_tiers(spark, root, "geo_valid")
    return valid.select(*GEO_VALID_COLUMNS)


def sold_flag_report(spark: SparkSession, root: str) -> DataFrame:
    flagged = flagged_sales(spark, root)
    return flag_report(flagged, all_flag_names(flagged.columns))


def sold_geo_report(spark: SparkSession, root: str) -> DataFrame:
    return geo_report(flagged_sales(spark, root), list(COORDINATE_FLAGS))


def dropped_columns_report(spark: SparkSession, root: str) -> DataFrame:
    return dropped_columns(flagged_sales(spark, root))


def cleaned_types(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the analysis-ready table with their Spark SQL types after cleaning."""
    flagged = flagged_sales(spark, root)
    dropped = [r["column"] for r in dropped_columns(flagged).collect()]
    return cleaned_type_report(spark, flagged, dropped)


def removed_sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the removed sales next to the analysis-ready ones; return them with their reasons."""
    return written_tiers(spark, root, "analysis_ready", "quarantine")[1]


def flag_rates_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each flag's count per monthly sold file, zero counts included."""
    flagged = flagged_sales(spark, root)
    flags = all_flag_names(flagged.columns)
    per_file = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(f)).alias(f) for f in flags])
    entries = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).cast("bigint").alias("true_count"))
                        for f in flags])
    return per_file.select("source_file", F.col("rows").cast("bigint"), F.inline(entries)).select(
        "source_file", "flag", "rows", "true_count")


def quality_by_office(spark: SparkSession, root: str) -> DataFrame:
    """Rows, removed rows and rows without usable coordinates per listing office."""
    flagged = flagged_sales(spark, root)
    out = flagged.groupBy("ListOfficeName").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(removed(flagged)).alias("removed"),
        F.count_if(F.col("invalid_coordinates_flag")).alias("geo_invalid"))
    return out.withColumn("removed_share", F.col("removed") / F.col("rows"))
