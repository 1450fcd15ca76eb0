"""The sold history as monthly CSV files: delivered, stacked into one file, and extended by a new month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions import file_month
from parcelflow.session import run_folder
from parcelflow.sources import tables
from parcelflow.sources.csv_files import scan_csv, scan_months, union_by_name, write_csv


def write_monthly_files(sold: DataFrame, folder: str, feed: str = "sold") -> list[str]:
    """Write the rows of each monthly file as ``<folder>/<feed><yyyyMM>.csv``, without columns that the month
    lacks, as the service delivers them; returns the months."""
    months = sold.groupBy(file_month("source_file").alias("month")).agg(
        *[F.count(F.col(c)).alias(c) for c in sold.columns]).orderBy("month").collect()
    for m in months:
        columns = [c for c in sold.columns if c != "source_file" and m[c]]
        write_csv(sold.where(file_month("source_file") == m.month).select(*columns), f"{folder}/{feed}{m.month}.csv")
    return [m.month for m in months]


def combine_months(spark: SparkSession, folder: str, months: Sequence[str], out: str, feed: str = "sold") -> DataFrame:
    """Stack monthly files by column name, write them as one history to ``out`` and read that back."""
    write_csv(scan_months(spark, folder, feed, months), out)
    return scan_csv(spark, out)


def append_month(spark: SparkSession, history: str, folder: str, month: str, out: str, feed: str = "sold") -> DataFrame:
    """A stored history with one more month, written to ``out``. A month that it already holds is replaced."""
    earlier = scan_csv(spark, history).where(F.col("source_file") != f"{feed}{month}.csv")
    write_csv(union_by_name([earlier, scan_months(spark, folder, feed, [month])]), out)
    return scan_csv(spark, out)


def sold_csv_history(spark: SparkSession, root: str) -> DataFrame:
    """The sold history by way of CSV: monthly files, a history of all but the last, then that month added.

    All values are text. Blank values and texts for missing ones come back as null.
    """
    folder = run_folder(spark, "sold_csv")
    months = write_monthly_files(tables.sold_extracts(spark, root), f"{folder}/months")
    history = combine_months(spark, f"{folder}/months", months[:-1] or months, f"{folder}/history")
    return append_month(spark, f"{folder}/history", f"{folder}/months", months[-1], f"{folder}/extended") if months else history
