"""Period enrichment: monthly means and a many-to-one join on the month key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.functions import year_month


def monthly_mean(series: DataFrame, date_col: str, value_col: str,
                 out_col: str) -> DataFrame:
    """Plain mean of non-null values per calendar month; rows with a null date are dropped.

    Also returns ``observations`` (rows in the month) and ``missing`` (rows without a value).
    """
    return (series.where(F.col(date_col).isNotNull())
            .groupBy(year_month(date_col).alias("year_month"))
            .agg(F.avg(value_col).alias(out_col),
                 F.count(F.lit(1)).alias("observations"),
                 F.count_if(F.col(value_col).isNull()).alias("missing")))


def attach_by_month(facts: DataFrame, monthly: DataFrame, date: Column,
                    value_cols: list[str]) -> DataFrame:
    """Left join ``facts`` to a monthly dimension on the calendar month of ``date``.

    Adds ``year_month`` and the dimension's ``value_cols`` after the fact columns, keeping
    every fact row exactly once (the dimension has one row per month). The dimension is
    keyed by ``yyyy-MM``, so it can never exceed 12 rows per year of the calendar (under
    120,000 rows for every representable date): it is broadcast and the fact table is
    never shuffled.
    """
    dim = monthly.select(F.col("year_month").alias("_dim_month"), *value_cols)
    facts = facts.withColumn("year_month", year_month(date))
    joined = facts.join(F.broadcast(dim), facts["year_month"] == F.col("_dim_month"), "left")
    return joined.drop("_dim_month")
