"""Profiling: shape, frequencies, missing values and numeric distributions.

Every report is a single aggregate over the table (partial aggregation on each partition,
one small final merge), reshaped into one row per column or statistic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions import is_missing_text
from parcelflow.functions.sql import ident
from parcelflow.functions.text import is_missing_sql
from parcelflow.operators.quality import counted, unpivot_counts
from parcelflow.operators.quantiles import aggregate_with_percentiles

PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
PERCENTILE_LABELS = ("1%", "5%", "25%", "50%", "75%", "95%", "99%")


def table_shape(df: DataFrame) -> DataFrame:
    """``rows, columns`` of a table."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("bigint").alias("columns"))


def dtype_report(spark: SparkSession, df: DataFrame, type_col: str = "dtype") -> DataFrame:
    """``position, column, <type_col>`` from the schema alone; no data is scanned."""
    rows = [(i + 1, name, t) for i, (name, t) in enumerate(df.dtypes)]
    return spark.createDataFrame(rows, f"position int, column string, {type_col} string")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each value of ``col``, null included, largest first."""
    return df.groupBy(col).count().orderBy(F.desc("count"), F.asc_nulls_last(col))


def missing_report(df: DataFrame, columns: Sequence[str] | None = None,
                   missing: Callable[[str], Column] | None = None,
                   threshold: float = 0.9) -> DataFrame:
    """Per column, in table order: ``missing_count``, ``missing_pct`` (0-1, null when
    there are no rows), and ``flag_gt_90pct_missing`` for a share strictly above
    ``threshold``. By default a value is missing when it is null, blank or a
    missing-value token."""
    columns = list(columns if columns is not None else df.columns)
    if missing is None:
        report = counted(df, columns, lambda c: is_missing_sql(ident(c)), "column", "missing_count", "missing_pct")
    else:
        counts = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(missing(c)).alias(c) for c in columns])
        report = unpivot_counts(counts, columns, "column", "missing_count", "missing_pct")
    return (report.withColumn("flag_gt_90pct_missing",
                              F.coalesce(F.col("missing_pct") > F.lit(threshold), F.lit(False)))
            .orderBy("position").drop("position"))


def numeric_summary(df: DataFrame, values: dict[str, Column],
                    percentiles: Sequence[float] = PERCENTILES,
                    labels: Sequence[str] = PERCENTILE_LABELS) -> DataFrame:
    """One row per statistic (count, mean, std, min, percentiles, max), one double column
    per measure. Percentiles are exact with linear interpolation; std is the sample one."""
    names = list(values)
    aggs, specs = [], {}
    for i, name in enumerate(names):
        v = values[name]
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"),
                 F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
        specs.update({f"p{i}_{k}": (v, p) for k, p in enumerate(percentiles)})
    agg = aggregate_with_percentiles(df, [], aggs, specs)
    stats = ["count", "mean", "std", "min", *labels, "max"]

    def stat_value(stat: str, i: int) -> Column:
        if stat == "count":
            return F.col(f"n{i}").cast("double")
        if stat == "mean":
            return F.col(f"a{i}")
        if stat == "std":
            return F.col(f"s{i}")
        if stat == "min":
            return F.col(f"lo{i}")
        if stat == "max":
            return F.col(f"hi{i}")
        return F.col(f"p{i}_{list(labels).index(stat)}")

    rows = F.array(*[
        F.struct(F.lit(k).alias("position"), F.lit(stat).alias("statistic"),
                 *[stat_value(stat, i).cast("double").alias(name) for i, name in enumerate(names)])
        for k, stat in enumerate(stats)
    ])
    return agg.select(F.inline(rows)).orderBy("position").drop("position")
