"""Where the listing feed and the sold feed disagree about the same listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.text import null_if_missing, strip_text
from parcelflow.plans import schema
from parcelflow.plans.history import sold_latest
from parcelflow.plans.listings import current_listings, without_repeats
from parcelflow.sources import tables

OUTCOMES = ("agree", "differ", "only_listing", "only_sold", "neither")


def comparable(df: DataFrame, columns: list[str]) -> DataFrame:
    """The listing key and one struct of typed values; text is trimmed and in lower case."""
    def value(c: str) -> Column:
        if schema.declared_type(c) != "string":
            return F.col(c)
        return F.lower(strip_text(c))

    status = df.withColumn("MlsStatus", null_if_missing("MlsStatus")) if "MlsStatus" in columns else df
    return status.select("ListingKey", F.struct(*[value(c).alias(c) for c in columns]).alias("facts"))


def compared_columns(listings: DataFrame, sales: DataFrame, columns: list[str]) -> DataFrame:
    """Per column, the number of listings in both tables whose values agree, differ, or are missing in the
    listing feed, the sold feed or both. All columns are counted in one pass over the joined listings."""
    both = comparable(listings, columns).withColumnRenamed("facts", "a").join(
        comparable(sales, columns).withColumnRenamed("facts", "b"), "ListingKey")

    def outcome(c: str) -> Column:
        a, b = F.col(f"a.{c}"), F.col(f"b.{c}")
        return (F.when(a.isNull() & b.isNull(), "neither").when(b.isNull(), "only_listing")
                .when(a.isNull(), "only_sold").when(a == b, "agree").otherwise("differ"))

    results = both.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), outcome(c).alias("outcome")) for c in columns])).alias("r"))
    return results.groupBy("r.column").agg(*[F.count_if(F.col("r.outcome") == o).alias(o) for o in OUTCOMES])


def feed_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Column by column, how often the two feeds contradict each other about a listing."""
    listed = without_repeats(tables.listing_extracts(spark, root))
    sold = tables.sold_extracts(spark, root).columns
    columns = [c for c in listed.columns if c in sold and c not in ("source_file", "ListingKey")]
    return compared_columns(current_listings(listed, columns), sold_latest(spark, root, columns), columns)
