"""The network of offices that share deals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators.materialize import materialized
from parcelflow.plans.market import office_cobroke_pairs

#: Share of an office's influence that comes from its partners; the rest is the same for all.
PASSED_ON = 0.85
#: Rounds stop when no office changes by more than this share of its influence.
PRECISION = 1e-6
ROUNDS_PER_CHECK = 4


def office_influence(spark: SparkSession, root: str) -> DataFrame:
    """Offices ranked by whom they share deals with, where well-connected partners count more."""
    pairs = office_cobroke_pairs(spark, root).where(
        "NOT in_house AND ListOfficeName != 'Unknown' AND BuyerOfficeName != 'Unknown'")
    return influence(pairs.select(F.col("ListOfficeName").alias("a"), F.col("BuyerOfficeName").alias("b"), "sales"))


def influence(deals: DataFrame) -> DataFrame:
    """``office``, its ``partners``, the ``sales`` it shares and its ``influence``; all influence sums to 1.

    ``deals`` has the ``sales`` between ``a`` and ``b``, in either order and any number of rows. Each office
    passes its influence on to its partners in proportion to their deals. The first guess, the share of all deals, is
    close, so few rounds are needed; each is one join and one sum over the ties.
    """
    both = deals.select("a", "b", "sales").union(deals.select("b", "a", "sales"))
    ties = materialized(both.groupBy("a", "b").agg(F.sum("sales").alias("tie")), "office_ties")
    offices = materialized(ties.groupBy("a").agg(F.count("*").alias("partners"), F.sum("tie").alias("sales")), "offices")
    n, total = offices.agg(F.count("*"), F.sum("sales")).first()
    passed = materialized(ties.join(offices.select(F.col("a").alias("b"), "sales"), "b")
                          .select("a", "b", (F.col("tie") / F.col("sales")).alias("share")), "office_ties")
    found = offices.select("a", (F.col("sales") / F.lit(total)).alias("influence"))
    while n:
        for _ in range(ROUNDS_PER_CHECK):
            before = found
            received = passed.join(before.select(F.col("a").alias("b"), "influence"), "b").groupBy("a").agg(
                F.sum(F.col("influence") * F.col("share")).alias("received"))
            found = received.select("a", ((1 - PASSED_ON) / F.lit(n) + PASSED_ON * F.col("received")).alias("influence"))
        found = materialized(found.join(before.withColumnRenamed("influence", "before"), "a"), "office_influence")
        change = found.agg(F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence"))).first()[0]
        found = found.select("a", "influence")
        if change <= PRECISION:
            break
    return offices.join(found, "a").select(F.col("a").alias("office"), "partners", "sales", "influence")
