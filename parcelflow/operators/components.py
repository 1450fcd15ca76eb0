"""Connected components of a link table, by alternating star contractions.

Each round links every node to the smallest node it can see, which shortens long chains quickly.
All steps are aggregates and joins over the links, so no component is ever gathered in one task;
each round is written to the shared folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.operators.materialize import materialized


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Move each node's links to the smallest node it sees.

    With ``larger`` a node passes on its larger neighbours, else its smaller ones and itself.
    """
    seen = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        seen = seen.union(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = F.least(F.min("v"), F.col("u"))
    else:
        least = F.min("v")
    low = seen.groupBy("u").agg(least.alias("low"))
    moved = seen.join(low, "u")
    if larger:
        moved = moved.where("v > u").select("low", "v")
    else:
        moved = moved.select("low", "v").union(low.select("low", F.col("u").alias("v")))
    return moved.where("low < v").select(F.col("v").alias("a"), F.col("low").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all but the smallest nodes.

    ``links`` has two columns of one type that can be ordered; direction, repeats and links from a
    node to itself do not matter. No links give no rows.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = materialized(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
                         "components")
    mark = None
    while True:
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = new
        links = materialized(_star(_star(links, larger=True), larger=False), "components")
