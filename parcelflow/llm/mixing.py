"""Mix the sources of a corpus to target weights by Pareto order sampling.

Each source gets a target in words. A document is expected ``target / source size`` times: the
whole part as certain copies, the rest as an inclusion probability. Documents are ranked by random
odds divided by inclusion odds, and the ranking is cut where its words come nearest to what the
certain copies leave of the target. The size of the sample is thus fixed, not random.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcelflow.llm.common import WORD, documents, written

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_REPEAT = 2
SEED = 711
#: Characters at which a text is halfway from the least to the most preferred length.
HALFWAY_CHARS = 1000
#: Steps of the histogram that finds where a ranking is cut; only one step's rows are ever sorted.
STEPS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fuller_texts(text: Column) -> Column:
    """A preference for longer texts, from 1 for an empty one up to 2.

    It stays below 2, so that a source that is wanted twice can still be taken twice as a whole.
    """
    length = F.coalesce(F.length(text), F.lit(0))
    return 1 + length / (length + HALFWAY_CHARS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                   max_repeat: float = MAX_REPEAT) -> DataFrame:
    """Words to take from each source, from one row per source with its ``source_size``.

    The sources, by code point with null last, take the weights in turn and share ``budget`` times
    all words. No target exceeds ``max_repeat`` times its source; what a full source leaves goes to
    the others by weight. The windows see one row per source.
    """
    named = W.orderBy(F.asc_nulls_last("source"))
    by_need = W.orderBy("need", "turn")
    before, everyone = by_need.rowsBetween(W.unboundedPreceding, -1), by_need.rowsBetween(
        W.unboundedPreceding, W.unboundedFollowing)
    so_far = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    turns = (sizes.withColumn("turn", F.row_number().over(named) - 1)
             .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                F.col("turn") % len(weights) + 1))
             .withColumn("most", F.col("source_size") * float(max_repeat))
             .withColumn("need", F.col("most") / F.col("weight")))
    # The level that words per weight reach if all sources with a smaller need are full.
    levels = turns.withColumn(
        "level", (F.sum("source_size").over(everyone) * float(budget) - so_far("most"))
        / (F.sum("weight").over(everyone) - so_far("weight")))
    full = F.col("need") <= F.col("level")
    shared = F.min(F.when(~full, F.struct("need", "turn", "level"))).over(everyone)["level"]
    return levels.select("source", "source_size",
                         F.when(full, F.col("most")).otherwise(F.col("weight") * shared).alias("target"))


def _draws(rows: DataFrame, max_repeat: float) -> DataFrame:
    """Certain copies and place in the ranking, from ``preference``, ``chance`` and ``per_word``."""
    wanted = F.least(F.coalesce(F.col("per_word") * F.col("preference"), F.lit(0.0)), F.lit(float(max_repeat)))
    share, u = F.col("wanted") - F.col("certain"), F.col("chance")
    odds = u * (1 - F.col("share"))
    return (rows.withColumn("wanted", wanted).withColumn("certain", F.floor("wanted"))
            .withColumn("share", share)
            # odds(u) / odds(share), mapped from (0, infinity) to (0, 1); 1 for a share of 0
            .withColumn("place", odds / (odds + F.col("share") * (1 - u)))
            .withColumn("open", F.col("certain") < float(max_repeat)))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
        max_repeat: int = MAX_REPEAT, preference: Column | str | None = None, key: str = "doc_id",
        text: str = "text", source: str = "source", seed: int = SEED) -> DataFrame:
    """For every row of ``docs``: ``row`` (the whole row), ``size`` in words, ``source_size``,
    ``target`` (both of its source) and ``copies``, how often the mix takes it.

    ``preference`` is a column of positive weights, or its name, that make some documents of a source likelier
    than others; null counts as 1. Null and blank texts have size 0. A null source is a source.
    The draw depends on the seed, the key and the text alone, so reruns agree, and rows that repeat
    both are taken or left together. An empty table gives an empty result.
    """
    given = F.lit(1.0) if preference is None else F.col(preference) if isinstance(preference, str) else preference
    given = F.coalesce(given.cast("double"), F.lit(1.0))
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 11) + 0.5) / float(1 << 53)
    facts = [F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
             given.alias("preference"), chance.alias("chance")]
    light = written(docs.select(*facts), "mixing")

    sums = light.groupBy("source").agg(F.sum("size").alias("source_size"),
                                       F.sum(F.col("size") * F.col("preference")).alias("preferred"))
    targets = (source_targets(sums.select("source", "source_size"), weights, budget, max_repeat).alias("t")
               .join(sums.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")))
               .select("t.*", F.try_divide("target", "preferred").alias("per_word")))
    targets = written(targets, "mixing")
    cuts = written(_cuts(light, targets, max_repeat), "mixing")

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *facts)
    ranked = _draws(rows.join(cuts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))),
                    max_repeat)
    drawn = (F.col("open") & (F.col("place") <= F.col("cut"))).cast("long")
    return ranked.select("row", "size", "source_size", "target", (F.col("certain") + drawn).alias("copies"))


def _cuts(light: DataFrame, targets: DataFrame, max_repeat: float) -> DataFrame:
    """Each source's targets with ``cut``, the last place of the ranking that the mix takes."""
    ranked = _draws(light.join(targets.withColumnRenamed("source", "of"),
                               F.col("source").eqNullSafe(F.col("of"))), max_repeat)
    ranked = ranked.withColumn("step", F.floor(F.col("place") * STEPS))
    steps = ranked.groupBy("source", "step").agg(
        F.sum(F.when(F.col("open"), F.col("size")).otherwise(0)).alias("words"),
        F.sum(F.col("size") * F.col("certain")).alias("certain_words"), F.first("target").alias("target"))
    source = W.partitionBy("source")
    steps = (steps.withColumn("left", F.col("target") - F.sum("certain_words").over(source))
             .withColumn("before", F.sum("words").over(source.orderBy("step")) - F.col("words")))
    # The step in which the ranking reaches what is left; the last one if it never does.
    edge = (steps.where(F.col("before") < F.col("left")).groupBy("source")
            .agg(F.max(F.struct("step", "before", "left")).alias("edge")).select("source", "edge.*"))
    edge = edge.select(F.col("source").alias("of_edge"), F.col("step").alias("edge_step"),
                       (F.col("left") - F.col("before")).alias("room"))
    inside = (ranked.where("open").join(edge, F.col("source").eqNullSafe(F.col("of_edge"))
                                        & (F.col("step") == F.col("edge_step")))
              .groupBy("source", "room", "edge_step", "place").agg(F.sum("size").alias("words")))
    running = F.sum("words").over(W.partitionBy("source").orderBy("place")) - F.col("words") / 2
    last = (inside.withColumn("middle", running).groupBy(F.col("source").alias("of"))
            .agg(F.coalesce(F.max(F.when(F.col("middle") <= F.col("room"), F.col("place"))),
                            # none of this step: all before it
                            (F.min("edge_step") / STEPS) - 1e-12).alias("cut")))
    return (targets.join(last, targets["source"].eqNullSafe(last["of"]), "left")
            .select(targets["*"], F.coalesce("cut", F.lit(-1.0)).alias("cut")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    taken = mix(docs, **options).where("copies > 0")
    return taken.select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*")


def mixture_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's target."""
    return mix(documents(spark, root), preference=fuller_texts(F.col("text"))).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
