"""Find documents that contain benchmark passages, even with some words replaced.

Spaced seeds do the search: fixed masks pick some words of each short window and ignore the rest,
so a replaced word in an ignored place changes nothing. Documents and benchmark items whose seeds
hash alike are aligned there, and the words around the hit are compared one by one. Short items, whose
few windows one replaced word could spoil, are also sought by some words in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.common import documents

#: Words that count in a window of SPAN words, one mask a line.
MASKS = (
    "1110010011",
    "1100110101",
    "1011001101",
)
SPAN = 10
#: Words in a row by which items of fewer than SPAN + ROW_WORDS words are also found.
ROW_WORDS = 5
#: Words compared around a hit (the whole item if it is shorter), and the share that must agree.
OVERLAP_WORDS = 20
MIN_SHARE = 0.8
#: Benchmark seeds that may be broadcast, about 24 bytes each; more are joined by a shuffle.
BROADCAST_SEEDS = 2_000_000


def hashed_words(text: Column) -> Column:
    """Hashes of the lower-case words of a text; letters, marks and digits make words."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.array_remove(parts, ""), lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame, at: str, rows_too: Column) -> DataFrame:
    """One row per window and mask of ``words``: the window's place ``at`` and its ``seed``.

    With ``rows_too`` there is one for every ROW_WORDS words in a row as well.
    """
    masks = [*MASKS, "1" * ROW_WORDS]
    places = F.sequence(F.lit(0), F.size("words") - F.when(rows_too, ROW_WORDS).otherwise(SPAN))
    windows = texts.where(F.size("words") >= F.when(rows_too, ROW_WORDS).otherwise(SPAN)).select("*", F.explode(places).alias(at))
    seeds = [F.when(rows_too if len(mask) < SPAN else F.col(at) + SPAN <= F.size("words"),
                    F.xxhash64(F.lit(i), *[F.get("words", F.col(at) + p) for p, used in enumerate(mask) if used == "1"]))
             for i, mask in enumerate(masks)]
    return windows.select("*", F.explode(F.array(*seeds)).alias("seed")).where("seed IS NOT NULL")


def _overlaps(docs: DataFrame, benchmark: DataFrame, key: str, text: str, item: str, item_text: str) -> DataFrame:
    """The hits that word-by-word comparison confirms, with a hash of the document's row."""
    items = (benchmark.select(F.col(item).alias("item_id"), hashed_words(F.col(item_text)).alias("words"))
             .distinct().withColumn("item", F.xxhash64("item_id", "words")))
    size = F.size("words")
    item_seeds = _seeds(items, "item_at", size < SPAN + ROW_WORDS).select(
        "seed", "item", "item_at", size.alias("item_size"))
    n_seeds, n_short, n_tiny = items.agg(
        F.coalesce(F.sum(F.greatest(size, F.lit(1)) * len(MASKS)), F.lit(0)),
        F.count_if(size.between(ROW_WORDS, SPAN + ROW_WORDS - 1)), F.count_if(size.between(1, ROW_WORDS - 1))).first()
    small = n_seeds <= BROADCAST_SEEDS
    held = F.broadcast if small else lambda df: df

    texts = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("row"),
                        hashed_words(F.col(text)).alias("words"))
    seeds = _seeds(texts, "at", F.lit(n_short > 0))
    if small:
        met = seeds.join(held(item_seeds), "seed")
    else:
        # Only numbers are shuffled for each window; the words are fetched for those that hit.
        places = seeds.select("row", "at", "seed").join(item_seeds, "seed").drop("seed").distinct()
        met = texts.join(places, "row")
    # The compared stretch, in words of the item: around the hit, but inside both texts.
    begin = F.col("at") - F.col("item_at")
    width = F.least(F.lit(OVERLAP_WORDS), "item_size")
    first = F.greatest(F.lit(0), -begin)
    last = F.least("item_size", F.size("words") - begin) - width
    middle = F.col("item_at") + F.floor((SPAN - width) / 2).cast("int")
    hits = (met.where(first <= last)
            .select("key", "row", "item", width.alias("width"), begin.alias("begin"),
                    F.greatest(first, F.least(middle, last)).alias("from"), "words")
            .select("key", "row", "item", "width", (F.col("begin") + F.col("from")).alias("word_at"), "from",
                    F.slice("words", F.col("begin") + F.col("from") + 1, F.col("width")).alias("words")))
    same = F.zip_with("words", F.slice("item_words", F.col("from") + 1, F.col("width")),
                      lambda a, b: (a == b).cast("int"))
    share = F.aggregate(same, F.lit(0), lambda total, x: total + x) / F.col("width")
    named = items.select("item", "item_id", F.col("words").alias("item_words"))
    columns = ["key", "row", "item_id", "word_at", "share"]
    found = hits.join(held(named), "item").withColumn("share", share).where(F.col("share") >= MIN_SHARE).select(columns)
    if not n_tiny:
        return found
    # So few words occur anywhere by chance, so they must be all that a text holds.
    tiny = items.where(size.between(1, ROW_WORDS - 1)).select("item_id", "words")
    whole = texts.where(size.between(1, ROW_WORDS - 1)).join(tiny, "words")
    return found.unionByName(whole.select("key", "row", "item_id", F.lit(0).alias("word_at"), F.lit(1.0).alias("share")))


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document key and benchmark item that share a passage: ``share``, the best share of
    equal words over a stretch, and ``word_at``, where in the document that stretch begins.

    Items of fewer than ROW_WORDS words match only texts of just these words. Texts and items without
    words match nothing, null ones among them.
    Repeated rows are reported once. Other columns are not read.
    """
    best = F.max(F.struct("share", (-F.col("word_at")).alias("back"))).alias("best")
    found = _overlaps(docs, benchmark, key, text, item, item_text).groupBy("key", "item_id").agg(best)
    return found.select(F.col("key").alias(key), "item_id", F.col("best.share").alias("share"),
                        (-F.col("best.back")).alias("word_at"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                         **columns) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark, with all their columns."""
    found = _overlaps(docs, benchmark, key, text, columns.get("item", "item_id"), columns.get("item_text", "text"))
    rows = found.select("row").distinct()
    return docs.join(rows, F.xxhash64(docs[key], docs[text]) == rows["row"], "left_anti")


def read_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark passages, with the items they contain."""
    return contaminated(documents(spark, root), read_benchmark(spark, root))
