"""Near duplicates by word shingles, found with MinHash signatures.

Each text becomes the set of its shingles, and the set a signature: its minima under many universal hash
functions. Minima are read in bands; texts that agree in all minima of a band meet in a bucket, as
nearly all similar ones do somewhere. Every bucket then points to its most central text, the one that
meets the most others, so that a group of copies forms one cluster instead of one per band. Within a cluster,
signatures tell which texts may be similar, the full shingle sets decide, and texts that confirmed
links already connect are not compared again. Star contractions turn the links into groups.

A cluster too large for one task is dealt out in blocks that all hold its central text. Only texts
that do not connect to it, few in a group of copies, are then held against the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.common import documents, text_slices, written
from parcelflow.operators.components import components

SHINGLE_WORDS = 3
SIMILARITY = 0.85
#: 24 bands of 4 minima miss one pair in 50 million at similarity 0.85, and fewer above.
BANDS, BAND_MINIMA = 24, 4
#: Six standard deviations of the share of equal minima: what a signature may fall short of a true link.
SLACK = 0.22
#: A task compares texts with about this many shingles at a time.
BLOCK_SHINGLES = 1 << 20

_draw = np.random.default_rng(13)
FACTORS = _draw.integers(0, 1 << 63, BANDS * BAND_MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _draw.integers(0, 1 << 63, BANDS * BAND_MINIMA, np.uint64)
PLACE_FACTORS = _draw.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """The 64-bit hash of each word, remembered for up to a million words."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxh64_intdigest(word)
        return value


def shingle_sets(texts: list[bytes], n_words: int, known: WordHashes) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes. A text with fewer words than a
    shingle is one shingle; one without words has none."""
    sets = []
    for text in texts:
        found = text.lower().split()
        hashes = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
        n = max(len(found) - n_words + 1, min(len(found), 1))
        mixed = np.full(n, min(len(found), n_words), np.uint64)
        for place in range(min(n_words, len(found))):
            mixed += hashes[place:place + n] * PLACE_FACTORS[place % 64]
        mixed ^= mixed >> np.uint64(31)
        sets.append(np.unique(mixed * PLACE_FACTORS[0]))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The minimum of each set under each hash function, one row per function; no set may be empty."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    return np.array([np.minimum.reduceat(joined * a + b, starts) for a, b in zip(FACTORS, OFFSETS)])


def marks(docs: DataFrame, key: str, text: str, n_words: int) -> DataFrame:
    """Per row: its key, ``row`` (a hash of key and text), ``n_shingles``, ``set`` (a digest of the shingle
    set), ``bands`` (one number each) and ``sketch`` (a byte of every minimum)."""
    id_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        known = WordHashes()
        for batch, texts in text_slices(batches, max_bytes=1 << 20):
            sets = shingle_sets(texts, n_words, known)
            bands: list[np.ndarray | None] = [None] * len(sets)
            sketches: list[bytes | None] = [None] * len(sets)
            filled = [i for i, s in enumerate(sets) if len(s)]
            if filled:
                minima = signatures([sets[i] for i in filled])
                mixed = minima * PLACE_FACTORS[np.arange(len(minima)) % BAND_MINIMA][:, None]
                numbers = mixed.reshape(BANDS, BAND_MINIMA, -1).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)[:, None]
                for at, i in enumerate(filled):
                    bands[i] = numbers[:, at].view(np.int64)
                    sketches[i] = (minima[:, at] >> np.uint64(20)).astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["key", "row", "n_shingles", "set", "bands", "sketch"])

    return (docs.select(docs[key].alias("key"), F.xxhash64(docs[key], docs[text]).alias("row"), docs[text].alias("text"))
            .mapInArrow(run, f"key {id_type}, row long, n_shingles long, set binary, bands array<long>, sketch binary"))


def clusters(sets: DataFrame) -> DataFrame:
    """``center`` and ``set``: the most central set of each bucket with every set that the bucket holds.

    Sets that share a bucket also share a center, and a center is one of its own sets.
    """
    held = sets.select("set", F.explode("bands").alias("band"))
    sizes = held.groupBy("band").count().where(F.col("count") > 1)
    met = written(held.join(sizes, "band"), "minhash")
    central = met.groupBy("set").agg(F.sum("count").alias("meets"))
    centers = (met.join(central, "set").groupBy("band")
               .agg(F.max(F.struct("meets", "set")).getField("set").alias("center")))
    return met.join(centers, "band").select("center", "set").distinct()


def confirmed_links(sets: list[np.ndarray], sketches: np.ndarray, settled: np.ndarray,
                    similarity: float) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect all sets with the ``similarity``, and the group of each set.

    ``settled`` sets are known to be connected and are not compared with each other. A signature that
    agrees in too few places rules a pair out; the full sets decide the others.
    """
    sizes = np.array([len(s) for s in sets])
    numbers, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    group = np.where(settled, -1, np.arange(len(sets)))
    links, inside = [], np.zeros(len(numbers), bool)
    least = (similarity - SLACK) * sketches.shape[1]
    for i in np.flatnonzero(~settled).tolist():
        apart = np.flatnonzero(group != group[i])
        if not len(apart):
            break
        apart = apart[(sketches[apart] == sketches[i]).sum(1) >= least]
        inside[flat[ends[i] - sizes[i]:ends[i]]] = True
        for j in apart.tolist():
            if group[i] == group[j]:
                continue
            both = int(inside[flat[ends[j] - sizes[j]:ends[j]]].sum())
            if both >= similarity * (sizes[i] + sizes[j] - both) - 1e-9:
                links.append((i, j))
                group[group == group[j]] = group[i]
        inside[flat[ends[i] - sizes[i]:ends[i]]] = False
    return links, group


def compared(rows: DataFrame, n_words: int, similarity: float) -> DataFrame:
    """Confirmed links ``a``, ``b`` within each ``center`` and ``block`` of ``rows``; a link of a set with
    itself tells that the set does not connect to the center.

    ``rows`` also has ``set``, ``sketch``, ``text`` and ``settled``.
    """
    def run(block: pa.Table) -> pa.Table:
        names = block["set"].to_pylist()
        center = block["center"][0].as_py()
        # The center comes first, so that a group of copies is connected after one pass.
        order = sorted(range(len(names)), key=lambda i: (names[i] != center, names[i]))
        texts = block["text"].to_pylist()
        sketches = np.array([np.frombuffer(s, np.uint8) for s in block["sketch"].to_pylist()])[order]
        sets = shingle_sets([texts[i].encode() for i in order], n_words, WordHashes())
        settled = np.array(block["settled"].to_pylist(), bool)[order]
        links, group = confirmed_links(sets, sketches, settled, similarity)
        links += [(i, i) for i in np.flatnonzero(group != group[0]).tolist()]
        return pa.table({side: pa.array([names[order[link[k]]] for link in links], pa.binary())
                         for k, side in enumerate(("a", "b"))} | {"center": pa.array([center] * len(links), pa.binary())})

    return rows.groupBy("center", "block").applyInArrow(run, "a binary, b binary, center binary")


def linked_sets(docs: DataFrame, found: DataFrame, text: str, key: str, n_words: int, similarity: float) -> DataFrame:
    """Links that connect all similar shingle sets among ``found``, the marks of ``docs``."""
    sets = (found.where("n_shingles > 0").groupBy("set")
            .agg(F.min(F.struct("row", "n_shingles", "bands", "sketch")).alias("one")).select("set", "one.*"))
    sets = written(sets, "minhash")
    attached = written(clusters(sets), "minhash")
    wanted = attached.select("set").distinct().join(sets.drop("bands"), "set")
    texts = docs.select(F.xxhash64(docs[key], docs[text]).alias("row"), docs[text].alias("text"))
    # Rows that repeat key and text come as often as they occur; one is enough.
    held = written(texts.join(wanted, "row").dropDuplicates(["set"]), "minhash")

    weights = attached.join(held.select("set", "n_shingles"), "set")
    blocks = weights.groupBy("center").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = attached.join(blocks, "center").withColumn("own", F.pmod(F.xxhash64("set"), "blocks").cast("int"))
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = dealt.withColumn("block", F.explode(F.when(F.expr("set = center"), everywhere).otherwise(F.array("own"))))
    first = written(compared(placed.withColumn("settled", F.lit(False)).join(held, "set"), n_words, similarity), "minhash")
    links = first.where("a != b").select("a", "b")

    large = dealt.where("blocks > 1")
    loose = first.where("a = b").select("center", F.col("a").alias("set")).join(large, ["center", "set"])
    if loose.isEmpty():
        return links
    # Each block meets the loose sets of all blocks of its cluster, those of one block at a time.
    loose = written(loose, "minhash")
    every_block = F.explode(everywhere)
    asked = loose.select("center", "set", every_block.alias("own"), F.col("own").alias("with"))
    there = large.join(loose.select("center").distinct(), "center").select("center", "set", "own", every_block.alias("with"))
    marked = asked.union(there).distinct().join(loose.select("center", "set", F.lit(False).alias("settled")),
                                                ["center", "set"], "left")
    met = marked.select("center", "set", F.struct("own", "with").alias("block"),
                        F.coalesce("settled", F.lit(True)).alias("settled"))
    return links.union(compared(met.join(held, "set"), n_words, similarity).where("a != b").select("a", "b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", n_words: int = SHINGLE_WORDS,
                    similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: the key, ``n_shingles`` and ``component``, the smallest key that a
    chain of links reaches.

    Two texts link if their sets of ``n_words``-word shingles (A-Z lower-cased) have at least the
    ``similarity`` (shared by all). A text with fewer words is one shingle; null and blank texts have
    none and link with nothing. A null key is never the smallest unless it is alone.
    """
    found = written(marks(docs, key, text, n_words), "minhash")
    joined = components(linked_sets(docs, found, text, key, n_words, similarity))
    firsts = found.where("n_shingles > 0").groupBy("set").agg(F.min("key").alias("first"))
    groups = written(firsts.join(joined, firsts["set"] == joined["node"], "left")
                     .select("set", F.coalesce("component", "set").alias("group"), "first"), "minhash")
    lowest = groups.groupBy("group").agg(F.min("first").alias("component"))
    named = groups.join(lowest, "group").select("set", "component")
    return found.join(named, "set", "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("key"))
        .alias("component"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it is the one to keep."""
    return near_duplicates(documents(spark, root)).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"),
        (F.col("doc_id") == F.col("component")).alias("kept"))
