"""Near duplicates by SimHash, found with deletion-variant signatures.

A fingerprint is cut into so few segments that, within the allowed distance, one segment differs in
one bit at most. Each segment is indexed once per bit with that bit deleted; two segments that
differ in one bit at most share such a variant. Joining fingerprints with equal variants therefore
finds every pair within the distance, and comparing all bits verifies it. A group of copies emits
about one link per member, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.common import documents, text_slices, written
from parcelflow.operators.components import components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BITS = 64


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The majority of each bit over the XXH64 hashes of all word shingles, repeats included.

    ``text`` is UTF-8. A text with fewer words than a shingle is one shingle; one without words has
    fingerprint 0. A tie leaves the bit at 0.
    """
    from xxhash import xxh64_intdigest

    found = text.lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = [0, *ends[:-1].tolist()][: max(1, len(found) - shingle_words + 1)]
    stops = (ends - 1).tolist()[shingle_words - 1:] or [len(line)]
    hashes = np.fromiter(map(xxh64_intdigest, map(line.__getitem__, map(slice, starts, stops)), repeat(HASH_SEED)),
                         np.uint64, len(starts))
    votes = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        some = hashes[part:part + (1 << 16)]
        votes += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The key and the ``fingerprint`` (long, all 64 bits used) of every row; null text is empty."""
    id_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            marks = np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks)], names=["key", "fingerprint"])

    return (docs.select(docs[key].alias("key"), docs[text].alias("text"))
            .mapInArrow(run, f"key {id_type}, fingerprint long").withColumnRenamed("key", key))


def deletion_variants(fingerprint: Column, max_bits: int) -> Column:
    """One number per bit: which bit is deleted, and the other bits of its segment."""
    n_segments = max(2, max_bits // 2 + 1)  # so that max_bits differences leave a segment with one at most
    edges = [BITS * i // n_segments for i in range(n_segments + 1)]
    variants = []
    for low, high in zip(edges, edges[1:]):
        segment = F.shiftrightunsigned(fingerprint, low)
        for bit in range(low, high):
            rest = (1 << (high - low)) - 1 - (1 << (bit - low))
            variants.append(segment.bitwiseAND(F.lit(rest)) + F.lit(bit << 33))
    return F.array(*variants)


def links_in_runs(variants: np.ndarray, marks: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all ``marks`` of a run of equal ``variants`` that lie within ``max_bits``.

    Every pair of a run is compared, but a pair that earlier links already connect is left out.
    """
    n = len(variants)
    ends = np.searchsorted(variants, variants, side="right")
    group, rows, found = np.arange(n), np.arange(n), []
    for step in range(1, n):
        rows = rows[rows + step < ends[rows]]
        if not len(rows):
            break
        apart = (marks[rows] ^ marks[rows + step]).view(np.uint64)
        near = rows[np.bitwise_count(apart) <= max_bits]
        a, b = group[near], group[near + step]
        new = a != b
        if new.any():
            found.append((near[new], near[new] + step))
            group[np.maximum(a, b)[new]] = np.minimum(a, b)[new]
            while (group != group[group]).any():
                group = group[group]
    if not found:
        return marks[:0], marks[:0]
    return tuple(marks[np.concatenate(side)] for side in zip(*found))


def linked_fingerprints(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``marks`` holds distinct fingerprints ``f``. A run of equal variants is compared in one task; it
    holds distinct fingerprints that agree in a whole segment but one bit, eight bytes each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((2, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                kept = np.concatenate([kept, [batch.column(0).to_numpy(), batch.column(1).to_numpy()]], 1)
            # The last run may go on in the next batch.
            cut = kept.shape[1] if batch is None else int(np.searchsorted(kept[0], kept[0, -1])) if kept.size else 0
            a, b = links_in_runs(kept[0, :cut], kept[1, :cut], max_bits)
            kept = kept[:, cut:]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    n_tasks = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Few bytes become many rows here, so the split into tasks must not follow the bytes.
    spread = marks.repartition(n_tasks).select(F.explode(deletion_variants(F.col("f"), max_bits)).alias("v"), "f")
    return (spread.repartition(n_tasks, "v").sortWithinPartitions("v").mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: the key, ``fingerprint`` (long) and ``component``, the smallest
    key that a chain of links reaches.

    Documents link if their fingerprints differ in ``max_bits`` bits or fewer. Null and blank texts
    have fingerprint 0 and link like others; a null key is never the smallest unless it is alone.
    """
    marks = written(fingerprints(docs, key, text, shingle_words), "simhash")
    found = components(linked_fingerprints(marks.select(F.col("fingerprint").alias("f")).distinct(), max_bits))
    firsts = marks.groupBy("fingerprint").agg(F.min(key).alias("first"))
    groups = written(firsts.join(found, firsts["fingerprint"] == found["node"], "left")
                     .select(F.col("fingerprint").alias("f"), F.coalesce("component", "fingerprint").alias("group"),
                             "first"), "simhash")
    lowest = groups.groupBy("group").agg(F.min("first").alias("component"))
    named = groups.join(lowest, "group").select("f", "component")
    return marks.join(named, marks["fingerprint"] == named["f"]).select(key, "fingerprint", "component")


def first_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest key.

    Rows without a key come last, and a hash of the text decides between rows of one key. Rows that
    repeat a key and its text count as one.
    """
    rank = F.struct(F.col(key).isNull().alias("lost"), F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    ranked = docs.withColumn("_rank", rank)
    firsts = near_duplicates(ranked, "_rank", text, **options).where("_rank = component").select("_rank").distinct()
    # Copies go before the join, so that many of them do not meet in one task.
    return ranked.dropDuplicates(["_rank"]).join(firsts, "_rank", "left_semi").drop("_rank")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of each document and the smallest doc_id of its group of near duplicates."""
    return near_duplicates(documents(spark, root)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"))
