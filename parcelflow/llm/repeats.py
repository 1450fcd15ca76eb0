"""Remove passages that occur more than once in a corpus, to the byte, by anchored hashes.

A suffix array would rank every position by the text that follows it. Only positions followed by
LENGTH bytes that occur elsewhere matter here, so positions are ranked by growing prefixes, Spark
sorts the ranks, and a position leaves as soon as its rank is unique:

1. Each window of LENGTH bytes picks its smallest SEED-byte hash as anchor. Neighbouring windows
   share anchors, so a run of windows is one row. Equal windows pick equal anchors, so a run whose
   seed is unique holds no repeat; runs that are equal in all their bytes are repeats as a whole.
2. The other runs are cut into steps of STEP windows, counted from the anchor. All windows of a step
   share all but STEP - 1 bytes: the prefix by which steps are ranked next.
3. Windows of steps that share this prefix, but not all bytes, are ranked by all their bytes.

Ranks are 64-bit hashes of the prefixes, the same on every executor, so none are handed out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcelflow.llm.common import documents, text_slices, written

LENGTH = 200
SEED = 24
STEP = 16
BASE = 0x9E3779B97F4A7C13
PLACE_BITS = 31  # an Arrow text is shorter than two gigabytes


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS[0]) < n:
        for i, b in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, 1 << 22), b, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Ranks:
    """Hashes of any stretch of some bytes, from one pass over them."""

    def __init__(self, raw: bytes):
        self.n = len(raw)
        up, self.down = _powers(self.n + 1)
        values = _letters()[np.frombuffer(raw, np.uint8)] * up[:self.n]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return _mix((self.sums[starts + lengths] - self.sums[starts]) * self.down[starts])

    def of_all(self, length: int) -> np.ndarray:
        n = self.n - length + 1
        return _mix((self.sums[length:] - self.sums[:n]) * self.down[:n])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each window of ``width`` values, from block-wise running minima."""
    n = len(x) - width + 1
    blocks = np.concatenate([x, np.full(-len(x) % width, np.iinfo(x.dtype).max, x.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def runs(texts: Sequence[bytes], length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, first window, windows, the anchor's distance from
    the first window, and the ranks of the seed and of all bytes of the run."""
    raw, sizes = b"".join(texts), np.array([len(t) for t in texts], np.int64)
    if len(raw) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    begins = np.cumsum(sizes) - sizes
    ranks = Ranks(raw)
    seeds = ranks.of_all(seed)
    place = np.uint64((1 << PLACE_BITS) - 1)
    anchors = sliding_min((seeds & ~place) | np.arange(len(seeds), dtype=np.uint64), length - seed + 1) & place
    inside = np.zeros(len(anchors) + 1, np.int8)  # windows that cross no end of a text
    whole = sizes >= length
    np.add.at(inside, begins[whole], 1)
    np.add.at(inside, (begins + sizes - length + 1)[whole], -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    first = np.ones(len(anchors), bool)
    first[1:] = anchors[1:] != anchors[:-1]
    first[begins[whole]] = True
    starts = np.flatnonzero(first | ~inside)
    counts = np.diff(np.append(starts, len(anchors)))
    starts, counts = starts[inside[starts]], counts[inside[starts]]
    owner = np.searchsorted(begins, starts, side="right") - 1
    at = anchors[starts].astype(np.int64)
    return (owner, starts - begins[owner], counts, at - starts, seeds[at].view(np.int64),
            (ranks.of(starts, counts + length - 1) + counts.astype(np.uint64)).view(np.int64))


def equal_pairs(head: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rank pairs occur more than once, and which of them are not the first of their kind."""
    order = np.lexsort((rest, head))
    same = (np.diff(head[order]) == 0) & (np.diff(rest[order]) == 0)
    several, later = np.zeros(len(head), bool), np.zeros(len(head), bool)
    several[order[:-1][same]] = several[order[1:][same]] = later[order[1:][same]] = True
    return several, later


def _ranked_runs(docs: DataFrame, length: int, seed: int) -> DataFrame:
    """The runs of all ``docs`` (``row``, ``text``), with the ranks of their seed and all bytes.

    Runs that occur more than once in a slice of texts are ``known`` repeats. The first of them is
    ranked for all; the others get a head of their own, so that a passage that stands in most texts
    is no hot key.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            owner, *places, head, rest = runs(texts, length, seed)
            row, (known, later) = batch.column(0).to_numpy()[owner], equal_pairs(head, rest)
            own = _mix(row.view(np.uint64) + places[0].view(np.uint64) * np.uint64(BASE)).view(np.int64)
            columns = [row, *(x.astype(np.int32) for x in places), np.where(later, own, head), rest, known]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns],
                                             names=["row", "start", "windows", "anchor", "head", "rest", "known"])

    return docs.select("row", "text").mapInArrow(
        run, "row long, start int, windows int, anchor int, head long, rest long, known boolean")


def steps(text: bytes, listed: Sequence[dict], length: int, step: int) -> tuple[list, ...]:
    """Cut runs of a text into steps: first window, windows, the ranks of the bytes that all windows of
    a full step share and of all bytes, and the bytes before and after the shared ones."""
    ranks = Ranks(text)
    start, windows, anchor = (np.array([r[c] for r in listed], np.int64) for c in ("start", "windows", "anchor"))
    anchor += start
    nearest, farthest = (anchor - start - windows + 1) // step, (anchor - start) // step
    counts = farthest - nearest + 1
    run = np.repeat(np.arange(len(listed)), counts)
    number = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts) + nearest[run]
    shared = anchor[run] - number * step  # the last window of a full step starts here
    first = np.maximum(shared - step + 1, start[run])
    stop = np.minimum(shared, (start + windows - 1)[run]) + 1
    after = shared + length - step + 1
    return (first.astype(np.int32), (stop - first).astype(np.int32),
            ranks.of(shared, length - step + 1).view(np.int64),
            (ranks.of(first, stop - first + length - 1) + (shared - first).astype(np.uint64)).view(np.int64),
            [text[a:b] for a, b in zip(first.tolist(), shared.tolist())],
            [text[a:b] for a, b in zip(after.tolist(), (stop + length - 1).tolist())])


def _ranked_steps(found: DataFrame, length: int, step: int) -> DataFrame:
    """The steps of the runs listed in ``runs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            cuts = [steps(t, r, length, step) for t, r in zip(texts, batch.column(2).to_pylist())]
            rows = np.repeat(batch.column(0).to_numpy(), [len(c[0]) for c in cuts])
            numbers = [pa.array(np.concatenate([c[i] for c in cuts])) for i in range(4)]
            edges = [pa.array([x for c in cuts for x in c[i]], pa.binary()) for i in (4, 5)]
            yield pa.RecordBatch.from_arrays([pa.array(rows), *numbers, *edges],
                                             names=["row", "start", "windows", "head", "rest", "left", "right"])

    return found.select("row", "text", "runs").mapInArrow(
        run, "row long, start int, windows int, head long, rest long, left binary, right binary")


def _ranked_windows(found: DataFrame, step: int) -> DataFrame:
    """Each window of some steps, ranked by the shared bytes and then by its own on either side."""
    single = found.select("row", "start", "head", "left", "right",
                          F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("at"))
    n_left = F.octet_length("left") - F.col("at")
    own = F.xxhash64(F.substring("left", F.col("at") + 1, F.lit(step)), F.substring("right", F.lit(1), step - 1 - n_left))
    # Both ranks cover all bytes here, so that a prefix that many texts share is no hot key.
    return single.select("row", (F.col("start") + F.col("at")).alias("start"), F.lit(1).alias("windows"),
                         F.xxhash64("head", own).alias("head"), own.alias("rest"))


def _neighbours(ranked: DataFrame, known: str = "false") -> DataFrame:
    """Sort rank pairs and compare each with its neighbours.

    ``repeated``: the pair occurs again, or the SQL expression ``known`` says so. ``open``: of the
    rows that share a pair, the one that stands for them where the same head also occurs with
    another rest.
    """
    order = W.partitionBy("head").orderBy("rest")
    pairs = ranked.select("*", F.lag("rest").over(order).alias("before"), F.lead("rest").over(order).alias("after"),
                          F.first("rest").over(order).alias("least"))
    again = F.coalesce(F.col("rest") == F.col("after"), F.lit(False))
    return (pairs.withColumn("repeated", F.expr(known) | again | F.coalesce(F.col("rest") == F.col("before"), F.lit(False)))
            .withColumn("open", ~again & (F.col("after").isNotNull() | (F.col("least") != F.col("rest"))))
            .drop("before", "after", "least").where("repeated or open"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, seed: int = SEED, step: int = STEP) -> DataFrame:
    """For each ``row`` of ``docs`` (``row``, ``text``) that holds repeats: ``spans``, an array of
    (start, windows), where ``windows`` windows of ``length`` bytes from ``start`` on occur elsewhere.
    """
    spans = lambda found: found.where("repeated").select("row", "start", "windows")
    ranked = _neighbours(_ranked_runs(docs, length, seed), "known")
    by_run = written(ranked.drop("head", "rest", "known"), "repeats")
    unsure = by_run.where("open").groupBy("row").agg(
        F.collect_list(F.struct("start", "windows", "anchor")).alias("runs"))
    by_step = written(_neighbours(_ranked_steps(docs.join(unsure, "row"), length, step)).drop("rest"), "repeats")
    by_window = _neighbours(_ranked_windows(by_step.where("open"), step))
    return (spans(by_run).union(spans(by_step)).union(spans(by_window)).groupBy("row")
            .agg(F.collect_list(F.struct("start", "windows")).alias("spans")))


def cut(text: bytes, spans: Sequence[dict] | None, length: int = LENGTH) -> tuple[bytes, int]:
    """What is left of a text without its repeats, and how many stretches go."""
    if not spans:
        return text, 0
    edges = np.zeros(len(text) + 1, np.int64)
    starts = np.array([s["start"] for s in spans])
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + np.array([s["windows"] for s in spans]) + length - 1, -1)
    gone = np.cumsum(edges[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                   seed: int = SEED) -> DataFrame:
    """One row per row of ``docs``: the key, ``n_bytes``, ``kept`` (binary: the UTF-8 bytes that are
    left, which may cut a character), and ``n_spans``, the stretches removed.

    A byte goes if a string of ``length`` bytes over it starts anywhere else in the corpus, in the
    same text included; overlaps count. All copies go. Matches never cross texts. Null counts as
    empty; shorter texts stay whole. Repeated rows are copies of each other. Other columns are not read.
    ``docs`` should come from files: a task that runs again must see its rows in the same order.
    """
    if not 1 < seed <= length:
        raise ValueError("the seed must have 2 bytes at least and no more than the length")
    id_type = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), F.xxhash64(key, text).alias("row"), docs[text].alias("text"))
    spans = written(repeated_spans(rows.select("row", "text"), length, seed, min(STEP, length)), "repeats")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            left = [cut(t, s, length) for t, s in zip(texts, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array([x for x, _ in left], pa.binary()),
                 pa.array([n for _, n in left], pa.int64())], names=["key", "n_bytes", "kept", "n_spans"])

    return (rows.join(spans, "row", "left").select("key", "text", "spans")
            .mapInArrow(run, f"key {id_type}, n_bytes long, kept binary, n_spans long").withColumnRenamed("key", key))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is repeated text, and a digest of what is left."""
    left = remove_repeats(documents(spark, root))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
