"""Periodic runs in texts: stretches of words that repeat themselves several times in a row.

A run with period ``q`` is a stretch whose words equal those ``q`` words on. Seen from its start
``s``, the text matches itself from ``s`` and from ``s + q``, up to the end of the run and no
further, and the words to the left differ: the two places are a maximal pair. Maximal pairs come from
the tree of LCP intervals (groups of suffixes that share a longest common prefix), walked from the
longest prefixes down. When two groups meet at a shared prefix, places with different left words
that lie so close together that the match covers enough periods are a run as they stand.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelflow.llm.common import text_slices

MIN_PERIODS = 4
MIN_WORDS = 6

RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def word_numbers(texts: list[list[bytes]]) -> np.ndarray:
    """One number per word of all texts, equal only for equal words of one text; each text is
    followed by a number of its own, so that no match crosses its end."""
    numbers, n = [], 0
    for found in texts:
        known: dict[bytes, int] = {}
        numbers.extend([known.setdefault(w, n + i) for i, w in enumerate(found)])
        n += len(found) + 1
        numbers.append(n - 1)
    return np.array(numbers, np.int64)


def repeated_suffixes(numbers: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The places whose next ``least`` words or more occur again, in suffix order, and for each the
    number of words it shares with the place before it (below ``least`` where a new group begins).

    Prefix doubling: ranks by the next 1, 2, 4... words; only places that still share their rank
    are sorted again.
    """
    counts = np.bincount(numbers)
    rank = (np.cumsum(counts) - counts)[numbers]  # a group's rank is the number of places before it
    places = np.flatnonzero(counts[numbers] > 1)
    ranks, width, kept = [rank.astype(np.int32)], 1, None
    while len(places):
        if kept is None and 2 * width > least:
            kept = places
        # A shared place is never the last one: the end mark of its text follows.
        key = rank[places] * len(numbers) + rank[np.minimum(places + width, len(numbers) - 1)]
        order = np.argsort(key, kind="stable")
        places, key = places[order], key[order]
        index = np.arange(len(places))
        new_group = np.r_[True, rank[places[1:]] != rank[places[:-1]]]
        new_rank = np.r_[True, key[1:] != key[:-1]]
        first = np.maximum.accumulate(np.where(new_rank, index, 0))
        rank[places] += first - np.maximum.accumulate(np.where(new_group, index, 0))
        alone = new_rank & np.r_[new_rank[1:], True]
        places, width = places[~alone], 2 * width
        ranks.append(rank.astype(np.int32))
    if kept is None:
        return places, places
    kept = kept[np.argsort(rank[kept])]
    shared, a, b = np.zeros(len(kept), np.int64), kept[:-1], kept[1:]
    for level in range(len(ranks) - 1, -1, -1):
        end = len(numbers) - 1
        x, y = np.minimum(a + shared[1:], end), np.minimum(b + shared[1:], end)
        shared[1:] += (ranks[level][x] == ranks[level][y]).astype(np.int64) << level
    return kept, shared


def runs_of(numbers: np.ndarray, min_periods: int = MIN_PERIODS, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, sorted; see the module for the method.

    Occurrences of a match that lie within a third of its length are equally far apart, and all but
    the first have the same word to their left. So in a group kept in order, the places of one left
    word stand side by side, and a place needs to be held against its nearest neighbours only.
    """
    least = min(max(min_words - q, (min_periods - 1) * q) for q in range(1, min_words + 1))
    places, shared = repeated_suffixes(numbers, least)
    left = np.r_[-1, numbers[:-1]]
    found: dict[tuple[int, int], int] = {}

    def joined(a: list[int], b: list[int], match: int) -> list[int]:
        """Both groups as one, after noting the runs between them; ``match`` words are shared."""
        small, large = (a, b) if len(a) < len(b) else (b, a)
        reach = match // (min_periods - 1)
        for place in small:
            at = bisect_left(large, place)
            for other in large[max(at - 1, 0):at + 1]:
                period = abs(place - other)
                if period <= reach and match + period >= min_words and left[place] != left[other]:
                    run = min(place, other), match + period
                    found[run] = min(period, found.get(run, period))
        if len(small) < 8:
            for place in small:
                insort(large, place)
        else:
            large += small
            large.sort()
        return large

    open_groups: list[tuple[int, list[int]]] = []
    group: list[int] = []
    for place, match in zip(places.tolist() + [-1], shared.tolist() + [0]):
        while open_groups and open_groups[-1][0] >= match:
            depth, earlier = open_groups.pop()
            group = joined(earlier, group, depth)
        if match >= least:
            open_groups.append((match, group))
        group = [place]
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_periods: int = MIN_PERIODS,
                  min_words: int = MIN_WORDS) -> DataFrame:
    """One row per row of ``docs``: the key, ``n_words``, its ``runs`` (array of ``start``, ``length``
    and smallest ``period`` in words, by start and period) and ``collapsed``, the words that are left when each
    run keeps its first period only, joined by spaces.

    A run has ``min_words`` words and ``min_periods`` periods at least, and no neighbouring word extends
    it. Null and blank texts have no words and an empty ``collapsed``. Texts are handled apart from
    each other, so equal texts give equal rows; other columns of ``docs`` play no part.
    """
    id_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            texts = [t.split() for t in texts]
            starts = np.cumsum([0] + [len(t) + 1 for t in texts])
            runs: list[list[dict[str, int]]] = [[] for _ in texts]
            for start, length, period in runs_of(word_numbers(texts), min_periods, min_words):
                row = int(np.searchsorted(starts, start, "right")) - 1
                runs[row].append({"start": start - int(starts[row]), "length": length, "period": period})
            collapsed = [b" ".join(compress(t, kept_words(len(t), r)) if r else t) for t, r in zip(texts, runs)]
            for some in runs:
                some.sort(key=lambda r: (r["start"], r["period"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array(runs, RUNS_TYPE),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], names=["key", "n_words", "runs", "collapsed"])

    schema = (f"key {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, "
              "collapsed string")
    return (docs.select(docs[key].alias("key"), docs[text].alias("text"))
            .mapInArrow(run, schema).withColumnRenamed("key", key))


def kept_words(n: int, runs: list[dict[str, int]]) -> np.ndarray:
    """Which of ``n`` words lie in no run beyond its first period."""
    kept = np.ones(n, bool)
    for r in runs:
        kept[r["start"] + r["period"]:r["start"] + r["length"]] = False
    return kept
