"""Spelling variants: words one edit apart, each led back to its most common form.

A word's letter counts are a point in space. One edit moves it by two at most: an inserted or
deleted letter changes one count by one, a replaced letter changes two. So the words near a word are found
by range searches in k-d trees over letter counts, one tree per word length: a search passes over
every box that lies further away, and the words in the boxes left are compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.common import text_slices, written

MIN_LETTERS = 5
MIN_COUNT = 3
#: A group of words that one task searches has about this many.
WORDS_IN_CELL = 50_000
#: At most this many words decide how a length is split into cells.
SAMPLED_WORDS = 100_000
WORDS_IN_LEAF = 64
N_COUNTS = 32


def word_counts(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for runs of letters (A-Z lower-cased) with
    ``min_letters`` letters and ``min_count`` occurrences at least."""
    import re

    letters = re.compile(rb"(?:[a-z]|\xC3[\x80-\xBF])+")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(list(seen), pa.binary()).cast(pa.string()), pa.array(list(seen.values()), pa.int64())],
                names=["word", "n"])
            return out.filter(pc.greater_equal(pc.utf8_length(out.column(0)), min_letters))

        for _, texts in text_slices(batches):
            for t in texts:
                seen.update(letters.findall(t.lower()))
            if len(seen) > 500_000:
                yield counted()
                seen.clear()
        yield counted()

    return (docs.select(docs[text].alias("text")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def letter_matrix(words: list[bytes], length: int) -> np.ndarray:
    """Words of one length (Latin-1), one row each."""
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """Counts of a to z and, in the last places, of groups of other letters; capped at 100.

    Grouping and capping never move two words further apart.
    """
    a_to_z = (letters >= 97) & (letters <= 122)
    places = np.where(a_to_z, letters - 97, 26 + letters % (N_COUNTS - 26))
    out = np.zeros((len(letters), N_COUNTS), np.int16)
    for c in range(N_COUNTS):
        out[:, c] = np.minimum((places == c).sum(1), 100)
    return out


def outlines(counts: np.ndarray) -> np.ndarray:
    """One bit each for "once or more" and "twice or more" of every letter: words that differ in more
    bits than their letter counts may differ are further apart."""
    bits = np.c_[counts > 0, counts > 1]
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


class Tree:
    """A k-d tree over letter counts; a leaf has ``size`` points or fewer, unless all are equal.

    An inner node is (letter, highest count on the lower side, lower side, upper side).
    """

    def __init__(self, points: np.ndarray, size: int):
        self.leaves: list[np.ndarray] = []
        self.root = self._split(points, np.arange(len(points)), size)

    def _split(self, points: np.ndarray, rows: np.ndarray, size: int):
        if len(rows) > size:
            letter = int(points[rows].var(0).argmax())
            at = points[rows, letter]
            if at.min() < at.max():
                edge = min(int(np.median(at)), int(at.max()) - 1)
                return (letter, edge, self._split(points, rows[at <= edge], size),
                        self._split(points, rows[at > edge], size))
        self.leaves.append(rows)
        return len(self.leaves) - 1

    def within(self, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the rows of ``points`` that need to move by ``reach`` at most, over all
        letters together, to lie in its box. With ``reach`` 0 every point has one leaf."""
        stack = [(self.root, np.arange(len(points)), np.full(len(points), reach), {})]
        while stack:
            node, rows, left, box = stack.pop()
            if isinstance(node, int):
                yield node, rows
                continue
            letter, edge, lower, upper = node
            low, high = box.get(letter, (0, 1000))
            at = np.clip(points[rows, letter], low, high)  # where the moves so far have brought it
            for side, gap, ends in ((lower, at - edge, (low, edge)), (upper, edge + 1 - at, (edge + 1, high))):
                left_here = left - np.maximum(gap, 0)
                near = left_here >= 0
                if near.any():
                    stack.append((side, rows[near], left_here[near], box | {letter: ends}))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in equal rows differ by one inserted, deleted or replaced letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    rows = np.ones((len(short), 1), bool)
    # Equal letters from the start, and equal ones up to the end when the longer word moves by one.
    head = np.c_[short != long[:, :-1], rows].argmax(1)
    tail = np.c_[(short != long[:, 1:])[:, ::-1], rows].argmax(1)
    return head + tail >= short.shape[1]


def near_pairs(queries: list[bytes], points: list[bytes], tree: Tree, counts: np.ndarray) -> Iterator[np.ndarray]:
    """Pairs of rows (query, point) one edit apart; queries share one length, and so do points.

    ``tree`` and ``counts`` belong to the points.
    """
    a, b = letter_matrix(queries, len(queries[0])), letter_matrix(points, len(points[0]))
    query_counts = letter_counts(a)
    query_marks, marks = outlines(query_counts), outlines(counts)
    reach = 2 if a.shape[1] == b.shape[1] else 1
    for leaf, rows in tree.within(query_counts, reach):
        inside = tree.leaves[leaf]
        step = max(1, (1 << 20) // len(inside))
        for part in range(0, len(rows), step):
            some = rows[part:part + step]
            i, j = np.nonzero(np.bitwise_count(query_marks[some, None] ^ marks[None, inside]) <= reach)
            i, j = some[i], inside[j]
            hit = one_edit_apart(a[i], b[j])
            yield np.array([i[hit], j[hit]])


def split_lengths(words: DataFrame) -> dict[int, Tree]:
    """Trees that split the words of each common length into cells of about WORDS_IN_CELL words."""
    length = F.length("word")
    common = dict(words.groupBy(length).count().where(F.col("count") > WORDS_IN_CELL).collect())
    if not common:
        return {}
    share = min(1.0, SAMPLED_WORDS / sum(common.values()))
    by_length: dict[int, list[bytes]] = {}
    for row in words.where(length.isin(list(common))).sample(share, seed=0).select("word").toLocalIterator():
        by_length.setdefault(len(row.word), []).append(row.word.encode("latin-1"))
    return {n: Tree(letter_counts(letter_matrix(some, n)), max(1, int(WORDS_IN_CELL * share)))
            for n, some in by_length.items()}


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near`` (words one edit away) and the most common of these, ``near`` with its
    ``near_n``; ties go to the first word by code point."""
    trees = split_lengths(words)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each word to the cell it belongs to and to all others that may hold near words."""
        for batch in batches:
            found = [w.encode("latin-1") for w in batch.column(0).to_pylist()]
            sizes = np.array([len(w) for w in found], np.int64)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                counts = letter_counts(letter_matrix([found[i] for i in rows], size))
                for other, reach in ((size - 1, 1), (size, 2), (size + 1, 1)):
                    tree = trees.get(other) or Tree(counts[:0], 1)
                    home = np.full(len(rows), -1)
                    if other == size:
                        for cell, inside in tree.within(counts, 0):
                            home[inside] = cell
                    for cell, inside in tree.within(counts, reach):
                        part = batch.take(pa.array(rows[inside]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(inside), other)), pa.array(np.full(len(inside), cell)),
                             *part.columns, pa.array(home[inside] == cell)],
                            names=["length", "cell", "word", "n", "home"])

    def search(cell: pa.Table) -> pa.Table:
        at_home = np.asarray(cell["home"].to_pylist(), bool)
        found = [w.encode("latin-1") for w in cell["word"].to_pylist()]
        n = cell["n"].to_numpy()
        # Points in the order in which they are preferred, so that the first near one is the form.
        points = sorted(np.flatnonzero(at_home).tolist(), key=lambda i: (-n[i], found[i]))
        n_near, best = np.zeros(len(found), np.int64), np.full(len(found), len(points))
        if points:
            there = [found[i] for i in points]
            counts = letter_counts(letter_matrix(there, len(there[0])))
            tree = Tree(counts, WORDS_IN_LEAF)
            sizes = np.array([len(w) for w in found])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                for i, j in near_pairs([found[i] for i in rows], there, tree, counts):
                    np.add.at(n_near, rows[i], 1)
                    np.minimum.at(best, rows[i], j)
        told = np.flatnonzero(at_home | (n_near > 0))
        near = pa.array([points[b] if b < len(points) else None for b in best[told]], pa.int64())
        return pa.table({"word": cell["word"].take(pa.array(told)), "n": cell["n"].take(pa.array(told)),
                         "n_near": n_near[told], "near": cell["word"].take(near), "near_n": cell["n"].take(near)})

    cells = words.mapInArrow(deal, "length long, cell long, word string, n long, home boolean")
    found = cells.groupBy("length", "cell").applyInArrow(search, "word string, n long, n_near long, near string, near_n long")
    first = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("loss"), "near")))
    return (found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), first.alias("first"))
            .select("word", "n", "n_near", F.col("first.near").alias("near"), (-F.col("first.loss")).alias("near_n")))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that a chain of forms leads to.

    ``forms`` has ``word`` and ``form``, without circles. Each round doubles the steps that a row has
    gone, so a chain of a thousand forms takes ten.
    """
    gone = written(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        onward = gone.select(F.col("word").alias("via"), F.col("root").alias("further"))
        joined = gone.join(onward, gone["root"] == onward["via"], "left")
        if joined.where("further is not null").isEmpty():
            return gone
        gone = written(joined.select("word", F.coalesce("further", "root").alias("root")), "spelling")


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS,
                      min_count: int = MIN_COUNT) -> DataFrame:
    """Every word of the texts with the more common word it may be a variant of.

    ``word``; ``form``, its most common near word if that occurs twice as often or more, else null;
    ``root``, where following forms ends (the word itself without one); ``n``, ``n_near`` and
    ``form_n``, the count of the form. Words are runs of the letters a-z, A-Z (lower-cased) and
    U+00C0 to U+00FF. Null and empty texts hold no words; no words give no rows.
    """
    near = near_words(written(word_counts(docs, text, min_letters, min_count), "spelling"))
    counted = F.col("near_n") >= 2 * F.col("n")
    found = written(near.select("word", F.when(counted, F.col("near")).alias("form"), "n", "n_near",
                                F.when(counted, F.col("near_n")).alias("form_n")), "spelling")
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
