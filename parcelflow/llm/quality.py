"""Quality rules: fixed text measures, and a line labeller that tells content from boilerplate.

A linear-chain conditional random field labels the lines of a text by Viterbi decoding, so that
neighbours support each other. A text stays if enough of its words stand in content lines. The
weights are learned from a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.common import documents, text_slices

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT = 0.5
#: Labelled documents that the line labeller learns from, at most.
SAMPLE_DOCS = 2000
SAMPLE_LINES = 64
BLANKS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
N_FEATURES = 10
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: Sequence[bytes]) -> int:
    """Words inside 3-word windows that occur twice or more, the first occurrence included."""
    n = len(words)
    if n < 4:
        return 0
    ids = np.fromiter(map({}.setdefault, words, count()), np.int64, n)
    _, pairs = np.unique(ids[:-2] * n + ids[1:-1], return_inverse=True)
    _, which, often = np.unique(pairs * n + ids[2:], return_inverse=True, return_counts=True)
    again = often[which] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift:n - 2 + shift] |= again
    return int(covered.sum())


def measure(text: bytes, lines: Sequence[bytes]) -> tuple[int, ...]:
    """The values of MEASURES for a UTF-8 text and its lines."""
    words = text.split()
    filled = [x for x in lines if x.strip()]
    return (len(words), len(text.decode()) - len(text) + len(text.translate(None, BLANKS)),
            len(text) - len(text.translate(None, SYMBOLS)), len(filled) - len(set(filled)), repeated_words(words))


def line_features(lines: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per line, and the words of each line."""
    rows, sizes, seen = [], [], set()
    for line in lines:
        words = line.split()
        n, size = len(words), max(len(line), 1)
        rows.append((1.0, (size - len(line.translate(None, SYMBOLS))) / size * 5 if line else 0.0,
                     (len(line) - len(line.translate(None, CAPITALS))) / size * 3,
                     line.count(b"!") / size * 10, 1 - len(set(words)) / n if n else 0.0,
                     float(n > 0 and line in seen), float(line.rstrip()[-1:] in (b".", b"?", b"!")),
                     min(size / (n + 1) / 10, 3.0), min(n, 100) / 50,
                     (len(line) - len(line.translate(None, DIGITS))) / size * 3))
        sizes.append(n)
        seen.add(line)
    return np.array(rows, np.float32).reshape(-1, N_FEATURES), np.array(sizes, np.int64)


@dataclass(frozen=True)
class LineLabeller:
    """Weights per feature for content (state 1) against boilerplate (state 0), and between lines."""

    weights: np.ndarray  # (features,)
    moves: np.ndarray  # (from, to)

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The likeliest state of every line, for texts of ``lengths`` lines laid end to end.

        All texts take each step together; the longest come first, so those still open lead.
        """
        scores = np.zeros((len(features), 2), np.float32)
        scores[:, 1] = features @ self.weights
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
        active = [int(np.searchsorted(-sizes, -t)) for t in range(int(sizes[0]) if len(sizes) else 0)]
        back, states = np.zeros((len(features), 2), np.int8), np.zeros(len(features), np.int8)
        best = scores[starts[:active[0]]] if active else scores[:0]
        for t, m in enumerate(active[1:], 1):
            ways = best[:m, :, None] + self.moves
            back[starts[:m] + t] = ways.argmax(1)
            best[:m] = ways.max(1) + scores[starts[:m] + t]
        now = best.argmax(1)
        for t in range(len(active) - 1, -1, -1):
            m = active[t]
            states[starts[:m] + t] = now[:m]
            now[:m] = back[starts[:m] + t, now[:m]]
        return states


def _fit(features: np.ndarray, mask: np.ndarray, states: np.ndarray, steps: int = 300) -> LineLabeller:
    """Maximise the likelihood of ``states`` (sequences, lines) by gradient steps with L2 decay.

    Low and high states weigh the same in total, however many documents of each were labelled.
    """
    n, length, _ = features.shape
    weights, moves = np.zeros(N_FEATURES), np.zeros((2, 2))
    share = max((states * mask).sum() / mask.sum(), 1e-6)
    weight = np.where((states * mask).sum(1) * 2 > mask.sum(1), 0.5 / share, 0.5 / max(1 - share, 1e-6))
    one_hot = np.stack([1 - states, states], -1) * mask[..., None]
    pairs_seen = np.einsum("nti,ntj,n->ij", one_hot[:, :-1], one_hot[:, 1:], weight)
    total, m1, m2 = mask.sum(), 0.0, 0.0
    for step in range(1, steps + 1):
        scores = np.stack([np.zeros((n, length)), features @ weights], -1)
        ahead, behind = np.zeros((n, length, 2)), np.zeros((n, length, 2))
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            into = np.logaddexp(ahead[:, t - 1, 0, None] + moves[0], ahead[:, t - 1, 1, None] + moves[1])
            ahead[:, t] = np.where(mask[:, t, None], into + scores[:, t], ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            after = behind[:, t + 1] + scores[:, t + 1]
            out = np.logaddexp(after[:, 0, None] + moves[:, 0], after[:, 1, None] + moves[:, 1])
            behind[:, t] = np.where(mask[:, t + 1, None], out, 0.0)
        norm = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        chance = np.exp(ahead + behind - norm[:, None, None]) * mask[..., None]
        joint = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :]
                       - norm[:, None, None, None]) * mask[:, 1:, None, None]
        slope = np.concatenate([np.einsum("ntk,nt,n->k", features, one_hot[..., 1] - chance[..., 1], weight),
                                (pairs_seen - np.einsum("ntij,n->ij", joint, weight)).ravel()]) / total
        slope -= 1e-4 * np.concatenate([weights, moves.ravel()])
        m1, m2 = 0.9 * m1 + 0.1 * slope, 0.99 * m2 + 0.01 * slope ** 2
        move = 0.1 * (m1 / (1 - 0.9 ** step)) / (np.sqrt(m2 / (1 - 0.99 ** step)) + 1e-9)
        weights, moves = weights + move[:N_FEATURES], moves + move[N_FEATURES:].reshape(2, 2)
    return LineLabeller(weights.astype(np.float32), moves.astype(np.float32))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS) -> LineLabeller | None:
    """Learn the line labeller from documents labelled 1 (good) or 0 (poor) in ``quality``.

    At most ``sample`` labelled documents are used, chosen by a hash of their id, with their first
    SAMPLE_LINES lines. Their lines first take the document's label; then lines of poor documents
    that the first model finds good may change sides. Without labels of both kinds: None.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    lines = F.slice(F.split(F.coalesce("text", F.lit("")), "\n"), 1, SAMPLE_LINES)
    rows = (docs.select("doc_id", lines.alias("lines")).join(F.broadcast(chosen), "doc_id")
            .orderBy("doc_id").limit(sample).collect())  # the limit also bounds repeated ids
    if {r.quality for r in rows} != {0, 1}:
        return None
    found = [line_features([x.encode() for x in r.lines])[0] for r in rows]
    longest = max(map(len, found))
    features = np.zeros((len(found), longest, N_FEATURES))
    mask = np.zeros((len(found), longest), bool)
    for i, x in enumerate(found):
        features[i, :len(x)], mask[i, :len(x)] = x, True
    good = np.array([r.quality for r in rows])
    states = np.repeat(good[:, None], longest, 1)
    first = _fit(features, mask, states)
    decoded = np.zeros_like(states)
    decoded[mask] = first.decode(features[mask].astype(np.float32), mask.sum(1))
    mixed = (good == 0) & ((decoded * mask).sum(1) * 2 < mask.sum(1))
    states[mixed] = decoded[mixed]
    return _fit(features, mask, states)


def judge(texts: Sequence[bytes], model: LineLabeller | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures (texts, MEASURES), whether the fixed rules fail, and whether each text stays."""
    lines = [t.split(b"\n") for t in texts]
    found = np.array([measure(t, x) for t, x in zip(texts, lines)], np.int64).reshape(-1, len(MEASURES))
    n_words, repeated = found[:, 0], found[:, 4]
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)
    if model is None or not len(texts):
        return found, failed, ~failed
    parts = [line_features(x) for x in lines]
    lengths = np.array([len(x) for x in lines])
    states = model.decode(np.concatenate([f for f, _ in parts]), lengths)
    content = np.add.reduceat(np.concatenate([s for _, s in parts]) * states, np.cumsum(lengths) - lengths)
    return found, failed, ~failed & (content >= MIN_CONTENT * n_words)


def quality_measures(docs: DataFrame, model: LineLabeller | None, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the key, MEASURES, ``base_failed`` and ``kept``.

    Null and blank texts have no words and fail. Other columns are not read. Without a model the
    fixed rules alone decide.
    """
    id_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            found, failed, kept = judge(texts, model)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T), pa.array(failed), pa.array(kept)],
                                             names=["key", *MEASURES, "base_failed", "kept"])

    columns = ", ".join(f"{m} long" for m in MEASURES)
    return (docs.select(docs[key].alias("key"), docs[text].alias("text"))
            .mapInArrow(run, f"key {id_type}, {columns}, base_failed boolean, kept boolean")
            .withColumnRenamed("key", key))


def good_documents(docs: DataFrame, model: LineLabeller | None, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the fixed rules and the line labeller keep, with all columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, text):
            yield batch.filter(pa.array(judge(texts, model)[2]))

    return docs.mapInArrow(run, docs.schema)


def line_labeller(spark: SparkSession, root: str, docs: DataFrame | None = None) -> LineLabeller | None:
    return learn(docs or documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document, and whether the quality rules keep it."""
    return quality_measures(documents(spark, root), line_labeller(spark, root))
