"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

Words and an end mark are predicted from the two words before them. The model knows every word above
a minimum count, as far as its memory goes, so it grows with the corpus; the others share an entry per last letter, which their
own corpus counts then split, so the probabilities of all words add up to one. Entries are predicted
by way of classes, which keeps exact normalisation affordable. All training documents train the
weights, in partitions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.common import documents, text_slices, written

#: The neural model tells all words apart that occur so often; rarer ones share entries.
MIN_COUNT = 50
#: Entries for other words, by the low bits of their last byte, which tell letters apart.
ENDINGS = 32
#: Words whose counts every task holds in memory; the counts of rarer ones are joined.
HELD_WORDS = 1 << 18
#: Words that the model tells apart at most, by falling count. This bounds what the driver and each task hold:
#: about 400 bytes a word, 100 MB in all.
MODEL_WORDS = 1 << 18
SIZE = 32
#: Classes, and entries of each class, that a batch is told apart from.
NOISE_CLASSES, NOISE_ENTRIES = 64, 16
BATCH = 8192
#: Tokens of one class that share the entries drawn for them.
GROUP = 32
#: Groups whose scores and targets are held at once, so that they stay in a processor's cache.
GROUPS = 64
#: Runs of rows up to this length are summed together.
SHORT = 16
#: Scores that are held at once, so that they stay in a processor's cache.
SCORES = 1 << 18
#: Binary logarithms whose powers, and sums of these, 32 bits hold safely.
REACH = 100
RATE = 0.15
#: Strength of the pull of weights towards zero.
PRIOR = 0.01
#: How often training goes through each slice of texts.
PASSES = 1
#: Rows of weights that are averaged together.
BLOCK = 4096
FLUSH_WORDS = 1 << 18
END = b""
FOLDS, HELD_OUT_FOLD = 7, 2


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: one fold of seven, by the CRC-32 of its id."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % FOLDS == HELD_OUT_FOLD


def tokens(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct tokens of UTF-8 texts (binary, A-Z lower-cased), the number of each token of all texts
    in a row among them, and where each text starts. Every text ends with the end mark."""
    # White space at the end of a text leaves an empty word behind it, which is the end mark.
    ended = pa.array([t + b" " for t in texts], pa.large_binary()).view(pa.large_string())
    found = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.ascii_lower(ended)))
    coded = found.flatten().dictionary_encode()
    lengths = pc.list_value_length(found).to_numpy()
    return coded.dictionary.view(pa.large_binary()), coded.indices.to_numpy(), np.cumsum(lengths) - lengths


def token_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each token occurs: ``word`` (binary, empty for the end mark) and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                              names=["word", "n"])
        for _, texts in text_slices(batches):
            words, number, _ = tokens(texts)
            for word, n in zip(words.to_numpy(zero_copy_only=False), np.bincount(number).tolist()):
                seen[word] += n
            if len(seen) > FLUSH_WORDS:
                yield batch()
                seen.clear()
        yield batch()

    return docs.select(docs[text].alias("text")).mapInArrow(run, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


@dataclass(frozen=True)
class Model:
    """A log-bilinear model with classes: P(entry) = P(class) P(entry | class), both given two words.

    Each factor is its corpus frequency times exp(context . target), made to add up to one. Classes
    are runs of entries. ``weights`` holds the rows of all entries as the word before and as the one
    before that, then their targets, then those of the classes; the last column is a bias.
    """

    frequency: np.ndarray
    edges: np.ndarray
    weights: np.ndarray

    @classmethod
    def new(cls, frequency: np.ndarray, size: int = SIZE, seed: int = 5) -> Model:
        """An untrained model, which gives every entry its frequency."""
        n, mass = len(frequency), np.cumsum(np.sqrt(frequency))
        n_classes = int(np.ceil(np.sqrt(n)))
        # Classes of equal sums of roots: frequent entries stand alone, rare ones share large classes.
        number = np.minimum((mass - np.sqrt(frequency) / 2) / mass[-1] * n_classes, n_classes - 1).astype(np.int64)
        edges = np.append(np.flatnonzero(np.diff(number, prepend=-1)), n)
        weights = np.zeros((3 * n + len(edges) - 1, size + 1), np.float32)
        weights[:2 * n, :-1] = np.random.default_rng(seed).normal(0, 0.1, (2 * n, size))
        return cls(frequency / frequency.sum(), edges, weights)

    def contexts(self, before: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        found = self.weights.take(before, 0)
        found += self.weights.take(earlier + len(self.frequency), 0)
        found[:, -1] = 1
        return found

    def log10(self, before: np.ndarray, earlier: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """The log10 probability of each entry after the two entries before it."""
        sums = np.zeros(len(entry))
        logs = np.log2(self.frequency).astype(np.float32)
        class_logs = np.log2(np.add.reduceat(self.frequency, self.edges[:-1])).astype(np.float32)
        n, pair = len(self.frequency), before * len(self.frequency) + earlier
        order = np.argsort(pair)  # equal contexts side by side
        number = np.searchsorted(self.edges, entry[order], side="right") - 1

        def add(rows: np.ndarray, targets: np.ndarray, base: np.ndarray, wanted: np.ndarray) -> None:
            """Add log2 P(wanted) of some tokens. Equal contexts share their scores of all targets."""
            targets = targets / np.float32(np.log(2))
            targets[:, -1] += base
            ones = np.ones(len(targets), np.float32)
            starts = np.append(np.flatnonzero(np.diff(pair[rows], prepend=-1)), len(rows))
            step = max(1, SCORES // len(targets))
            for part in range(0, len(starts) - 1, step):
                ends = starts[part:part + step + 1]
                first, some = rows[ends[:-1]], slice(ends[0], ends[-1])
                scores = self.contexts(before[first], earlier[first]) @ targets.T
                if scores.max() > REACH or scores.min() < -REACH:
                    scores -= scores.max(1)[:, None]
                context = np.repeat(np.arange(len(first)), np.diff(ends))
                own = scores[context, wanted[some]]
                sums[rows[some]] += own - np.log2(np.exp2(scores, out=scores) @ ones)[context]

        add(order, self.weights[3 * n:], class_logs, number)
        order = order[np.argsort(number, kind="stable")]
        ends = np.cumsum(np.bincount(number, minlength=len(self.edges) - 1))
        for low, high, start, stop in zip(self.edges, self.edges[1:], np.append(0, ends), ends):
            if high - low > 1 and stop > start:
                rows = order[start:stop]
                add(rows, self.weights[2 * n + low:2 * n + high], logs[low:high], entry[rows] - low)
        return sums * np.log10(2)


def _odds(scores: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    np.exp(np.minimum(np.negative(scores, out=scores), 50, out=scores), out=scores)
    scores += 1
    return np.reciprocal(scores, out=scores)


def _order(keys: np.ndarray) -> np.ndarray:
    """What sorts keys, equal ones in their order: sorting numbers made of key and place is faster than a stable argsort."""
    bits = len(keys).bit_length()
    return np.sort((keys << bits) + np.arange(len(keys))) & ((1 << bits) - 1)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values start and how long they are, the longest first."""
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    sizes = np.diff(np.append(starts, len(values)))
    order = _order(len(values) - sizes)
    return starts[order], sizes[order]


def _sums(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sums of runs of rows, the longest first: long runs one by one, the many short ones together, row by row."""
    totals, ones = values.take(starts, 0), np.ones(sizes[0], np.float32)
    longer = np.searchsorted(-sizes, -np.arange(SHORT + 1)).tolist()  # how many runs are longer than 0, 1, ...
    n_long = longer[SHORT]
    for i, (start, size) in enumerate(zip(starts[:n_long].tolist(), sizes[:n_long].tolist())):
        totals[i] = ones[:size] @ values[start:start + size]
    for k in range(1, SHORT):
        totals[n_long:longer[k]] += values.take(starts[n_long:longer[k]] + k, 0)
    return totals


class Trainer:
    """Noise-contrastive steps on a copy of a model's weights.

    Each class is told from classes drawn by frequency, and each entry from entries of its class drawn
    alike. Scores are relative to these frequencies, so the draws' own odds cancel out. A batch shares
    its drawn classes, and up to GROUP of its tokens of one class share their drawn entries, which makes all
    scores products of matrices.
    """

    def __init__(self, model: Model, seed: int = 7) -> None:
        self.model = Model(model.frequency, model.edges, model.weights.copy())
        self.squares = np.zeros(len(model.weights), np.float32)
        self.draw = np.random.default_rng(seed)
        self.reach = np.concatenate([[0], np.cumsum(model.frequency)])

    def learn(self, before: np.ndarray, earlier: np.ndarray, entry: np.ndarray) -> None:
        for part in range(0, len(entry), BATCH):
            self._step(*(x[part:part + BATCH] for x in (before, earlier, entry)))

    def _step(self, before: np.ndarray, earlier: np.ndarray, entry: np.ndarray) -> None:
        edges, weights, n = self.model.edges, self.model.weights, len(self.model.frequency)
        order = np.argsort(entry)  # classes are runs of entries, so this sorts them too
        before, earlier, entry = before[order], earlier[order], entry[order]
        ends = np.searchsorted(entry, edges)
        context = self.model.contexts(before, earlier)
        back = np.zeros_like(context)
        rows, slopes = [before, earlier + n], [back, back]

        def told_apart(targets: np.ndarray, noise: int) -> None:
            """Pull tokens towards their own targets, which are sorted."""
            own = weights.take(targets, 0)
            slope = _odds(np.float32(np.log(noise)) - np.einsum("ij,ij->i", context, own))[:, None]
            own *= slope
            back.__iadd__(own)
            starts, sizes = _runs(targets)
            rows.append(targets[starts])
            slopes.append(_sums(slope * context, starts, sizes))

        def pushed_off(some: np.ndarray, drawn: np.ndarray, weight: np.ndarray | float = -1) -> np.ndarray:
            """Push the contexts of each group off the targets drawn for it; returns the contexts' own slopes."""
            noise = weights.take(drawn, 0)
            slope = some @ noise.swapaxes(1, 2)
            slope -= np.float32(np.log(drawn.shape[1]))
            slope = _odds(slope)
            slope *= weight
            rows.append(drawn.ravel())
            slopes.append((slope.swapaxes(1, 2) @ some).reshape(-1, context.shape[1]))
            return slope @ noise

        held = np.diff(ends)
        told_apart(np.repeat(np.arange(len(held)), held) + 3 * n, NOISE_CLASSES)
        u = self.draw.random((1, NOISE_CLASSES)) * self.reach[-1]
        drawn = np.minimum(np.searchsorted(self.reach[edges], u, side="right") - 1, len(held) - 1)
        back += pushed_off(context[None], drawn + 3 * n)[0]

        told_apart(entry + 2 * n, NOISE_ENTRIES)
        # The tokens of each class in groups of equal size; places past the end of a class weigh nothing.
        n_groups = -(-held // GROUP)
        of = np.repeat(np.arange(len(held)), n_groups)
        first = ends[of] + (np.arange(len(of)) - (np.cumsum(n_groups) - n_groups)[of]) * GROUP
        places = first[:, None] + np.arange(GROUP)
        real = places < ends[of + 1][:, None]
        low, high = self.reach[edges[of]][:, None], self.reach[edges[of + 1]][:, None]
        drawn = np.searchsorted(self.reach, low + self.draw.random((len(of), NOISE_ENTRIES)) * (high - low), side="right") - 1
        drawn = np.clip(drawn, edges[of][:, None], edges[of + 1][:, None] - 1)
        places = np.minimum(places, len(entry) - 1)
        for at in range(0, len(of), GROUPS):
            part = slice(at, at + GROUPS)
            kept = real[part]
            found = pushed_off(context.take(places[part], 0), drawn[part] + 2 * n, -kept[:, :, None].astype(np.float32))[kept]
            start = first[at]
            back[start:start + len(found)] += found
        back[:, -1] = 0
        self._move(np.concatenate(rows), np.concatenate(slopes))

    def _move(self, rows: np.ndarray, slopes: np.ndarray) -> None:
        order = _order(rows)
        rows = rows[order]
        starts, sizes = _runs(rows)
        rows, slopes = rows[starts], _sums(slopes.take(order, 0), starts, sizes)
        held = self.model.weights.take(rows, 0)
        slopes -= PRIOR * held
        self.squares[rows] += np.einsum("ij,ij->i", slopes, slopes) / slopes.shape[1]
        slopes *= (RATE / np.sqrt(self.squares[rows] + 1))[:, None]
        held += slopes
        whole = np.dtype((np.void, held.strides[0]))  # whole rows are copied faster than their numbers
        self.model.weights.view(whole)[rows] = held.view(whole)


@dataclass(frozen=True)
class Vocabulary:
    """Words (large binary) by falling frequency after the end mark; the first ``n_model`` have their own entry."""

    words: pa.Array
    n_model: int

    @property
    def size(self) -> int:
        return 1 + self.n_model + ENDINGS

    def entries_of(self, words: pa.Array) -> np.ndarray:
        """The entries of words that have none of their own."""
        return np.array([w[-1] % ENDINGS for w in words.to_numpy(zero_copy_only=False)], np.int64) + self.n_model + 1

    def read(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct tokens of some texts; the number among them, the place (-1: none) and the entry of
        each token of all texts in a row; and the first token of each text."""
        words, number, starts = tokens(texts)
        place = pc.index_in(words, self.words).fill_null(-1).to_numpy().astype(np.int64)
        entry, other = place.copy(), np.flatnonzero((place < 0) | (place > self.n_model))
        entry[other] = self.entries_of(words.take(pa.array(other)))
        return words, number, place[number], entry[number], starts


def _before(entry: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries one and two places before each token; every text follows two end marks."""
    before, earlier = (np.concatenate([np.zeros(d, np.int64), entry])[:len(entry)] for d in (1, 2))
    earlier[starts] = 0
    return before, earlier


def trained(docs: DataFrame, vocabulary: Vocabulary, model: Model, n_tokens: int, text: str = "text",
            passes: int = PASSES) -> Model:
    """``model`` after training on all ``docs``, in partitions whose changes are averaged.

    A weight's changes are averaged over the partitions that saw it. There are as many partitions as
    keep their changes in proportion to the text. Small corpora gain from several ``passes``.
    """
    n_parts = max(1, int(4 * n_tokens // model.weights.nbytes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(model)
        for _, texts in text_slices(batches):
            *_, entry, starts = vocabulary.read(texts)
            for _ in range(passes):
                trainer.learn(*_before(entry, starts), entry)
        seen = trainer.squares > 0
        change = trainer.model.weights - model.weights
        for at in range(0, len(seen), BLOCK):
            if seen[at:at + BLOCK].any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at]), pa.array([change[at:at + BLOCK].tobytes()], pa.binary()),
                     pa.array([seen[at:at + BLOCK].astype(np.float32).tobytes()], pa.binary())], names=["at", "change", "seen"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for at, *parts in zip(*(c.to_pylist() for c in batch.columns)):
                parts = [np.frombuffer(p, np.float32) for p in parts]
                sums[at] = [x + y for x, y in zip(sums[at], parts)] if at in sums else parts
        for at, (change, seen) in sums.items():
            mean = change.reshape(len(seen), -1) / np.maximum(seen, 1)[:, None]
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([mean.tobytes()], pa.binary())], names=["at", "change"])

    changes = (docs.select(docs[text].alias("text")).coalesce(n_parts)
               .mapInArrow(run, "at long, change binary, seen binary").repartition("at")
               .mapInArrow(average, "at long, change binary").toArrow())
    weights = model.weights.copy()
    for at, change in zip(changes["at"].to_pylist(), changes["change"]):
        weights[at:at + BLOCK] += np.frombuffer(change.as_buffer(), np.float32).reshape(-1, weights.shape[1])
    return Model(model.frequency, model.edges, weights)


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", min_count: int = MIN_COUNT,
                n_held: int = HELD_WORDS, passes: int = PASSES) -> DataFrame:
    """One row per row of ``docs``: the key, ``held_out``, ``n_tokens``, ``n_known`` (tokens that the
    training documents hold), ``train_tokens``, ``base_score`` (by smoothed counts alone) and
    ``score``, the model's log10 probability of the text.

    Null and blank texts consist of the end mark. Repeated rows are all returned. Without training
    documents every token is unknown. Other columns are not read.
    """
    training = docs.where(~held_out(docs[key]))
    counts = written(token_counts(training, text), "language-model")
    n_train, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_model = min(counts.where((F.col("word") != END) & (F.col("n") >= min_count)).count(), MODEL_WORDS)
    held = (counts.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(max(n_held, n_model)).toArrow())
    n_ends = (counts.where(F.col("word") == END).first() or {"n": 0})["n"]
    words = pa.concat_arrays([pa.array([END], pa.large_binary()), *held["word"].cast(pa.large_binary()).chunks])
    vocabulary = Vocabulary(words, n_model)
    frequency = np.concatenate([[n_ends], held["n"].to_numpy()]).astype(np.int64)
    # What the words behind each shared entry add up to: all words of the ending but the model's own.
    own = vocabulary.entries_of(words[1:n_model + 1]) - vocabulary.n_model - 1
    behind = np.ones(ENDINGS)  # one for all unseen words
    np.subtract.at(behind, own, frequency[1:vocabulary.n_model + 1] + 1.0)
    for r in (counts.where(F.col("word") != END).groupBy(F.substring("word", -1, 1).alias("last"))
              .agg(F.sum(F.col("n") + 1).alias("n")).collect()):
        behind[r["last"][0] % ENDINGS] += r["n"]
    known = frequency[:vocabulary.n_model + 1] + 1.0
    model = trained(training, vocabulary, Model.new(np.concatenate([known, behind])), n_train, text, passes)
    base_total = np.log10(n_train + n_distinct + 1)
    entry_total = np.concatenate([np.zeros(vocabulary.n_model + 1), np.log10(behind)])

    names = ["n_tokens", "n_known", "base_score", "score"]
    id_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.append(np.log10(frequency + 1.0), 0.0)  # the last is for tokens without a place
        for batch, texts in text_slices(batches):
            distinct, number, place, entry, starts = vocabulary.read(texts)
            shared = entry > vocabulary.n_model
            sums = [np.ones(len(place), np.int64), (place >= 0) & (frequency[place] > 0), logs[place] - base_total,
                    model.log10(*_before(entry, starts), entry) + shared * logs[place] - entry_total[entry]]
            sums = [np.add.reduceat(x.astype(np.int64 if i < 2 else np.float64), starts) for i, x in enumerate(sums)]
            # One row per text, named by a word that no text can hold, and one per word to look up.
            rare = np.flatnonzero(place < 0)
            owner = np.searchsorted(starts, rare, side="right") - 1
            pairs, n_times = np.unique(owner * len(distinct) + number[rare], return_counts=True)
            owner, word = np.divmod(pairs, len(distinct))
            rows = pa.array(np.concatenate([np.arange(len(texts)), owner]))
            names_of_texts = pa.array([b" %d" % h for h in batch.column(1).to_pylist()], pa.large_binary())
            words = pa.concat_arrays([names_of_texts, distinct.take(pa.array(word))]).cast(pa.binary())
            times = np.concatenate([np.zeros(len(texts), np.int64), n_times])
            values = [pa.array(np.concatenate([x, np.zeros(len(owner), x.dtype)])) for x in sums]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), words,
                 pa.array(times, pa.int64()), pa.array([1] * len(texts) + [0] * len(owner), pa.int64()), *values],
                names=["key", "row", "word", "times", "copies", *names])

    parts = (docs.select(docs[key].alias("key"), F.xxhash64(key, text).alias("row"), docs[text].alias("text"))
             .select("key", "row", "text")
             .mapInArrow(run, f"key {id_type}, row long, word binary, times long, copies long, "
                              "n_tokens long, n_known long, base_score double, score double"))
    found = parts.join(counts, "word", "left")
    extra = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1.0)
    # Rows that repeat key and text add up to one group, which is divided and repeated again.
    total = lambda c: F.sum(c) / F.sum("copies")
    whole = lambda c: F.round(total(c)).cast("long")
    sums = found.groupBy("key", "row").agg(
        F.sum("copies").alias("copies"), whole(F.col("n_tokens")).alias("n_tokens"),
        whole(F.col("n_known") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        total(F.col("base_score") + extra).alias("base_score"), total(F.col("score") + extra).alias("score"))
    return (sums.select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(F.col("key").alias(key), held_out(F.col("key")).alias("held_out"), "n_tokens", "n_known",
                    F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is by a language model that six sevenths of the documents train."""
    return score_texts(documents(spark, root))
