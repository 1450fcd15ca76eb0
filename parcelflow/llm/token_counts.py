"""Count the tokens of whole texts with a given tokenizer file.

Texts of ordinary length are encoded in batches; where the tokenizer drops white space, each distinct
word is encoded once and its count remembered. A huge text is encoded in overlapping chunks, so
that memory stays bounded, and neighbouring chunks are joined at a boundary that both encodings
share and that the tokenizer cannot look across. If the overlap holds none, it is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parcelflow.llm.common import documents, text_slices

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256
#: Characters of words whose counts a task remembers.
REMEMBERED_CHARS = 1 << 24
TOKEN_LIMIT = 2048
VOCABULARY = "word_bpe_49k.json"


def load_tokenizer(path: str):
    """A tokenizer that neither truncates nor pads, on one thread as Spark runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextCounts:
    """The tokens of texts, by way of their words if the tokenizer drops the white space between them."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        a, b = self._encoded(["a \t\n\r a", "a"])
        self.by_word = a.ids == 2 * b.ids
        self.known, self.held = {"": 0}, 0

    def _encoded(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def __call__(self, texts: list[str]) -> list[int]:
        if not self.by_word:
            return [len(e) for e in self._encoded(texts)]
        if self.held > REMEMBERED_CHARS:
            self.known, self.held = {"": 0}, 0
        # Other white space stays in the words, since a tokenizer may count some of it.
        words = [t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in texts]
        new = list(set().union(*words).difference(self.known))
        self.known.update(zip(new, map(len, self._encoded(new))))
        self.held += sum(map(len, new))
        return [sum(map(self.known.__getitem__, w)) for w in words]


def shared_boundary(text: str, start: int, left: list[tuple[int, int]],
                    right: list[tuple[int, int]]) -> int | None:
    """The first place in the overlap where both encodings start a token after white space.

    Word tokenizers split at white space before anything else, so the tokens on either side of
    such a place are the same whatever text lies beyond it. ``left`` and ``right`` are token spans
    in characters of ``text``; the overlap begins at ``start``.
    """
    starts = {a for a, b in left if b > a}
    for a, b in right:
        if b > a > start and text[a - 1] in " \t\n\r" and a in starts:
            return a
    return None


def count_long(encode, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``, encoded chunk by chunk. ``encode`` gives the token spans of a string.

    Where no shared boundary exists, as in a text without white space, the overlap doubles until it
    reaches one or the end of the text; the count is exact in every case.
    """
    if chunk < 1 or overlap < 1:
        raise ValueError("chunk and overlap must be positive")
    total, origin = 0, 0  # the tokens before origin, which is a proven boundary, are counted
    while origin + chunk < len(text):
        cut, width = origin + chunk, overlap
        while True:
            end = min(cut + width, len(text))
            left = [(a + origin, b + origin) for a, b in encode(text[origin:end])]
            if end == len(text):
                return total + len(left)
            right = [(a + cut, b + cut) for a, b in encode(text[cut:end])]
            at = shared_boundary(text, cut, left, right)
            if at is not None:
                break
            width *= 2
        total += sum(a < at for a, _ in left)
        origin = at
    return total + len(encode(text[origin:]))


def count_tokens(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                 chunk: int = CHUNK_CHARS) -> DataFrame:
    """One row per row of ``docs``: the key, ``n_bytes`` (UTF-8) and ``n_tokens``, both long.

    The tokenizer must split at white space before it merges, as word tokenizers do. No begin or
    end tokens are added. A null text counts as empty. Other columns are not read.
    """
    id_type = docs.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        spans = lambda s: tokenizer.encode(s, add_special_tokens=False).offsets
        counts = TextCounts(tokenizer)
        for batch, raw in text_slices(batches, max_bytes=1 << 20):
            texts = [x.decode() for x in raw]
            short = [t for t in texts if len(t) <= chunk]
            sizes = iter(counts(short))
            n = [next(sizes) if len(t) <= chunk else count_long(spans, t, chunk) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in raw], pa.int64()), pa.array(n, pa.int64())],
                names=["key", "n_bytes", "n_tokens"])

    return (docs.select(docs[key].alias("key"), docs[text].alias("text"))
            .mapInArrow(count, f"key {id_type}, n_bytes long, n_tokens long").withColumnRenamed("key", key))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document, and whether it exceeds the context window.

    ``tokenizer_dir`` holds the vocabulary file; it defaults to the environment's TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    counts = count_tokens(documents(spark, root), path)
    return counts.withColumn("over_limit", counts["n_tokens"] > TOKEN_LIMIT)
