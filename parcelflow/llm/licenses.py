"""Find licence notices in texts by an exact set-similarity join with notice templates.

A text block matches a template if it holds at least CONTAINMENT of the template's distinct words.
Words are ordered by how many documents hold them, rarest first. A matching block must then hold
one of a template's first few words (prefix filter), be large enough (length filter), and have
enough words left after the first shared one (positional filter); only such blocks are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.common import documents, text_slices

#: Phrases whose words, standing side by side, name a licence in themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Wording of public licence notices, by label.
TEMPLATES = {
    "apache-2": ("Licensed under the Apache License, Version 2.0",),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list "
            "of conditions and the following disclaimer in the documentation and/or other materials provided with the "
            "distribution."),
    "cc-by": ("This work is licensed under a Creative Commons Attribution 4.0 International License",),
    "cc-by-nc": ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",),
    "gpl": ("This work is licensed under the GNU General Public License",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    "mit": ("Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software."),
    "mpl-2": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "unlicense": ("This is free and unencumbered software released into the public domain",),
}
CONTAINMENT = 0.9
#: The shortest blocks. Blocks overlap by half, so every notice of up to half a block lies in one whole;
#: longer templates have blocks of their own, which would be too loose for short ones.
BLOCK_WORDS = 96
#: Words are runs of digits, letters and all characters outside ASCII; A-Z are lower-cased.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
              for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]  # distinct, rarest in the corpus first
    needed: int
    length: int  # in words, repeats included

    @property
    def block_words(self) -> int:
        """BLOCK_WORDS, doubled until half a block holds the template."""
        size = BLOCK_WORDS
        while size < 2 * self.length:
            size *= 2
        return size

    @property
    def prefix(self) -> tuple[bytes, ...]:
        return self.words[:len(self.words) - self.needed + 1]


def order_templates(templates: Mapping[str, Sequence[str]], frequency: Mapping[bytes, int],
                    containment: float = CONTAINMENT) -> list[Template]:
    ordered = []
    for label, notices in sorted(templates.items()):
        for notice in notices:
            found = plain_words(notice.encode())
            words = tuple(sorted(set(found), key=lambda w: (frequency.get(w, 0), w)))
            ordered.append(Template(label, words, max(1, math.ceil(containment * len(words) - 1e-9)), len(found)))
    return ordered


def phrase_places(words: Sequence[bytes], phrases: Mapping[tuple[bytes, ...], str]) -> list[tuple[int, str]]:
    """Where each phrase's words stand side by side: (index of the first word, label)."""
    places = []
    for phrase, label in phrases.items():
        at = -1
        for _ in range(words.count(phrase[0])):
            at = words.index(phrase[0], at + 1)
            if tuple(words[at:at + len(phrase)]) == phrase:
                places.append((at, label))
    return places


def matching_templates(words: Sequence[bytes], index: Mapping[bytes, Sequence[tuple[int, int]]],
                       templates: Sequence[Template], block_words: int = BLOCK_WORDS) -> dict[str, float]:
    """The best containment of each label's templates over the blocks of a text, where it is enough.

    ``index`` maps prefix words to (template, place of the word in its order).
    """
    best: dict[str, float] = {}
    step = max(1, block_words // 2)
    starts = {s for i, w in enumerate(words) if w in index for s in (i // step * step, max(i // step - 1, 0) * step)}
    for start in sorted(starts):
        block = set(words[start:start + block_words])
        # The first shared word in a template's order decides how many can still be shared.
        first: dict[int, int] = {}
        for word in block & index.keys():
            for number, place in index[word]:
                first[number] = min(place, first.get(number, place))
        for number, place in first.items():
            template = templates[number]
            if min(len(block), len(template.words) - place) < template.needed:
                continue
            shared = len(block.intersection(template.words))
            if shared >= template.needed:
                best[template.label] = max(best.get(template.label, 0.0), shared / len(template.words))
    return best


def word_document_counts(docs: DataFrame, vocabulary: frozenset[bytes], text: str = "text") -> dict[bytes, int]:
    """In how many documents each word of a small ``vocabulary`` occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = dict.fromkeys(vocabulary, 0)
        for _, texts in text_slices(batches):
            for t in texts:
                for w in vocabulary.intersection(plain_words(t)):
                    seen[w] += 1
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                         names=["word", "n"])

    rows = docs.select(docs[text].alias("text")).mapInArrow(run, "word binary, n long")
    return {bytes(r.word): r.n for r in rows.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_licenses(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES,
                  phrases: Mapping[str, str] = PHRASES, containment: float = CONTAINMENT,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the key, ``n_words``, the phrases found (``n_base`` places, the
    smallest and largest ``first_word`` and ``last_word`` index, ``base_labels``), all ``labels``
    and ``score``, the best containment (1 for a phrase, 0 if nothing was found).

    Labels are distinct, sorted and joined by commas. Null counts as empty. A template without
    words matches nothing. Other columns are not read.
    """
    split = {tuple(plain_words(p.encode())): label for p, label in phrases.items()}
    vocabulary = frozenset(w for notices in templates.values() for n in notices for w in plain_words(n.encode()))
    ordered = [t for t in order_templates(templates, word_document_counts(docs, vocabulary, text), containment)
               if t.words]
    indexes: dict[int, dict[bytes, list[tuple[int, int]]]] = {}  # by block length
    for number, template in enumerate(ordered):
        for place, word in enumerate(template.prefix):
            indexes.setdefault(template.block_words, {}).setdefault(word, []).append((number, place))
    id_type = docs.schema[key].dataType.simpleString()

    def scan(t: bytes) -> tuple:
        words = plain_words(t)
        held = set(words)
        places = phrase_places(words, {p: x for p, x in split.items() if held.issuperset(p)})
        found: dict[str, float] = {}
        for block_words, index in indexes.items():
            if not held.isdisjoint(index):
                for label, score in matching_templates(words, index, ordered, block_words).items():
                    found[label] = max(score, found.get(label, 0.0))
        at, base = [p for p, _ in places], {x for _, x in places}
        return (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)),
                ",".join(sorted(base | found.keys())), 1.0 if base else max(found.values(), default=0.0))

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            rows = [scan(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds))], names=["key", *names])

    columns = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return (docs.select(docs[key].alias("key"), docs[text].alias("text"))
            .mapInArrow(run, f"key {id_type}, {columns}").withColumnRenamed("key", key))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return scan_licenses(documents(spark, root))
