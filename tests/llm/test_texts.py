"""Operators that judge or measure one text at a time."""

import os
import random

import pytest
from pyspark.sql import functions as F

from parcelflow.llm import language_model, licenses, quality, token_counts


def line(draw, good):
    """A made-up line of prose or of boilerplate."""
    words = ["".join(draw.choices("aeinorst", k=draw.randrange(2, 9))) for _ in range(9)]
    return " ".join(words).capitalize() + "." if good else draw.choice([" | ", "!! ", "$$$ "]).join(words).upper()


@pytest.fixture(scope="module")
def labelled(spark):
    """Good texts of prose and poor texts of boilerplate, each with a line of the other kind."""
    draw, rows = random.Random(3), []
    for i in range(300):
        other = draw.randrange(12)
        rows.append((i, "\n".join(line(draw, (i % 2 == 1) != (n == other)) for n in range(12)), i % 2))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_line_labeller_holds_on_unseen_documents(labelled):
    seen, unseen = labelled.where("doc_id < 200"), labelled.where("doc_id >= 200")
    model = quality.learn(seen.select("doc_id", "text"), seen.select("doc_id", "quality"))
    judged = quality.quality_measures(unseen, model).join(unseen.select("doc_id", "quality"), "doc_id").where("not base_failed").collect()
    assert len(judged) > 30
    assert sum(r.kept == bool(r.quality) for r in judged) >= 0.95 * len(judged)
    assert quality.learn(seen.select("doc_id", "text"), seen.select("doc_id", "quality").where("quality = 1")) is None


def test_decoding_matches_trying_all_label_sequences():
    import itertools

    import numpy as np
    draw = np.random.default_rng(1)
    model = quality.LineLabeller(draw.normal(size=quality.N_FEATURES).astype("f4"), draw.normal(size=(2, 2)).astype("f4"))
    lengths = np.array([3, 1, 6, 2])
    features = draw.normal(size=(12, quality.N_FEATURES)).astype("f4")
    found, at = model.decode(features, lengths), 0
    for n in lengths:
        scores = features[at:at + n] @ model.weights
        best = max(itertools.product((0, 1), repeat=int(n)), key=lambda s: sum(scores[i] for i in range(n) if s[i])
                   + sum(model.moves[a, b] for a, b in zip(s, s[1:])))
        assert tuple(found[at:at + n]) == best
        at += n


def test_measures(corpus):
    docs = corpus([(1, "a b c d a b c\n# x\n# x\n\n", "s"), (2, "漢字 é b", "s")])
    one, two = quality.quality_measures(docs, None).orderBy("doc_id").collect()
    assert (one.n_words, one.word_chars, one.n_symbols, one.n_dup_lines, one.n_repeat_words) == (11, 11, 2, 1, 6)
    assert (two.n_words, two.word_chars, two.n_repeat_words) == (2, 5, 0)


def test_chunked_counts_equal_whole_counts():
    tokenizer = token_counts.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    spans = lambda s: tokenizer.encode(s, add_special_tokens=False).offsets
    draw = random.Random(5)
    for _ in range(60):
        text = "".join(draw.choice(["a", "it's ", "Ünï", "漢", "12", " ", "\n", "!?", "<|endoftext|>", "́", "x" * 9])
                       for _ in range(draw.randrange(120)))
        assert token_counts.count_long(spans, text, draw.randrange(1, 40), draw.randrange(1, 9)) == len(spans(text))


def test_phrases_and_notices(corpus):
    notice = licenses.TEMPLATES["mit"][1]
    docs = corpus([(1, "Released under-the MIT\nLicense. under the mit license", "s"), (2, "x " * 70 + notice.upper(), "s"),
                   (3, "the permission of a person to copy", "s"), (4, "CC BY-NC and Apache License, Version 2.0", "s")])
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].base_labels) == (2, 1, 5, "mit")
    assert (rows[2].n_base, rows[2].first_word, rows[2].labels, rows[2].score) == (0, None, "mit", 1.0)
    assert (rows[3].labels, rows[3].score) == ("", 0.0)
    assert rows[4].base_labels == "apache-2,cc-by-nc"


def test_long_notices_are_found_at_every_position(corpus):
    # A made-up notice of 150 distinct words, longer than the shortest block.
    notice = " ".join(f"term{i}" for i in range(150))
    docs = corpus([(n, "x " * n + notice + " y" * 40, "s") for n in range(0, 400, 23)])
    rows = licenses.scan_licenses(docs, {"long": [notice], "short": ["term3 other"]}).collect()
    assert {(r.labels, r.score) for r in rows} == {("long", 1.0)}


def test_containment_join_misses_no_block():
    draw, words = random.Random(2), [b"w%d" % i for i in range(30)]
    notices = {f"t{i}": [b" ".join(draw.sample(words, 8)).decode()] for i in range(12)}
    templates = licenses.order_templates(notices, {w: i for i, w in enumerate(words)}, 0.75)
    index = {}
    for n, t in enumerate(templates):
        for place, w in enumerate(t.prefix):
            index.setdefault(w, []).append((n, place))
    for _ in range(300):
        text = [draw.choice(words) for _ in range(draw.randrange(40))]
        blocks = [set(text[s:s + 16]) for s in range(0, len(text), 8)]
        want = {t.label for t in templates if any(len(b.intersection(t.words)) >= 6 for b in blocks)}
        assert set(licenses.matching_templates(text, index, templates, 16)) == want


def test_model_is_normalised_and_beats_word_counts_on_held_out_texts(spark):
    import numpy as np
    draw = random.Random(4)
    pairs = {"red": "rose", "blue": "sky", "green": "leaf", "old": "mill"}
    rows = [(i, " ".join(f"{a} {pairs[a]}" for a in draw.choices(list(pairs), k=20)) + f" rare{i}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sums = (language_model.score_texts(docs, n_held=20, passes=40).where("held_out")
            .agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first())
    assert sums.score > 0.8 * sums.base
    model = language_model.Model.new(np.random.default_rng(1).poisson(3, 40) + 1.0)
    model.weights[:] = np.random.default_rng(2).normal(0, 1, model.weights.shape)
    for before, earlier in ((0, 0), (3, 17), (39, 5)):
        places = np.full(40, before), np.full(40, earlier)
        assert (10 ** model.log10(*places, np.arange(40))).sum() == pytest.approx(1, abs=1e-4)


def test_model_uses_two_words_before(spark):
    # Made-up texts in which only the word before the last tells what comes next.
    draw, pairs = random.Random(4), {"red": "rose", "blue": "sky", "green": "leaf", "old": "mill"}
    rows = [(i, " ".join(f"{a} then {pairs[a]}" for a in draw.choices(list(pairs), k=20))) for i in range(400)]
    sums = (language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), passes=40).where("held_out")
            .agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first())
    assert sums.score > 0.4 * sums.base


def test_a_training_step_draws_for_all_classes_together():
    import sys

    import numpy as np
    # Made-up tokens that occur equally often, so that each of 200 classes has some in a batch.
    entry = np.random.default_rng(1).integers(0, 40_000, language_model.BATCH)
    trainer, calls = language_model.Trainer(language_model.Model.new(np.ones(40_000))), [0]

    def count(frame, event, argument):
        calls[0] += event in ("call", "c_call")

    sys.setprofile(count)
    try:
        trainer.learn(np.roll(entry, 1), np.roll(entry, 2), entry)
    finally:
        sys.setprofile(None)
    assert len(trainer.model.edges) == 201 and calls[0] < 600
    assert (trainer.squares[2 * 40_000 + np.unique(entry)] > 0).all()


def test_each_distinct_word_is_looked_up_once():
    import pyarrow as pa
    # Made-up texts with bytes that only some splitters take for white space.
    draw, parts = random.Random(6), [b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r", b"\x1c", b"\x00", b"A", b"z", b"\xc3\x89", b"\xc2\xa0"]
    texts = [b"".join(draw.choices(parts, k=draw.randrange(9))) for _ in range(3000)] + [b"", b" "]
    want = [[*t.lower().split(), b""] for t in texts]
    vocabulary = language_model.Vocabulary(pa.array([b"", b"a", b"z", b"az"], pa.large_binary()), 2)
    words, number, place, entry, starts = vocabulary.read(texts)
    words, flat = words.to_pylist(), [w for t in want for w in t]
    assert len(words) == len(set(flat)) and [words[i] for i in number] == flat
    assert starts.tolist() == [sum(map(len, want[:i])) for i in range(len(want))]
    places = {b"": 0, b"a": 1, b"z": 2, b"az": 3}
    assert place.tolist() == [places.get(w, -1) for w in flat]
    assert entry.tolist() == [places[w] if places.get(w, 3) < 3 else 3 + w[-1] % 32 for w in flat]


def test_extreme_weights_keep_scores_finite_and_normalised():
    import numpy as np
    model = language_model.Model.new(np.random.default_rng(1).poisson(3, 40) + 1.0)
    model.weights[:] = np.random.default_rng(2).normal(0, 12, model.weights.shape)
    scores = model.log10(np.full(40, 3), np.full(40, 17), np.arange(40))
    assert np.isfinite(scores).all() and (10 ** scores).sum() == pytest.approx(1, abs=1e-3)


def test_repeated_contexts_score_as_a_sum_over_all_entries():
    import numpy as np
    draw = np.random.default_rng(3)
    model = language_model.Model.new(draw.poisson(3, 40) + 1.0)
    model.weights[:] = draw.normal(0, 1, model.weights.shape)
    before, earlier, entry = draw.integers(0, 4, 500), draw.integers(0, 4, 500), draw.integers(0, 40, 500)
    context, class_sums = model.contexts(before, earlier).astype(float), np.add.reduceat(model.frequency, model.edges[:-1])
    classes = class_sums * np.exp(context @ model.weights[120:].T)
    entries = model.frequency * np.exp(context @ model.weights[80:120].T)
    want = np.zeros(500)
    for i, e in enumerate(entry):
        c = np.searchsorted(model.edges, e, side="right") - 1
        own = entries[i, model.edges[c]:model.edges[c + 1]]
        want[i] = np.log10(classes[i, c] / classes[i].sum() * entries[i, e] / own.sum())
    assert model.log10(before, earlier, entry) == pytest.approx(want, abs=1e-4)


def test_odd_and_empty_tables(odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    for run in (lambda d: token_counts.count_tokens(d, path), licenses.scan_licenses, language_model.score_texts,
                lambda d: quality.quality_measures(d, None)):
        assert run(odd).count() == odd.count()
        assert run(empty).count() == 0
    assert quality.good_documents(odd, None).columns == odd.columns
    scores = [r for r in language_model.score_texts(odd).collect() if r.doc_id == 4]
    assert len(scores) == 2 and scores[0] == scores[1] and scores[0].n_tokens == 4


def test_counts_of_words_equal_those_of_whole_texts(corpus, monkeypatch):
    """Made-up texts with contractions, special strings, combining marks and every kind of white space."""
    monkeypatch.setattr(token_counts, "REMEMBERED_CHARS", 200)
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    draw = random.Random(4)
    parts = ["it's", "'ll", "<|endoftext|>", "e\u0301", "\u0301", "12,5", "DON'T", "漢字", "...", "\x1c", "ß", "🙂", "İ", "a"]
    gaps = ["", " ", "  ", "\t", "\n", "\r\n", "\x0b", "\x85", "\xa0", "\u2003"]
    texts = ["".join(draw.choice(parts) + draw.choice(gaps) for _ in range(draw.randrange(40))) for _ in range(500)]
    tokenizer = token_counts.load_tokenizer(path)
    found = token_counts.count_tokens(corpus([(i, t, "s") for i, t in enumerate(texts)]), path).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {
        i: len(tokenizer.encode(t, add_special_tokens=False)) for i, t in enumerate(texts)}
    assert token_counts.TextCounts(tokenizer).by_word
