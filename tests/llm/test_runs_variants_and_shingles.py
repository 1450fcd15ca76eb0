"""Periodic runs, spelling variants and MinHash near duplicates against brute-force versions."""

import random
import re
from collections import Counter

import pytest

from parcelflow.llm import minhash, periodic_runs, spelling


def runs_by_brute_force(words, min_periods=4, min_words=6):
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > start and end - start + q >= max(min_words, min_periods * q):
                found.setdefault((start, end - start + q), q)
            start = max(end, start + 1)
    return sorted((s, n, q) for (s, n), q in found.items())


@pytest.mark.parametrize("min_periods,min_words", [(4, 6), (2, 2), (3, 10)])
def test_runs_match_brute_force(corpus, min_periods, min_words):
    draw = random.Random(min_words)
    texts = []
    for _ in range(300):
        words = [draw.choice("abcdef"[:draw.choice([1, 2, 3, 6])]) for _ in range(draw.randrange(40))]
        at, period = draw.randrange(40), draw.randrange(1, 9)
        texts.append([words[i] if i < at else words[at + (i - at) % period] for i in range(len(words))
                      if i < at or at + period <= len(words)])
    docs = corpus([(i, " ".join(t), "s") for i, t in enumerate(texts)])
    for row in periodic_runs.periodic_runs(docs, min_periods=min_periods, min_words=min_words).collect():
        words = texts[row.doc_id]
        want = runs_by_brute_force(words, min_periods, min_words)
        assert [tuple(r) for r in row.runs] == want
        gone = {i for s, n, q in want for i in range(s + q, s + n)}
        assert row.n_words == len(words) and row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_of_odd_and_no_texts(odd, empty):
    rows = periodic_runs.periodic_runs(odd).collect()
    assert sorted((r.n_words, len(r.runs)) for r in rows) == [(0, 0)] * 3 + [(3, 0)] * 2 + [(4, 0), (5, 0), (30000, 1)]
    assert [tuple(r.runs[0]) for r in rows if r.runs] == [(0, 30000, 1)]
    assert periodic_runs.periodic_runs(empty).count() == 0


def variants_by_brute_force(texts, min_letters=5, min_count=3):
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    n = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= min_letters and c >= min_count}
    cut = lambda w: {w[:i] + w[i + 1:] for i in range(len(w))}
    one_edit = lambda a, b: (a in cut(b) or b in cut(a)
                             or (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1))
    found = {}
    for w in n:
        near = [x for x in n if one_edit(w, x)]
        form = min(near, key=lambda x: (-n[x], x), default=None)
        found[w] = (form if form and n[form] >= 2 * n[w] else None, len(near))
    rows = {}
    for w, (form, n_near) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        rows[w] = (form, root, n[w], n_near, n.get(form))
    return rows


@pytest.mark.parametrize("in_cell,in_leaf", [(50_000, 64), (20, 2)])
def test_variants_match_brute_force(corpus, monkeypatch, in_cell, in_leaf):
    monkeypatch.setattr(spelling, "WORDS_IN_CELL", in_cell)
    monkeypatch.setattr(spelling, "WORDS_IN_LEAF", in_leaf)
    draw = random.Random(3)
    words = ["".join(draw.choice("abéÀ×") for _ in range(draw.randrange(4, 9))) for _ in range(300)]
    texts = [draw.choice([" ", "1", "\n"]).join(draw.choices(words, range(1, 301), k=80)) for _ in range(60)]
    texts += [None, "", "Words words WORDS wor7ds", "é" * 5000, ("é" * 5000 + " ") * 5, ("é" * 4999 + " ") * 15,
              "chain " * 3 + "chains " * 8 + "chainss " * 20]
    found = spelling.spelling_variants(corpus([(i, t, "s") for i, t in enumerate(texts)])).collect()
    want = variants_by_brute_force(texts)
    assert {r.word: tuple(r)[1:] for r in found} == want
    assert want["chain"][:2] == ("chains", "chainss")


def test_no_words_have_no_variants(empty):
    assert spelling.spelling_variants(empty).count() == 0


def groups_by_brute_force(texts, similarity=0.85):
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= similarity * len(a | b) - 1e-9 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("in_block", [1 << 20, 300])
def test_near_duplicates_match_brute_force(corpus, monkeypatch, in_block):
    """Chains of edited texts: not every text of a group resembles its center."""
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", in_block)
    draw = random.Random(5)
    texts = [None, "", "  ", "one", "ONE", "one two", "one two three", "one two three"]
    for _ in range(6):
        words = [str(draw.randrange(10 ** 6)) for _ in range(100)]
        for _ in range(25):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(draw.choice([0, 1, 2, 4])):
                words[draw.randrange(100)] = str(draw.randrange(10 ** 6))
    rows = minhash.near_duplicates(corpus([(i, t, "s") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: (r.n_shingles, r.component) for r in rows} == groups_by_brute_force(texts)


def test_near_duplicates_of_odd_and_no_texts(odd, empty):
    rows = minhash.near_duplicates(odd).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component or 0) for r in rows) == [
        (0, 3, 0), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (4, 1, 4), (5, 1, 5), (7, 2, 7)]
    assert minhash.near_duplicates(empty).count() == 0
