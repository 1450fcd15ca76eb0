"""Operators that compare texts with each other."""

import random
from collections import Counter, defaultdict

import pytest

from parcelflow.llm import decontamination, lines, repeats, simhash
from parcelflow.operators.components import components


def removed_by_brute_force(texts, length):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    left = []
    for t in texts:
        gone = {j for i in range(len(t) - length + 1) if seen[t[i:i + length]] > 1 for j in range(i, i + length)}
        left.append(bytes(b for i, b in enumerate(t) if i not in gone))
    return left


@pytest.mark.parametrize("length,seed", [(20, 4), (30, 30), (9, 2)])
def test_repeats_match_brute_force(corpus, length, seed):
    draw = random.Random(length)
    word = lambda n: "".join(draw.choice("abé ") for _ in range(n))
    shared = [word(n) for n in (15, 19, 25, 60)]
    texts = [word(draw.randrange(40)) + draw.choice(shared) + word(draw.randrange(40)) for _ in range(60)]
    texts += ["ab" * 50, "a" * 80, texts[0], texts[0], "", "short", None]
    rows = repeats.remove_repeats(corpus([(i, t, "s") for i, t in enumerate(texts)]), length=length, seed=seed).collect()
    want = removed_by_brute_force([(t or "").encode() for t in texts], length)
    assert {r.doc_id: bytes(r.kept) for r in rows} == dict(enumerate(want))


def test_a_passage_in_most_texts_is_no_hot_key(spark):
    passage = "the same words stand in nearly every text of this corpus and would meet in one task"
    docs = spark.createDataFrame([(i, f"{i * i} {passage} {i}" * 3) for i in range(900)], "row long, text string")
    ranked = repeats._ranked_runs(docs.coalesce(2), 40, 8)
    assert ranked.where("known").count() > 5000
    assert max(r["count"] for r in ranked.groupBy("head", "rest").count().collect()) <= 2


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(200, 200), (301, 300), (300, 301)]
    found = dict(components(spark.createDataFrame(links, "x long, y long")).collect())
    assert found == {i: 0 for i in range(1, 51)} | {i: 100 for i in range(101, 140)} | {301: 300}


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4, 6])
def test_links_connect_all_fingerprints_within_the_distance(spark, max_bits):
    draw = random.Random(max_bits)
    marks = {draw.getrandbits(64) for _ in range(60)}
    for m in list(marks)[:30]:
        for _ in range(5):
            for bit in draw.sample(range(64), draw.randrange(1, 8)):
                m ^= 1 << bit
            marks.add(m)
    group = {m: m for m in marks}
    root = lambda m: m if group[m] == m else root(group[m])
    for a in marks:
        for b in marks:
            if (a ^ b).bit_count() <= max_bits:
                group[root(a)] = root(b)
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    rows = spark.createDataFrame([(signed(m),) for m in marks], "f long")
    found = dict(components(simhash.linked_fingerprints(rows, max_bits)).collect())
    sets = lambda of: {frozenset(x) for x in of.values()}
    want, have = defaultdict(set), defaultdict(set)
    for m in marks:
        want[root(m)].add(signed(m))
        have[found.get(signed(m), signed(m))].add(signed(m))
    assert sets(want) == sets(have)


def test_one_of_each_group_stays(corpus, odd, empty):
    text = "the quick brown fox jumps over the lazy dog while the cat sleeps on the warm stone wall " * 5
    docs = corpus([(3, text, "a"), (2, text.upper(), "b"), (9, "something else entirely, and short", "a"), (9, "something else entirely, and short", "a")])
    assert sorted(r.doc_id for r in simhash.first_of_each_group(docs).collect()) == [2, 9]
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == odd.count() and {r.component for r in rows if r.doc_id in (1, 2, 3)} == {1}
    assert simhash.first_of_each_group(odd).columns == ["doc_id", *[c for c in odd.columns if c != "doc_id"]]
    assert simhash.near_duplicates(empty).count() == 0


def test_rows_without_a_key_are_reduced_too(corpus):
    # Made-up texts: copies with and without an id, and two groups that have no id at all.
    texts = ["a mill stands by the old river and grinds corn", "seven ships left the harbour before dawn today",
             "the council met to talk about the new bridge"]
    docs = corpus([(None, texts[0], "a"), (5, texts[0], "b"), *[(None, t, "a") for t in texts[1:] * 3]])
    kept = [(r.doc_id, r.text) for r in simhash.first_of_each_group(docs).collect()]
    assert sorted(kept, key=lambda r: texts.index(r[1])) == [(5, texts[0]), (None, texts[1]), (None, texts[2])]


ITEM = "a river that runs north past seven villages before it meets the sea near an old stone bridge"


def test_passages_are_found_with_words_replaced(spark, corpus, odd, empty):
    words = ITEM.split()
    changed = " ".join("other" if i in (4, 11) else w for i, w in enumerate(words))
    half = " ".join(words[:9] + ["and", "then", "nothing", "more", "was", "said", "of", "it", "again"])
    docs = corpus([(1, f"Before. {ITEM.upper()}! After.", "s"), (2, f"x y z {changed} end", "s"), (3, half, "s"), (4, ITEM, "s"), (4, ITEM, "s")])
    benchmark = spark.createDataFrame([(7, ITEM), (8, "too short"), (9, None), (7, ITEM)], "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (2, 7), (4, 7)]
    assert [r.word_at for r in found if r.doc_id == 1] == [1]
    clean = decontamination.without_contaminated(docs, benchmark)
    assert [r.doc_id for r in clean.collect()] == [3] and clean.columns == docs.columns + []
    assert decontamination.without_contaminated(odd, benchmark).count() == odd.count()
    assert decontamination.contaminated(empty, benchmark).count() == 0
    assert decontamination.without_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_lines_of_many_sites_go(corpus, odd, empty):
    rows = [(i, f"text {i}\n  Sign in\nseldom {i % 4}\n", f"site{i % 8}" if i % 9 else None) for i in range(80)]
    found = lines.drop_cross_site_lines(corpus([*rows, (99, "Sign in", None)]), min_sites=5).collect()
    clean = {r.doc_id: r.clean_text for r in found}
    assert clean[99] == "" and clean[5] == "text 5\nseldom 1\n"
    assert lines.drop_cross_site_lines(odd).count() == odd.count()
    assert lines.drop_cross_site_lines(empty).count() == 0


def test_sites_near_the_threshold_are_counted_exactly(corpus):
    rows = [(i * 1000 + s, f"line {i}", f"site {s}") for i in (90, 99, 100, 101, 130) for s in range(i)]
    found = lines.drop_cross_site_lines(corpus(rows), min_sites=100).where("n_removed > 0").select("doc_id").collect()
    assert {r.doc_id // 1000 for r in found} == {100, 101, 130}


def best_share(words, item):
    """The largest share of equal words over all places of an item's stretches in a text."""
    width, best = min(20, len(item)), 0.0
    for a in range(len(words) - width + 1):
        for b in range(len(item) - width + 1):
            best = max(best, sum(x == y for x, y in zip(words[a:a + width], item[b:b + width])) / width)
    return best


@pytest.mark.parametrize("seeds", [0, 2_000_000])
def test_passages_match_comparing_every_place(spark, corpus, monkeypatch, seeds):
    """Made-up items of every length, copied whole and with one word replaced, joined by a shuffle and by a broadcast."""
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", seeds)
    draw = random.Random(6)
    items = {n: [f"i{n}w{draw.randrange(50)}" for _ in range(n)] for n in range(1, 26)}
    texts, expected = {}, set()
    for n, words in items.items():
        changed = [words[:p] + ["other"] + words[p + 1:] for p in range(n)] if n >= decontamination.SPAN else []
        for copy in [words, *changed]:
            around = [f"d{draw.randrange(99)}" for _ in range(draw.randrange(1, 30))]
            expected |= {(len(texts), n)} if n >= decontamination.ROW_WORDS else set()
            texts[len(texts)] = around + copy + around
        expected.add((len(texts), n))
        texts[len(texts)] = words
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    found = decontamination.contaminated(corpus([(i, " ".join(t), "s") for i, t in texts.items()]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert all(decontamination.MIN_SHARE <= r.share <= best_share(texts[r.doc_id], items[r.item_id]) for r in found)


def test_a_long_text_with_many_hits_is_joined_by_a_shuffle(spark, corpus, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", 0)
    benchmark = spark.createDataFrame([(7, ITEM)], "item_id long, text string")
    found = decontamination.contaminated(corpus([(1, f"{ITEM} and more. " * 4000, "s")]), benchmark).collect()
    assert [(r.share, r.word_at) for r in found] == [(1.0, 0)]
