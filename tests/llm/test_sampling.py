"""Sharding and source mixing."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from parcelflow.llm import mixing, sharding


def test_shards_hold_every_row_once_in_gapless_slots(corpus, odd, empty):
    rows = sharding.shard_documents(odd, 3, bucket_bytes=1000).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in odd.collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(empty, 3).count() == 0


def test_shards_are_shuffled_and_written_in_order(spark, corpus, scratch):
    docs = corpus([(i, f"text {i}", "a") for i in range(400)])
    sharded = sharding.shard_documents(docs, 2, bucket_bytes=2000)
    first = [r.doc_id for r in sharded.where("shard = 0").orderBy("slot").collect()]
    assert 150 < len(first) < 250 and first != sorted(first)
    assert [r.doc_id for r in sharded.where("shard = 0").orderBy("slot").collect()] == first
    sharding.write_shards(sharded, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == 400


def test_rows_that_share_a_key_or_a_text_do_not_meet_in_one_bucket(corpus):
    # Made-up skew: a third of the rows share an id, a third have none, and a sixth are exact copies.
    rows = [((7, None, i)[i % 3], "copy" if i % 6 == 0 else f"text {i}", "a") for i in range(3000)]
    size = 4 * (sharding.ROW_BYTES + 8) * 10
    placed = sharding.in_buckets(corpus(rows), 4, bucket_bytes=size)
    assert max(r["count"] for r in placed.groupBy("shard", "bucket", "part").count().collect()) < 150
    sharded = sharding.shard_documents(corpus(rows), 4, bucket_bytes=size).collect()
    assert Counter((r.doc_id, r.text) for r in sharded) == Counter(r[:2] for r in rows)
    assert len({(r.shard, r.slot) for r in sharded}) == 3000
    assert len({r.shard for r in sharded if r.doc_id == 7}) == 1


def test_one_more_shard_moves_rows_only_into_itself(spark):
    rows = spark.range(2000).select(sharding.shard_of(F.col("id"), 8).alias("a"), sharding.shard_of(F.col("id"), 9).alias("b"))
    assert all(r.b in (r.a, 8) for r in rows.collect())


def fill(sizes, weights, budget, cap):
    """Reshare by weight until no target is above its cap, step by step."""
    total, targets, full = budget * sum(sizes), [0.0] * len(sizes), set()
    while True:
        open_ = [i for i in range(len(sizes)) if i not in full]
        left = total - sum(cap * sizes[i] for i in full)
        for i in open_:
            targets[i] = left * weights[i] / sum(weights[j] for j in open_)
        over = {i for i in open_ if targets[i] > cap * sizes[i]}
        if not over:
            return targets
        for i in over:
            targets[i] = cap * sizes[i]
        full |= over


@pytest.mark.parametrize("sizes", [[100, 100, 100, 100], [10, 500, 500, 90, 1000], [7], [0, 50]])
def test_targets_match_resharing_step_by_step(spark, sizes):
    rows = spark.createDataFrame([(f"s{i}", s) for i, s in enumerate(sizes)], "source string, source_size long")
    found = [r.target for r in mixing.source_targets(rows).orderBy("source").collect()]
    assert found == pytest.approx(fill(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))], 1.5, 2))


def test_mix_comes_near_its_targets_and_repeats_itself(corpus):
    docs = corpus([(i, "w " * (1 + i % 40), "abc"[i % 3] if i % 7 else None) for i in range(3000)])
    taken, target, draws = defaultdict(int), {}, []
    for r in mixing.mix(docs).collect():
        assert 0 <= r["copies"] <= 2
        taken[r.row.source] += r["copies"] * r["size"]
        target[r.row.source] = r.target
        draws.append((r.row.doc_id, r["copies"]))
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)
    assert sorted(draws) == sorted((r.row.doc_id, r["copies"]) for r in mixing.mix(docs.repartition(5)).collect())


def test_preferred_documents_are_taken_more_often(corpus):
    docs = corpus([(i, "w w w", "a" if i % 8 < 4 else "b") for i in range(2000)]).withColumn("liked", 1 + F.col("doc_id") % 4)
    rows = mixing.mix(docs, weights=(1,), budget=0.5, preference="liked").collect()
    share = [sum(r["copies"] for r in rows if r.row.liked == n) / 500 for n in (1, 2, 3, 4)]
    assert share == sorted(share) and share[3] > 2 * share[0]
    assert sum(r["copies"] for r in rows) == pytest.approx(1000, abs=2)


def test_mix_keeps_columns_and_handles_odd_rows(odd, empty):
    assert mixing.mixed_documents(odd).columns == odd.columns
    assert mixing.mix(odd).count() == odd.count()
    assert mixing.mixed_documents(empty).count() == 0


def test_the_mix_matches_sorting_each_source(corpus):
    """Which documents are taken, by sorting all of a source by odds and cutting where its words come nearest."""
    docs = corpus([(i, "word " * (1 + i * i % 90), "abc"[i % 3]) for i in range(900)])
    liked = mixing.fuller_texts(F.col("text"))
    draws = docs.select("doc_id", liked.alias("liked"), F.xxhash64(F.lit(mixing.SEED), "doc_id", "text").alias("h")).collect()
    facts = {r.doc_id: (r.liked, ((r.h % (1 << 64) >> 11) + 0.5) / (1 << 53)) for r in draws}
    sources = defaultdict(list)
    for r in mixing.mix(docs, preference=liked).collect():
        sources[r.row.source].append(r)
    for rows in sources.values():
        per_word = rows[0].target / sum(r["size"] * facts[r.row.doc_id][0] for r in rows)
        ranked, left, want = [], rows[0].target, {}
        for r in rows:
            liking, u = facts[r.row.doc_id]
            wanted = min(2.0, per_word * liking)
            want[r.row.doc_id] = int(wanted)
            left -= int(wanted) * r["size"]
            p = wanted - int(wanted)
            if wanted < 2:
                ranked.append((u / (1 - u) / (p / (1 - p)) if p else float("inf"), r.row.doc_id, r["size"]))
        for _, key, size in sorted(ranked):
            if size / 2 > left:
                break
            want[key], left = want[key] + 1, left - size
        assert {r.row.doc_id: r["copies"] for r in rows} == want
