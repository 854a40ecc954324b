"""The mix: deviation of the schedule, whole results, odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tablefit.llm import mixing


def weights_table(spark, weights: dict[str, float]):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def worst_deviation(weights: dict[str, float], n_slots: int) -> float:
    """Largest distance in blocks between a source's slots and its exact share, over the first slots.

    Shares are furthest off right before and right after a block is placed, and at the end.
    """
    total, done, worst = sum(weights.values()), Counter(), 0.0
    for source, block, slot in mixing.schedule((s, w, n_slots) for s, w in weights.items()):
        if slot == n_slots:
            break
        share = weights[source] / total
        assert block == done[source]
        worst = max(worst, slot * share - block, block + 1 - (slot + 1) * share)
        done[source] += 1
    assert sum(done.values()) == n_slots
    return max(worst, *(abs(n_slots * w / total - done[s]) for s, w in weights.items()))


def test_every_source_stays_within_one_block_of_its_share():
    rng = random.Random(2)
    for _ in range(30):
        weights = {f"s{i}": rng.random() ** 3 + 1e-6 for i in range(rng.randint(1, 12))}
        assert worst_deviation(weights, 2000) < 1


def test_thousands_of_sources_beside_a_hot_one():
    assert worst_deviation({"hot": 387.0} | {f"s{i}": 1.0 for i in range(5000)}, 12_000) < 1


def test_rounding_does_not_build_up():
    assert worst_deviation({"a": 0.7004, "b": 0.2996}, 10_000) < 1


def test_all_rows_stay_and_follow_the_schedule(spark):
    rows = [(i, f"text {i}", "ab"[i % 2] if i < 900 else None) for i in range(1000)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, source string")
    weights = {"a": 1.0, "b": 2.0, "": 1.0}
    placed = mixing.place_rows(docs, weights_table(spark, weights), block_rows=10).collect()
    assert sorted(r.doc_id for r in placed) == sorted([r[0] for r in rows] + [0])
    assert len({(r._slot, r._place) for r in placed}) == len(placed)
    sizes = Counter(r.source or "" for r in placed)
    order = {slot: s for s, _, slot in mixing.schedule((s, w, -(-sizes[s] // 10)) for s, w in weights.items())}
    assert all(order[r._slot] == (r.source or "") for r in placed)
    mixed = mixing.mix(docs, weights_table(spark, weights), block_rows=10)
    assert mixed.columns == docs.columns and mixed.count() == 1001


def test_several_buckets_are_numbered_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_BUCKET", 90)
    docs = spark.range(1000).selectExpr("id as doc_id", "if(id % 3 = 0, 'a', 'b') as source")
    placed = mixing.place_rows(docs, weights_table(spark, {"a": 1.0, "b": 1.0}), block_rows=7).collect()
    blocks = Counter((r.source, r._slot) for r in placed)
    assert len(placed) == 1000 and len({(r._slot, r._place) for r in placed}) == 1000
    # Every block is full but the last of each source.
    assert sorted(blocks.values())[2:] == [7] * (len(blocks) - 2)


def test_clashing_names_and_long_texts(spark):
    rows = [(1, "word " * 500_000, "a", 5, 6, "n", 7), (2, None, None, 5, 6, "n", 7), (None, "", "a", None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _slot int, _hash int, _name string, hash int")
    mixed = mixing.mix(docs, mixing.tempered_weights(docs))
    assert mixed.columns == docs.columns
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(rows, key=str)


def test_unusable_weights_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "t", "z")], "doc_id long, text string, source string")
    for weights in ({"a": 1.0}, {"z": 0.0}, {"z": float("nan")}):
        with pytest.raises(Exception, match="no weight for source z"):
            mixing.mix(docs, weights_table(spark, weights)).collect()
    none = docs.limit(0)
    assert mixing.mix(none, mixing.tempered_weights(none)).collect() == []
