"""Removal of repeated passages against brute force over all strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tablefit.llm import passages


def plain(rows, length):
    """Per row: bytes, removed bytes, spans and what remains."""
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc_id, _), t in zip(rows, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out.append((str(doc_id), len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out)


def removed(spark, rows, length, parts=3, **options):
    docs = spark.createDataFrame([(*r, 0, "") for r in rows], "doc_id long, text string, start int, tag string")
    found = passages.remove_repeats(docs.repartition(parts), length, **options).collect()
    return sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    def text(n):
        return "".join(rng.choices("abcdeé ", k=n))
    shared = [text(n) for n in (150, 198, 199, 200, 201, 320, 900)]
    texts = [text(rng.randrange(900)) for _ in range(30)]
    for _ in range(60):  # passages of all lengths in changing surroundings
        passage = rng.choice(shared)
        cut = rng.randrange(40)
        texts.append(text(rng.randrange(60)) + passage[cut:] + text(rng.randrange(60)))
    near = list(texts[40] * 3)
    near[100] = "X"
    texts += ["".join(near), texts[3], texts[3], "a" * 700, "ab" * 260, None, "", "short", shared[-1] + shared[-1]]
    texts += [shared[5] + text(1000) + shared[5], "\0" * 230, "x" + "\0" * 205]
    return [*enumerate(texts), (3, texts[3]), (None, texts[50]), (None, None), (5, "another text under a used id " + shared[4])]


def test_equals_brute_force(spark, rows):
    assert removed(spark, rows, 200) == plain(rows, 200)


def test_equals_brute_force_across_many_small_partitions(spark, rows):
    assert removed(spark, rows, 200, pieces_per_partition=7) == plain(rows, 200)
    assert removed(spark, rows, 90, pieces_per_partition=40) == plain(rows, 90)


def test_long_texts_are_cut_into_blocks_without_loss(spark):
    rng = random.Random(2)
    passage = "".join(rng.choices("abcd", k=5000))
    long = "".join(rng.choices("abcd", k=1_200_000))
    at = passages.BLOCK_BYTES - 2500  # across the end of the first block
    texts = [(1, long[:at] + passage + long[at:]), (2, "start " + passage + " end"), (3, long[:300])]
    found = removed(spark, texts, 200)
    assert [r[1:4] for r in found] == [(1_205_000, 5300, 2), (5010, 5000, 1), (300, 300, 1)]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passages.remove_repeats(docs).collect() == []


def test_real_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    found = passages.remove_repeats(docs).collect()
    got = sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found)
    assert got == plain([tuple(r) for r in docs.collect()], 200)
