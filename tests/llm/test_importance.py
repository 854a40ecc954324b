"""Importance resampling against a plain version that counts word by word."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tablefit.llm import importance


def plain(docs, target, longest, buckets=10_000, percent=10, min_words=20):
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in (docs.values(), target))
    all_s, all_t = sum(s.values()), sum(t.values())
    rows, fit = {}, []
    for doc_id, text in docs.items():
        n_words, found = features(text)
        weight = sum(
            math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in found
        )
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
        if n_words >= min_words:
            fit.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(fit)[: len(fit) * percent // 100], 1):
        rows[doc_id][3] = rank
    return rows


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_the_plain_version(spark, longest):
    docs = {i: " ".join(f"W{(i * 7 + j * j) % 23}-x" for j in range(i % 60)) for i in range(300)}
    docs |= {300: None, 301: "", 302: " .\x00\x7f!", 303: "É é ÜBER über 漢字 Don't_stop A1b2", 304: "long Words, " * 50_000}
    target = ["w3 x w5 x", "über words", None, "nowhere else"]
    frame = spark.createDataFrame([(i, t, 0, "") for i, t in docs.items()], "doc_id long, text string, weight int, rank string")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resample(frame.repartition(5), goal, longest=longest).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == plain(docs, target, longest)


def test_repeats_missing_ids_and_no_rows(spark):
    text = "one two " * 15
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "short")], "doc_id long, text string")
    goal = docs.select("text").limit(0)
    found = importance.resample(docs, goal, percent=100).collect()
    assert len(found) == 4 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert importance.resample(docs.limit(0), goal).collect() == []


def test_documents_like_the_target_are_drawn(spark):
    words = ["bread flour oven", "engine wheel brake"]
    rows = [(i, f"{words[i % 2]} {i} " * 10) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    goal = spark.createDataFrame([("flour for bread in the oven",)], "text string")
    drawn = importance.resample(docs, goal, longest=2).where("rank is not null").collect()
    assert len(drawn) == 40 and all(r.doc_id % 2 == 0 for r in drawn)
