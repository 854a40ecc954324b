"""Language-model scores: the trie against plain interpolation, and exact word counts."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablefit.llm import language_model as lm
from tablefit.llm import ngram_trie
from tablefit.llm.ngram_trie import EliasFano, NgramTrie


def test_rising_sequences_read_back():
    rng = np.random.default_rng(1)
    for top in (1, 50, 10_000, 10**9):
        values = np.sort(rng.integers(0, top, 700))
        assert (EliasFano(values)[np.arange(700)] == values).all()


def test_probabilities_equal_plain_interpolation():
    texts = ["the cat sat on the mat", "the dog sat", "a cat", "", "été the"]
    order = 4
    grams, _ = lm.spelled([lm.split_words(t) for t in texts], order)
    found, n = np.unique(grams, return_counts=True)
    trie = NgramTrie(found, n, order)
    counts = defaultdict(Counter)
    for t in texts:
        line = " ".join(t.split()).encode() + b"\n"
        data = b" " * (order - 1) + line
        for i in range(order - 1, len(data)):
            for k in range(order):
                counts[data[i - k : i]][data[i]] += 1

    def probability(context, byte):
        shorter = probability(context[1:], byte) if context else 1 / 257
        seen = counts.get(context)
        return (seen[byte] + len(seen) * shorter) / (seen.total() + len(seen)) if seen else shorter

    asked, _ = lm.spelled([lm.split_words(t) for t in [*texts, "the zebra sat on a"]], order)
    got = trie.log_probabilities(asked)
    for gram, value in zip(asked.tolist(), got):
        data = gram.to_bytes(order, "big")
        assert value == pytest.approx(math.log10(probability(data[:-1], data[-1])), abs=0.05)


def test_parts_of_the_trie_keep_all_context(spark, monkeypatch):
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdeé"), rng.integers(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choice(words, 30)) for _ in range(200)]
    learned = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 5 != 1]
    found, n = np.unique(lm.spelled([lm.split_words(t) for t in learned], 6)[0], return_counts=True)
    asked, starts = lm.spelled([lm.split_words(t) for t in texts], 6)
    rounded = np.add.reduceat(NgramTrie(found, n, 6).log_probabilities(asked), starts)
    with monkeypatch.context() as patch:
        patch.setattr(ngram_trie, "_quantised", lambda values, _: (np.arange(len(values)), values))
        exact = np.add.reduceat(NgramTrie(found, n, 6).log_probabilities(asked), starts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    # Each part rounds its own probabilities, so many parts come closer to the exact ones than a single trie.
    for size, want, tolerance in ((1 << 20, rounded, 1e-6), (100, exact, 0.005)):
        monkeypatch.setattr(lm, "GRAMS_PER_PART", size)
        monkeypatch.setattr(lm, "LOOKUPS_PER_TASK", size)
        got = {r.doc_id: r.score for r in lm.score_documents(docs).collect()}
        assert [got[i] for i in range(200)] == pytest.approx(want.tolist(), rel=tolerance)


def test_word_counts_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lm, "WORDS_PER_PART", 5)
    texts = ["The cat sat", "the dog", None, "", "a  cat\tThe", "new words here", "the", "x y z"] * 3
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "the end", "x"), (0, "The cat sat", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    held = [i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, _, _ in rows]
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [""] for _, t, _ in rows]
    counts = Counter(w for ws, h in zip(tokens, held) if not h for w in ws)
    share = counts.total() + 0.5 * (len(counts) + 1)
    want = [
        (i, h, len(ws), sum(counts[w] > 0 for w in ws), counts.total(), sum(math.log10((counts[w] + 0.5) / share) for w in ws))
        for (i, _, _), h, ws in zip(rows, held, tokens)
    ]
    got = sorted(map(tuple, lm.score_documents(docs).collect()), key=str)
    assert any(held) and len(got) == len(rows)
    for a, b in zip(got, sorted(want, key=str)):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5]) and a[6] < 0
    assert lm.score_documents(docs.limit(0)).collect() == []
