"""SimHash groups against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from tablefit.llm import simhash
from tablefit.llm.components import local_roots


def plain_fingerprint(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i : i + 4]) for i in range(max(1, len(tokens) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids, prints):
    """The smallest id reachable, by comparing all pairs."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, prints):
            for j, b in zip(ids, prints):
                if bin(a ^ b).count("1") <= 4 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_fingerprints_equal_the_definition():
    rng = random.Random(3)
    texts = [None, "", " \n", "One", "ÀÉ b c D", *(" ".join(rng.choices("abcdefG", k=n)) for n in (3, 4, 5, 700))]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_links_find_every_close_pair_in_small_parts():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    near = base[rng.integers(0, 40, 160)]
    for _ in range(4):
        near = near ^ (np.uint64(1) << rng.integers(0, 64, 160).astype(np.uint64))
    values = np.unique(np.concatenate([base, near]))
    want = plain_groups(range(len(values)), values.tolist())
    for limit in (1 << 12, 1 << 30):
        pairs = simhash.colliding(values, np.full(len(values), 2), 64, 4, limit)
        roots = local_roots(pairs[:, 0], pairs[:, 1], len(values))
        assert roots.tolist() == [want[i] for i in range(len(values))]


def test_groups_and_one_document_of_each(spark):
    rng = random.Random(7)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=300)) for _ in range(6)]
    texts = base + [b + " extra" for b in base] + [base[0], None, "", "short"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    want = plain_groups([r[0] for r in rows], [plain_fingerprint(t) for t in texts])
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got == want and len(set(want.values())) < len(rows)
    kept = simhash.keep_one_of_each(docs.union(docs.where("doc_id < 9")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_rows_without_an_id_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (None, "v w x y z"), (None, "a b c d e")], "doc_id long, text string")
    assert simhash.keep_one_of_each(docs).count() == 2
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
