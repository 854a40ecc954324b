"""Near vectors and top-k search against brute force over vectors the test builds."""

from __future__ import annotations

import numpy as np
import pytest

from tablefit.llm import near_vectors, top_k

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 20))
    near = base[rng.integers(0, 12, 240)] + 0.25 * rng.standard_normal((240, 20))
    vectors = np.concatenate([base, near, base[:5], base[:5] * 3]).astype(np.float32).tolist()
    rows = [(i, v, i % 2, "x") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 20, [float("nan")] + [1.0] * 19, [None] + [1.0] * 19, [float("inf")] * 20, [], [1.0, 2.0]]
    rows += [(1000 + i, v, 1, "x") for i, v in enumerate(odd)]
    return rows + [(2000, vectors[0], None, "x"), (2001, vectors[0], 0, "x"), (2002, vectors[0], 0, "x")]


def plain_links(rows, cosine=0.93):
    fine = {}
    for i, v, label, _ in rows:
        ok = v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
        fine[i] = (label, np.array(v, float) / np.linalg.norm(np.array(v, float))) if ok else None
    links = {i: set() for i in fine}
    for i, a in fine.items():
        for j, b in fine.items():
            if i != j and a and b and a[0] == b[0] and len(a[1]) == len(b[1]) and a[1] @ b[1] >= cosine:
                links[i].add(j)
    return links


@pytest.mark.parametrize("cell_rows", [4096, 16])
def test_links_and_components(spark, rows, cell_rows, monkeypatch):
    whole = near_vectors.link_vectors
    monkeypatch.setattr(near_vectors, "link_vectors", lambda c, s, t: whole(c, s, t, cell_rows))
    links = plain_links(rows)
    root = {}
    for i in sorted(links):
        stack = [i] if i not in root else []
        while stack:
            j = stack.pop()
            if j not in root:
                root[j] = i
                stack += links[j]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows) and max(map(len, links.values())) > 5
    for r in got:
        assert (r.n_links, r.component_id, r.kept) == (len(links[r.vec_id]), root[r.vec_id], root[r.vec_id] == r.vec_id)


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_vectors.near_vectors(none).collect() == []
    whole = spark.createDataFrame([], "vec_id long, vector array<bigint>")
    assert top_k.top_k(whole, whole).collect() == []


@pytest.mark.parametrize("block", [7, 1000])
def test_top_k_equals_sorting_everything(spark, block):
    rng = np.random.default_rng(8)
    vectors = rng.integers(-9, 9, (150, 40))
    vectors[100:] = vectors[:50]  # ties
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    rows += [(500, None), (None, vectors[0].tolist()), (501, [1, 2]), (502, [2**28] * 3), (503, [2**28 + 1] * 3)]
    docs = spark.createDataFrame(rows, "vec_id long, vector array<bigint>")
    asked = [0, 50, 100, 501, 502]
    got = top_k.top_k(docs, docs.where(docs.vec_id.isin(asked)), 5, block, block).collect()
    want = []
    table = {i: v for i, v in rows if i is not None and v}
    for q in asked:
        same = [(i, v) for i, v in table.items() if i != q and len(v) == len(table[q])]
        scored = sorted((-sum(a * b for a, b in zip(v, table[q])), i) for i, v in same)
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scored[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)
