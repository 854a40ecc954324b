"""Nearest neighbours against a NumPy brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefit.operators import neighbors
from tablefit.operators.neighbors import approx_neighbours, exact_neighbours, sweep_votes, vote


def _brute(train, queries, k):
    """Per query id: the k nearest (train id, label) by (distance, id), and the vote."""
    out = {}
    t_ids = np.array([r[0] for r in train])
    t_lab = np.array([r[1] for r in train], dtype=object)
    t_vec = np.array([r[2] for r in train], dtype=np.float64)
    for qid, qlab, qvec in queries:
        d = np.zeros(len(t_vec))
        for j in range(t_vec.shape[1]):
            d += (t_vec[:, j] - qvec[j]) ** 2
        order = np.lexsort((t_ids, d))[:k]
        out[qid] = [(int(t_ids[j]), t_lab[j]) for j in order]
    return out


def _majority(labels):
    counts = {}
    for lab in labels:
        counts[lab] = counts.get(lab, 0) + 1
    return min(counts, key=lambda lab: (-counts[lab], lab))


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        lab = "M" if i % 3 == 0 else "B"
        centre = 3.0 if lab == "M" else 0.0
        vec = (rng.normal(centre, 1.5, 4)).round(1).tolist()  # coarse values make exact distance ties
        rows.append((i, lab, vec))
    rows.append((600, "B", rows[0][2]))  # an exact copy of another row's measurements
    return rows


@pytest.mark.parametrize("ring_rows", [5, 50, 10_000])  # fewer rows than neighbours, several rings, one ring
def test_exact_neighbours_equal_brute_force(spark, blobs, ring_rows):
    train = [r for r in blobs if r[0] % 4 != 0]
    queries = [r for r in blobs if r[0] % 4 == 0]
    schema = "id bigint, label string, v array<double>"
    tdf, qdf = spark.createDataFrame(train, schema), spark.createDataFrame(queries, schema)
    k = 7
    nb = exact_neighbours(tdf, qdf, "v", "id", "label", "id", "label", k, block_rows=64, ring_rows=ring_rows)
    got = {}
    for r in nb.orderBy("q_key", "rank").collect():
        got.setdefault(r["q_key"], []).append((r["t_key"], r["t_label"]))
    assert got == _brute(train, queries, k)
    votes = {r["q_key"]: r["predicted"] for r in vote(nb).collect()}
    want = _brute(train, queries, k)
    assert votes == {q: _majority([lab for _, lab in v]) for q, v in want.items()}


def test_sweep_matches_votes_at_every_k(spark, blobs):
    train = [r for r in blobs if r[0] % 5 != 0]
    schema = "id bigint, label string, v array<double>"
    tdf = spark.createDataFrame(train, schema)
    qdf = spark.createDataFrame(blobs, schema)
    nb = exact_neighbours(tdf, qdf, "v", "id", "label", "id", "label", 9, block_rows=100)
    sweep = {(r["q_key"], r["k"]): r["predicted"] for r in sweep_votes(nb, 9).collect()}
    brute = _brute(train, blobs, 9)
    for (q, k), pred in sweep.items():
        assert pred == _majority([lab for _, lab in brute[q][:k]])
    assert len(sweep) == len(blobs) * 9


def test_approx_neighbours_recall(spark, blobs):
    train = [r for r in blobs if r[0] % 4 != 0]
    queries = [r for r in blobs if r[0] % 4 == 0]
    schema = "id bigint, label string, v array<double>"
    tdf, qdf = spark.createDataFrame(train, schema), spark.createDataFrame(queries, schema)
    k = 5
    nb = approx_neighbours(tdf, qdf, "v", "id", "label", "id", "label", k, cells=12, probes=3, block_rows=64)
    got = {}
    for r in nb.collect():
        got.setdefault(r["q_key"], set()).add(r["t_key"])
    brute = _brute(train, queries, k)
    assert set(got) == set(brute)
    assert all(len(v) == k for v in got.values())
    hits = sum(len(got[q] & {t for t, _ in brute[q]}) for q in brute)
    assert hits / (k * len(brute)) >= 0.9


def test_approximate_diagnosis_finds_nine_in_ten_neighbours(spark, mid_dir):
    from tablefit.plans import diagnosis

    exact = {}
    for r in diagnosis.held_out_neighbours(spark, mid_dir, 5).select("q_key", "t_key").collect():
        exact.setdefault(r["q_key"], set()).add(r["t_key"])
    got = {r["id"]: r["neighbours"] for r in diagnosis.diagnosis_knn_approx(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    assert all(len(set(ids)) == 5 for ids in got.values())
    assert sum(len(exact[q] & set(ids)) for q, ids in got.items()) >= 0.9 * 5 * len(exact)


def test_diagnosis_knn_predict_equals_brute_force(spark, small_dir):
    from tablefit.plans import diagnosis
    from tablefit.sources.tables import DIAGNOSIS_FEATURES

    split = diagnosis.split_samples(spark, small_dir).collect()
    rows = [(r["id"], r["diagnosis"], [float(r[c]) for c in DIAGNOSIS_FEATURES], r["is_test"]) for r in split]
    train = [(i, d, v) for i, d, v, t in rows if not t]
    test = [(i, d, v) for i, d, v, t in rows if t]
    brute = _brute(train, test, 5)
    got = {r["id"]: r["predicted"] for r in diagnosis.diagnosis_knn_predict(spark, small_dir, 5).collect()}
    assert got == {q: _majority([lab for _, lab in v]) for q, v in brute.items()}


def test_knn_sweep_at_smallest_scale(spark, small_dir):
    from tablefit.plans import diagnosis
    from tablefit.sources.tables import DIAGNOSIS_FEATURES

    split = diagnosis.split_samples(spark, small_dir).collect()
    rows = [(r["id"], r["diagnosis"], [float(r[c]) for c in DIAGNOSIS_FEATURES], r["is_test"]) for r in split]
    train = [(i, d, v) for i, d, v, t in rows if not t]
    everyone = [(i, d, v) for i, d, v, _ in rows]
    brute = _brute(train, everyone, 25)
    truth = {i: d for i, d, _ in everyone}
    is_test = {i: t for i, _, _, t in rows}
    got = {r["k"]: r for r in diagnosis.diagnosis_knn_sweep(spark, small_dir).collect()}
    for k in range(1, 26):
        ok = {q: _majority([lab for _, lab in brute[q][:k]]) == truth[q] for q in brute}
        tr = np.mean([v for q, v in ok.items() if not is_test[q]])
        te = np.mean([v for q, v in ok.items() if is_test[q]])
        assert got[k]["train_accuracy"] == pytest.approx(tr)
        assert got[k]["test_accuracy"] == pytest.approx(te)


def test_few_cells_can_hold_a_nearer_row():
    from tablefit.operators.neighbors import Cells

    rng = np.random.default_rng(3)
    rows = rng.normal(size=(4000, 12)) * ([100.0, 30.0, 10.0] + [0.5] * 9)
    cells = Cells.lay_out(rows[:1000], 6)
    places = cells.places(rows)
    home = cells.home(places)
    cells.low = np.array([places[home == c].min(axis=0) for c in range(64)])
    cells.high = np.array([places[home == c].max(axis=0) for c in range(64)])
    distances = np.sqrt(((rows[:200, None] - rows[None]) ** 2).sum(axis=2))
    reach = np.sort(distances, axis=1)[:, 4] + 1e-9
    found = cells.within(places[:200], reach).to_pylist()
    for near, visited in zip(np.argsort(distances, axis=1)[:, :5], found):
        assert set(home[near]) <= set(visited)
    assert np.mean([len(visited) for visited in found]) < 16


def test_votes_by_k_give_ties_to_the_smaller_label():
    import pyarrow as pa

    from tablefit.operators.neighbors import _votes_by_k

    found = _votes_by_k(4)(pa.array([["M", "B", "M", "B"], ["B"], ["M", "M", "B"]]))
    assert found.to_pylist() == [["M", "B", "M", "B"], ["B"] * 4, ["M"] * 4]


def test_a_block_compares_only_rows_near_each_query(monkeypatch):
    rng = np.random.default_rng(3)
    spread = np.array([300.0, 200.0, 40.0, 5.0, 1.0, 0.1])
    train, queries = rng.normal(size=(20_000, 6)) * spread, rng.normal(size=(500, 6)) * spread
    train[100:110] = train[0]  # copies are ranked by their place
    queries[0] = train[0]
    compared, score = [], neighbors.ordered_squared_distance

    def counted(a, b, i, j):
        compared.append(len(a) * len(b))
        return score(a, b, i, j)

    monkeypatch.setattr(neighbors, "ordered_squared_distance", counted)
    q, t, d2 = neighbors._top_k_block(queries, np.full(500, np.inf), train, 5)
    for i, query in enumerate(queries):
        exact = sum((train[:, j] - query[j]) ** 2 for j in range(6))
        assert t[q == i].tolist() == np.lexsort((np.arange(len(train)), exact))[:5].tolist()
    assert sum(compared) < 0.3 * len(train) * len(queries)
