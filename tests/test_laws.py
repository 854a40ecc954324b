"""Laws of the approximate profiles and of k-NN on wide embeddings."""

from __future__ import annotations

import os

import numpy as np
import pytest

from reference_sql import duck_views
from tablefit.plans import cars, diagnosis


def test_approx_quartiles_within_one_percent_of_rank(spark, mid_dir):
    got = {r["column"]: r for r in cars.car_listings_profile_approx(spark, mid_dir).collect()}
    exact = {r["column"]: r for r in cars.car_listings_profile(spark, mid_dir).collect()}
    con = duck_views(mid_dir, ["car_listings"])
    for col in ("selling_price", "km_driven", "year"):
        values = np.sort(
            np.array(
                [v for (v,) in con.execute(
                    f"SELECT {col} FROM car_listings WHERE km_driven < 200000 AND selling_price < 1000000 "
                    f"AND {col} IS NOT NULL").fetchall()],
                dtype=float,
            )
        )
        n = len(values)
        for name, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            v = got[col][name]
            assert v in set(values)
            assert np.sum(values <= v) >= (p - 0.01) * n
            assert np.sum(values < v) <= (p + 0.01) * n
        for stat in ("count", "mean", "stddev", "min", "max"):
            assert got[col][stat] == exact[col][stat]


def test_approx_distinct_within_five_percent(spark, mid_dir):
    got = {r["column"]: r["approx_distinct"] for r in cars.approx_distinct_car_values(spark, mid_dir).collect()}
    con = duck_views(mid_dir, ["car_listings"])
    for col in cars.TEXT_COLUMNS:
        (exact,) = con.execute(f"SELECT count(DISTINCT {col}) FROM car_listings").fetchone()
        if exact < 100:
            assert got[col] == exact
        else:
            assert abs(got[col] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings_knn_equals_brute_force(spark, data_root, folder):
    mid_dir = os.path.join(data_root, folder)
    con = duck_views(mid_dir, ["embeddings"])
    rows = con.execute(
        "SELECT vec_id, label, embedding, "
        "('0x' || substr(md5('42:' || vec_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u FROM embeddings "
        "WHERE embedding IS NOT NULL AND len(embedding) = 64 AND label IS NOT NULL "
        "AND list_count(embedding) = 64"
    ).fetchall()
    train = [(i, lab, np.array(e, dtype=np.float32).astype(np.float64)) for i, lab, e, u in rows if u < 0.8]
    test = [(i, lab, np.array(e, dtype=np.float32).astype(np.float64)) for i, lab, e, u in rows if u >= 0.8]
    t_ids = np.array([t[0] for t in train])
    t_lab = np.array([t[1] for t in train])
    t_vec = np.stack([t[2] for t in train])
    want = {}
    for qid, _, qv in test:
        d = np.zeros(len(t_vec))
        for j in range(t_vec.shape[1]):
            d += (t_vec[:, j] - qv[j]) ** 2
        near = t_lab[np.lexsort((t_ids, d))[:5]]
        labels, counts = np.unique(near, return_counts=True)
        want[qid] = int(min(zip(-counts, labels))[1])
    got = {r["vec_id"]: r["predicted"] for r in diagnosis.embeddings_knn_predict(spark, mid_dir).collect()}
    assert got == want
