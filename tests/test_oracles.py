"""Each job against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from reference_sql import duck_views
from tablefit.plans import cars, curve, hotels

ORDERED = [
    (hotels.hotels_by_price, hotels.HOTELS_BY_PRICE_SQL, ["hotel_offers"]),
    (cars.car_listings_top_priced, cars.TOP_PRICED_SQL, ["car_listings"]),
]


def _norm(v, digits):
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, float):
        return None if v != v else round(v, digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows, digits=6):
    return [tuple(_norm(v, digits) for v in r) for r in rows]


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,sql,tables", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_ordered_job_matches_reference_sql(spark, data_dir, job, sql, tables):
    got = _rows(job(spark, data_dir).collect())
    con = duck_views(data_dir, tables)
    want = _rows(con.execute(sql).fetchall())
    assert got == want


def test_polynomial_fit_matches_normal_equations(spark, data_dir):
    got = {r["item"]: r["value"] for r in curve.curve_polynomial_fit(spark, data_dir).collect()}
    con = duck_views(data_dir, ["curve_points"])
    want = dict(con.execute(curve.POLYNOMIAL_FIT_SQL).fetchall())
    assert set(got) == set(want)
    for item, value in want.items():
        assert got[item] == pytest.approx(value, rel=1e-6, abs=1e-9), item
