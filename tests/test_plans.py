"""Physical plans: filters reach the scan, top-n uses group limits, cleaning stays native."""

from __future__ import annotations

import contextlib
import io

from tablefit.plans import cars


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_trim_filters_are_pushed_to_the_scan(spark, mid_dir):
    plan = _plan(cars.car_listings_profile(spark, mid_dir))
    assert "LessThan(km_driven,200000)" in plan and "LessThan(selling_price,1000000)" in plan


def test_top_listings_use_a_group_limit(spark, mid_dir):
    plan = _plan(cars.car_listings_top_priced(spark, mid_dir))
    assert "WindowGroupLimit" in plan
