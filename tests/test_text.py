"""Text parsers on hand-made values, including odd ones, and as properties."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablefit.functions.text import (
    breakfast_flag,
    dinner_flag,
    distance_km,
    education_level_fixed,
    gender_code,
    price_value,
    review_count,
)
from tablefit.plans.hotels import price_rule

NBSP = " "


def _apply(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, t {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr_fn(F.col("t"))).collect()]


def test_review_count(spark):
    values = ["1,234 reviews", "7 reviews", "1 review", "Reviews 12", None, "  12  reviews ", "reviews", "99999999999999999999 reviews"]
    assert _apply(spark, values, review_count) == [1234, 7, None, None, None, 12, None, None]


def test_price_value(spark):
    values = [
        "Original price 710 zł. Current price 1,260 zł.",
        "Price 438 zł",
        "Price 412.50 zł",
        "Price 1 435 zł",
        "Was 742.Current price 529",
        "Sold out",
        None,
        "Price 99999999999999999999 zł",
        "Original price 533 zł. Current price 1,435 zł.",
    ]
    assert _apply(spark, values, price_value) == [1260, 438, 412, 1, 742, None, None, None, 1435]


def test_meal_flags(spark):
    values = ["Breakfast included", "free breakfast", None, "Breakfast & dinner included", "Dinner included", "All-inclusive"]
    assert _apply(spark, values, breakfast_flag) == [1, 0, 0, 1, 0, 0]
    assert _apply(spark, values, dinner_flag) == [0, 0, 0, 1, 0, 0]


def test_distance_km(spark):
    values = [
        "12.4 km from center",
        "350 m from center",
        "1,200 m from center",
        "1.5 m from center",
        "Beachfront",
        f"350{NBSP}m from center",
        None,
        "190.2 km from center",
        f"2.0{NBSP}km from center",
        "1.2.3 km from center",
    ]
    got = _apply(spark, values, distance_km)
    assert got[:8] == [12.4, 0.35, 0.2, 0.0015, 10.0, 10.0, None, 190.2]
    assert got[8] == 10.0  # the unit needs an ordinary space before it
    assert got[9] is None  # a run of digits and dots that is not a number


def test_spelling_and_codes(spark):
    levels = ["phD", "Bachelor's", "Master's", "phd", None, "PhD", "Bachelor's Degree", "Master's "]
    assert _apply(spark, levels, education_level_fixed) == [
        "PhD", "Bachelor's Degree", "Master's Degree", "phd", None, "PhD", "Bachelor's Degree", "Master's ",
    ]
    genders = ["Male", "Female", "Other", "male", None, "Male "]
    assert _apply(spark, genders, gender_code) == [0, 1, 2, None, None, None]


def test_no_python_in_the_cleaning_plan(spark, mid_dir):
    from tablefit.plans.hotels import cleaned_offers

    plan = cleaned_offers(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


_TEXT = st.text(alphabet=st.sampled_from(list("0123456789 ,.Current pricezł kmfromcenterWas")), max_size=40)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), _TEXT), min_size=1, max_size=30))
def test_native_price_equals_python_rule(spark, values):
    native = _apply(spark, values, price_value)
    assert native == [price_rule(v) for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=30)), min_size=1, max_size=20))
def test_parsers_never_raise(spark, values):
    for fn in (review_count, price_value, distance_km, breakfast_flag, dinner_flag):
        _apply(spark, values, fn)
