"""Fits against NumPy least squares on the same rows, and tree laws."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from reference_sql import duck_views
from tablefit.operators.features import formula_features
from tablefit.plans import cars, curve, diagnosis, hotels, salaries
from tablefit.sources.tables import table_scan


def _lstsq(x, y):
    a = np.column_stack([np.ones(len(x)), x])
    w, *_ = np.linalg.lstsq(a, y, rcond=None)
    return w


SPLIT = "(('0x' || substr(md5('42:' || {k}::VARCHAR), 1, 8))::BIGINT / 4294967296.0)"


def test_hotel_price_weights(spark, mid_dir):
    got = {r["item"]: r["value"] for r in hotels.hotel_price(spark, mid_dir).collect()}
    con = duck_views(mid_dir, ["hotel_offers"])
    con.execute(f"CREATE VIEW parsed AS SELECT p.*, d.distance_from_center, b.breakfast_included, o.stars, o.performances, {SPLIT.format(k='o.offer_id')} AS u "
                f"FROM hotel_offers o, LATERAL ({hotels.PRICE_PARSE_SQL.replace('FROM (SELECT DISTINCT * FROM hotel_offers)', 'FROM (SELECT o.*)')}) p, "
                f"LATERAL ({hotels.DISTANCE_KM_SQL.replace('FROM (SELECT DISTINCT * FROM hotel_offers)', 'FROM (SELECT o.*)')}) d, "
                f"LATERAL ({hotels.BREAKFAST_FLAG_SQL.replace('FROM (SELECT DISTINCT * FROM hotel_offers)', 'FROM (SELECT o.*)')}) b")
    rows = con.execute(
        "SELECT price_per_night, distance_from_center, stars, breakfast_included, u FROM parsed "
        "WHERE performances NOT IN ('Wonderful 9.0', 'Review score 6.2', 'Exceptional 10') "
        "AND price_per_night < 600 AND distance_from_center < 10 AND stars IS NOT NULL"
    ).fetchnumpy()
    train = rows["u"] < 0.8
    x = np.column_stack([rows["distance_from_center"], rows["stars"], rows["breakfast_included"]]).astype(float)
    y = rows["price_per_night"].astype(float)
    w = _lstsq(x[train], y[train])
    pred = np.column_stack([np.ones((~train).sum()), x[~train]]) @ w
    assert got["intercept"] == pytest.approx(w[0], rel=1e-6)
    for name, value in zip(hotels.HOTEL_FEATURES, w[1:]):
        assert got[name] == pytest.approx(value, rel=1e-6)
    assert got["rmse"] == pytest.approx(np.sqrt(np.mean((y[~train] - pred) ** 2)), rel=1e-6)
    assert got["train_rows"] == train.sum() and got["test_rows"] == (~train).sum()


def test_tree_laws(spark, small_dir):
    out = cars.car_price_tree(spark, small_dir).collect()
    preds = [r["prediction"] for r in out]
    assert len(set(preds)) <= 32
    prices = [r["selling_price"] for r in out]
    assert prices == sorted(prices, reverse=True)
    scores = [r["score"] for r in diagnosis.diagnosis_tree(spark, small_dir).collect()]
    assert all(0.0 <= s <= 1.0 for s in scores) and len(set(scores)) <= 32


def test_formula_predictions_equal_exact_least_squares(spark, small_dir):
    """The formula fit against a dense NumPy least-squares fit of the same design."""
    got = cars.car_price_formula(spark, small_dir).first()
    con = duck_views(small_dir, ["car_listings"])
    df = con.execute(
        f"SELECT listing_id, selling_price::DOUBLE y, name, km_driven::DOUBLE km, fuel, seller_type, transmission, owner, "
        f"(2023 - year)::DOUBLE age, {SPLIT.format(k='listing_id')} u FROM car_listings "
        "WHERE km_driven < 200000 AND selling_price < 1000000 AND year IS NOT NULL AND name IS NOT NULL "
        "AND fuel IS NOT NULL AND seller_type IS NOT NULL AND transmission IS NOT NULL AND owner IS NOT NULL"
    ).df()
    tr, te = df[df.u < 0.8], df[df.u >= 0.8]
    cats = ["name", "fuel", "seller_type", "transmission", "owner"]
    for c in cats:
        te = te[te[c].isin(set(tr[c]))]
    levels = {c: sorted(set(tr[c]))[1:] for c in cats}

    def design(d):
        cols = [np.ones(len(d)), d.km.values, d.age.values]
        for c in cats:
            cols += [(d[c] == lv).values.astype(float) for lv in levels[c]]
        return np.column_stack(cols)

    w, *_ = np.linalg.lstsq(design(tr), tr.y.values, rcond=None)
    e = te.y.values - design(te) @ w
    assert got["scored_rows"] == len(te)
    assert got["rmse"] == pytest.approx(np.sqrt(np.mean(e**2)), rel=1e-2)
    assert got["r2"] == pytest.approx(1 - np.mean(e**2) / np.var(te.y.values), rel=1e-2)


def test_salary_one_hot_scores_only_seen_values(spark, small_dir):
    row = salaries.salary_one_hot(spark, small_dir).first()
    assert 0 < row["scored_rows"] <= row["test_rows"]
    assert row["rmse"] > 0


def test_curve_fit_recovers_quadratic(spark, mid_dir):
    items = {r["item"]: r["value"] for r in curve.curve_polynomial_fit(spark, mid_dir).collect()}
    assert items["x_sq"] > 1.0 and items["r2"] > 0.5


def _coded(con, sql_rows, cols):
    """Frequency codes (falling count, ties by value) of ``cols`` over the rows of ``sql_rows``."""
    codes = {}
    for c in cols:
        rows = con.execute(
            f'SELECT {c}, row_number() OVER (ORDER BY count(*) DESC, {c} COLLATE "C") - 1 FROM ({sql_rows}) GROUP BY {c}'
        ).fetchall()
        codes[c] = dict(rows)
    return codes


def test_car_price_linear_weights(spark, mid_dir):
    got = {r["item"]: r["value"] for r in cars.car_price_linear(spark, mid_dir).collect()}
    con = duck_views(mid_dir, ["car_listings"])
    rows_sql = (
        "SELECT * FROM car_listings WHERE km_driven < 200000 AND selling_price < 1000000 AND year IS NOT NULL "
        "AND fuel IS NOT NULL AND seller_type IS NOT NULL AND transmission IS NOT NULL"
    )
    codes = _coded(con, rows_sql, ["fuel", "seller_type", "transmission"])
    df = con.execute(f"SELECT *, {SPLIT.format(k='listing_id')} AS u FROM ({rows_sql})").df()
    x = np.column_stack(
        [df.km_driven, 2023 - df.year] + [df[c].map(codes[c]) for c in ["fuel", "seller_type", "transmission"]]
    ).astype(float)
    y = df.selling_price.values.astype(float)
    train = df.u.values < 0.8
    w = _lstsq(x[train], y[train])
    names = ["km_driven", "years_in_service", "fuel_index", "seller_type_index", "transmission_index"]
    assert got["intercept"] == pytest.approx(w[0], rel=1e-6)
    for name, value in zip(names, w[1:]):
        assert got[name] == pytest.approx(value, rel=1e-5, abs=1e-6)
    e = y[~train] - np.column_stack([np.ones((~train).sum()), x[~train]]) @ w
    assert got["rmse"] == pytest.approx(np.sqrt(np.mean(e**2)), rel=1e-6)
    assert got["r2"] == pytest.approx(1 - np.mean(e**2) / np.var(y[~train]), rel=1e-6)


def test_salary_indexed_weights(spark, mid_dir):
    got = {r["item"]: r["value"] for r in salaries.salary_indexed(spark, mid_dir).collect()}
    con = duck_views(mid_dir, ["salary_records"])
    rows_sql = salaries.RECORDS_CLEAN_SQL
    codes = _coded(con, rows_sql, ["gender", "education_level_fixed", "job_title"])
    df = con.execute(f"SELECT *, {SPLIT.format(k='record_id')} AS u FROM ({rows_sql})").df()
    x = np.column_stack(
        [df.age, df.gender.map(codes["gender"]), df.education_level_fixed.map(codes["education_level_fixed"]),
         df.job_title.map(codes["job_title"]), df.experience]
    ).astype(float)
    y = df.salary.values.astype(float)
    train = df.u.values < 0.8
    w = _lstsq(x[train], y[train])
    for name, value in zip(["intercept"] + salaries.INDEXED_FEATURES, w):
        assert got[name] == pytest.approx(value, rel=1e-5, abs=1e-6)
    assert got["train_rows"] == train.sum() and got["test_rows"] == (~train).sum()


def test_salary_one_hot_equals_least_squares(spark, mid_dir):
    got = salaries.salary_one_hot(spark, mid_dir).first()
    con = duck_views(mid_dir, ["salary_records"])
    df = con.execute(f"SELECT *, {SPLIT.format(k='record_id')} AS u FROM ({salaries.RECORDS_CLEAN_SQL})").df()
    tr, te = df[df.u < 0.8], df[df.u >= 0.8]
    cats = ["gender", "education_level", "job_title", "education_level_fixed"]
    for c in cats:
        te = te[te[c].isin(set(tr[c]))]

    def design(d):
        cols = [np.ones(len(d)), d.age.values, d.experience.values]
        for c in cats:
            cols += [(d[c] == v).values.astype(float) for v in sorted(set(tr[c]))[1:]]
        return np.column_stack(cols)

    w, *_ = np.linalg.lstsq(design(tr), tr.salary.values, rcond=None)
    e = te.salary.values - design(te) @ w
    assert got["scored_rows"] == len(te) and got["test_rows"] == (df.u >= 0.8).sum()
    assert got["rmse"] == pytest.approx(np.sqrt(np.mean(e**2)), rel=1e-7)
    assert got["r2"] == pytest.approx(1 - np.mean(e**2) / np.var(te.salary.values), rel=1e-7)


def test_quarantine_reasons(spark, scratch_dir, data_root):
    odd = os.path.join(data_root, "odd")
    base = f"{scratch_dir}/cars"
    cars.car_listings_load(spark, odd, out=base)
    got = sorted((r["listing_id"], r["reason"]) for r in cars.quarantined_listings(spark, base).collect())
    con = duck_views(odd, ["car_listings"])
    want = sorted(
        con.execute(
            "SELECT DISTINCT listing_id, CASE WHEN selling_price IS NULL THEN 'selling_price' "
            "WHEN km_driven IS NULL THEN 'km_driven' ELSE 'year' END FROM car_listings "
            "WHERE selling_price IS NULL OR km_driven IS NULL OR year IS NULL"
        ).fetchall()
    )
    assert got == want
    cars.car_listings_load(spark, odd, out=base)  # a rerun replaces, never appends
    assert cars.quarantined_listings(spark, base).count() == len(want)


def test_formula_features_cover_every_prepared_listing(spark, small_dir, scratch_dir):
    out = cars.car_formula_features(spark, small_dir, out=f"{scratch_dir}/features")
    prepared = cars.formula_rows(spark, small_dir)
    assert out.count() == prepared.count()
    joined = out.join(prepared.select("listing_id", "selling_price").distinct(), "listing_id")
    assert joined.where("label != selling_price").count() == 0
    # The vectors are those of the formula encoder, which keeps its dictionary on the driver.
    encoder = formula_features(cars.PRICE_FORMULA, invalid="error").fit(prepared)
    columns = ["listing_id", "label", "features"]
    want = sorted(encoder.transform(prepared).select(*columns).collect(), key=repr)
    assert sorted(out.select(*columns).collect(), key=repr) == want
    model = LinearRegression(maxIter=5).fit(out)
    assert model.numFeatures == want[0]["features"].size


def test_loading_no_listings(spark, small_dir, scratch_dir):
    spark.read.parquet(f"{small_dir}/car_listings.parquet").limit(0).write.parquet(f"{scratch_dir}/car_listings.parquet")
    loaded = cars.car_listings_load(spark, scratch_dir, out=f"{scratch_dir}/cars")
    assert loaded.columns == cars.LISTING_COLUMNS and loaded.collect() == []


def test_catalog_table_shows_the_last_load(spark, small_dir, scratch_dir):
    name = f"cars_{uuid.uuid4().hex}"
    first = cars.car_listings_load(spark, small_dir, out=f"{scratch_dir}/cars", table=name)
    assert table_scan(spark, name).exceptAll(first).count() == 0
    cars.car_listings_load(spark, small_dir, out=f"{scratch_dir}/cars", table=name)
    assert table_scan(spark, name).count() == first.count()  # one copy, though the first snapshot is still there
    assert len(os.listdir(f"{scratch_dir}/cars")) == 2
