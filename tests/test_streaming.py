"""Streams end equal to the batch jobs, across batches and a restart."""

from __future__ import annotations

import datetime as dt

from tablefit.sources.tables import CAR_LISTINGS_SCHEMA
from tablefit.streaming import jobs


def _listing(i, price=100000, year=2015, km=1000, when=0):
    return (i, f"Model {i % 3}", year, price, km, "Petrol", "Dealer", "Manual", "First Owner",
            dt.datetime(2024, 1, 1) + dt.timedelta(hours=when))


def test_stream_load_drops_repeats_across_batches_and_restart(spark, scratch_dir):
    # Made-up adverts: a repeat in a later batch, a repeat after the restart,
    # a late row and rows lacking price, mileage or year.
    batches = [
        [_listing(1), _listing(2, when=5), _listing(3, price=None)],
        [_listing(2, when=5), _listing(4, km=None), _listing(5, when=1)],
        [_listing(1), _listing(6, year=None, price=None)],
        [_listing(7, when=-3), _listing(5, when=1)],
    ]
    source, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for rows in batches[:2]:
        spark.createDataFrame(rows, CAR_LISTINGS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    jobs.stream_car_listings_load(spark, source, out, ckpt)
    for rows in batches[2:]:
        spark.createDataFrame(rows, CAR_LISTINGS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    jobs.stream_car_listings_load(spark, source, out, ckpt)
    clean = sorted(r["listing_id"] for r in jobs.streamed_clean_listings(spark, out).collect())
    assert clean == [1, 2, 5, 7]
    quarantine = {r["listing_id"]: r["reason"] for r in jobs.streamed_quarantine(spark, out).collect()}
    assert quarantine == {3: "selling_price", 4: "km_driven", 6: "selling_price"}


def test_stream_latest_runs_ignores_order_and_repeats(spark, scratch_dir):
    from tablefit.sources.tables import TRACKED_RUNS_SCHEMA

    def run(rid, exp, hour, status="FINISHED", path="m"):
        t = dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)
        return (rid, exp, "r", status, t, None, [], [], path)

    source, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    first = [run("b", "/e1", 5), run("a", "/e1", 1), run("c", "/e2", 2, status="FAILED")]
    second = [run("d", "/e1", 3), run("b", "/e1", 5), run("e", "/e2", 1), run("f", "/e2", 9, path=None)]
    spark.createDataFrame(first, TRACKED_RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    jobs.stream_latest_runs(spark, source, out, ckpt)
    spark.createDataFrame(second, TRACKED_RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    jobs.stream_latest_runs(spark, source, out, ckpt)
    got = {r["experiment"]: r["run_id"] for r in jobs.streamed_latest_runs(spark, out).collect()}
    assert got == {"/e1": "b", "/e2": "e"}


def test_stream_clean_offers_equals_batch_clean(spark, scratch_dir):
    from tablefit.plans.hotels import clean_offers
    from tablefit.sources.tables import HOTEL_OFFERS_SCHEMA

    def offer(i, price="Price 300 zł", dist="1.0 km from center"):
        return (i, f"Hotel {i}", "Old Town, City", 8.0, 3, "12 reviews", price, "Good", None, dist,
                dt.datetime(2024, 1, 1) + dt.timedelta(hours=i))

    # Made-up offers: unparseable text, a repeat across batches and one after the restart.
    batches = [[offer(1), offer(2, price="Sold out")], [offer(1), offer(3, dist="Beachfront")], [offer(2, price="Sold out"), offer(4)]]
    source, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, HOTEL_OFFERS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        if i == 1:
            jobs.stream_hotel_offers_clean(spark, source, out, ckpt)
    jobs.stream_hotel_offers_clean(spark, source, out, ckpt)
    got = sorted(tuple(r) for r in jobs.streamed_clean_offers(spark, out).collect())
    everything = spark.createDataFrame([r for b in batches for r in b], HOTEL_OFFERS_SCHEMA).dropDuplicates()
    want = sorted(tuple(r) for r in clean_offers(everything).collect())
    assert got == want and len(got) == 4


def test_a_batch_takes_a_bounded_part_of_the_waiting_files(spark, scratch_dir, monkeypatch):
    source, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for first in (1, 11, 21):
        rows = [_listing(i) for i in range(first, first + 12)]
        spark.createDataFrame(rows, CAR_LISTINGS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)
    jobs.stream_car_listings_load(spark, source, out, ckpt)
    (stream,) = jobs.children(spark, out, "stream=")
    assert len(jobs.children(spark, f"{out}/{stream}", "batch=")) == 3
    assert sorted(r["listing_id"] for r in jobs.streamed_clean_listings(spark, out).collect()) == list(range(1, 33))
