"""Incremental loads, cleaning, scoring and run tracking on Structured Streaming.

All jobs read a folder of Parquet files as a stream with a declared schema
and keep a checkpoint, so a stopped job restarts where it left off.

Exactly-once output: each micro-batch writes a fresh folder,
``<out>/stream=<checkpoint>/batch=<id>/attempt=<time>-<random>``, and nothing
is ever deleted or overwritten. A batch whose output was written but whose
commit was not yet recorded when the job stopped is replayed into a second
attempt, and readers take exactly one finished attempt per batch. So nothing
is lost or doubled.

Repeats: rows whose key was already seen are dropped with streaming
deduplication, whose state (the keys seen so far) is kept in the
checkpoint. No watermark is set, because late rows must never be dropped
for their time; the state therefore holds one entry per distinct key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.operators.runs import load_version
from tablefit.plans import cars, hotels
from tablefit.sources.fs import children, finished, fresh_name
from tablefit.sources.tables import CAR_LISTINGS_SCHEMA, HOTEL_OFFERS_SCHEMA, TRACKED_RUNS_SCHEMA

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"

# Bytes of new files in a batch. A stream keeps the number of tasks it first started with, so longer batches mean longer tasks.
BATCH_BYTES = 128 * 1024 * 1024


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on executor disk instead of the JVM heap.

    Deduplication state grows with the number of distinct keys; RocksDB
    keeps it off-heap and checkpoints it incrementally. The provider is
    recorded in a query's checkpoint when it first starts, so a restarted
    query keeps the provider it began with. A provider the session already
    names is left alone.
    """
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", DEFAULT_STATE_STORE)
    if current == DEFAULT_STATE_STORE:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _batch_writer(
    out: str,
    checkpoint: str,
    prepare: Callable[[DataFrame], DataFrame],
    partition_by: list[str] | None = None,
):
    """Write each micro-batch to a folder of its own, below one for the stream's checkpoint."""
    stream = hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:12]

    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch is always run and written again: its state is only committed when it runs.
        w = prepare(batch).write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{out}/stream={stream}/batch={batch_id}/{fresh_name('attempt')}")

    return write


def read_batches(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """Everything the batches of all streams into ``out`` wrote: one finished attempt of every batch.

    ``schema`` gives the columns to return, also when no batch held a row;
    the folder names are not returned.
    """
    paths = []
    for stream in children(spark, out, "stream="):
        for batch in children(spark, f"{out}/{stream}", "batch="):
            folder = f"{out}/{stream}/{batch}"
            done = [a for a in children(spark, folder, "attempt=") if finished(spark, f"{folder}/{a}")]
            if done:
                paths.append(f"{folder}/{done[0]}")
    if not paths:
        return spark.createDataFrame([], schema)
    # One scan over every committed attempt; the folder names become partition columns.
    rows = spark.read.schema(schema).option("basePath", out).parquet(*paths)
    return rows.select(*schema.names)


def _source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    """A folder of Parquet files as a stream; each batch takes ``max_files`` new files, or about ``BATCH_BYTES`` of them."""
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def _run(spark: SparkSession, stream_writer, checkpoint: str, available_now: bool):
    use_rocksdb_state(spark)
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------------------------ car adverts


def stream_car_listings_load(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """The advert load as a stream: clean rows and quarantine grow batch by batch.

    A listing seen before, in an earlier batch or before a restart, is
    dropped; rows lacking price, mileage or year go to the quarantine with a
    reason. Returns the streaming query (finished when ``available_now``).
    """
    stream = _source(spark, source, CAR_LISTINGS_SCHEMA, max_files_per_trigger)
    distinct = stream.dropDuplicates(["listing_id"])

    def tag(batch: DataFrame) -> DataFrame:
        reason = cars.quarantine_reason()
        return batch.withColumn("reason", reason).withColumn(
            "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
        )

    return _run(spark, distinct.writeStream.foreachBatch(_batch_writer(out, checkpoint, tag, ["status"])), checkpoint, available_now)


TAGGED_SCHEMA = T.StructType(
    CAR_LISTINGS_SCHEMA.fields
    + [T.StructField("reason", T.StringType()), T.StructField("status", T.StringType())]
)


def streamed_clean_listings(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, out, TAGGED_SCHEMA)
    return rows.where(F.col("status") == "clean").select(*cars.LISTING_COLUMNS)


def streamed_quarantine(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, out, TAGGED_SCHEMA)
    return rows.where(F.col("status") == "quarantine").select(*cars.LISTING_COLUMNS, "reason")


# ------------------------------------------------------------------ hotel offers


def stream_hotel_offers_clean(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Clean offers as they are scraped, appending typed rows; repeats are dropped."""
    stream = _source(spark, source, HOTEL_OFFERS_SCHEMA, max_files_per_trigger)
    distinct = stream.dropDuplicates(["offer_id"])
    return _run(
        spark,
        distinct.writeStream.foreachBatch(_batch_writer(out, checkpoint, hotels.clean_offers)), checkpoint, available_now
    )


CLEAN_OFFERS_SCHEMA = T.StructType(
    [
        T.StructField("offer_id", T.LongType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("region_city", T.StringType()),
        T.StructField("marks", T.DoubleType()),
        T.StructField("stars", T.LongType()),
        T.StructField("num_reviews", T.LongType()),
        T.StructField("price_per_night", T.LongType()),
        T.StructField("performances", T.StringType()),
        T.StructField("breakfast_included", T.IntegerType()),
        T.StructField("dinner_included", T.IntegerType()),
        T.StructField("distance_from_center", T.DoubleType()),
        T.StructField("scraped_at", T.TimestampType()),
    ]
)


def streamed_clean_offers(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, CLEAN_OFFERS_SCHEMA)


# ---------------------------------------------------------------- scoring


def stream_score_listings(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    root: str,
    name: str,
    version: int,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Score adverts as they arrive with a published model version.

    The model is loaded once; each batch of new, distinct listings is scored
    with ``transform`` on the executors and appended.
    """
    from tablefit.plans.tracking import with_model_inputs

    model = load_version(spark, root, name, version)
    stream = _source(spark, source, CAR_LISTINGS_SCHEMA, max_files_per_trigger)
    distinct = stream.dropDuplicates(["listing_id"])

    def predict(batch: DataFrame) -> DataFrame:
        return model.transform(with_model_inputs(batch)).select(
            "listing_id", "prediction", F.lit(int(version)).cast("bigint").alias("version")
        )

    return _run(spark, distinct.writeStream.foreachBatch(_batch_writer(out, checkpoint, predict)), checkpoint, available_now)


PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("version", T.LongType()),
    ]
)


def streamed_predictions(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, PREDICTIONS_SCHEMA)


# ----------------------------------------------------------------- run log


def stream_latest_runs(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep the newest finished run with a model per experiment current as runs stream in.

    A streaming aggregation keeps, per experiment, the largest
    (start_time, run_id) candidate seen so far; in update mode each batch
    writes only the experiments it changed. Late and repeated rows are
    harmless: a maximum does not change when a row arrives twice or out of
    order.
    """
    stream = _source(spark, source, TRACKED_RUNS_SCHEMA, max_files_per_trigger)
    cand = stream.where((F.col("status") == "FINISHED") & F.col("model_path").isNotNull())
    best = cand.groupBy("experiment").agg(F.max(F.struct("start_time", "run_id", "model_path")).alias("best"))

    def flatten(batch: DataFrame) -> DataFrame:
        return batch.select("experiment", "best.start_time", "best.run_id", "best.model_path")

    writer = best.writeStream.outputMode("update").foreachBatch(_batch_writer(out, checkpoint, flatten))
    return _run(spark, writer, checkpoint, available_now)


LATEST_RUN_SCHEMA = T.StructType(
    [
        T.StructField("experiment", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("model_path", T.StringType()),
    ]
)


def streamed_latest_runs(spark: SparkSession, out: str) -> DataFrame:
    """The current newest run per experiment: the maximum over every batch's changes."""
    deltas = read_batches(spark, out, LATEST_RUN_SCHEMA)
    best = deltas.groupBy("experiment").agg(F.max(F.struct("start_time", "run_id", "model_path")).alias("b"))
    return best.select("experiment", "b.run_id", "b.start_time", "b.model_path")
