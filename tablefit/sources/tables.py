"""Readers for the raw input tables, with declared schemas.

Declaring the schema keeps the scan from depending on file footers and
makes a missing or renamed column fail loudly instead of silently turning
into nulls. Parquet scans keep predicate pushdown and column pruning: a
job that selects two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablefit.session import table_path

CAR_LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("year", T.LongType()),
        T.StructField("selling_price", T.LongType()),
        T.StructField("km_driven", T.LongType()),
        T.StructField("fuel", T.StringType()),
        T.StructField("seller_type", T.StringType()),
        T.StructField("transmission", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("scraped_at", T.TimestampType()),
    ]
)

HOTEL_OFFERS_SCHEMA = T.StructType(
    [
        T.StructField("offer_id", T.LongType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("region_city", T.StringType()),
        T.StructField("marks", T.DoubleType()),
        T.StructField("stars", T.LongType()),
        T.StructField("reviews", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("performances", T.StringType()),
        T.StructField("breakfast", T.StringType()),
        T.StructField("distances", T.StringType()),
        T.StructField("scraped_at", T.TimestampType()),
    ]
)

# The ten measured quantities and three statistics of a tumour sample; the
# thirty feature columns are <measure>_<stat>, all means first, then the
# standard errors, then the worst values.
DIAGNOSIS_MEASURES = [
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
]
DIAGNOSIS_STATS = ["mean", "se", "worst"]
DIAGNOSIS_FEATURES = [f"{m}_{s}" for s in DIAGNOSIS_STATS for m in DIAGNOSIS_MEASURES]

DIAGNOSIS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("diagnosis", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in DIAGNOSIS_FEATURES]
)

CURVE_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)

RUN_PARAMS_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
)
RUN_METRICS_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("step", T.LongType()),
        ]
    )
)

TRACKED_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("params", RUN_PARAMS_TYPE),
        T.StructField("metrics", RUN_METRICS_TYPE),
        T.StructField("model_path", T.StringType()),
    ]
)

EMBEDDINGS_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

# Salary answers are read by position: the stored column names are not
# relied on, only their order and types.
SALARY_COLUMNS = [
    "record_id",
    "age",
    "gender",
    "education_level",
    "job_title",
    "experience",
    "salary",
]
SALARY_TYPES = ["bigint", "double", "string", "string", "string", "double", "double"]

SCHEMAS = {
    "car_listings": CAR_LISTINGS_SCHEMA,
    "hotel_offers": HOTEL_OFFERS_SCHEMA,
    "diagnosis_samples": DIAGNOSIS_SCHEMA,
    "curve_points": CURVE_POINTS_SCHEMA,
    "tracked_runs": TRACKED_RUNS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Scan the Parquet table ``name`` in ``data_dir``.

    With ``declared`` the known schema of the table is imposed on the scan;
    tables without a declared schema are read with the schema in the files.
    """
    reader = spark.read
    schema = SCHEMAS.get(name) if declared else None
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole catalog table by its (possibly three-part) name."""
    return spark.table(name)


def read_car_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_listings")


def read_hotel_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hotel_offers")


def read_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "diagnosis_samples")


def read_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "curve_points")


def read_tracked_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracked_runs")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings")


def read_salary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary answers renamed and typed by position.

    The stored names are ignored: the seven columns become ``SALARY_COLUMNS``
    in order, each cast to its type with ``try_cast`` so a stray value gives
    a null rather than a failed job.
    """
    raw = read_table(spark, data_dir, "salary_records", declared=False)
    from tablefit.operators.frames import rename_by_position

    renamed = rename_by_position(raw, SALARY_COLUMNS)
    return renamed.select(
        *[renamed[c].try_cast(t).alias(c) for c, t in zip(SALARY_COLUMNS, SALARY_TYPES)]
    )
