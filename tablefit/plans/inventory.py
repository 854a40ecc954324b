"""Shapes and column summaries of the input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.operators.profile import column_summary
from tablefit.operators.profile import table_shapes as shapes_of
from tablefit.sources.tables import DIAGNOSIS_FEATURES, read_table

INPUT_TABLES = ["car_listings", "hotel_offers", "salary_records", "diagnosis_samples", "curve_points", "tracked_runs"]


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and top-level columns of every input table.

    Row counts come from Parquet metadata where Spark can use it, so no
    column is read.
    """
    return shapes_of({name: read_table(spark, data_dir, name, declared=False) for name in INPUT_TABLES})


def table_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric and text column of every input table, summarised before any cleaning."""
    parts = [
        column_summary(read_table(spark, data_dir, name, declared=False)).select(F.lit(name).alias("table_name"), "*")
        for name in INPUT_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) for the column summary, used to test it.
_NUMBERS = {
    "car_listings": ["listing_id", "year", "selling_price", "km_driven"],
    "hotel_offers": ["offer_id", "marks", "stars"],
    "salary_records": ["record_id", "age", "years_of_experience", "salary"],
    "diagnosis_samples": ["id", *DIAGNOSIS_FEATURES],
    "curve_points": ["id", "x", "y"],
}
_TEXTS = {
    "car_listings": ["name", "fuel", "seller_type", "transmission", "owner"],
    "hotel_offers": ["hotel_name", "region_city", "reviews", "price", "performances", "breakfast", "distances"],
    "salary_records": ["gender", "education_level", "job_title"],
    "diagnosis_samples": ["diagnosis"],
    "tracked_runs": ["run_id", "experiment", "run_name", "status", "model_path"],
}
COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    [
        f"""SELECT '{t}' AS table_name, '{c}' AS "column", count(v) AS count, count(*) - count(v) AS nulls, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, quantile_disc(v, 0.25) AS q25,
       quantile_disc(v, 0.5) AS median, quantile_disc(v, 0.75) AS q75, max(v) AS max, NULL AS min_text, NULL AS max_text
FROM (SELECT CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END AS v FROM {t})"""
        for t, names in _NUMBERS.items()
        for c in names
    ]
    + [
        f"""SELECT '{t}', '{c}', count({c}), count(*) - count({c}), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       min({c}), max({c}) FROM {t}"""
        for t, names in _TEXTS.items()
        for c in names
    ]
)
