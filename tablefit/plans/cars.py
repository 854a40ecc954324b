"""Used-car adverts: loading, profiling, encoding and price models.

Price models follow one preparation: trim extreme prices and mileages
(km_driven < 200,000 and selling_price < 1,000,000; NULLs fail), derive
the car's age as ``2023 - year``, and split 80/20 by a seeded hash of
listing_id so the same listing is always on the same side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.functions.hashing import unit_draw
from tablefit.functions.metrics import r2_expr, regression_metrics, rmse_expr
from tablefit.operators.features import (
    FORMULA_FEATURES,
    category_dictionary,
    formula_table,
    index_columns,
    plain_wide_codes,
)
from tablefit.operators.frames import (
    drop_nulls,
    drop_repeats,
    filter_below,
    first_null_reason,
    in_short_parts,
    years_since,
)
from tablefit.operators.levels import fit_with_levels
from tablefit.operators.models import (
    coefficients,
    items_frame,
    linear_regression,
    linear_stage,
    tree_regression,
)
from tablefit.operators.features import assemble_features
from tablefit.operators.profile import approx_distinct, category_counts, drift_from_whole, summarize
from tablefit.operators.splits import keyed_split
from tablefit.session import output_path
from tablefit.sources.files import read_written, show_in_catalog, write_table
from tablefit.sources.tables import CAR_LISTINGS_SCHEMA, read_car_listings

LISTING_COLUMNS = [f.name for f in CAR_LISTINGS_SCHEMA.fields]
TEXT_COLUMNS = ["name", "fuel", "seller_type", "transmission", "owner"]
LOADED_SCHEMA = T.StructType(
    [*CAR_LISTINGS_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField("status", T.StringType())]
)
REQUIRED = ["selling_price", "km_driven", "year"]
TRIM = {"km_driven": 200000, "selling_price": 1000000}
AS_OF_YEAR = 2023
SPLIT_SEED = 42

# Formula of the indicator-coded price model: price on every listing column
# but the key and the scrape time, with the age in place of the year.
SHARED_TERMS = "km_driven + fuel + seller_type + transmission + owner + years_in_service"
PRICE_FORMULA = f"selling_price ~ name + {SHARED_TERMS}"


# --------------------------------------------------------------------------- load


def quarantine_reason(cols=REQUIRED):
    """The first of price, mileage and year that is NULL, or NULL when all are set."""
    return first_null_reason(cols)


def car_listings_load(
    spark: SparkSession, data_dir: str, out: str | None = None, table: str | None = None
) -> DataFrame:
    """Load the adverts into a clean table and a quarantine, in one pass.

    Exact repeats are dropped; rows lacking price, mileage or year go to the
    quarantine with the first missing column as the reason. Both tables are
    written by one job into ``status=clean`` and ``status=quarantine``
    folders of ``out``; a rerun replaces both. The catalog table ``table``, if
    given, shows the clean adverts of the last run.
    """
    base = out or output_path(spark, "tables", "car_listings", data_dir)
    listings = drop_repeats(read_car_listings(spark, data_dir))
    reason = quarantine_reason()
    tagged = listings.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    folder = write_table(tagged, base, partition_by=["status"])
    if table:
        show_in_catalog(spark, table, f"{folder}/status=clean", CAR_LISTINGS_SCHEMA)
    return clean_listings(spark, base)


def clean_listings(spark: SparkSession, base: str) -> DataFrame:
    """The clean table written by ``car_listings_load``."""
    return read_written(spark, base, LOADED_SCHEMA).where(F.col("status") == "clean").select(*LISTING_COLUMNS)


def quarantined_listings(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine written by ``car_listings_load``: listing columns plus reason."""
    return read_written(spark, base, LOADED_SCHEMA).where(F.col("status") == "quarantine").select(*LISTING_COLUMNS, "reason")


# ----------------------------------------------------------------------- profiles


def trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All adverts, repeats kept, with extreme prices and mileages trimmed."""
    return filter_below(read_car_listings(spark, data_dir), TRIM)


def car_listings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary of price, mileage and year after the trim."""
    return summarize(trimmed(spark, data_dir), ["selling_price", "km_driven", "year"], exact=True)


def car_listings_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary with sketch-based quartiles, for tables too large to rank."""
    return summarize(trimmed(spark, data_dir), ["selling_price", "km_driven", "year"], exact=False)


def car_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of every text column, every advert counted; NULL is a value."""
    return category_counts(read_car_listings(spark, data_dir), TEXT_COLUMNS)


def approx_distinct_car_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null values of every text column, in one pass."""
    return approx_distinct(read_car_listings(spark, data_dir), TEXT_COLUMNS)


def coded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed adverts with year and every category column present."""
    return drop_nulls(trimmed(spark, data_dir), ["year", "fuel", "seller_type", "transmission", "owner"])


def car_category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category value's code as the tree model's indexers assign it."""
    return category_dictionary(coded_rows(spark, data_dir), ["fuel", "seller_type", "transmission", "owner"])


def car_listings_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing's draw u and side: test when u >= 0.8."""
    listings = drop_repeats(read_car_listings(spark, data_dir).select("listing_id"))
    u = unit_draw("listing_id", SPLIT_SEED)
    return listings.select("listing_id", u.alias("u"), (u >= F.lit(0.8)).alias("is_test"))


def car_listings_top_priced(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` dearest distinct listings, ties by listing_id, with their rank.

    Copies of a listing share its (price, id), so a ``dense_rank() <= n``
    filter keeps exactly the copies of the top ``n`` listings. Spark plans it
    with a per-task group limit before the single-partition exchange, so each
    task sends at most its own top ``n`` (with their copies) instead of the
    table being deduplicated first; only those few rows are then deduplicated.
    """
    listings = (
        read_car_listings(spark, data_dir)
        .select("listing_id", "name", "year", "selling_price", "km_driven")
        .where(F.col("selling_price").isNotNull())
    )
    order = Window.orderBy(F.col("selling_price").desc(), F.col("listing_id").asc())
    top = drop_repeats(listings.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= n))
    return top.select(
        F.col("rank").cast("int").alias("rank"), "listing_id", "name", "year", "selling_price", "km_driven"
    ).orderBy("rank")


# ----------------------------------------------------------------- linear, codes


@dataclass
class LinearCarRun:
    """Report of the coded linear price model; frames are lazy."""

    items: DataFrame
    trimmed_summary: DataFrame
    test_predictions: DataFrame


CODED_FEATURES = ["km_driven", "years_in_service", "fuel_index", "seller_type_index", "transmission_index"]


def car_price_linear_run(spark: SparkSession, data_dir: str) -> LinearCarRun:
    """Least squares of price on mileage, age and three category codes taken as numbers.

    Codes are fitted on all kept rows before the split, as in the analysis
    this reproduces; the split is keyed on listing_id.
    """
    trim = trimmed(spark, data_dir)
    kept = drop_nulls(trim, ["year", "fuel", "seller_type", "transmission"])
    rows = years_since(kept, "year", "years_in_service", AS_OF_YEAR).select(
        "listing_id",
        F.col("selling_price").cast("double").alias("selling_price"),
        "km_driven",
        "years_in_service",
        "fuel",
        "seller_type",
        "transmission",
    )
    rows.persist()
    try:
        indexer = index_columns(["fuel", "seller_type", "transmission"]).fit(rows)
        coded = indexer.transform(rows)
        train, test = keyed_split(coded, "listing_id", SPLIT_SEED)
        model = Pipeline(
            stages=[assemble_features(CODED_FEATURES), linear_regression(label="selling_price")]
        ).fit(train)
        scored = model.transform(test)
        m = regression_metrics(scored, "selling_price").first()
        lr = linear_stage(model)
        items = coefficients(lr, CODED_FEATURES) + [
            ("rmse", m["rmse"]),
            ("r2", m["r2"]),
            ("train_rows", lr.summary.numInstances),
            ("test_rows", m["rows"]),
        ]
    finally:
        rows.unpersist()
    return LinearCarRun(
        items=items_frame(spark, items),
        trimmed_summary=summarize(trim, ["selling_price", "km_driven"]),
        test_predictions=scored.select("listing_id", "selling_price", "prediction"),
    )


def car_price_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    return car_price_linear_run(spark, data_dir).items


# ---------------------------------------------------------------------- the tree


@dataclass
class TreeCarRun:
    predictions: DataFrame
    metrics: DataFrame
    model: PipelineModel


TREE_CATEGORIES = ["fuel", "seller_type", "transmission", "owner"]
TREE_FEATURES = ["km_driven", "year", "years_in_service"] + [f"{c}_index" for c in TREE_CATEGORIES]


def car_price_tree_run(spark: SparkSession, data_dir: str, seed: int = 42) -> TreeCarRun:
    """Regression tree for price on every advert feature but the name.

    The category indexers are fitted on all kept rows; the tree (variance,
    depth 5, 32 bins) on the training side of the keyed split.
    """
    kept = years_since(coded_rows(spark, data_dir), "year", "years_in_service", AS_OF_YEAR).select(
        "listing_id",
        "selling_price",
        F.col("selling_price").cast("double").alias("label"),
        "km_driven",
        "year",
        "years_in_service",
        *TREE_CATEGORIES,
    )
    kept.persist()
    try:
        indexer = index_columns(TREE_CATEGORIES).fit(kept)
        coded = plain_wide_codes(indexer.transform(kept), [f"{c}_index" for c in TREE_CATEGORIES])
        train, test = keyed_split(coded, "listing_id", SPLIT_SEED)
        tree = Pipeline(
            stages=[assemble_features(TREE_FEATURES), tree_regression(label="label", seed=seed)]
        ).fit(train)
    finally:
        kept.unpersist()
    scored = tree.transform(test)
    predictions = scored.select("listing_id", "selling_price", "prediction").orderBy(
        F.col("selling_price").desc(), F.col("listing_id").asc()
    )
    return TreeCarRun(
        predictions=predictions,
        metrics=regression_metrics(scored, "label"),
        model=PipelineModel(stages=[indexer, *tree.stages]),
    )


def car_price_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the tree's prediction, dearest first."""
    return car_price_tree_run(spark, data_dir).predictions


def car_price_tree_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows, RMSE and R² of the price tree, in one pass over the test rows."""
    return car_price_tree_run(spark, data_dir).metrics.select(
        F.col("rows").alias("test_rows"), "rmse", "r2"
    )


# --------------------------------------------------------------- formula model


def formula_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed adverts with the age in place of the year and no NULL left."""
    trim = trimmed(spark, data_dir)
    aged = years_since(trim, "year", "years_in_service", AS_OF_YEAR).drop("year")
    return drop_nulls(aged)


@dataclass
class FormulaCarRun:
    """The indicator-coded price model: fitted pipeline and scored test rows."""

    model: PipelineModel
    test: DataFrame
    scored: DataFrame
    prepared: DataFrame

    def unpersist(self) -> None:
        self.prepared.unpersist()


def fit_formula_model(train: DataFrame) -> PipelineModel:
    """The exact least-squares fit of ``PRICE_FORMULA``; the car names' weights stay a table, joined when scoring."""
    return fit_with_levels(train, f"selling_price ~ {SHARED_TERMS}", "name")


def car_price_formula_run(spark: SparkSession, data_dir: str) -> FormulaCarRun:
    """Prepare, split and fit the formula model; the prepared rows stay cached."""
    prepared = formula_rows(spark, data_dir).select(
        "listing_id", "selling_price", "name", "km_driven", "fuel", "seller_type", "transmission", "owner",
        "years_in_service", "scraped_at",
    )
    prepared = in_short_parts(prepared, "listing_id").persist()
    train, test = keyed_split(prepared, "listing_id", SPLIT_SEED)
    model = fit_formula_model(train)
    return FormulaCarRun(model=model, test=test, scored=model.transform(test), prepared=prepared)


def formula_metrics(run: FormulaCarRun) -> dict:
    """test_rows, scored_rows, rmse and r2 of the formula model.

    Test rows with a category value never seen in training are skipped by
    the model's encoder; they count in test_rows but not in scored_rows.
    """
    m = regression_metrics(run.scored, "selling_price").first()
    test_rows = run.test.count()
    return {"test_rows": test_rows, "scored_rows": m["rows"], "rmse": m["rmse"], "r2": m["r2"]}


FORMULA_METRICS_SCHEMA = "test_rows bigint, scored_rows bigint, rmse double, r2 double"


def car_price_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: test rows, scored rows, and RMSE and R² over the scored rows."""
    run = car_price_formula_run(spark, data_dir)
    try:
        m = formula_metrics(run)
    finally:
        run.unpersist()
    return spark.createDataFrame(
        [(m["test_rows"], m["scored_rows"], m["rmse"], m["r2"])], FORMULA_METRICS_SCHEMA
    )


def holdout_metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the formula model per fuel and transmission."""
    run = car_price_formula_run(spark, data_dir)
    try:
        segments = regression_metrics(run.scored, "selling_price", group_by=["fuel", "transmission"]).select(
            "fuel", "transmission", "rows", "rmse", "r2"
        )
        # One row per segment: bounded by the product of two small dictionaries.
        rows = segments.collect()
    finally:
        run.unpersist()
    return spark.createDataFrame(rows, segments.schema)


def listing_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the formula price model per month the adverts were read.

    A growing error or a mean error moving away from zero shows asking
    prices drifting from what the model learned. One row per month among
    the scored test rows: rows, rmse, r2 and mean_error (price minus
    prediction).
    """
    run = car_price_formula_run(spark, data_dir)
    try:
        scored = run.scored.withColumn("month", F.date_trunc("month", "scraped_at"))
        by_month = scored.groupBy("month").agg(
            F.count(F.lit(1)).alias("rows"),
            rmse_expr("selling_price", "prediction").alias("rmse"),
            r2_expr("selling_price", "prediction").alias("r2"),
            F.avg(F.col("selling_price") - F.col("prediction")).alias("mean_error"),
        )
        # One row per month of scraping: a small, bounded result.
        rows = by_month.select("month", "rows", "rmse", "r2", "mean_error").collect()
        schema = by_month.select("month", "rows", "rmse", "r2", "mean_error").schema
    finally:
        run.unpersist()
    return spark.createDataFrame(rows, schema).orderBy("month")


def car_formula_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The formula's feature vector and label for every prepared listing, written for reuse.

    The codes are those of all prepared rows, so every listing gets a
    vector; one value of each text column is the all-zeros baseline. The
    car names and their codes stay a distributed table.
    """
    prepared = formula_rows(spark, data_dir)
    path = out or output_path(spark, "tables", "car_formula_features", data_dir)
    write_table(formula_table(prepared, ["name", *SHARED_TERMS.split(" + ")], "selling_price", keep=["listing_id"]), path)
    return read_written(spark, path, T.StructType([T.StructField("listing_id", T.LongType()), *FORMULA_FEATURES]))


def listing_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each scrape month's adverts lie from all adverts, column by column.

    Shows when the price models need a new fit. Months are those of UTC.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("scraped_at") / 86400).cast("int"))
    listings = drop_repeats(read_car_listings(spark, data_dir)).withColumn("month", F.date_format(day, "yyyy-MM"))
    return drift_from_whole(
        listings,
        "month",
        ["selling_price", "km_driven", "year"],
        ["name", "fuel", "seller_type", "transmission", "owner"],
    )


# Reference SQL (DuckDB dialect) stating what the listing jobs return, used to
# test them.
_SPLIT_DRAW = "(('0x' || substr(md5('42:' || listing_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0)"

LISTINGS_SPLIT_SQL = f"""
SELECT listing_id, {_SPLIT_DRAW} AS u, {_SPLIT_DRAW} >= 0.8 AS is_test
FROM (SELECT DISTINCT listing_id FROM car_listings)
"""

CATEGORY_COUNTS_SQL = """
SELECT 'name' AS "column", name AS value, count(*) AS rows FROM car_listings GROUP BY name
UNION ALL SELECT 'fuel', fuel, count(*) FROM car_listings GROUP BY fuel
UNION ALL SELECT 'seller_type', seller_type, count(*) FROM car_listings GROUP BY seller_type
UNION ALL SELECT 'transmission', transmission, count(*) FROM car_listings GROUP BY transmission
UNION ALL SELECT 'owner', owner, count(*) FROM car_listings GROUP BY owner
"""

_CODED_ROWS = """(SELECT * FROM car_listings WHERE km_driven < 200000 AND selling_price < 1000000
   AND year IS NOT NULL AND fuel IS NOT NULL AND seller_type IS NOT NULL
   AND transmission IS NOT NULL AND owner IS NOT NULL)"""

CATEGORY_DICTIONARY_SQL = f"""
WITH c AS (
  SELECT 'fuel' AS "column", fuel AS value, count(*) AS rows FROM {_CODED_ROWS} GROUP BY fuel
  UNION ALL SELECT 'seller_type', seller_type, count(*) FROM {_CODED_ROWS} GROUP BY seller_type
  UNION ALL SELECT 'transmission', transmission, count(*) FROM {_CODED_ROWS} GROUP BY transmission
  UNION ALL SELECT 'owner', owner, count(*) FROM {_CODED_ROWS} GROUP BY owner)
SELECT "column", value,
       (row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value COLLATE "C" ASC) - 1)::INTEGER AS code,
       rows
FROM c
"""

TOP_PRICED_SQL = """
SELECT (row_number() OVER (ORDER BY selling_price DESC, listing_id ASC))::INTEGER AS rank,
       listing_id, name, year, selling_price, km_driven
FROM (SELECT DISTINCT * FROM car_listings WHERE selling_price IS NOT NULL)
ORDER BY selling_price DESC, listing_id ASC LIMIT 20
"""

_TRIMMED = "(SELECT * FROM car_listings WHERE km_driven < 200000 AND selling_price < 1000000)"

LISTINGS_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}::DOUBLE) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS stddev,
       min({c})::DOUBLE AS min, quantile_disc({c}, 0.25)::DOUBLE AS q25,
       quantile_disc({c}, 0.5)::DOUBLE AS median, quantile_disc({c}, 0.75)::DOUBLE AS q75,
       max({c})::DOUBLE AS max
FROM {_TRIMMED}"""
    for c in ("selling_price", "km_driven", "year")
)

LISTINGS_LOAD_SQL = """
SELECT DISTINCT * FROM car_listings
WHERE selling_price IS NOT NULL AND km_driven IS NOT NULL AND year IS NOT NULL
"""
