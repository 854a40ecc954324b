"""Hotel offers: from scraped booking-page text to a typed table and a price model.

The raw offers carry review counts, prices, meal plans and distances as free
text. ``clean_offers`` turns them into numbers with native column
expressions, so cleaning stays inside whole-stage code generation. The
flagship ``hotel_price`` job asks how stars, distance from the centre and
breakfast move a hotel's nightly price.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.metrics import rmse_expr
from tablefit.functions.text import (
    STRAY_RATINGS,
    breakfast_flag,
    dinner_flag,
    distance_defaulted,
    distance_km,
    price_value,
    review_count,
)
from tablefit.operators.features import index_columns, one_hot, vector_column
from tablefit.operators.frames import drop_repeats, exclude_values, filter_below
from tablefit.operators.models import coefficients, fit_linear_on, items_frame, linear_by_group, linear_stage
from tablefit.operators.profile import summarize, value_counts
from tablefit.operators.splits import keyed_split
from tablefit.operators.udfs import map_column
from tablefit.session import output_path
from tablefit.sources.files import read_written, write_table
from tablefit.sources.tables import read_hotel_offers

CLEAN_COLUMNS = [
    "offer_id",
    "hotel_name",
    "region_city",
    "marks",
    "stars",
    "num_reviews",
    "price_per_night",
    "performances",
    "breakfast_included",
    "dinner_included",
    "distance_from_center",
    "scraped_at",
]


def clean_offers(raw: DataFrame) -> DataFrame:
    """Typed offers: parsed review count, price, meal flags and distance.

    Text that does not parse gives NULL; no row is dropped. The two meal
    flags are 0 for NULL text.
    """
    return raw.select(
        "offer_id",
        "hotel_name",
        "region_city",
        "marks",
        "stars",
        review_count("reviews").alias("num_reviews"),
        price_value("price").alias("price_per_night"),
        "performances",
        breakfast_flag("breakfast").alias("breakfast_included"),
        dinner_flag("breakfast").alias("dinner_included"),
        distance_km("distances").alias("distance_from_center"),
        "scraped_at",
    )


def distinct_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers read with the declared schema, one row per offer_id."""
    return drop_repeats(read_hotel_offers(spark, data_dir))


def hotel_offers_clean(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the cleaned offers table, one row per offer; a rerun replaces it."""
    path = out or output_path(spark, "tables", "hotel_offers_clean", data_dir)
    write_table(clean_offers(distinct_offers(spark, data_dir)), path)
    return read_written(spark, path)


def cleaned_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned offers as a lazy plan, without writing them."""
    return clean_offers(distinct_offers(spark, data_dir))


def hotel_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    d = distinct_offers(spark, data_dir)
    return d.select("offer_id", "reviews", review_count("reviews").alias("num_reviews"))


def hotel_price_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    d = distinct_offers(spark, data_dir)
    return d.select("offer_id", "price", price_value("price").alias("price_per_night"))


def hotel_breakfast_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    d = distinct_offers(spark, data_dir)
    return d.select("offer_id", "breakfast", breakfast_flag("breakfast").alias("breakfast_included"))


def hotel_dinner_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    d = distinct_offers(spark, data_dir)
    return d.select("offer_id", "breakfast", dinner_flag("breakfast").alias("dinner_included"))


def hotel_distance_km(spark: SparkSession, data_dir: str) -> DataFrame:
    d = distinct_offers(spark, data_dir)
    return d.select("offer_id", "distances", distance_km("distances").alias("distance_from_center"))


_COMMA = re.compile(",")
_FIRST_DIGITS = re.compile(r"[0-9]+")
_BIGINT_MAX = 2**63 - 1


def price_rule(text: str | None) -> int | None:
    """The nightly-price rule as plain Python, for callers who supply their own rule.

    Same contract as ``price_value``: commas removed; after the first
    "Current price" when " Current price " occurs, else anywhere, the first
    run of digits; None when there is none or it does not fit a bigint.
    """
    if text is None:
        return None
    t = _COMMA.sub("", text)
    if " Current price " in t:
        t = t[t.index("Current price") + len("Current price") :]
    m = _FIRST_DIGITS.search(t)
    if m is None:
        return None
    value = int(m.group(0))
    return value if value <= _BIGINT_MAX else None


def hotel_price_custom_rule(
    spark: SparkSession,
    data_dir: str,
    rule: Callable[[str | None], object] = price_rule,
    return_type: str = "bigint",
    column: str = "price",
) -> DataFrame:
    """Apply a caller's per-value rule to a text column on the executors.

    The rule runs in Arrow-batched Python workers; a value on which it
    raises gives NULL for that row instead of failing the job.
    """
    d = distinct_offers(spark, data_dir)
    return map_column(d, column, "value", rule, return_type).select("offer_id", column, "value")


def hotel_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers per rating word, every row counted, and whether the model keeps it."""
    raw = read_hotel_offers(spark, data_dir)
    counts = value_counts(raw, "performances")
    kept = F.col("performances").isNotNull() & ~F.col("performances").isin(STRAY_RATINGS)
    return counts.select("performances", "rows", F.coalesce(kept, F.lit(False)).alias("kept"))


def hotel_clean_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned text column: raw NULLs, unparsed values, defaults and rows, in one pass."""
    d = distinct_offers(spark, data_dir)
    parsed = d.select(
        "reviews",
        "price",
        "breakfast",
        "distances",
        review_count("reviews").alias("num_reviews"),
        price_value("price").alias("price_per_night"),
        breakfast_flag("breakfast").alias("b"),
        dinner_flag("breakfast").alias("dn"),
        distance_km("distances").alias("km"),
        distance_defaulted("distances").alias("km_default"),
    )

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    row = parsed.agg(
        F.count(F.lit(1)).alias("rows"),
        n(F.col("reviews").isNull()).alias("reviews_nulls"),
        n(F.col("reviews").isNotNull() & F.col("num_reviews").isNull()).alias("reviews_unparsed"),
        n(F.col("price").isNull()).alias("price_nulls"),
        n(F.col("price").isNotNull() & F.col("price_per_night").isNull()).alias("price_unparsed"),
        n(F.col("breakfast").isNull()).alias("breakfast_nulls"),
        n(F.col("breakfast").isNotNull() & (F.col("b") == 0) & (F.col("dn") == 0)).alias("breakfast_defaulted"),
        n(F.col("distances").isNull()).alias("distances_nulls"),
        n(F.col("distances").isNotNull() & F.col("km").isNull()).alias("distances_unparsed"),
        n(F.col("km_default")).alias("distances_defaulted"),
    )
    zero = F.lit(0).cast("bigint")
    entries = [
        ("reviews", F.col("reviews_nulls"), F.col("reviews_unparsed"), zero),
        ("price", F.col("price_nulls"), F.col("price_unparsed"), zero),
        ("breakfast", F.col("breakfast_nulls"), zero, F.col("breakfast_defaulted")),
        ("distances", F.col("distances_nulls"), F.col("distances_unparsed"), F.col("distances_defaulted")),
    ]
    report = F.array(
        *[
            F.struct(
                F.lit(name).alias("source_column"),
                nulls.alias("raw_nulls"),
                unparsed.alias("unparsed"),
                defaulted.alias("defaulted"),
                F.col("rows").alias("rows"),
            )
            for name, nulls, unparsed, defaulted in entries
        ]
    )
    return row.select(F.inline(report))


def hotels_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned offers from cheapest to dearest (NULL prices first), then by offer_id."""
    c = cleaned_offers(spark, data_dir)
    return c.select(
        "offer_id", "hotel_name", "region_city", "price_per_night", "distance_from_center", "marks"
    ).orderBy(F.col("price_per_night").asc_nulls_first(), F.col("offer_id").asc())


def rated_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned offers whose rating is a real category: not NULL, not a stray score."""
    return exclude_values(cleaned_offers(spark, data_dir), "performances", STRAY_RATINGS)


def hotel_rating_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating codes by falling frequency and their indicator vectors (last code all zeros)."""
    rated = rated_offers(spark, data_dir).select("offer_id", "performances")
    indexer = index_columns(["performances"], ["rating_index"])
    encoder = one_hot(["rating_index"], ["rating_vec"])
    model = Pipeline(stages=[indexer, encoder]).fit(rated)
    return model.transform(rated).select(
        "offer_id",
        "performances",
        F.col("rating_index").cast("int").alias("rating_code"),
        vector_column("rating_vec").alias("rating_vector"),
    )


HOTEL_FEATURES = ["distance_from_center", "stars", "breakfast_included"]


@dataclass
class HotelPriceRun:
    """The hotel price model's report: weights and metrics, plus the inspection
    tables the analysis looks at along the way. All frames are lazy."""

    items: DataFrame
    ratings_before: DataFrame
    ratings_after: DataFrame
    model_summary: DataFrame
    test_predictions: DataFrame
    model: PipelineModel


def hotel_price_run(spark: SparkSession, data_dir: str, price_below: int = 600, distance_below: float = 10) -> HotelPriceRun:
    """Least squares of the nightly price on distance, stars and breakfast.

    Repeated offers are kept, as in the scraped table. Offers with a NULL or
    stray rating are excluded, then price and distance are trimmed (NULLs
    fail) and offers without stars dropped. The keyed 80/20 split on
    offer_id decides test rows.
    """
    typed = clean_offers(read_hotel_offers(spark, data_dir))
    rated = exclude_values(typed, "performances", STRAY_RATINGS)
    model_rows = hotel_model_rows(spark, data_dir, price_below, distance_below).select(
        "offer_id", "price_per_night", *HOTEL_FEATURES
    )
    model_rows = model_rows.withColumn("price_per_night", F.col("price_per_night").cast("double"))
    model_rows.persist()
    try:
        train, test = keyed_split(model_rows, "offer_id", seed=42)
        model = fit_linear_on(train, HOTEL_FEATURES, "price_per_night")
        scored = model.transform(test)
        metrics = scored.agg(
            rmse_expr("price_per_night", "prediction").alias("rmse"), F.count(F.lit(1)).alias("test_rows")
        ).first()
        train_rows = linear_stage(model).summary.numInstances
        weights = coefficients(linear_stage(model), HOTEL_FEATURES)
    finally:
        model_rows.unpersist()
    items = weights + [
        ("rmse", metrics["rmse"]),
        ("train_rows", train_rows),
        ("test_rows", metrics["test_rows"]),
    ]
    return HotelPriceRun(
        items=items_frame(spark, items),
        ratings_before=value_counts(typed, "performances"),
        ratings_after=value_counts(rated, "performances"),
        model_summary=summarize(model_rows, ["price_per_night", *HOTEL_FEATURES]),
        test_predictions=scored.select("offer_id", "price_per_night", "prediction"),
        model=model,
    )


def hotel_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights, test RMSE and row counts of the hotel price model, as ``(item, value)``."""
    return hotel_price_run(spark, data_dir).items


def hotel_model_rows(spark: SparkSession, data_dir: str, price_below: int = 600, distance_below: float = 10) -> DataFrame:
    """The offers the price model sees: rated, trimmed, with stars; repeats kept."""
    return usable_offers(clean_offers(read_hotel_offers(spark, data_dir)), price_below, distance_below)


def usable_offers(offers: DataFrame, price_below: int = 600, distance_below: float = 10) -> DataFrame:
    """Cleaned offers with a real rating, a price and distance below the trims, and stars."""
    rated = exclude_values(offers, "performances", STRAY_RATINGS)
    return filter_below(rated, {"price_per_night": price_below, "distance_from_center": distance_below}).where(
        F.col("stars").isNotNull()
    )


def hotel_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary of the price model's columns after the rating exclusion and the trims."""
    return summarize(hotel_model_rows(spark, data_dir), ["price_per_night", *HOTEL_FEATURES])


def hotel_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out offers with their nightly price beside the model's prediction."""
    return hotel_price_run(spark, data_dir).test_predictions


def hotels_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotels from best to worst value: asked price over the price their features warrant.

    The price model's weights give each offer its expected price. A ratio
    below 1 means cheaper than stars, distance and breakfast suggest.
    """
    model = hotel_price_run(spark, data_dir).model
    offers = model.transform(usable_offers(cleaned_offers(spark, data_dir)))
    hotels = offers.groupBy("hotel_name", "region_city").agg(
        F.count(F.lit(1)).alias("offers"),
        F.avg("price_per_night").alias("mean_price"),
        F.avg("prediction").alias("expected_price"),
    )
    ratio = F.round(F.try_divide(F.col("mean_price"), F.col("expected_price")), 6)
    return hotels.withColumn("value_ratio", ratio).orderBy("value_ratio", "hotel_name", "region_city")


def hotel_price_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly price model fitted separately for every city and every district.

    ``region_city`` reads "district, city". Weights and the error on held-out
    offers are null where a place's training offers do not determine them.
    """
    rows = hotel_model_rows(spark, data_dir).withColumn(
        "place",
        F.explode(
            F.array(
                F.struct(F.lit("district").alias("level"), F.col("region_city").alias("place")),
                F.struct(F.lit("city").alias("level"), F.substring_index("region_city", ", ", -1).alias("place")),
            )
        ),
    )
    rows = rows.select("place.*", "offer_id", "price_per_night", *HOTEL_FEATURES)
    train, test = keyed_split(rows, "offer_id", seed=42)
    return linear_by_group(train, test, ["level", "place"], HOTEL_FEATURES, "price_per_night")


# Reference SQL (DuckDB dialect) stating what the parsing jobs return, used to
# test them. White space after a number is any Unicode white-space character.
_DISTINCT_OFFERS = "(SELECT DISTINCT * FROM hotel_offers)"
_NUMBER_BEFORE_SPACE = r"([0-9.]+)[\s\x{0B}\x{85}\p{Z}]"

REVIEW_COUNT_SQL = f"""
SELECT offer_id, reviews,
       CASE WHEN regexp_full_match(trim(replace(replace(reviews, 'reviews', ''), ',', ''), ' '), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(replace(replace(reviews, 'reviews', ''), ',', ''), ' ') AS BIGINT) END AS num_reviews
FROM {_DISTINCT_OFFERS}
"""

_PRICE_EXPR = """TRY_CAST(CASE WHEN contains(replace(price, ',', ''), ' Current price ')
                     THEN regexp_extract(replace(price, ',', ''), 'Current price[^0-9]*([0-9]+)', 1)
                     ELSE regexp_extract(replace(price, ',', ''), '([0-9]+)', 1) END AS BIGINT)"""
_DISTANCE_EXPR = f"""CASE WHEN distances IS NULL THEN NULL
            WHEN contains(distances, ' km from center')
                 THEN TRY_CAST(regexp_extract(distances, '{_NUMBER_BEFORE_SPACE}', 1) AS DOUBLE)
            WHEN contains(distances, ' m from center')
                 THEN TRY_CAST(regexp_extract(distances, '{_NUMBER_BEFORE_SPACE}', 1) AS DOUBLE) / 1000
            ELSE 10.0 END"""
_BREAKFAST_EXPR = "CASE WHEN contains(breakfast, 'Breakfast') THEN 1 ELSE 0 END::INTEGER"

PRICE_PARSE_SQL = f"""
SELECT offer_id, price, {_PRICE_EXPR} AS price_per_night
FROM {_DISTINCT_OFFERS}
"""

BREAKFAST_FLAG_SQL = f"""
SELECT offer_id, breakfast, {_BREAKFAST_EXPR} AS breakfast_included
FROM {_DISTINCT_OFFERS}
"""

DINNER_FLAG_SQL = f"""
SELECT offer_id, breakfast, CASE WHEN contains(breakfast, 'dinner') THEN 1 ELSE 0 END::INTEGER AS dinner_included
FROM {_DISTINCT_OFFERS}
"""

DISTANCE_KM_SQL = f"""
SELECT offer_id, distances, {_DISTANCE_EXPR} AS distance_from_center
FROM {_DISTINCT_OFFERS}
"""

PRICE_CUSTOM_RULE_SQL = PRICE_PARSE_SQL.replace("AS price_per_night", "AS value")

RATING_COUNTS_SQL = """
SELECT performances, count(*) AS rows,
       coalesce(performances NOT IN ('Wonderful 9.0', 'Review score 6.2', 'Exceptional 10'), false) AS kept
FROM hotel_offers GROUP BY performances
"""

HOTELS_BY_PRICE_SQL = f"""
WITH parsed AS ({PRICE_PARSE_SQL}), dist AS ({DISTANCE_KM_SQL})
SELECT o.offer_id, o.hotel_name, o.region_city, p.price_per_night, d.distance_from_center, o.marks
FROM {_DISTINCT_OFFERS} o JOIN parsed p USING (offer_id) JOIN dist d USING (offer_id)
ORDER BY p.price_per_night ASC NULLS FIRST, o.offer_id
"""

HOTEL_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}::DOUBLE) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS stddev, min({c})::DOUBLE AS min,
       quantile_disc({c}, 0.25)::DOUBLE AS q25, quantile_disc({c}, 0.5)::DOUBLE AS median,
       quantile_disc({c}, 0.75)::DOUBLE AS q75, max({c})::DOUBLE AS max
FROM (SELECT {_PRICE_EXPR} AS price_per_night, {_DISTANCE_EXPR} AS distance_from_center, stars,
             {_BREAKFAST_EXPR} AS breakfast_included
      FROM hotel_offers WHERE performances NOT IN ('Wonderful 9.0', 'Review score 6.2', 'Exceptional 10'))
WHERE price_per_night < 600 AND distance_from_center < 10 AND stars IS NOT NULL"""
    for c in ("price_per_night", "distance_from_center", "stars", "breakfast_included")
)

QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT reviews, price, breakfast, distances,
                  {_PRICE_EXPR} AS p, {_DISTANCE_EXPR} AS km, {_BREAKFAST_EXPR} AS b,
                  CASE WHEN contains(breakfast, 'dinner') THEN 1 ELSE 0 END AS dn,
                  CASE WHEN regexp_full_match(trim(replace(replace(reviews, 'reviews', ''), ',', ''), ' '), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(replace(replace(reviews, 'reviews', ''), ',', ''), ' ') AS BIGINT) END AS r
           FROM {_DISTINCT_OFFERS})
SELECT 'reviews' AS source_column, count(*) FILTER (WHERE reviews IS NULL) AS raw_nulls,
       count(*) FILTER (WHERE reviews IS NOT NULL AND r IS NULL) AS unparsed, 0::BIGINT AS defaulted, count(*) AS rows FROM d
UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL), count(*) FILTER (WHERE price IS NOT NULL AND p IS NULL), 0, count(*) FROM d
UNION ALL SELECT 'breakfast', count(*) FILTER (WHERE breakfast IS NULL), 0,
       count(*) FILTER (WHERE breakfast IS NOT NULL AND b = 0 AND dn = 0), count(*) FROM d
UNION ALL SELECT 'distances', count(*) FILTER (WHERE distances IS NULL), count(*) FILTER (WHERE distances IS NOT NULL AND km IS NULL),
       count(*) FILTER (WHERE distances IS NOT NULL AND NOT contains(distances, ' km from center')
                              AND NOT contains(distances, ' m from center')), count(*) FROM d
"""

RATING_ONE_HOT_SQL = f"""
WITH r AS (SELECT * FROM {_DISTINCT_OFFERS}
           WHERE performances NOT IN ('Wonderful 9.0', 'Review score 6.2', 'Exceptional 10')),
c AS (SELECT performances, count(*) AS n FROM r GROUP BY performances),
codes AS (SELECT performances, row_number() OVER (ORDER BY n DESC, performances COLLATE "C") - 1 AS code,
                 count(*) OVER () AS k FROM c)
SELECT r.offer_id, r.performances, codes.code::INTEGER AS rating_code,
       list_transform(range(codes.k - 1), lambda i: CASE WHEN i = codes.code THEN 1.0 ELSE 0.0 END) AS rating_vector
FROM r JOIN codes USING (performances)
"""
