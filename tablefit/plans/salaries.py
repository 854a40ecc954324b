"""Salary survey answers: positional renames, spelling fixes and salary models.

The answers are read by column position, because exports rename columns;
the education level comes in variant spellings that are unified by an
exact-match map. Two models predict salary: one from category codes taken
as numbers, one from indicator-coded categories fitted on training rows only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.metrics import regression_metrics
from tablefit.functions.text import education_level_fixed, gender_code
from tablefit.operators.features import assemble_features, index_columns
from tablefit.operators.frames import drop_nulls
from tablefit.operators.levels import fit_with_categories
from tablefit.operators.models import coefficients, items_frame, linear_regression, linear_stage
from tablefit.operators.profile import summarize, value_counts
from tablefit.operators.splits import keyed_split
from tablefit.session import output_path
from tablefit.sources.files import read_written, write_table
from tablefit.sources.tables import SALARY_COLUMNS, read_salary_records

SPLIT_SEED = 42


def clean_records(records: DataFrame) -> DataFrame:
    """Complete answers with the education level's one spelling added."""
    complete = drop_nulls(records, SALARY_COLUMNS)
    return complete.withColumn("education_level_fixed", education_level_fixed("education_level"))


def salary_records_clean(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the cleaned answers: renamed by position, complete, spelling fixed.

    Answers with equal content under different record ids all stay. A rerun
    replaces the table.
    """
    path = out or output_path(spark, "tables", "salary_records_clean", data_dir)
    write_table(clean_records(read_salary_records(spark, data_dir)), path)
    return read_written(spark, path)


def education_level_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer's education level as read and in its one spelling."""
    r = read_salary_records(spark, data_dir)
    return r.select("record_id", "education_level", education_level_fixed("education_level").alias("education_level_fixed"))


def gender_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer's fixed numeric gender code: Male 0, Female 1, Other 2, else NULL."""
    r = read_salary_records(spark, data_dir)
    return r.select("record_id", "gender", gender_code("gender").alias("gender_code"))


def education_level_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct education levels (NULL included), their one spelling and record counts."""
    r = read_salary_records(spark, data_dir)
    counts = value_counts(r, "education_level", "records")
    return counts.select(
        "education_level", education_level_fixed("education_level").alias("education_level_fixed"), "records"
    )


def salary_records_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary of age, experience and salary over the cleaned answers."""
    return summarize(clean_records(read_salary_records(spark, data_dir)), ["age", "experience", "salary"])


def salary_by_education_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and mean, lowest and highest salary per unified education level.

    Over the cleaned answers; one aggregation with partial aggregation on
    every task, so a level holding most answers costs no more than another.
    """
    cleaned = clean_records(read_salary_records(spark, data_dir))
    return cleaned.groupBy("education_level_fixed").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("salary").alias("mean_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


INDEXED_FEATURES = ["age", "gender_index", "education_level_index", "job_title_index", "experience"]


@dataclass
class SalaryIndexedRun:
    items: DataFrame
    records_summary: DataFrame
    education_levels: DataFrame


def complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned answers, with the columns the salary models and their checks read."""
    return clean_records(read_salary_records(spark, data_dir)).select(
        "record_id", "age", "gender", "education_level", "education_level_fixed", "job_title", "experience", "salary"
    )


def fit_indexed(cleaned: DataFrame) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Least squares on category codes: the fitted model, and the coded training and test answers.

    The codes are fitted on all cleaned answers, before the keyed split.
    """
    indexer = index_columns(
        ["gender", "education_level_fixed", "job_title"],
        ["gender_index", "education_level_index", "job_title_index"],
    ).fit(cleaned)
    train, test = keyed_split(indexer.transform(cleaned), "record_id", SPLIT_SEED)
    model = Pipeline(stages=[assemble_features(INDEXED_FEATURES), linear_regression(label="salary")]).fit(train)
    return model, train, test


def salary_indexed_run(spark: SparkSession, data_dir: str) -> SalaryIndexedRun:
    """Least squares of salary on age, experience and three category codes taken as numbers."""
    cleaned = complete_records(spark, data_dir)
    cleaned.persist()
    try:
        model, _, test = fit_indexed(cleaned)
        m = regression_metrics(model.transform(test), "salary").first()
        lr = linear_stage(model)
        items = coefficients(lr, INDEXED_FEATURES) + [
            ("rmse", m["rmse"]),
            ("train_rows", lr.summary.numInstances),
            ("test_rows", m["rows"]),
        ]
    finally:
        cleaned.unpersist()
    return SalaryIndexedRun(
        items=items_frame(spark, items),
        records_summary=summarize(cleaned, ["age", "experience", "salary"]),
        education_levels=value_counts(cleaned, "education_level_fixed"),
    )


ANSWER = ["age", "gender", "education_level", "job_title", "experience", "salary"]


def salary_holdout_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The salary model's error on held-out answers that also occur in training, and on the others.

    Equal answers get equal predictions, so each distinct answer is reduced
    to its number of test rows first; a much repeated answer costs no more
    than another, and no join is needed.
    """
    cleaned = complete_records(spark, data_dir)
    cleaned.persist()
    try:
        model, train, test = fit_indexed(cleaned)
    finally:
        cleaned.unpersist()
    rows = train.withColumn("n", F.lit(0)).union(test.withColumn("n", F.lit(1)))
    answers = model.transform(rows).groupBy(*ANSWER).agg(
        F.bool_or(F.col("n") == 0).alias("seen"), F.sum("n").alias("n"), F.min("prediction").alias("prediction")
    )
    answers = answers.where(F.col("n") > 0)
    # The means differ little from zero once the salaries are centred, which keeps their variance exact.
    centre = answers.agg(F.avg("salary")).first()[0] or 0.0
    s = F.col("salary") - F.lit(centre)
    n = F.sum("n")
    squares = F.sum(F.col("n") * F.pow(F.col("salary") - F.col("prediction"), 2))
    spread = F.sum(F.col("n") * s * s) - F.pow(F.sum(F.col("n") * s), 2) / n
    r2 = F.when(F.min("salary") < F.max("salary"), 1 - squares / spread)
    return answers.groupBy("seen").agg(n.alias("test_rows"), F.sqrt(squares / n).alias("rmse"), r2.alias("r2"))


def salary_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_indexed_run(spark, data_dir).items


ONE_HOT_TEXT = ["gender", "education_level", "job_title", "education_level_fixed"]


def salary_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of salary on indicator-coded text columns, age and experience.

    Every value of a text column has an indicator, however many job titles
    there are; the values are those of the training side, and test answers
    holding one unseen in training are skipped. Both education columns are
    features, so the weights are not unique, but the least-squares predictions are.
    """
    cleaned = clean_records(read_salary_records(spark, data_dir))
    cleaned.persist()
    try:
        train, test = keyed_split(cleaned, "record_id", SPLIT_SEED)
        model = fit_with_categories(train, ["age", "experience"], ONE_HOT_TEXT, "salary")
        m = regression_metrics(model.transform(test), "salary").first()
        test_rows = test.count()
    finally:
        cleaned.unpersist()
    return spark.createDataFrame(
        [(test_rows, m["rows"], m["rmse"], m["r2"])], "test_rows bigint, scored_rows bigint, rmse double, r2 double"
    )


# Reference SQL (DuckDB dialect) stating what the spelling and code jobs
# return, used to test them. Columns are taken by position.
_FIXED = """CASE education_level WHEN 'phD' THEN 'PhD' WHEN 'Bachelor''s' THEN 'Bachelor''s Degree'
            WHEN 'Master''s' THEN 'Master''s Degree' ELSE education_level END"""
_BY_POSITION = """(SELECT COLUMNS(*) FROM salary_records) AS s(record_id, age, gender, education_level, job_title,
                   experience, salary)"""

EDUCATION_NORMALIZE_SQL = f"""
SELECT record_id, education_level, {_FIXED} AS education_level_fixed FROM {_BY_POSITION}
"""

GENDER_CODES_SQL = f"""
SELECT record_id, gender,
       CASE gender WHEN 'Male' THEN 0 WHEN 'Female' THEN 1 WHEN 'Other' THEN 2 END::INTEGER AS gender_code
FROM {_BY_POSITION}
"""

EDUCATION_DISTINCT_SQL = f"""
SELECT education_level, {_FIXED} AS education_level_fixed, count(*) AS records FROM {_BY_POSITION}
GROUP BY education_level
"""

RECORDS_CLEAN_SQL = f"""
SELECT record_id, age, gender, education_level, job_title, experience, salary, {_FIXED} AS education_level_fixed
FROM {_BY_POSITION}
WHERE age IS NOT NULL AND gender IS NOT NULL AND education_level IS NOT NULL AND job_title IS NOT NULL
  AND experience IS NOT NULL AND salary IS NOT NULL AND NOT isnan(age) AND NOT isnan(experience) AND NOT isnan(salary)
"""

SALARY_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}::DOUBLE) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS stddev, min({c})::DOUBLE AS min,
       quantile_disc({c}, 0.25)::DOUBLE AS q25, quantile_disc({c}, 0.5)::DOUBLE AS median,
       quantile_disc({c}, 0.75)::DOUBLE AS q75, max({c})::DOUBLE AS max
FROM ({RECORDS_CLEAN_SQL})"""
    for c in ("age", "experience", "salary")
)

SALARY_BY_EDUCATION_SQL = f"""
SELECT education_level_fixed, count(*) AS records, avg(salary) AS mean_salary,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM ({RECORDS_CLEAN_SQL}) GROUP BY education_level_fixed
"""
