"""Column expressions: text parsers, keyed draws and metric aggregates."""

from tablefit.functions.hashing import is_test_row, unit_draw
from tablefit.functions.metrics import accuracy_expr, r2_expr, regression_metrics, rmse_expr
from tablefit.functions.text import (
    EDUCATION_SPELLINGS,
    GENDER_CODES,
    STRAY_RATINGS,
    breakfast_flag,
    code_values,
    dinner_flag,
    distance_km,
    education_level_fixed,
    gender_code,
    keyword_flag,
    normalize_values,
    price_value,
    review_count,
)

__all__ = [
    "EDUCATION_SPELLINGS",
    "GENDER_CODES",
    "STRAY_RATINGS",
    "accuracy_expr",
    "breakfast_flag",
    "code_values",
    "dinner_flag",
    "distance_km",
    "education_level_fixed",
    "gender_code",
    "is_test_row",
    "keyword_flag",
    "normalize_values",
    "price_value",
    "r2_expr",
    "regression_metrics",
    "review_count",
    "rmse_expr",
    "unit_draw",
]
