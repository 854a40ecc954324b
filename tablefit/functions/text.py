"""Native column expressions that parse scraped free text.

Every parser is a composition of built-in string functions, so it runs in
the JVM inside whole-stage code generation: no Python worker, no row
serialisation. Text that does not parse gives NULL rather than failing the
job (``try_cast`` instead of ``cast``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A whole number: an optional sign and decimal digits, nothing else.
_WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def review_count(text: ColumnOrName, unit: str = "reviews") -> Column:
    """Count in text such as ``"1,234 reviews"``, as a bigint.

    Removes every occurrence of ``unit`` (case-sensitive) and every comma,
    trims spaces at both ends and reads what is left as a whole number.
    Anything else gives NULL: ``"1 review"`` keeps its singular word and
    does not parse.
    """
    stripped = F.trim(F.replace(F.replace(_col(text), F.lit(unit), F.lit("")), F.lit(","), F.lit("")))
    return F.when(stripped.rlike(_WHOLE_NUMBER), stripped.try_cast("bigint"))


def price_value(text: ColumnOrName, marker: str = "Current price") -> Column:
    """Nightly price in text such as ``"Original price 610 zł. Current price 542 zł."``.

    Commas are removed first. When the text contains the marker with a
    space on both sides, the price is the first run of digits after the
    first occurrence of the marker; otherwise the first run of digits
    anywhere. A run stops at any non-digit, so ``"412.50"`` gives 412 and
    ``"1 435"`` gives 1. No digits, or more than fit a bigint, give NULL.
    """
    t = F.replace(_col(text), F.lit(","), F.lit(""))
    after_marker = F.regexp_extract(t, marker + r"[^0-9]*([0-9]+)", 1)
    anywhere = F.regexp_extract(t, r"([0-9]+)", 1)
    digits = F.when(t.contains(f" {marker} "), after_marker).otherwise(anywhere)
    return digits.try_cast("bigint")


def keyword_flag(text: ColumnOrName, word: str, ignore_case: bool = False) -> Column:
    """1 when ``text`` contains ``word``, else 0; NULL text gives 0.

    The match is case-sensitive unless ``ignore_case``.
    """
    t = _col(text)
    hit = F.lower(t).contains(word.lower()) if ignore_case else t.contains(word)
    return F.coalesce(hit.cast("int"), F.lit(0))


def breakfast_flag(text: ColumnOrName) -> Column:
    """1 when the meal text mentions ``Breakfast`` with a capital B."""
    return keyword_flag(text, "Breakfast")


def dinner_flag(text: ColumnOrName) -> Column:
    """1 when the meal text mentions ``dinner`` in lower case.

    A capitalised ``Dinner`` alone does not count: ``"Dinner included"``
    gives 0 while ``"Breakfast & dinner included"`` gives 1.
    """
    return keyword_flag(text, "dinner")


def distance_km(
    text: ColumnOrName,
    km_unit: str = " km from center",
    m_unit: str = " m from center",
    default: float = 10.0,
) -> Column:
    """Distance from the centre in kilometres, from text in km or m.

    The number is the first run of digits and dots followed by a white-space
    character; a no-break space counts, hence the ``(?U)`` flag. Text holding
    ``km_unit`` gives the number as it is, text holding ``m_unit`` gives it
    divided by 1000, any other text gives ``default``. NULL text, and a run
    that is not a number, give NULL. A comma ends a run, so
    ``"1,200 m from center"`` reads as 0.2.
    """
    t = _col(text)
    number = F.regexp_extract(t, r"(?U)([0-9.]+)\s", 1).try_cast("double")
    return (
        F.when(t.isNull(), F.lit(None).cast("double"))
        .when(t.contains(km_unit), number)
        .when(t.contains(m_unit), number / F.lit(1000.0))
        .otherwise(F.lit(float(default)))
    )


def distance_defaulted(
    text: ColumnOrName, km_unit: str = " km from center", m_unit: str = " m from center"
) -> Column:
    """True when non-null distance text holds neither unit and so gets the default."""
    t = _col(text)
    return t.isNotNull() & ~t.contains(km_unit) & ~t.contains(m_unit)


def normalize_values(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace exact matches of the mapping's keys; every other value passes."""
    col = _col(c)
    expr = None
    for src, dst in mapping.items():
        expr = (F.when if expr is None else expr.when)(col == F.lit(src), F.lit(dst))
    return col if expr is None else expr.otherwise(col)


def code_values(c: ColumnOrName, mapping: Mapping[str, int], dtype: str = "int") -> Column:
    """Fixed numeric codes for exact matches of the mapping's keys, else NULL."""
    col = _col(c)
    expr = None
    for src, code in mapping.items():
        expr = (F.when if expr is None else expr.when)(col == F.lit(src), F.lit(code))
    return (expr if expr is not None else F.lit(None)).cast(dtype)


# Variant spellings of an education level and their one form; exact matches.
EDUCATION_SPELLINGS = {
    "phD": "PhD",
    "Bachelor's": "Bachelor's Degree",
    "Master's": "Master's Degree",
}

# Fixed numeric gender codes; exact matches, anything else is NULL.
GENDER_CODES = {"Male": 0, "Female": 1, "Other": 2}

# Rating words that are really scores, kept out of the hotel model.
STRAY_RATINGS = ["Wonderful 9.0", "Review score 6.2", "Exceptional 10"]


def education_level_fixed(c: ColumnOrName) -> Column:
    return normalize_values(c, EDUCATION_SPELLINGS)


def gender_code(c: ColumnOrName) -> Column:
    return code_values(c, GENDER_CODES)
