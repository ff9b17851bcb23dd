"""Parsing of all-string form records into typed feature values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabrisk.functions.text import strip_unicode

# A finite ASCII decimal: optional sign, digits, optional point and digits,
# optional exponent.  Full-width digits, "1_0", "12,5", "nan", "inf" and hex fail.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Fields of a form record in the order they are checked.
FORM_FIELDS = (
    ("gender", "text"),
    ("age", "number"),
    ("hypertension", "flag"),
    ("heart_disease", "flag"),
    ("smoking_history", "text"),
    ("bmi", "number"),
    ("HbA1c_level", "number"),
    ("blood_glucose_level", "number"),
)

# Why a field fails, by field kind.
FAILURE_REASONS = {
    "text": "missing or empty text",
    "number": "not a finite decimal number",
    "flag": "not 0 or 1",
}


def parse_number(trimmed: Column) -> Column:
    """A finite double from trimmed text, or NULL when the text is not a decimal."""
    v = trimmed.try_cast("double")
    ok = trimmed.rlike(DECIMAL_PATTERN) & v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(ok, v)


def _flag(trimmed: Column) -> Column:
    return F.when(trimmed == "1", F.lit(1)).when(trimmed == "0", F.lit(0)).cast("int")


def _text(trimmed: Column) -> Column:
    return F.when(F.length(trimmed) > 0, trimmed)


_PARSERS = {"number": parse_number, "flag": _flag, "text": _text}


def parse_form_columns(fields=FORM_FIELDS) -> dict:
    """Expressions for typed values, error_field and error_reason.

    Each field is trimmed of Unicode white space, then parsed by its kind.
    The first field (in check order) whose parse is NULL names the error.
    Typed values are NULL on every rejected row.
    """
    parsed = {}
    for name, kind in fields:
        parsed[name] = _PARSERS[kind](strip_unicode(F.col(name).cast("string")))
    error_field = F.coalesce(
        *[F.when(parsed[name].isNull(), F.lit(name)) for name, _ in fields]
    )
    error_reason = F.coalesce(
        *[
            F.when(parsed[name].isNull(), F.lit(f"{name}: {FAILURE_REASONS[kind]}"))
            for name, kind in fields
        ]
    )
    accepted = error_field.isNull()
    typed = {name: F.when(accepted, expr) for name, expr in parsed.items()}
    return {"typed": typed, "error_field": error_field, "error_reason": error_reason, "accepted": accepted}
