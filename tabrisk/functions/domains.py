"""Allowed values of the screening form: ranges, steps and category lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric fields: (minimum, maximum, step), inclusive ranges.
NUMERIC_DOMAINS = {
    "age": (0.0, 120.0, 1.0),
    "bmi": (10.0, 80.0, 0.1),
    "HbA1c_level": (3.0, 12.0, 0.1),
    "blood_glucose_level": (50.0, 400.0, 1.0),
}

# Categorical fields and their allowed values (case-sensitive).
CATEGORY_DOMAINS = {
    "hypertension": (0, 1),
    "heart_disease": (0, 1),
    "gender": ("Female", "Male", "Other"),
    "smoking_history": ("No Info", "never", "former", "current", "not current", "ever"),
}

# A step is met when (value - min) / step lies within this of an integer.
STEP_TOLERANCE = 1e-6


def _valid(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c.cast("double"))


def out_of_range(c: Column, lo: float, hi: float) -> Column:
    """True when a present value lies outside [lo, hi]; NULL and NaN never violate."""
    d = c.cast("double")
    return F.coalesce(_valid(c) & ((d < F.lit(lo)) | (d > F.lit(hi))), F.lit(False))


def off_step(c: Column, lo: float, hi: float, step: float) -> Column:
    """True when an in-range value is not on the step grid from lo."""
    d = c.cast("double")
    q = (d - F.lit(lo)) / F.lit(step)
    in_range = _valid(c) & (d >= F.lit(lo)) & (d <= F.lit(hi))
    return F.coalesce(in_range & (F.abs(q - F.round(q, 0)) > F.lit(STEP_TOLERANCE)), F.lit(False))


def off_list(c: Column, allowed) -> Column:
    """True when a present value is not among the allowed ones."""
    return F.coalesce(c.isNotNull() & ~c.isin(*allowed), F.lit(False))


