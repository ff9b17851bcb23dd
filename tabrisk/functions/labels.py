"""Diagnosis label encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabrisk.functions.text import strip_unicode

# Raw spellings accepted for each class, matched case-sensitively after trimming.
POSITIVE_SPELLINGS = ("1", "Positive")
NEGATIVE_SPELLINGS = ("0", "Negative")


def encode_label(col: Column | str, trimmed: bool = False) -> Column:
    """Map a raw label to 1 / 0, or NULL when it cannot be encoded.

    The value is stripped of Unicode white space first (unless ``trimmed``),
    then "1" / "Positive" give 1 and "0" / "Negative" give 0.  Anything else,
    "positive" included, gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = c.cast("string") if trimmed else strip_unicode(c.cast("string"))
    return (
        F.when(t.isin(*POSITIVE_SPELLINGS), F.lit(1))
        .when(t.isin(*NEGATIVE_SPELLINGS), F.lit(0))
        .cast("int")
    )


def label_name(col: Column | str) -> Column:
    """Display name of a 0/1 label: positive or negative."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == 1, F.lit("positive")).when(c == 0, F.lit("negative"))
