"""Text cleaning expressions that stay inside whole-stage codegen."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Every character Python's str.isspace() accepts: ASCII white space, the
# information separators U+001C-U+001F, NEL, and the Unicode space
# separators (Zs, Zl, Zp) such as U+00A0 and the ideographic space U+3000.
UNICODE_WHITESPACE = "".join(
    ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace()
)


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; keep case and inner spaces.

    NULL stays NULL and an all-space value becomes the empty string.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def nan_to_null(col: Column | str) -> Column:
    """Turn NaN into NULL; other values pass unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def is_missing(col: Column | str, data_type) -> Column:
    """True for NULL, and for NaN in floating-point columns."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def clean_columns(df, text_columns=(), double_columns=()):
    """Trim the text columns present and null the NaNs of the double columns present."""
    cols = set(df.columns)
    exprs = {c: strip_unicode(c) for c in text_columns if c in cols}
    exprs.update({c: nan_to_null(c) for c in double_columns if c in cols})
    return df.withColumns(exprs) if exprs else df
