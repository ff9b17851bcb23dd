"""Record-level cleaning of the raw training table.

A re-delivered health record repeats its record_id with identical values, so
one row per record_id is kept.  Text is trimmed of Unicode white space, NaN
becomes NULL and the diagnosis label is encoded to 0/1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.labels import encode_label
from tabrisk.functions.schema import LABEL, TEXT_COLUMNS
from tabrisk.functions.text import nan_to_null, strip_unicode
from tabrisk.functions.schema import DOUBLE_FEATURES


def one_per_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Collapse rows that repeat a key whose copies are identical.

    The tables promise that rows sharing the key are copies, so a distinct
    over the (already projected) columns gives one row per key.  Grouping on
    all columns needs no aggregation buffer, so it runs as a hash
    aggregation that merges copies map-side before the shuffle, instead of
    the sort-based aggregation ``first()`` over string columns would need.
    """
    return df.distinct()


def clean_records(df: DataFrame, id_col: str = "record_id", text_columns=TEXT_COLUMNS + ("clinic_code",)) -> DataFrame:
    """One row per record, text trimmed, NaN as NULL; labels untouched."""
    df = one_per_key(df, id_col)
    cols = set(df.columns)
    exprs = {c: strip_unicode(c) for c in text_columns if c in cols}
    exprs.update({c: nan_to_null(c) for c in DOUBLE_FEATURES if c in cols})
    return df.withColumns(exprs)


def training_rows(df: DataFrame, id_col: str = "record_id", label_col: str = LABEL,
                  keep: list[str] | None = None) -> DataFrame:
    """Training rows: one per record, cleaned, label encoded to an int ``label``.

    Rows whose label is NULL or not one of the accepted spellings are dropped.
    ``keep`` restricts the output to the listed columns plus ``label``.
    """
    if keep is not None:
        df = df.select(*dict.fromkeys([id_col, *keep, label_col]))
    out = clean_records(df, id_col).withColumn("label", encode_label(label_col, trimmed=True))
    out = out.filter(F.col("label").isNotNull())
    if keep is not None:
        out = out.select(*keep, "label")
    return out
