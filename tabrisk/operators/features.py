"""Feature preparation fitted on training rows: impute, standardize, one-hot.

Fitting is two aggregations over the training rows (one pass for every
numeric statistic, one grouped count of categorical levels); only those
statistics reach the driver.  The fitted state is a small JSON-serializable
dict, and transforming is a single ``select`` of literal-folded expressions,
so it stays in whole-stage codegen and needs no shuffle.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tabrisk.session import collect_bounded

# Largest vocabulary accepted for one categorical column.
MAX_LEVELS = 10_000


def infer_feature_columns(df: DataFrame, exclude=("record_id", "label", "diabetes")) -> tuple[list[str], list[str]]:
    """Split a table's columns into numeric and categorical features by their type.

    Numbers (booleans excluded) are numeric; every other type is categorical.
    Identifier and label columns in ``exclude`` are left out; order is kept.
    """
    from pyspark.sql.types import NumericType

    numeric, categorical = [], []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        (numeric if isinstance(f.dataType, NumericType) else categorical).append(f.name)
    return numeric, categorical


def align_input(df: DataFrame, features, id_col: str | None = None) -> DataFrame:
    """Scoring input in training order: fail on missing features, drop the label and extras."""
    missing = [c for c in features if c not in df.columns]
    if missing:
        raise ValueError(f"scoring input lacks feature columns: {', '.join(missing)}")
    return df.select(*([id_col] if id_col else []), *features)


def fit_numeric(df: DataFrame, columns=NUMERIC_FEATURES) -> list[dict]:
    """Median fill value and the mean / population deviation of the filled column.

    One aggregation computes, per column, the non-missing count, the mean and
    the population variance of present values, and ``exact_median`` the
    exact median (mean of the middle two for an even count); the statistics
    of the filled column follow by adding (n - present) copies of the median.  A column
    with no values is dropped; a zero deviation is replaced by 1.
    """
    from tabrisk.operators.ordering import exact_median

    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}|p"), F.avg(v).alias(f"{c}|avg"), F.var_pop(v).alias(f"{c}|var")]
    row = df.agg(*aggs).first().asDict()
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, v)")
    medians = {r["column_name"]: r["median"] for r in exact_median(long, ["column_name"], "v").collect()}
    n = row["__n"]
    out = []
    for c in columns:
        p = row[f"{c}|p"]
        if not p:
            continue
        med, mean_a, var_a = medians[c], row[f"{c}|avg"], row[f"{c}|var"] or 0.0
        m = n - p
        mean = (p * mean_a + m * med) / n
        m2 = var_a * p + (med - mean_a) ** 2 * p * m / n
        sd = math.sqrt(max(m2 / n, 0.0))
        out.append({
            "column": c, "non_missing": p, "filled": m, "fill_value": med,
            "center": mean, "spread": sd if sd > 0 else 1.0,
        })
    return out


def category_counts(df: DataFrame, columns=CATEGORICAL_FEATURES) -> DataFrame:
    """Rows per (column, level), NULL level included, from one unpivot and one grouped count."""
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, level)")
    return long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"))


def fit_categorical(df: DataFrame, columns=CATEGORICAL_FEATURES) -> list[dict]:
    """Mode fill level and the sorted one-hot vocabulary of each categorical column.

    The mode is the most frequent non-NULL level, ties to the smallest by code
    point.  Levels are sorted by code point; a two-level column drops the
    first level, any other keeps all.
    """
    rows = collect_bounded(category_counts(df, columns), MAX_LEVELS * max(1, len(columns)), "category levels")
    by_col: dict[str, dict] = {c: {} for c in columns}
    for r in rows:
        by_col[r["column_name"]][r["level"]] = r["rows"]
    out = []
    for c in columns:
        counts = by_col[c]
        nulls = counts.pop(None, 0)
        if not counts:
            continue
        mode = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        levels = sorted(counts)
        kept = levels[1:] if len(levels) == 2 else levels
        filled_counts = {lv: counts[lv] + (nulls if lv == mode else 0) for lv in levels}
        out.append({
            "column": c, "fill_level": mode, "fill_count": counts[mode], "filled": nulls,
            "levels": [{"level": lv, "rows": filled_counts[lv]} for lv in kept],
        })
    return out


def fit_preprocessing(df: DataFrame, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES) -> dict:
    """Fitted state of the whole preprocessing: numeric block, then categorical block."""
    return {"numeric": fit_numeric(df, numeric), "categorical": fit_categorical(df, categorical)}


def encoded_names(state: dict) -> list[str]:
    """Encoded feature names in matrix order: num__column, then cat__column_level."""
    names = [f"num__{s['column']}" for s in state["numeric"]]
    for s in state["categorical"]:
        names += [f"cat__{s['column']}_{lv['level']}" for lv in s["levels"]]
    return names


def encoded_columns(state: dict, nan_as_missing: bool = True) -> list[tuple[str, Column]]:
    """(name, expression) per encoded feature, fitted values folded in as literals.

    Numerics: NULL (and NaN) becomes the median, then (x - center) / spread.
    Categoricals: NULL becomes the mode, then 1.0 on an exact level match,
    0.0 otherwise, so unseen levels give zeros on every column.
    """
    out = []
    for s in state["numeric"]:
        v = F.col(s["column"]).cast("double")
        missing = v.isNull() | F.isnan(v) if nan_as_missing else v.isNull()
        filled = F.when(missing, F.lit(s["fill_value"])).otherwise(v)
        out.append((f"num__{s['column']}", (filled - F.lit(s["center"])) / F.lit(s["spread"])))
    for s in state["categorical"]:
        filled = F.coalesce(F.col(s["column"]).cast("string"), F.lit(s["fill_level"]))
        for lv in s["levels"]:
            out.append((f"cat__{s['column']}_{lv['level']}",
                        F.when(filled == F.lit(lv["level"]), F.lit(1.0)).otherwise(F.lit(0.0))))
    return out


# Above this many levels a column's one-hot part is one expression over the list of levels.
WIDE_LEVELS = 32


def _one_hot(filled: Column, levels: list[str]) -> Column:
    return F.transform(F.array(*map(F.lit, levels)), lambda level: (level == filled).cast("double"))


def encoded_array(state: dict) -> Column:
    """All encoded features of a row as one array; its size in the plan does not grow with wide vocabularies."""
    parts = [F.array(*[e for _, e in encoded_columns({**state, "categorical": []})])] if state["numeric"] else []
    for s in state["categorical"]:
        if len(s["levels"]) > WIDE_LEVELS:
            parts.append(_one_hot(F.coalesce(F.col(s["column"]).cast("string"), F.lit(s["fill_level"])), [lv["level"] for lv in s["levels"]]))
        else:
            parts.append(F.array(*[e for _, e in encoded_columns({"numeric": [], "categorical": [s]})]))
    return F.concat(*parts)


def slot(i: int) -> str:
    """Column name of the i-th (0-based) encoded feature in a wide matrix.

    Encoded names such as cat__gender_Female and cat__gender_female differ
    only in case, which Spark's case-insensitive resolution would confuse, so
    wide matrices use positional column names and keep the names as data.
    """
    return f"__f{i}"


def encode(df: DataFrame, state: dict, keep: list[str] = ()) -> DataFrame:
    """Wide encoded matrix: the ``keep`` columns, then slot(i) per encoded feature."""
    return df.select(*keep, *[e.alias(slot(i)) for i, (_, e) in enumerate(encoded_columns(state))])


def encode_long(df: DataFrame, state: dict, id_col: str = "record_id", extra: list[str] = ()) -> DataFrame:
    """Long form: one row per record and encoded feature (id, feature, value)."""
    cols = encoded_columns(state)
    wide = df.select(id_col, *extra, *[e.alias(f"f{i}") for i, (_, e) in enumerate(cols)])
    stack = ", ".join(f"'{n.replace(chr(39), chr(39) * 2)}', f{i}" for i, (n, _) in enumerate(cols))
    return wide.selectExpr(id_col, *extra, f"stack({len(cols)}, {stack}) AS (feature, value)")


def state_to_json(state: dict) -> str:
    return json.dumps(state, sort_keys=True)


def state_from_json(text: str) -> dict:
    return json.loads(text)
