"""Linear risk models stored as term tables, scored as plain column expressions.

A model is a set of terms (one per encoded feature): how to fill and scale
a numeric input or which level of a categorical input it tests, and its
weight.  The term table of a model is fixed and small, so it is read once
on the driver (with a size guard) and compiled into a single expression
z = intercept + sum(weight * x); Catalyst folds the constants and the whole
scoring stays inside whole-stage codegen with no join or shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.text import strip_unicode
from tabrisk.functions.tiers import sigmoid
from tabrisk.session import collect_bounded

# Term tables larger than this are not compiled into expressions.
MAX_TERMS = 50_000

# Format tag of int8 weight artifacts.
INT8_FORMAT = "risk_logistic_int8_v1"


@dataclass
class Term:
    position: int
    feature: str
    source_column: str
    level: str | None
    fill_level: str | None
    fill_number: float | None
    center: float | None
    spread: float | None
    weight: float


@dataclass
class LinearModel:
    model_id: int
    family: str
    intercept: float | None
    terms: list[Term] = field(default_factory=list)


def load_models(model_terms: DataFrame, family: str | None = None) -> dict[int, LinearModel]:
    """Read a term table into models keyed by model_id, terms in position order."""
    df = model_terms.filter(F.col("family") == family) if family else model_terms
    rows = collect_bounded(df.dropDuplicates(["model_id", "position"]), MAX_TERMS, "model terms")
    models: dict[int, LinearModel] = {}
    for r in sorted(rows, key=lambda r: (r["model_id"], r["position"])):
        m = models.setdefault(r["model_id"], LinearModel(r["model_id"], r["family"], r["intercept"]))
        m.terms.append(Term(r["position"], r["feature"], r["source_column"], r["level"], r["fill_level"],
                            r["fill_number"], r["center"], r["spread"], float(r["weight"])))
    return models


def load_model(model_terms: DataFrame, model_id: int) -> LinearModel:
    models = load_models(model_terms.filter(F.col("model_id") == model_id))
    if model_id not in models:
        raise KeyError(f"model {model_id} not found in the term table")
    return models[model_id]


def term_value(t: Term, trim: bool = True) -> Column:
    """The encoded value x of one term for the current row.

    The kind follows the feature name's prefix.  num__: NULL or NaN becomes
    fill_number, then (value - center) / spread.  cat__: text is trimmed,
    NULL becomes fill_level, x = 1 on an exact (case-sensitive) level match,
    else 0 (a term without a level never matches).  A term with no center
    is not centred, one with no (or a zero) spread is not scaled, and a
    missing input without a fill value contributes x = 0.
    """
    src = F.col(t.source_column)
    if not t.feature.startswith("cat__"):
        center = float(t.center) if t.center is not None else 0.0
        spread = float(t.spread) if t.spread not in (None, 0.0) else 1.0
        v = src.cast("double")
        x = (v - F.lit(center)) / F.lit(spread)
        fill = F.lit((float(t.fill_number) - center) / spread) if t.fill_number is not None else F.lit(0.0)
        return F.when(v.isNull() | F.isnan(v), fill).otherwise(x)
    s = strip_unicode(src.cast("string")) if trim else src.cast("string")
    filled = F.coalesce(s, F.lit(t.fill_level))
    return F.when(filled == F.lit(t.level), F.lit(1.0)).otherwise(F.lit(0.0))


def logit(model: LinearModel, weights: list[float] | None = None, intercept: float | None = None) -> Column:
    """intercept + sum(weight_i * x_i) with the model's terms (or replacement weights)."""
    ws = weights if weights is not None else [t.weight for t in model.terms]
    if len(ws) != len(model.terms):
        raise ValueError(f"model {model.model_id}: {len(ws)} weights for {len(model.terms)} terms")
    b = model.intercept if intercept is None else intercept
    z = F.lit(float(b if b is not None else 0.0))
    for w, t in zip(ws, model.terms):
        z = z + F.lit(float(w)) * term_value(t)
    return z


def probability(model: LinearModel, weights=None, intercept=None) -> Column:
    if model.family != "logistic" and weights is None:
        raise TypeError(f"model {model.model_id} of family {model.family} is not a linear model")
    return sigmoid(logit(model, weights, intercept))


def dequantize(weights_int8, scale: float) -> list[float]:
    """Int8 weights times the scale, in single precision."""
    q = np.asarray(list(weights_int8), dtype=np.float32)
    return [float(v) for v in (q * np.float32(scale))]


def quantize_terms(model_terms: DataFrame) -> DataFrame:
    """Symmetric int8 weights per logistic model, one scale per model.

    Weights are cast to single precision; scale = max|w| / 127 (1 when all
    are zero); q = w / scale rounded half to even and clipped to +-127.
    Forest models produce no rows.  A per-model maximum joined back keeps it
    a grouped aggregation rather than a driver loop.
    """
    lin = model_terms.dropDuplicates(["model_id", "position"]).filter(F.col("family") == "logistic")
    w32 = F.col("weight").cast("float")
    scale = (
        lin.groupBy("model_id")
        .agg(F.max(F.abs(w32)).alias("__max"))
        .select("model_id", F.when(F.col("__max") > 0, (F.col("__max") / F.lit(127.0)).cast("float"))
                .otherwise(F.lit(1.0).cast("float")).alias("__scale"))
    )
    q = F.rint((w32 / F.col("__scale")).cast("float"))
    return lin.join(F.broadcast(scale), "model_id").select(
        "model_id", "position", "feature",
        F.least(F.greatest(q, F.lit(-127.0)), F.lit(127.0)).cast("tinyint").alias("weight_int8"),
        F.col("__scale").cast("double").alias("weight_scale"),
        "intercept",
    )


def require_linear(model_terms: DataFrame, model_id: int) -> None:
    """Raise TypeError when the model is not a logistic (linear) model."""
    fams = {r["family"] for r in model_terms.filter(F.col("model_id") == model_id).select("family").distinct().collect()}
    if not fams:
        raise KeyError(f"model {model_id} not found")
    if fams != {"logistic"}:
        raise TypeError(f"model {model_id} is a {', '.join(sorted(fams))} model; only logistic models can be quantized")


def check_artifacts(artifacts: DataFrame, model_terms: DataFrame) -> DataFrame:
    """Validate int8 artifacts: known format tag and one weight per model term."""
    n_terms = model_terms.dropDuplicates(["model_id", "position"]).groupBy("model_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_terms"))
    valid = F.coalesce(F.col("format") == F.lit(INT8_FORMAT), F.lit(False))
    a = artifacts.join(F.broadcast(n_terms), on="model_id", how="left")
    nt = F.coalesce(F.col("n_terms"), F.lit(0)).cast("bigint")
    nw = F.size("weights_int8").cast("int")
    return a.select(
        "artifact_id", "model_id", "format", valid.alias("valid"), nw.alias("n_weights"), nt.alias("n_terms"),
        (valid & (nw == nt) & (nt > 0)).alias("usable"),
        F.when(~valid, F.concat(F.lit("unknown format tag: "), F.coalesce(F.col("format"), F.lit("NULL"))))
        .when(nt == 0, F.lit("no model terms for the artifact's model"))
        .when(nw != nt, F.concat(F.lit("weight count "), nw.cast("string"), F.lit(" differs from term count "), nt.cast("string")))
        .alias("reason"),
        "weight_scale", "weights_int8", "intercept",
    )


def score_many(df: DataFrame, keep: list[str], scorers: list[tuple[int, Column]], key_name: str) -> DataFrame:
    """One output row per input row and scorer from a single scan.

    Each scorer is (key, probability expression); the expressions are put in
    an array of structs and exploded, so no join between rows and models is
    needed.
    """
    arr = F.array(*[F.struct(F.lit(k).alias("k"), p.alias("p")) for k, p in scorers])
    return df.select(*keep, F.explode(arr).alias("__s")).select(
        F.col("__s.k").alias(key_name), *keep, F.col("__s.p").alias("probability"))
