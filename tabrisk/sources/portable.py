"""Linear models as single JSON files that hold all that scoring needs.

A file has the int8 weights and their scale, the intercept, and per term the
input column with its fill value, centre and spread, or its level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.text import strip_unicode
from tabrisk.functions.tiers import sigmoid
from tabrisk.operators.linear import MAX_TERMS, dequantize, quantize_terms, require_linear
from tabrisk.session import collect_bounded
from tabrisk.sources.delimited import require_path
from tabrisk.sources.versioned import new_version

PORTABLE_FORMAT = "risk_linear_int8_with_inputs_v1"
TERM_FIELDS = ("position", "weight_int8", "feature", "source_column", "level", "fill_level", "fill_number", "center", "spread")
PORTABLE_SCHEMA = ("format string, model bigint, weight_scale double, intercept double, terms array<struct<position: int, weight_int8: tinyint, "
                   "feature: string, source_column: string, level: string, fill_level: string, fill_number: double, center: double, spread: double>>")


def write_portable_models(model_terms: DataFrame, path: str, model_id: int | None = None) -> str:
    """Write every logistic model, or the given one, as a UTF-8 JSON file; returns the folder written.

    Other models are left out; naming one is an error.
    """
    if model_id is not None:
        require_linear(model_terms, model_id)
        model_terms = model_terms.where(F.col("model_id") == model_id)
    terms = model_terms.dropDuplicates(["model_id", "position"]).drop("weight", "intercept", "feature")
    coded = quantize_terms(model_terms).join(terms, ["model_id", "position"])
    files = coded.groupBy(F.col("model_id").alias("model"), "weight_scale", "intercept").agg(F.array_sort(F.collect_list(F.struct(*TERM_FIELDS))).alias("terms"))
    text = F.to_json(F.struct(F.lit(PORTABLE_FORMAT).alias("format"), "model", "weight_scale", "intercept", "terms"))
    target = new_version(path)
    files.select(text.alias("value"), F.col("model").alias("model_id")).write.partitionBy("model_id").text(target)
    return target


def portable_probability(model) -> Column:
    """Probability by one model file; NULL where a number that the row needs is missing in the model.

    An input that is NULL or NaN takes the term's fill value.
    """
    z = F.lit(model.intercept).cast("double")
    for term, weight in zip(model.terms, dequantize([t.weight_int8 for t in model.terms], model.weight_scale)):
        source = F.col(f"`{term.source_column}`")
        if term.feature.startswith("cat__"):
            level = F.coalesce(strip_unicode(source.cast("string")), F.lit(term.fill_level))
            x = F.coalesce((level == F.lit(term.level)).cast("double"), F.lit(0.0))
        else:
            value = F.coalesce(F.nanvl(source.cast("double"), F.lit(None).cast("double")), F.lit(term.fill_number).cast("double"))
            x = F.try_divide(value - F.lit(term.center).cast("double"), F.lit(term.spread).cast("double"))
        z = z + F.lit(weight) * x
    return sigmoid(z)


def load_portable_models(spark: SparkSession, path: str) -> dict[int, Column]:
    """Probability expression of every model file under ``path``; an unknown format tag is an error."""
    require_path(spark, path)
    models = collect_bounded(spark.read.schema(PORTABLE_SCHEMA).option("multiLine", True).json(path), MAX_TERMS, "model files")
    unknown = sorted({repr(m.format) for m in models if m.format != PORTABLE_FORMAT})
    if unknown:
        raise ValueError(f"unknown format tag of model file: {', '.join(unknown)}")
    return {m.model: portable_probability(m) for m in models}
