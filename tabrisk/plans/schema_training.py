"""Train a logistic model on any table, taking the features from its schema.

Numbers are numeric features and everything else is categorical, unless it
has too many distinct values to be encoded.  The saved pipeline knows its own
columns, so scoring needs no list of them.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.text import nan_to_null, strip_unicode
from tabrisk.operators import training as tr
from tabrisk.operators.features import align_input, category_counts, infer_feature_columns
from tabrisk.session import stored
from tabrisk.sources.versioned import new_version

log = logging.getLogger(__name__)

MAX_LEVELS = 500


def feature_roles(df: DataFrame, exclude: list[str], max_levels: int = MAX_LEVELS) -> list[tuple[str, str]]:
    """Each column's role: numeric, categorical or, with more distinct values than ``max_levels``, left out."""
    numeric, categorical = infer_feature_columns(df, exclude)
    levels = {}
    if categorical:
        counts = category_counts(df, categorical).groupBy("column_name").agg(F.count("level").alias("n"))
        levels = {r.column_name: r.n for r in counts.collect()}
    roles = {c: "numeric" for c in numeric} | {c: "categorical" if levels.get(c, 0) <= max_levels else "left out" for c in categorical}
    return sorted(roles.items())


def train_on_table(df: DataFrame, output: str, label: str = "label", id_col: str | None = None, max_levels: int = MAX_LEVELS,
                   C: float = 1.0, tol: float = 1e-10) -> str:
    """Fit and save the balanced logistic pipeline on every feature that the table has; returns the folder written.

    ``label`` is 0 or 1.  The folder holds the pipeline in ``model`` and each
    column's role in ``features``.  Features are taken in the order of their
    names, so the order of columns plays no part.
    """
    spark = df.sparkSession
    exclude = [label, *([id_col] if id_col else [])]
    numeric, categorical = infer_feature_columns(df, exclude)
    floats = [c for c, kind in df.dtypes if c in numeric and kind in ("double", "float")]
    rows = df.withColumns({c: nan_to_null(c) for c in floats} | {c: strip_unicode(F.col(c).cast("string")) for c in categorical})
    rows = stored(rows.withColumnRenamed(label, "label"), "table-training-rows")
    roles = feature_roles(rows, ["label", *exclude], max_levels)
    for column, role in roles:
        log.info("feature %s: %s", column, role)
    used = {kind: [c for c, role in roles if role == kind] for kind in ("numeric", "categorical")}
    encoder = tr.RiskPreprocessor(numericCols=used["numeric"], categoricalCols=used["categorical"]).fit(rows)
    encoded = encoder.transform(rows).select("label", tr.ENCODED_COL)
    model = tr.BalancedLogisticRegression(C=C, tol=tol, featuresCol=tr.ENCODED_COL).fit(encoded)
    target = new_version(output)
    PipelineModel(stages=[encoder, model]).write().save(f"{target}/model")
    spark.createDataFrame(roles, "column string, role string").coalesce(1).write.json(f"{target}/features")
    return target


def score_table(df: DataFrame, trained: str, id_col: str) -> DataFrame:
    """``id_col`` and ``probability`` by a pipeline of ``train_on_table``.

    Missing feature columns are an error that names all of them; other
    columns change nothing.
    """
    model = PipelineModel.load(f"{trained}/model")
    encoder = model.stages[0]
    given = align_input(df, [*encoder.getOrDefault("numericCols"), *encoder.getOrDefault("categoricalCols")], id_col)
    return tr.positive_probability(model.transform(given)).select(id_col, F.col("p").alias("probability"))
