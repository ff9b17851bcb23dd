"""Evaluation of scored, labelled rows: confusion counts, metrics, AUC, error review.

Every metric is an aggregate over a scored table with ``label`` (0/1) and a
probability column, so it runs as one partial-then-final aggregation per
group; hot groups are merged map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.labels import encode_label
from tabrisk.functions.tiers import predicted_label
from tabrisk.operators.ordering import binned_auc, exact_auc
from tabrisk.operators.records import one_per_key


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def evaluation_set(scores: DataFrame, records: DataFrame, threshold: float = 0.5,
                   record_cols: tuple = ()) -> DataFrame:
    """Logged scores joined to confirmed labels.

    Repeated score_id rows collapse to one, NULL / NaN probabilities are
    dropped, each record contributes one label (trimmed "1"/"Positive" = 1,
    "0"/"Negative" = 0; other labels drop the row), and ``predicted`` is 1 at
    probability >= threshold.
    """
    s = one_per_key(scores, "score_id").filter(F.col("probability").isNotNull() & ~F.isnan("probability"))
    r = (
        records.select("record_id", *record_cols, encode_label("diabetes").alias("label"))
        .filter(F.col("label").isNotNull())
    )
    # Grouping by the join key alone lets the join reuse the shuffle; text columns would need a sort for it.
    r = one_per_key(r, "record_id") if record_cols else r.groupBy("record_id").agg(F.max("label").alias("label"))
    return s.join(r, on="record_id", how="inner").withColumn("predicted", predicted_label("probability", threshold))


def confusion_counts(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """tn, fp, fn, tp per group from ``label`` and ``predicted``."""
    lab, pred = F.col("label"), F.col("predicted")
    return df.groupBy(*group_cols).agg(
        F.count_if((lab == 0) & (pred == 0)).cast("bigint").alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).cast("bigint").alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).cast("bigint").alias("fn"),
        F.count_if((lab == 1) & (pred == 1)).cast("bigint").alias("tp"),
    )


def metric_columns() -> dict:
    """accuracy, precision, recall, f1 over tn/fp/fn/tp columns; 0 on a zero denominator."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    return {
        "n": n.cast("bigint"),
        "accuracy": _ratio(tp + tn, n),
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
    }


def classification_metrics(df: DataFrame, group_cols: list[str]) -> DataFrame:
    m = metric_columns()
    return confusion_counts(df, group_cols).select(*group_cols, *[v.alias(k) for k, v in m.items()])


def metrics_with_auc(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Metrics, exact AUC and the 2x2 confusion matrix per group."""
    conf = confusion_counts(df, group_cols)
    auc = exact_auc(df, group_cols, "probability", "label").select(*group_cols, "roc_auc")
    m = metric_columns()
    return conf.join(auc, on=group_cols, how="left").select(
        *group_cols,
        *[v.alias(k) for k, v in m.items()],
        "roc_auc",
        F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion"),
    )


def utc_month(ts: str) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def utc_day(ts: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def monthly_monitoring(df: DataFrame) -> DataFrame:
    """Per model_version and UTC month of scored_at: volume, positives, precision, recall, AUC."""
    g = ["model_version", "month"]
    withm = df.withColumn("month", utc_month("scored_at"))
    conf = confusion_counts(withm, g)
    auc = exact_auc(withm, g, "probability", "label").select(*g, "roc_auc")
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return conf.join(auc, on=g, how="left").select(
        *g,
        (tn + fp + fn + tp).cast("bigint").alias("scores"),
        (fn + tp).cast("bigint").alias("positives"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        "roc_auc",
    )


def monthly_binned_auc(df: DataFrame, n_bins: int = 1000) -> DataFrame:
    """Approximate AUC per model_version and month over equal-width probability bins."""
    withm = df.withColumn("month", utc_month("scored_at"))
    out = binned_auc(withm, ["model_version", "month"], "probability", "label", n_bins=n_bins)
    return out.filter((F.col("positives") > 0) & (F.col("negatives") > 0))


def boundary_errors(df: DataFrame, n: int = 50, group_cols: tuple = ("model_version",)) -> DataFrame:
    """The n misclassified rows per group closest to the 0.5 boundary, ties by score_id.

    A top-n per group: the window sorts only the misclassified rows of a group
    and Spark keeps at most n per group in the rank-limit of the plan.
    """
    wrong = df.filter(F.col("predicted") != F.col("label")).withColumn(
        "__distance", F.abs(F.col("probability") - F.lit(0.5))
    )
    w = Window.partitionBy(*group_cols).orderBy("__distance", "score_id")
    return (
        wrong.withColumn("review_rank", F.row_number().over(w))
        .filter(F.col("review_rank") <= n)
        .select(*group_cols, F.col("review_rank").cast("int"), "score_id", "record_id", "probability",
                F.col("label").cast("int"))
    )


def latest_scores(scores: DataFrame) -> DataFrame:
    """One row per record and model version: the latest score, ties to the larger score_id.

    Uses a max over a struct instead of a window, so the aggregation is
    partial map-side and a frequently scored record never sorts in one task.
    """
    s = one_per_key(scores, "score_id")
    best = F.max(F.struct("scored_at", "score_id", "probability"))
    return (
        s.groupBy("record_id", "model_version")
        .agg(best.alias("__best"), F.count(F.lit(1)).alias("times_scored"))
        .select(
            "record_id", "model_version",
            F.col("__best.score_id").alias("score_id"),
            F.col("__best.scored_at").alias("scored_at"),
            F.col("__best.probability").alias("probability"),
            F.col("times_scored").cast("bigint"),
        )
    )
