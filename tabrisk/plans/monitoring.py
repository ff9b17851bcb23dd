"""Monitoring of deployed models from the score log.

Each job reads the score log (risk_scores) and the training table
(health_records), builds the evaluation set (one row per logged score with a
confirmed label) and aggregates it per model version, month or clinic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.tiers import risk_tier, round_half_even, tier_note
from tabrisk.operators import evaluation as ev
from tabrisk.session import read_table


def _evaluation_set(spark: SparkSession, data_dir: str, record_cols: tuple = ()) -> DataFrame:
    scores = read_table(spark, data_dir, "risk_scores").select(
        "score_id", "record_id", "model_version", "scored_at", "probability")
    records = read_table(spark, data_dir, "health_records")
    return ev.evaluation_set(scores, records, record_cols=record_cols)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts per model version against confirmed labels at 0.5."""
    return ev.confusion_counts(_evaluation_set(spark, data_dir), ["model_version"])


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and positive-class precision, recall and F1 per model version."""
    return ev.classification_metrics(_evaluation_set(spark, data_dir), ["model_version"])


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per model version; ties count one half."""
    from tabrisk.operators.ordering import exact_auc

    return exact_auc(_evaluation_set(spark, data_dir), ["model_version"], "probability", "label")


def threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 per model version at each of its logged probabilities."""
    from tabrisk.operators.ordering import running_totals

    g = ["model_version"]
    counts = _evaluation_set(spark, data_dir).groupBy(*g, F.col("probability").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    totals = counts.groupBy(*g).agg(F.sum("pos").alias("all_pos"), F.sum("neg").alias("all_neg"))
    fn, tn = F.col("before_pos"), F.col("before_neg")
    cut = running_totals(counts, g, "threshold", ["pos", "neg"]).join(totals, g).select(
        *g, "threshold", tn.cast("bigint").alias("tn"), (F.col("all_neg") - tn).cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"), (F.col("all_pos") - fn).cast("bigint").alias("tp"))
    metrics = ev.metric_columns()
    return cut.select("*", *(metrics[m].alias(m) for m in ("precision", "recall", "f1")))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC per model version and month over 1000 probability bins."""
    return ev.monthly_binned_auc(_evaluation_set(spark, data_dir))


def monthly_model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version and scoring month: volume, positives, precision, recall, exact AUC.

    Late-logged rows count in the month they were scored.
    """
    return ev.monthly_monitoring(_evaluation_set(spark, data_dir))


def clinic_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic and model version: confusion counts and F1 at 0.5."""
    df = _evaluation_set(spark, data_dir, record_cols=("clinic_code",))
    conf = ev.confusion_counts(df, ["clinic_code", "model_version"])
    return conf.withColumn("f1", ev.metric_columns()["f1"])


def boundary_errors_review(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Per model version, the n misclassified scores nearest the 0.5 boundary."""
    return ev.boundary_errors(_evaluation_set(spark, data_dir), n=n)


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: n, accuracy, precision, recall, F1, exact AUC and confusion matrix."""
    return ev.metrics_with_auc(_evaluation_set(spark, data_dir), ["model_version"])


def write_json_report(df: DataFrame, path: str) -> str:
    """Write a report as UTF-8 JSON lines (non-ASCII text kept as is) into a new version under
    ``path``; return the folder written.  A rerun supersedes earlier versions."""
    from tabrisk.sources.versioned import new_version

    target = new_version(path)
    df.coalesce(1).write.mode("errorifexists").option("encoding", "UTF-8").json(target)
    return target


def metrics_report_json(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the per-version evaluation report as JSON and return what was written."""
    from tabrisk.session import new_output_dir

    report = metrics_report(spark, data_dir)
    path = write_json_report(report, output or new_output_dir(spark, "metrics_report"))
    return spark.read.schema(report.schema).json(path)


def dedupe_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest score of each record per model version, with its scoring count."""
    return ev.latest_scores(read_table(spark, data_dir, "risk_scores").select(
        "score_id", "record_id", "model_version", "scored_at", "probability"))


def write_latest_scores(spark: SparkSession, log_rows: DataFrame, table_path: str) -> DataFrame:
    """Bring the latest-score table under ``table_path`` up to date with rows of the score log.

    The log rows are kept beside the table, so each record and model version
    that gets rows, however late they come, is worked out anew from all of
    its scores.  Rerunning on the same rows changes nothing.
    """
    from tabrisk.sources.versioned import append_rows, current_rows

    keys = ["record_id", "model_version"]
    rows = log_rows.select("score_id", *keys, "scored_at", "probability")
    append_rows(rows, f"{table_path}/log")
    log = spark.read.parquet(f"{table_path}/log").drop("__loaded")
    append_rows(ev.latest_scores(log.join(rows.select(*keys).distinct(), keys, "left_semi")), f"{table_path}/latest")
    return current_rows(spark, f"{table_path}/latest", keys)


def risk_tier_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier and note for every logged probability; invalid probabilities stay untiered."""
    s = read_table(spark, data_dir, "risk_scores")
    tier = risk_tier("probability")
    return s.select(
        "score_id",
        tier.alias("risk_tier"),
        round_half_even("probability").alias("positive_probability"),
        tier_note(tier).alias("note"),
    )


CALIBRATION_BINS = 10


def score_calibration(spark: SparkSession, data_dir: str, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Calibration of each deployed model version: per equal-width probability bin, the scores,
    their mean probability and the observed positive rate of the confirmed labels."""
    df = _evaluation_set(spark, data_dir)
    b = F.least(F.floor(F.col("probability") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return df.groupBy("model_version", b.alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("scores"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("observed_rate"),
    ).withColumn("gap", F.col("observed_rate") - F.col("mean_probability"))


STABILITY_FLOOR = 1e-6


def score_stability(spark: SparkSession, data_dir: str, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Population stability index of each model version's score distribution per scoring month.

    Scores (repeated log rows collapsed, NULL / NaN dropped) fall in equal-width
    probability bins; each month's bin shares are compared with the version's
    shares over all months: psi = sum (a - e) ln(a / e), shares floored at 1e-6.
    Only (version, month, bin) counts are shuffled.
    """
    from tabrisk.operators.evaluation import utc_month
    from tabrisk.operators.records import one_per_key

    s = one_per_key(read_table(spark, data_dir, "risk_scores").select(
        "score_id", "model_version", "scored_at", "probability"), "score_id") \
        .filter(F.col("probability").isNotNull() & ~F.isnan("probability"))
    b = F.least(F.greatest(F.floor(F.col("probability") * F.lit(bins)), F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = s.groupBy("model_version", utc_month("scored_at").alias("month"), b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window

    month_tot = F.sum("n").over(Window.partitionBy("model_version", "month"))
    overall = counts.groupBy("model_version", "bin").agg(F.sum("n").alias("nb"))
    overall = overall.withColumn("e", F.col("nb") / F.sum("nb").over(Window.partitionBy("model_version")))
    months = counts.select("model_version", "month").distinct()
    # Every (version, month) gets every bin the version uses, with a zero count where empty.
    grid = months.join(overall.select("model_version", "bin", "e"), "model_version")
    filled = grid.join(counts, ["model_version", "month", "bin"], "left").fillna(0, subset=["n"])
    shares = filled.withColumn("a", F.col("n") / month_tot)
    a = F.greatest(F.col("a"), F.lit(STABILITY_FLOOR))
    e = F.greatest(F.col("e"), F.lit(STABILITY_FLOOR))
    return shares.groupBy("model_version", "month").agg(
        F.sum("n").cast("bigint").alias("scores"),
        F.sum((a - e) * F.log(a / e)).alias("psi"),
    )


def clinic_score_stability(spark: SparkSession, data_dir: str, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Population stability index of each clinic's score distribution against its model version's.

    Logged scores (repeated rows collapsed, NULL / NaN dropped) are joined to
    the scored record's clinic; per model version, each clinic's bin shares
    are compared with the version's shares over all clinics, floored at 1e-6.
    A high index points to a clinic whose intake differs from the rest.
    Only (version, clinic, bin) counts are shuffled after the join.
    """
    from pyspark.sql import Window

    from tabrisk.operators.records import one_per_key

    s = one_per_key(read_table(spark, data_dir, "risk_scores").select(
        "score_id", "record_id", "model_version", "probability"), "score_id") \
        .filter(F.col("probability").isNotNull() & ~F.isnan("probability"))
    clinics = one_per_key(read_table(spark, data_dir, "health_records").select("record_id", "clinic_code"), "record_id")
    b = F.least(F.greatest(F.floor(F.col("probability") * F.lit(bins)), F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = s.join(clinics, "record_id").groupBy("model_version", "clinic_code", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    overall = counts.groupBy("model_version", "bin").agg(F.sum("n").alias("nb"))
    overall = overall.withColumn("e", F.col("nb") / F.sum("nb").over(Window.partitionBy("model_version")))
    pairs = counts.select("model_version", "clinic_code").distinct()
    grid = pairs.join(overall.select("model_version", "bin", "e"), "model_version")
    filled = grid.join(counts, ["model_version", "clinic_code", "bin"], "left").fillna(0, subset=["n"])
    shares = filled.withColumn("a", F.col("n") / F.sum("n").over(Window.partitionBy("model_version", "clinic_code")))
    a = F.greatest(F.col("a"), F.lit(STABILITY_FLOOR))
    e = F.greatest(F.col("e"), F.lit(STABILITY_FLOOR))
    return shares.groupBy("clinic_code", "model_version").agg(
        F.sum("n").cast("bigint").alias("scores"),
        F.sum((a - e) * F.log(a / e)).alias("psi"),
    )
