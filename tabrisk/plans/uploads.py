"""Batch scoring of uploaded files and the upload quality checks.

Uploaded files arrive parsed as upload_rows (one row per data line) with a
catalogue in uploads.  Scoring compiles the stored model into column
expressions, so each job is one scan of upload_rows; per-upload outputs are
written as one CSV (with byte-order mark) per upload.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabrisk.functions.schema import RAW_FEATURES
from tabrisk.functions.tiers import predicted_label, risk_tier, round_half_even, tier_note
from tabrisk.operators import linear
from tabrisk.operators.quality import row_problems
from tabrisk.operators.records import clean_records
from tabrisk.plans.scoring import DEFAULT_MODEL_ID, artifact_for_scoring
from tabrisk.session import new_output_dir, read_table, stored
from tabrisk.sources.delimited import read_written_csv, with_bom_header, write_csv_per_key, write_empty_csv
from tabrisk.sources.routing import route_uploads
from tabrisk.sources.versioned import new_version

log = logging.getLogger(__name__)

PREVIEW_ROWS = 30


def _rows(spark, data_dir):
    return read_table(spark, data_dir, "upload_rows")


def tier_columns(prob) -> list:
    tier = risk_tier(prob)
    return [tier.alias("risk_tier"), round_half_even(prob).alias("positive_probability"), tier_note(tier).alias("note")]


def score_uploads(rows: DataFrame, model: linear.LinearModel) -> DataFrame:
    """upload_id, sample_no (= row_no), tier, rounded probability and note for every row."""
    p = linear.probability(model)
    return rows.select("upload_id", F.col("row_no").alias("sample_no"), *tier_columns(p))


def score_upload_batch(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Every uploaded row scored into a risk tier with the stored logistic model."""
    model = linear.load_model(read_table(spark, data_dir, "model_terms"), model_id)
    return score_uploads(_rows(spark, data_dir), model)


def write_results(spark: SparkSession, results: DataFrame, path: str, uploads: DataFrame | None = None) -> DataFrame:
    """Write one result CSV per upload and report each file's folder, rows, and rows per high and watch tier.

    Those of ``uploads`` (upload_id) without rows get a file with only the header.
    """
    path = write_csv_per_key(results, path, "upload_id", order_col="sample_no")
    written = read_written_csv(spark, path, results.columns).withColumn("upload_id", F.col("upload_id").cast("bigint"))
    report = written.groupBy("upload_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_written"),
        *(F.count_if(F.col("risk_tier") == t).cast("bigint").alias(f"{t}_rows") for t in ("high", "watch")))
    if uploads is not None:
        counts = [c for c in report.columns if c != "upload_id"]
        report = stored(uploads.join(report, "upload_id", "left").fillna(0, subset=counts), "upload-report")
        write_empty_csv(report.where("rows_written = 0").select("upload_id"), path, [c for c in results.columns if c != "upload_id"])
    return report.withColumn("path", F.concat(F.lit(path + "/upload_id="), F.col("upload_id")))


def log_files(report: DataFrame) -> None:
    """Log path and row count of every written file (one per upload)."""
    for r in report.select("path", "rows_written").toLocalIterator():
        log.info("wrote %s (%d rows)", r["path"], r["rows_written"])


def run_upload_batch(spark: SparkSession, data_dir: str, output: str, model_id: int = DEFAULT_MODEL_ID,
                     artifact_id: int | None = None) -> DataFrame:
    """The batch scoring job: load the model (a missing one is an error), score, write, report.

    With ``artifact_id`` the rows are scored with that int8 artifact instead.
    """
    results = (score_upload_batch(spark, data_dir, model_id) if artifact_id is None
               else score_upload_batch_int8(spark, data_dir, artifact_id))
    report = write_results(spark, results, output)
    log_files(report)
    return report


def deliver_upload_results(spark: SparkSession, data_dir: str, output: str | None = None, model_id: int = DEFAULT_MODEL_ID,
                           artifact_id: int = 1) -> DataFrame:
    """Score every accepted upload with float and with int8 weights, write both results and the rejected list.

    Result files go to ``float`` and ``int8`` under ``output``, the uploads that
    no reader accepts to ``rejected``.  Returns one row per upload with the
    rows written and the tiers found in each file.
    """
    output = output or new_output_dir(spark, "upload_delivery")
    routed = route_uploads(read_table(spark, data_dir, "uploads")).select("upload_id", "accepted", "reason")
    accepted = routed.filter("accepted").select("upload_id")
    scored = {"float": score_upload_batch(spark, data_dir, model_id),
              "int8": score_upload_batch_int8(spark, data_dir, artifact_id).drop("predicted_label")}
    reports = {kind: write_results(spark, rows.join(accepted, "upload_id", "left_semi"), f"{output}/{kind}", accepted) for kind, rows in scored.items()}
    for report in reports.values():
        log_files(report)
    plain, coded = reports["float"], reports["int8"]
    with_bom_header(routed.filter(~F.col("accepted")).select("upload_id", "reason")).write.option("header", True).csv(new_version(f"{output}/rejected"))
    coded = coded.select("upload_id", F.col("high_rows").alias("int8_high_rows"), F.col("watch_rows").alias("int8_watch_rows"))
    counts = ["rows_written", "high_rows", "watch_rows", "int8_high_rows", "int8_watch_rows"]
    return routed.join(plain.drop("path"), "upload_id", "left").join(coded, "upload_id", "left").fillna(0, subset=counts).select(
        "upload_id", "accepted", "reason", *counts)


def prediction_table_wide(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Each input row's features as given, patient_ref, the file's label as original_label, then the score."""
    model = linear.load_model(read_table(spark, data_dir, "model_terms"), model_id)
    rows = _rows(spark, data_dir)
    p = linear.probability(model)
    return rows.select(
        "upload_id", "row_no", "gender", "age", "hypertension", "heart_disease", "smoking_history", "bmi",
        "HbA1c_level", "blood_glucose_level", "patient_ref", F.col("class").alias("original_label"),
        *tier_columns(p),
    )


def score_upload_batch_int8(spark: SparkSession, data_dir: str, artifact_id: int = 1) -> DataFrame:
    """Uploaded rows scored with an int8 artifact and its linked model's preprocessing.

    Fails naming the tag when the artifact's format is unknown.
    """
    art = artifact_for_scoring(spark, data_dir, artifact_id)
    model = linear.load_model(read_table(spark, data_dir, "model_terms"), art["model_id"])
    p = linear.probability(model, weights=linear.dequantize(art["weights_int8"], art["weight_scale"]),
                           intercept=art["intercept"])
    rows = _rows(spark, data_dir)
    tier = risk_tier(p)
    return rows.select(
        "upload_id", F.col("row_no").alias("sample_no"), tier.alias("risk_tier"),
        round_half_even(p).alias("positive_probability"), predicted_label(p).alias("predicted_label"),
        tier_note(tier).alias("note"),
    )


def route_upload_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader per upload by case-insensitive suffix; unsupported files are rejected."""
    return route_uploads(read_table(spark, data_dir, "uploads")).select(
        "upload_id", "suffix", "reader", "accepted", "encoding")


def rejected_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads that no reader accepts, with the reason naming the suffix."""
    return route_uploads(read_table(spark, data_dir, "uploads")).filter(~F.col("accepted")).select(
        "upload_id", "suffix", "reason")


def upload_scoring_with_preview(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID,
                                n: int = PREVIEW_ROWS) -> DataFrame:
    """Per accepted upload: its first n scored rows by row number and its total row count.

    The first-n window is a per-upload top-n, which Spark limits map-side
    before the shuffle; the totals come from a separate grouped count.
    """
    model = linear.load_model(read_table(spark, data_dir, "model_terms"), model_id)
    accepted = route_uploads(read_table(spark, data_dir, "uploads")).filter("accepted").select("upload_id")
    rows = _rows(spark, data_dir).join(accepted, "upload_id", "left_semi")
    totals = rows.groupBy("upload_id").agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"))
    w = Window.partitionBy("upload_id").orderBy("row_no")
    first = rows.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n)
    scored = score_uploads(first, model)
    return scored.join(totals, "upload_id", "inner")


def upload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: rows, rows with a missing feature, rows breaking form domains, labelled rows."""
    rows = _rows(spark, data_dir)
    flags = row_problems(rows)
    per = rows.groupBy("upload_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(flags["missing"]).cast("bigint").alias("missing_rows"),
        F.count_if(flags["domain"]).cast("bigint").alias("domain_rows"),
        F.count_if(F.col("class").isNotNull()).cast("bigint").alias("labelled_rows"),
    )
    ups = read_table(spark, data_dir, "uploads").select("upload_id", "file_name")
    return ups.join(per, "upload_id", "left").select(
        "upload_id", "file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "missing_rows", "domain_rows", "labelled_rows")],
    )


def csv_export_with_bom(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write each upload's rows to its own CSV with byte-order mark; report rows written per upload.

    Rerunning into the same folder writes a new version that supersedes the
    earlier files.
    """
    rows = _rows(spark, data_dir)
    path = write_csv_per_key(rows, output or new_output_dir(spark, "upload_exports"), "upload_id", order_col="row_no")
    report = read_written_csv(spark, path, rows.columns).groupBy(F.col("upload_id").cast("bigint").alias("upload_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_written"))
    log_files(report.withColumn("path", F.concat(F.lit(path + "/upload_id="), F.col("upload_id"))))
    return report


def explain_risk_scores(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """How far each input column moves an uploaded row's log-odds away from the average health record's.

    A column's share is the weighted sum of the terms made from it.  The
    average shares are one row, so explaining is a single scan of the uploads.
    """
    model = linear.load_model(read_table(spark, data_dir, "model_terms"), model_id)
    shares: dict = {}
    for term in model.terms:
        part = F.lit(term.weight) * linear.term_value(term)
        shares[term.source_column] = shares[term.source_column] + part if term.source_column in shares else part
    records = clean_records(read_table(spark, data_dir, "health_records").select("record_id", *RAW_FEATURES))
    means = records.agg(*(F.avg(s).alias(c) for c, s in shares.items())).first()
    parts = F.array(*(F.struct(F.lit(c).alias("source_column"), F.lit(means[c]).cast("double").alias("baseline"), s.alias("share"))
                      for c, s in shares.items()))
    return _rows(spark, data_dir).select("upload_id", "row_no", F.explode(parts).alias("p")).select(
        "upload_id", "row_no", "p.source_column", "p.baseline", (F.col("p.share") - F.col("p.baseline")).alias("contribution"))
