"""Quality jobs over the raw training table (health_records)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.labels import encode_label
from tabrisk.functions.schema import RAW_FEATURES, LABEL, NUMERIC_FEATURES, TEXT_COLUMNS, DOUBLE_FEATURES
from tabrisk.functions.text import nan_to_null, strip_unicode
from tabrisk.operators import quality
from tabrisk.operators.evaluation import utc_month
from tabrisk.operators.records import one_per_key
from tabrisk.session import read_table

log = logging.getLogger(__name__)


def _records(spark, data_dir):
    return read_table(spark, data_dir, "health_records")


def validate_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row check of the raw table: rows, label classes, missing cells, repeats, absent columns."""
    return quality.validation_summary(_records(spark, data_dir))


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL / NaN count and share per required column, repeats included."""
    return quality.missing_value_counts(_records(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic: rows, repeated whole rows, repeated feature-and-label rows; nothing removed."""
    df = _records(spark, data_dir)
    return quality.distinct_row_counts(
        df, "clinic_code",
        {"repeated_rows": df.columns, "repeated_content": list(RAW_FEATURES) + [LABEL]},
    ).select("clinic_code", "rows", "repeated_rows", "repeated_content")


def encode_diagnosis_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw label value with its trimmed text, 0/1 code (or NULL) and row count."""
    return quality.label_value_report(_records(spark, data_dir))


def trim_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns stripped of surrounding Unicode white space, one row per input row."""
    df = _records(spark, data_dir)
    return df.select("record_id", *[strip_unicode(c).alias(c) for c in TEXT_COLUMNS])


def label_balance_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic: distinct records by encoded label and the unusable ones, with the positive rate."""
    recs = one_per_key(_records(spark, data_dir).select("record_id", "clinic_code", LABEL), "record_id")
    return quality.label_balance(recs)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic and numeric feature: present, missing, extremes, mean, deviation, median."""
    recs = one_per_key(_records(spark, data_dir).select("record_id", "clinic_code", *NUMERIC_FEATURES), "record_id")
    recs = recs.withColumns({c: nan_to_null(c) for c in DOUBLE_FEATURES})
    return quality.numeric_profile(recs)


def domain_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each range, step and category rule of the screening form."""
    return quality.domain_violations(_records(spark, data_dir))


CURATED_COLUMNS = (
    "record_id", "clinic_code", "recorded_at", "loaded_at", "gender", "age", "hypertension",
    "heart_disease", "smoking_history", "bmi", "HbA1c_level", "blood_glucose_level", "diabetes",
)


def curated_records(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw table into curated rows and quarantined rows.

    Curated: one row per record_id, gender / smoking_history / clinic_code
    trimmed, NaN as NULL, diabetes encoded to 0/1.  Quarantined: one raw row
    per record whose label is NULL or not encodable, with a reason.
    """
    distinct = one_per_key(raw, "record_id")
    code = encode_label(LABEL)
    tagged = distinct.withColumn("__code", code)
    trimmed = {c: strip_unicode(c) for c in ("gender", "smoking_history", "clinic_code")}
    trimmed.update({c: nan_to_null(c) for c in DOUBLE_FEATURES})
    curated = (
        tagged.filter(F.col("__code").isNotNull())
        .withColumns(trimmed)
        .withColumn(LABEL, F.col("__code"))
        .select(*CURATED_COLUMNS)
    )
    quarantine = tagged.filter(F.col("__code").isNull()).withColumn(
        "reason",
        F.when(F.col(LABEL).isNull(), F.lit("label is missing"))
        .otherwise(F.concat(F.lit("label cannot be encoded: "), F.col(LABEL))),
    ).drop("__code")
    return curated, quarantine


def curate_health_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated training table: one row per usable record, trimmed, NaN as NULL, label 0/1."""
    curated, _ = curated_records(_records(spark, data_dir))
    return curated


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records kept out of the curated table, by reason and month of loading."""
    _, quarantine = curated_records(_records(spark, data_dir))
    reason = F.when(F.col(LABEL).isNull(), "missing_label").otherwise("unknown_label")
    return quarantine.groupBy(reason.alias("reason"), utc_month("loaded_at").alias("load_month")).agg(
        F.count_distinct("record_id").cast("bigint").alias("records"))


def run_curation(raw: DataFrame, table_path: str, quarantine_path: str) -> dict:
    """Add a load's curated records and quarantined rows to their tables; report this load's counts.

    ``current_rows`` reads either table with one row per record_id, so a
    record that is loaded again is not duplicated.
    """
    from tabrisk.sources.versioned import append_rows

    curated, quarantine = curated_records(raw)
    append_rows(curated, table_path)
    append_rows(quarantine, quarantine_path)
    counts = raw.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("record_id").alias("records"),
                     F.count_distinct(F.when(encode_label(LABEL).isNull(), F.col("record_id"))).alias("quarantined")).first()
    report = {"rows_read": counts["rows"], "collapsed": counts["rows"] - counts["records"],
              "kept": counts["records"] - counts["quarantined"], "quarantined": counts["quarantined"]}
    log.info("curation: %s", report)
    return report
