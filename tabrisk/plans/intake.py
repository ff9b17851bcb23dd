"""Form submissions: parsing all-string records and monitoring rejections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.parsing import FORM_FIELDS, parse_form_columns
from tabrisk.operators.evaluation import utc_day
from tabrisk.session import read_table

TYPED_COLUMNS = ("gender", "age", "hypertension", "heart_disease", "smoking_history", "bmi", "HbA1c_level",
                 "blood_glucose_level")


def parse_forms(forms: DataFrame, keep=("submission_id",), raw: bool = False) -> DataFrame:
    """Typed rows with accepted, error_field and error_reason; repeats kept.

    Each field is trimmed of Unicode white space and checked in form order;
    the first failing field names the error.  With ``raw`` the original
    string fields are kept too (prefixed raw_), for the rejected-row output.
    """
    p = parse_form_columns(FORM_FIELDS)
    raw_cols = [F.col(n).alias(f"raw_{n}") for n, _ in FORM_FIELDS] if raw else []
    return forms.select(
        *keep,
        p["accepted"].alias("accepted"),
        p["error_field"].alias("error_field"),
        p["error_reason"].alias("error_reason"),
        *[p["typed"][n].alias(n) for n in TYPED_COLUMNS],
        *raw_cols,
    )


def parse_intake_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every form submission parsed into typed values or rejected with its first failing field."""
    forms = read_table(spark, data_dir, "intake_forms")
    return parse_forms(forms).drop("error_reason")


def write_parsed(parsed_with_raw: DataFrame, output: str) -> str:
    """Write accepted rows and rejected rows (raw fields and reason) apart, in a new version
    folder under ``output``; return that folder."""
    from tabrisk.sources.versioned import new_version

    target = new_version(output)
    typed = ["submission_id", *TYPED_COLUMNS]
    parsed_with_raw.filter("accepted").select(*typed).write.mode("errorifexists").parquet(f"{target}/accepted")
    raw = [c for c in parsed_with_raw.columns if c.startswith("raw_")]
    parsed_with_raw.filter(~F.col("accepted")).select("submission_id", "error_field", "error_reason", *raw) \
        .write.mode("errorifexists").parquet(f"{target}/rejected")
    return target


def rejected_intake_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of submission, channel and failing field: rejected rows, distinct submissions, day total."""
    forms = read_table(spark, data_dir, "intake_forms")
    parsed = parse_forms(forms, keep=("submission_id", "channel", "submitted_at")).withColumn(
        "day", utc_day("submitted_at"))
    totals = parsed.groupBy("day", "channel").agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    rej = parsed.filter(~F.col("accepted")).groupBy("day", "channel", "error_field").agg(
        F.count(F.lit(1)).cast("bigint").alias("rejected"),
        F.count_distinct("submission_id").cast("bigint").alias("distinct_submissions"),
    )
    return rej.join(totals, ["day", "channel"], "inner").select(
        "day", "channel", "error_field", "rejected", "distinct_submissions", "total")
