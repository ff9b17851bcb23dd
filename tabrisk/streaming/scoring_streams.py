"""Structured Streaming jobs: scoring form submissions and newly loaded records.

Every job writes through a checkpoint, so a stopped and restarted query
resumes from its last committed batch: file sinks record committed files in
their metadata log (no duplicate rows after a restart) and stateful
aggregations restore their state from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.tiers import risk_tier, round_half_even
from tabrisk.operators import linear
from tabrisk.operators.records import clean_records
from tabrisk.plans.intake import parse_forms
from tabrisk.plans.scoring import DEFAULT_MODEL_ID
from tabrisk.session import new_output_dir, read_table
from tabrisk.sources.streams import stream_table
from tabrisk.sources.versioned import append_rows, current_rows, latest_version, write_version

def scored_intake(forms: DataFrame, model: linear.LinearModel) -> DataFrame:
    """Parse form submissions and score the accepted ones (works on batch and streaming frames)."""
    parsed = parse_forms(forms, keep=("submission_id", "submitted_at", "channel"))
    p = linear.probability(model)
    accepted = F.col("accepted")
    return parsed.select(
        "submission_id", "submitted_at", "channel",
        F.when(accepted, F.lit("scored")).otherwise(F.lit("rejected")).alias("status"),
        "error_field", "error_reason",
        F.when(accepted, risk_tier(p)).alias("risk_tier"),
        F.when(accepted, round_half_even(p)).alias("positive_probability"),
    )


def start_intake_scoring(spark: SparkSession, data_dir: str, output: str, model_id: int = DEFAULT_MODEL_ID,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the form-scoring stream into a checkpointed Parquet file sink under ``output``."""
    model = linear.load_model(read_table(spark, data_dir, "model_terms"), model_id)
    forms = stream_table(spark, data_dir, "intake_forms", max_files_per_trigger)
    out = scored_intake(forms, model)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{output}/_checkpoint").option("path", f"{output}/scored"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def score_intake_stream(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run the form-scoring stream over everything available and return the sink's rows."""
    output = output or new_output_dir(spark, "intake_scores")
    q = start_intake_scoring(spark, data_dir, output)
    q.awaitTermination()
    return spark.read.parquet(f"{output}/scored").select(
        "submission_id", "submitted_at", "status", "error_field", "risk_tier", "positive_probability")


def start_tier_counts(spark: SparkSession, data_dir: str, output: str, model_id: int = DEFAULT_MODEL_ID,
                      available_now: bool = True):
    """Running submissions per channel and outcome (tier or rejected), state in the checkpoint.

    Each micro-batch writes the complete, current counts as a new version of
    the result table, so readers always see a consistent snapshot.
    """
    model = linear.load_model(read_table(spark, data_dir, "model_terms"), model_id)
    forms = stream_table(spark, data_dir, "intake_forms")
    scored = scored_intake(forms, model)
    outcome = F.when(F.col("status") == "rejected", F.lit("rejected")).otherwise(F.col("risk_tier"))
    counts = scored.groupBy("channel", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("submissions"))
    table = f"{output}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.sparkSession, batch.select("channel", "outcome", F.col("submissions").cast("bigint")),
                      table, f"b{batch_id:012d}")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", f"{output}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_tier_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run the running-count stream over everything available and return the latest counts."""
    output = output or new_output_dir(spark, "intake_tier_counts")
    q = start_tier_counts(spark, data_dir, output)
    q.awaitTermination()
    return spark.read.parquet(latest_version(spark, f"{output}/counts"))


def scored_records(records: DataFrame, model: linear.LinearModel) -> DataFrame:
    """One row per record with its tier and rounded probability."""
    p = linear.probability(model)
    return clean_records(records).select("record_id", "clinic_code", "loaded_at", risk_tier(p).alias("risk_tier"),
                                         round_half_even(p).alias("positive_probability"))


def start_record_scoring(spark: SparkSession, data_dir: str, output: str, model_id: int = DEFAULT_MODEL_ID,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Score newly loaded records into a risk table keyed by record_id.

    Every micro-batch is appended, and readers take each record's newest row.
    Records that arrive late are scored like any others, and a batch that is
    repeated after a restart changes nothing.
    """
    model = linear.load_model(read_table(spark, data_dir, "model_terms"), model_id)
    records = stream_table(spark, data_dir, "health_records", max_files_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        append_rows(scored_records(batch, model), f"{output}/risk")

    writer = records.writeStream.foreachBatch(add).option("checkpointLocation", f"{output}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def score_new_records_stream(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run the record-scoring stream over everything available and return the risk table."""
    output = output or new_output_dir(spark, "record_risk")
    q = start_record_scoring(spark, data_dir, output)
    q.awaitTermination()
    return current_rows(spark, f"{output}/risk", ["record_id"])
