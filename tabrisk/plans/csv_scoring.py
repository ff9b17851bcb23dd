"""Score one large CSV file that has no row key; results are numbered by the file's own order."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tabrisk.functions.tiers import risk_tier, round_half_even, tier_note
from tabrisk.operators import linear
from tabrisk.sources.delimited import read_csv_in_order, write_csv

log = logging.getLogger(__name__)


def score_csv_file(spark: SparkSession, path: str, model: linear.LinearModel, with_features: bool = False) -> DataFrame:
    """``sample_no`` (from 1, in file order), tier, rounded probability and note of every data row.

    The file needs the model's input columns, in any order; others are not
    read.  ``with_features`` repeats the inputs in the result.
    """
    kinds = {t.source_column: StringType() if t.feature.startswith("cat__") else DoubleType() for t in model.terms}
    rows = read_csv_in_order(spark, path, StructType([StructField(c, k) for c, k in kinds.items()]))
    p = linear.probability(model)
    tier = risk_tier(p)
    return rows.select(F.col("row_no").alias("sample_no"), *(kinds if with_features else ()), tier.alias("risk_tier"),
                       round_half_even(p).alias("positive_probability"), tier_note(tier).alias("note"))


def run_csv_scoring(spark: SparkSession, path: str, model: linear.LinearModel, output: str, with_features: bool = False) -> tuple[str, int]:
    """Score a CSV file and write the result as CSV; returns the folder written and its number of rows.

    The files in the folder follow each other in file order, each with a
    header and a byte-order mark.  A rerun writes a newer folder under ``output``.
    """
    results = score_csv_file(spark, path, model, with_features)
    target, rows = write_csv(results.repartitionByRange("sample_no").sortWithinPartitions("sample_no"), output)
    log.info("wrote %s (%d rows)", target, rows)
    return target, rows
