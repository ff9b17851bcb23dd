"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and is written to
the cluster's shared folder, so a lost executor repeats part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.blocks import saved
from tabrisk.llm.language import UNKNOWN, fit_language_model, identify_languages
from tabrisk.llm.mixing import mix_corpus
from tabrisk.llm.near_duplicates import near_duplicate_classes
from tabrisk.llm.packing import pack_documents
from tabrisk.llm.passages import MIN_WORDS, remove_passages, repeated_passages
from tabrisk.session import read_table

# A text that even its best language codes with more bits per byte is no text of any learned language.
MOST_BITS = 6.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those like no language of the labelled documents."""
    model = fit_language_model(docs, F.lit(True))
    judged = identify_languages(docs.select("text", F.struct("*").alias("row")), model)
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("bits_per_byte") <= MOST_BITS)).select("row.*")


def keyed(docs: DataFrame) -> DataFrame:
    """Put a key made of doc_id and text in place of doc_id, which may be null or stand for several texts."""
    return docs.withColumn("__doc_id", F.col("doc_id")).withColumn("doc_id", F.xxhash64("doc_id", "text"))


def unkeyed(docs: DataFrame) -> DataFrame:
    """Give documents from ``keyed`` their own doc_id back."""
    return docs.withColumn("doc_id", F.col("__doc_id")).drop("__doc_id")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every class of near duplicates, and one of repeated rows."""
    docs = keyed(docs)
    kept = near_duplicate_classes(docs).where("kept").select("doc_id")
    one = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return unkeyed(one.select(docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of over 50 words that another document keeps; drop documents that were nothing else."""
    docs = keyed(docs)
    cut = unkeyed(remove_passages(docs, saved(repeated_passages(docs, MIN_WORDS + 1), "pipeline-passages")))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).where(F.col("text").rlike(r"\S"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and order the documents as the sources' target weights and schedules ask."""
    return unkeyed(mix_corpus(keyed(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("keep known languages", keep_known_languages),
    ("keep one of each near-duplicate class", keep_one_of_each_class),
    ("cut repeated passages", cut_repeated_passages),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
