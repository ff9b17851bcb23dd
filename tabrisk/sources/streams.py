"""Streaming sources over Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabrisk.session import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of newly arriving files.

    A table stored as a folder streams its files; a table stored as a single
    file streams the folder filtered to that file name.  The schema is taken
    from the current files so the stream is typed like the batch table.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
