"""Int8 weight artifacts stored as JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.operators.linear import INT8_FORMAT

ARTIFACT_SCHEMA = ("format string, weight_scale double, weights_int8 array<tinyint>, intercept double, "
                   "classes array<string>, features array<string>, note string")


def write_artifacts(df: DataFrame, path: str) -> str:
    """Write artifacts (one JSON object per line, UTF-8) as a new version under ``path``; return it."""
    from tabrisk.sources.versioned import new_version

    target = new_version(path)
    df.coalesce(1).write.mode("errorifexists").json(target)
    return target


def load_artifacts(spark: SparkSession, path: str) -> DataFrame:
    """Read artifacts with their declared schema; fail naming any unknown format tag.

    ``path`` is a folder of artifact files or a folder of versions, whose
    newest version is read.  ``multiLine`` is used so indented files written
    by hand also load.
    """
    from tabrisk.sources.delimited import require_path
    from tabrisk.sources.versioned import newest_version

    require_path(spark, path)
    path = newest_version(spark, path) or path
    df = spark.read.schema(ARTIFACT_SCHEMA).option("multiLine", True).json(path)
    bad = [r["format"] for r in df.filter(~F.coalesce(F.col("format") == INT8_FORMAT, F.lit(False)))
           .select("format").distinct().limit(10).collect()]
    if bad:
        raise ValueError(f"unknown int8 artifact format tag(s): {', '.join(repr(b) for b in bad)}")
    return df
