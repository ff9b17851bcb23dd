"""Session helpers: table paths, shared work folders and size guards."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Upper bound on rows any operator pulls to the driver as fitted state
# (model terms, category vocabularies, score tables of features).
DRIVER_ROW_LIMIT = 100_000


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is the session's ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint folder).  Only a local-mode session without either falls back
    to its SQL warehouse folder; on a cluster the setting is required, since
    executors cannot share a machine-local folder.  The SparkContext's
    checkpoint folder is pointed at the result when it has none.
    """
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        conf = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "tabrisk-work")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(conf)
    return conf.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/tabrisk-runs/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to a fresh folder under the shared one and read it back.

    Later steps scan the columns they need instead of repeating the work, and
    a lost executor costs no more than the step at hand.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_bounded(df: DataFrame, limit: int = DRIVER_ROW_LIMIT, what: str = "rows"):
    """Collect a small result, failing instead of pulling an unbounded one."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what}: more than {limit} rows would reach the driver")
    return rows
