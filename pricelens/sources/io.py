"""Sinks: result tables, snapshot history, metrics files and report runs.

Writers never delete: a result is written to a new folder, and "latest"
is resolved by reading, so an interrupted run leaves the previous result
readable and a rerun simply supersedes it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pricelens.session import new_work_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Write ``df`` to a new table folder and return the path."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def written(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result once to the shared work folder and read it back.

    Spark then knows its size in bytes, and so picks the join: a small result is
    broadcast, a large one is not.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, new_work_dir(df.sparkSession, job)))


def append_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Append one run to a history table (bag semantics, no de-duplication)."""
    return write_table(df, path, partition_by, mode="append")


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` when it is absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


METRICS_SCHEMA = "name string, value double"


def write_metrics(df: DataFrame, path: str) -> str:
    """Store ``(name, value)`` metrics as JSON lines."""
    df.select(F.col("name").cast("string"), F.col("value").cast("double")) \
        .coalesce(1).write.mode("errorifexists").json(path)
    return path


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read metrics written by ``write_metrics``; a missing file reads as empty."""
    try:
        return spark.read.schema(METRICS_SCHEMA).json(path)
    except AnalysisException:
        return spark.createDataFrame([], METRICS_SCHEMA)


def new_run_id() -> str:
    """Sortable id of one run of a multi-table export."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


MANIFEST_SCHEMA = "report string, rows bigint"


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest run folder under ``root`` whose manifest was committed."""
    try:
        manifests = (spark.read.schema(MANIFEST_SCHEMA + ", run string")
                     .parquet(f"{root}/run=*/_manifest"))
    except AnalysisException:
        return None
    path_col = F.input_file_name()
    found = (manifests.select(F.regexp_extract(path_col, r"run=([^/]+)/_manifest", 1).alias("run"))
             .agg(F.max("run").alias("run")).first())
    return found["run"] if found and found["run"] else None
