"""Spark session settings and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings every pricelens job relies on: ANSI semantics, UTC session clock,
# adaptive execution (partition coalescing and skew-join splitting).
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "pricelens", **conf) -> SparkSession:
    """Create (or reuse) a session with the pricelens defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. When it
    is unset (local runs), the session's warehouse folder is used instead and
    the setting is filled in, so that ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_pricelens_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/pricelens/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it back.

    Used for intermediates that are much smaller than their inputs and that a
    plan reads several times: the inputs are scanned once, and the written
    files outlive a lost executor (unlike a cache).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def side_by_side(spark: SparkSession, tasks: dict[str, Callable]) -> dict:
    """Call all ``tasks`` at the same time and give their results by name.

    For tasks that start very many short Spark jobs, as boosting does: while one
    waits for its next job to be planned, the others keep the cores busy.
    """
    with ThreadPool(len(tasks)) as pool:
        started = {name: pool.apply_async(inheritable_thread_target(spark)(task)) for name, task in tasks.items()}
        return {name: result.get() for name, result in started.items()}
