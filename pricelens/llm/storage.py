"""Intermediate results as tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import new_work_dir


def stored(df: DataFrame, job: str = "corpus") -> DataFrame:
    """Write ``df`` once and read it back.

    The files outlive a lost executor, cut the plan, and tell Spark the size of
    the result, so that it broadcasts only what is small.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def nested(df: DataFrame) -> DataFrame:
    """All columns of ``df`` as fields of one column ``row``, so that none can clash with a working column."""
    return df.select(F.struct("*").alias("row"))
