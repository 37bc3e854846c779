"""Keyword jobs over clean game titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import keywords as kw
from pricelens.plans.cleaning import title_feature_rows
from pricelens.plans.inputs import Inputs
from pricelens.session import new_work_dir
from pricelens.sources.io import write_table


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 30 unigrams and bigrams of all titled game rows by mean TF-IDF."""
    return kw.top_keywords(Inputs(spark, data_dir).games, max_features=500, n=30)


def keywords_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    return kw.keywords_by_discount(Inputs(spark, data_dir).games)


def keywords_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return kw.keywords_by_region(Inputs(spark, data_dir).games)


def naming_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return kw.naming_patterns(title_feature_rows(Inputs(spark, data_dir).games))


def keyword_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the overall, by-discount and by-region keywords and the naming
    patterns; return a manifest of their row counts."""
    inp = Inputs(spark, data_dir)
    games = inp.games.persist()
    out = out_dir or new_work_dir(spark, "keywords")
    results = {
        "top_keywords": kw.top_keywords(games, max_features=500, n=30),
        "keywords_by_discount": kw.keywords_by_discount(games),
        "keywords_by_region": kw.keywords_by_region(games),
        "naming_patterns": kw.naming_patterns(title_feature_rows(games)),
    }
    counts = []
    for name, df in results.items():
        path = write_table(df, f"{out}/{name}")
        counts.append((name, spark.read.parquet(path).count()))
    games.unpersist()
    return spark.createDataFrame(counts, "result string, rows bigint")
