"""Statistics jobs over affordability, subscription and game tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import stats
from pricelens.operators.affordability import discounted_only, payoff_table
from pricelens.plans.inputs import Inputs
from pricelens.session import new_work_dir
from pricelens.sources.io import write_metrics, write_table, written
from pricelens.sources.tables import lookup, map_column


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_matrix(Inputs(spark, data_dir).aff)


def describe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.describe(Inputs(spark, data_dir).aff, "platform", "price")


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.iqr_bounds(Inputs(spark, data_dir).aff)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    # Written once: the bounds and the labels both read it.
    aff = written(Inputs(spark, data_dir).aff.select("offer_id", "country_code", "price"), "affordability")
    return (stats.iqr_outliers(aff, stats.iqr_bounds(aff))
            .select("offer_id", "country_code", "price", "label"))


def price_outlier_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of price outliers per region."""
    aff = written(Inputs(spark, data_dir).aff.select("region", "price"), "affordability")
    labelled = stats.iqr_outliers(aff, stats.iqr_bounds(aff))
    return stats.outlier_share_by(labelled, "region").select("region", "rows", "outliers", "share")


def _wage_quartiles(aff: DataFrame) -> DataFrame:
    return stats.wage_quartiles(stats.region_wages(aff))


def wage_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wage_quartiles(Inputs(spark, data_dir).aff).select("region", "hourly_wage_usd", "quartile")


def quartile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.quartile_summary(_wage_quartiles(Inputs(spark, data_dir).aff))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price by platform (40 bins), discount by region name (20), work hours
    by region name (40 bins over one shared range)."""
    inp = Inputs(spark, data_dir)
    price = stats.histogram(inp.aff, "price", "platform", "price", 40)
    discount = stats.histogram(inp.games, "discount", "region_name", "discount", 20)
    named = map_column(payoff_table(inp.payoff), "region", lookup(inp.code_maps, "store_region_name"), "region_name")
    hours = stats.histogram(named, "work_hours", "region_name", "work_hours_to_afford", 40, shared_range=True)
    return price.unionByName(discount).unionByName(hours)


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    disc = discounted_only(inp.games)
    return (stats.box_summary(disc, "discount", "region_name", "abs_discount")
            .unionByName(stats.box_summary(inp.subs.filter(F.col("price") > 0), "price", "platform", "price"))
            .unionByName(stats.box_summary(_wage_quartiles(inp.aff), "wage", "quartile", "hourly_wage_usd")))


def statistics_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write correlation, description, IQR bounds, outlier labels and wage
    quartiles, plus the bounds as a metrics file; return a row-count manifest."""
    inp = Inputs(spark, data_dir)
    out = out_dir or new_work_dir(spark, "statistics")
    aff = inp.aff.persist()
    bounds = stats.iqr_bounds(aff)
    results = {
        "correlation_matrix": stats.correlation_matrix(aff),
        "describe_prices": stats.describe(aff, "platform", "price"),
        "iqr_bounds": bounds,
        "iqr_outliers": stats.iqr_outliers(aff, bounds).select("offer_id", "country_code", "price", "label"),
        "wage_quartiles": _wage_quartiles(aff).select("region", "hourly_wage_usd", "quartile"),
    }
    counts = []
    for name, df in results.items():
        path = write_table(df, f"{out}/{name}")
        counts.append((name, spark.read.parquet(path).count()))
    metrics = bounds.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).alias("value"))
        for c in ("q1", "q3", "iqr", "lower", "upper")])))
    write_metrics(metrics, f"{out}/iqr_bounds.json")
    aff.unpersist()
    return spark.createDataFrame(counts, "result string, rows bigint")
