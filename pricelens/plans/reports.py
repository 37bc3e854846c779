"""Report jobs: each reads the raw tables under ``data_dir`` and returns one result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import history
from pricelens.operators import reports as rep
from pricelens.plans.inputs import Inputs
from pricelens.session import new_work_dir
from pricelens.sources.io import new_run_id, write_table


def hours_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median hours of work per region and platform (long form)."""
    return rep.hours_pivot(Inputs(spark, data_dir).aff)


def game_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.game_region_summary(Inputs(spark, data_dir).games)


def game_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.game_price_spread(Inputs(spark, data_dir).games)


def tier_price_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.tier_price_pivot(Inputs(spark, data_dir).subs)


def region_price_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.region_price_pivot(Inputs(spark, data_dir).subs)


def price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.price_dispersion(Inputs(spark, data_dir).subs)


def region_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: mean price, first wage, mean/min hours and the best platform."""
    return rep.region_affordability(Inputs(spark, data_dir).aff)


def best_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.best_platform_share(rep.region_affordability(Inputs(spark, data_dir).aff))


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.tier_counts(Inputs(spark, data_dir).aff)


def platform_median_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.platform_median_hours(Inputs(spark, data_dir).aff)


def affordability_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.affordability_detail(Inputs(spark, data_dir).aff)


def top_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.top_deals(Inputs(spark, data_dir).games)


def most_affordable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.most_affordable_pairs(Inputs(spark, data_dir).aff)


def affordability_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.affordability_heatmap(Inputs(spark, data_dir).aff)


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.first_per_key(Inputs(spark, data_dir).aff)


def extreme_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.extreme_regions(rep.region_affordability(Inputs(spark, data_dir).aff))


def cheapest_in_work_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.cheapest_in_work_hours(Inputs(spark, data_dir).payoff_view)


def plan_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.plan_price_list(Inputs(spark, data_dir).subs)


def zip_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return rep.zip_tables(inp.games, inp.subs)


REPORT_TABLES = ["zip_tables", "affordability_detail", "hours_pivot", "game_region_summary",
                 "top_deals", "game_price_spread", "tier_price_pivot", "region_price_pivot",
                 "price_dispersion", "region_affordability"]


def report_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run and write the ten report tables, then the manifest of row counts.

    Each run writes under ``{out_dir}/run=<id>/`` and the manifest goes last,
    so a run is visible only once complete; the newest complete run
    supersedes earlier ones (see ``pricelens.sources.io.latest_run``).
    """
    inp = Inputs(spark, data_dir)
    root = out_dir or new_work_dir(spark, "reports")
    run = f"{root}/run={new_run_id()}"
    aff, games, subs = inp.aff.persist(), inp.games.persist(), inp.subs.persist()
    tables = {
        "zip_tables": rep.zip_tables(games, subs),
        "affordability_detail": rep.affordability_detail(aff),
        "hours_pivot": rep.hours_pivot(aff),
        "game_region_summary": rep.game_region_summary(games),
        "top_deals": rep.top_deals(games, 50),
        "game_price_spread": rep.game_price_spread(games),
        "tier_price_pivot": rep.tier_price_pivot(subs),
        "region_price_pivot": rep.region_price_pivot(subs),
        "price_dispersion": rep.price_dispersion(subs),
        "region_affordability": rep.region_affordability(aff),
    }
    counts = []
    for name in REPORT_TABLES:
        path = write_table(tables[name], f"{run}/{name}")
        counts.append((name, spark.read.parquet(path).count()))
    manifest = spark.createDataFrame(counts, "report string, rows bigint")
    write_table(manifest.coalesce(1), f"{run}/_manifest")
    for df in (aff, games, subs):
        df.unpersist()
    return manifest


def offer_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """US-dollar repricing of each plan between consecutive scrape dates."""
    return history.price_changes(Inputs(spark, data_dir).subs)
