"""Jobs that answer the saved dashboard views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import views
from pricelens.plans.inputs import Inputs
from pricelens.session import new_work_dir
from pricelens.sources.io import write_table


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers of each view's selection."""
    inp = Inputs(spark, data_dir)
    return views.selection_kpis(inp.raw("dashboard_views"), inp.subs, inp.aff, inp.games)


def platform_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the platform that each view's query finds."""
    inp = Inputs(spark, data_dir)
    return views.platform_lookup(inp.raw("dashboard_views"), inp.subs, inp.aff)


def plan_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price list of the platforms and plan that each view asks for."""
    inp = Inputs(spark, data_dir)
    return views.plan_price_lookup(inp.raw("dashboard_views"), inp.subs)


def dashboard_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Work out the dashboard's charts for every view and write them to ``out``, one folder per chart."""
    inp, out = Inputs(spark, data_dir), out or new_work_dir(spark, "dashboard") + "/charts"
    charts = views.dashboard_charts(inp.raw("dashboard_views"), inp.subs, inp.aff, inp.games)
    write_table(charts, out, partition_by=["chart"])
    return spark.read.schema(charts.schema).parquet(out).select(*charts.columns)
