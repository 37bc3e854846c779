"""Small inputs, made up for the test, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F
from pricelens.operators import cleaning
from pricelens.operators import models
from pricelens.plans import reports


def test_snapshot_of_codes_that_differ_in_case(spark):
    quotes = spark.createDataFrame([(2, "EUR", "0.9"), (1, "eur", "0.8"), (3, "EUR", "0.7"), (4, "JPY", " ")],
                                   "quote_id long, code string, quote string")
    row = cleaning.fx_snapshot(quotes, ["EUR", "JPY", "USD", "eur"])
    assert row.columns == ["USD", "EUR", "JPY", "eur"]
    assert tuple(row.collect()[0]) == ("1", "0.9", None, "0.8")


def test_price_model_takes_more_categories_than_tree_bins(spark):
    aff = spark.range(600).select(
        F.col("id").alias("offer_id"), F.lit("AAA").alias("country_code"), F.lit("P").alias("platform"),
        F.concat(F.lit("tier"), F.col("id") % 100).alias("plan_tier"), (F.col("id") % 100 + 1.0).alias("price"),
        F.lit(10.0).alias("hourly_wage_usd"))
    assert models.fit_price_model(aff, trees=3)[1].count() > 0


def test_building_a_query_starts_few_jobs(spark, small_dir):
    spark.sparkContext.setJobGroup("building", "count jobs")
    try:
        reports.tier_counts(spark, small_dir)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("building")) <= 3
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_fx_snapshot_with_codes_that_differ_in_case_can_be_written(spark, tmp_path):
    quotes = spark.createDataFrame([(1, "PLN", "4.1"), (2, "pln", "4.2")], "quote_id bigint, code string, quote string")
    cleaning.fx_snapshot(quotes, ["PLN", "pln"]).write.parquet(str(tmp_path / "row"))
    read = spark.newSession()
    read.conf.set("spark.sql.caseSensitive", "true")
    assert read.read.parquet(str(tmp_path / "row")).first().asDict() == {"USD": "1", "PLN": "4.1", "pln": "4.2"}
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
