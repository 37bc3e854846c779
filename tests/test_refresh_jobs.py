"""Jobs that follow a load or judge the past: advice, reports brought up to date, model checks.

Listings, offers and predictions are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from pricelens.operators.models import against_naive_guess
from pricelens.plans import models, pipelines, reports


def _games(spark, rows):
    return spark.createDataFrame(rows, "region string, title string, at string, current_price double, original_price double, discount double") \
        .withColumn("scraped_ts", F.col("at").cast("timestamp_ntz"))


def test_a_report_brought_up_to_date_equals_a_new_one(spark, small_dir, tmp_path):
    first = pipelines.load_impact(spark, small_dir, out=str(tmp_path / "first"))
    old_report = str(tmp_path / "first/region_affordability")
    again = pipelines.load_impact(spark, small_dir, report=old_report, out=str(tmp_path / "again"))
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    new = sorted(map(tuple, spark.read.parquet(str(tmp_path / "again/region_affordability")).collect()))
    assert new == sorted(map(tuple, reports.region_affordability(spark, small_dir).collect()))


def test_regions_outside_the_load_keep_their_row_of_the_report(spark):
    from pricelens.operators.reports import load_changes
    aff = spark.createDataFrame(
        [("X", "P", 2.0, 1), ("X", "Q", 1.0, 1), ("X", "Q", 7.0, 2), ("Y", "P", 3.0, 1), ("Z", "Q", 4.0, 2), ("Z", "P", 4.0, 2)],
        "region string, platform string, hours_to_afford double, batch_id long")
    rows = {r.region: tuple(r)[1:] for r in load_changes(aff, 2).collect()}
    assert rows == {"X": (1, 1.5, pytest.approx(10 / 3), "Q", "P"), "Z": (2, None, 4.0, None, "P")}


def test_naive_guesses(spark):
    rows = spark.createDataFrame([(1.0, False), (2.0, False), (9.0, False), (5.0, True)], "y double, is_test boolean")
    pred = spark.createDataFrame([(5.0, 4.5), (3.0, 3.0)], "actual double, predicted double")
    assert tuple(against_naive_guess("m", rows, pred, "y").first()) == ("m", 3, 2, 0.25, 2.0)
    labels = spark.createDataFrame([(1.0, False), (0.0, False)], "y double, is_test boolean")
    answers = spark.createDataFrame([(1, 1), (0, 1), (0, 0), (0, 0)], "actual int, predicted int")
    assert tuple(against_naive_guess("m", labels, answers, "y", classes=True).first()) == ("m", 2, 4, 0.25, 0.75)


def test_models_hold_on_the_newest_scrape(spark, small_dir):
    checks = {r.model: r for r in models.model_forward_check(spark, small_dir, rounds=40).collect()}
    assert set(checks) == {"work_hours", "play_hours", "buy_now"}
    assert all(checks[name].error <= checks[name].naive_error / 2 for name in ("work_hours", "play_hours"))
    assert checks["buy_now"].error <= 0.15
