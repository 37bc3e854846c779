"""Evaluation, what-if scoring and small extractors with values worked out by hand.
All titles, pages and requests are made up."""

from types import SimpleNamespace

from pyspark.sql import functions as F

from pricelens.operators import keywords
from pricelens.operators import models as m
from pricelens.plans.models import score_requests


def test_accuracy_and_confusion(spark):
    pred = spark.createDataFrame([(1, 1.0), (1, 0.0), (0, 0.0), (1, 1.0)], "a int, p double").select(
        F.col("a").alias("actual"), F.col("p").cast("int").alias("predicted"))
    assert tuple(m.accuracy(pred, "buy").first()) == ("buy", 0.75)
    counts = {(r.actual, r.predicted): r["count"] for r in m.confusion_matrix(pred, "buy", ["1", "0"]).collect()}
    assert counts == {("1", "1"): 2, ("1", "0"): 1, ("0", "0"): 1, ("0", "1"): 0}


def test_regression_metrics(spark):
    pred = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 4.0)], "actual double, predicted double")
    assert tuple(m.regression_metrics(pred, "price").first()) == ("price", 0.6667, 0.75, 1.0, 5.0)  # 1 - 2 / 8


class Stub:
    """A model that predicts a column's value."""

    def __init__(self, column):
        self.column = column

    def transform(self, df):
        return df.withColumn("prediction", F.col(self.column).cast("double"))


def test_what_if_scoring_picks_the_first_row_at_the_users_wage(spark):
    games = spark.createDataFrame([("Iron Tide",), ("Iron Tide 2",), ("Ash",)], "title string")
    payoff = spark.createDataFrame(
        [(k, cc, t, r, name, 8.0, 9.0, 10.0, 5.0, 0.4, 8.0, 1.0, days, "win") for k, cc, t, r, name, days in [
            (7, "USA", "Iron Tide", "US", "United States", 30), (4, "USA", "Iron Tide", "US", "United States", 20),
            (5, "DEU", "Iron Tide 2", "DE", "Germany", 1), (1, "DEU", "Ash", "DE", "Germany", 0)]],
        "listing_id long, country_code string, title string, region string, country_name string, current_price double, "
        "original_price double, discount_pct double, hourly_wage_usd double, work_hours_to_afford double, "
        "play_hours_to_payoff double, savings_usd double, days_since_release int, platforms string")
    requests = spark.createDataFrame(
        [(1, " iron tide ", "US", 25.0), (2, "IRON", "Germany", None), (3, "iron", "US", 0.0), (4, "none", "US", 9.0), (5, "ash", "US", 9.0)],
        "request_id long, query string, region string, hourly_wage_usd double")
    models = {"work_hours": Stub("hourly_wage_usd"), "play_hours": Stub("days_since_release"), "buy_now": Stub("days_since_release")}
    got = sorted(map(tuple, score_requests(spark, SimpleNamespace(games=games, payoff=payoff), requests, models).collect()))
    assert got == [(1, 4, 25.0, 25.0, 1500.0, 20.0, "Wait"), (2, 5, 10.0, 10.0, 600.0, 1.0, "Buy now"),
                   (3, 4, 10.0, 10.0, 600.0, 20.0, "Wait")]


def test_keywords_are_fitted_per_discount_group(spark):
    games = spark.createDataFrame([("iron", -10.0), ("iron", -5.0), ("tide", 0.0), ("tide", None)], "title string, discount double")
    got = {(r.grp, r.rank): (r.term, r.score) for r in keywords.keywords_by_discount(games).collect()}
    assert got == {("Discounted", 1): ("iron", 1.0), ("Full Price", 1): ("tide", 1.0)}
