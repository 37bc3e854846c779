"""Edge cases of the parsing, cleaning and statistics operators on small,
made-up rows (none of these names, prices or pages are real)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelens.functions.derive import tier
from pricelens.functions.parsing import (
    CURRENCY_TOKENS, GAME_PRICE_SYMBOLS, amount_from_text, clean_title, discount_value, release_age,
    scrape_time)
from pricelens.operators import cleaning, keywords, reports, stats


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


@pytest.mark.parametrize("text,expected", [
    ("9,99", 9.99), ("1,260", 1260.0), ("1,234.50", 1234.5), ("19,--€", 19.0), ("-5", 5.0),
    ("1.234,56", 1.23456), ("9,99€", 9.99), ("9,99 €", 999.0), ("Free", None), ("1.2.3", None),
    ("", None), (None, None), ("LBP1,822,090", 1822090.0), ("KSh1,210", 1210.0), ("R100.99", 100.99),
])
def test_amount_rule(spark, text, expected):
    got = col_values(one_col(spark, [text]), amount_from_text("v", CURRENCY_TOKENS))[0]
    assert got == pytest.approx(expected) if expected is not None else got is None


def test_game_amount_deletes_only_game_symbols(spark):
    got = col_values(one_col(spark, ["CHF 12,50", "¥3,860", "Free To Play"]),
                     amount_from_text("v", GAME_PRICE_SYMBOLS))
    assert got == [12.5, 3860.0, None]


def test_discounts(spark):
    got = col_values(one_col(spark, ["-75%", "0%", None, "soon", "Discount", " -10 % "]),
                     discount_value("v"))
    assert got == [-75.0, 0.0, 0.0, 0.0, 0.0, -10.0]


def test_titles(spark):
    got = col_values(one_col(spark, ["Café™ 2", "  Cosmic Tide III ", "éé", "Ã©lan â„¢X"]),
                     clean_title("v"))
    assert got == ["Caf 2", "Cosmic Tide III", None, "lan X"]


def test_release_age(spark):
    got = col_values(one_col(spark, ["1 Apr, 2026", "10 Apr, 2026", "Apr 1, 2026", "Coming soon",
                                     None, "30 Feb, 2020", "8 Apr, 2020"]), release_age("v"))
    assert got == [7, -2, 0, 0, 0, 0, 2191]


def test_scrape_time(spark):
    got = col_values(one_col(spark, ["2026-04-01 10:00:00", "Scraped At", "2026-02-30 10:00:00"]),
                     scrape_time("v"))
    assert got == [dt.datetime(2026, 4, 1, 10, 0, 0), None, None]


def test_tiers(spark):
    got = col_values(one_col(spark, [1.0, 1.01, 5.0, 9999.0, 0.0, 10000.0], "double"), tier("v"))
    assert got == ["<1h (Very Affordable)", "1-5h (Affordable)", "1-5h (Affordable)",
                   ">50h (Very Expensive)", None, None]


def test_infer_currency(spark):
    df = spark.createDataFrame(
        [("¥ 98", "CN", None), ("¥ 98", "JP", None), ("$10", "CA", None), ("$10", "TR", None),
         ("10", "TR", "TRY"), ("10", "XX", None), ("", "US", "USD"), (None, "US", "USD"),
         ("R$ 5", "BR", None)],
        "t string, r string, d string")
    got = col_values(df, cleaning.infer_currency(F.col("t"), F.col("r"), F.col("d")))
    assert got == ["CNY", "JPY", "CAD", "USD", "TRY", "USD", None, None, "BRL"]


def test_clean_fx(spark):
    quotes = spark.createDataFrame(
        [(1, "AAA", "1,200.50"), (2, "BBB", "0.004"), (3, "CCC", "0.9"), (4, "CCC", "0.8"),
         (5, "ddd", " 2.345 "), (6, "EEE", ""), (7, "FFF", None)],
        "quote_id bigint, code string, quote string")
    got = {r.currency_code: r.exchange_rate for r in cleaning.clean_fx(quotes).collect()}
    assert got == {"CCC": 0.9, "ddd": 2.35, "USD": 1.0}


def test_subscription_overrides_and_rejects(spark):
    offers = spark.createDataFrame(
        [(1, 1, "Arabesq", "Lionia", None, None, "General", dt.datetime(2026, 4, 1)),
         (2, 1, "Arabesq", "Vastan", None, None, "General", dt.datetime(2026, 4, 1)),
         (3, 1, "Tunewave", "Vastan", "€", "4,99 €", "Basic", dt.datetime(2026, 4, 1)),
         (4, 1, "Tunewave", "Osora", "kr", "49 kr", "Duo", dt.datetime(2026, 4, 1)),
         (5, 1, "Tunewave", "Osora", "$", "Free", "Duo", dt.datetime(2026, 4, 1)),
         (6, 1, "Flixora", "Tarora", "$", "$2", "Standard with ads", dt.datetime(2026, 4, 1))],
        "offer_id bigint, batch_id bigint, platform string, region string, currency string, "
        "price string, plan_type string, scraped_ts timestamp_ntz")
    code_maps = spark.createDataFrame([("symbol", "$", "USD"), ("plan_tier", "Duo", "Duo")],
                                      "kind string, key string, value string")
    rates = spark.createDataFrame([("USD", 1.0)], "currency_code string, exchange_rate double")
    rules = spark.createDataFrame(
        [(1, None, "Lionia", "General", 0.5), (2, None, "Vastan", "Basic", 3.49),
         (3, None, "Vastan", "Basic", 3.99), (8, "Flixora", "Tarora", "Standard with ads", 4.99),
         (9, "Cinebox", "Tarora", "Standard with ads", 9.99)],
        "rule_id bigint, platform string, region string, plan_type string, price_usd double")
    priced = cleaning.price_subscriptions(offers, code_maps, rates, rules)
    subs = {r.offer_id: r.price for r in cleaning.clean_subscriptions(priced, code_maps).collect()}
    rejects = {r.offer_id: r.reason for r in cleaning.subscription_rejects(priced).collect()}
    assert subs == {1: 0.5, 2: 0.0, 3: 3.99, 6: 4.99}
    assert rejects == {4: "no_rate", 5: "no_amount"}


def test_describe_and_iqr(spark):
    df = spark.createDataFrame([("A", float(x)) for x in (1, 2, 4, 10)] + [("B", 3.0)],
                               "platform string, price double")
    d = {r.platform: r for r in stats.describe(df, "platform", "price").collect()}
    a = d["A"]
    assert (a["count"], a.mean, a.median, a.std, a.skewness, a.kurtosis) == \
        (4, 4.25, 3.0, 4.031, 0.8483, -0.9292)
    assert d["B"].std is None and d["B"].skewness is None and d["B"].kurtosis is None
    b = stats.iqr_bounds(df.filter("platform = 'A'")).first()
    assert (b.q1, b.q3, b.lower, b.upper) == (1.75, 5.5, -3.875, 11.125)


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 2.0, 5.0), (3.0, 2.0, 7.0)],
                               "price double, hourly_wage_usd double, hours_to_afford double")
    got = {(r.x, r.y): r.r for r in stats.correlation_matrix(df).collect()}
    assert got[("price", "hours_to_afford")] == 1.0
    assert got[("price", "hourly_wage_usd")] is None
    assert got[("hourly_wage_usd", "hourly_wage_usd")] is None


def test_wage_quartiles_with_equal_edges(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 1.0), ("d", 5.0)],
                               "region string, hourly_wage_usd double")
    got = {r.region: r.quartile for r in stats.wage_quartiles(df).collect()}
    assert got == {"a": "Q1 (Lowest)", "b": "Q1 (Lowest)", "c": "Q1 (Lowest)", "d": "Q4 (Highest)"}


def test_best_platform_uses_unrounded_mean(spark):
    aff = spark.createDataFrame(
        [(1, "C1", "R", "A", 10.0, 1.0, 1.0), (2, "C1", "R", "A", 10.0, 1.0, 9.0),
         (3, "C1", "R", "B", 10.0, 1.0, 4.0)],
        "offer_id bigint, country_code string, region string, platform string, price double, "
        "hourly_wage_usd double, hours_to_afford double")
    r = reports.region_affordability(aff).first()
    assert (r.best_platform, r.min_hours, r.avg_hours) == ("B", 1.0, 4.67)


def test_keywords_single_title(spark):
    games = spark.createDataFrame([("Ring of Doom",)], "title string")
    got = {r.term: r.score for r in keywords.top_keywords(games, n=30).collect()}
    assert got == {"doom": 0.57735, "ring": 0.57735, "ring doom": 0.57735}


def test_keywords_by_region_needs_five_titles(spark):
    rows = [("Small", "Alpha Beta")] * 4 + [("Big", "Gamma Delta")] * 5
    games = spark.createDataFrame(rows, "region_name string, title string")
    got = {r.region_name for r in keywords.keywords_by_region(games).collect()}
    assert got == {"Big"}


def test_zip_tables_pads_shorter_side(spark):
    games = spark.createDataFrame([(i, f"t{i}", "US", 1.0) for i in (5, 9, 30)],
                                  "listing_id bigint, title string, region string, current_price double")
    subs = spark.createDataFrame([(2, "A", "R", 1.0)],
                                 "offer_id bigint, platform string, region string, price double")
    got = sorted(((r.pos, r.listing_id, r.offer_id) for r in reports.zip_tables(games, subs).collect()),
                 key=lambda t: t[0])
    assert got == [(1, 5, 2), (2, 9, None), (3, 30, None)]
