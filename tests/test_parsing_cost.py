"""Price texts are read in one go, however long the steps that read them."""

from pyspark.sql import functions as F

from pricelens.functions.parsing import GAME_PRICE_SYMBOLS, amount_from_text, discount_value, has_amount, store_date
from pricelens.operators.cleaning import clean_games, price_games, to_usd


def test_each_text_is_trimmed_once(spark):
    texts = spark.createDataFrame([("9,99",), ("€ 1,260",), ("1.2.3",), (".",), ("",), (None,), ("5,9 €",)], "t string")
    amounts = texts.select("t", amount_from_text("t", GAME_PRICE_SYMBOLS).alias("amount"))
    assert [r.amount for r in amounts.collect()] == [9.99, 1260.0, None, None, None, None, 5.9]
    plan = texts.select(amount_from_text("t", GAME_PRICE_SYMBOLS))._jdf.queryExecution().analyzed().toString()
    assert plan.count("btrim(") <= 2  # the expression and the column name made from it


def test_store_dates(spark):
    texts = ["8 Apr, 2020", "31 DEC, 1999", "30 Feb, 2021", "1 Foo, 2020", "", None]
    dates = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").select("k", F.date_format(store_date("t"), "yyyy-MM-dd").alias("d"))
    assert [r.d for r in dates.orderBy("k").collect()] == ["2020-04-08", "1999-12-31", None, None, None, None]


def test_dates_whatever_the_case_and_length_of_their_parts(spark):
    texts = ["08 aPR, 2020", "18 apr, 2020", "8 Apr, 2020 ", " 8 Apr, 2020", "8  Apr, 2020", "8 Apr, 20201", "0 Jan, 2020"]
    dates = spark.createDataFrame(list(enumerate(texts)), "k int, t string").select("k", F.date_format(store_date("t"), "yyyy-MM-dd").alias("d"))
    assert [r.d for r in dates.orderBy("k").collect()] == ["2020-04-08", "2020-04-18", None, None, None, None, None]
    plan = spark.createDataFrame([("8 Apr, 2020",)], "t string").select(store_date("t").alias("d"))._jdf.queryExecution().analyzed().toString()
    assert "regexp_extract" not in plan and plan.lower().count("rlike") == 1


def test_an_amount_is_worked_out_once_for_its_dollars(spark):
    rows = spark.createDataFrame([(5.0, "USD", None), (5.0, "EUR", 0.5), (5.0, "EUR", None), (5.0, "EUR", 0.0), (None, "USD", 1.0), (5.0, None, 2.0)],
                                 "amount double, code string, rate double")
    usd = rows.select(to_usd(F.abs("amount"), F.col("code"), F.col("rate")).alias("usd"))
    assert [r.usd for r in usd.collect()] == [5.0, 10.0, None, None, None, 2.5]
    assert usd._jdf.queryExecution().analyzed().toString().count("abs(") == 1


def test_a_text_tells_whether_it_has_an_amount(spark):
    texts = ["9,99", "1.5", "1.2.3", "1.\n2.3", ".", ",", "", "Free", "5.", ".5", "€ 1,260", "1,2,3.4", "R$", "٣", "9" * 400, "12,5\nR$", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select(F.coalesce(has_amount("t"), F.lit(False)).alias("has"), amount_from_text("t", GAME_PRICE_SYMBOLS).isNotNull().alias("read")).collect()
    assert [r.has for r in found] == [r.read for r in found] and sum(r.read for r in found) == 8


def test_games_without_a_price_are_dropped_before_prices_are_read(spark):
    # Made-up listings: (current price, original price, discount).
    prices = [("$5.00", "$10.00", "-50%"), ("€4,00", None, None), ("5 ¥", "€1.2.3", "x"), ("Free", "$1", "-1%"), (None, "$1", ""), ("", "$1", "+.5"), ("£3", "$1", "-5.%")]
    listings = spark.createDataFrame([(k, "US", f"Game {k}", None, None, *p, None) for k, p in enumerate([*prices, prices[0]])],
                                     "listing_id long, region string, title string, platforms string, release_date string, "
                                     "current_price string, original_price string, discount string, scraped_ts timestamp_ntz")
    code_maps = spark.createDataFrame([("store_region_name", "US", "United States")], "kind string, key string, value string")
    rates = spark.createDataFrame([("EUR", 0.5), ("JPY", 0.0), ("GBP", None)], "currency_code string, exchange_rate double")
    games = clean_games(price_games(listings, code_maps, rates), code_maps)
    found = games.orderBy("listing_id").select("listing_id", "current_price", "original_price", "discount").collect()
    assert [tuple(r) for r in found] == [(0, 5.0, 10.0, -50.0), (1, 8.0, None, 0.0), (7, 5.0, 10.0, -50.0)]
    filters = [line for line in games._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("regexp_replace" in line for line in filters)


def test_discounts_are_read_once(spark):
    texts = ["-75%", "+5", " -.5 %", "5.", "1e3", "NaN", "--5", ".", "", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").select("k", discount_value("t").alias("d"))
    assert [r.d for r in rows.orderBy("k").collect()] == [-75.0, 5.0, -0.5, 5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    assert rows._jdf.queryExecution().analyzed().toString().count("btrim(") == 1
