"""Whole jobs: one run from raw tables, or stored pages, to written results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.parsing import GAME_PRICE_SYMBOLS, amount_from_text, is_blank, scrape_time
from pricelens.operators import affordability as aff_ops
from pricelens.operators import cleaning, reports
from pricelens.plans import extract
from pricelens.plans.inputs import Inputs
from pricelens.session import new_work_dir
from pricelens.sources.io import write_table


def _not_loaded(raw: DataFrame, key: str, outcome: Column, loaded: DataFrame) -> DataFrame:
    """Ids with rows that are not loaded (``outcome`` is set) and none that is."""
    bad = raw.select(F.col(key).alias("id"), outcome.alias("outcome")).filter(F.col("outcome").isNotNull())
    return (bad.join(loaded.select(F.col(key).alias("id")), "id", "left_anti")
            .groupBy("id").agg(F.max("outcome").alias("outcome")))


def cleaning_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean offers, listings, wages and rates, and account for every record.

    Writes the clean tables ``subscriptions``, ``games``, ``wages`` and ``rates``
    under ``out``, then ``dropped`` (dataset, id, outcome) and last ``tally``, the
    records per dataset and outcome, which is returned. Each id counts once.
    """
    inp, out = Inputs(spark, data_dir), out or new_work_dir(spark, "cleaning_job")

    def written(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_table(df, f"{out}/{name}"))

    raw_offers, raw_listings = inp.raw("plan_offers"), inp.raw("store_listings")
    payloads, quotes = inp.raw("wage_payloads"), inp.raw("fx_quotes")
    offers, listings = written(inp.priced_subs, "priced_offers"), written(inp.listings, "loaded_listings")
    priced = written(cleaning.price_games(listings, inp.code_maps, inp.rates), "priced_listings")
    clean = {
        "subscriptions": ("offer_id", written(cleaning.clean_subscriptions(offers, inp.code_maps), "subscriptions")),
        "games": ("listing_id", written(cleaning.clean_games(priced, inp.code_maps), "games")),
        "wages": ("country_code", written(cleaning.clean_wages(payloads, inp.code_maps), "wages")),
        "rates": ("currency_code", written(cleaning.clean_fx(quotes), "rates")),
    }
    unreadable = F.when(scrape_time("scraped_at").isNull(), F.lit("bad_timestamp"))
    header = F.when(cleaning.is_header_listing(), F.lit("header"))
    codes = payloads.filter("request = 'indicator' AND country_code IS NOT NULL").select("country_code").distinct()
    unnamed = cleaning.wage_code_rejects(payloads, inp.code_maps).select("country_code", F.lit("no_name").alias("why"))
    dropped = [
        ("subscriptions", _not_loaded(raw_offers, "offer_id", unreadable, offers)),
        ("subscriptions", cleaning.subscription_rejects(offers).select("offer_id", "reason")),
        ("games", _not_loaded(raw_listings, "listing_id", F.coalesce(header, unreadable), listings)),
        ("games", listings.filter(is_blank("title")).select("listing_id", F.lit("no_title"))),
        ("games", cleaning.game_rejects(priced).select("listing_id", "reason")),
        ("wages", codes.join(clean["wages"][1], "country_code", "left_anti").join(unnamed, "country_code", "left")
         .select("country_code", F.coalesce("why", F.lit("no_wage")))),
        ("rates", quotes.select(F.col("code").alias("currency_code")).distinct()
         .join(clean["rates"][1], "currency_code", "left_anti").select("currency_code", F.lit("no_rate"))),
    ]
    rejects = None
    for dataset, rows in dropped:
        rows = rows.toDF("id", "outcome").select(F.lit(dataset).alias("dataset"), F.col("id").cast("string"), "outcome")
        rejects = rows if rejects is None else rejects.unionByName(rows)
    records = written(rejects, "dropped").select("dataset", "outcome")
    known = quotes.select(F.col("code").alias("currency_code")).distinct()
    for dataset, (key, rows) in clean.items():
        # A rate for US dollars is added even where none was quoted.
        rows = rows.join(known, key, "left_semi") if dataset == "rates" else rows
        records = records.unionByName(rows.select(F.lit(dataset).alias("dataset"), F.lit("kept").alias("outcome")))
    return written(records.groupBy("dataset", "outcome").agg(F.count("*").alias("records")), "tally")


def pages_to_work_hours(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stored web pages to the price of each plan and game in dollars and hours of work.

    Writes the raw offers and listings, the priced plans and games, and the
    dropped rows with their reason under ``out``. Pages that cannot be read are
    written as rejects. A country name with two wage codes gives two rows.
    """
    inp, out = Inputs(spark, data_dir), out or new_work_dir(spark, "pages_to_work_hours")

    def written(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_table(df, f"{out}/{name}"))

    # Rows read from pages have no id or scrape time of their own.
    unseen = F.lit(None).cast("timestamp_ntz")
    offers = extract.plan_page_extraction(spark, data_dir, f"{out}/plan_pages") \
        .withColumns({"offer_id": F.lit(None).cast("long"), "scraped_ts": unseen})
    listings = extract.store_page_extraction(spark, data_dir, f"{out}/store_pages") \
        .withColumns({"listing_id": F.lit(None).cast("long"), "scraped_ts": unseen})
    priced_offers = written(cleaning.price_subscriptions(offers, inp.code_maps, inp.rates, inp.raw("price_rules")),
                            "priced_offers")
    priced_listings = written(cleaning.price_games(listings, inp.code_maps, inp.rates), "priced_listings")
    plans = written(cleaning.clean_subscriptions(priced_offers, inp.code_maps), "plans")
    games = written(cleaning.clean_games(priced_listings, inp.code_maps), "games")
    write_table(cleaning.subscription_rejects(priced_offers), f"{out}/dropped_plans")
    untitled = listings.filter(is_blank("title")).select(
        "listing_id", F.lit("no_title").alias("reason"), F.lit(None).cast("string").alias("code"), "current_price")
    write_table(cleaning.game_rejects(priced_listings).unionByName(untitled), f"{out}/dropped_games")

    plan_hours = aff_ops.affordability(plans, inp.wages).select(
        F.lit("plan").alias("kind"), F.col("platform").alias("source"), "region", "country_code",
        F.col("plan_type").alias("name"), F.col("price").alias("price_usd"), F.col("hours_to_afford").alias("hours"))
    game_hours = aff_ops.game_payoff(games, inp.code_maps, inp.wages).select(
        F.lit("game").alias("kind"), F.col("region").alias("source"), F.col("country_name").alias("region"),
        "country_code", F.col("title").alias("name"), F.col("current_price").alias("price_usd"),
        F.col("work_hours_to_afford").alias("hours"))
    return plan_hours.unionByName(game_hours)


def reprice_rejects(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Price the offers and listings that cleaning drops for want of an exchange rate.

    Built-in rates are used. The rescued records are written to
    ``rescued_subscriptions`` and ``rescued_games`` under ``out``, in the layout of
    the clean tables, and those without a built-in rate to ``still_dropped``. A
    game's original price gets a built-in rate only where it had none. Returns the
    rescued records.
    """
    inp, out = Inputs(spark, data_dir), out or new_work_dir(spark, "reprice_rejects")
    fallback = inp.raw("fallback_rates")

    def written(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_table(df, f"{out}/{name}"))

    offers = inp.priced_subs.filter("price IS NULL AND amount IS NOT NULL")
    offers = written(cleaning.fill_price(offers, "price", "amount", "code", fallback), "repriced_offers")
    listings = inp.priced_games.filter(F.col("current_price_usd").isNull()
                                       & amount_from_text("current_price", GAME_PRICE_SYMBOLS).isNotNull())
    for kind in ("current_price", "original_price"):
        listings = cleaning.fill_price(listings, f"{kind}_usd", amount_from_text(kind, GAME_PRICE_SYMBOLS), f"{kind}_code", fallback)
    listings = written(listings, "repriced_listings")
    write_table(cleaning.clean_subscriptions(offers, inp.code_maps), f"{out}/rescued_subscriptions")
    write_table(cleaning.clean_games(listings, inp.code_maps), f"{out}/rescued_games")
    records = offers.select(F.lit("subscriptions").alias("dataset"), F.col("offer_id").alias("record_id"),
                            F.col("code").alias("currency_code"), F.col("price").alias("price_usd")).unionByName(
        listings.select(F.lit("games").alias("dataset"), F.col("listing_id").alias("record_id"),
                        F.col("current_price_code").alias("currency_code"), F.col("current_price_usd").alias("price_usd")))
    write_table(records.filter("price_usd IS NULL").drop("price_usd"), f"{out}/still_dropped")
    return records.filter("price_usd IS NOT NULL")


def load_impact(spark: SparkSession, data_dir: str, report: str | None = None, out: str | None = None) -> DataFrame:
    """Bring the regional affordability report up to date after the newest load.

    ``report`` is the folder of the report as it was before. Only regions that the
    load touched are worked out again; the others are taken from it. Without it,
    all regions are. The new report is written to ``region_affordability`` under
    ``out``, and what changed to ``changes``, which is returned.
    """
    inp, out = Inputs(spark, data_dir), out or new_work_dir(spark, "load_impact")

    def written(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_table(df, f"{out}/{name}"))

    newest = inp.raw("plan_offers").agg(F.max("batch_id")).first()[0]
    subs = cleaning.clean_subscriptions(inp.priced_subs, inp.code_maps, keep=("batch_id",))
    aff = written(aff_ops.affordability(subs, inp.wages, keep=("batch_id",)), "affordability")
    changes = written(reports.load_changes(aff, newest), "changes")
    if report is None:
        current = reports.region_affordability(aff)
    else:
        touched = changes.select("region")
        current = reports.region_affordability(aff.join(touched, "region", "left_semi")).unionByName(
            spark.read.parquet(report).join(touched, "region", "left_anti"))
    write_table(current, f"{out}/region_affordability")
    return changes
