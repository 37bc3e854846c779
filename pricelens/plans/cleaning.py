"""Cleaning jobs: parsed columns, cleaned tables, rejects and wage/fx lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import derive
from pricelens.functions.parsing import CURRENCY_TOKENS, amount_from_text, clean_title, grouped_amount_from_text, discount_value, is_blank, release_age as release_age_expr
from pricelens.operators import cleaning
from pricelens.operators import affordability as aff_ops
from pricelens.plans.inputs import Inputs
from pricelens.session import new_work_dir
from pricelens.sources.io import write_table, written
from pricelens.sources.tables import lookup, map_column


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plan offer row with the number read from its price text."""
    offers = Inputs(spark, data_dir).raw("plan_offers")
    return offers.select("offer_id", "price",
                         amount_from_text("price", CURRENCY_TOKENS).alias("amount"))


def amounts_grouping_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plan offer's price text read two ways: by the decimal-comma rule
    (``amount``) and with thousands separators understood (``amount_grouped``),
    with a flag where the two readings differ."""
    offers = Inputs(spark, data_dir).raw("plan_offers")
    a = amount_from_text("price", CURRENCY_TOKENS)
    g = grouped_amount_from_text("price", CURRENCY_TOKENS)
    return offers.select("offer_id", "price", a.alias("amount"), g.alias("amount_grouped"),
                         (~a.eqNullSafe(g)).alias("differs"))


def resolve_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plan offer row with the ISO code of its printed symbol."""
    inp = Inputs(spark, data_dir)
    df = cleaning.resolve_currency(inp.raw("plan_offers"), inp.code_maps)
    return df.select("offer_id", "currency", "code")


def infer_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency of both price texts of every listing row."""
    inp = Inputs(spark, data_dir)
    df = cleaning.with_default_currency(inp.raw("store_listings"), inp.code_maps)
    kinds = F.array(
        F.struct(F.lit("current").alias("kind"), F.col("current_price").alias("price_text")),
        F.struct(F.lit("original").alias("kind"), F.col("original_price").alias("price_text")))
    long = df.select("listing_id", "region", "default_code", F.inline(kinds))
    code = cleaning.infer_currency(F.col("price_text"), F.col("region"), F.col("default_code"))
    return long.select("listing_id", "kind", "price_text", code.alias("code"))


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = Inputs(spark, data_dir).raw("store_listings")
    return (listings.filter(~is_blank("title"))
            .select("listing_id", F.col("title").alias("raw_title"),
                    clean_title("title").alias("title")))


def parse_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = Inputs(spark, data_dir).raw("store_listings")
    return listings.select("listing_id", F.col("discount").alias("discount_text"),
                           discount_value("discount").alias("discount"))


def release_age(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = Inputs(spark, data_dir).raw("store_listings")
    return listings.select("listing_id", "release_date",
                           release_age_expr("release_date").alias("days_since_release"))


def affordability_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    aff = Inputs(spark, data_dir).aff
    return aff.select("offer_id", "country_code", "hours_to_afford", "affordability_tier")


def title_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, word count and digit/colon flags of titles of priced games."""
    games = Inputs(spark, data_dir).games
    return title_feature_rows(games).drop("original_price")


def title_feature_rows(games: DataFrame) -> DataFrame:
    t = F.col("title")
    return games.filter(F.col("original_price") > 0).select(
        "listing_id", "title",
        derive.title_len(t).alias("title_len"), derive.word_count(t).alias("word_count"),
        derive.has_number(t).alias("has_number"), derive.has_colon(t).alias("has_colon"),
        derive.has_colon(t).alias("has_subtitle"), "original_price")


def map_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store code to region name and plan name to tier, falling back to the input."""
    inp = Inputs(spark, data_dir)
    regions = inp.raw("store_listings").select(F.col("region").alias("value")).distinct() \
        .filter(F.col("value").isNotNull())
    plans = inp.raw("plan_offers").select(F.col("plan_type").alias("value")).distinct() \
        .filter(F.col("value").isNotNull())
    r = map_column(regions, "value", lookup(inp.code_maps, "store_region_name"), "label",
                   found="mapped").withColumn("kind", F.lit("region"))
    p = map_column(plans, "value", lookup(inp.code_maps, "plan_tier"), "label",
                   found="mapped").withColumn("kind", F.lit("plan"))
    cols = ["kind", "value", "label", "mapped"]
    return r.select(*cols).unionByName(p.select(*cols))


def clean_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange rates per code, written as the fx table and read back."""
    rates = cleaning.clean_fx(Inputs(spark, data_dir).raw("fx_quotes"))
    path = write_table(rates, new_work_dir(spark, "fx") + "/fx")
    return spark.read.parquet(path)


def fx_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = Inputs(spark, data_dir).raw("fx_quotes")
    # The column set is the distinct currency codes: a small, bounded list.
    codes = sorted(r["code"] for r in quotes.select("code").distinct().collect())
    return cleaning.fx_snapshot(quotes, codes)


def fx_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates of the wide snapshot with built-in rates for the gaps, written and read back."""
    rates = cleaning.rates_with_fallback(fx_snapshot(spark, data_dir), Inputs(spark, data_dir).raw("fallback_rates"))
    return written(rates, "fx_with_fallback")


def clean_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wages per code, written with the rejected codes, and read back."""
    inp = Inputs(spark, data_dir)
    payloads = inp.raw("wage_payloads")
    out = new_work_dir(spark, "wages")
    write_table(cleaning.wage_code_rejects(payloads, inp.code_maps), out + "/wage_code_rejects")
    path = write_table(cleaning.clean_wages(payloads, inp.code_maps), out + "/wages")
    return spark.read.parquet(path)


def wage_code_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return cleaning.wage_code_rejects(inp.raw("wage_payloads"), inp.code_maps)


def country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.country_codes(Inputs(spark, data_dir).raw("wage_payloads"))


def latest_wage(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.latest_wage(Inputs(spark, data_dir).raw("wage_payloads"))


def clean_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions in USD: writes the subs table and its rejects, returns subs."""
    inp = Inputs(spark, data_dir)
    priced = inp.priced_subs.persist()
    out = new_work_dir(spark, "subs")
    write_table(cleaning.subscription_rejects(priced), out + "/subscription_rejects")
    path = write_table(cleaning.clean_subscriptions(priced, inp.code_maps), out + "/subs")
    priced.unpersist()
    return spark.read.parquet(path)


def subscription_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.subscription_rejects(Inputs(spark, data_dir).priced_subs)


def clean_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games in USD: writes the games table and its dropped rows, returns games."""
    inp = Inputs(spark, data_dir)
    priced = inp.priced_games.persist()
    out = new_work_dir(spark, "games")
    write_table(cleaning.game_rejects(priced), out + "/game_rejects")
    path = write_table(cleaning.clean_games(priced, inp.code_maps), out + "/games")
    priced.unpersist()
    return spark.read.parquet(path)


def affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Affordability rows, written as the aff table and read back."""
    aff = Inputs(spark, data_dir).aff
    path = write_table(aff, new_work_dir(spark, "aff") + "/aff")
    return spark.read.parquet(path)


def game_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game pay-off rows, written as the payoff table and read back."""
    payoff = Inputs(spark, data_dir).payoff
    path = write_table(payoff, new_work_dir(spark, "payoff") + "/payoff")
    return spark.read.parquet(path)


def payoff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return aff_ops.payoff_table(Inputs(spark, data_dir).payoff)
