"""Joins of prices to wages: subscription affordability and game pay-off.

Wages are one row per country code (a few hundred rows whatever the size of
the fact tables), so these joins are broadcast hash joins chosen by Spark's
own size check; the fact side is streamed and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.derive import tier
from pricelens.functions.numeric import r2, r3
from pricelens.functions.parsing import release_age
from pricelens.sources.tables import lookup, map_column

AS_OF = "2026-04-08"


def paid_only(df: DataFrame, col: str = "price") -> DataFrame:
    """Rows with a positive price."""
    return df.filter(F.col(col) > 0)


def discounted_only(games: DataFrame, col: str = "discount") -> DataFrame:
    """Game rows with a negative (signed) discount, plus its size as ``abs_discount``."""
    return games.filter(F.col(col) < 0).withColumn("abs_discount", F.abs(col))


def affordability(subs: DataFrame, wages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Paid subscriptions joined to wages on region = country_name.

    A name held by two wage codes gives two rows, one per code. ``keep`` names
    extra subscription columns to carry along.
    """
    w = wages.select("country_code", "hourly_wage_usd",
                     F.col("country_name").alias("__name"))
    out = paid_only(subs).join(w, F.col("region") == F.col("__name"), "inner")
    hours = r2(F.col("price") / F.col("hourly_wage_usd"))
    return (out.withColumn("hours_to_afford", hours)
            .withColumn("affordability_tier", tier("hours_to_afford"))
            .select("offer_id", "country_code", "platform", "region", "plan_type", "plan_tier",
                    "price", "scraped_ts", "hourly_wage_usd", "hours_to_afford",
                    "affordability_tier", *keep))


def game_payoff(games: DataFrame, code_maps: DataFrame, wages: DataFrame,
                as_of: str = AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Games joined to their store country's wage, with pay-off measures.

    ``keep`` names extra game columns to carry along.
    """
    df = map_column(games, "region", lookup(code_maps, "store_country"), "country_name",
                    fallback=False).filter(F.col("country_name").isNotNull())
    w = wages.select("country_code", "hourly_wage_usd", F.col("country_name").alias("__name"))
    df = df.join(w, F.col("country_name") == F.col("__name"), "inner")
    savings = F.when(F.col("original_price").isNotNull(),
                     r2(F.greatest(F.col("original_price") - F.col("current_price"), F.lit(0.0))))
    return df.select(
        "listing_id", "country_code", "region", "country_name", "title", "platforms",
        "current_price", "original_price", "discount", "hourly_wage_usd",
        r3(F.col("current_price") / F.col("hourly_wage_usd")).alias("work_hours_to_afford"),
        r2("current_price").alias("play_hours_to_payoff"),
        savings.alias("savings_usd"),
        F.abs("discount").alias("discount_pct"),
        release_age("release_date", as_of).alias("days_since_release"),
        *keep,
    )


def payoff_table(payoff: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ten-column pay-off view of games with a positive price, rounded to cents.

    ``keep`` names extra pay-off columns to carry along (for model inputs).
    """
    return payoff.filter(F.col("current_price") > 0).select(
        "listing_id", "country_code", "title", "region",
        r2("current_price").alias("current_price"),
        r2("original_price").alias("original_price"),
        r2("discount_pct").alias("discount_pct"),
        r2("hourly_wage_usd").alias("hourly_wage_usd"),
        r2(r3("work_hours_to_afford")).alias("work_hours_to_afford"),
        r2("play_hours_to_payoff").alias("play_hours_to_payoff"),
        r2("savings_usd").alias("savings_usd"),
        "days_since_release",
        *keep,
    )
