"""Price history: how each offered plan's US-dollar price moves over time.

The subscription table holds one row per offer, and one plan (platform,
region, plan type) is usually offered again on every scrape date. A plan's
price on a date is the price of its last offer scraped that day (the
highest offer id breaks ties); changes compare each date with the plan's
previous scrape date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.numeric import r2

PLAN_KEY = ["platform", "region", "plan_type"]


def daily_prices(subs: DataFrame) -> DataFrame:
    """One price per plan and scrape date, with the number of offers seen.

    ``max_by`` on a struct is a partial aggregate, so a plan or a date with
    very many offers is reduced before the shuffle.
    """
    return (subs.withColumn("scrape_date", F.to_date("scraped_ts"))
            .groupBy(*PLAN_KEY, "scrape_date")
            .agg(F.max_by("price", F.struct("scraped_ts", "offer_id")).alias("price"),
                 F.count("*").alias("offers")))


def price_changes(subs: DataFrame) -> DataFrame:
    """Per plan and scrape date after its first: the previous date and price,
    the change in US dollars and the change in percent (NULL from a zero
    price). Unchanged prices are kept, with a change of 0.

    The window sees one row per plan and date, so a plan's partition grows
    with the number of scrape dates, not with the number of offers.
    """
    cents = F.rint(F.col("price") * 100).cast("long")
    daily = daily_prices(subs).withColumn("cents", cents)
    w = Window.partitionBy(*PLAN_KEY).orderBy("scrape_date")
    with_prev = (daily.withColumn("prev_date", F.lag("scrape_date").over(w))
                 .withColumn("prev_cents", F.lag("cents").over(w))
                 .filter(F.col("prev_date").isNotNull()))
    change = F.col("cents") - F.col("prev_cents")
    return with_prev.select(
        *PLAN_KEY, "scrape_date", "prev_date",
        (F.col("prev_cents") / 100.0).alias("prev_price"), "price",
        (change / 100.0).alias("change_usd"),
        F.when(F.col("prev_cents") != 0, r2(change * 100.0 / F.col("prev_cents"))).alias("change_pct"),
        "offers")
