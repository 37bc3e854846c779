"""Report aggregations over the affordability, subscription and game tables.

Medians are exact (``percentile`` keeps one count per distinct value of a
group, and prices are cents, so a group's state stays small even when one
region holds a third of the rows). Means of cent-rounded values are summed
as integer cents so that results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.numeric import cents_mean, r2, safe_div
from pricelens.operators.order import first_by, position_index, top_k, top_k_per_group
from pricelens.session import materialize


def cents_sum(c: str) -> Column:
    return F.sum(F.rint(F.col(c) * 100).cast("long"))


# --- subscription affordability -------------------------------------------


def hours_pivot(aff: DataFrame, rounded: bool = True) -> DataFrame:
    """Median hours per (region, platform), long form."""
    m = F.median("hours_to_afford")
    return aff.groupBy("region", "platform").agg((r2(m) if rounded else m).alias("median_hours"))


def pivot_wide(long: DataFrame, row: str, col: str, value: str, values: list[str]) -> DataFrame:
    """Pivot a long table for display; ``values`` avoids a discovery job."""
    return long.groupBy(row).pivot(col, values).agg(F.first(value))


def region_affordability(aff: DataFrame) -> DataFrame:
    """Per region: mean price, first wage, mean and min hours, best platform.

    Two aggregates: per (region, platform) sums and counts, then per region;
    the best platform is the least (mean hours, platform) struct.
    """
    per_pair = aff.groupBy("region", "platform").agg(
        cents_sum("price").alias("p_cents"), cents_sum("hours_to_afford").alias("h_cents"),
        F.count("*").alias("n"), F.min("hours_to_afford").alias("h_min"),
        F.min_by("hourly_wage_usd", F.struct("offer_id", "country_code")).alias("wage"),
        F.min(F.struct("offer_id", "country_code")).alias("first_key"))
    return per_pair.groupBy("region").agg(
        r2(F.sum("p_cents") / F.sum("n") / 100.0).alias("avg_price"),
        F.min_by("wage", "first_key").alias("wage"),
        r2(F.sum("h_cents") / F.sum("n") / 100.0).alias("avg_hours"),
        r2(F.min("h_min")).alias("min_hours"),
        F.min(F.struct((F.col("h_cents") / F.col("n")).alias("m"), F.col("platform").alias("p")))
        .getField("p").alias("best_platform"),
    )


def load_changes(aff: DataFrame, newest: int | None) -> DataFrame:
    """What the load ``newest`` changed in each region that it has rows of.

    ``aff`` holds affordability rows with their ``batch_id``. Mean hours and the
    platform with the lowest mean are given without that load (NULL if the region
    is new) and with it. Nothing is rounded.
    """
    old = F.col("batch_id") != F.lit(newest).cast("long")
    cents = F.rint(F.col("hours_to_afford") * 100).cast("long")
    pairs = aff.groupBy("region", "platform").agg(
        F.sum(cents).alias("cents"), F.count("*").alias("n"),
        F.sum(F.when(old, cents)).alias("old_cents"), F.count_if(old).alias("old_n"))

    def best(total: str, n: str) -> Column:
        return F.min(F.when(F.col(n) > 0, F.struct(safe_div(F.col(total), F.col(n)), "platform"))).getField("platform")

    return (pairs.groupBy("region")
            .agg(F.sum(F.col("n") - F.col("old_n")).alias("new_rows"),
                 (safe_div(F.sum("old_cents"), F.sum("old_n")) / 100).alias("old_hours"),
                 (F.sum("cents") / F.sum("n") / 100).alias("new_hours"),
                 best("old_cents", "old_n").alias("old_platform"), best("cents", "n").alias("new_platform"))
            .filter("new_rows > 0"))


def best_platform_share(summary: DataFrame) -> DataFrame:
    return summary.groupBy("best_platform").agg(F.count("*").alias("regions"))


def tier_counts(aff: DataFrame) -> DataFrame:
    return (aff.filter(F.col("affordability_tier").isNotNull())
            .groupBy("affordability_tier").agg(F.count("*").alias("rows")))


def platform_median_hours(aff: DataFrame) -> DataFrame:
    return aff.groupBy("platform").agg(F.median("hours_to_afford").alias("median_hours"))


def affordability_detail(aff: DataFrame, n: int = 30) -> DataFrame:
    ranked = top_k_per_group(aff, ["platform"],
                             [F.col("hours_to_afford"), F.col("offer_id"), F.col("country_code")], n)
    return ranked.select("platform", F.col("rank").cast("int"), "region", "plan_type", "price",
                         "hourly_wage_usd", "hours_to_afford", "affordability_tier")


def most_affordable_pairs(aff: DataFrame, n: int = 40) -> DataFrame:
    med = hours_pivot(aff, rounded=False)
    out = top_k(med, [F.col("median_hours"), F.col("region"), F.col("platform")], n)
    return out.select(F.col("rank").cast("int"), "region", "platform", "median_hours")


def affordability_heatmap(aff: DataFrame, n: int = 50) -> DataFrame:
    med = hours_pivot(aff, rounded=False)
    scores = med.groupBy("region").agg(F.avg("median_hours").alias("score"))
    kept = scores.orderBy("score", "region").limit(n)
    # ``kept`` has at most n rows, so broadcasting it is bounded.
    return (med.join(F.broadcast(kept), "region", "inner")
            .select("region", "platform", "median_hours", "score"))


def first_per_key(aff: DataFrame) -> DataFrame:
    return first_by(aff, ["region", "platform"], ["offer_id", "country_code"],
                    ["offer_id", "plan_type", "price", "hours_to_afford"])


def extreme_regions(summary: DataFrame, n: int = 15) -> DataFrame:
    low = top_k(summary, [F.col("avg_hours").asc(), F.col("region").asc()], n)
    high = top_k(summary, [F.col("avg_hours").desc(), F.col("region").asc()], n)
    pick = ["side", F.col("rank").cast("int").alias("rank"), "region", "avg_hours"]
    return (low.withColumn("side", F.lit("lowest")).select(*pick)
            .unionByName(high.withColumn("side", F.lit("highest")).select(*pick)))


# --- subscription prices ----------------------------------------------------


def tier_price_pivot(subs: DataFrame) -> DataFrame:
    return (subs.filter(F.col("price") > 0).groupBy("platform", "plan_tier")
            .agg(r2(F.median("price")).alias("median_price")))


def region_price_pivot(subs: DataFrame) -> DataFrame:
    med = (subs.filter(F.col("price") > 0).groupBy("region", "platform")
           .agg(r2(F.median("price")).alias("median_price")))
    ends = med.groupBy("region").agg(
        F.min(F.struct(F.col("median_price").alias("m"), F.col("platform").alias("p")))
        .getField("p").alias("cheapest_platform"),
        F.min(F.struct((-F.col("median_price")).alias("m"), F.col("platform").alias("p")))
        .getField("p").alias("dearest_platform"))
    return med.join(ends, "region").select("region", "platform", "median_price",
                                           "cheapest_platform", "dearest_platform")


def price_dispersion(subs: DataFrame) -> DataFrame:
    agg = (subs.filter(F.col("price") > 0).groupBy("platform", "plan_tier")
           .agg(r2(F.min("price")).alias("min_price"), r2(F.max("price")).alias("max_price"),
                r2(F.median("price")).alias("median_price"),
                F.count_distinct("region").alias("regions")))
    ratio = F.when(F.col("min_price") != 0, r2(F.col("max_price") / F.col("min_price")))
    return agg.withColumn("ratio", ratio)


def plan_price_list(subs: DataFrame, n: int = 40) -> DataFrame:
    ranked = top_k_per_group(subs.filter(F.col("price") > 0), ["platform"],
                             [F.col("price"), F.col("offer_id")], n)
    return ranked.select("platform", F.col("rank").cast("int"), "offer_id", "region",
                         "plan_type", "price")


# --- games -------------------------------------------------------------------


def game_region_summary(games: DataFrame) -> DataFrame:
    return games.groupBy("region_name").agg(
        r2(cents_mean("current_price")).alias("avg_current"),
        r2(cents_mean("original_price")).alias("avg_original"),
        r2(F.avg("discount")).alias("avg_discount"),
        F.count("title").alias("titles"))


def game_price_spread(games: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` titles whose first price per store region varies most.

    The per (title, region) prices are read twice (spreads, then the kept
    titles' rows), so they are written once rather than recomputed.
    """
    titled = games.filter(F.col("title").isNotNull())
    per_region = materialize(
        first_by(titled, ["title", "region_name"], ["listing_id"], ["current_price"])
        .withColumnRenamed("current_price", "price"))
    spread = (per_region.groupBy("title")
              .agg(r2(F.max("price") - F.min("price")).alias("spread")))
    kept = spread.orderBy(F.col("spread").desc(), F.col("title")).limit(n)
    # At most n titles: a bounded broadcast.
    return (per_region.join(F.broadcast(kept), "title", "inner")
            .select("title", "region_name", "price", "spread"))


def top_deals(games: DataFrame, n: int = 50) -> DataFrame:
    deals = games.filter((F.col("discount") < 0) & F.col("title").isNotNull()) \
        .withColumn("discount_pct", F.abs("discount"))
    best = first_by(deals, ["title"], [(-F.col("discount_pct")), F.col("listing_id")],
                    ["region_name", "discount_pct", "current_price", "original_price"])
    out = top_k(best, [F.col("discount_pct").desc(), F.col("title")], n)
    return out.select(F.col("rank").cast("int"), "title", "region_name", "discount_pct",
                      "current_price", "original_price")


def cheapest_in_work_hours(payoff_view: DataFrame, n: int = 20) -> DataFrame:
    out = top_k(payoff_view, [F.col("work_hours_to_afford"), F.col("listing_id"),
                              F.col("country_code")], n)
    return out.select(F.col("rank").cast("int"), "listing_id", "title", "region",
                      "work_hours_to_afford")


def zip_tables(games: DataFrame, subs: DataFrame) -> DataFrame:
    """Games and subscriptions side by side by position (1-based), NULL-padded."""
    left = position_index(games.select("listing_id", "title", F.col("region").alias("game_region"),
                                       "current_price"), "listing_id")
    right = position_index(subs.select("offer_id", "platform", F.col("region").alias("sub_region"),
                                       "price"), "offer_id")
    return left.join(right, "pos", "full_outer").select(
        "pos", "listing_id", "title", "game_region", "current_price",
        "offer_id", "platform", "sub_region", "price")
