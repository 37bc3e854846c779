"""Answers for saved dashboard views: headline numbers, platform profiles, price lists.

Many views share a selection or find the same platforms. Each distinct
selection, or set of platforms, is answered once and joined to its views.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numeric import cents_mean
from pricelens.operators.affordability import paid_only
from pricelens.operators.explore import match_patterns, pattern_queries
from pricelens.operators.order import first_by, ranked_lists, top_k_per_group
from pricelens.session import materialize
from pricelens.sources.io import written
from pricelens.sources.tables import condensed


def _entries(col: str) -> Column:
    """A list's distinct entries without NULLs, sorted; a NULL list has none."""
    return F.array_sort(F.array_distinct(F.array_compact(
        F.coalesce(F.col(col), F.array().cast("array<string>")))))


def _digest(*cols: str) -> Column:
    """A short key that stands for the values of ``cols``."""
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def _selections(views: DataFrame) -> DataFrame:
    """Per view, the names it selects, with keys for its ``selection`` of platforms
    and regions and for its ``shops``."""
    picked = views.select("view_id", _entries("platforms").alias("platforms"), _entries("regions").alias("regions"),
                          _entries("store_regions").alias("stores"))
    return materialize(picked.withColumn("selection", _digest("platforms", "regions"))
                       .withColumn("shops", _digest("stores")))


def _cells(picked: DataFrame) -> DataFrame:
    """The (platform, region) pairs of each distinct selection."""
    return (picked.dropDuplicates(["selection"])
            .select("selection", "regions", F.explode("platforms").alias("platform"))
            .select("selection", "platform", F.explode("regions").alias("region")))


def selection_kpis(views: DataFrame, subs: DataFrame, aff: DataFrame, games: DataFrame) -> DataFrame:
    """Per view, the headline numbers of the platforms, regions and stores that it selects.

    ``platform_count`` counts the selected names, whether or not they have rows.
    An empty selection has counts of 0 and NULL medians. Facts are first counted
    per (platform, region, value) and titles per set of stores, so a selection
    is joined with counts, not with rows.
    """
    picked = _selections(views)
    cells = _cells(picked)

    def middle(facts: DataFrame, value: str, out: str, *more: Column) -> DataFrame:
        counted = facts.groupBy("platform", "region", value).agg(F.count("*").alias("n"))
        return (cells.join(counted, ["platform", "region"]).groupBy("selection")
                .agg(F.percentile(value, 0.5, F.col("n")).alias(out), *more))

    prices = middle(subs, "price", "median_price", F.count_distinct("region").alias("region_count"))
    hours = middle(aff, "hours_to_afford", "median_hours")

    # Titles with the same stores are alike here, and sets of stores are few.
    per_title = games.filter(F.col("title").isNotNull()).groupBy("title").agg(
        F.array_sort(F.collect_set("region_name")).alias("sold_in"))
    alike = per_title.groupBy("sold_in").agg(F.count("*").alias("titles"))
    titles = (picked.dropDuplicates(["shops"]).select("shops", F.explode("stores").alias("store"))
              .join(alike.select("sold_in", "titles", F.explode("sold_in").alias("store")), "store")
              .select("shops", "sold_in", "titles").distinct()
              .groupBy("shops").agg(F.sum("titles").alias("title_count")))
    return (picked.join(prices, "selection", "left").join(hours, "selection", "left").join(titles, "shops", "left")
            .select("view_id", F.coalesce("region_count", F.lit(0)).alias("region_count"),
                    F.size("platforms").cast("long").alias("platform_count"), "median_price",
                    F.coalesce("title_count", F.lit(0)).alias("title_count"), "median_hours"))


def dashboard_charts(views: DataFrame, subs: DataFrame, aff: DataFrame, games: DataFrame,
                     pairs: int = 40, heatmap_regions: int = 50, deals: int = 20) -> DataFrame:
    """The entries ``(chart, name, detail, value)`` of eight charts for each view, over what it selects.

    A selection is made of whole (platform, region) pairs and whole stores. So
    facts are reduced to counts, medians and sums per pair or store once, and
    views are joined with those. Charts without selected rows have no entries.
    """
    picked = _selections(views)
    cells = _cells(picked)
    cell, by_cell = ["platform", "region"], ["selection", "platform", "region"]
    hours = materialize(aff.groupBy(*cell, "affordability_tier", "hours_to_afford").agg(F.count("*").alias("n")))
    prices = paid_only(subs).groupBy(*cell, "plan_tier", "price").agg(F.count("*").alias("n"))
    cents = F.rint(F.col("hours_to_afford") * 100).cast("long") * F.col("n")
    local = materialize(cells.join(
        hours.groupBy(*cell).agg(F.percentile("hours_to_afford", 0.5, F.col("n")).alias("median"),
                                 (F.sum(cents) / F.sum("n")).alias("mean")), cell).select(*by_cell, "median", "mean"))
    chosen = materialize(cells.join(hours, cell))

    def chart(name: str, rows: DataFrame, label: str, value: Column | str, detail: str | None = None) -> DataFrame:
        key = "selection" if "selection" in rows.columns else "shops"
        value = F.col(value) if isinstance(value, str) else value
        rows = rows.select(key, F.lit(name).alias("chart"), F.col(label).alias("name"),
                           (F.col(detail) if detail else F.lit("")).alias("detail"), value.cast("double").alias("value"))
        return picked.select("view_id", key).join(rows, key).drop(key)

    scores = top_k_per_group(local.groupBy("selection", "region").agg(F.avg("median").alias("score")), ["selection"],
                             [F.col("score"), F.col("region")], heatmap_regions)
    winners = local.groupBy("selection", "region").agg(F.min(F.struct("mean", "platform")).getField("platform").alias("platform"))

    stores = picked.dropDuplicates(["shops"]).select("shops", F.explode("stores").alias("region_name"))
    # A title among the deepest discounts of several stores is among those of its own store.
    offers = games.filter((F.col("discount") < 0) & F.col("title").isNotNull()).withColumn("off", F.abs("discount"))
    deepest = [F.col("off").desc(), F.col("title")]
    in_store = top_k_per_group(first_by(offers, ["title", "region_name"], [-F.col("off"), "listing_id"], ["off", "listing_id"]),
                               ["region_name"], deepest, deals).drop("rank")
    best = first_by(stores.join(in_store, "region_name"), ["shops", "title"], [-F.col("off"), "listing_id"], ["region_name", "off"])

    charts = [
        chart("most_affordable_pairs", top_k_per_group(local, ["selection"], [F.col("median"), F.col("region"), F.col("platform")], pairs),
              "region", "median", "platform"),
        chart("affordability_heatmap", local.join(scores.select("selection", "region"), ["selection", "region"]), "region", "median", "platform"),
        chart("tier_counts", chosen.filter("affordability_tier IS NOT NULL").groupBy("selection", "affordability_tier").agg(F.sum("n").alias("rows")),
              "affordability_tier", "rows"),
        chart("platform_median_hours", chosen.groupBy("selection", "platform").agg(F.percentile("hours_to_afford", 0.5, F.col("n")).alias("median")),
              "platform", "median"),
        chart("best_platform_share", winners.groupBy("selection", "platform").agg(F.count("*").alias("regions")), "platform", "regions"),
        chart("tier_price_pivot", cells.join(prices, cell).groupBy("selection", "platform", "plan_tier")
              .agg(F.percentile("price", 0.5, F.col("n")).alias("median")), "platform", "median", "plan_tier"),
        chart("game_region_summary", stores.join(games.groupBy("region_name").agg(cents_mean("current_price").alias("mean")), "region_name"),
              "region_name", "mean"),
        chart("top_deals", top_k_per_group(best, ["shops"], deepest, deals), "title", "off", "region_name"),
    ]
    return reduce(DataFrame.unionByName, charts)


def _found_platforms(views: DataFrame, subs: DataFrame) -> DataFrame:
    """Views whose query finds platforms, with the sorted ``found`` names."""
    queries = pattern_queries(views, "plan_type")
    names = subs.filter(F.col("platform").isNotNull()).select(F.col("platform").alias("title")).distinct()
    matches = match_patterns(queries, names).groupBy("lq").agg(F.array_sort(F.collect_set("title")).alias("found"))
    return materialize(queries.join(matches, "lq").select("view_id", "plan_type", "found"))


def platform_lookup(views: DataFrame, subs: DataFrame, aff: DataFrame) -> DataFrame:
    """Per view, a profile of the platforms that its query, a regular expression, finds.

    Regions, plans and the range of paid prices cover all platforms found. The
    name, median hours and cheapest region are those of the platform with the
    lowest ``offer_id``. Views that find nothing have no row.
    """
    views = _found_platforms(views, subs)
    sets = views.select("found").distinct().select("found", F.explode("found").alias("platform"))
    paid = F.when(F.col("price") > 0, F.col("price"))
    plans = materialize(subs.groupBy("platform", "region", "plan_type").agg(
        F.min("offer_id").alias("first_offer"), F.min(paid).alias("low"), F.max(paid).alias("high")))
    profile = sets.join(plans, "platform").groupBy("found").agg(
        F.min_by("platform", "first_offer").alias("platform"), F.count_distinct("region").alias("regions"),
        F.count_distinct("plan_type").alias("plans"), F.min("low").alias("min_price"), F.max("high").alias("max_price"))
    hours = aff.groupBy("platform").agg(
        F.median("hours_to_afford").alias("median_hours"),
        F.min_by("region", F.struct("price", "offer_id")).alias("cheapest_region"))
    return (views.join(profile.join(hours, "platform", "left"), "found")
            .select("view_id", "platform", "regions", "plans", "min_price", "max_price", "median_hours",
                    "cheapest_region"))


def plan_price_lookup(views: DataFrame, subs: DataFrame) -> DataFrame:
    """Per view, every paid offer of the platforms that its query finds, cheapest first.

    The view's ``plan_type`` limits the offers to that plan, compared exactly;
    NULL stands for all plans. Ranks run from 1 by (price, offer_id).
    """
    views = _found_platforms(views, subs).withColumn("wanted", _digest("found", "plan_type"))
    # Platforms are few, so offers must not be dealt by them: written, the short table of lists is broadcast.
    lists = written(views.dropDuplicates(["wanted"])
                    .select("wanted", F.col("plan_type").alias("plan"), F.explode("found").alias("platform")), "price_lookups")
    lists = condensed(lists, lists)
    paid = paid_only(subs).select("offer_id", "platform", "region", "plan_type", "price")
    one_plan = (lists.filter(F.col("plan").isNotNull()).withColumnRenamed("plan", "plan_type")
                .join(paid, ["platform", "plan_type"]))
    all_plans = lists.filter(F.col("plan").isNull()).drop("plan").join(paid, "platform")
    askers = written(views.select("view_id", "wanted"), "price_lookups")
    return ranked_lists(askers, one_plan.unionByName(all_plans), "wanted", "price", "offer_id").select(
        "view_id", "rank", "offer_id", "platform", "region", "plan_type", "price")
