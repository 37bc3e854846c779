"""Coverage of stored pages, and whole jobs from pages or raw tables to results.

Pages, offers and rates are made up for the tests.
"""

from pyspark.sql import functions as F

from pricelens.operators.cleaning import rates_with_fallback
from pricelens.plans import pipelines
from pricelens.sources.tables import read_table


def test_rates_fall_back_for_codes_without_a_plain_quote(spark):
    snapshot = spark.range(1).select(F.lit("1").alias("USD"), F.lit(" 0.925 ").alias("EUR"), F.lit("0.00").alias("eur"),
                                     F.lit("1,351.20").alias("KRW"), F.lit(None).cast("string").alias("JPY"))
    built_in = spark.createDataFrame([("EUR", 0.8), ("KRW", 1300.456), ("JPY", 150.0)], "currency_code string, units_per_usd double")
    rates = {tuple(r) for r in rates_with_fallback(snapshot, built_in).collect()}
    assert rates == {("USD", 1.0, "quote"), ("EUR", 0.92, "quote"), ("KRW", 1300.46, "fallback"), ("JPY", 150.0, "fallback")}
    assert {r.source for r in rates_with_fallback(snapshot.limit(0), built_in).collect()} == {"fallback"}


def test_every_record_is_kept_or_dropped(spark, small_dir):
    tally = {}
    for r in pipelines.cleaning_job(spark, small_dir).collect():
        tally[r.dataset] = tally.get(r.dataset, 0) + r.records
    assert tally["subscriptions"] == read_table(spark, small_dir, "plan_offers").select("offer_id").distinct().count()
    assert tally["games"] == read_table(spark, small_dir, "store_listings").select("listing_id").distinct().count()
