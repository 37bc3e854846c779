"""Cleaning operators: raw scraped rows to typed, US-dollar tables.

Every operator is a narrow transformation or a join against a small lookup
(symbols, rates, rules, countries). Lookups are broadcast after a row-count
check by size, so a fact table is never shuffled for
cleaning; the one shuffle is the offer/listing de-duplication that collapses
reloaded copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numeric import r2
from pricelens.functions.parsing import (
    CURRENCY_TOKENS,
    GAME_PRICE_SYMBOLS,
    amount_from_text,
    clean_title,
    discount_value,
    has_amount,
    is_blank,
    scrape_time,
    strip_ws,
)
from pricelens.sources.tables import lookup, map_column

WAGE_HOURS_PER_YEAR = 2080.0

# Dollar-priced store regions whose "$" is the local currency.
LOCAL_DOLLAR_REGIONS = {
    "CA": "CAD", "AU": "AUD", "NZ": "NZD", "HK": "HKD", "SG": "SGD", "TW": "TWD", "MX": "MXN",
}

# ---------------------------------------------------------------------------
# Exchange rates
# ---------------------------------------------------------------------------


def usable_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes whose trimmed text is a plain decimal, rounded to cents, non-zero."""
    q = strip_ws("quote")
    value = F.when(q.rlike(r"^[0-9]+(\.[0-9]+)?$"), q.try_cast("double"))
    return (quotes.select("quote_id", F.col("code").alias("currency_code"),
                          r2(value).alias("exchange_rate"))
            .filter(F.col("exchange_rate").isNotNull() & (F.col("exchange_rate") != 0)))


def clean_fx(quotes: DataFrame) -> DataFrame:
    """One rate per currency code (lowest usable quote_id), USD fixed at 1."""
    rates = (usable_quotes(quotes).groupBy("currency_code")
             .agg(F.min_by("exchange_rate", "quote_id").alias("exchange_rate")))
    spark = quotes.sparkSession
    usd = spark.createDataFrame([("USD", 1.0)], "currency_code string, exchange_rate double")
    return rates.unionByName(usd.join(rates, "currency_code", "left_anti"))


def _case_sensitive_row(df: DataFrame) -> DataFrame:
    """The single row of ``df`` in a session with the same settings, but where names may differ in case only."""
    settings, session = df.sparkSession.conf, df.sparkSession.newSession()
    for name, value in settings.getAll.items():
        if settings.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session.createDataFrame([tuple(df.first())], df.schema)


def fx_snapshot(quotes: DataFrame, codes: list[str]) -> DataFrame:
    """One wide row of quote text per code; empty quotes skipped, USD is '1'.

    ``codes`` are the column names to produce (the distinct codes of the
    quotes, a small bounded list). Codes may differ in case only: the row is
    built in one aggregate, which names each column but never looks one up. Such
    a row belongs to a session of its own that tells the cases of names apart,
    since others refuse to write it.
    """
    filled = F.col("quote").isNotNull() & (strip_ws("quote") != "")
    columns = [F.min_by("quote", F.when(filled & (F.col("code") == c), F.col("quote_id"))).alias(c)
               for c in codes if c != "USD"]
    row = quotes.agg(F.lit("1").alias("USD"), *columns)
    return _case_sensitive_row(row) if len({c.lower() for c in row.columns}) < len(row.columns) else row


def rates_with_fallback(snapshot: DataFrame, fallback: DataFrame) -> DataFrame:
    """Rates of a wide snapshot (one column of quote text per code), and built-in
    rates for the codes that it leaves without one.

    Codes are compared exactly, so columns may differ in case only. A quote that
    is not a plain decimal, or is 0 after rounding to cents, gives no rate.
    """
    codes = snapshot.columns
    wide = snapshot.toDF(*[f"quote_{k}" for k in range(len(codes))])
    quotes = wide.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("quote_id"), F.lit(code).alias("code"), F.col(f"quote_{k}").alias("quote"))
        for k, code in enumerate(codes)])))
    quoted = usable_quotes(quotes).select("currency_code", "exchange_rate", F.lit("quote").alias("source"))
    built_in = (fallback.select("currency_code", r2("units_per_usd").alias("exchange_rate"),
                                F.lit("fallback").alias("source"))
                .filter(F.col("exchange_rate").isNotNull()))
    return quoted.unionByName(built_in.join(quoted, "currency_code", "left_anti"))


# ---------------------------------------------------------------------------
# Wage indicator payloads
# ---------------------------------------------------------------------------

_NUMERIC_VARIANT = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _records(body: Column) -> Column:
    """Element 1 of a ``[metadata, records]`` JSON body, NULL when malformed."""
    return F.try_variant_get(F.try_parse_json(body), "$[1]", "array<variant>")


def payload_values(payloads: DataFrame) -> DataFrame:
    """Per indicator payload: the first record with a numeric value, as a wage.

    Adds ``value``, ``year`` and ``hourly_wage_usd`` (value / 2080 rounded to
    cents); all NULL when the body is bad or holds no numeric value.
    """
    recs = _records(F.col("body"))

    def numeric(r):
        return F.schema_of_variant(F.variant_get(r, "$.value", "variant")).rlike(_NUMERIC_VARIANT)

    first = F.get(F.filter(recs, lambda r: F.coalesce(numeric(r), F.lit(False))), 0)
    value = F.try_variant_get(first, "$.value", "double")
    year = F.try_variant_get(first, "$.date", "string").try_cast("int")
    return (payloads.filter(F.col("request") == "indicator")
            .select("payload_id", "country_code",
                    value.alias("value"), year.alias("year"))
            .withColumn("hourly_wage_usd", r2(F.col("value") / F.lit(WAGE_HOURS_PER_YEAR))))


def usable_wages(payloads: DataFrame) -> DataFrame:
    """Per country code, the wage of its lowest payload_id that has one (> 0)."""
    return (payload_values(payloads)
            .filter(F.col("country_code").isNotNull() & (F.col("hourly_wage_usd") > 0))
            .groupBy("country_code")
            .agg(F.min_by(F.struct("hourly_wage_usd", "year"), "payload_id").alias("w"),
                 F.count("*").alias("usable_payloads"))
            .select("country_code", "w.hourly_wage_usd", "w.year"))


def clean_wages(payloads: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Hourly wage proxy per country code, named through the country lookup.

    Codes with no name are dropped here and exposed by ``wage_code_rejects``.
    """
    names = lookup(code_maps, "country")
    return (usable_wages(payloads)
            .join(names.withColumnRenamed("key", "country_code")
                  .withColumnRenamed("value", "country_name"), "country_code", "inner")
            .select("country_code", "hourly_wage_usd", "year", "country_name"))


def wage_code_rejects(payloads: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Codes with a usable wage but no country name, with their payload count."""
    names = lookup(code_maps, "country").withColumnRenamed("key", "country_code")
    counts = (payloads.filter(F.col("request") == "indicator")
              .groupBy("country_code").agg(F.count("*").alias("payloads")))
    return (usable_wages(payloads)
            .join(names, "country_code", "left_anti")
            .join(counts, "country_code", "inner")
            .select("country_code", "payloads", "hourly_wage_usd"))


def country_codes(payloads: DataFrame) -> DataFrame:
    """Codes and names listed in the ``countries`` payloads, each code once."""
    recs = F.try_variant_get(F.try_parse_json("body"), "$[1]",
                             "array<struct<id:string,name:string>>")
    listed = (payloads.filter(F.col("request") == "countries")
              .select("payload_id", F.posexplode(recs).alias("pos", "rec"))
              .select("payload_id", "pos", F.col("rec.id").alias("code"),
                      F.col("rec.name").alias("name"))
              .filter(F.col("code").isNotNull()))
    return (listed.groupBy("code")
            .agg(F.min_by("name", F.struct("payload_id", "pos")).alias("name")))


def latest_wage(payloads: DataFrame) -> DataFrame:
    """Per listed code: wage and year from its lowest-id indicator payload.

    A missing payload, bad JSON, error body, no value or a zero value gives
    NULL for both.
    """
    first_payload = (payloads.filter(F.col("request") == "indicator")
                     .groupBy("country_code")
                     .agg(F.min("payload_id").alias("payload_id")))
    values = payload_values(payloads).select("payload_id", "hourly_wage_usd", "year")
    good = F.col("hourly_wage_usd") > 0
    per_code = (first_payload.join(values, "payload_id", "inner")
                .select(F.col("country_code").alias("code"),
                        F.when(good, F.col("hourly_wage_usd")).alias("hourly_wage_usd"),
                        F.when(good, F.col("year")).alias("year")))
    return (country_codes(payloads).select("code")
            .join(per_code, "code", "left")
            .select("code", "hourly_wage_usd", "year"))


# ---------------------------------------------------------------------------
# Raw history state (one row per offer / listing)
# ---------------------------------------------------------------------------


def current_offers(raw: DataFrame) -> DataFrame:
    """Distinct offers with a parsable scrape time (reloaded copies collapse)."""
    return (raw.withColumn("scraped_ts", scrape_time("scraped_at"))
            .filter(F.col("scraped_ts").isNotNull())
            .dropDuplicates(["offer_id"])
            .withColumn("scrape_date", F.to_date("scraped_ts"))
            .select("offer_id", "batch_id", "platform", "region", "currency", "price",
                    "plan_type", "scraped_ts", "scrape_date"))


def is_header_listing() -> Column:
    return (F.col("region") == "Region") & (F.col("current_price") == "Current Price")


def current_listings(raw: DataFrame) -> DataFrame:
    """Distinct listings, without repeated header rows or unparsable times."""
    return (raw.filter(~F.coalesce(is_header_listing(), F.lit(False)))
            .withColumn("scraped_ts", scrape_time("scraped_at"))
            .filter(F.col("scraped_ts").isNotNull())
            .dropDuplicates(["listing_id"])
            .withColumn("scrape_date", F.to_date("scraped_ts"))
            .select("listing_id", "batch_id", "region", "title", "platforms", "release_date",
                    "current_price", "original_price", "discount", "scraped_ts", "scrape_date"))


# ---------------------------------------------------------------------------
# Subscriptions
# ---------------------------------------------------------------------------


def resolve_currency(df: DataFrame, code_maps: DataFrame, col: str = "currency",
                     out: str = "code") -> DataFrame:
    """ISO code of a printed symbol (exact case), unknown symbols passed through."""
    df = df.withColumn("__sym", strip_ws(col))
    return map_column(df, "__sym", lookup(code_maps, "symbol"), out).drop("__sym")


def attach_rate(df: DataFrame, rates: DataFrame, code: str, out: str) -> DataFrame:
    r = rates.select(F.col("currency_code").alias(f"__rc_{out}"),
                     F.col("exchange_rate").alias(out))
    return df.join(r, F.col(code) == F.col(f"__rc_{out}"), "left").drop(f"__rc_{out}")


def to_usd(amount: Column, code: Column, rate: Column) -> Column:
    """amount in USD: unchanged for USD, else amount / rate; NULL without a rate.

    The amount, often a long expression, is used once, so that it is worked out once.
    """
    return amount / F.when(code == "USD", F.lit(1.0)).when(rate != 0, rate)


def apply_price_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach ``rule_price``: the highest-id rule matching (region, plan_type)
    whose platform is NULL (any) or the row's platform.

    Rules are first reduced to one per key, so each left join keeps the fact
    table's cardinality and no fact row is shuffled.
    """
    specific = (rules.filter(F.col("platform").isNotNull())
                .groupBy("platform", "region", "plan_type")
                .agg(F.max_by("price_usd", "rule_id").alias("__sp_price"),
                     F.max("rule_id").alias("__sp_id"))
                .withColumnRenamed("platform", "__sp_platform")
                .withColumnRenamed("region", "__sp_region")
                .withColumnRenamed("plan_type", "__sp_plan"))
    anyp = (rules.filter(F.col("platform").isNull())
            .groupBy("region", "plan_type")
            .agg(F.max_by("price_usd", "rule_id").alias("__an_price"),
                 F.max("rule_id").alias("__an_id"))
            .withColumnRenamed("region", "__an_region")
            .withColumnRenamed("plan_type", "__an_plan"))
    out = (df.join(specific, (F.col("platform") == F.col("__sp_platform"))
                   & (F.col("region") == F.col("__sp_region"))
                   & (F.col("plan_type") == F.col("__sp_plan")), "left")
           .join(anyp, (F.col("region") == F.col("__an_region"))
                 & (F.col("plan_type") == F.col("__an_plan")), "left"))
    pick_specific = F.col("__sp_id").isNotNull() & (
        F.col("__an_id").isNull() | (F.col("__sp_id") > F.col("__an_id")))
    rule_price = F.when(pick_specific, F.col("__sp_price")).otherwise(F.col("__an_price"))
    has_rule = F.col("__sp_id").isNotNull() | F.col("__an_id").isNotNull()
    return (out.withColumn("rule_price", rule_price).withColumn("has_rule", has_rule)
            .drop("__sp_platform", "__sp_region", "__sp_plan", "__sp_price", "__sp_id",
                  "__an_region", "__an_plan", "__an_price", "__an_id"))


PLACEHOLDER_PLATFORM = "Arabesq"
PLACEHOLDER_PLAN = "General"


def price_subscriptions(offers: DataFrame, code_maps: DataFrame, rates: DataFrame,
                        rules: DataFrame) -> DataFrame:
    """Every offer with its amount, resolved code and final USD ``price``.

    ``price`` is NULL for offers that cleaning drops; ``clean_subscriptions``
    and ``subscription_rejects`` split on it.
    """
    df = offers.withColumn("amount", amount_from_text("price", CURRENCY_TOKENS))
    df = resolve_currency(df, code_maps, "currency", "code")
    df = attach_rate(df, rates, "code", "rate")
    placeholder = (F.col("platform") == PLACEHOLDER_PLATFORM) & (F.col("plan_type") == PLACEHOLDER_PLAN)
    usd = F.when(placeholder, F.lit(0.0)).otherwise(to_usd(F.col("amount"), F.col("code"), F.col("rate")))
    df = apply_price_rules(df.withColumn("usd", usd), rules)
    df = df.withColumn("usd", F.when(F.col("has_rule"), F.col("rule_price")).otherwise(F.col("usd")))
    return df.withColumnRenamed("price", "price_text").withColumn("price", r2("usd"))


def clean_subscriptions(priced: DataFrame, code_maps: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept subscription rows in USD with their plan tier, and the further columns that ``keep`` names."""
    kept = priced.filter(F.col("price").isNotNull())
    kept = map_column(kept, "plan_type", lookup(code_maps, "plan_tier"), "plan_tier")
    return kept.select("offer_id", "platform", "region", "plan_type", "plan_tier", "price",
                       "scraped_ts", F.lit("USD").alias("currency"), *keep)


def subscription_rejects(priced: DataFrame) -> DataFrame:
    """Offers dropped by cleaning with the first reason that applies."""
    reason = F.when(F.col("amount").isNull(), F.lit("no_amount")).otherwise(F.lit("no_rate"))
    return (priced.filter(F.col("price").isNull())
            .select("offer_id", reason.alias("reason"), "code",
                    F.col("price_text").alias("price")))


def fill_price(df: DataFrame, price: str, amount: Column | str, code: str, fallback: DataFrame) -> DataFrame:
    """Fill a missing ``price`` with the ``amount`` at the built-in rate of its currency ``code``.

    Prices that are set stay as they are. Codes are compared exactly; only the
    result is rounded, to cents.
    """
    rates = fallback.filter("units_per_usd > 0").select(F.col("currency_code").alias("__code"), F.col("units_per_usd").alias("__units"))
    amount = F.col(amount) if isinstance(amount, str) else amount
    return (df.join(rates, F.col(code) == F.col("__code"), "left")
            .withColumn(price, F.coalesce(F.col(price), r2(amount / F.col("__units")))).drop("__code", "__units"))


# ---------------------------------------------------------------------------
# Games
# ---------------------------------------------------------------------------


def infer_currency(text: Column, region: Column, default_code: Column) -> Column:
    """Currency of a game price from its symbol and store region."""
    local = F.create_map(*[F.lit(x) for pair in LOCAL_DOLLAR_REGIONS.items() for x in pair])
    dollar = F.coalesce(F.try_element_at(local, region), F.lit("USD"))
    rule = (F.when(text.contains("€"), F.lit("EUR"))
            .when(text.contains("£"), F.lit("GBP"))
            .when(text.contains("¥"), F.when(region == "CN", F.lit("CNY")).otherwise(F.lit("JPY")))
            .when(text.contains("R$"), F.lit("BRL"))
            .when(text.contains("₹"), F.lit("INR"))
            .when(text.contains("$"), dollar)
            .otherwise(F.coalesce(default_code, F.lit("USD"))))
    return F.when(text.isNotNull() & (text != ""), rule)


def with_default_currency(df: DataFrame, code_maps: DataFrame) -> DataFrame:
    return map_column(df, "region", lookup(code_maps, "default_currency"), "default_code",
                      fallback=False)


def price_games(listings: DataFrame, code_maps: DataFrame, rates: DataFrame) -> DataFrame:
    """Listings with cleaned title, both prices in USD and a numeric discount.

    Rows with a NULL or blank raw title are removed. ``current_price`` may be
    NULL here; ``clean_games`` drops those rows.
    """
    df = listings.filter(~is_blank("title"))
    df = with_default_currency(df, code_maps)
    for kind in ("current_price", "original_price"):
        code = f"{kind}_code"
        df = df.withColumn(code, infer_currency(F.col(kind), F.col("region"), F.col("default_code")))
        df = attach_rate(df, rates, code, f"{kind}_rate")
        amount = amount_from_text(kind, GAME_PRICE_SYMBOLS)
        df = df.withColumn(f"{kind}_usd", r2(to_usd(amount, F.col(code), F.col(f"{kind}_rate"))))
    # Spark moves a filter on the price below it and so reads each text twice, unless the
    # filter can tell from the text that there is a price, which is then never NULL.
    priced = has_amount("current_price") & ((F.col("current_price_code") == "USD") | (F.col("current_price_rate") != 0))
    df = df.withColumn("current_price_usd", F.when(priced, F.coalesce("current_price_usd", F.lit(0.0))))
    return (df.withColumn("title_clean", clean_title("title"))
            .withColumn("discount_value", discount_value("discount")))


def clean_games(priced: DataFrame, code_maps: DataFrame) -> DataFrame:
    kept = priced.filter(F.col("current_price_usd").isNotNull())
    kept = map_column(kept, "region", lookup(code_maps, "store_region_name"), "region_name")
    return kept.select(
        "listing_id", "region", "region_name", F.col("title_clean").alias("title"), "platforms",
        "release_date", F.col("current_price_usd").alias("current_price"),
        F.col("original_price_usd").alias("original_price"),
        F.col("discount_value").alias("discount"), "scraped_ts", F.lit("USD").alias("currency"))


def game_rejects(priced: DataFrame) -> DataFrame:
    """Listings dropped for having no USD current price, with the reason."""
    reason = (F.when(amount_from_text("current_price", GAME_PRICE_SYMBOLS).isNull(),
                     F.lit("no_amount")).otherwise(F.lit("no_rate")))
    return (priced.filter(F.col("current_price_usd").isNull())
            .select("listing_id", reason.alias("reason"),
                    F.col("current_price_code").alias("code"), "current_price"))
