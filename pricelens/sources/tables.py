"""Raw input tables and lookups.

Every raw table is Parquet under one folder, one file or folder per table.
Loading selects the declared columns only, so the Parquet scan prunes the
rest and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns of each raw table.
RAW_COLUMNS = {
    "plan_offers": ["offer_id", "batch_id", "loaded_at", "platform", "region", "currency",
                    "price", "plan_type", "scraped_at"],
    "store_listings": ["listing_id", "batch_id", "loaded_at", "region", "title", "platforms",
                       "release_date", "current_price", "original_price", "discount",
                       "scraped_at"],
    "fetched_pages": ["page_id", "url", "lang", "status", "html", "fetched_at"],
    "what_if_requests": ["request_id", "query", "region", "hourly_wage_usd", "requested_at"],
    "region_catalog": ["region_name", "platform", "path", "lang"],
    "url_templates": ["platform", "url_template", "url_rank"],
    "wage_payloads": ["payload_id", "request", "country_code", "body", "fetched_at"],
    "fx_quotes": ["quote_id", "code", "quote", "quoted_at"],
    "code_maps": ["kind", "key", "value"],
    "price_rules": ["rule_id", "platform", "region", "plan_type", "price_usd"],
}


# Column types of the fixed lookup tables, so that reading one starts no job to
# look for them.
LOOKUP_SCHEMAS = {
    "code_maps": "kind string, key string, value string",
    "price_rules": "rule_id bigint, platform string, region string, plan_type string, price_usd double",
    "region_catalog": "region_name string, platform string, path string, lang string",
    "url_templates": "platform string, url_template string, url_rank int",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one raw table, keeping only its declared columns."""
    reader = spark.read.schema(LOOKUP_SCHEMAS[name]) if name in LOOKUP_SCHEMAS else spark.read
    df = reader.parquet(table_path(base, name))
    cols = RAW_COLUMNS.get(name)
    return df.select(*cols) if cols else df


# Cell texts that headed CSV files use for a missing value, besides the
# empty cell: "N/A" and "NA".
MISSING_TOKENS = ["", "N/A", "NA"]


def read_csv_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Scan headed CSV files (quoted fields, possibly with line breaks, and an
    optional byte-order mark) with missing-value cells as NULL.

    Cells are read as text first, so that ``N/A`` and ``NA`` can be nulled
    before typing; then, when ``schema`` (a DDL string) is given, columns are
    matched to it by header name and cast with ``try_cast`` (a cell that does
    not fit its type becomes NULL instead of failing the scan). Header names
    lose a leading byte-order mark and surrounding spaces.
    """
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("quote", '"').option("escape", '"').option("inferSchema", False)
           .csv(path))
    names = [c.lstrip("\ufeff").strip() for c in raw.columns]
    cells = [F.when(~F.trim(F.col(f"`{old}`")).isin(MISSING_TOKENS), F.col(f"`{old}`")).alias(new)
             for old, new in zip(raw.columns, names)]
    df = raw.select(*cells)
    if schema is None:
        return df
    fields = spark.createDataFrame([], schema).schema.fields
    return df.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in fields])


def normalise_header(name: str) -> str:
    """A header as a column name: trimmed, lower-cased, spaces to underscores."""
    return "_".join(name.strip().lower().split())


def conform_columns(df: DataFrame, aliases: dict[str, list[str]], prefix: str = "",
                    tags: dict[str, str] | None = None) -> DataFrame:
    """Project a table with loosely named headers onto a fixed layout.

    Headers are compared after ``normalise_header``. Each output column
    ``prefix + name`` takes the first of its ``aliases`` that is present, and
    a missing one raises ``ValueError`` naming the candidates. ``tags`` adds
    literal columns (for example the source and kind of the table). This is
    a projection only: nothing is scanned until the result is used.
    """
    present = {}
    for c in df.columns:
        present.setdefault(normalise_header(c), c)
    cols = []
    for name, candidates in aliases.items():
        found = next((present[normalise_header(a)] for a in candidates
                      if normalise_header(a) in present), None)
        if found is None:
            raise ValueError(f"no column for {name!r} among {candidates!r}; have {df.columns!r}")
        cols.append(F.col(f"`{found}`").alias(prefix + name))
    for name, value in (tags or {}).items():
        cols.append(F.lit(value).alias(prefix + name))
    return df.select(*cols)


# Largest source, in bytes of its files, whose condensed form is broadcast.
BROADCAST_SOURCE_BYTES = 64 << 20


def condensed(df: DataFrame, source: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast if the files that it condenses are small.

    For results that are never larger than their ``source``. Spark overrates
    joined inputs, so it would shuffle a fact table for a few hundred rows. The
    size comes from the file listing; no job runs.
    """
    size = source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(df) if int(str(size)) <= BROADCAST_SOURCE_BYTES else df


def lookup(code_maps: DataFrame, kind: str) -> DataFrame:
    """One kind of the ``code_maps`` lookups as ``(key, value)``. Keys are unique
    within a kind. Spark knows the file's size and broadcasts it while small."""
    return code_maps.filter(F.col("kind") == F.lit(kind)).select("key", "value")


def map_column(df: DataFrame, col: str | Column, table: DataFrame, out: str,
               fallback: bool = True, found: str | None = None) -> DataFrame:
    """Left-join a ``(key, value)`` lookup onto ``df``.

    ``out`` holds the value, or the input itself when ``fallback`` is set and
    the key is unknown. ``found`` optionally names a flag for a hit.
    """
    key = F.col(col) if isinstance(col, str) else col
    tag = f"__lk_{out}"
    right = table.select(F.col("key").alias(f"{tag}_key"), F.col("value").alias(f"{tag}_val"))
    joined = df.join(right, key == F.col(f"{tag}_key"), "left")
    value = F.coalesce(F.col(f"{tag}_val"), key) if fallback else F.col(f"{tag}_val")
    joined = joined.withColumn(out, value)
    if found:
        joined = joined.withColumn(found, F.col(f"{tag}_key").isNotNull())
    return joined.drop(f"{tag}_key", f"{tag}_val")


def spread_for_parsing(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Spread rows over all cores before a costly per-row Python parse.

    ``scan`` is the table that ``df`` was filtered from, if it was.

    Large inputs arrive in many file splits and are returned unchanged, with
    no shuffle. An input that arrives in fewer splits than there are cores
    (for example one file holding a single large row group) is spread
    round-robin first, so that the parse does not run in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (scan or df).rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
