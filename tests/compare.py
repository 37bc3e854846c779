"""Helpers to compare a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import importlib
import math

import duckdb

PLAN_MODULES = ["reports", "cleaning", "explore", "stats", "keywords", "models", "extract",
                "views", "trends", "pipelines"]
TABLES = ["plan_offers", "store_listings", "fetched_pages", "what_if_requests", "region_catalog",
          "url_templates", "wage_payloads", "fx_quotes", "code_maps", "price_rules", "dashboard_views",
          "fallback_rates"]


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_rows, duck, limit: int = 5):
    """Rows only in Spark and rows only in DuckDB (floats compared to 1e-6)."""
    a, b = normalise(spark_rows), normalise(duck)
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b
