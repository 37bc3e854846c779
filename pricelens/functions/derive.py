"""Derived columns: affordability tiers and title features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.parsing import col_of

# Right-closed hour bins and their labels: (0,1], (1,5], (5,15], (15,50], (50,9999].
TIER_EDGES = [0.0, 1.0, 5.0, 15.0, 50.0, 9999.0]
TIER_LABELS = [
    "<1h (Very Affordable)",
    "1-5h (Affordable)",
    "5-15h (Moderate)",
    "15-50h (Expensive)",
    ">50h (Very Expensive)",
]


def tier(c: Column | str, edges: list[float] = TIER_EDGES, labels: list[str] = TIER_LABELS) -> Column:
    """Label of the right-closed bin holding ``c``; NULL outside (edges[0], edges[-1]]."""
    h = col_of(c)
    out = F.lit(None).cast("string")
    for lo, hi, label in reversed(list(zip(edges[:-1], edges[1:], labels))):
        out = F.when((h > F.lit(lo)) & (h <= F.lit(hi)), F.lit(label)).otherwise(out)
    return out


def title_len(c: Column | str) -> Column:
    return F.coalesce(F.length(col_of(c)), F.lit(0)).cast("int")


def word_count(c: Column | str) -> Column:
    """Runs of non-white-space characters; 0 for NULL or blank text."""
    return F.coalesce(F.regexp_count(col_of(c), F.lit(r"(?U)\S+")), F.lit(0)).cast("int")


def has_number(c: Column | str) -> Column:
    return F.coalesce(col_of(c).rlike("[0-9]").cast("int"), F.lit(0))


def has_colon(c: Column | str) -> Column:
    return F.coalesce(col_of(c).contains(":").cast("int"), F.lit(0))
