"""Labels searched over a region's pages as one text, and plan pages read where they lie.
All page texts are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pricelens.operators.order import running_totals

LABELS = ["Basic", "Family Pack", "A b c", "Kids"]


def joined_texts_by_hand(tagged, texts):
    """(region, label, window of text around the label's first hit)."""
    out = []
    for region in {r for _, _, r, _ in tagged}:
        pages = sorted((rank, page) for page, platform, r, rank in tagged if r == region and platform == "Arabesq")
        whole = " ".join(texts[page] or "" for _, page in pages)
        for label in LABELS:
            at = whole.lower().find(label.lower())
            if at >= 0:
                out.append((region, label, whole[max(0, at - 20):at + len(label) + 30]))
    return out


def test_running_totals(spark):
    rows = [(k % 3 == 0, k, k * 7 % 11) for k in range(500)]
    df = spark.createDataFrame(rows, "grp boolean, k int, n int").repartition(7)
    got = {r["k"]: (r["total"], r["place"]) for r in running_totals(df, ["grp"], ["k"], {"total": F.col("n"), "place": F.lit(1)}).collect()}
    for grp in (True, False):
        total = place = 0
        for _, k, n in (r for r in rows if r[0] == grp):
            assert got[k] == (total, place)
            total, place = total + n, place + 1
