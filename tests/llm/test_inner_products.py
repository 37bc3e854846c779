"""The search for the largest inner products against all products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import inner_products
from pricelens.llm.inner_products import largest_products

SHAPE = "vec_id long, embedding array<double>, score string"


def plain(rows, k, scale=1024):
    usable = [(i, [math.floor(scale * x) for x in v]) for i, v, _ in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in usable:
        if q % 100 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    return sorted(out)


@pytest.mark.parametrize("block", [2048, 3])
def test_largest_products(spark, monkeypatch, block):
    monkeypatch.setattr(inner_products, "QUERY_BLOCK", block)
    monkeypatch.setattr(inner_products, "LONGEST", 40)
    rng = np.random.default_rng(2)
    rows = [(k, v.tolist(), "") for k, v in enumerate(rng.normal(size=(700, 12)) * rng.gamma(1, 2, (700, 1)))]
    rows += [(700 + k, rows[5][1], "") for k in range(15)]  # ties
    rows += [(800, None, ""), (801, [None] * 12, ""), (802, [math.nan] * 12, ""), (900, [0.0] * 12, ""), (901, [1.0, -2.0], ""), (902, [], "")]
    table = spark.createDataFrame(rows, SHAPE)
    got = largest_products(table, table.filter(F.col("vec_id") % 100 == 0)).collect()
    assert sorted(map(tuple, got)) == plain(rows, 10)


def test_few_large_and_no_vectors(spark):
    rows = [(100, [1e9, 1.0], ""), (2, [3e8, 5.0], ""), (3, [-1e9, 0.0], ""), (4, [2.0, 2.0], "")]
    table = spark.createDataFrame(rows, SHAPE)
    ask = F.col("vec_id") % 100 == 0
    got = [tuple(r) for r in largest_products(table, table.filter(ask), scale=1).orderBy("rank").collect()]
    assert got == [(100, 1, 2, 3 * 10 ** 17 + 5), (100, 2, 4, 2 * 10 ** 9 + 2), (100, 3, 3, -10 ** 18)]
    assert largest_products(table, table.filter(ask)).filter("rank = 1").first()["score"] == 2 ** 63 - 1  # beyond 64 bits
    for none in (table.limit(0), table.filter(~ask)):
        assert largest_products(none, none.filter(ask)).count() == 0
