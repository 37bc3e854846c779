"""Exact quantiles, found with and without narrowing ranges of values."""

import random

import numpy as np
import pytest

from pricelens.operators.order import exact_quantiles

FRACTIONS = [0.0, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("most", [100_000, 3])
def test_quantiles_match_numpy(spark, most):
    rng = random.Random(5)
    groups = {"wide": [rng.choice([1e-9, 1.0, 1e12]) * rng.random() * rng.choice([1, -1]) for _ in range(700)], "one": [4.0],
              "ties": [rng.choice([1.0, 2.0, 2.5]) for _ in range(50)], None: [1.0, 2.0, 4.0, 10.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("one", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(4)
    got = {r["g"]: r["q"] for r in exact_quantiles(df, ["g"], "v", FRACTIONS, most).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert np.allclose(got[g], np.quantile(values, FRACTIONS), rtol=1e-12, atol=0)
    whole = exact_quantiles(df, [], "v", FRACTIONS, most).first()["q"]
    assert np.allclose(whole, np.quantile([v for _, v in rows if v is not None], FRACTIONS), rtol=1e-12, atol=0)


def test_no_values(spark):
    assert exact_quantiles(spark.createDataFrame([], "v double"), [], "v", [0.5]).first()["q"] is None
