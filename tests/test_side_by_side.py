"""Queries that need several models fit them at the same time."""

from threading import Barrier
from unittest.mock import MagicMock

import pytest

from pricelens.operators import models as m
from pricelens.plans import models
from pricelens.session import side_by_side


def test_results_keep_their_names_and_errors_are_raised(spark):
    assert side_by_side(spark, {"b": lambda: spark.range(3).count(), "a": lambda: 1}) == {"b": 3, "a": 1}
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, {"a": lambda: 1 // 0, "b": lambda: 1})


@pytest.mark.parametrize("query, fits", [("regression_metrics", 3), ("confusion_matrix", 2), ("accuracy", 2), ("model_training_job", 3), ("model_forward_check", 3)])
def test_models_are_fitted_at_the_same_time(spark, small_dir, monkeypatch, query, fits):
    # Each made-up fit waits until all others have started, too.
    started = Barrier(fits, timeout=60)

    def fit(*args):
        started.wait()
        return MagicMock(), spark.createDataFrame([(1.0, 1.0), (3.0, 2.0)], "actual double, predicted double")

    for name in ("fit_price_model", "fit_discount_model", "fit_payoff_regressor", "fit_buy_now"):
        monkeypatch.setattr(m, name, fit)
    assert getattr(models, query)(spark, small_dir).count() == (8 if query == "confusion_matrix" else fits)
