"""Physical-plan checks: lookups are broadcast, Python runs only in the HTML
readers, and per-group top-k uses a partial window-group limit."""

import pytest

from pricelens.operators import reports
from pricelens.plans.inputs import Inputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return Inputs(spark, small_dir)


def test_cleaning_joins_are_broadcast(inputs):
    for df in (inputs.aff, inputs.payoff):
        plan = plan_text(df)
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("build", [
    lambda i: reports.region_affordability(i.aff),
    lambda i: reports.game_price_spread(i.games),
    lambda i: reports.top_deals(i.games),
])
def test_no_python_in_relational_queries(inputs, build):
    plan = plan_text(build(inputs))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_top_k_per_group_limits_before_shuffle(inputs):
    plan = plan_text(reports.affordability_detail(inputs.aff))
    assert plan.count("WindowGroupLimit") >= 2
