"""Property tests: Spark expressions against brute-force Python versions of
the same rules, on generated text (all generated values are made up)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pricelens.functions.parsing import CURRENCY_TOKENS, amount_from_text, discount_value

ALPHABET = list("0123456789.,- %€$£¥RkrSAUCN₹") + [" ", "\t"]


def amount_by_hand(text):
    if text is None:
        return None
    s = text.strip()
    for tok in CURRENCY_TOKENS:
        s = s.replace(tok, "")
    if "." not in s and s.count(",") == 1 and len(s.split(",")[1]) <= 2:
        s = s.replace(",", ".")
    s = "".join(c for c in s if c in "0123456789.")
    if s == "" or s.count(".") > 1 or s == ".":
        return None
    return float(s)


def discount_by_hand(text):
    if text is None:
        return 0.0
    s = text.replace("%", "").strip()
    return float(s) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) else 0.0


texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_amounts_match_brute_force(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.a for r in df.select("i", amount_from_text("v").alias("a")).collect()}
    for i, v in enumerate(values):
        want = amount_by_hand(v)
        assert (got[i] is None and want is None) or abs(got[i] - want) < 1e-9, (v, got[i], want)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_discounts_match_brute_force(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.d for r in df.select("i", discount_value("v").alias("d")).collect()}
    for i, v in enumerate(values):
        assert got[i] == discount_by_hand(v), v


def test_results_survive_repartitioning(spark, small_dir):
    from pricelens.operators import reports
    from pricelens.plans.inputs import Inputs

    aff = Inputs(spark, small_dir).aff
    a = sorted(reports.region_affordability(aff).collect())
    b = sorted(reports.region_affordability(aff.repartition(7, "offer_id")).collect())
    assert a == b
