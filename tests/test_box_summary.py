"""Box plot numbers checked against a plain-Python computation on made-up values."""

import random


def test_box_summary_matches_brute_force(spark):
    from pricelens.operators.stats import box_summary

    def quantile(vals, p):
        s = sorted(vals)
        h = (len(s) - 1) * p
        lo = int(h)
        hi = min(lo + 1, len(s) - 1)
        return s[lo] + (h - lo) * (s[hi] - s[lo])

    rnd = random.Random(11)
    groups = {"a": [rnd.choice([1.0, 2.0, 2.5, 3.0, 50.0]) for _ in range(40)],
              "b": [7.25], "c": [1.0, 1.0, 1.0, 100.0, -80.0]}
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("a", None), (None, 4.0)]
    df = spark.createDataFrame(rows, "grp string, v double")
    got = {r.grp: r for r in box_summary(df, "chart", "grp", "v").collect()}
    assert set(got) == set(groups)
    for g, vs in groups.items():
        q1, med, q3 = (quantile(vs, p) for p in (0.25, 0.5, 0.75))
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = [v for v in vs if lo <= v <= hi]
        r = got[g]
        assert (r.q1, r.median, r.q3) == (q1, med, q3)
        assert (r.whisker_lo, r.whisker_hi) == (min(inside), max(inside))
        assert r.outliers == len(vs) - len(inside)


def test_histogram_with_a_shared_range(spark):
    from pricelens.operators.stats import histogram

    rows = [("North", 0.0), ("North", 2.4), ("North", 2.5), ("South", 10.0), ("South", None), ("South", 7.5)]
    bins = histogram(spark.createDataFrame(rows, "name string, v double"), "hours", "name", "v", 4, shared_range=True)
    assert sorted(tuple(r) for r in bins.collect()) == [
        ("hours", "North", 1, 0.0, 2.5, 2), ("hours", "North", 2, 2.5, 5.0, 1), ("hours", "South", 4, 7.5, 10.0, 2)]


def test_work_hours_are_charted_by_region_name(spark, small_dir):
    from pricelens.plans.stats import histogram

    maps = spark.read.parquet(f"{small_dir}/code_maps.parquet").filter("kind = 'store_region_name'")
    names = {r["key"]: r["value"] for r in maps.collect()}
    charted = {r["grp"] for r in histogram(spark, small_dir).filter("chart = 'work_hours'").select("grp").distinct().collect()}
    assert "US" in names and names["US"] in charted and not charted & set(names)
