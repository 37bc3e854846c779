"""Ranks within groups by price ranges, against a brute-force ranking of
made-up rows with one hot group and many equal prices."""

import random
from pricelens.operators.order import rank_within_groups


def test_rank_within_groups_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [("hot", i, float(rnd.choice([1, 2, 2, 2, 3, 5, 8, 13]))) for i in range(3000)]
    rows += [(f"g{k}", i, float(rnd.randint(0, 4))) for k in range(20) for i in range(rnd.randint(1, 30))]
    rows += [("single", 1, 0.0)]
    df = spark.createDataFrame(rows, "grp string, id long, price double")
    got = {(r.grp, r.id): r.rank for r in rank_within_groups(df, ["grp"], "price", "id", buckets=6).collect()}
    want = {}
    by = {}
    for g, i, p in rows:
        by.setdefault(g, []).append((p, i))
    for g, items in by.items():
        for pos, (_, i) in enumerate(sorted(items), start=1):
            want[(g, i)] = pos
    assert got == want
