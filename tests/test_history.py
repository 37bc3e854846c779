"""Price changes between scrape dates, checked against a brute-force Python
version on small made-up subscription rows (names and prices are invented)."""

import datetime as dt
import random

from pricelens.operators.history import price_changes

SCHEMA = "offer_id long, platform string, region string, plan_type string, price double, scraped_ts timestamp_ntz"


def ts(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def brute_force(rows):
    last = {}
    for oid, pf, rg, pt, price, t in rows:
        key, day = (pf, rg, pt), t.date()
        cur = last.get((key, day))
        if cur is None or (t, oid) > cur[0]:
            last[(key, day)] = ((t, oid), price, (cur[2] if cur else 0) + 1)
        else:
            last[(key, day)] = (cur[0], cur[1], cur[2] + 1)
    out = []
    by_key = {}
    for (key, day), (_, price, n) in last.items():
        by_key.setdefault(key, []).append((day, price, n))
    for key, days in by_key.items():
        days.sort()
        for (pd_, pp, _), (d, p, n) in zip(days, days[1:]):
            pc, c = round(pp * 100), round(p * 100)
            pct = round((c - pc) * 100.0 / pc, 2) if pc else None
            out.append((*key, d, pd_, pc / 100.0, p, (c - pc) / 100.0, pct, n))
    return sorted(out, key=str)


def collect(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_last_offer_of_the_day_and_zero_prices(spark):
    rows = [
        (1, "Alpha", "Nowhere", "Basic", 5.0, ts(1, 9)),
        (2, "Alpha", "Nowhere", "Basic", 6.0, ts(1, 18)),   # later the same day: the day's price
        (3, "Alpha", "Nowhere", "Basic", 6.5, ts(3, 1)),
        (4, "Alpha", "Nowhere", "Basic", 6.5, ts(3, 1)),    # same time: the higher id wins
        (5, "Alpha", "Nowhere", "Free", 0.0, ts(1)),
        (6, "Alpha", "Nowhere", "Free", 2.0, ts(2)),        # from a zero price: no percent
        (7, "Beta", "Elsewhere", "Basic", 9.99, ts(5)),     # a single date: no change row
    ]
    got = collect(price_changes(spark.createDataFrame(rows, SCHEMA)))
    assert got == brute_force(rows)
    basic = [r for r in got if r[2] == "Basic"]
    assert len(basic) == 1 and basic[0][7] == 0.5 and basic[0][8] == 8.33 and basic[0][9] == 2
    free = [r for r in got if r[2] == "Free"]
    assert free[0][8] is None and free[0][7] == 2.0


def test_random_histories_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for oid in range(400):
        rows.append((oid, rnd.choice(["Alpha", "Beta"]), rnd.choice(["Nowhere", "Elsewhere", "Farland"]),
                     rnd.choice(["Basic", "Plus"]), rnd.choice([0.0, 1.99, 4.5, 4.99, 10.0, 12.49]),
                     ts(rnd.randint(1, 9), rnd.randint(0, 3))))
    assert collect(price_changes(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows)

