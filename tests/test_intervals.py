"""Interval operators and the jobs on them, against comparisons of every pair."""

import datetime as dt
import random
from collections import Counter

import pytest

from prodlytics.operators.intervals import most_open, overlap_join
from prodlytics.plans import experiments, ticketing
from test_reports import folder


def made_up_intervals(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        start = rng.randrange(-30, 300)
        rows.append((i, start, start + rng.choice([-5, 0, 1, 3, 10, 10, 40, 200]), rng.choice("ab")))
    return rows + [(n, None, 5, "a"), (n + 1, 5, None, "b"), (n + 2, 0, 10, None)]


@pytest.mark.parametrize("bucket", [1, 10, 1000])
def test_overlaps_match_a_comparison_of_all_pairs(spark, bucket):
    left, right = made_up_intervals(80, 1), made_up_intervals(60, 2)
    joined = overlap_join(spark.createDataFrame(left, "i int, a long, b long, k string"),
                          spark.createDataFrame(right, "j int, c long, d long, k string"), ("a", "b"), ("c", "d"), bucket, ["k"])
    usable = lambda rows: [r for r in rows if None not in r and r[1] < r[2]]
    expected = [(i, j) for i, a, b, k in usable(left) for j, c, d, m in usable(right) if k == m and a < d and c < b]
    assert sorted((r["i"], r["j"]) for r in joined.collect()) == sorted(expected) and expected


def open_at(intervals, instant):
    return sum(a <= instant < b for a, b in intervals)


def test_most_open_matches_every_instant(spark):
    for seed in range(4):
        rows = [r for r in made_up_intervals(40, seed) if None not in r]
        rows += [(0, 2000, 2005, "a"), (0, 2005, 2010, "a")]  # touch, after a gap
        spans = [(a, b) for _, a, b, _ in rows if a < b]
        expected = []
        for period in range(-3, 202):
            instants = range(10 * period, 10 * period + 10)
            counts = [open_at(spans, t) for t in instants]
            if any(counts):
                n = sum(a < instants[-1] + 1 and b > instants[0] for a, b in spans)
                expected.append((10 * period, n, max(counts), instants[counts.index(max(counts))]))
        found = most_open(spark.createDataFrame(rows, "i int, a long, b long, k string"), "a", "b", 10)
        assert sorted(tuple(r) for r in found.collect()) == expected


def test_peak_of_a_long_visit_and_touching_ones(spark):
    at = lambda h, m=0: dt.datetime(2024, 6, 1, h, m)
    data = folder(spark, visits=[(1, "touch", 1, at(1, 30), at(5, 10)), (1, "touch", 1, at(1, 30), at(5, 10)), (2, "touch", 1, at(2), at(2, 30)),
                                 (3, "touch", 1, at(2, 30), at(3)), (4, "touch", 1, at(4), at(4)), (5, "touch", 1, at(6), at(2))])
    rows = {r["hour"].hour: (r["visits"], r["peak"], (r["peak_at"].hour, r["peak_at"].minute)) for r in ticketing.peak_open_visits(spark, data).collect()}
    assert rows == {1: (1, 1, (1, 30)), 2: (3, 2, (2, 0)), 3: (1, 1, (3, 0)), 4: (1, 1, (4, 0)), 5: (1, 1, (5, 0))}


def test_campaigns_that_touch_a_window_reach_nobody(spark):
    day = lambda d: dt.date(2025, 10, d)
    users = [(1, day(1), "EU", "pc", None), (2, day(3), "EU", "pc", None), (3, day(1), None, "pc", None), (4, day(1), "CIS", "pc", None), (5, day(1), "EU", "pc", None)]
    data = folder(spark, new_users=users, test_members=[(u, "t", "A") for u in (1, 2, 3, 4, 4, 9)] + [(5, "t", "A"), (5, "t", "B")])
    campaigns = {1: (("EU", "EU"), "2025-10-15", "2025-10-20"), 2: (("EU",), "2025-10-14", "2025-10-14"), 3: (("EU",), "2025-10-01", "2025-10-01"),
                 4: (("EU", "CIS"), "2025-09-01", "2025-10-02"), 5: (("EU",), "2025-10-03", "2025-10-03")}
    found = {r["campaign_id"]: (r["reached"], r["members"], r["share"]) for r in experiments.campaign_exposure(spark, data, campaigns).collect()}
    assert found == {1: (1, 4, 0.25), 2: (2, 4, 0.5), 4: (2, 4, 0.5), 5: (1, 4, 0.25)}


def rank_sum_test(a, b):
    """Two-sided Mann-Whitney test by counting pairs, with tie and continuity corrections."""
    from math import erfc, sqrt
    if not a or not b:
        return None, None
    u, n = sum((x > y) + (x == y) / 2 for x in a for y in b), len(a) + len(b)
    ties = sum(c ** 3 - c for c in Counter(a + b).values())
    variance = len(a) * len(b) / 12 * (n + 1 - ties / (n * (n - 1)))
    if len(set(a + b)) == 1:
        return u, None
    return u, min(1.0, erfc(max(0.0, abs(u - len(a) * len(b) / 2) - 0.5) / sqrt(variance) / sqrt(2)))


def test_order_values_by_segment_match_single_tests(spark):
    rng = random.Random(6)
    at = lambda i: dt.datetime(2025, 11, 2, i // 60 % 24, i % 60)
    users, members, events, sample = [], [], [], {}
    for u in range(160):
        region, device, source = rng.choice(["EU", "CIS", None]), rng.choice(["pc", "mac"]), rng.choice(["organic", "email", "rare" if u < 3 else None])
        arm = rng.choice("AB")
        if u < 150:
            users.append((u, dt.date(2025, 11, 1), region, device, source))
        members.append((u, "checkout_v2", arm))
        for i in range(rng.randrange(4)):
            amount = rng.choice([5.0, 10.0, 10.0, 99.5]) * (3 if arm == "B" and device == "mac" else 1)
            if source == "rare":
                amount = 7.0
            events.append((u, at(60 * i + u % 60), "purchase", amount, device, at(60 * i)))
            if u < 150:
                for d, s in (("region", region), ("device", device), ("source", source)):
                    sample.setdefault((d, s), {"A": [], "B": []})[arm].append(amount)
    data = folder(spark, new_users=users, test_members=members, app_events=events + events[:3])
    found = {(r["dimension"], r["segment"]): r for r in experiments.order_value_tests_by_segment(spark, data).collect()}
    expected = {k: rank_sum_test(v["A"], v["B"]) for k, v in sample.items()}
    assert set(found) == set(expected) and ("region", None) in found
    bound = 0.05 / sum(p is not None for _, p in expected.values())
    for key, (u, p) in expected.items():
        r, (a, b) = found[key], sample[key].values()
        assert (r["n_a"], r["n_b"], r["u_stat"]) == (len(a), len(b), u)
        assert r["p_value"] == (p if p is None else pytest.approx(p, abs=1e-9))
        assert r["lift"] == (pytest.approx(sum(b) / len(b) / (sum(a) / len(a)) - 1) if a and b else None)
        assert r["reject"] == (p is not None and p < bound)
    assert found["device", "mac"]["reject"] and not found["device", "pc"]["reject"]
