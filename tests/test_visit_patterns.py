"""Outings, overlaps, brand names, share levels, churn and brand sets on hand-worked rows and against brute force.

All visits and names are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck, rows_of_df
from tests.rows import table
from tests.test_streaming import run_in_two_phases
from visitscope.functions.sqltext import render
from visitscope.operators import brand_levels, brand_names, panel, visit_times
from visitscope.plans import batch
from visitscope.streaming import jobs

DAY = dt.datetime(2019, 5, 1)


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def stays(spark, rows):
    names = ("visit_id", "user_id", "arrival_local", "departure_local", "brand")
    return table(spark, "raw_visits", [dict(zip(names, (i, u, at(a), None if d is None else at(d), b))) for i, u, a, d, b in rows])


def test_trips_join_across_midnight_and_through_long_stays(spark):
    raw = stays(spark, [
        (1, 1, 23.0, 23.5, "B"), (2, 1, 24.5, 24.6, "A"),  # exactly an hour after the last end
        (3, 1, 25.61, None, None),  # a little more than an hour later
        (4, 2, 8.0, 80.0, "Long"), (5, 2, 30.0, 30.1, "In"), (5, 2, 30.0, 30.1, "In"), (6, 2, 79.0, 81.0, None), (7, 2, 82.5, 20.0, "Next"),
    ])
    got = sorted(tuple(r) for r in visit_times.visit_trips(raw).collect())
    assert got == [(1, at(23), at(24.6), 2, ["A", "B"]), (1, at(25.61), at(25.61), 1, []),
                   (2, at(8), at(81), 3, ["In", "Long"]), (2, at(82.5), at(82.5), 1, ["Next"])]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_streamed_trips_equal_the_batch_report_across_a_restart(spark, scratch, folder_name):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    got = run_in_two_phases(spark, folder, scratch, "raw_visits", jobs.visit_trips_stream)
    assert_same_rows(got, duck(folder), render(visit_times.VISIT_TRIPS_SQL, gap=dt.timedelta(minutes=60)))


def test_overlaps_of_short_and_very_long_visits(spark):
    raw = stays(spark, [
        (1, 1, 10.0, 11.0, "A"), (2, 1, 11.0, 12.0, "B"),  # one begins as the other ends
        (3, 1, 10.5, 10.75, "C"), (4, 1, 10.5, 10.6, "C"), (5, 1, 0.0, 24 * 400, "D"), (6, 2, 10.0, 11.0, "B"), (7, 1, 10.0, 11.0, None),
        (1, 1, 10.0, 11.0, "A"), (3, 1, 10.5, 10.7, "C"),
    ])
    got = sorted(tuple(r) for r in visit_times.overlapping_visits(raw).collect())
    assert got == [(1, 1, 3, 900), (1, 1, 4, 360), (1, 1, 5, 3600), (1, 2, 5, 3600), (1, 3, 5, 900), (1, 4, 5, 360)]


def test_overlaps_match_all_pairs_of_a_busy_user(spark):
    rng = random.Random(4)
    rows = [(i, 1, a := rng.uniform(0, 900), a + rng.choice([0.2, 1, 30, 700]) * rng.random() + 0.01, rng.choice("ABC")) for i in range(250)]
    micros = {i: ((at(a) - DAY) // dt.timedelta(microseconds=1), (at(d) - DAY) // dt.timedelta(microseconds=1), b) for i, _, a, d, b in rows}
    expected = set()
    for (i, (a, b, x)), (j, (c, d, y)) in itertools.combinations(micros.items(), 2):
        if x != y and min(b, d) > max(a, c):
            expected.add((1, i, j, (min(b, d) - max(a, c)) // 1_000_000))
    assert {tuple(r) for r in visit_times.overlapping_visits(stays(spark, rows)).collect()} == expected


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_name_matches_equal_all_pairs(spark, max_distance):
    rng = random.Random(max_distance)
    listed = ["Café Olé", "Cafe Ole ", "Burger Barn", "Burger Bar", "", "A", "Ab", "Ünal  Market", "Long " * 60]
    listed += ["".join(rng.choice("ab") for _ in range(rng.randrange(1, 9))) for _ in range(40)]
    names = ["CAFE OLE", "burger  barm", "Brgr Barn", "x", "xy", "Ünal Markt", "Long " * 59 + "Lnog", "nothing like it", "Burger Barn"]
    names += ["".join(rng.choice("abc") for _ in range(rng.randrange(1, 9))) for _ in range(60)]
    visits = table(spark, "visits", [{"user_id": 1, "brand": n} for n in names + names[:3] + [None]])
    top = table(spark, "top_list", [{"brand": "cafe olé"}, {"brand": None}, {"brand": "CAFE OLE"}])
    brands = table(spark, "brands", [{"brand": b} for b in listed + listed[:4]])
    expected = set()
    for name in {*names, "cafe olé"} - set(listed):
        near = {b: edits(brand_names.folded_name(name), brand_names.folded_name(b)) for b in listed}
        least = min(near.values())
        count = (names + names[:3]).count(name)
        expected |= {(name, b, d, count) for b, d in near.items() if d == least <= max_distance}
    got = [tuple(r) for r in brand_names.brand_name_matches(visits, top, brands, max_distance).collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_change_points_find_planted_shifts_only(spark):
    week = lambda i: dt.date(2019, 1, 7) + dt.timedelta(weeks=i)
    counts = {"shifts": [10] * 12 + [40] * 12, "steady": [20 + i % 3 for i in range(24)], "new": [0] * 18 + [15] * 6, None: [5] * 24}
    rest = [400 - sum(c[i] for c in counts.values()) for i in range(24)]
    rows = [{"user_id": 1, "brand": b, "visit_week": week(i)} for b, c in [*counts.items(), ("rest", rest)] for i, n in enumerate(c) for _ in range(n)]
    got = {(r.brand, r.change_week): (r.share_before, r.share_after) for r in brand_levels.brand_change_points(table(spark, "visits", rows)).collect()}
    assert got[("shifts", week(12))] == pytest.approx((0.025, 0.1)) and got[("new", week(18))] == pytest.approx((0, 0.0375))
    assert {b for b, _ in got} <= {"shifts", "new", "rest"} and len([b for b, _ in got if b != "rest"]) == 2


def test_best_runs_cost_no_more_than_any_other_cut():
    rng = np.random.default_rng(3)
    for _ in range(20):
        totals = rng.integers(5, 30, 9)
        counts = rng.binomial(totals, rng.choice([0.0, 0.1, 0.6], 9))
        v, t = (np.concatenate([[0], x.cumsum()]).astype(float) for x in (counts, totals))

        def cost(cut):
            edges = [*cut, 9]
            parts = [(v[b] - v[a], t[b] - t[a]) for a, b in zip(edges[:-1], edges[1:])]
            return sum(-2 * x * np.log(x / y) if x else 0 for x, y in parts) + 3.0 * len(cut)

        every = min(cost((0, *c)) for n in range(9) for c in itertools.combinations(range(1, 9), n))
        assert cost(brand_levels.best_runs(v, t, 3.0)) == pytest.approx(every)


def test_churn_counts_users_who_are_still_there(spark):
    months = {1: [1, 2], 2: [1, 3], 3: [2, 3, 4], 4: [4], 5: [1]}  # the latest month is April
    rows = [{"user_id": u, "visit_month": dt.date(2019, m, 1), "days_data": 20} for u, ms in months.items() for m in ms]
    rows += [{"user_id": 6, "visit_month": dt.date(2019, 6, 1), "days_data": 3}, {"user_id": 1, "visit_month": dt.date(2019, 9, 1)}, rows[0]]
    got = [tuple(r) for r in panel.user_churn_curve(table(spark, "user_days", rows)).orderBy("tenure_months").collect()]
    assert [r[:3] for r in got] == [(1, 5, 1), (2, 3, 1), (3, 2, 1)]
    assert [r[3] for r in got] == pytest.approx([4 / 5, 4 / 5 * 2 / 3, 4 / 5 * 2 / 3 / 2])
    assert panel.user_churn_curve(table(spark, "user_days", [])).collect() == []


def test_brand_sets_equal_brute_force(spark, sf001):
    rng = random.Random(6)
    seen = {(u, b) for u in range(60) for b in "ABCDE" if rng.random() < 0.55} | {(99, "other")}
    rows = [{"user_id": u, "brand": b, "visit_month": dt.date(2019, 3, 1)} for u, b in seen] * 2
    rows += [{"user_id": 1, "brand": "A", "visit_month": dt.date(2018, 3, 1)}]
    listed = table(spark, "brands", [{"brand": b, "market": "LSR"} for b in "ABCDEA"] + [{"brand": "other", "market": "FSR"}])
    baskets = [{b for v, b in seen if v == u and b != "other"} for u in range(60)]
    baskets = [b for b in baskets if b]
    expected = {}
    for n in range(2, 6):
        for group in itertools.combinations("ABCDE", n):
            users = sum(set(group) <= b for b in baskets)
            if users >= 12 and users / len(baskets) >= 0.2:
                expected[group] = (users, users / len(baskets))
    got = panel.frequent_brand_sets(table(spark, "visits", rows), listed, min_share=0.2, min_users=12).collect()
    assert {tuple(r.brands): (r.users, r.share) for r in got} == expected and len(got) == len(expected)
    assert panel.frequent_brand_sets(table(spark, "visits", rows), listed, min_users=1000).collect() == []


@pytest.mark.parametrize("start", [dt.date(2019, 12, 30), dt.date(2019, 7, 1)])
def test_forecast_errs_less_than_the_recent_mean(spark, sf001, start):
    visits = spark.read.parquet(os.path.join(sf001, "visits.parquet"))
    counts = {(r.brand, r.visit_week): r["count"] for r in visits.groupBy("brand", "visit_week").count().collect()}
    weeks = [start - dt.timedelta(weeks=i) for i in range(1, 9)]
    ours = recent = 0.0
    for r in batch.brand_visit_forecast(spark, sf001, start=start).collect():
        real = counts.get((r.brand, r.visit_week), 0)
        ours += (r.visits_forecast - real) ** 2
        recent += (sum(counts.get((r.brand, w), 0) for w in weeks) / 8 - real) ** 2
    assert ours < 0.97 * recent
