"""Hand-worked cases on tiny tables: boundaries, ties, NULLs, repeats and version order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.rows import table
from visitscope.operators import cohorts, quality, surveys, weekly

D = dt.date


def visit(user, brand, day, sdk="1.0", platform="2", app=1):
    return {
        "user_id": user, "brand": brand, "visit_date": day,
        "visit_week": day - dt.timedelta(days=day.weekday()) if day else None,
        "visit_month": day.replace(day=1) if day else None,
        "platform": platform, "app_id": app, "sdk_version": sdk,
    }


def test_month_window_is_half_open(spark):
    days = [D(2019, 12, 31), D(2020, 1, 1), D(2020, 3, 31), D(2020, 4, 1)]
    v = table(spark, "visits", [visit(i, "X", d, sdk=f"v{i}") for i, d in enumerate(days)])
    got = {r.user_id for r in cohorts.user_sdk_pairs(v, months=3, as_of=D(2020, 4, 15)).collect()}
    assert got == {1, 2}


def test_version_parts_compare_numerically(spark):
    from visitscope.functions.versions import version_key

    df = spark.createDataFrame([("5.0",), ("5.0.1",), ("5.2.0-beta",), ("4.10",), ("x",)], "s string")
    ordered = [r.s for r in df.orderBy(version_key("s")).collect()]
    assert ordered == ["x", "4.10", "5.0", "5.0.1", "5.2.0-beta"]


def test_any_or_every_month(spark):
    months = [D(2020, 1, 1), D(2020, 2, 1), D(2020, 3, 1)]
    days = {"A": [15, 15, 15], "B": [15, 14, None], "C": [14, 14, 14]}
    ids = {"A": 1, "B": 2, "C": 3}
    ud_rows = [
        {"user_id": ids[u], "visit_month": m, "days_data": d}
        for u, ds in days.items() for m, d in zip(months, ds) if d is not None
    ]
    ud = table(spark, "user_days", ud_rows)
    v = table(spark, "visits", [visit(i, "X", D(2019, 5, 1)) for i in (1, 2, 3)])
    any_users = {r.user_id for r in cohorts.active_any_month_visits(v, ud, as_of=D(2020, 4, 10)).collect()}
    every_users = {r.user_id for r in cohorts.active_every_month_visits(v, ud, as_of=D(2020, 4, 10)).collect()}
    assert any_users == {1, 2}
    assert every_users == {1}


def test_repeated_user_month_counts_twice_only_in_counted_form(spark):
    ud = table(spark, "user_days", [
        {"user_id": 1, "visit_month": D(2020, 1, 1), "days_data": 20},
        {"user_id": 1, "visit_month": D(2020, 1, 1), "days_data": 20},
        {"user_id": 1, "visit_month": D(2020, 2, 1), "days_data": 20},
    ])
    v = table(spark, "visits", [visit(1, "X", D(2020, 1, 2))])
    b = table(spark, "brands", [{"brand": "X", "vertical": "Food Service", "date_added": D(2010, 1, 1)}])
    assert cohorts.active_every_month_visits(v, ud, as_of=D(2020, 4, 1)).count() == 1
    assert cohorts.vertical_active_every_month_visits(v, ud, b, as_of=D(2020, 4, 1)).count() == 0


def test_null_brand_flag_is_zero_in_ranked_table(spark):
    v = table(spark, "visits", [visit(1, None, D(2020, 1, 6)), visit(1, "X", D(2020, 1, 6)),
                                visit(1, "X", D(2020, 1, 7))])
    b = table(spark, "brands", [
        {"brand": "X", "date_added": D(2010, 1, 1), "foot_traffic_industry_rank": 3},
        {"brand": "X", "date_added": D(2011, 1, 1)},
    ])
    rows = {r.brand: (r.weekly_visits, r.top_brands) for r in weekly.brand_weekly_ranked_flag(v, b).collect()}
    assert rows == {None: (1, 0), "X": (2, 1)}


def test_frequent_visitors_and_daily_counts(spark):
    a = [visit(1, "7-Eleven", D(2020, 1, d)) for d in (2, 3, 4)] + [visit(1, "Other", D(2020, 1, 5))]
    b = [visit(2, "7-Eleven", D(2020, 1, 2)), visit(2, "7-Eleven", D(2020, 1, 3)),
         visit(2, "7-Eleven", D(2020, 2, 2)), visit(2, "7-Eleven", D(2020, 2, 3))]
    v = table(spark, "visits", a + b)
    assert {r.user_id for r in cohorts.frequent_visitor_visits(v).collect()} == {1}
    assert sum(r.daily_visits for r in cohorts.frequent_visitor_daily_visits(v).collect()) == 4
    assert sum(r.daily_visits for r in cohorts.frequent_visitor_brand_daily_visits(v).collect()) == 3
    by_month = cohorts.frequent_visitors_by_brand_month(v).collect()
    assert [(r.brand, r.frequent_users, r.frequent_visits) for r in by_month] == [("7-Eleven", 1, 3)]


def test_reflag_forms_agree_on_dirty_list(spark):
    t = spark.createDataFrame(
        [("X", D(2020, 1, 6), 3, 0), ("Y", D(2020, 1, 6), 2, 1), (None, D(2020, 1, 6), 1, 1)],
        "brand string, visit_week date, weekly_visits bigint, top_brands int",
    )
    top = table(spark, "top_list", [{"brand": "X", "listed_on": D(2020, 1, 1)}] * 2
                + [{"brand": None, "listed_on": D(2020, 1, 1)}, {"brand": " X", "listed_on": D(2020, 1, 1)}])
    expected = {("X", 1), ("Y", 0), (None, 0)}
    for form in (weekly.reflag_members, weekly.reflag_in_two_steps, weekly.reflag_by_join):
        once = form(t, top)
        assert once.columns == t.columns
        assert {(r.brand, r.top_brands) for r in once.collect()} == expected
        assert once.count() == 3
        assert {(r.brand, r.top_brands) for r in form(once, top).collect()} == expected


def test_single_sdk_users(spark):
    v = table(spark, "visits", [
        visit(1, "X", D(2020, 1, 2), sdk="1.0"), visit(1, "X", D(2020, 1, 3), sdk="1.0"),
        visit(2, "X", D(2020, 1, 2), sdk="1.0"), visit(2, "X", D(2020, 1, 3), sdk="2.0"),
        visit(3, "X", D(2020, 1, 2), sdk=None),
    ])
    assert cohorts.user_sdk_pairs(v, as_of=D(2020, 3, 1)).count() == 3
    assert [tuple(r) for r in cohorts.single_sdk_users(v, as_of=D(2020, 3, 1)).collect()] == [(1, "1.0")]


def test_distinct_days_and_null_date(spark):
    v = table(spark, "visits", [visit(1, "X", D(2020, 1, 2)), visit(1, "Y", D(2020, 1, 2)),
                                visit(1, "X", D(2020, 1, 9)), visit(1, "X", None), visit(1, "Y", None)])
    rows = {r.visit_month: r.monthly_visits for r in cohorts.user_monthly_days(v).collect()}
    assert rows == {D(2020, 1, 1): 2, None: 1}


def test_exactly_fifteen_days_each_month(spark):
    months = [D(2019, m, 1) for m in range(7, 13)]
    rows = [visit(1, "X", m + dt.timedelta(days=i), sdk="3.1") for m in months for i in range(15)]
    v = table(spark, "visits", rows)
    as_of = D(2020, 1, 20)
    assert cohorts.active_user_sdk_months(v, as_of=as_of).count() == 0
    assert [tuple(r) for r in cohorts.single_sdk_active_users(v, as_of=as_of).collect()] == [(1, "3.1")]


def test_rates_can_pass_one_hundred_and_zero_gives_null(spark):
    ts = dt.datetime(2019, 11, 3, 12, 0, tzinfo=dt.timezone.utc)
    month = D(2019, 11, 1)
    base = {"app_id": 1, "loi": 6, "survey_month": month, "user_id": 1, "offered_timestamp_utc": ts}
    s = table(spark, "surveys", [
        {**base, "survey_id": 1, "completed_timestamp_utc": ts, "expiry_date": D(2019, 11, 20)},
        {**base, "survey_id": 2, "terminated_timestamp_utc": ts, "expiry_date": D(2030, 1, 1)},
        {**base, "survey_id": 3, "terminated_timestamp_utc": ts, "expiry_date": D(2030, 1, 1)},
    ])
    as_of = D(2019, 12, 1)
    assert tuple(surveys.survey_completed_rate(s, month, as_of).collect()[0]) == (1, 1, 100.0)
    assert tuple(surveys.survey_terminated_rate(s, month, as_of).collect()[0]) == (2, 1, 200.0)
    empty = surveys.survey_viewed_only_rate(s, D(2019, 10, 1), as_of).collect()[0]
    assert tuple(empty) == (0, 0, None)


def test_people_or_rows(spark):
    ts = dt.datetime(2019, 11, 3, tzinfo=dt.timezone.utc)
    base = {"survey_month": D(2019, 11, 1), "question": "What is your gender?", "survey_platform": "Native",
            "answered_timestamp_utc": ts}
    r = table(spark, "responses", [
        {**base, "survey_id": 1, "user_id": 7, "answer_id": "Female"},
        {**base, "survey_id": 2, "user_id": 7, "answer_id": "Female"},
        {**base, "survey_id": 3, "user_id": 8, "answer_id": None},
        {**base, "survey_id": 4, "user_id": 9, "answer_id": "female"},
    ])
    counts = {row.answer_id: row["count"] for row in surveys.answer_counts(r).collect()}
    assert counts == {"Female": 2, None: 1, "female": 1}
    buckets = {row.bucket: row.respondents for row in surveys.respondents_by_gender_bucket(r).collect()}
    assert buckets == {"Female": 1, "Male": 0, "Other": 2}


def test_cost_bands_and_ties(spark):
    def rate(pub, lo, hi, cost):
        return {"app_publisher": pub, "loi_min": lo, "loi_max": hi, "complete_cost": Decimal(cost),
                "terminate_cost": Decimal("0.10"), "count_terminate_as_complete": False,
                "survey_date_til": D(2030, 1, 1)}

    c = table(spark, "publisher_costs", [rate("P", 6, 6, "0.50"), rate("P", 5, 7, "1.00"), rate("Q", 7, 5, "9.00"),
                                         rate("A", 6, 6, "0.50"), rate("B", 6, 6, "0.50")])
    as_of = D(2020, 1, 1)
    exact = {r.app_publisher: r.total_complete_cost for r in surveys.publisher_costs_at_loi(c, 6, as_of).collect()}
    band = {r.app_publisher: r.total_complete_cost for r in surveys.publisher_costs_in_band(c, 6, as_of).collect()}
    assert exact == {"P": Decimal("3.00"), "A": Decimal("3.00"), "B": Decimal("3.00")}
    assert band["P"] == Decimal("9.00") and "Q" not in band
    assert [r.app_publisher for r in surveys.costliest_publisher(c, 6, as_of).collect()] == ["A"]
    assert [r.app_publisher for r in surveys.costliest_publisher_in_band(c, 6, as_of).collect()] == ["P"]
    tie = c.where("app_publisher IN ('A', 'B')")
    assert [r.app_publisher for r in surveys.costliest_publisher(tie, 6, as_of).collect()] == ["A"]


def test_consecutive_months_with_gap(spark):
    rows = [{"user_id": 1, "visit_month": D(2019, m, 1), "days_data": 20} for m in (1, 2, 4, 5, 6)]
    rows += [{"user_id": 1, "visit_month": D(2019, 5, 1), "days_data": 20},
             {"user_id": 1, "visit_month": D(2019, 3, 1), "days_data": 3},
             {"user_id": 2, "visit_month": D(2019, 12, 1), "days_data": 16},
             {"user_id": 2, "visit_month": D(2020, 1, 1), "days_data": 16},
             {"user_id": 3, "visit_month": D(2020, 1, 1), "days_data": None}]
    ud = table(spark, "user_days", rows)
    got = {r.user_id: (r.longest_run, r.run_start, r.run_end) for r in cohorts.consecutive_active_months(ud).collect()}
    assert got == {1: (3, D(2019, 4, 1), D(2019, 6, 1)), 2: (2, D(2019, 12, 1), D(2020, 1, 1))}


def test_lateness_does_not_depend_on_session_zone(spark):
    from visitscope.functions.clock import is_late

    rows = [(dt.datetime(2020, 1, 1, 10, 0), dt.datetime(2020, 1, 8, 10, 0, tzinfo=dt.timezone.utc)),
            (dt.datetime(2020, 1, 1, 10, 0), dt.datetime(2020, 1, 8, 10, 0, 1, tzinfo=dt.timezone.utc))]
    df = spark.createDataFrame(rows, "arrival_local timestamp_ntz, received_utc timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r[0] for r in df.select(is_late()).collect()] == [False, True], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_visit_row_validation_reasons(spark):
    good = visit(1, "X", D(2020, 1, 8))
    bad_week = {**good, "visit_week": D(2020, 1, 8)}
    bad_month = {**good, "visit_month": D(2020, 2, 1)}
    no_date = visit(1, "X", None)
    v = table(spark, "visits", [good, bad_week, bad_month, no_date, bad_week])
    reasons = sorted(r.reason for r in quality.visit_row_validation(v).collect())
    assert reasons == ["month_mismatch", "null_date", "week_mismatch", "week_mismatch"]
