"""Respondent weights and forecasts, which SQL does not state, on small tables and against their laws."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.rows import table
from visitscope.operators import panel
from visitscope.plans import batch
from visitscope.sources.tables import Tables

NOV = dt.date(2019, 11, 1)


def test_weights_follow_the_panel(spark):
    days = [{"user_id": u, "visit_month": NOV, "days_data": 20 if u % 2 else None} for u in range(1, 9)]
    devices = [{"user_id": u, "platform": "1"} for u in (1, 2, 3, 4)] + [{"user_id": 1, "platform": "2"}]
    answers = [{"user_id": u, "survey_month": NOV} for u in (1, 2, 5, 6, 6, 99)]
    args = table(spark, "user_days", days + days[:1]), table(spark, "devices", devices), table(spark, "responses", answers)
    rows = {r.user_id: (r.platform, r.active, r.weight) for r in panel.respondent_panel_weights(*args).collect()}
    assert {u: r[:2] for u, r in rows.items()} == {1: ("1", True), 2: ("1", False), 5: ("none", True), 6: ("none", False)}
    assert [r[2] for r in rows.values()] == pytest.approx([2.0] * 4)


def test_weights_sum_to_the_panel_by_activity(spark, sf001):
    month = Tables(spark, sf001).user_days.where("visit_month = DATE'2019-11-01'").toPandas()
    active = set(month[month.days_data >= 15].user_id)
    sizes = {True: len(active), False: len(set(month.user_id) - active)}
    weights = batch.respondent_panel_weights(spark, sf001).toPandas()
    assert len(weights) and weights.user_id.is_unique
    for value, total in weights.groupby("active").weight.sum().items():
        assert total == pytest.approx(sizes[value])
