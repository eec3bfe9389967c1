"""The question set writes every result once, counts rows as each report does, and resumes after a stop."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from visitscope.plans import batch, question_set, stored
from visitscope.sources.tables import Tables

AS_OF = dt.date(2020, 1, 15)


def test_question_set_counts_and_resumes(spark, sf001, scratch, monkeypatch):
    out = os.path.join(scratch, "questions")

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(batch, "survey_funnel_by_month", stopped)
    with pytest.raises(RuntimeError):
        question_set.run_question_set(spark, sf001, out, as_of=AS_OF)
    monkeypatch.undo()

    resumed = {r.query: r.rows for r in question_set.run_question_set(spark, sf001, out, as_of=AS_OF).collect()}
    again = {r.query: r.rows for r in question_set.run_question_set(spark, sf001, out, as_of=AS_OF).collect()}
    assert resumed == again
    assert len(resumed) == len(question_set.REPORTS) + 5
    top = {r.brand for r in Tables(spark, sf001).top_list.collect()}
    stored_rows = spark.table(stored.RANKED_FLAG_TABLE).collect()
    assert stored_rows and all(r[-1] == int(r.brand in top and r.brand is not None) for r in stored_rows)
    for name in ("survey_funnel_by_month", "brand_volume_rank", "active_any_month_visits", "single_sdk_users"):
        job = getattr(batch, name)
        kwargs = {"as_of": AS_OF} if name in ("survey_funnel_by_month", "active_any_month_visits", "single_sdk_users") else {}
        assert resumed[name] == job(spark, sf001, **kwargs).count(), name
    assert resumed["top_list_reflag"] == resumed["brand_weekly_ranked_flag_table"]
    assert question_set.QuestionSet(spark, out).done_rows("brand_weekly_ranked_flag_table_preview") == 10
