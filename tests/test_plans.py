"""Physical plans: filters reach the scan, dimensions broadcast, one scan where one suffices, no Python."""

from __future__ import annotations

import contextlib
import datetime as dt
import inspect
import io
import re

import pytest

from visitscope.operators import quality, weekly
from visitscope.plans import batch
from visitscope.sources.tables import Tables

#: Spark has no function that splits accents off letters, so brand names go through Python, each once.
FOLDS_NAMES = "brand_name_matches"
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def scans(text: str) -> int:
    """Number of Parquet scan nodes (each has one numbered detail entry)."""
    return len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.MULTILINE))


def test_year_filter_and_columns_reach_the_visit_scan(spark, sf001):
    text = plan_text(batch.vertical_monthly_platform_visits(spark, sf001))
    assert "GreaterThanOrEqual(visit_date,2017-01-01)" in text
    assert "LessThan(visit_date,2018-01-01)" in text
    assert "ReadSchema: struct<brand:string,visit_date:date,platform:string>" in text
    assert "BroadcastHashJoin" in text


def test_trailing_window_reaches_the_scan(spark, sf001):
    text = plan_text(batch.filtered_visits_by_rule(spark, sf001, as_of=dt.date(2020, 1, 15)))
    assert "GreaterThanOrEqual(arrival_local,2019-01-01T00:00)" in text
    assert "LessThan(arrival_local,2020-01-01T00:00)" in text


def test_single_month_rate_scans_surveys_once(spark, sf001):
    text = plan_text(batch.survey_completed_rate(spark, sf001, as_of=dt.date(2020, 1, 15)))
    assert scans(text) == 1
    assert "EqualTo(survey_month,2019-11-01)" in text


def test_month_total_counts_both_tables_in_one_aggregate(spark, sf001):
    text = plan_text(batch.month_total_vs_registered(spark, sf001))
    assert scans(text) == 2
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("name", [n for n, f in inspect.getmembers(batch, inspect.isfunction)
                                  if f.__module__ == batch.__name__ and not n.endswith("_model") and n != FOLDS_NAMES])
def test_reports_run_without_python_evaluation(spark, sf001, name):
    job = getattr(batch, name)
    kwargs = {"as_of": dt.date(2020, 1, 15)} if "as_of" in inspect.signature(job).parameters else {}
    text = plan_text(job(spark, sf001, **kwargs))
    assert not any(node in text for node in PYTHON_NODES)
    assert "CartesianProduct" not in text


def test_rank_window_runs_over_the_count_histogram(spark, sf001):
    text = plan_text(batch.brand_volume_rank(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Window", text, flags=re.MULTILINE)) == 1
    assert re.search(r"windowspecdefinition\(visits#\d+L DESC", text)


def test_only_distinct_names_go_through_python(spark, sf001):
    tree = plan_text(getattr(batch, FOLDS_NAMES)(spark, sf001)).split("\n\n")[0]
    below = tree.split("ArrowEvalPython")[1:]
    assert below and all(part.index("HashAggregate") < part.index("Scan parquet") for part in below)


def test_brand_ranks_reuse_the_visit_counts(spark, sf001):
    t = Tables(spark, sf001)
    for df, expected in ((weekly.brand_weekly_top_flag(t.visits), 1), (quality.top_list_check(t.top_list, t.brands, t.visits), 3)):
        df.collect()
        # What ran, with exchanges reused, comes before the plan as first made.
        ran = plan_text(df).split("== Initial Plan ==")[0]
        assert ran.count("Scan parquet") == expected
