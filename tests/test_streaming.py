"""Streaming jobs: the final result equals the batch answer, across a restart with new files."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, duck
from visitscope.functions.sqltext import render
from visitscope.operators import surveys, weekly
from visitscope.streaming import jobs

LAG = {"lag": dt.timedelta(days=7)}
GENDER = {"question": "What is your gender?", "female": "Female", "male": "Male"}
AS_OF = dt.date(2020, 1, 15)


def land_in_chunks(source_folder: str, name: str, landing: str, chunks: int) -> list[str]:
    """Copy a table as ``chunks`` files in file order, oldest first, and return their paths."""
    table = pq.read_table(os.path.join(source_folder, f"{name}.parquet"))
    folder = os.path.join(landing, f"{name}.parquet")
    staged = os.path.join(landing + "-staged", name)
    os.makedirs(folder, exist_ok=True)
    os.makedirs(staged, exist_ok=True)
    size = -(-table.num_rows // chunks)
    paths = []
    for i in range(chunks):
        pq.write_table(table.slice(i * size, size), os.path.join(staged, f"part-{i:03d}.parquet"))
        paths.append(os.path.join(folder, f"part-{i:03d}.parquet"))
    return paths


def publish(paths: list[str]) -> None:
    """Move staged files into the landing folder one by one, each newer than the last."""
    for path in paths:
        folder, file_name = os.path.split(path)
        name = os.path.basename(folder).removesuffix(".parquet")
        os.replace(os.path.join(os.path.dirname(folder) + "-staged", name, file_name), path)
        stamp = time.time()
        os.utime(path, (stamp, stamp))
        time.sleep(0.01)


def run_in_two_phases(spark, folder, scratch, name, job, **kw):
    landing = os.path.join(scratch, "landing")
    paths = land_in_chunks(folder, name, landing, chunks=4)
    state = os.path.join(scratch, "state")
    publish(paths[:2])
    job(spark, landing, state=state, files_per_batch=1, **kw).count()
    publish(paths[2:])
    job(spark, landing, state=state, files_per_batch=1, **kw).count()
    return job(spark, landing, state=state, files_per_batch=1, **kw)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_filtered_by_rule_stream(spark, scratch, folder_name):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    got = run_in_two_phases(spark, folder, scratch, "filtered_visits", jobs.filtered_by_rule_stream)
    assert_same_rows(got, duck(folder), render(jobs.STREAMING_FILTERED_BY_RULE_SQL, **LAG))
    late = jobs.late_rejected_deliveries(spark, os.path.join(scratch, "landing"), os.path.join(scratch, "state"))
    total = spark.read.parquet(os.path.join(folder, "filtered_visits.parquet")).count()
    assert late.count() + sum(r.visit_count for r in got.collect()) == total


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_registered_visit_dedup_stream(spark, scratch, folder_name):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    got = run_in_two_phases(spark, folder, scratch, "raw_visits", jobs.registered_visit_dedup_stream)
    assert_same_rows(got, duck(folder), jobs.STREAMING_REGISTERED_VISIT_DEDUP_SQL)
    written = jobs.registered_visit_sink_rows(spark, os.path.join(scratch, "landing"), os.path.join(scratch, "state"))
    if folder_name == "sf0.01":
        assert written.count() == written.select("visit_id").distinct().count()


def test_dedup_stream_writes_each_in_order_visit_once(spark, scratch):
    # Deliveries made up for the test: visit 1 retried in a later file, visit 2 twice in one file
    # with a NULL departure on the earlier copy, visit 3 delivered once.
    import pyarrow as pa

    utc = dt.timezone.utc
    t0 = dt.datetime(2020, 1, 1, 10, 0)

    def row(vid, received_min, departure=True):
        return {"visit_id": vid, "user_id": 7, "arrival_local": t0,
                "departure_local": t0 + dt.timedelta(minutes=30) if departure else None, "brand": "X",
                "platform": "1", "sdk_version": "5.0", "received_utc": (t0 + dt.timedelta(minutes=received_min)).replace(tzinfo=utc)}

    files = [[row(1, 5), row(2, 6, departure=False), row(2, 6)], [row(1, 9), row(3, 10)], [row(2, 12)]]
    landing = os.path.join(scratch, "landing", "raw_visits.parquet")
    os.makedirs(landing)
    state = os.path.join(scratch, "state")
    for i, rows in enumerate(files):
        table = pa.Table.from_pylist(rows)
        pq.write_table(table, os.path.join(landing, f"part-{i}.parquet"))
        jobs.registered_visit_dedup_stream(spark, os.path.join(scratch, "landing"), state=state).count()
    written = jobs.registered_visit_sink_rows(spark, os.path.join(scratch, "landing"), state).collect()
    assert sorted(r.visit_id for r in written) == [1, 2, 3]
    final = {r.visit_id: r for r in
             jobs.registered_visit_dedup_stream(spark, os.path.join(scratch, "landing"), state=state).collect()}
    assert final[1].received_utc.minute == 5 and final[2].departure_local is None


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_daily_brand_visits_stream(spark, scratch, folder_name):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    got = run_in_two_phases(spark, folder, scratch, "raw_visits", jobs.daily_brand_visits_stream)
    assert_same_rows(got, duck(folder), render(jobs.STREAMING_DAILY_BRAND_VISITS_SQL, **LAG))


def test_user_monthly_days_stream(spark, scratch, sf001):
    got = run_in_two_phases(spark, sf001, scratch, "visits", jobs.user_monthly_days_stream)
    assert_same_rows(got, duck(sf001), weekly.USER_MONTHLY_DAYS_TABLE_SQL)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_survey_funnel_stream(spark, scratch, folder_name):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    got = run_in_two_phases(spark, folder, scratch, "surveys", jobs.survey_funnel_stream, as_of=AS_OF)
    assert_same_rows(got, duck(folder), render(surveys.SURVEY_FUNNEL_BY_MONTH_SQL, as_of=AS_OF))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_gender_respondents_stream(spark, scratch, folder_name):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    got = run_in_two_phases(spark, folder, scratch, "responses", jobs.gender_respondents_stream)
    assert_same_rows(got, duck(folder), render(jobs.STREAMING_GENDER_RESPONDENTS_SQL, **GENDER))


def test_other_parameters_start_from_other_state(spark, odd):
    import datetime as dt

    from visitscope.streaming import jobs

    counts = [
        {tuple(r) for r in jobs.filtered_by_rule_stream(spark, odd, lag=dt.timedelta(days=d)).collect()} for d in (7, 365)
    ]
    assert counts[0] != counts[1]
    assert jobs.gender_respondents_stream(spark, odd).count() > 0
    assert jobs.gender_respondents_stream(spark, odd, question="Never asked?").count() == 0
