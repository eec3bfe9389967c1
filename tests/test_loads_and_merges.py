"""Month-split loads and batch merges: exact tables, idempotent reloads and replays, resumable stops."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tests.rows import table
from visitscope.functions.sqltext import render
from visitscope.operators import cohorts, weekly
from visitscope.plans import batch, merges
from visitscope.plans.storage import work_folder
from visitscope.sources import shards
from visitscope.sources.tables import Tables


def test_visit_load_matches_sql_and_reload_replaces(spark, sf001, scratch):
    first = shards.visit_monthly_shard_load(spark, sf001, f"{scratch}/visits")
    assert_same_rows(first, duck(sf001), render(shards.VISIT_SHARD_ROWS_SQL))
    again = shards.visit_monthly_shard_load(spark, sf001, f"{scratch}/visits")
    assert_same_rows(again, duck(sf001), render(shards.VISIT_SHARD_ROWS_SQL))
    table = shards.read_months(spark, f"{scratch}/visits/registered", shards.TABLES["raw_visits"], "visit_month")
    assert table.count() == Tables(spark, sf001).raw_visits.count()


def test_survey_load_matches_sql(spark, odd, scratch):
    rows = shards.survey_monthly_shard_load(spark, odd, f"{scratch}/surveys")
    assert_same_rows(rows, duck(odd), render(shards.SURVEY_SHARD_ROWS_SQL))


def test_reloading_one_month_replaces_only_that_month(spark, sf001, scratch):
    target = f"{scratch}/visits"
    shards.visit_monthly_shard_load(spark, sf001, target)
    read = lambda **choice: shards.read_months(
        spark, f"{target}/registered", shards.TABLES["raw_visits"], "visit_month", **choice
    )
    before = read().groupBy("visit_month").count().collect()
    one = shards.read_declared(spark, sf001, "raw_visits").where(
        F.trunc(F.to_date("arrival_local"), "month") == F.lit("2019-05-01").cast("date")
    )
    month = F.trunc(F.to_date("arrival_local"), "month")
    load = lambda df: shards.load_by_month(df, month, "visit_month", ["visit_id"], f"{target}/registered", "registered")
    faulty = one.limit(5).withColumn("visit_id", F.when(F.col("user_id") < 0, F.col("visit_id")))
    load(faulty)
    may = [dt.date(2019, 5, 1)]
    assert read(months=may).count() == 0 and read(months=may, quarantined=True).count() == 5
    load(one.limit(5))
    assert read(months=may, quarantined=True).count() == 0
    after = {r[0]: r[1] for r in read().groupBy("visit_month").count().collect()}
    for month, n in ((r[0], r[1]) for r in before):
        assert after[month] == (5 if str(month) == "2019-05-01" else n)
    assert "PartitionFilters: [isnotnull(visit_month" in read(months=may)._jdf.queryExecution().toString()


def _batches(visits, n=3):
    tagged = visits.withColumn("_b", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n)))
    return [(f"b{i}", tagged.where(F.col("_b") == i).drop("_b")) for i in range(n)]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_user_days_merge_equals_full_table_and_ignores_replay(spark, scratch, folder_name):
    import os

    from tests.conftest import data_root

    visits = Tables(spark, os.path.join(data_root(), folder_name)).visits
    folder = f"{scratch}/days"
    for bid, b in _batches(visits):
        assert merges.merge_user_monthly_days(spark, folder, bid, b)
    assert not merges.merge_user_monthly_days(spark, folder, "b1", _batches(visits)[1][1])
    got = merges.user_monthly_days(spark, folder)
    expected = cohorts.user_monthly_days(visits)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_weekly_merge_resumes_after_a_stop_without_double_counting(spark, odd, scratch, monkeypatch):
    visits = Tables(spark, odd).visits
    folder = f"{scratch}/weekly"
    batches = _batches(visits)
    merges.merge_brand_weekly_visits(spark, folder, *batches[0])

    real_mark = merges._mark
    calls = {"n": 0}

    def stop_before_ledger(spark_, path, batch_id):
        calls["n"] += 1
        if "/_batches/" in path:
            raise RuntimeError("stopped")
        real_mark(spark_, path, batch_id)

    monkeypatch.setattr(merges, "_mark", stop_before_ledger)
    with pytest.raises(RuntimeError):
        merges.merge_brand_weekly_visits(spark, folder, *batches[1])
    monkeypatch.setattr(merges, "_mark", real_mark)
    for bid, b in batches[1:]:
        merges.merge_brand_weekly_visits(spark, folder, bid, b)
    merges.merge_brand_weekly_visits(spark, folder, *batches[2])
    got = merges.brand_weekly_visits(spark, folder)
    expected = weekly.weekly_brand_visits(visits)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@pytest.mark.parametrize("table", ["weekly", "days", "days stopped between its two tables"])
def test_a_batch_resumed_after_a_later_one_loses_nothing(spark, sf001, scratch, monkeypatch, table):
    merge, read, full = {
        "weekly": (merges.merge_brand_weekly_visits, merges.brand_weekly_visits, weekly.weekly_brand_visits),
    }.get(table, (merges.merge_user_monthly_days, merges.user_monthly_days, cohorts.user_monthly_days))
    visits = Tables(spark, sf001).visits
    first, second = _batches(visits, 2)
    real, done = merges.PeriodTable.replace_from, []

    def stop(self, path):
        if len(done) == ("between" in table):
            raise RuntimeError("stopped")
        done.append(path)
        real(self, path)

    monkeypatch.setattr(merges.PeriodTable, "replace_from", stop)
    with pytest.raises(RuntimeError):
        merge(spark, scratch, *first)
    monkeypatch.setattr(merges.PeriodTable, "replace_from", real)
    assert merge(spark, scratch, *second)
    merge(spark, scratch, *first)
    got, expected = read(spark, scratch), full(visits)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_visit_validation_quarantines_failing_rows(spark, odd, scratch):
    from tests.compare import assert_same_rows, duck
    from visitscope.operators import quality

    failing = batch.visit_row_validation(spark, odd, quarantine=f"{scratch}/quarantine")
    assert_same_rows(failing, duck(odd), quality.VISIT_ROW_VALIDATION_SQL)
    assert failing.count() > 0
    batch.visit_row_validation(spark, odd, quarantine=f"{scratch}/quarantine")
    assert failing.count() > 0, "a second run leaves the first one's rows readable"
    passing = batch.passing_visits(spark, odd)
    total = spark.read.parquet(f"{odd}/visits.parquet").count()
    assert passing.count() + failing.count() == total
    assert passing.columns == spark.read.parquet(f"{odd}/visits.parquet").columns


def test_duplicate_brands_warn_or_fail(spark, odd):
    import warnings

    from visitscope.operators import quality
    from visitscope.sources.tables import Tables

    brands = Tables(spark, odd).brands
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        repeated = quality.assert_unique_brands(brands, "warn")
    assert repeated > 0 and caught
    with pytest.raises(quality.DuplicateKeyError):
        quality.assert_unique_brands(brands, "fail")
    assert quality.assert_unique_brands(brands.dropDuplicates(["brand"]), "fail") == 0


def test_month_report_loads_only_changed_input(spark, odd, scratch):
    folder = f"{scratch}/input"
    for name in ("raw_visits", "filtered_visits", "surveys", "responses"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    stored = Path(work_folder(spark, "shards").removeprefix("file:"))

    def report():
        rows = {(r.measure, r.answer): r["count"] for r in batch.monthly_shard_report(spark, folder).collect()}
        return rows, {p for p in stored.rglob("*") if p.is_file()}

    first, files = report()
    assert report() == (first, files)

    day = dt.datetime(2019, 11, 5)
    late = table(spark, "raw_visits", [{"visit_id": -1, "user_id": 1, "arrival_local": day, "platform": "1"}])
    late.write.mode("append").parquet(f"{folder}/raw_visits.parquet")
    changed, more = report()
    assert changed["registered_visits", None] == first["registered_visits", None] + 1
    assert not any("/surveys/" in str(p) for p in more - files)
    assert report() == (changed, more)
