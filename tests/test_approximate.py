"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from visitscope.functions.clock import utc_micros, wall_clock_micros
from visitscope.operators import quality
from visitscope.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def visits(request, spark):
    return Tables(spark, os.path.join(data_root(), request.param)).visits


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_delivery_lag_quantiles_within_one_percent_of_rank(spark, folder_name):
    t = Tables(spark, os.path.join(data_root(), folder_name))
    lag = (utc_micros("received_utc") - wall_clock_micros("arrival_local")) / 3_600_000_000
    month = F.trunc(F.to_date("arrival_local"), "month")
    rows = t.raw_visits.select(month.alias("m"), lag.alias("lag")).unionByName(
        t.filtered_visits.select(month.alias("m"), lag.alias("lag"))
    )
    lags: dict = {}
    for row in rows.collect():
        lags.setdefault(row["m"], []).append(row["lag"])
    result = {r["visit_month"]: r for r in quality.late_delivery_lag_quantiles(t.raw_visits, t.filtered_visits).collect()}
    assert set(result) == set(lags)
    for month_start, values in lags.items():
        values.sort()
        n = len(values)
        assert result[month_start]["deliveries"] == n
        for q, col in [(0.5, "p50_lag_hours"), (0.9, "p90_lag_hours"), (0.99, "p99_lag_hours")]:
            got = result[month_start][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n + 1, (month_start, q)
