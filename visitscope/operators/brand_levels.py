"""How sure a brand's share of visits is, and when it moved to a new level."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitscope.functions.periods import in_range, year_range


def brand_share_intervals(visits: DataFrame, year: int = 2019, z: float = 1.96) -> DataFrame:
    """Each brand's share of a month's visits with an interval of ``z`` standard errors.

    Users are the sample: one who visits often widens the interval.  The squared deviations of all users are
    expanded into sums over the brand's visitors and over the month, so users who never visited the brand
    count without a row of their own.  Bounds are NULL in a month with a single user.
    """
    seen = visits.where(in_range("visit_month", year_range(year)))
    mine = seen.groupBy("visit_month", "user_id", "brand").agg(F.count(F.lit(1)).alias("x"))
    totals = mine.groupBy("visit_month", "user_id").agg(F.sum("x").alias("t"))
    months = totals.groupBy("visit_month").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("t").cast("double").alias("total"),
        F.sum(F.col("t") * F.col("t")).cast("double").alias("tt"),
    )
    sums = mine.join(totals, ["visit_month", "user_id"]).groupBy("brand", "visit_month").agg(
        F.sum("x").cast("double").alias("visits"), F.sum(F.col("x") * F.col("x")).cast("double").alias("xx"),
        F.sum(F.col("x") * F.col("t")).cast("double").alias("xt"),
    )
    share = F.col("visits") / F.col("total")
    squares = F.greatest(F.lit(0.0), F.col("xx") - 2 * F.col("share") * F.col("xt") + F.col("share") * F.col("share") * F.col("tt"))
    error = F.sqrt(F.col("n") / F.nullif(F.col("n") - 1, F.lit(0.0)) * squares) / F.col("total")
    return sums.join(months, "visit_month").withColumn("share", share).withColumn("error", z * error).select(
        "brand", "visit_month", F.col("share").alias("monthly_share_of_visit"),
        F.when(F.col("n") > 1, F.greatest(F.lit(0.0), F.col("share") - F.col("error"))).alias("share_low"),
        F.when(F.col("n") > 1, F.least(F.lit(1.0), F.col("share") + F.col("error"))).alias("share_high"),
    )


def best_runs(counts: np.ndarray, totals: np.ndarray, penalty: float) -> list[int]:
    """Where the runs begin that describe a brand's weekly share at the least cost.

    ``counts`` and ``totals`` are running sums from 0.  A run costs -2 v ln(v / t) for v of t visits, and each
    run ``penalty`` more.  The cheapest cut of the weeks so far extends the cheapest cut up to some week.
    """
    n = len(counts) - 1
    least, came_from = np.zeros(n + 1), np.zeros(n + 1, dtype=np.int64)
    for end in range(1, n + 1):
        v, t = counts[end] - counts[:end], totals[end] - totals[:end]
        cost = least[:end] - 2 * v * np.log(np.where(v > 0, v, 1) / np.where(v > 0, t, 1))
        came_from[end] = cost.argmin()
        least[end] = cost[came_from[end]] + penalty
    begins, at = [], n
    while at:
        at = int(came_from[at])
        begins.append(at)
    return begins[::-1]


def brand_change_points(visits: DataFrame, penalty: float | None = None) -> DataFrame:
    """The weeks in which a brand's share of all visits moved to a new level, with the shares around them.

    A new level must explain the brand's weekly counts better by ``penalty``, by default 3 ln(weeks).  Brands
    are searched apart from each other; each brings one number per week.
    """
    counted = visits.where(F.col("visit_week").isNotNull()).groupBy("brand", "visit_week").agg(F.count(F.lit(1)).alias("n"))
    weekly = counted.groupBy("visit_week").agg(F.sum("n").alias("n")).orderBy("visit_week").collect()  # one row per week
    weeks = {r.visit_week: i for i, r in enumerate(weekly)}
    days, totals = list(weeks), np.concatenate([[0], np.cumsum([r.n for r in weekly])]).astype(float)
    price = 3 * math.log(max(1, len(weeks))) if penalty is None else penalty

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for brand, seen in zip(batch["brand"].to_pylist(), batch["seen"].to_pylist()):
                counts = np.zeros(len(weeks) + 1)
                for s in seen:
                    counts[1 + weeks[s["visit_week"]]] = s["n"]
                counts = counts.cumsum()
                begins = best_runs(counts, totals, price)
                edges = [*begins, len(weeks)]
                shares = [(counts[b] - counts[a]) / (totals[b] - totals[a]) for a, b in zip(edges[:-1], edges[1:])]
                found += [(brand, days[a], before, after) for a, before, after in zip(begins[1:], shares[:-1], shares[1:])]
            kinds = {"brand": pa.string(), "change_week": pa.date32(), "share_before": pa.float64(), "share_after": pa.float64()}
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], k) for i, k in enumerate(kinds.values())], names=list(kinds))

    brands = counted.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.collect_list(F.struct("visit_week", "n")).alias("seen"))
    return brands.mapInArrow(search, "brand string, change_week date, share_before double, share_after double")


# Equivalent SQL (DuckDB) for the reports above.

BRAND_SHARE_INTERVALS_SQL = """
WITH seen AS (SELECT * FROM visits WHERE year(visit_month) = {year}),
     t AS (SELECT visit_month, user_id, count(*) AS t FROM seen GROUP BY ALL),
     m AS (SELECT visit_month, count(*) AS n, sum(t) AS total FROM t GROUP BY ALL),
     s AS (SELECT brand, visit_month, count(*) / any_value(total) AS s FROM seen JOIN m USING (visit_month) GROUP BY ALL),
     x AS (SELECT brand, visit_month, user_id, count(*) AS x FROM seen GROUP BY ALL),
     e AS (SELECT s.brand, s.visit_month, s.s, m.n,
                  {z} * sqrt(m.n / nullif(m.n - 1, 0) * sum((coalesce(x.x, 0) - s.s * t.t) ** 2)) / m.total AS e
           FROM s JOIN m USING (visit_month) JOIN t USING (visit_month)
           LEFT JOIN x ON x.visit_month = s.visit_month AND x.user_id = t.user_id AND x.brand IS NOT DISTINCT FROM s.brand
           GROUP BY s.brand, s.visit_month, s.s, m.n, m.total)
SELECT brand, visit_month, s AS monthly_share_of_visit, CASE WHEN n > 1 THEN greatest(0, s - e) END AS share_low,
       CASE WHEN n > 1 THEN least(1, s + e) END AS share_high
FROM e"""
