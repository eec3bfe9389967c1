"""Reports on when a user's visits happen beside each other: outings, and visits that overlap."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitscope.functions.clock import wall_clock_micros

HOUR = 3_600_000_000
#: Stays are laid on grids of 1, 64, 64**2 ... hours; the last is wider than any stay.
GRIDS = 5


def merge_stays(stays: DataFrame, keys: list[str], gap: dt.timedelta) -> DataFrame:
    """Join stays of equal ``keys`` that begin at most ``gap`` after the latest end so far.

    Stays and results have start, end, visit_ids and brands (both distinct).  Results can be merged
    again with others, in any grouping, to the same end.
    """
    order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = reached.isNull() | (F.col("start") > reached + F.lit(gap))
    trip = F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0))
    union = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
    return (
        stays.withColumn("_apart", apart.cast("long")).withColumn("_trip", trip)
        .groupBy(*keys, "_trip")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), union("visit_ids"), union("brands"))
        .drop("_trip")
    )


def trip_parts(raw_visits: DataFrame, gap: dt.timedelta) -> DataFrame:
    """The outings within each day's arrivals, so that a busy user's stays are first joined in many tasks."""
    stays = raw_visits.select(
        "user_id", F.to_date("arrival_local").alias("_day"), F.col("arrival_local").alias("start"),
        F.greatest("arrival_local", "departure_local").alias("end"), F.array("visit_id").alias("visit_ids"),
        F.array_compact(F.array("brand")).alias("brands"),
    )
    return merge_stays(stays.distinct(), ["user_id", "_day"], gap).drop("_day")


def whole_trips(parts: DataFrame, gap: dt.timedelta) -> DataFrame:
    """The outings of every user from parts of them, which may come from different days or batches."""
    return merge_stays(parts, ["user_id"], gap).select(
        "user_id", F.col("start").alias("trip_start"), F.col("end").alias("trip_end"),
        F.size("visit_ids").cast("long").alias("visits"), F.array_sort("brands").alias("brands"),
    )


def visit_trips(raw_visits: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=60)) -> DataFrame:
    """Each user's visits grouped into outings, which are more than ``gap`` apart.

    A stay lasts from arrival to departure; where that is missing or earlier, it ends on arrival.  Repeated
    deliveries of a visit count once.
    """
    return whole_trips(trip_parts(raw_visits, gap), gap)


def overlapping_visits(raw_visits: DataFrame) -> DataFrame:
    """Pairs of visits that put one user in two differently named stores at once, and for how long.

    Of two overlapping stays one begins during the other.  Every stay is laid on the finest grid whose cells are
    as long as itself, where it touches two cells at most, and every beginning is looked up in its cell of
    each grid.  So a user's stays are spread over tasks by time, and only stays close in time ever meet.
    """
    times = raw_visits.where(F.col("brand").isNotNull() & (F.col("departure_local") > F.col("arrival_local"))).select(
        "user_id", "visit_id", "brand", wall_clock_micros("arrival_local").alias("start"),
        wall_clock_micros("departure_local").alias("end"),
    ).distinct()
    length = F.col("end") - F.col("start")
    grid = sum(((length > HOUR * 64**i).cast("int") for i in range(1, GRIDS - 1)), (length > HOUR).cast("int"))
    width = F.element_at(F.array(*[F.lit(HOUR * 64**i) for i in range(GRIDS)]), F.col("grid") + 1)
    cell = lambda c: F.floor(c / width).cast("long")
    laid = times.withColumn("grid", grid).withColumn("cell", F.explode(F.array_distinct(F.array(cell(F.col("start")), cell(F.col("end") - 1)))))
    begun = times.withColumn("grid", F.explode(F.sequence(F.lit(0), F.lit(GRIDS - 1)))).withColumn("cell", cell(F.col("start")))
    a, b = laid.alias("a"), begun.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("user_id", "grid", "cell")]
    during = (F.col("b.start") >= F.col("a.start")) & (F.col("b.start") < F.col("a.end"))
    differ = (F.col("a.visit_id") != F.col("b.visit_id")) & (F.col("a.brand") != F.col("b.brand"))
    shared = F.least("a.end", "b.end") - F.col("b.start")
    return (
        a.join(b, same[0] & same[1] & same[2] & during & differ)
        .groupBy(F.col("a.user_id").alias("user_id"), F.least("a.visit_id", "b.visit_id").alias("visit_id"),
                 F.greatest("a.visit_id", "b.visit_id").alias("other_visit_id"))
        .agg(F.floor(F.max(shared) / 1_000_000).cast("long").alias("overlap_seconds"))
    )


# Equivalent SQL (DuckDB) for the reports above.

VISIT_TRIPS_SQL = """
WITH stays AS (SELECT DISTINCT user_id, visit_id, brand, arrival_local AS a,
                      greatest(arrival_local, coalesce(departure_local, arrival_local)) AS e FROM raw_visits),
     marked AS (SELECT *, a > max(e) OVER w + {gap} AS apart FROM stays
                WINDOW w AS (PARTITION BY user_id ORDER BY a, e, visit_id, brand ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
     numbered AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY user_id ORDER BY a, e, visit_id, brand
                                                               ROWS UNBOUNDED PRECEDING) AS trip FROM marked)
SELECT user_id, min(a) AS trip_start, max(e) AS trip_end, count(DISTINCT visit_id) AS visits,
       coalesce(list_sort(list(DISTINCT brand) FILTER (WHERE brand IS NOT NULL)), []) AS brands
FROM numbered GROUP BY user_id, trip"""

OVERLAPPING_VISITS_SQL = """
WITH stays AS (SELECT * FROM raw_visits WHERE brand IS NOT NULL AND departure_local > arrival_local)
SELECT a.user_id, a.visit_id, b.visit_id AS other_visit_id,
       max(epoch_us(least(a.departure_local, b.departure_local)) - epoch_us(greatest(a.arrival_local, b.arrival_local))) // 1000000
         AS overlap_seconds
FROM stays a JOIN stays b ON a.user_id = b.user_id AND a.visit_id < b.visit_id AND a.brand <> b.brand
  AND a.arrival_local < b.departure_local AND b.arrival_local < a.departure_local
GROUP BY ALL"""
