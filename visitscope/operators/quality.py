"""Data-quality reports: key checks, row validation, rejected visits and late deliveries."""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitscope.functions.answers import ratio
from visitscope.functions.clock import is_late, utc_micros, wall_clock_micros
from visitscope.functions.periods import full_months, in_range_ntz, month_of, month_range, week_of
from visitscope.functions.ranking import rank_desc
from visitscope.operators.traffic import BRAND_ATTRIBUTES, brand_totals


class DuplicateKeyError(ValueError):
    """A dimension table lists a key more than once."""


def brand_table_key_check(brands: DataFrame) -> DataFrame:
    """Brands listed more than once, with their row count and number of distinct versions.

    ``versions`` counts distinct combinations of the other columns, NULL
    equal to NULL, so 1 means the rows are exact copies.
    """
    return (
        brands.groupBy("brand")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*BRAND_ATTRIBUTES)).alias("versions"),
        )
        .where(F.col("rows") > 1)
    )


def assert_unique_brands(brands: DataFrame, on_duplicate: str = "warn", examples: int = 5) -> int:
    """Check that each brand is listed once; warn or raise otherwise.

    Joined visit counts assume one brand row per brand.  Returns the number
    of repeated brands; only a few examples reach the driver.
    """
    repeated = brand_table_key_check(brands)
    sample = [r["brand"] for r in repeated.orderBy("brand").limit(examples).collect()]
    if not sample:
        return 0
    count = repeated.count()
    message = f"{count} brands are listed more than once in the brand table, e.g. {sample}"
    if on_duplicate == "fail":
        raise DuplicateKeyError(message)
    warnings.warn(message, stacklevel=2)
    return count


def visit_row_checks(visits: DataFrame) -> DataFrame:
    """Every visit row with ``reason``: the first failing test, or NULL when the row passes."""
    date = F.col("visit_date")
    reason = (
        F.when(date.isNull(), F.lit("null_date"))
        .when(~F.col("visit_week").eqNullSafe(week_of(date)), F.lit("week_mismatch"))
        .when(~F.col("visit_month").eqNullSafe(month_of(date)), F.lit("month_mismatch"))
    )
    return visits.withColumn("reason", reason)


def visit_row_validation(visits: DataFrame) -> DataFrame:
    """Visit rows whose date is missing or whose stored week or month disagrees with it."""
    return visit_row_checks(visits).where(F.col("reason").isNotNull())


def visit_validation_summary(visits: DataFrame) -> DataFrame:
    """Per stored visit month, the rows failing each validation test and the share quarantined."""
    tests = ("null_date", "week_mismatch", "month_mismatch")
    failing = [F.count_if(F.col("reason").eqNullSafe(t)).alias(t) for t in tests]
    groups = visit_row_checks(visits).groupBy("visit_month").agg(
        F.count(F.lit(1)).alias("rows"), *failing, F.count("reason").alias("quarantined")
    )
    return groups.withColumn("quarantined_share", F.col("quarantined") / F.col("rows"))


VISIT_VALIDATION_SUMMARY_SQL = """
WITH tested AS (
    SELECT visit_month, visit_date IS NULL AS a,
           date_trunc('week', visit_date) IS DISTINCT FROM visit_week AS b,
           date_trunc('month', visit_date) IS DISTINCT FROM visit_month AS c
    FROM visits
), counts AS (
    SELECT visit_month, count(*) AS rows, count(*) FILTER (a) AS null_date, count(*) FILTER (NOT a AND b) AS week_mismatch,
           count(*) FILTER (NOT a AND NOT b AND c) AS month_mismatch
    FROM tested GROUP BY visit_month
)
SELECT *, null_date + week_mismatch + month_mismatch AS quarantined,
       CAST(null_date + week_mismatch + month_mismatch AS DOUBLE) / rows AS quarantined_share
FROM counts"""


def user_days_validation(user_days: DataFrame) -> DataFrame:
    """User-month groups of user_days that are repeated, missing a value or impossible."""
    month = F.col("visit_month")
    groups = user_days.groupBy("user_id", "visit_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("days_data").isNull()).alias("_nulls"),
        F.count_if(
            (F.col("days_data") < 0) | (F.col("days_data") > F.dayofmonth(F.last_day(month)))
        ).alias("_out_of_range"),
    )
    reason = (
        F.when(F.col("rows") > 1, F.lit("repeated"))
        .when(F.col("_nulls") > 0, F.lit("null_days"))
        .when(F.col("_out_of_range") > 0, F.lit("out_of_range"))
        .when(month != F.trunc(month, "month"), F.lit("not_month_start"))
    )
    return (
        groups.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("user_id", "visit_month", "rows", "reason")
    )


def user_days_vs_visit_days(user_days: DataFrame, visits: DataFrame) -> DataFrame:
    """User-months whose distinct visit days exceed the stored days of data, or that have none stored.

    Both sides are aggregated on (user_id, visit_month) before the join, so
    the join reuses the aggregation's partitioning.
    """
    visit_days = (
        visits.where(F.col("visit_date").isNotNull())
        .select("user_id", "visit_date")
        .distinct()
        .groupBy("user_id", month_of("visit_date").alias("visit_month"))
        .agg(F.count(F.lit(1)).alias("visit_days"))
    )
    stored = user_days.groupBy("user_id", "visit_month").agg(F.max("days_data").alias("days_data"))
    return (
        visit_days.join(stored, ["user_id", "visit_month"], "left")
        .where(F.col("days_data").isNull() | (F.col("visit_days") > F.col("days_data")))
        .select("user_id", "visit_month", "days_data", "visit_days")
    )


def top_list_check(top_list: DataFrame, brands: DataFrame, visits: DataFrame) -> DataFrame:
    """Each listed brand with its list rows, presence in the brand table, visits and volume rank."""
    listed = top_list.where(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.count(F.lit(1)).alias("listed_rows")
    )
    known = brands.select("brand").distinct().withColumn("in_brands", F.lit(True))
    ranked = rank_desc(brand_totals(visits), "visits", "brand_rank").withColumnRenamed("brand", "_brand")
    return (
        listed.join(known, "brand", "left")
        # A plain join would count the visits a second time, without NULL brands.
        .join(ranked, F.col("brand").eqNullSafe(F.col("_brand")), "left")
        .select(
            "brand",
            "listed_rows",
            F.coalesce(F.col("in_brands"), F.lit(False)).alias("in_brands"),
            F.coalesce(F.col("visits"), F.lit(0)).cast("long").alias("visits"),
            "brand_rank",
        )
    )


def unmatched_visit_brands(visits: DataFrame, brands: DataFrame) -> DataFrame:
    """Visit volume and date span of brand names with no brand row, NULL brand included.

    Visits are aggregated per brand first, so the anti join sees one row per
    brand name.
    """
    per_brand = visits.groupBy("brand").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("visit_date").alias("first_visit"),
        F.max("visit_date").alias("last_visit"),
    )
    return per_brand.join(brands.select("brand"), "brand", "left_anti").select(
        "brand", "visits", "first_visit", "last_visit"
    )


def filtered_visits_by_rule(filtered_visits: DataFrame, months: int = 12, as_of=None) -> DataFrame:
    """Rejected visits per arrival month and rule over the last full months."""
    window = full_months(as_of, months)
    return (
        filtered_visits.where(in_range_ntz("arrival_local", window))
        .groupBy(month_of("arrival_local").alias("visit_month"), "filtered_rule")
        .agg(F.count(F.lit(1)).alias("visit_count"))
        .orderBy(F.asc_nulls_last("visit_month"), F.asc_nulls_last("filtered_rule"))
    )


def _deliveries(raw_visits: DataFrame, filtered_visits: DataFrame, *extra) -> DataFrame:
    """Registered and rejected deliveries in one relation, with ``registered`` 1 or 0."""
    cols = ["arrival_local", *extra]
    return raw_visits.select(*cols, F.lit(1).alias("registered")).unionByName(
        filtered_visits.select(*cols, F.lit(0).alias("registered"))
    )


def month_total_vs_registered(raw_visits: DataFrame, filtered_visits: DataFrame,
                              month: dt.date | str = dt.date(2017, 5, 1)) -> DataFrame:
    """For one arrival month, all deliveries (registered plus rejected) and the registered ones.

    Both tables are scanned once each and counted by one global aggregate,
    which always returns one row.
    """
    both = _deliveries(raw_visits, filtered_visits).where(in_range_ntz("arrival_local", month_range(month)))
    return both.agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.coalesce(F.sum("registered"), F.lit(0)).cast("long").alias("registered_visits"),
    )


def monthly_registration_rates(raw_visits: DataFrame, filtered_visits: DataFrame) -> DataFrame:
    """Per arrival month, registered and rejected deliveries and the registered share."""
    both = _deliveries(raw_visits, filtered_visits)
    return (
        both.groupBy(month_of("arrival_local").alias("visit_month"))
        .agg(
            F.count(F.lit(1)).alias("total_visits"),
            F.sum("registered").cast("long").alias("registered_visits"),
        )
        .select(
            "visit_month",
            "total_visits",
            "registered_visits",
            (F.col("total_visits") - F.col("registered_visits")).alias("rejected_visits"),
            ratio(F.col("registered_visits"), F.col("total_visits")).alias("registered_share"),
        )
    )


def late_registered_visits_report(raw_visits: DataFrame, filtered_visits: DataFrame,
                                  lag: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Per arrival month, deliveries of both tables and how many arrived more than ``lag`` late."""
    both = _deliveries(raw_visits, filtered_visits, "received_utc")
    return (
        both.groupBy(month_of("arrival_local").alias("visit_month"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(is_late("received_utc", "arrival_local", lag)).alias("late_deliveries"),
        )
        .withColumn("late_share", ratio(F.col("late_deliveries"), F.col("deliveries")))
    )



def late_delivery_lag_quantiles(raw_visits: DataFrame, filtered_visits: DataFrame,
                                accuracy: int = 10_000) -> DataFrame:
    """Per arrival month, approximate median, 90th and 99th percentile of delivery lag in hours.

    Lag is the receive instant read as a UTC wall clock minus the
    wall-clock arrival, over registered and rejected deliveries.  It shows
    how long the streaming jobs must wait before a day's counts are final.
    Quantile summaries merge across tasks with rank error at most
    1/accuracy of the month's deliveries.
    """
    lag_hours = (utc_micros("received_utc") - wall_clock_micros("arrival_local")) / 3_600_000_000
    rows = _deliveries(raw_visits, filtered_visits, "received_utc").select(
        month_of("arrival_local").alias("visit_month"), lag_hours.alias("_lag")
    )
    q = F.percentile_approx("_lag", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("visit_month").agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q")).select(
        "visit_month", "deliveries",
        F.col("_q")[0].alias("p50_lag_hours"), F.col("_q")[1].alias("p90_lag_hours"),
        F.col("_q")[2].alias("p99_lag_hours"),
    )

# Equivalent SQL (DuckDB) for the reports above, over views named after the
# input tables.  ``{name}`` placeholders take rendered parameter literals.

BRAND_TABLE_KEY_CHECK_SQL = """
SELECT brand, count(*) AS rows,
       count(DISTINCT (vertical, market, flavor, date_added, foot_traffic_industry_rank,
                       transaction_industry_rank)) AS versions
FROM brands GROUP BY brand HAVING count(*) > 1"""

VISIT_ROW_VALIDATION_SQL = """
SELECT * FROM (
    SELECT *, CASE
        WHEN visit_date IS NULL THEN 'null_date'
        WHEN visit_week IS DISTINCT FROM CAST(date_trunc('week', visit_date) AS DATE) THEN 'week_mismatch'
        WHEN visit_month IS DISTINCT FROM CAST(date_trunc('month', visit_date) AS DATE) THEN 'month_mismatch'
    END AS reason
    FROM visits) c
WHERE reason IS NOT NULL"""

USER_DAYS_VALIDATION_SQL = """
SELECT user_id, visit_month, rows, reason FROM (
    SELECT user_id, visit_month, count(*) AS rows, CASE
        WHEN count(*) > 1 THEN 'repeated'
        WHEN count(*) FILTER (WHERE days_data IS NULL) > 0 THEN 'null_days'
        WHEN count(*) FILTER (WHERE days_data < 0 OR days_data > day(last_day(visit_month))) > 0
            THEN 'out_of_range'
        WHEN visit_month <> CAST(date_trunc('month', visit_month) AS DATE) THEN 'not_month_start'
    END AS reason
    FROM user_days GROUP BY user_id, visit_month) g
WHERE reason IS NOT NULL"""

USER_DAYS_VS_VISIT_DAYS_SQL = """
WITH vd AS (
    SELECT user_id, CAST(date_trunc('month', visit_date) AS DATE) AS visit_month,
           count(DISTINCT visit_date) AS visit_days
    FROM visits WHERE visit_date IS NOT NULL GROUP BY 1, 2
), dd AS (
    SELECT user_id, visit_month, max(days_data) AS days_data FROM user_days GROUP BY 1, 2
)
SELECT coalesce(vd.user_id, dd.user_id) AS user_id, coalesce(vd.visit_month, dd.visit_month) AS visit_month,
       dd.days_data, vd.visit_days
FROM vd FULL OUTER JOIN dd ON vd.user_id = dd.user_id AND vd.visit_month = dd.visit_month
WHERE vd.visit_days IS NOT NULL AND (dd.days_data IS NULL OR vd.visit_days > dd.days_data)"""

TOP_LIST_CHECK_SQL = """
WITH counts AS (SELECT brand, count(*) AS visits FROM visits GROUP BY brand),
     ranked AS (SELECT brand, visits, CAST(rank() OVER (ORDER BY visits DESC) AS BIGINT) AS brand_rank
                FROM counts)
SELECT t.brand, t.listed_rows,
       EXISTS (SELECT 1 FROM brands b WHERE b.brand = t.brand) AS in_brands,
       coalesce(r.visits, 0) AS visits, r.brand_rank
FROM (SELECT brand, count(*) AS listed_rows FROM top_list WHERE brand IS NOT NULL GROUP BY brand) t
LEFT JOIN ranked r ON r.brand = t.brand"""

UNMATCHED_VISIT_BRANDS_SQL = """
SELECT brand, count(*) AS visits, min(visit_date) AS first_visit, max(visit_date) AS last_visit
FROM visits v
WHERE NOT EXISTS (SELECT 1 FROM brands b WHERE b.brand = v.brand)
GROUP BY brand"""

FILTERED_VISITS_BY_RULE_SQL = """
SELECT CAST(date_trunc('month', arrival_local) AS DATE) AS visit_month, filtered_rule, count(*) AS visit_count
FROM filtered_visits
WHERE arrival_local >= CAST(date_trunc('month', {as_of}) - INTERVAL ({months}) MONTH AS TIMESTAMP)
  AND arrival_local < CAST(date_trunc('month', {as_of}) AS TIMESTAMP)
GROUP BY 1, 2
ORDER BY visit_month NULLS LAST, filtered_rule NULLS LAST"""

MONTH_TOTAL_VS_REGISTERED_SQL = """
WITH r AS (SELECT count(*) AS n FROM raw_visits
           WHERE arrival_local >= CAST({month} AS TIMESTAMP)
             AND arrival_local < CAST({month} + INTERVAL 1 MONTH AS TIMESTAMP)),
     f AS (SELECT count(*) AS n FROM filtered_visits
           WHERE arrival_local >= CAST({month} AS TIMESTAMP)
             AND arrival_local < CAST({month} + INTERVAL 1 MONTH AS TIMESTAMP))
SELECT CAST(r.n + f.n AS BIGINT) AS total_visits, r.n AS registered_visits FROM r, f"""

MONTHLY_REGISTRATION_RATES_SQL = """
WITH r AS (SELECT CAST(date_trunc('month', arrival_local) AS DATE) AS visit_month, count(*) AS n
           FROM raw_visits GROUP BY 1),
     f AS (SELECT CAST(date_trunc('month', arrival_local) AS DATE) AS visit_month, count(*) AS n
           FROM filtered_visits GROUP BY 1)
SELECT coalesce(r.visit_month, f.visit_month) AS visit_month,
       CAST(coalesce(r.n, 0) + coalesce(f.n, 0) AS BIGINT) AS total_visits,
       coalesce(r.n, 0) AS registered_visits, coalesce(f.n, 0) AS rejected_visits,
       CAST(coalesce(r.n, 0) AS DOUBLE) / (coalesce(r.n, 0) + coalesce(f.n, 0)) AS registered_share
FROM r FULL OUTER JOIN f ON r.visit_month = f.visit_month"""

LATE_REGISTERED_VISITS_REPORT_SQL = """
SELECT visit_month, count(*) AS deliveries, count(*) FILTER (WHERE late) AS late_deliveries,
       CAST(count(*) FILTER (WHERE late) AS DOUBLE) / count(*) AS late_share
FROM (SELECT CAST(date_trunc('month', arrival_local) AS DATE) AS visit_month,
             timezone('UTC', received_utc) > arrival_local + {lag} AS late
      FROM (SELECT arrival_local, received_utc FROM raw_visits
            UNION ALL SELECT arrival_local, received_utc FROM filtered_visits) d) x
GROUP BY visit_month"""

PASSING_VISITS_SQL = """
SELECT user_id, brand, visit_date, visit_week, visit_month, platform, app_id, sdk_version FROM visits
WHERE visit_date IS NOT NULL
  AND visit_week IS NOT DISTINCT FROM CAST(date_trunc('week', visit_date) AS DATE)
  AND visit_month IS NOT DISTINCT FROM CAST(date_trunc('month', visit_date) AS DATE)"""
