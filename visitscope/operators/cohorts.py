"""User cohorts: active users, frequent visitors, SDK segments and device segments.

Cohort membership is computed as a set of user ids and applied with a left
semi join, so each visit is returned once however many times its user
qualifies.  The user sets can be large, so no broadcast is forced: Spark
broadcasts them only under its size threshold and otherwise sort-merge
joins, with adaptive skew handling splitting a user that holds a large
share of the visits.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitscope.functions.periods import full_months, in_range, month_index, month_of


def qualifying_user_months(user_days: DataFrame, months: int, as_of, min_days: int) -> DataFrame:
    """user_days rows inside the last full months whose days of data reach ``min_days``."""
    return user_days.where(
        in_range("visit_month", full_months(as_of, months)) & (F.col("days_data") >= F.lit(min_days))
    )


def active_any_month_users(user_days: DataFrame, months: int = 3, as_of=None, min_days: int = 15) -> DataFrame:
    """Users with at least ``min_days`` days of data in any of the last full months."""
    return qualifying_user_months(user_days, months, as_of, min_days).select("user_id")


def active_every_month_users_counted(user_days: DataFrame, months: int = 3, as_of=None,
                                     min_days: int = 15) -> DataFrame:
    """Users with at least ``months`` qualifying rows; a user-month stored twice counts twice."""
    return (
        qualifying_user_months(user_days, months, as_of, min_days)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= F.lit(months))
        .select("user_id")
    )


def active_every_month_users(user_days: DataFrame, months: int = 3, as_of=None, min_days: int = 15) -> DataFrame:
    """Users whose qualifying rows cover every one of the last ``months`` calendar months."""
    return (
        qualifying_user_months(user_days, months, as_of, min_days)
        .groupBy("user_id")
        .agg(F.count_distinct(month_of("visit_month")).alias("_months"))
        .where(F.col("_months") >= F.lit(months))
        .select("user_id")
    )


def keep_matching(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` equals some key of ``keys`` (NULL never matches), columns in their order."""
    return rows.join(keys.select(key), key, "left_semi").select(*rows.columns)


def visits_of(visits: DataFrame, users: DataFrame) -> DataFrame:
    """Every visit row of the given users, repeats kept."""
    return keep_matching(visits, users, "user_id")


def in_vertical(visits: DataFrame, brands: DataFrame, vertical: str) -> DataFrame:
    """Visits whose brand has at least one brand row in ``vertical``; a brand listed twice gives one copy."""
    return keep_matching(visits, brands.where(F.col("vertical") == F.lit(vertical)), "brand")


def active_any_month_visits(visits: DataFrame, user_days: DataFrame, months: int = 3, as_of=None,
                            min_days: int = 15) -> DataFrame:
    """All visits of users active in any of the last full months."""
    return visits_of(visits, active_any_month_users(user_days, months, as_of, min_days))


def active_every_month_visits(visits: DataFrame, user_days: DataFrame, months: int = 3, as_of=None,
                              min_days: int = 15) -> DataFrame:
    """All visits of users with a qualifying row for each month, rows counted as stored."""
    return visits_of(visits, active_every_month_users_counted(user_days, months, as_of, min_days))


def vertical_active_any_month_visits(visits: DataFrame, user_days: DataFrame, brands: DataFrame,
                                     vertical: str = "Food Service", months: int = 3, as_of=None,
                                     min_days: int = 15) -> DataFrame:
    """Visits to one vertical by users active in any of the last full months."""
    return in_vertical(active_any_month_visits(visits, user_days, months, as_of, min_days), brands, vertical)


def vertical_active_every_month_visits(visits: DataFrame, user_days: DataFrame, brands: DataFrame,
                                       vertical: str = "Food Service", months: int = 3, as_of=None,
                                       min_days: int = 15) -> DataFrame:
    """Visits to one vertical by users active in each of the last full months (distinct months)."""
    users = active_every_month_users(user_days, months, as_of, min_days)
    return in_vertical(visits_of(visits, users), brands, vertical)


def frequent_visitors(visits: DataFrame, brand: str = "7-Eleven", more_than: int = 2) -> DataFrame:
    """Users with more than ``more_than`` visits to ``brand`` in some stored month (NULL month a group)."""
    return (
        visits.where(F.col("brand") == F.lit(brand))
        .groupBy("user_id", "visit_month")
        .agg(F.count(F.lit(1)).alias("_visits"))
        .where(F.col("_visits") > F.lit(more_than))
        .select("user_id")
    )


def frequent_visitor_visits(visits: DataFrame, brand: str = "7-Eleven", more_than: int = 2) -> DataFrame:
    """All visits, to any brand, of frequent visitors of ``brand``."""
    return visits_of(visits, frequent_visitors(visits, brand, more_than))


def daily_counts(visits: DataFrame) -> DataFrame:
    return visits.groupBy("visit_date").agg(F.count(F.lit(1)).alias("daily_visits"))


def frequent_visitor_daily_visits(visits: DataFrame, brand: str = "7-Eleven", more_than: int = 2) -> DataFrame:
    """Daily count of all visits made by frequent visitors of ``brand``."""
    return daily_counts(frequent_visitor_visits(visits, brand, more_than))


def frequent_visitor_brand_daily_visits(visits: DataFrame, brand: str = "7-Eleven",
                                        more_than: int = 2) -> DataFrame:
    """Daily count of visits to ``brand`` made by its frequent visitors."""
    to_brand = visits.where(F.col("brand") == F.lit(brand))
    return daily_counts(visits_of(to_brand, frequent_visitors(visits, brand, more_than)))


def frequent_visitors_by_brand_month(visits: DataFrame, more_than: int = 2) -> DataFrame:
    """Per brand and month, users with more than ``more_than`` visits there, and their visits."""
    per_user = (
        visits.where(F.col("brand").isNotNull() & F.col("visit_month").isNotNull())
        .groupBy("brand", "visit_month", "user_id")
        .agg(F.count(F.lit(1)).alias("_visits"))
        .where(F.col("_visits") > F.lit(more_than))
    )
    return per_user.groupBy("brand", "visit_month").agg(
        F.count(F.lit(1)).alias("frequent_users"), F.sum("_visits").cast("long").alias("frequent_visits")
    )


def window_versions(visits: DataFrame, months: int, as_of) -> DataFrame:
    """Visits inside the last full months that carry an SDK version."""
    return visits.where(in_range("visit_date", full_months(as_of, months)) & F.col("sdk_version").isNotNull())


def user_sdk_pairs(visits: DataFrame, months: int = 6, as_of=None) -> DataFrame:
    """Distinct (user, SDK version) pairs seen in the last full months."""
    return window_versions(visits, months, as_of).select("user_id", "sdk_version").distinct()


def single_sdk_users(visits: DataFrame, months: int = 6, as_of=None) -> DataFrame:
    """Users with exactly one distinct SDK version in the last full months.

    One distinct value means the smallest equals the largest, which needs no
    distinct aggregation; pairs are deduplicated first so a heavy user
    shrinks to a handful of rows before the shuffle.
    """
    return (
        user_sdk_pairs(visits, months, as_of)
        .groupBy("user_id")
        .agg(F.min("sdk_version").alias("sdk_version"), F.max("sdk_version").alias("_last"))
        .where(F.col("sdk_version") == F.col("_last"))
        .select("user_id", "sdk_version")
    )


def user_monthly_days(visits: DataFrame) -> DataFrame:
    """Distinct visit days per user and calendar month of the visit date.

    A NULL date makes a NULL month counted as one day, as a distinct count
    over (user, date) pairs does.
    """
    return (
        visits.select("user_id", "visit_date")
        .distinct()
        .groupBy("user_id", month_of("visit_date").alias("visit_month"))
        .agg(F.count(F.lit(1)).alias("monthly_visits"))
    )


def active_user_sdk_months(visits: DataFrame, months: int = 6, as_of=None, more_than: int = 15,
                           monthly_days: DataFrame | None = None) -> DataFrame:
    """(user, SDK, month) triples in the window for users who ever had more than ``more_than`` visit days in a month.

    ``monthly_days`` may be the stored user monthly days table; without it
    the table is derived from ``visits``.
    """
    days = monthly_days if monthly_days is not None else user_monthly_days(visits)
    active = days.where(F.col("monthly_visits") > F.lit(more_than)).select("user_id")
    return (
        window_versions(visits, months, as_of)
        .select("user_id", "sdk_version", "visit_month")
        .distinct()
        .join(active, "user_id", "left_semi")
    )


def single_sdk_active_users(visits: DataFrame, months: int = 6, as_of=None, min_days: int = 15) -> DataFrame:
    """Single-SDK users of the window with at least ``min_days`` visit days in each of its months."""
    window = full_months(as_of, months)
    every_month = (
        visits.where(in_range("visit_date", window))
        .select("user_id", "visit_date")
        .distinct()
        .groupBy("user_id", month_of("visit_date").alias("_month"))
        .agg(F.count(F.lit(1)).alias("_days"))
        .where(F.col("_days") >= F.lit(min_days))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_months"))
        .where(F.col("_months") >= F.lit(months))
        .select("user_id")
    )
    return single_sdk_users(visits, months, as_of).join(every_month, "user_id", "left_semi")


def monthly_active_user_counts(user_days: DataFrame, min_days: int = 15) -> DataFrame:
    """Per month of user_days, users present and users with at least ``min_days`` days of data.

    Rows are first reduced to one per user and month, so both counts are
    plain counts rather than two distinct aggregations.
    """
    per_user = user_days.groupBy("visit_month", "user_id").agg(
        F.max(F.col("days_data") >= F.lit(min_days)).alias("_active")
    )
    return per_user.groupBy("visit_month").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("_active")).alias("active_users")
    )


def consecutive_active_months(user_days: DataFrame, min_days: int = 15) -> DataFrame:
    """Each user's longest run of consecutive qualifying calendar months.

    Gaps and islands: within a run, month index minus the row number over
    the user's months is constant.  The window is partitioned by user over
    one row per qualifying month, so its size is bounded by the calendar.
    """
    months = (
        user_days.where(F.col("days_data") >= F.lit(min_days))
        .select("user_id", month_of("visit_month").alias("_month"))
        .distinct()
        .withColumn("_index", month_index("_month"))
    )
    by_user = Window.partitionBy("user_id").orderBy("_index")
    runs = (
        months.withColumn("_island", F.col("_index") - F.row_number().over(by_user))
        .groupBy("user_id", "_island")
        .agg(
            F.count(F.lit(1)).alias("_length"),
            F.min("_month").alias("_start"),
            F.max("_month").alias("_end"),
        )
    )
    best = F.max(F.struct(F.col("_length"), F.negative(month_index("_start")), F.col("_start"), F.col("_end")))
    return runs.groupBy("user_id").agg(best.alias("_best")).select(
        "user_id",
        F.col("_best._length").cast("long").alias("longest_run"),
        F.col("_best._start").alias("run_start"),
        F.col("_best._end").alias("run_end"),
    )


def device_users(devices: DataFrame, model: str = "SM-G925P") -> DataFrame:
    """Users with a device whose model contains ``model`` (case-sensitive)."""
    return devices.where(F.col("device_model").contains(F.lit(model))).select("user_id")


def device_model_visits(raw_visits: DataFrame, devices: DataFrame, model: str = "SM-G925P") -> DataFrame:
    """All registered visits of users with a matching device, each visit once."""
    return visits_of(raw_visits, device_users(devices, model))


def single_device_user_visits(raw_visits: DataFrame, devices: DataFrame, model: str = "SM-G925P") -> DataFrame:
    """All registered visits of the lowest matching user id that has any visit."""
    lowest = device_model_visits(raw_visits, devices, model).agg(F.min("user_id").alias("user_id"))
    return keep_matching(raw_visits, F.broadcast(lowest), "user_id")


# Equivalent SQL (DuckDB) for the reports above, over views named after the
# input tables.  ``{name}`` placeholders take rendered parameter literals.

_USER_DAYS_WINDOW_SQL = """visit_month >= CAST(date_trunc('month', {as_of}) - INTERVAL ({months}) MONTH AS DATE)
      AND visit_month < CAST(date_trunc('month', {as_of}) AS DATE)"""

_VISIT_WINDOW_SQL = """visit_date >= CAST(date_trunc('month', {as_of}) - INTERVAL ({months}) MONTH AS DATE)
      AND visit_date < CAST(date_trunc('month', {as_of}) AS DATE)"""

ACTIVE_ANY_MONTH_VISITS_SQL = """
SELECT * FROM visits WHERE user_id IN (
    SELECT user_id FROM user_days
    WHERE """ + _USER_DAYS_WINDOW_SQL + """ AND days_data >= {min_days})"""

ACTIVE_EVERY_MONTH_VISITS_SQL = """
SELECT * FROM visits WHERE user_id IN (
    SELECT user_id FROM user_days
    WHERE """ + _USER_DAYS_WINDOW_SQL + """
    GROUP BY user_id
    HAVING sum(CASE WHEN days_data >= {min_days} THEN 1 ELSE 0 END) >= {months})"""

VERTICAL_ACTIVE_ANY_MONTH_VISITS_SQL = """
SELECT * FROM visits
WHERE user_id IN (SELECT user_id FROM user_days
                  WHERE """ + _USER_DAYS_WINDOW_SQL + """ AND days_data >= {min_days})
  AND brand IN (SELECT brand FROM brands WHERE vertical = {vertical})"""

VERTICAL_ACTIVE_EVERY_MONTH_VISITS_SQL = """
SELECT * FROM visits
WHERE user_id IN (SELECT user_id FROM user_days
                  WHERE """ + _USER_DAYS_WINDOW_SQL + """ AND days_data >= {min_days}
                  GROUP BY user_id
                  HAVING count(DISTINCT date_trunc('month', visit_month)) >= {months})
  AND brand IN (SELECT brand FROM brands WHERE vertical = {vertical})"""

_FREQUENT_USERS_SQL = """
    SELECT user_id FROM visits WHERE brand = {brand}
    GROUP BY user_id, visit_month HAVING count(*) > {more_than}"""

FREQUENT_VISITOR_VISITS_SQL = "SELECT * FROM visits WHERE user_id IN (" + _FREQUENT_USERS_SQL + ")"

FREQUENT_VISITOR_DAILY_VISITS_SQL = """
SELECT visit_date, count(*) AS daily_visits FROM visits
WHERE user_id IN (""" + _FREQUENT_USERS_SQL + """)
GROUP BY visit_date"""

FREQUENT_VISITOR_BRAND_DAILY_VISITS_SQL = """
SELECT visit_date, count(*) AS daily_visits FROM visits
WHERE brand = {brand} AND user_id IN (""" + _FREQUENT_USERS_SQL + """)
GROUP BY visit_date"""

FREQUENT_VISITORS_BY_BRAND_MONTH_SQL = """
SELECT brand, visit_month, count(*) AS frequent_users, CAST(sum(n) AS BIGINT) AS frequent_visits
FROM (SELECT brand, visit_month, user_id, count(*) AS n FROM visits
      WHERE brand IS NOT NULL AND visit_month IS NOT NULL
      GROUP BY brand, visit_month, user_id HAVING count(*) > {more_than}) u
GROUP BY brand, visit_month"""

USER_SDK_PAIRS_SQL = """
SELECT DISTINCT user_id, sdk_version FROM visits
WHERE """ + _VISIT_WINDOW_SQL + """ AND sdk_version IS NOT NULL"""

SINGLE_SDK_USERS_SQL = """
SELECT user_id, min(sdk_version) AS sdk_version FROM visits
WHERE """ + _VISIT_WINDOW_SQL + """ AND sdk_version IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT sdk_version) = 1"""

ACTIVE_USER_SDK_MONTHS_SQL = """
SELECT DISTINCT user_id, sdk_version, visit_month FROM visits
WHERE """ + _VISIT_WINDOW_SQL + """ AND sdk_version IS NOT NULL
  AND user_id IN (SELECT user_id FROM (
        SELECT user_id, CAST(date_trunc('month', visit_date) AS DATE) AS m, count(DISTINCT visit_date) AS d,
               max(CASE WHEN visit_date IS NULL THEN 1 ELSE 0 END) AS has_null
        FROM visits GROUP BY 1, 2) x
      WHERE d + has_null > {more_than})"""

SINGLE_SDK_ACTIVE_USERS_SQL = """
SELECT s.user_id, s.sdk_version FROM (""" + SINGLE_SDK_USERS_SQL + """) s
WHERE s.user_id IN (
    SELECT user_id FROM (
        SELECT user_id, date_trunc('month', visit_date) AS m, count(DISTINCT visit_date) AS d
        FROM visits WHERE """ + _VISIT_WINDOW_SQL + """
        GROUP BY 1, 2) x
    WHERE d >= {min_days}
    GROUP BY user_id HAVING count(*) >= {months})"""

MONTHLY_ACTIVE_USER_COUNTS_SQL = """
SELECT visit_month, count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN days_data >= {min_days} THEN user_id END) AS active_users
FROM user_days GROUP BY visit_month"""

CONSECUTIVE_ACTIVE_MONTHS_SQL = """
WITH m AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', visit_month) AS DATE) AS month
    FROM user_days WHERE days_data >= {min_days}
), i AS (
    SELECT user_id, month,
           year(month) * 12 + month(month) - 1
             - row_number() OVER (PARTITION BY user_id ORDER BY month) AS island
    FROM m
), runs AS (
    SELECT user_id, count(*) AS len, min(month) AS run_start, max(month) AS run_end
    FROM i GROUP BY user_id, island
)
SELECT user_id, CAST(len AS BIGINT) AS longest_run, run_start, run_end FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY len DESC, run_start) AS pick FROM runs) r
WHERE pick = 1"""

DEVICE_MODEL_VISITS_SQL = """
SELECT * FROM raw_visits
WHERE user_id IN (SELECT user_id FROM devices WHERE contains(device_model, {model}))"""

SINGLE_DEVICE_USER_VISITS_SQL = """
SELECT * FROM raw_visits
WHERE user_id = (SELECT min(user_id) FROM raw_visits
                 WHERE user_id IN (SELECT user_id FROM devices WHERE contains(device_model, {model})))"""
