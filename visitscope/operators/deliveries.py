"""Tables derived from registered deliveries: cleaned visits, and the last visit known at a survey's offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitscope.functions.periods import month_of, week_of

DELIVERY_ORDER = ["received_utc", "user_id", "arrival_local", "departure_local", "brand", "platform", "sdk_version"]


def clean_visits(raw_visits: DataFrame, filtered_visits: DataFrame) -> DataFrame:
    """Every registered visit that no rule rejected, once, with the day, week and month of its arrival.

    Values come from the earliest delivery, ties broken by the other columns (NULLs first).
    """
    kept = raw_visits.join(filtered_visits.select("visit_id"), "visit_id", "left_anti")
    first = kept.groupBy("visit_id").agg(F.min(F.struct(*DELIVERY_ORDER)).alias("_v")).select("visit_id", "_v.*")
    day = F.to_date("arrival_local")
    return first.select(
        "visit_id", "user_id", "brand", day.alias("visit_date"), week_of(day).alias("visit_week"),
        month_of(day).alias("visit_month"), "platform", "sdk_version",
    )


def survey_last_visit(surveys: DataFrame, raw_visits: DataFrame) -> DataFrame:
    """Every survey with its user's latest visit among those received by the time of the offer.

    Surveys and deliveries of a user are put in order of time once, and the best visit so far is carried
    along, so a survey never meets each of its user's visits.  Visit columns are NULL if none was known.
    """
    # Of several visits the latest arrival wins, then the smallest visit, then the smallest brand.
    age = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' - arrival_local")
    visit = F.struct(
        age.isNull().alias("_undated"), age.alias("_age"), F.col("visit_id").isNull().alias("_unnamed"), "visit_id",
        F.col("brand").isNull().alias("_unmatched"), "brand", "arrival_local",
    )
    known = raw_visits.where(F.col("user_id").isNotNull() & F.col("received_utc").isNotNull()).select(
        "user_id", F.col("received_utc").alias("_at"), F.lit(0).alias("_survey"), visit.alias("_visit")
    )
    offers = surveys.select(
        "user_id", F.col("offered_timestamp_utc").alias("_at"), F.lit(1).alias("_survey"), "survey_id"
    )
    so_far = Window.partitionBy("user_id").orderBy("_at", "_survey").rowsBetween(Window.unboundedPreceding, 0)
    return (
        known.unionByName(offers, allowMissingColumns=True)
        .withColumn("_last", F.min("_visit").over(so_far))
        .where("_survey = 1")
        .select("survey_id", "user_id", F.col("_at").alias("offered_timestamp_utc"), "_last.visit_id",
                "_last.arrival_local", "_last.brand")
    )


# Equivalent SQL (DuckDB) for the tables above, over views named after the input tables.

CLEAN_VISITS_SQL = """
SELECT visit_id, user_id, brand, CAST(arrival_local AS DATE) AS visit_date,
       CAST(date_trunc('week', arrival_local) AS DATE) AS visit_week,
       CAST(date_trunc('month', arrival_local) AS DATE) AS visit_month, platform, sdk_version
FROM raw_visits r
WHERE NOT EXISTS (SELECT 1 FROM filtered_visits f WHERE f.visit_id = r.visit_id)
QUALIFY row_number() OVER (
    PARTITION BY visit_id
    ORDER BY received_utc NULLS FIRST, user_id NULLS FIRST, arrival_local NULLS FIRST, departure_local NULLS FIRST,
             brand NULLS FIRST, platform NULLS FIRST, sdk_version NULLS FIRST) = 1"""

SURVEY_LAST_VISIT_SQL = """
WITH known AS (
    SELECT s.survey_id, r.visit_id, r.arrival_local, r.brand
    FROM surveys s JOIN raw_visits r ON r.user_id = s.user_id AND r.received_utc <= s.offered_timestamp_utc
    QUALIFY row_number() OVER (PARTITION BY s.survey_id
                               ORDER BY r.arrival_local DESC NULLS LAST, r.visit_id NULLS LAST, r.brand NULLS LAST) = 1)
SELECT s.survey_id, s.user_id, s.offered_timestamp_utc, k.visit_id, k.arrival_local, k.brand
FROM surveys s LEFT JOIN known k ON k.survey_id = s.survey_id"""
