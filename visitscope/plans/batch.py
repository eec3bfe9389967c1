"""One job per report: read the input folder, run the report with its parameters.

``as_of`` defaults to today (UTC); every other parameter defaults to the
value named in the report's docstring.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitscope.operators import brand_flows, brand_levels, brand_names, cohorts, deliveries, models, panel, quality, surveys, traffic, visit_times
from visitscope.plans import loads
from visitscope.plans.storage import store_table, work_folder
from visitscope.sources.schemas import VISITS
from visitscope.sources.tables import Tables

VALIDATED_VISITS = T.StructType(VISITS.fields + [T.StructField("reason", T.StringType(), True)])

_JAN_2018 = dt.date(2018, 1, 1)
_NOV_2019 = dt.date(2019, 11, 1)
_MAY_2017 = dt.date(2017, 5, 1)


def vertical_visit_sample(spark: SparkSession, folder: str, vertical="Food Service", n=10) -> DataFrame:
    t = Tables(spark, folder)
    return traffic.vertical_visit_sample(t.visits, t.brands, vertical, n)


def vertical_visit_sample_after(spark: SparkSession, folder: str, vertical="Food Service", after=_JAN_2018,
                                n=10) -> DataFrame:
    t = Tables(spark, folder)
    return traffic.vertical_visit_sample_after(t.visits, t.brands, vertical, after, n)


def vertical_visit_sample_in_month(spark: SparkSession, folder: str, vertical="Food Service", month=_JAN_2018,
                                   n=10) -> DataFrame:
    t = Tables(spark, folder)
    return traffic.vertical_visit_sample_in_month(t.visits, t.brands, vertical, month, n)


def max_sdk_visit_sample(spark: SparkSession, folder: str, vertical="Food Service", added_after=_JAN_2018,
                         month=1, platform="2", n=10) -> DataFrame:
    t = Tables(spark, folder)
    return traffic.max_sdk_visit_sample(t.visits, t.brands, vertical, added_after, month, platform, n)


def latest_sdk_visit_sample_in_month(spark: SparkSession, folder: str, vertical="Food Service",
                                     month=_JAN_2018, platform="2", n=10) -> DataFrame:
    t = Tables(spark, folder)
    return traffic.latest_sdk_visit_sample_in_month(t.visits, t.brands, vertical, month, platform, n)


def brand_avg_weekly_visits(spark: SparkSession, folder: str, brand="Wendy's", year=2017) -> DataFrame:
    return traffic.brand_avg_weekly_visits(Tables(spark, folder).visits, brand, year)


def vertical_monthly_platform_visits(spark: SparkSession, folder: str, vertical="Food Service",
                                     year=2017) -> DataFrame:
    t = Tables(spark, folder)
    return traffic.vertical_monthly_platform_visits(t.visits, t.brands, vertical, year)


def app_day_visit_rank(spark: SparkSession, folder: str, vertical="Food Service", months=3,
                       as_of=None) -> DataFrame:
    t = Tables(spark, folder)
    return traffic.app_day_visit_rank(t.visits, t.brands, vertical, months, as_of)


def app_avg_daily_visits(spark: SparkSession, folder: str, vertical="Food Service", months=3,
                         as_of=None) -> DataFrame:
    t = Tables(spark, folder)
    return traffic.app_avg_daily_visits(t.visits, t.brands, vertical, months, as_of)


def brand_volume_rank(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.brand_volume_rank(Tables(spark, folder).visits)


def brand_platform_share(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.brand_platform_share(Tables(spark, folder).visits)


def visit_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.visit_validation_summary(Tables(spark, folder).visits)


def brand_monthly_share(spark: SparkSession, folder: str, year=2019) -> DataFrame:
    return traffic.brand_monthly_share(Tables(spark, folder).visits, year)


def brand_monthly_share_counts(spark: SparkSession, folder: str, year=2019) -> DataFrame:
    return traffic.brand_monthly_share_counts(Tables(spark, folder).visits, year)


def flavor_monthly_share(spark: SparkSession, folder: str, year=2019, flavor="Burger") -> DataFrame:
    t = Tables(spark, folder)
    return traffic.flavor_monthly_share(t.visits, t.brands, year, flavor)


def market_brand_visits_join(spark: SparkSession, folder: str, market="LSR") -> DataFrame:
    t = Tables(spark, folder)
    return traffic.market_brand_visits_join(t.visits, t.brands, market)


def market_brand_visits(spark: SparkSession, folder: str, market="LSR") -> DataFrame:
    t = Tables(spark, folder)
    return traffic.market_brand_visits(t.visits, t.brands, market)


def market_brand_visits_exists(spark: SparkSession, folder: str, market="LSR") -> DataFrame:
    t = Tables(spark, folder)
    return traffic.market_brand_visits_exists(t.visits, t.brands, market)


def brand_monthly_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.brand_monthly_distinct_users(Tables(spark, folder).visits)


def approx_brand_monthly_users(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.approx_brand_monthly_users(Tables(spark, folder).visits)


def approx_monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.approx_monthly_active_users(Tables(spark, folder).visits)


def approx_user_visit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.approx_user_visit_quantiles(Tables(spark, folder).visits)


def sdk_version_adoption_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.sdk_version_adoption_by_month(Tables(spark, folder).visits)


def active_any_month_visits(spark: SparkSession, folder: str, months=3, as_of=None, min_days=15) -> DataFrame:
    t = Tables(spark, folder)
    return cohorts.active_any_month_visits(t.visits, t.user_days, months, as_of, min_days)


def active_every_month_visits(spark: SparkSession, folder: str, months=3, as_of=None,
                              min_days=15) -> DataFrame:
    t = Tables(spark, folder)
    return cohorts.active_every_month_visits(t.visits, t.user_days, months, as_of, min_days)


def vertical_active_any_month_visits(spark: SparkSession, folder: str, vertical="Food Service", months=3,
                                     as_of=None, min_days=15) -> DataFrame:
    t = Tables(spark, folder)
    return cohorts.vertical_active_any_month_visits(t.visits, t.user_days, t.brands, vertical, months, as_of,
                                                    min_days)


def vertical_active_every_month_visits(spark: SparkSession, folder: str, vertical="Food Service", months=3,
                                       as_of=None, min_days=15) -> DataFrame:
    t = Tables(spark, folder)
    return cohorts.vertical_active_every_month_visits(t.visits, t.user_days, t.brands, vertical, months,
                                                      as_of, min_days)


def frequent_visitor_visits(spark: SparkSession, folder: str, brand="7-Eleven", more_than=2) -> DataFrame:
    return cohorts.frequent_visitor_visits(Tables(spark, folder).visits, brand, more_than)


def frequent_visitor_daily_visits(spark: SparkSession, folder: str, brand="7-Eleven", more_than=2) -> DataFrame:
    return cohorts.frequent_visitor_daily_visits(Tables(spark, folder).visits, brand, more_than)


def frequent_visitor_brand_daily_visits(spark: SparkSession, folder: str, brand="7-Eleven",
                                        more_than=2) -> DataFrame:
    return cohorts.frequent_visitor_brand_daily_visits(Tables(spark, folder).visits, brand, more_than)


def frequent_visitors_by_brand_month(spark: SparkSession, folder: str, more_than=2) -> DataFrame:
    return cohorts.frequent_visitors_by_brand_month(Tables(spark, folder).visits, more_than)


def user_sdk_pairs(spark: SparkSession, folder: str, months=6, as_of=None) -> DataFrame:
    return cohorts.user_sdk_pairs(Tables(spark, folder).visits, months, as_of)


def single_sdk_users(spark: SparkSession, folder: str, months=6, as_of=None) -> DataFrame:
    return cohorts.single_sdk_users(Tables(spark, folder).visits, months, as_of)


def active_user_sdk_months(spark: SparkSession, folder: str, months=6, as_of=None, more_than=15) -> DataFrame:
    return cohorts.active_user_sdk_months(Tables(spark, folder).visits, months, as_of, more_than)


def single_sdk_active_users(spark: SparkSession, folder: str, months=6, as_of=None, min_days=15) -> DataFrame:
    return cohorts.single_sdk_active_users(Tables(spark, folder).visits, months, as_of, min_days)


def monthly_active_user_counts(spark: SparkSession, folder: str, min_days=15) -> DataFrame:
    return cohorts.monthly_active_user_counts(Tables(spark, folder).user_days, min_days)


def consecutive_active_months(spark: SparkSession, folder: str, min_days=15) -> DataFrame:
    return cohorts.consecutive_active_months(Tables(spark, folder).user_days, min_days)


def device_model_visits(spark: SparkSession, folder: str, model="SM-G925P") -> DataFrame:
    t = Tables(spark, folder)
    return cohorts.device_model_visits(t.raw_visits, t.devices, model)


def single_device_user_visits(spark: SparkSession, folder: str, model="SM-G925P") -> DataFrame:
    t = Tables(spark, folder)
    return cohorts.single_device_user_visits(t.raw_visits, t.devices, model)


def brand_table_key_check(spark: SparkSession, folder: str, on_duplicate: str = "warn") -> DataFrame:
    """Brands listed more than once; the run warns (or, with ``on_duplicate="fail"``, stops) when there are any."""
    brands = Tables(spark, folder).brands
    quality.assert_unique_brands(brands, on_duplicate)
    return quality.brand_table_key_check(brands)


def visit_row_validation(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Visit rows failing validation, written to a quarantine table and returned from it.

    Every run writes a new folder under ``quarantine`` or the shared
    checkpoint folder, so the rows returned by an earlier run stay readable.
    Later jobs take the passing rows from ``quality.visit_row_checks``.
    """
    target = f"{work_folder(spark, 'quarantine', 'visits', folder=quarantine)}/{uuid.uuid4().hex}"
    quality.visit_row_validation(Tables(spark, folder).visits).write.parquet(target)
    return spark.read.schema(VALIDATED_VISITS).parquet(target)


def passing_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visit rows that pass validation, unchanged, for later jobs."""
    checked = quality.visit_row_checks(Tables(spark, folder).visits)
    return checked.where(F.col("reason").isNull()).drop("reason")


def user_days_validation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.user_days_validation(Tables(spark, folder).user_days)


def user_days_vs_visit_days(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.user_days_vs_visit_days(t.user_days, t.visits)


def top_list_check(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.top_list_check(t.top_list, t.brands, t.visits)


def unmatched_visit_brands(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.unmatched_visit_brands(t.visits, t.brands)


def filtered_visits_by_rule(spark: SparkSession, folder: str, months=12, as_of=None) -> DataFrame:
    return quality.filtered_visits_by_rule(Tables(spark, folder).filtered_visits, months, as_of)


def month_total_vs_registered(spark: SparkSession, folder: str, month=_MAY_2017) -> DataFrame:
    t = Tables(spark, folder)
    return quality.month_total_vs_registered(t.raw_visits, t.filtered_visits, month)


def monthly_registration_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.monthly_registration_rates(t.raw_visits, t.filtered_visits)


def late_registered_visits_report(spark: SparkSession, folder: str, lag=dt.timedelta(days=7)) -> DataFrame:
    t = Tables(spark, folder)
    return quality.late_registered_visits_report(t.raw_visits, t.filtered_visits, lag)


def survey_completed_rate(spark: SparkSession, folder: str, month=_NOV_2019, as_of=None) -> DataFrame:
    return surveys.survey_completed_rate(Tables(spark, folder).surveys, month, as_of)


def survey_terminated_rate(spark: SparkSession, folder: str, month=_NOV_2019, as_of=None) -> DataFrame:
    return surveys.survey_terminated_rate(Tables(spark, folder).surveys, month, as_of)


def survey_viewed_only_rate(spark: SparkSession, folder: str, month=_NOV_2019, as_of=None) -> DataFrame:
    return surveys.survey_viewed_only_rate(Tables(spark, folder).surveys, month, as_of)


def survey_funnel_by_month(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return surveys.survey_funnel_by_month(Tables(spark, folder).surveys, as_of)


def survey_completion_by_loi(spark: SparkSession, folder: str) -> DataFrame:
    return surveys.survey_completion_by_loi(Tables(spark, folder).surveys)


def gender_question_responses(spark: SparkSession, folder: str, month=_NOV_2019,
                              question="What is your gender?", platform="Typeform") -> DataFrame:
    return surveys.gender_question_responses(Tables(spark, folder).responses, month, question, platform)


def answer_counts(spark: SparkSession, folder: str, month=_NOV_2019, question="What is your gender?") -> DataFrame:
    return surveys.answer_counts(Tables(spark, folder).responses, month, question)


def respondents_by_gender_bucket(spark: SparkSession, folder: str, month=_NOV_2019,
                                 question="What is your gender?", female="Female", male="Male") -> DataFrame:
    return surveys.respondents_by_gender_bucket(Tables(spark, folder).responses, month, question, female, male)


def respondents_by_publisher_gender(spark: SparkSession, folder: str, month=_NOV_2019,
                                    question="What is your gender?") -> DataFrame:
    t = Tables(spark, folder)
    return surveys.respondents_by_publisher_gender(t.responses, t.surveys, t.survey_apps, month, question)


def survey_app_list(spark: SparkSession, folder: str) -> DataFrame:
    return surveys.survey_app_list(Tables(spark, folder).survey_apps)


def publisher_costs_at_loi(spark: SparkSession, folder: str, loi=6, as_of=None) -> DataFrame:
    return surveys.publisher_costs_at_loi(Tables(spark, folder).publisher_costs, loi, as_of)


def publisher_costs_in_band(spark: SparkSession, folder: str, loi=6, as_of=None) -> DataFrame:
    return surveys.publisher_costs_in_band(Tables(spark, folder).publisher_costs, loi, as_of)


def costliest_publisher(spark: SparkSession, folder: str, loi=6, as_of=None) -> DataFrame:
    return surveys.costliest_publisher(Tables(spark, folder).publisher_costs, loi, as_of)


def costliest_publisher_in_band(spark: SparkSession, folder: str, loi=6, as_of=None) -> DataFrame:
    return surveys.costliest_publisher_in_band(Tables(spark, folder).publisher_costs, loi, as_of)


def publisher_survey_cost(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return surveys.publisher_survey_cost(t.surveys, t.survey_apps, t.publisher_costs)


def survey_completion_model(spark: SparkSession, folder: str, test_month=None) -> DataFrame:
    t = Tables(spark, folder)
    return models.survey_completion_model(t.surveys, t.survey_apps, test_month)


def visit_rejection_model(spark: SparkSession, folder: str, test_month=None) -> DataFrame:
    t = Tables(spark, folder)
    return models.visit_rejection_model(t.raw_visits, t.filtered_visits, test_month)


def app_monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.app_monthly_active_users(Tables(spark, folder).visits)


def brand_weekly_share_trend(spark: SparkSession, folder: str, year=2019) -> DataFrame:
    return traffic.brand_weekly_share_trend(Tables(spark, folder).visits, year)


def late_delivery_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.late_delivery_lag_quantiles(t.raw_visits, t.filtered_visits)


def survey_response_completeness(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return surveys.survey_response_completeness(t.responses, t.surveys)


def panel_cohort_retention(spark: SparkSession, folder: str, min_days=15) -> DataFrame:
    return panel.panel_cohort_retention(Tables(spark, folder).user_days, min_days)


def same_panel_brand_growth(spark: SparkSession, folder: str, year=2019, min_days=15) -> DataFrame:
    t = Tables(spark, folder)
    return panel.same_panel_brand_growth(t.visits, t.user_days, year, min_days)


def brand_shared_visitors(spark: SparkSession, folder: str, market="LSR", year=2019, n=10) -> DataFrame:
    t = Tables(spark, folder)
    return panel.brand_shared_visitors(t.visits, t.brands, market, year, n)


def respondent_panel_weights(spark: SparkSession, folder: str, month=_NOV_2019, min_days=15) -> DataFrame:
    t = Tables(spark, folder)
    return panel.respondent_panel_weights(t.user_days, t.devices, t.responses, month, min_days)


def brand_visit_forecast(spark: SparkSession, folder: str, start=dt.date(2019, 12, 30), weeks=4) -> DataFrame:
    return panel.brand_visit_forecast(Tables(spark, folder).visits, start, weeks)


def survey_last_visit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return deliveries.survey_last_visit(t.surveys, t.raw_visits)


def clean_visits_build(spark: SparkSession, folder: str, store_folder: str | None = None) -> DataFrame:
    """The cleaned visits, stored as a snapshot behind the session view ``clean_visits``."""
    t = Tables(spark, folder)
    return store_table(deliveries.clean_visits(t.raw_visits, t.filtered_visits), "clean_visits", store_folder)


def monthly_shard_report(spark: SparkSession, folder: str, month=_NOV_2019, question="What is your gender?",
                         as_of=None) -> DataFrame:
    """One month's report, read from that month's parts of the month-split tables alone.

    The delivery and survey files are loaded into those tables first, if they have changed since the last load.
    """
    loads.load_changed(spark, folder)
    return surveys.month_report(*loads.month_tables(spark, folder, month), question, as_of)


def visit_trips(spark: SparkSession, folder: str, gap=dt.timedelta(minutes=60)) -> DataFrame:
    return visit_times.visit_trips(Tables(spark, folder).raw_visits, gap)


def overlapping_visits(spark: SparkSession, folder: str) -> DataFrame:
    return visit_times.overlapping_visits(Tables(spark, folder).raw_visits)


def brand_name_matches(spark: SparkSession, folder: str, max_distance=2) -> DataFrame:
    t = Tables(spark, folder)
    return brand_names.brand_name_matches(t.visits, t.top_list, t.brands, max_distance)


def user_churn_curve(spark: SparkSession, folder: str, min_days=15) -> DataFrame:
    return panel.user_churn_curve(Tables(spark, folder).user_days, min_days)


def brand_change_points(spark: SparkSession, folder: str, penalty=None) -> DataFrame:
    return brand_levels.brand_change_points(Tables(spark, folder).visits, penalty)


def brand_share_intervals(spark: SparkSession, folder: str, year=2019, z=1.96) -> DataFrame:
    return brand_levels.brand_share_intervals(Tables(spark, folder).visits, year, z)


def frequent_brand_sets(spark: SparkSession, folder: str, market="LSR", year=2019, min_share=0.1, min_users=20) -> DataFrame:
    t = Tables(spark, folder)
    return panel.frequent_brand_sets(t.visits, t.brands, market, year, min_share, min_users)


def brand_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    return brand_flows.brand_flow_rank(Tables(spark, folder).raw_visits)
