"""Run every reporting question once, writing each result to its own folder.

The run uses one ``as_of`` for every question.  Stored tables are built
before the questions that read them, and the weekly brand table is
previewed before its flags are updated from the top-brands list.  Each
result is written to ``{out}/{question}``; a question whose folder holds a
complete result (a ``_rows`` record written after the result) is skipped,
so a rerun after a stop resumes where the previous run ended and returns
the same rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import inspect
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitscope.functions.periods import resolve_as_of
from visitscope.operators import cohorts, quality, weekly
from visitscope.plans import batch, stored
from visitscope.plans.storage import preview, store_table, work_folder
from visitscope.sources.tables import Tables

# Reports in run order; the stored tables and the flag update follow them.
REPORTS = [
    "vertical_visit_sample", "vertical_visit_sample_after", "vertical_visit_sample_in_month",
    "max_sdk_visit_sample", "latest_sdk_visit_sample_in_month", "brand_avg_weekly_visits",
    "vertical_monthly_platform_visits", "app_day_visit_rank", "app_avg_daily_visits", "brand_volume_rank",
    "brand_monthly_share", "brand_monthly_share_counts", "flavor_monthly_share", "market_brand_visits_join",
    "market_brand_visits", "brand_monthly_distinct_users", "approx_brand_monthly_users",
    "approx_monthly_active_users", "approx_user_visit_quantiles", "sdk_version_adoption_by_month",
    "active_any_month_visits", "active_every_month_visits", "vertical_active_any_month_visits",
    "vertical_active_every_month_visits", "frequent_visitor_visits", "frequent_visitor_daily_visits",
    "frequent_visitor_brand_daily_visits", "frequent_visitors_by_brand_month", "user_sdk_pairs",
    "single_sdk_users", "single_sdk_active_users", "monthly_active_user_counts", "consecutive_active_months",
    "device_model_visits", "single_device_user_visits", "brand_table_key_check", "visit_row_validation",
    "user_days_validation", "user_days_vs_visit_days", "top_list_check", "unmatched_visit_brands",
    "filtered_visits_by_rule", "month_total_vs_registered", "monthly_registration_rates",
    "late_registered_visits_report", "survey_completed_rate", "survey_terminated_rate",
    "survey_viewed_only_rate", "survey_funnel_by_month", "survey_completion_by_loi",
    "gender_question_responses", "answer_counts", "respondents_by_gender_bucket",
    "respondents_by_publisher_gender", "survey_app_list", "publisher_costs_at_loi", "publisher_costs_in_band",
    "costliest_publisher", "costliest_publisher_in_band", "publisher_survey_cost",
    "survey_completion_model", "visit_rejection_model", "brand_platform_share", "visit_validation_summary",
    "panel_cohort_retention", "same_panel_brand_growth", "brand_shared_visitors", "respondent_panel_weights",
    "brand_visit_forecast", "survey_last_visit", "clean_visits_build", "monthly_shard_report",
]
# Counted up when a report changes, so that results of the old one are not taken for the new one's.
VERSION = 3


class QuestionSet:
    """Writes question results under ``out`` and remembers which are complete."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out.rstrip("/")
        self.completed = self._read_completed()

    def _read_completed(self) -> dict[str, int]:
        """Row counts of the results already written completely, read in one pass over the records."""
        try:
            records = self.spark.read.schema("query string, rows bigint").parquet(f"{self.out}/*/_rows")
            return {r["query"]: r["rows"] for r in records.collect()}
        except AnalysisException:
            return {}

    def done_rows(self, name: str) -> int | None:
        return self.completed.get(name)

    def write(self, name: str, build: Callable[[], DataFrame]) -> int:
        """Write the result of ``build()`` unless a complete result exists; ``build`` runs only if needed."""
        known = self.done_rows(name)
        if known is not None:
            return known
        build().write.mode("overwrite").parquet(f"{self.out}/{name}/result")
        rows = self.spark.read.parquet(f"{self.out}/{name}/result").count()
        self.spark.createDataFrame([(name, rows)], "query string, rows bigint").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{self.out}/{name}/_rows")
        self.completed[name] = rows
        return rows


def _call(job, spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    if "as_of" in inspect.signature(job).parameters:
        return job(spark, folder, as_of=as_of)
    return job(spark, folder)


def run_question_set(spark: SparkSession, folder: str, out: str, as_of=None, parallelism: int = 4) -> DataFrame:
    """Run every question; returns (query, rows) read from the written results.

    The independent reports are submitted from ``parallelism`` threads, so
    several Spark jobs share the cluster at once; stored tables are built
    before them and the flag update runs after its preview.
    """
    as_of = resolve_as_of(as_of)
    qs = QuestionSet(spark, out)
    tables = Tables(spark, folder)
    quality.assert_unique_brands(tables.brands, "warn")
    names = []

    weekly_top = "brand_weekly_top_flag_table"
    if qs.done_rows(weekly_top) is None:
        store_table(weekly.brand_weekly_top_flag(tables.visits), stored.TOP_FLAG_TABLE)
        qs.write(f"{weekly_top}_preview", lambda: preview(spark, stored.TOP_FLAG_TABLE))
        qs.write(weekly_top, lambda: spark.table(stored.TOP_FLAG_TABLE))
    names.append(weekly_top)

    monthly_days = "user_monthly_days_table"
    if qs.done_rows(monthly_days) is None:
        store_table(cohorts.user_monthly_days(tables.visits), stored.MONTHLY_DAYS_TABLE)
        qs.write(f"{monthly_days}_preview", lambda: preview(spark, stored.MONTHLY_DAYS_TABLE))
        qs.write(monthly_days, lambda: spark.table(stored.MONTHLY_DAYS_TABLE))
    names.append(monthly_days)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        pending = [
            pool.submit(qs.write, name, lambda job=getattr(batch, name): _call(job, spark, folder, as_of))
            for name in REPORTS
        ]
        for future in pending:
            future.result()
    names += REPORTS
    if qs.done_rows("active_user_sdk_months") is None:
        days = spark.read.parquet(f"{qs.out}/{monthly_days}/result")
        qs.write("active_user_sdk_months",
                 lambda: cohorts.active_user_sdk_months(tables.visits, as_of=as_of, monthly_days=days))
    names.append("active_user_sdk_months")

    ranked = "brand_weekly_ranked_flag_table"
    if qs.done_rows("top_list_reflag") is None:
        store_table(weekly.brand_weekly_ranked_flag(tables.visits, tables.brands), stored.RANKED_FLAG_TABLE)
        qs.write(f"{ranked}_preview", lambda: preview(spark, stored.RANKED_FLAG_TABLE))
        qs.write(ranked, lambda: spark.table(stored.RANKED_FLAG_TABLE))
        qs.write("top_list_reflag", lambda: weekly.reflag_members(
            spark.read.parquet(f"{qs.out}/{ranked}/result"), tables.top_list))
        store_table(spark.read.parquet(f"{qs.out}/top_list_reflag/result"), stored.RANKED_FLAG_TABLE)
    names += [ranked, "top_list_reflag"]

    counts = [(n, qs.done_rows(n)) for n in names]
    return spark.createDataFrame(counts, "query string, rows bigint")


def input_state(spark: SparkSession, folder: str) -> str:
    """A digest of the names, sizes and times of all table files; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    state = files.load(folder).select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    row = state.agg(F.count(F.lit(1)).alias("files"), F.bit_xor("file").alias("all")).first()
    return f"{row['files']}-{row['all']}"


def question_set_run(spark: SparkSession, folder: str, as_of=None, out: str | None = None,
                     parallelism: int = 4) -> DataFrame:
    """Run every question for ``folder`` into a results folder named after its input and as_of.

    A second call with the same files and as_of resumes the same run; changed files start a new one.
    """
    as_of = resolve_as_of(as_of)
    run = f"{folder.rstrip('/')}|{as_of.isoformat()}|{VERSION}|{input_state(spark, folder)}"
    digest = hashlib.sha1(run.encode()).hexdigest()[:12]
    return run_question_set(spark, folder, work_folder(spark, "question_set", digest, folder=out), as_of,
                            parallelism)


__all__ = ["REPORTS", "QuestionSet", "question_set_run", "run_question_set"]
