"""Jobs that build stored tables and update them.

A stored table is written once as a snapshot and bound to a session view
of the same name (see ``storage.store_table``); an update writes a new
snapshot and rebinds the view, so readers started afterwards see the new
values while running plans keep their own snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from visitscope.operators import cohorts, weekly
from visitscope.plans.storage import preview, store_table
from visitscope.sources.tables import Tables

TOP_FLAG_TABLE = "brand_weekly_top_flag_table"
RANKED_FLAG_TABLE = "brand_weekly_ranked_flag_table"
MONTHLY_DAYS_TABLE = "user_monthly_days_table"


@dataclass
class StoredResult:
    """A stored table and the ten-row preview taken of it."""

    table: DataFrame
    preview: DataFrame


def build_brand_weekly_top_flag_table(spark: SparkSession, folder: str, top_n: int = 100,
                                      store_folder: str | None = None) -> StoredResult:
    """Store weekly visits per brand flagged by top-``top_n`` volume rank, and preview it."""
    visits = Tables(spark, folder).visits
    stored = store_table(weekly.brand_weekly_top_flag(visits, top_n), TOP_FLAG_TABLE, store_folder)
    return StoredResult(stored, preview(spark, TOP_FLAG_TABLE))


def build_brand_weekly_ranked_flag_table(spark: SparkSession, folder: str,
                                         store_folder: str | None = None) -> StoredResult:
    """Store weekly visits per brand flagged when the brand has an industry rank, and preview it."""
    t = Tables(spark, folder)
    stored = store_table(weekly.brand_weekly_ranked_flag(t.visits, t.brands), RANKED_FLAG_TABLE, store_folder)
    return StoredResult(stored, preview(spark, RANKED_FLAG_TABLE))


def build_user_monthly_days_table(spark: SparkSession, folder: str,
                                  store_folder: str | None = None) -> StoredResult:
    """Store distinct visit days per user and month, and preview it."""
    visits = Tables(spark, folder).visits
    stored = store_table(cohorts.user_monthly_days(visits), MONTHLY_DAYS_TABLE, store_folder)
    return StoredResult(stored, preview(spark, MONTHLY_DAYS_TABLE))


REFLAG_FORMS = {
    "membership": weekly.reflag_members,
    "reset_then_in": weekly.reflag_in_two_steps,
    "reset_then_join": weekly.reflag_by_join,
}


def reflag_stored_table(spark: SparkSession, folder: str, form: str = "membership",
                        store_folder: str | None = None) -> DataFrame:
    """Overwrite the stored ranked-flag table so its flag marks exactly the top-list brands.

    The table must already be stored (and previewed) in this session.
    """
    top_list = Tables(spark, folder).top_list
    updated = REFLAG_FORMS[form](spark.table(RANKED_FLAG_TABLE), top_list)
    return store_table(updated, RANKED_FLAG_TABLE, store_folder)


def brand_weekly_top_flag_table(spark: SparkSession, folder: str, top_n: int = 100) -> DataFrame:
    """The stored weekly brand table flagged by volume rank."""
    return build_brand_weekly_top_flag_table(spark, folder, top_n).table


def brand_weekly_ranked_flag_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored weekly brand table flagged by industry rank."""
    return build_brand_weekly_ranked_flag_table(spark, folder).table


def user_monthly_days_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table of distinct visit days per user and month."""
    return build_user_monthly_days_table(spark, folder).table


def top_list_reflag(spark: SparkSession, folder: str, form: str = "membership") -> DataFrame:
    """Build and preview the ranked-flag table, then overwrite its flags from the top-brands list."""
    built = build_brand_weekly_ranked_flag_table(spark, folder)
    built.preview.collect()
    return reflag_stored_table(spark, folder, form)


def top_list_reflag_reset_then_in(spark: SparkSession, folder: str) -> DataFrame:
    """``top_list_reflag`` written as two updates: reset every flag, then set listed brands."""
    return top_list_reflag(spark, folder, form="reset_then_in")


def top_list_reflag_reset_then_join(spark: SparkSession, folder: str) -> DataFrame:
    """``top_list_reflag`` written as two updates: reset every flag, then set brands matched by a join."""
    return top_list_reflag(spark, folder, form="reset_then_join")


def brand_weekly_top_flag_table_preview(spark: SparkSession, folder: str, top_n: int = 100) -> DataFrame:
    """Ten rows of the stored top-flag weekly brand table."""
    return build_brand_weekly_top_flag_table(spark, folder, top_n).preview


def brand_weekly_ranked_flag_table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rows of the stored ranked-flag weekly brand table, as taken before any flag update."""
    return build_brand_weekly_ranked_flag_table(spark, folder).preview


def user_monthly_days_table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rows of the stored monthly visit-days table."""
    return build_user_monthly_days_table(spark, folder).preview
