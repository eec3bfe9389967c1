"""Weekly brand tables and their flag updates.

The tables count visits per (brand, visit_week) and carry a flag that
marks top brands.  Updates return a new DataFrame with the same rows; the
jobs in ``visitscope.plans.stored`` store them as snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitscope.functions.ranking import rank_desc


def weekly_brand_visits(visits: DataFrame, name: str = "visits_per_week") -> DataFrame:
    """Visits per (brand, visit_week), NULL values forming groups."""
    return visits.groupBy("brand", "visit_week").agg(F.count(F.lit(1)).alias(name))


def brand_weekly_top_flag(visits: DataFrame, top_n: int = 100, ranking_visits: DataFrame | None = None) -> DataFrame:
    """Weekly visits per brand with ``top_brand`` = 1 when the brand ranks within ``top_n`` by total visits.

    The ranking counts ``ranking_visits`` (by default the same visits); when
    both are the same input, brand totals are summed from the weekly
    counts instead of scanning the visits twice.  Ties may flag more than
    ``top_n`` brands; NULL-brand groups get a NULL flag.
    """
    weekly = weekly_brand_visits(visits)
    if ranking_visits is None:
        totals = weekly.groupBy("brand").agg(F.sum("visits_per_week").cast("long").alias("_total"))
    else:
        totals = ranking_visits.groupBy("brand").agg(F.count(F.lit(1)).alias("_total"))
    ranked = rank_desc(totals, "_total", "_rank").select(F.col("brand").alias("_brand"), "_rank")
    unranked = F.col("brand").isNull() | F.col("_rank").isNull()
    flag = F.when(unranked, F.lit(None)).when(F.col("_rank") <= F.lit(top_n), F.lit(1)).otherwise(F.lit(0))
    # A plain join would count the visits again without NULL brands, instead of reusing the weekly counts.
    return weekly.join(ranked, F.col("brand").eqNullSafe(F.col("_brand")), "left").select(
        "brand", "visit_week", "visits_per_week", flag.cast("int").alias("top_brand")
    )


def brand_weekly_ranked_flag(visits: DataFrame, brands: DataFrame) -> DataFrame:
    """Weekly visits per brand with ``top_brands`` = 1 when a brand row has either industry rank.

    Brand rows never multiply the counts: they are reduced to the distinct
    set of ranked brand names before the join.
    """
    ranked = (
        brands.where(F.col("foot_traffic_industry_rank").isNotNull() | F.col("transaction_industry_rank").isNotNull())
        .select("brand")
        .distinct()
        .withColumn("_ranked", F.lit(1))
    )
    return weekly_brand_visits(visits, "weekly_visits").join(ranked, "brand", "left").select(
        "brand", "visit_week", "weekly_visits", F.coalesce(F.col("_ranked"), F.lit(0)).cast("int").alias("top_brands")
    )


def _listed(top_list: DataFrame) -> DataFrame:
    """Distinct non-NULL listed brand names, so repeated entries cannot multiply rows."""
    return top_list.where(F.col("brand").isNotNull()).select("brand").distinct()


def reflag_members(table: DataFrame, top_list: DataFrame, flag: str = "top_brands") -> DataFrame:
    """Recompute the flag as membership of the list: 1 for listed brands, 0 for all others."""
    marked = _listed(top_list).withColumn("_listed", F.lit(1))
    return table.join(marked, "brand", "left").select(
        *[c for c in table.columns if c != flag],
        F.coalesce(F.col("_listed"), F.lit(0)).cast("int").alias(flag),
    ).select(*table.columns)


def reset_flag(table: DataFrame, flag: str = "top_brands", value: int = 0) -> DataFrame:
    """Set the flag of every row to one value."""
    return table.withColumn(flag, F.lit(value).cast("int"))


def set_flag_where_listed(table: DataFrame, top_list: DataFrame, flag: str = "top_brands",
                          value: int = 1) -> DataFrame:
    """Set the flag on listed brands only, leaving other rows as they are."""
    marked = _listed(top_list).withColumn("_listed", F.lit(True))
    return table.join(marked, "brand", "left").select(
        *[c for c in table.columns if c != flag],
        F.when(F.col("_listed"), F.lit(value)).otherwise(F.col(flag)).cast("int").alias(flag),
    ).select(*table.columns)


def set_flag_from_join(table: DataFrame, top_list: DataFrame, flag: str = "top_brands",
                       value: int = 1) -> DataFrame:
    """Set the flag on rows whose brand is found by an inner join with the list.

    The join yields the matched brand names; they are deduplicated before
    being joined back, so a repeated list entry cannot repeat table rows.
    """
    matched = (
        table.select("brand").distinct().join(_listed(top_list), "brand", "inner").withColumn("_matched", F.lit(True))
    )
    return table.join(matched, "brand", "left").select(
        *[c for c in table.columns if c != flag],
        F.when(F.col("_matched"), F.lit(value)).otherwise(F.col(flag)).cast("int").alias(flag),
    ).select(*table.columns)


def reflag_in_two_steps(table: DataFrame, top_list: DataFrame, flag: str = "top_brands") -> DataFrame:
    """Reset every flag to 0, then set listed brands to 1."""
    return set_flag_where_listed(reset_flag(table, flag), top_list, flag)


def reflag_by_join(table: DataFrame, top_list: DataFrame, flag: str = "top_brands") -> DataFrame:
    """Reset every flag to 0, then set brands matched by a join with the list to 1."""
    return set_flag_from_join(reset_flag(table, flag), top_list, flag)


# Equivalent SQL (DuckDB) for the tables above, over views named after the
# input tables.  ``{name}`` placeholders take rendered parameter literals.

BRAND_WEEKLY_TOP_FLAG_TABLE_SQL = """
WITH ranked AS (
    SELECT brand, rank() OVER (ORDER BY count(*) DESC) AS r FROM visits GROUP BY brand
)
SELECT w.brand, w.visit_week, w.visits_per_week,
       CAST(CASE WHEN r.r IS NULL THEN NULL WHEN r.r <= {top_n} THEN 1 ELSE 0 END AS INTEGER) AS top_brand
FROM (SELECT brand, visit_week, count(*) AS visits_per_week FROM visits GROUP BY brand, visit_week) w
LEFT JOIN ranked r ON w.brand = r.brand"""

BRAND_WEEKLY_RANKED_FLAG_TABLE_SQL = """
SELECT brand, visit_week, count(*) AS weekly_visits,
       CAST(CASE WHEN brand IN (SELECT brand FROM brands
                                WHERE foot_traffic_industry_rank IS NOT NULL
                                   OR transaction_industry_rank IS NOT NULL)
                 THEN 1 ELSE 0 END AS INTEGER) AS top_brands
FROM visits GROUP BY brand, visit_week"""

TOP_LIST_REFLAG_SQL = """
SELECT brand, visit_week, weekly_visits,
       CAST(CASE WHEN brand IN (SELECT brand FROM top_list WHERE brand IS NOT NULL) THEN 1 ELSE 0 END
            AS INTEGER) AS top_brands
FROM (""" + BRAND_WEEKLY_RANKED_FLAG_TABLE_SQL + """) t"""

USER_MONTHLY_DAYS_TABLE_SQL = """
SELECT user_id, CAST(date_trunc('month', visit_date) AS DATE) AS visit_month, count(*) AS monthly_visits
FROM (SELECT DISTINCT user_id, visit_date FROM visits) d
GROUP BY 1, 2"""



def preview_sql(table_sql: str, columns: list[str], n: int = 10) -> str:
    """The first ``n`` rows of a table's SQL in a total order of its columns (NULLs first)."""
    order = ", ".join(f"{c} NULLS FIRST" for c in columns)
    return f"SELECT * FROM ({table_sql}) t ORDER BY {order} LIMIT {n}"


BRAND_WEEKLY_TOP_FLAG_PREVIEW_SQL = preview_sql(
    BRAND_WEEKLY_TOP_FLAG_TABLE_SQL, ["brand", "visit_week", "visits_per_week", "top_brand"]
)
BRAND_WEEKLY_RANKED_FLAG_PREVIEW_SQL = preview_sql(
    BRAND_WEEKLY_RANKED_FLAG_TABLE_SQL, ["brand", "visit_week", "weekly_visits", "top_brands"]
)
USER_MONTHLY_DAYS_PREVIEW_SQL = preview_sql(USER_MONTHLY_DAYS_TABLE_SQL, ["user_id", "visit_month", "monthly_visits"])
