"""Loading input files into tables split by month.

A load reads its input once, with the declared schema, and writes it to a new folder split by month and by
whether a key field is NULL; rows with a NULL key are quarantined.  A one-row-per-month list written last
says which load each month is read from.  So a load that stops changes nothing, loading a month again
replaces that month and its quarantine only, and the same input gives the same table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitscope.functions.periods import month_of
from visitscope.sources.schemas import TABLES
from visitscope.sources.tables import table_path

MONTH_PARTITIONED = "visit_month"


def read_declared(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema enforced by the reader."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def _months(spark: SparkSession, target: str) -> DataFrame:
    """Every load of every month: month, load and its number."""
    schema = "month date, load string, number bigint"
    try:
        return spark.read.schema(schema).parquet(f"{target}/_months/*")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_months(spark: SparkSession, target: str, schema: T.StructType, month: str, months: list | None = None,
                quarantined: bool | None = False) -> DataFrame:
    """The current rows of a month-split table, its quarantined ones, or (None) both, with their declared types.

    With ``months`` (dates) only the parts of those months are read.
    """
    loads = _months(spark, target)
    if months is not None:
        loads = loads.where(F.col("month").isin(months))
    # One row per month of the calendar.
    current = loads.groupBy("month").agg(F.max_by("load", "number").alias("load")).collect()
    fields = [f for f in schema.fields if f.name != month]
    stored = T.StructType([*fields, T.StructField("quarantined", T.BooleanType()), T.StructField(month, T.DateType())])
    columns = [f.name for f in fields] + [month]
    parts = []
    for load in sorted({r.load for r in current}):
        own = [r.month for r in current if r.load == load]
        inside = F.col(month).isin([m for m in own if m is not None])
        if None in own:
            inside = inside | F.col(month).isNull()
        rows = spark.read.schema(stored).parquet(f"{target}/{load}")
        if quarantined is not None:
            inside = inside & (F.col("quarantined") == quarantined)
        parts.append(rows.where(inside).select(columns))
    empty = spark.createDataFrame([], T.StructType([*fields, T.StructField(month, T.DateType())]))
    return reduce(DataFrame.unionByName, parts) if parts else empty


def load_by_month(df: DataFrame, month: Column, month_name: str, keys: list[str], target: str, source: str) -> DataFrame:
    """Write ``df`` split by ``month`` into the table at ``target``; return rows loaded per month.

    Rows with a NULL key field, or without a month, are quarantined instead (see ``read_months``).
    """
    spark, load = df.sparkSession, f"load={uuid.uuid4().hex}"
    missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    rows = df.withColumn("_month", month).withColumn("quarantined", missing)
    rows = rows.drop(month_name).withColumnRenamed("_month", month_name)
    rows.hint("rebalance", month_name).write.partitionBy("quarantined", month_name).parquet(f"{target}/{load}")
    if df.isEmpty():
        return spark.createDataFrame([], f"source string, {month_name} date, rows bigint")
    counts = (
        spark.read.schema(f"quarantined boolean, {month_name} date").parquet(f"{target}/{load}")
        .groupBy(month_name, "quarantined").agg(F.count(F.lit(1)).alias("rows"))
    )
    number = (_months(spark, target).agg(F.max("number")).first()[0] or 0) + 1
    listed = counts.select(F.col(month_name).alias("month"), F.lit(load).alias("load"), F.lit(number).cast("long").alias("number"))
    listed.distinct().coalesce(1).write.parquet(f"{target}/_months/{load}")
    return counts.where("NOT quarantined").select(F.lit(source).alias("source"), month_name, "rows")


def visit_monthly_shard_load(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load registered and rejected visits into tables split by arrival month.

    Tables land in ``{target}/registered`` and ``{target}/rejected``; rows
    missing visit_id, user_id or arrival_local are quarantined there.
    Returns (source, visit_month, rows).
    """
    keys = ["visit_id", "user_id", "arrival_local"]
    parts = []
    for name, source in (("raw_visits", "registered"), ("filtered_visits", "rejected")):
        df = read_declared(spark, folder, name)
        parts.append(load_by_month(
            df, month_of("arrival_local"), MONTH_PARTITIONED, keys, f"{target}/{source}", source,
        ))
    return parts[0].unionByName(parts[1])


def survey_monthly_shard_load(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load surveys and responses into tables split by their stored survey month.

    Rows missing survey_id or survey_month are quarantined.  Returns
    (source, survey_month, rows).
    """
    keys = ["survey_id", "survey_month"]
    parts = []
    for name in ("surveys", "responses"):
        df = read_declared(spark, folder, name)
        parts.append(load_by_month(
            df, F.col("survey_month"), "survey_month", keys, f"{target}/{name}", name,
        ))
    return parts[0].unionByName(parts[1])


# Equivalent SQL (DuckDB) for the rows each load writes, over views named after the input tables.
VISIT_SHARD_ROWS_SQL = """
SELECT 'registered' AS source, CAST(date_trunc('month', arrival_local) AS DATE) AS visit_month, count(*) AS rows
FROM raw_visits WHERE visit_id IS NOT NULL AND user_id IS NOT NULL AND arrival_local IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'rejected', CAST(date_trunc('month', arrival_local) AS DATE), count(*)
FROM filtered_visits WHERE visit_id IS NOT NULL AND user_id IS NOT NULL AND arrival_local IS NOT NULL GROUP BY 2"""

SURVEY_SHARD_ROWS_SQL = """
SELECT 'surveys' AS source, survey_month, count(*) AS rows
FROM surveys WHERE survey_id IS NOT NULL AND survey_month IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'responses', survey_month, count(*)
FROM responses WHERE survey_id IS NOT NULL AND survey_month IS NOT NULL GROUP BY 2"""
