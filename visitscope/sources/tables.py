"""Reading the input tables from a folder of Parquet datasets.

A table ``name`` lives at ``{folder}/{name}.parquet``; that path may be a
single file or a directory of part files, optionally Hive-partitioned (for
example by ``visit_month``), in which case Spark prunes partitions from the
filters the reports apply.  Columns are cast to the declared types so every
report sees one schema; columns the schema does not declare pass through.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitscope.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast declared columns to their declared types, keeping storage order."""
    schema = TABLES[name]
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"table {name} lacks declared columns {missing}")
    declared = [
        F.col(f.name) if present[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    extra = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*declared, *extra)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared column types."""
    return conform(spark.read.parquet(table_path(folder, name)), name)


class Tables:
    """Lazy accessors for the input tables of one folder.

    Each attribute is a DataFrame over the table's files; nothing is read
    until a report runs an action.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def visits(self) -> DataFrame:
        return self.read("visits")

    @cached_property
    def brands(self) -> DataFrame:
        return self.read("brands")

    @cached_property
    def top_list(self) -> DataFrame:
        return self.read("top_list")

    @cached_property
    def user_days(self) -> DataFrame:
        return self.read("user_days")

    @cached_property
    def raw_visits(self) -> DataFrame:
        return self.read("raw_visits")

    @cached_property
    def filtered_visits(self) -> DataFrame:
        return self.read("filtered_visits")

    @cached_property
    def devices(self) -> DataFrame:
        return self.read("devices")

    @cached_property
    def surveys(self) -> DataFrame:
        return self.read("surveys")

    @cached_property
    def responses(self) -> DataFrame:
        return self.read("responses")

    @cached_property
    def survey_apps(self) -> DataFrame:
        return self.read("survey_apps")

    @cached_property
    def publisher_costs(self) -> DataFrame:
        return self.read("publisher_costs")
