"""Where jobs keep what they write, and stored-table snapshots.

Durable intermediate results go under the cluster's shared checkpoint
folder, named by ``spark.checkpoint.dir`` (or a folder set with
``SparkContext.setCheckpointDir``), never under a machine-local temporary
folder.  A job may also be given an explicit folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROOT = "visitscope"


class MissingWorkFolder(RuntimeError):
    """Neither an explicit folder nor ``spark.checkpoint.dir`` was given."""


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise MissingWorkFolder(
            "set spark.checkpoint.dir (a folder every executor can reach) or pass an explicit folder"
        )
    return configured.rstrip("/")


def work_folder(spark: SparkSession, *parts: str, folder: str | None = None) -> str:
    """``folder`` when given, else ``{shared checkpoint folder}/visitscope/{parts...}``."""
    if folder:
        return folder.rstrip("/")
    return "/".join([shared_folder(spark), ROOT, *parts])


def store_table(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` as a snapshot and bind the temp view ``name`` to the written files.

    Each call writes a new folder, so a plan that still reads an older
    snapshot is never overwritten; readers that start after the call see
    the new one.  Returns the DataFrame over the snapshot.
    """
    spark = df.sparkSession
    path = f"{work_folder(spark, 'tables', name, folder=folder)}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    stored.createOrReplaceTempView(name)
    return stored


def preview(spark: SparkSession, name: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of a stored table in a total order of its columns."""
    table = spark.table(name)
    return table.orderBy(*[F.asc_nulls_first(c) for c in table.columns]).limit(n)
