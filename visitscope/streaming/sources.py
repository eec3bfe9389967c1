"""Streaming reads of the input tables, and where stream state is kept."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from visitscope.plans.storage import work_folder
from visitscope.sources.schemas import TABLES


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of one table's files in arrival order, with the declared schema.

    The table may be a single file ``{name}.parquet`` or a folder of that
    name receiving new files; files are taken oldest first, at most
    ``files_per_batch`` per micro-batch.
    """
    reader = spark.readStream.schema(TABLES[name]).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet*")


def stream_folder(spark: SparkSession, job: str, folder: str, state: str | None = None) -> str:
    """The folder holding a job's checkpoint and sinks: ``state``, or one named after the input folder."""
    if state:
        return state.rstrip("/")
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return work_folder(spark, "streams", job, digest)
