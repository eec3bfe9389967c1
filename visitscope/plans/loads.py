"""Jobs that load the delivery and survey files into month-split tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitscope.functions.periods import as_date
from visitscope.plans.storage import work_folder
from visitscope.sources import shards
from visitscope.sources.schemas import TABLES
from visitscope.sources.tables import table_path

VISIT_TABLES = ("raw_visits", "filtered_visits")
SURVEY_TABLES = ("surveys", "responses")


def _target_for(spark: SparkSession, kind: str, folder: str, target: str | None) -> str:
    if target:
        return target.rstrip("/")
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return work_folder(spark, "shards", kind, digest)


def _input_state(spark: SparkSession, folder: str, names: tuple[str, ...]) -> str:
    """A digest of the names, sizes and times of the files of some input tables, whose content is not read."""
    paths = [table_path(folder, name) for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    one = F.xxhash64("path", "length", "modificationTime")
    row = files.agg(F.count(F.lit(1)), F.sum(one.cast("decimal(20,0)")), F.bit_xor(one)).first()
    return "/".join(str(v) for v in row)


def _loaded(spark: SparkSession, target: str) -> tuple[int, str | None]:
    """The number and input state of the latest load into ``target``."""
    try:
        loads = spark.read.schema("number bigint, state string").parquet(f"{target}/_inputs/*")
    except AnalysisException:
        return 0, None
    return tuple(loads.agg(F.max("number"), F.max_by("state", "number")).first())


def _load(spark: SparkSession, folder: str, target: str, names: tuple[str, ...], load) -> DataFrame:
    """Run a load and then note which input it has read, so that it need not be repeated for the same files."""
    state = _input_state(spark, folder, names)
    rows = load(spark, folder, target)
    noted = spark.range(1).select(F.lit(_loaded(spark, target)[0] + 1).cast("long").alias("number"), F.lit(state).alias("state"))
    noted.write.parquet(f"{target}/_inputs/{uuid.uuid4().hex}")
    return rows


def visit_monthly_shard_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load registered and rejected visits split by arrival month; rows written per table and month.

    Without ``target`` the tables go to a folder under the shared checkpoint
    folder named after the input folder, so a reload replaces them.
    """
    return _load(spark, folder, _target_for(spark, "visits", folder, target), VISIT_TABLES, shards.visit_monthly_shard_load)


def survey_monthly_shard_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load surveys and responses split by survey month; rows written per table and month."""
    return _load(spark, folder, _target_for(spark, "surveys", folder, target), SURVEY_TABLES, shards.survey_monthly_shard_load)


def load_changed(spark: SparkSession, folder: str, visits: str | None = None, surveys: str | None = None) -> None:
    """Load those of the month-split tables whose input files differ from the ones last loaded."""
    for kind, target, names, load in (
        ("visits", visits, VISIT_TABLES, visit_monthly_shard_load), ("surveys", surveys, SURVEY_TABLES, survey_monthly_shard_load),
    ):
        target = _target_for(spark, kind, folder, target)
        if _loaded(spark, target)[1] != _input_state(spark, folder, names):
            load(spark, folder, target)


def month_tables(spark: SparkSession, folder: str, month, visits: str | None = None,
                 surveys: str | None = None) -> list[DataFrame]:
    """One month's registered visits, rejected visits, surveys and responses, read from that month's parts only.

    Rows that the loads quarantined for a missing key are included.  ``visits`` and ``surveys`` are the
    targets that the loads were given, if any.
    """
    visits, surveys = _target_for(spark, "visits", folder, visits), _target_for(spark, "surveys", folder, surveys)
    parts = [
        (f"{visits}/registered", "raw_visits", "visit_month"), (f"{visits}/rejected", "filtered_visits", "visit_month"),
        (f"{surveys}/surveys", "surveys", "survey_month"), (f"{surveys}/responses", "responses", "survey_month"),
    ]
    return [
        shards.read_months(spark, path, TABLES[name], column, [as_date(month)], quarantined=None)
        for path, name, column in parts
    ]
