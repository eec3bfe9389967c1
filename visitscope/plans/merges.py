"""Keeping stored aggregate tables current as batches of visits arrive.

A merge applies one batch, identified by a batch id, to a table split by a
period column (month or week):

1. if the batch id is recorded in the table's ledger, the batch was merged
   already and is ignored;
2. otherwise the new rows of every period the batch touches are computed
   from the stored rows of those periods and the batch, and written in full
   to a staging folder for that batch;
3. the touched periods of the table are replaced from the staging folder
   (dynamic partition overwrite, so other periods are not rewritten);
4. the batch id is recorded.

A stop at any point is resumed by the next merge, of whatever batch: a batch
that is staged in full but not recorded is applied and recorded before
anything else (step 3 is idempotent), so a later batch always builds on it and
no staged rows ever replace newer ones.  An incomplete staging folder is
ignored; its batch is computed again from the table when it is merged again.
The staging folders stay as a record of what each batch changed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitscope.functions.periods import month_of

LEDGER = "_batches"
STAGING = "_staging"
DATA = "data"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a dataset folder exists (reading a missing path fails on resolution)."""
    try:
        spark.read.schema("batch_id string").parquet(path)
        return True
    except AnalysisException:
        return False


def _mark(spark: SparkSession, path: str, batch_id: str) -> None:
    spark.createDataFrame([(batch_id,)], "batch_id string").coalesce(1).write.mode("overwrite").parquet(path)


def _batch_folder(batch_id: str) -> str:
    return "batch=" + hashlib.sha1(batch_id.encode()).hexdigest()[:16]


def _staged_unrecorded(spark: SparkSession, folder: str) -> list[str]:
    """Ids of batches staged in full but not recorded: one at most, unless merges ran side by side."""

    def ids(path: str) -> DataFrame:
        try:
            return spark.read.schema("batch_id string").parquet(path)
        except AnalysisException:
            return spark.createDataFrame([], "batch_id string")

    staged, recorded = ids(f"{folder}/{STAGING}/*/complete"), ids(f"{folder}/{LEDGER}/*")
    return sorted(r[0] for r in staged.join(recorded, "batch_id", "left_anti").distinct().collect())


BUCKET = "_bucket"


class PeriodTable:
    """A table of aggregates split by ``period``, with a ledger of merged batches.

    Files are partitioned by ``bucket(period)`` (the period itself by
    default), so a fine period such as a week can be stored in coarser
    partitions; a merge replaces the buckets its batch touches.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, period: str,
                 bucket: Callable[[Column], Column] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.period = period
        self.bucket = bucket or (lambda c: c)

    @property
    def data_path(self) -> str:
        return f"{self.folder}/{DATA}"

    def _read_bucketed(self) -> DataFrame:
        stored = T.StructType(self.schema.fields + [T.StructField(BUCKET, T.DateType(), True)])
        if not _exists(self.spark, f"{self.data_path}"):
            return self.spark.createDataFrame([], stored)
        return self.spark.read.schema(stored).parquet(self.data_path)

    def read(self) -> DataFrame:
        return self._read_bucketed().select(*self.schema.fieldNames())

    def merged_batches(self) -> DataFrame:
        ledger = f"{self.folder}/{LEDGER}"
        if not _exists(self.spark, ledger):
            return self.spark.createDataFrame([], "batch_id string")
        return self.spark.read.schema("batch_id string").parquet(ledger)

    def is_merged(self, batch_id: str) -> bool:
        return _exists(self.spark, f"{self.folder}/{LEDGER}/{_batch_folder(batch_id)}")

    def periods_of(self, rows: DataFrame) -> list:
        """The distinct buckets some rows fall in; bounded by the calendar, so small."""
        return [r[0] for r in rows.select(self.bucket(F.col(self.period)).alias(BUCKET)).distinct().collect()]

    def stored_rows(self, buckets: list) -> DataFrame:
        """All stored rows of the given buckets (partition-pruned)."""
        known = [b for b in buckets if b is not None]
        test = F.col(BUCKET).isin(known) if known else F.lit(False)
        if None in buckets:
            test = test | F.col(BUCKET).isNull()
        return self._read_bucketed().where(test).select(*self.schema.fieldNames())

    def merge(self, batch_id: str, batch: DataFrame,
              combine: Callable[[DataFrame, DataFrame], DataFrame],
              touched: Callable[[DataFrame], DataFrame]) -> bool:
        """Merge one batch; False when the batch id was merged before.

        ``touched(batch)`` gives the batch's rows with the period column;
        ``combine(stored_rows, batch)`` gives the new rows of the touched
        periods.
        """
        if self.is_merged(batch_id):
            return False
        waiting = _staged_unrecorded(self.spark, self.folder)
        for staged in waiting:
            self._apply(staged)
        if batch_id in waiting:
            return True
        staging = f"{self.folder}/{STAGING}/{_batch_folder(batch_id)}"
        periods = self.periods_of(touched(batch))
        new_rows = combine(self.stored_rows(periods), batch).select(*self.schema.fieldNames())
        new_rows.write.mode("overwrite").parquet(f"{staging}/rows")
        _mark(self.spark, f"{staging}/complete", batch_id)
        self._apply(batch_id)
        return True

    def _apply(self, batch_id: str) -> None:
        """Swap in a batch staged in full, then record it."""
        self.replace_from(f"{self.folder}/{STAGING}/{_batch_folder(batch_id)}/rows")
        _mark(self.spark, f"{self.folder}/{LEDGER}/{_batch_folder(batch_id)}", batch_id)

    def replace_from(self, staged_path: str) -> None:
        """Replace the periods present in a staged result; other periods stay as they are."""
        staged = self.spark.read.schema(self.schema).parquet(staged_path).withColumn(
            BUCKET, self.bucket(F.col(self.period))
        )
        (
            staged.hint("rebalance", BUCKET)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(self.data_path)
        )

    def merge_all(self, batches: Iterable[tuple[str, DataFrame]], combine, touched) -> list[str]:
        """Merge batches in order; returns the ids merged by this call."""
        return [bid for bid, df in batches if self.merge(bid, df, combine, touched)]


USER_DAY_PAIRS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("visit_date", T.DateType()),
    T.StructField("visit_month", T.DateType()),
])
USER_MONTHLY_DAYS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("visit_month", T.DateType()),
    T.StructField("monthly_visits", T.LongType()),
])
BRAND_WEEKLY_VISITS = T.StructType([
    T.StructField("brand", T.StringType()), T.StructField("visit_week", T.DateType()),
    T.StructField("visits_per_week", T.LongType()),
])


def _day_pairs(batch: DataFrame) -> DataFrame:
    return batch.select("user_id", "visit_date").distinct().withColumn("visit_month", month_of("visit_date"))


def merge_user_monthly_days(spark: SparkSession, folder: str, batch_id: str, batch: DataFrame) -> bool:
    """Merge a batch of visits into the distinct-visit-days table kept under ``folder``.

    The table keeps the distinct (user, visit date) pairs per month beside
    the counts, since a day seen again in a later batch must not count
    twice.  Both are split by month; a late row rewrites only its month.
    Both new versions are staged under one completion record, then swapped
    in, then the batch id is recorded, as in ``PeriodTable.merge``.
    """
    pairs = PeriodTable(spark, f"{folder}/pairs", USER_DAY_PAIRS, "visit_month")
    counts = PeriodTable(spark, f"{folder}/counts", USER_MONTHLY_DAYS, "visit_month")
    ledger = f"{folder}/{LEDGER}/{_batch_folder(batch_id)}"
    if _exists(spark, ledger):
        return False

    def apply(staged: str) -> None:
        staging = f"{folder}/{STAGING}/{_batch_folder(staged)}"
        pairs.replace_from(f"{staging}/pairs")
        counts.replace_from(f"{staging}/counts")
        _mark(spark, f"{folder}/{LEDGER}/{_batch_folder(staged)}", staged)

    waiting = _staged_unrecorded(spark, folder)
    for staged in waiting:
        apply(staged)
    if batch_id in waiting:
        return True
    staging = f"{folder}/{STAGING}/{_batch_folder(batch_id)}"
    new_pairs = _day_pairs(batch)
    merged = pairs.stored_rows(pairs.periods_of(new_pairs)).unionByName(new_pairs).distinct()
    merged.select(*USER_DAY_PAIRS.fieldNames()).write.mode("overwrite").parquet(f"{staging}/pairs")
    staged_pairs = spark.read.schema(USER_DAY_PAIRS).parquet(f"{staging}/pairs")
    staged_counts = staged_pairs.groupBy("user_id", "visit_month").agg(F.count(F.lit(1)).alias("monthly_visits"))
    staged_counts.select(*USER_MONTHLY_DAYS.fieldNames()).write.mode("overwrite").parquet(f"{staging}/counts")
    _mark(spark, f"{staging}/complete", batch_id)
    apply(batch_id)
    return True


def user_monthly_days(spark: SparkSession, folder: str) -> DataFrame:
    """The current distinct-visit-days table kept under ``folder``."""
    return PeriodTable(spark, f"{folder}/counts", USER_MONTHLY_DAYS, "visit_month").read()


def _month_of_week(week: Column) -> Column:
    """Weekly rows are stored in monthly partitions: four or five weeks per folder."""
    return F.trunc(week, "month")


def _weekly_counts(batch: DataFrame) -> DataFrame:
    return batch.groupBy("brand", "visit_week").agg(F.count(F.lit(1)).alias("visits_per_week"))


def merge_brand_weekly_visits(spark: SparkSession, folder: str, batch_id: str, batch: DataFrame) -> bool:
    """Merge a batch of visits into the weekly visits per brand kept under ``folder``.

    Counts add up, so a batch id merged before is ignored.
    """
    table = PeriodTable(spark, folder, BRAND_WEEKLY_VISITS, "visit_week", bucket=_month_of_week)
    return table.merge(
        batch_id, batch,
        combine=lambda stored, b: stored.unionByName(_weekly_counts(b))
        .groupBy("brand", "visit_week").agg(F.sum("visits_per_week").cast("long").alias("visits_per_week")),
        touched=lambda b: b.select("visit_week"),
    )


def brand_weekly_visits(spark: SparkSession, folder: str) -> DataFrame:
    """The current weekly visits per brand kept under ``folder``."""
    return PeriodTable(spark, folder, BRAND_WEEKLY_VISITS, "visit_week", bucket=_month_of_week).read()


def landed_batches(spark: SparkSession, landing: str, schema: T.StructType) -> list[tuple[str, DataFrame]]:
    """Batches landed as sub-folders ``{landing}/batch_id=<id>``, in id order."""
    ids = sorted(
        r[0] for r in spark.read.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.StringType())]))
        .parquet(landing).select("batch_id").distinct().collect()
    )
    return [(bid, spark.read.schema(schema).parquet(f"{landing}/batch_id={bid}")) for bid in ids]
