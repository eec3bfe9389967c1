"""Streaming versions of the delivery and survey reports.

Every job reads its table as a file stream (oldest files first), keeps its
progress in a checkpoint under its state folder, and writes to sinks that
make each micro-batch count exactly once, also when a batch is re-run
after a restart:

* per-batch partial counts are written by ``foreachBatch`` into a folder
  named after the batch id and overwritten if the batch runs again; the
  report sums them;
* deduplicating jobs use Spark's state store: ``dropDuplicates`` into the
  file sink, whose commit log makes every batch's files appear once, or a
  streaming aggregation where the kept row must be chosen;
* the monthly visit-days table is merged in place with the batch id as
  the merge key, so a re-run batch is ignored.

``run`` functions process everything available and stop
(``availableNow``); the same query run on a schedule or continuously keeps
the reports current.  Each job returns the report over its sinks.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitscope.functions.answers import gender_bucket
from visitscope.functions.clock import MICROS_PER_DAY, is_late
from visitscope.functions.periods import month_of, resolve_as_of
from visitscope.operators import surveys, visit_times
from visitscope.plans import merges
from visitscope.sources.schemas import RAW_VISITS
from visitscope.streaming.sources import stream_folder, stream_table

SEVEN_DAYS = dt.timedelta(days=7)


def _named(job: str, *parameters) -> str:
    """A job's state folder, one for every choice of the parameters that its answer depends on."""
    return f"{job}/{hashlib.sha1(repr(parameters).encode()).hexdigest()[:12]}"


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _write_partial(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def filtered_by_rule_stream(spark: SparkSession, folder: str, state: str | None = None,
                            lag: dt.timedelta = SEVEN_DAYS, files_per_batch: int | None = None) -> DataFrame:
    """Count non-late rejected deliveries per arrival month and rule; late ones go to a side table.

    Returns the current counts: the sum of the per-batch partial counts.
    """
    base = stream_folder(spark, _named("filtered_by_rule", lag), folder, state)
    rows = stream_table(spark, folder, "filtered_visits", files_per_batch).withColumn(
        "_late", is_late("received_utc", "arrival_local", lag)
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _write_partial(batch.where(F.col("_late")).drop("_late"), f"{base}/late/batch_id={batch_id}")
        counts = (
            batch.where(~F.col("_late"))
            .groupBy(month_of("arrival_local").alias("visit_month"), "filtered_rule")
            .agg(F.count(F.lit(1)).alias("visit_count"))
        )
        _write_partial(counts, f"{base}/partials/batch_id={batch_id}")

    _run(rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{base}/checkpoint")
         .trigger(availableNow=True).start())
    partials = spark.read.schema("visit_month date, filtered_rule string, visit_count bigint, batch_id long")
    return (
        partials.parquet(f"{base}/partials")
        .groupBy("visit_month", "filtered_rule")
        .agg(F.sum("visit_count").cast("long").alias("visit_count"))
    )


def visit_trips_stream(spark: SparkSession, folder: str, state: str | None = None, gap: dt.timedelta = dt.timedelta(minutes=60),
                       files_per_batch: int | None = None) -> DataFrame:
    """Each user's visits grouped into outings as deliveries stream in, however late they are.

    Every batch writes the outings among its own deliveries.  The report joins them with those of other
    batches, so a late delivery can still join two outings, and the order of reading changes nothing.
    """
    base = stream_folder(spark, _named("visit_trips", gap), folder, state)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parts = visit_times.merge_stays(visit_times.trip_parts(batch, gap), ["user_id"], gap)
        _write_partial(parts, f"{base}/parts/batch_id={batch_id}")

    _run(stream_table(spark, folder, "raw_visits", files_per_batch).writeStream.foreachBatch(each_batch)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    schema = "user_id long, start timestamp_ntz, end timestamp_ntz, visit_ids array<long>, brands array<string>, batch_id long"
    return visit_times.whole_trips(spark.read.schema(schema).parquet(f"{base}/parts").drop("batch_id"), gap)


def late_rejected_deliveries(spark: SparkSession, folder: str, state: str | None = None,
                             lag: dt.timedelta = SEVEN_DAYS) -> DataFrame:
    """The late rows that ``filtered_by_rule_stream`` set aside."""
    base = stream_folder(spark, _named("filtered_by_rule", lag), folder, state)
    return spark.read.parquet(f"{base}/late")


_DELIVERY_ORDER = ["received_utc", "user_id", "arrival_local", "departure_local", "brand", "platform",
                   "sdk_version"]


def registered_visit_dedup_stream(spark: SparkSession, folder: str, state: str | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Keep each registered visit once: its earliest delivery, ties broken by the other columns (NULLs first).

    A streaming aggregation per visit keeps, in the state store, the
    smallest delivery seen so far together with the micro-batch time at
    which it arrived (``current_timestamp()`` is the batch time, recorded
    in the offset log, so a re-run batch sees the same time), and the time
    the visit was last touched.  In update mode a batch emits the visits it
    touched; only those whose smallest delivery arrived in this batch are
    written, into the batch's folder.  With deliveries in received order a
    visit is written once, in its first batch, and retries never reach the
    sink again.  If an earlier delivery of a written visit turns up in a
    later batch, that batch writes it as a correction; the report keeps the
    earliest delivery per visit, so it is exact in either case.
    """
    base = stream_folder(spark, "registered_visit_dedup/v3", folder, state)
    deliveries = stream_table(spark, folder, "raw_visits", files_per_batch).withColumn(
        "_seen", F.current_timestamp()
    )
    firsts = deliveries.groupBy("visit_id").agg(
        F.min(F.struct(*_DELIVERY_ORDER, "_seen")).alias("_first"),
        F.max("_seen").alias("_touched"),
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch.where(F.col("_first._seen") == F.col("_touched")).select(
            "visit_id", *[F.col(f"_first.{c}").alias(c) for c in _DELIVERY_ORDER]
        )
        _write_partial(changed.select(*RAW_VISITS.fieldNames()), f"{base}/visits/batch_id={batch_id}")

    _run(firsts.writeStream.outputMode("update").foreachBatch(each_batch)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    written = spark.read.schema(RAW_VISITS).parquet(f"{base}/visits")
    earliest = written.groupBy("visit_id").agg(F.min(F.struct(*_DELIVERY_ORDER)).alias("_d"))
    return earliest.select("visit_id", *[F.col(f"_d.{c}").alias(c) for c in _DELIVERY_ORDER]).select(
        *RAW_VISITS.fieldNames()
    )


def registered_visit_sink_rows(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Every row the dedup stream wrote, with the batch that wrote it."""
    base = stream_folder(spark, "registered_visit_dedup/v3", folder, state)
    return spark.read.parquet(f"{base}/visits")


def daily_brand_visits_stream(spark: SparkSession, folder: str, state: str | None = None,
                              lag: dt.timedelta = SEVEN_DAYS, retention: dt.timedelta | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Distinct registered visits per brand and arrival day, ignoring deliveries more than ``lag`` late.

    Only deliveries received within ``lag`` of the visit count, so a day's
    count cannot change once the received clock has passed the day's end
    plus ``lag``.  The state store keeps the distinct (visit, brand, day)
    triples; by default it keeps them all, which is exact in any delivery
    order.  For a feed known to arrive in received order, ``retention``
    adds a watermark on the arrival day (delay ``lag`` + 1 day +
    ``retention``) so state of finished days is dropped; rows arriving
    later than that behind newer days are then dropped too.
    """
    base = stream_folder(spark, _named("daily_brand_visits/v2", lag, retention), folder, state)
    day_seconds = MICROS_PER_DAY // 1_000_000
    on_time = (
        stream_table(spark, folder, "raw_visits", files_per_batch)
        .where(~is_late("received_utc", "arrival_local", lag))
        .select("visit_id", "brand", F.to_date("arrival_local").alias("visit_day"))
        .withColumn("_day_start", F.timestamp_seconds(F.unix_date("visit_day").cast("long") * day_seconds))
    )
    if retention is not None:
        delay = lag + dt.timedelta(days=1) + retention
        on_time = on_time.withWatermark("_day_start", f"{int(delay.total_seconds())} seconds")
    distinct = on_time.dropDuplicates(["visit_id", "brand", "_day_start"])
    _run(distinct.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start(f"{base}/visits"))
    return (
        spark.read.schema("visit_id long, brand string, visit_day date, _day_start timestamp")
        .parquet(f"{base}/visits")
        .groupBy("brand", "visit_day")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def user_monthly_days_stream(spark: SparkSession, folder: str, state: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Distinct visit days per user and month, merged in place batch by batch (late rows included)."""
    base = stream_folder(spark, "user_monthly_days/v2", folder, state)
    table = f"{base}/table"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merges.merge_user_monthly_days(spark, table, f"epoch-{batch_id:012d}", batch)

    visits = stream_table(spark, folder, "visits", files_per_batch)
    _run(visits.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{base}/checkpoint")
         .trigger(availableNow=True).start())
    return merges.user_monthly_days(spark, table)


def survey_funnel_stream(spark: SparkSession, folder: str, state: str | None = None, as_of=None,
                         files_per_batch: int | None = None) -> DataFrame:
    """The monthly survey funnel from per-batch partial counts (surveys are keyed by survey_id)."""
    as_of = resolve_as_of(as_of)
    base = stream_folder(spark, f"survey_funnel/{as_of.isoformat()}", folder, state)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _write_partial(surveys.funnel_counts(batch, as_of), f"{base}/partials/batch_id={batch_id}")

    rows = stream_table(spark, folder, "surveys", files_per_batch)
    _run(rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{base}/checkpoint")
         .trigger(availableNow=True).start())
    partials = spark.read.schema(
        "survey_month date, total_surveys long, completed long, terminated long, viewed_only long, batch_id long"
    ).parquet(f"{base}/partials")
    sums = partials.groupBy("survey_month").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("total_surveys", "completed", "terminated", "viewed_only")]
    )
    return surveys.funnel_percentages(sums)


def gender_respondents_stream(spark: SparkSession, folder: str, state: str | None = None,
                              question: str = "What is your gender?", female: str = "Female",
                              male: str = "Male", files_per_batch: int | None = None) -> DataFrame:
    """Distinct respondents per survey month and answer bucket of one question.

    The state store keeps the distinct (month, bucket, user) triples seen
    so far; each new triple reaches the sink once.
    """
    base = stream_folder(spark, _named("gender_respondents", question, female, male), folder, state)
    triples = (
        stream_table(spark, folder, "responses", files_per_batch)
        .where(F.col("question") == F.lit(question))
        .select("survey_month", gender_bucket("answer_id", female, male).alias("bucket"), "user_id")
        .dropDuplicates(["survey_month", "bucket", "user_id"])
    )
    _run(triples.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start(f"{base}/triples"))
    return (
        spark.read.schema("survey_month date, bucket string, user_id long").parquet(f"{base}/triples")
        .groupBy("survey_month", "bucket")
        .agg(F.count(F.lit(1)).alias("respondents"))
    )


def streaming_visit_trips(spark: SparkSession, folder: str) -> DataFrame:
    return visit_trips_stream(spark, folder)


def streaming_filtered_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected visits per arrival month and rule counted from the stream, late deliveries set aside."""
    return filtered_by_rule_stream(spark, folder)


def streaming_registered_visit_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Registered visits deduplicated from the stream, each visit once."""
    return registered_visit_dedup_stream(spark, folder)


def streaming_daily_brand_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct registered visits per brand and arrival day from the stream."""
    return daily_brand_visits_stream(spark, folder)


def streaming_user_monthly_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visit days per user and month maintained from the visits stream."""
    return user_monthly_days_stream(spark, folder)


def streaming_survey_funnel_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly survey funnel maintained from the survey stream."""
    return survey_funnel_stream(spark, folder)


def streaming_gender_respondents(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct respondents per month and gender bucket maintained from the response stream."""
    return gender_respondents_stream(spark, folder)


# Equivalent SQL (DuckDB) for the final results of the streams over the whole
# input, over views named after the input tables.

_LATE_SQL = "timezone('UTC', received_utc) > arrival_local + {lag}"

STREAMING_FILTERED_BY_RULE_SQL = """
SELECT CAST(date_trunc('month', arrival_local) AS DATE) AS visit_month, filtered_rule, count(*) AS visit_count
FROM filtered_visits WHERE NOT (""" + _LATE_SQL + """)
GROUP BY 1, 2"""

STREAMING_REGISTERED_VISIT_DEDUP_SQL = """
SELECT visit_id, user_id, arrival_local, departure_local, brand, platform, sdk_version, received_utc
FROM (SELECT *, row_number() OVER (PARTITION BY visit_id
                                   ORDER BY received_utc NULLS FIRST, user_id NULLS FIRST,
                                            arrival_local NULLS FIRST, departure_local NULLS FIRST,
                                            brand NULLS FIRST, platform NULLS FIRST,
                                            sdk_version NULLS FIRST) AS pick
      FROM raw_visits) d
WHERE pick = 1"""

STREAMING_DAILY_BRAND_VISITS_SQL = """
SELECT brand, CAST(arrival_local AS DATE) AS visit_day, count(DISTINCT visit_id) AS visits
FROM raw_visits WHERE NOT (""" + _LATE_SQL + """)
GROUP BY 1, 2"""

STREAMING_GENDER_RESPONDENTS_SQL = """
SELECT survey_month,
       CASE WHEN answer_id = {female} THEN 'Female' WHEN answer_id = {male} THEN 'Male' ELSE 'Other' END AS bucket,
       count(DISTINCT user_id) AS respondents
FROM responses WHERE question = {question}
GROUP BY 1, 2"""
