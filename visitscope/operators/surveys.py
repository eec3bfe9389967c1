"""Survey reports: funnel rates, answers, respondents and publisher costs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitscope.functions.answers import GENDER_BUCKETS, gender_bucket, percent, ratio
from visitscope.functions.clock import utc_date
from visitscope.functions.periods import as_date, resolve_as_of



def completed() -> Column:
    return F.col("completed_timestamp_utc").isNotNull()


def terminated() -> Column:
    return F.col("terminated_timestamp_utc").isNotNull()


def viewed() -> Column:
    return F.col("viewed_timestamp_utc").isNotNull()


def viewed_only() -> Column:
    """Viewed, but neither completed nor terminated."""
    return viewed() & ~completed() & ~terminated()


def closed(as_of) -> Column:
    """Completed, or expired by as_of (a NULL expiry is not expired)."""
    return completed() | (F.col("expiry_date") <= F.lit(resolve_as_of(as_of)))


def _month_surveys(surveys: DataFrame, month) -> DataFrame:
    return surveys.where(F.col("survey_month") == F.lit(as_date(month)))


def _rate(surveys: DataFrame, month, as_of, numerator: Column, name: str) -> DataFrame:
    """One row: a numerator count, the closed-survey count and their percentage, in one scan."""
    counts = _month_surveys(surveys, month).agg(
        F.count_if(numerator).alias(f"{name}_surveys"), F.count_if(closed(as_of)).alias("total_surveys")
    )
    return counts.withColumn(
        f"{name}_surveys_percentage", percent(F.col(f"{name}_surveys"), F.col("total_surveys"))
    )


def survey_completed_rate(surveys: DataFrame, month=dt.date(2019, 11, 1), as_of=None) -> DataFrame:
    """Completed surveys of one month as a percentage of those completed or expired."""
    return _rate(surveys, month, as_of, completed(), "completed")


def survey_terminated_rate(surveys: DataFrame, month=dt.date(2019, 11, 1), as_of=None) -> DataFrame:
    """Terminated surveys of one month as a percentage of those completed or expired."""
    return _rate(surveys, month, as_of, terminated(), "terminated")


def survey_viewed_only_rate(surveys: DataFrame, month=dt.date(2019, 11, 1), as_of=None) -> DataFrame:
    """Surveys viewed but neither completed nor terminated, over those completed or expired."""
    return _rate(surveys, month, as_of, viewed_only(), "viewed")


def funnel_counts(surveys: DataFrame, as_of) -> DataFrame:
    """Per survey month, the funnel counts; additive, so partial counts can be summed."""
    return surveys.groupBy("survey_month").agg(
        F.count_if(closed(as_of)).alias("total_surveys"),
        F.count_if(completed()).alias("completed"),
        F.count_if(terminated()).alias("terminated"),
        F.count_if(viewed_only()).alias("viewed_only"),
    )


def funnel_percentages(counts: DataFrame) -> DataFrame:
    total = F.col("total_surveys")
    return counts.select(
        "survey_month", "total_surveys", "completed", "terminated", "viewed_only",
        percent(F.col("completed"), total).alias("completed_pct"),
        percent(F.col("terminated"), total).alias("terminated_pct"),
        percent(F.col("viewed_only"), total).alias("viewed_only_pct"),
    )


def survey_funnel_by_month(surveys: DataFrame, as_of=None) -> DataFrame:
    """For every survey month, completed, terminated and viewed-only counts and percentages."""
    return funnel_percentages(funnel_counts(surveys, as_of))


def survey_completion_by_loi(surveys: DataFrame) -> DataFrame:
    """Completion and termination rates of viewed surveys per length of interview."""
    return (
        surveys.where(viewed())
        .groupBy("loi")
        .agg(
            F.count(F.lit(1)).alias("viewed"),
            F.count_if(completed()).alias("completed"),
            F.count_if(terminated()).alias("terminated"),
        )
        .withColumn("completion_rate", ratio(F.col("completed"), F.col("viewed")))
        .withColumn("termination_rate", ratio(F.col("terminated"), F.col("viewed")))
    )


def question_answers(responses: DataFrame, month, question: str) -> DataFrame:
    """Responses of one month to one question (exact text)."""
    return responses.where(
        (F.col("survey_month") == F.lit(as_date(month))) & (F.col("question") == F.lit(question))
    )


def gender_question_responses(responses: DataFrame, month=dt.date(2019, 11, 1),
                              question: str = "What is your gender?", platform: str = "Typeform") -> DataFrame:
    """All answers to one question on one survey platform in one month, ordered by survey."""
    return (
        question_answers(responses, month, question)
        .where(F.col("survey_platform") == F.lit(platform))
        .select("survey_id", "user_id", "answer_id")
        .orderBy("survey_id")
    )


def answer_counts(responses: DataFrame, month=dt.date(2019, 11, 1),
                  question: str = "What is your gender?") -> DataFrame:
    """Response rows per stored answer (NULL a group) to one question in one month, all platforms."""
    return question_answers(responses, month, question).groupBy("answer_id").agg(
        F.count(F.lit(1)).alias("count")
    )


def respondents_by_gender_bucket(responses: DataFrame, month=dt.date(2019, 11, 1),
                                 question: str = "What is your gender?", female: str = "Female",
                                 male: str = "Male") -> DataFrame:
    """Distinct people per answer bucket; always the three buckets, an empty one showing 0.

    Respondents are reduced to distinct (bucket, user) pairs, counted by one
    global aggregate (which exists even on empty input) and unpivoted.
    """
    pairs = (
        question_answers(responses, month, question)
        .select(gender_bucket("answer_id", female, male).alias("bucket"), "user_id")
        .distinct()
    )
    counts = pairs.agg(*[F.count_if(F.col("bucket") == F.lit(b)).alias(b) for b in GENDER_BUCKETS])
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(b).alias("bucket"), F.col(b).alias("respondents")) for b in GENDER_BUCKETS])
        ).alias("_b")
    ).select("_b.bucket", "_b.respondents")


def respondents_by_publisher_gender(responses: DataFrame, surveys: DataFrame, survey_apps: DataFrame,
                                    month=dt.date(2019, 11, 1), question: str = "What is your gender?",
                                    female: str = "Female", male: str = "Male") -> DataFrame:
    """Distinct respondents per survey-app publisher (NULL when unlinked) and answer bucket.

    Answers are reduced to distinct (survey, user, bucket) before the join
    with the survey table, so repeated answers never cross the shuffle.
    """
    answers = (
        question_answers(responses, month, question)
        .select("survey_id", "user_id", gender_bucket("answer_id", female, male).alias("bucket"))
        .distinct()
    )
    publishers = surveys.select("survey_id", "app_id").join(
        survey_apps.select("app_id", "app_publisher"), "app_id", "inner"
    ).select("survey_id", "app_publisher")
    return (
        answers.join(publishers, "survey_id", "left")
        .groupBy("app_publisher", "bucket")
        .agg(F.count_distinct("user_id").alias("respondents"))
    )


def survey_app_list(survey_apps: DataFrame) -> DataFrame:
    """Every survey app with its platform and publisher."""
    return survey_apps.select("app_id", "app_name", "platform", "app_publisher", "added_on")


def running_rates(publisher_costs: DataFrame, as_of) -> DataFrame:
    """Rate rows still in force on as_of for surveys whose terminates are not completes."""
    return publisher_costs.where(
        (F.col("count_terminate_as_complete") == F.lit(False))
        & (F.col("survey_date_til") >= F.lit(resolve_as_of(as_of)))
    )


def _publisher_totals(rates: DataFrame, loi: int) -> DataFrame:
    money = "decimal(38,2)"
    return rates.groupBy("app_publisher").agg(
        F.sum(F.col("complete_cost") * F.lit(loi)).cast(money).alias("total_complete_cost"),
        F.sum(F.col("terminate_cost") * F.lit(loi)).cast(money).alias("total_terminate_cost"),
    )


def publisher_costs_at_loi(publisher_costs: DataFrame, loi: int = 6, as_of=None) -> DataFrame:
    """Per publisher, costs of a running ``loi``-minute survey over rate rows for exactly that length."""
    rates = running_rates(publisher_costs, as_of).where(
        (F.col("loi_min") == F.lit(loi)) & (F.col("loi_max") == F.lit(loi))
    )
    return _publisher_totals(rates, loi)


def publisher_costs_in_band(publisher_costs: DataFrame, loi: int = 6, as_of=None) -> DataFrame:
    """Per publisher, costs of a running ``loi``-minute survey over rate bands that contain it."""
    rates = running_rates(publisher_costs, as_of).where(
        (F.col("loi_min") <= F.lit(loi)) & (F.lit(loi) <= F.col("loi_max"))
    )
    return _publisher_totals(rates, loi)


def costliest(totals: DataFrame) -> DataFrame:
    """The publisher with the largest completion total; NULL last, ties to the smallest name."""
    return (
        totals.orderBy(F.desc_nulls_last("total_complete_cost"), F.asc_nulls_last("app_publisher"))
        .limit(1)
        .select("app_publisher", "total_complete_cost")
    )


def costliest_publisher(publisher_costs: DataFrame, loi: int = 6, as_of=None) -> DataFrame:
    """The publisher with the highest completion cost over exact-length rate rows."""
    return costliest(publisher_costs_at_loi(publisher_costs, loi, as_of))


def costliest_publisher_in_band(publisher_costs: DataFrame, loi: int = 6, as_of=None) -> DataFrame:
    """The publisher with the highest completion cost over rate bands containing the length."""
    return costliest(publisher_costs_in_band(publisher_costs, loi, as_of))


def publisher_survey_cost(surveys: DataFrame, survey_apps: DataFrame, publisher_costs: DataFrame) -> DataFrame:
    """Per publisher and survey month, the cost of completed and terminated surveys under their rate row.

    A survey's rate row is its publisher's band containing its length and
    valid on its offered date: the earliest-ending, then the narrowest, then
    the lowest band.  The rate card is a small fixed table joined on the
    publisher; the choice among candidate rows is a per-survey minimum, a
    partial aggregation rather than a sort.
    """
    finished = surveys.where(completed() | terminated()).select(
        "survey_id", "app_id", "survey_month", "loi",
        utc_date("offered_timestamp_utc").alias("_offered_on"),
        completed().alias("_completed"),
    )
    with_publisher = finished.join(survey_apps.select("app_id", "app_publisher"), "app_id", "left")
    rates = publisher_costs.select(
        F.col("app_publisher").alias("_rate_publisher"), "loi_min", "loi_max", "complete_cost",
        "terminate_cost", "count_terminate_as_complete", "survey_date_til",
    )
    candidates = with_publisher.join(
        rates,
        (F.col("app_publisher") == F.col("_rate_publisher"))
        & (F.col("loi_min") <= F.col("loi"))
        & (F.col("loi") <= F.col("loi_max"))
        & (F.col("survey_date_til") >= F.col("_offered_on")),
        "left",
    )
    cost = F.when(
        F.col("_completed") | (F.col("count_terminate_as_complete") == F.lit(True)),
        F.col("complete_cost") * F.col("loi"),
    ).otherwise(F.col("terminate_cost") * F.col("loi"))
    rate_order = F.struct(
        F.col("_rate_publisher").isNull().alias("_unpriced"),
        F.col("survey_date_til"),
        (F.col("loi_max") - F.col("loi_min")).alias("_width"),
        F.col("loi_min"),
        F.col("complete_cost"),
        F.col("terminate_cost"),
        F.col("count_terminate_as_complete"),
        cost.cast("decimal(38,2)").alias("_cost"),
    )
    per_survey = candidates.groupBy("survey_id", "app_publisher", "survey_month").agg(
        F.min(rate_order).alias("_rate")
    )
    return per_survey.groupBy("app_publisher", "survey_month").agg(
        F.count_if(F.col("_rate._cost").isNotNull()).alias("surveys_priced"),
        F.sum("_rate._cost").cast("decimal(38,2)").alias("total_cost"),
    )



def survey_response_completeness(responses: DataFrame, surveys: DataFrame) -> DataFrame:
    """Per survey with responses: rows, distinct questions, questions with an answer, and whether it completed.

    Finds surveys abandoned midway (answered < questions) and completed
    surveys with missing answers.  ``completed`` is NULL when the survey is
    not in the survey table.  Both sides are reduced to one row per survey
    before the join.
    """
    per_survey = responses.groupBy("survey_id").agg(
        F.min("survey_month").alias("survey_month"),
        F.count(F.lit(1)).alias("response_rows"),
        F.count_distinct("question").alias("questions"),
        F.count_distinct(F.when(F.col("answer_id").isNotNull(), F.col("question"))).alias("answered_questions"),
    )
    finished = surveys.groupBy("survey_id").agg(F.max(completed()).alias("completed"))
    return per_survey.join(finished, "survey_id", "left").select(
        "survey_id", "survey_month", "response_rows", "questions", "answered_questions", "completed"
    )


def month_report(registered: DataFrame, rejected: DataFrame, surveys: DataFrame, responses: DataFrame,
                 question: str = "What is your gender?", as_of=None) -> DataFrame:
    """Visit, survey and answer counts of one month, given that month's rows of the four tables.

    One row per measure, also where nothing is counted, and one row of the measure 'answers' per stored
    answer to ``question``.  Survey counts carry their percentage of the surveys completed or expired.
    """
    both = registered.select(F.lit(True).alias("_in")).unionByName(rejected.select(F.lit(False).alias("_in")))
    visits = both.agg(
        F.count_if("_in").alias("registered_visits"), F.count_if(~F.col("_in")).alias("rejected_visits"),
        F.count(F.lit(1)).alias("total_visits"),
    )
    funnel = surveys.agg(
        F.count_if(closed(as_of)).alias("total_surveys"), F.count_if(completed()).alias("completed_surveys"),
        F.count_if(terminated()).alias("terminated_surveys"), F.count_if(viewed_only()).alias("viewed_surveys"),
    )

    def measures(counts: DataFrame, percentage) -> DataFrame:
        rows = [
            F.struct(F.lit(c).alias("measure"), F.lit(None).cast("string").alias("answer"), F.col(c).alias("count"),
                     percentage(c).cast("double").alias("percentage"))
            for c in counts.columns
        ]
        return counts.select(F.explode(F.array(*rows)).alias("_m")).select("_m.*")

    nothing = F.lit(None).cast("double")
    answers = responses.where(F.col("question") == F.lit(question)).groupBy(F.col("answer_id").alias("answer")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return (
        measures(visits, lambda c: nothing)
        .unionByName(measures(funnel, lambda c: nothing if c == "total_surveys" else percent(F.col(c), F.col("total_surveys"))))
        .unionByName(answers.select(F.lit("answers").alias("measure"), "answer", "count", nothing.alias("percentage")))
    )


# Equivalent SQL (DuckDB) for the reports above, over views named after the
# input tables.  ``{name}`` placeholders take rendered parameter literals.

_CLOSED_SQL = "(completed_timestamp_utc IS NOT NULL OR expiry_date <= {as_of})"
_VIEWED_ONLY_SQL = ("(viewed_timestamp_utc IS NOT NULL AND completed_timestamp_utc IS NULL"
                    " AND terminated_timestamp_utc IS NULL)")


def _rate_sql(numerator: str, name: str) -> str:
    return (
        f"SELECT n AS {name}_surveys, d AS total_surveys, 100.0 * n / nullif(d, 0) AS {name}_surveys_percentage\n"
        f"FROM (SELECT count(*) FILTER (WHERE {numerator}) AS n, count(*) FILTER (WHERE {_CLOSED_SQL}) AS d\n"
        "      FROM surveys WHERE survey_month = {month}) c"
    )


SURVEY_COMPLETED_RATE_SQL = _rate_sql("completed_timestamp_utc IS NOT NULL", "completed")
SURVEY_TERMINATED_RATE_SQL = _rate_sql("terminated_timestamp_utc IS NOT NULL", "terminated")
SURVEY_VIEWED_ONLY_RATE_SQL = _rate_sql(_VIEWED_ONLY_SQL, "viewed")

SURVEY_FUNNEL_BY_MONTH_SQL = """
SELECT survey_month, total_surveys, completed, terminated, viewed_only,
       100.0 * completed / nullif(total_surveys, 0) AS completed_pct,
       100.0 * terminated / nullif(total_surveys, 0) AS terminated_pct,
       100.0 * viewed_only / nullif(total_surveys, 0) AS viewed_only_pct
FROM (SELECT survey_month,
             count(*) FILTER (WHERE """ + _CLOSED_SQL + """) AS total_surveys,
             count(*) FILTER (WHERE completed_timestamp_utc IS NOT NULL) AS completed,
             count(*) FILTER (WHERE terminated_timestamp_utc IS NOT NULL) AS terminated,
             count(*) FILTER (WHERE """ + _VIEWED_ONLY_SQL + """) AS viewed_only
      FROM surveys GROUP BY survey_month) c"""

SURVEY_COMPLETION_BY_LOI_SQL = """
SELECT loi, viewed, completed, terminated,
       CAST(completed AS DOUBLE) / viewed AS completion_rate,
       CAST(terminated AS DOUBLE) / viewed AS termination_rate
FROM (SELECT loi, count(*) AS viewed,
             count(*) FILTER (WHERE completed_timestamp_utc IS NOT NULL) AS completed,
             count(*) FILTER (WHERE terminated_timestamp_utc IS NOT NULL) AS terminated
      FROM surveys WHERE viewed_timestamp_utc IS NOT NULL GROUP BY loi) c"""

GENDER_QUESTION_RESPONSES_SQL = """
SELECT survey_id, user_id, answer_id FROM responses
WHERE survey_month = {month} AND question = {question} AND survey_platform = {platform}
ORDER BY survey_id"""

ANSWER_COUNTS_SQL = """
SELECT answer_id, count(*) AS count FROM responses
WHERE survey_month = {month} AND question = {question}
GROUP BY answer_id"""

_BUCKET_SQL = "CASE WHEN answer_id = {female} THEN 'Female' WHEN answer_id = {male} THEN 'Male' ELSE 'Other' END"

RESPONDENTS_BY_GENDER_BUCKET_SQL = """
SELECT l.bucket, coalesce(c.respondents, 0) AS respondents
FROM (VALUES ('Female'), ('Male'), ('Other')) l(bucket)
LEFT JOIN (SELECT """ + _BUCKET_SQL + """ AS bucket, count(DISTINCT user_id) AS respondents
           FROM responses WHERE survey_month = {month} AND question = {question}
           GROUP BY 1) c ON c.bucket = l.bucket"""

RESPONDENTS_BY_PUBLISHER_GENDER_SQL = """
SELECT a.app_publisher, """ + _BUCKET_SQL.replace("answer_id", "r.answer_id") + """ AS bucket,
       count(DISTINCT r.user_id) AS respondents
FROM responses r
LEFT JOIN surveys s ON s.survey_id = r.survey_id
LEFT JOIN survey_apps a ON a.app_id = s.app_id
WHERE r.survey_month = {month} AND r.question = {question}
GROUP BY 1, 2"""

SURVEY_APP_LIST_SQL = "SELECT app_id, app_name, platform, app_publisher, added_on FROM survey_apps"

_RUNNING_RATES_SQL = "count_terminate_as_complete = FALSE AND survey_date_til >= {as_of}"

PUBLISHER_COSTS_AT_LOI_SQL = """
SELECT app_publisher, CAST(sum(complete_cost * {loi}) AS DECIMAL(38,2)) AS total_complete_cost,
       CAST(sum(terminate_cost * {loi}) AS DECIMAL(38,2)) AS total_terminate_cost
FROM publisher_costs
WHERE """ + _RUNNING_RATES_SQL + """ AND loi_min = {loi} AND loi_max = {loi}
GROUP BY app_publisher"""

PUBLISHER_COSTS_IN_BAND_SQL = """
SELECT app_publisher, CAST(sum(complete_cost * {loi}) AS DECIMAL(38,2)) AS total_complete_cost,
       CAST(sum(terminate_cost * {loi}) AS DECIMAL(38,2)) AS total_terminate_cost
FROM publisher_costs
WHERE """ + _RUNNING_RATES_SQL + """ AND loi_min <= {loi} AND {loi} <= loi_max
GROUP BY app_publisher"""

COSTLIEST_PUBLISHER_SQL = """
SELECT app_publisher, total_complete_cost FROM (""" + PUBLISHER_COSTS_AT_LOI_SQL + """) t
ORDER BY total_complete_cost DESC NULLS LAST, app_publisher LIMIT 1"""

COSTLIEST_PUBLISHER_IN_BAND_SQL = """
SELECT app_publisher, total_complete_cost FROM (""" + PUBLISHER_COSTS_IN_BAND_SQL + """) t
ORDER BY total_complete_cost DESC NULLS LAST, app_publisher LIMIT 1"""

PUBLISHER_SURVEY_COST_SQL = """
WITH s AS (
    SELECT s.survey_id, s.survey_month, s.loi, a.app_publisher,
           CAST(timezone('UTC', s.offered_timestamp_utc) AS DATE) AS offered_on,
           s.completed_timestamp_utc IS NOT NULL AS is_completed
    FROM surveys s LEFT JOIN survey_apps a ON a.app_id = s.app_id
    WHERE s.completed_timestamp_utc IS NOT NULL OR s.terminated_timestamp_utc IS NOT NULL
), c AS (
    SELECT s.survey_id, s.app_publisher, s.survey_month,
           CASE WHEN s.is_completed OR p.count_terminate_as_complete THEN p.complete_cost * s.loi
                ELSE p.terminate_cost * s.loi END AS cost,
           row_number() OVER (PARTITION BY s.survey_id
                              ORDER BY p.survey_date_til, p.loi_max - p.loi_min, p.loi_min,
                                       p.complete_cost NULLS FIRST, p.terminate_cost NULLS FIRST,
                                       p.count_terminate_as_complete NULLS FIRST) AS pick,
           p.app_publisher IS NOT NULL AS has_rate
    FROM s LEFT JOIN publisher_costs p
      ON p.app_publisher = s.app_publisher AND p.loi_min <= s.loi AND s.loi <= p.loi_max
     AND p.survey_date_til >= s.offered_on
)
SELECT app_publisher, survey_month, count(*) FILTER (WHERE has_rate AND cost IS NOT NULL) AS surveys_priced,
       CAST(sum(cost) AS DECIMAL(38,2)) AS total_cost
FROM c WHERE pick = 1
GROUP BY app_publisher, survey_month"""


SURVEY_RESPONSE_COMPLETENESS_SQL = """
SELECT r.survey_id, r.survey_month, r.response_rows, r.questions, r.answered_questions, s.completed
FROM (SELECT survey_id, min(survey_month) AS survey_month, count(*) AS response_rows,
             count(DISTINCT question) AS questions,
             count(DISTINCT CASE WHEN answer_id IS NOT NULL THEN question END) AS answered_questions
      FROM responses GROUP BY survey_id) r
LEFT JOIN (SELECT survey_id, bool_or(completed_timestamp_utc IS NOT NULL) AS completed
           FROM surveys GROUP BY survey_id) s ON s.survey_id = r.survey_id"""


MONTH_REPORT_SQL = """
WITH s AS (SELECT count(*) FILTER (""" + _CLOSED_SQL + """) AS total,
                  count(completed_timestamp_utc) AS completed, count(terminated_timestamp_utc) AS terminated,
                  count(*) FILTER (""" + _VIEWED_ONLY_SQL + """) AS viewed
           FROM surveys WHERE survey_month = {month}),
     v AS (SELECT (SELECT count(*) FROM raw_visits WHERE date_trunc('month', arrival_local) = {month}) AS a,
                  (SELECT count(*) FROM filtered_visits WHERE date_trunc('month', arrival_local) = {month}) AS b)
SELECT 'registered_visits' AS measure, NULL AS answer, a AS count, NULL AS percentage FROM v
UNION ALL SELECT 'rejected_visits', NULL, b, NULL FROM v
UNION ALL SELECT 'total_visits', NULL, a + b, NULL FROM v
UNION ALL SELECT 'total_surveys', NULL, total, NULL FROM s
UNION ALL SELECT 'completed_surveys', NULL, completed, 100.0 * completed / nullif(total, 0) FROM s
UNION ALL SELECT 'terminated_surveys', NULL, terminated, 100.0 * terminated / nullif(total, 0) FROM s
UNION ALL SELECT 'viewed_surveys', NULL, viewed, 100.0 * viewed / nullif(total, 0) FROM s
UNION ALL SELECT 'answers', answer_id, count(*), NULL FROM responses
WHERE survey_month = {month} AND question = {question} GROUP BY answer_id"""
