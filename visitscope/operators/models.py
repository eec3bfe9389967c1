"""Learned scores: the chance a viewed survey is completed, and the chance a visit delivery is rejected.

Both models follow the same plan.  Categorical signals (survey length,
app, publisher, hour; dwell minute, brand, SDK version, hour) are turned
into smoothed log-odds of the label measured on the training months only
(target encoding with ``prior_weight`` pseudo-rows at the overall rate),
and a Spark ML logistic regression combines them.  Encodings are small
per-value tables joined to the rows; training and scoring are distributed
Spark jobs, and only the model coefficients reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitscope.functions.clock import MICROS_PER_DAY, utc_hour, wall_clock_micros
from visitscope.functions.periods import as_date, month_of


def _logit(p: Column) -> Column:
    eps = 1e-6
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return F.log(q / (F.lit(1.0) - q))


def _smoothed(hits: Column, n: Column, prior: Column, prior_weight: float) -> Column:
    return _logit((hits + F.lit(prior_weight) * prior) / (n + F.lit(prior_weight)))


def encode_keys(train: DataFrame, test: DataFrame, keys: list[str], id_col: str, label: str = "label",
                folds: int = 5, prior_weight: float = 20.0) -> tuple[DataFrame, DataFrame]:
    """Add ``_te_{key}`` log-odds columns to the training and test rows.

    A test row gets its value's smoothed label rate over all training rows.
    A training row gets the rate over the training rows of the other folds
    (folds by a hash of ``id_col``), so its own label never feeds its
    feature.  NULL is a value; values unseen in training take the prior.
    Everything is aggregations and equi-joins on small per-value tables.
    """
    lab = F.col(label).cast("double")
    base = train.withColumn("_fold", F.pmod(F.xxhash64(id_col), F.lit(folds)))
    prior_value = base.agg(F.avg(lab)).first()[0]
    prior = F.lit(0.5 if prior_value is None else float(prior_value))
    train = base
    for key in keys:
        te = f"_te_{key}"
        per_fold = base.groupBy(F.col(key).alias("_k"), F.col("_fold").alias("_kf")).agg(
            F.sum(lab).alias("_fh"), F.count(F.lit(1)).alias("_fn")
        )
        totals = per_fold.groupBy(F.col("_k").alias("_kt")).agg(F.sum("_fh").alias("_th"), F.sum("_fn").alias("_tn"))
        out_of_fold = per_fold.join(totals, F.col("_k").eqNullSafe(F.col("_kt")), "inner").select(
            "_k", "_kf",
            _smoothed(F.col("_th") - F.col("_fh"), F.col("_tn") - F.col("_fn"), prior, prior_weight).alias(te),
        )
        full = totals.select(F.col("_kt").alias("_k"), _smoothed(F.col("_th"), F.col("_tn"), prior, prior_weight).alias(te))
        train = (
            train.join(out_of_fold, F.col(key).eqNullSafe(F.col("_k")) & (F.col("_fold") == F.col("_kf")), "left")
            .drop("_k", "_kf")
            .withColumn(te, F.coalesce(F.col(te), _logit(prior)))
        )
        test = test.join(full, F.col(key).eqNullSafe(F.col("_k")), "left").drop("_k").withColumn(
            te, F.coalesce(F.col(te), _logit(prior))
        )
    return train.drop("_fold"), test


def fit_and_score(train: DataFrame, test: DataFrame, keys: list[str], id_col: str, score_col: str,
                  extra: list[str] | None = None, label: str = "label") -> DataFrame:
    """Logistic regression over the encodings of ``keys`` (plus numeric ``extra`` columns); returns (id, score)."""
    encoded_train, encoded_test = encode_keys(train, test, keys, id_col, label)
    features = [f"_te_{k}" for k in keys] + (extra or [])
    assembler = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep")
    fitted = LogisticRegression(featuresCol="_features", labelCol=label, maxIter=100, regParam=1e-3).fit(
        assembler.transform(encoded_train.withColumn(label, F.col(label).cast("double")))
    )
    scored = fitted.transform(assembler.transform(encoded_test))
    return scored.select(id_col, vector_to_array("probability")[1].alias(score_col))


def last_month(df: DataFrame, month: str) -> dt.date:
    """The latest month present (one scalar reaches the driver)."""
    return df.agg(F.max(month)).first()[0]


def survey_examples(surveys: DataFrame, survey_apps: DataFrame) -> DataFrame:
    """Viewed surveys with their features and label (completed)."""
    apps = survey_apps.select("app_id", F.col("platform").alias("app_platform"), "app_publisher")
    return (
        surveys.where(F.col("viewed_timestamp_utc").isNotNull())
        .join(apps, "app_id", "left")
        .select(
            "survey_id", "survey_month", "loi", "app_id", "app_platform", "app_publisher",
            utc_hour("offered_timestamp_utc").alias("offered_hour"),
            F.dayofweek(F.date_from_unix_date(
                F.floor(F.unix_micros("offered_timestamp_utc") / MICROS_PER_DAY).cast("int"))).alias("offered_dow"),
            F.col("completed_timestamp_utc").isNotNull().cast("int").alias("label"),
        )
    )


SURVEY_KEYS = ["loi", "app_id", "app_publisher", "app_platform", "offered_hour", "offered_dow"]


def survey_completion_model(surveys: DataFrame, survey_apps: DataFrame,
                            test_month: dt.date | str | None = None) -> DataFrame:
    """Score every viewed survey of ``test_month`` (default: the last month) with p_complete.

    Trained on viewed surveys of earlier months; features never use the
    completed, terminated or viewed times or the expiry.
    """
    examples = survey_examples(surveys, survey_apps)
    month = as_date(test_month) if test_month else last_month(surveys, "survey_month")
    train = examples.where(F.col("survey_month") < F.lit(month))
    test = examples.where(F.col("survey_month") == F.lit(month))
    return fit_and_score(train, test, SURVEY_KEYS, "survey_id", "p_complete")


def loi_baseline(surveys: DataFrame, survey_apps: DataFrame, test_month: dt.date | None = None) -> DataFrame:
    """Each test survey scored by its length's training completion rate."""
    examples = survey_examples(surveys, survey_apps)
    month = test_month or last_month(surveys, "survey_month")
    train = examples.where(F.col("survey_month") < F.lit(month))
    rates = train.groupBy("loi").agg(F.avg("label").alias("score"))
    return examples.where(F.col("survey_month") == F.lit(month)).join(rates, "loi", "left").select(
        "survey_id", F.coalesce("score", F.lit(0.0)).alias("score"), "label"
    )


def _dwell_minutes() -> Column:
    return F.floor((wall_clock_micros("departure_local") - wall_clock_micros("arrival_local")) / 60_000_000)


def visit_examples(raw_visits: DataFrame, filtered_visits: DataFrame) -> DataFrame:
    """One example per distinct visit_id of either table: its earliest delivery's features, label 1 if rejected."""
    cols = ["received_utc", "arrival_local", "departure_local", "brand", "platform", "sdk_version"]
    both = raw_visits.select("visit_id", *cols, F.lit(0).alias("_rejected")).unionByName(
        filtered_visits.select("visit_id", *cols, F.lit(1).alias("_rejected"))
    )
    per_visit = both.groupBy("visit_id").agg(
        F.min(F.struct(*cols)).alias("_d"), F.max("_rejected").alias("label")
    ).select("visit_id", "label", *[F.col(f"_d.{c}").alias(c) for c in cols])
    dwell = _dwell_minutes()
    return per_visit.select(
        "visit_id", "label", month_of("arrival_local").alias("visit_month"),
        dwell.alias("dwell_minute"),
        F.hour("arrival_local").alias("arrival_hour"),
        F.hour("departure_local").alias("departure_hour"),
        F.dayofweek(F.to_date("arrival_local")).alias("arrival_dow"),
        "brand", "platform", "sdk_version",
    )


# Brand, platform, SDK version and weekday were tried and left out: their
# training rates did not carry over to later months, while dwell and the
# arrival and departure hours did.
VISIT_KEYS = ["dwell_minute", "arrival_hour", "departure_hour"]


def visit_rejection_model(raw_visits: DataFrame, filtered_visits: DataFrame,
                          test_month: dt.date | str | None = None) -> DataFrame:
    """Score every distinct visit of ``test_month`` (default: the last arrival month) with p_rejected."""
    # One row per visit needs a shuffle of both tables; a reliable checkpoint
    # (in the shared checkpoint folder) keeps the encodings, the fit and the
    # scoring from repeating it.
    examples = visit_examples(raw_visits, filtered_visits).checkpoint()
    month = as_date(test_month) if test_month else last_month(examples, "visit_month")
    train = examples.where(F.col("visit_month") < F.lit(month))
    test = examples.where(F.col("visit_month") == F.lit(month))
    return fit_and_score(train, test, VISIT_KEYS, "visit_id", "p_rejected")


def dwell_baseline(raw_visits: DataFrame, filtered_visits: DataFrame, test_month: dt.date | None = None) -> DataFrame:
    """Each test visit scored by the training rejected share of its whole-minute dwell."""
    examples = visit_examples(raw_visits, filtered_visits)
    month = test_month or last_month(examples, "visit_month")
    train = examples.where(F.col("visit_month") < F.lit(month))
    rates = train.groupBy("dwell_minute").agg(F.avg("label").alias("score"))
    test = examples.where(F.col("visit_month") == F.lit(month))
    return test.join(rates, test["dwell_minute"].eqNullSafe(rates["dwell_minute"]), "left").select(
        "visit_id", F.coalesce("score", F.lit(0.0)).alias("score"), "label"
    )
