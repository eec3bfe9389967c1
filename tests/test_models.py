"""Learned scores: one score per test row, in [0, 1], ranking at least as well as the one-feature baselines."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import data_root
from visitscope.operators import models
from visitscope.sources.tables import Tables


def auc(df, score: str) -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(df.withColumn("label", F.col("label").cast("double")))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_survey_completion_model(spark, folder_name):
    t = Tables(spark, os.path.join(data_root(), folder_name))
    scored = models.survey_completion_model(t.surveys, t.survey_apps)
    baseline = models.loi_baseline(t.surveys, t.survey_apps)
    assert scored.count() == baseline.count() == scored.select("survey_id").distinct().count()
    assert scored.where((F.col("p_complete") < 0) | (F.col("p_complete") > 1) | F.col("p_complete").isNull()).count() == 0
    joined = baseline.join(scored, "survey_id")
    assert auc(joined, "p_complete") >= auc(joined, "score") - 0.01


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_visit_rejection_model(spark, folder_name):
    t = Tables(spark, os.path.join(data_root(), folder_name))
    scored = models.visit_rejection_model(t.raw_visits, t.filtered_visits)
    baseline = models.dwell_baseline(t.raw_visits, t.filtered_visits)
    assert scored.count() == baseline.count() == scored.select("visit_id").distinct().count()
    assert scored.where((F.col("p_rejected") < 0) | (F.col("p_rejected") > 1) | F.col("p_rejected").isNull()).count() == 0
    joined = baseline.join(scored, "visit_id")
    assert auc(joined, "p_rejected") >= auc(joined, "score") - 0.01


def test_out_of_fold_encoding_hides_own_label(spark):
    rows = [(i, "a" if i < 4 else "b", 1 if i % 2 else 0) for i in range(8)]
    train = spark.createDataFrame(rows, "id long, k string, label int")
    test = spark.createDataFrame([(100, "a"), (101, "zzz")], "id long, k string")
    encoded_train, encoded_test = models.encode_keys(train, test, ["k"], "id", folds=8, prior_weight=0.0)
    by_id = {r.id: r._te_k for r in encoded_train.collect()}
    # With one row per fold, each row's encoding is the rate of the other rows of its value.
    assert by_id[0] > by_id[1]
    scored = {r.id: r._te_k for r in encoded_test.collect()}
    assert scored[100] == pytest.approx(0.0, abs=1e-9) and scored[101] == pytest.approx(0.0, abs=1e-9)
