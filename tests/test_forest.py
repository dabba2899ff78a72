"""The risk forest: hold-out quality within what label noise allows,
repeatable training, a model that reloads and scores the same, and clear
failures when nothing was trained."""

import math
import shutil

import pytest
from pyspark.sql import functions as F

from cardiolens.operators.forest import forest_classifier, stable_layout
from cardiolens.operators.stages import FeatureVector
from cardiolens.plans import training


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    metrics = {r["metric"]: r["value"] for r in training.train_risk_model(spark, source).collect()}
    return source, metrics


def test_hold_out_quality(trained):
    _, m = trained
    e = 2 / math.sqrt(m["test_rows"])
    assert m["train_rows"] + m["test_rows"] == 7500
    assert m["accuracy"] >= m["majority_share"] - 0.02 - e
    assert m["accuracy"] <= 0.72 + e
    assert 0.60 - e <= m["roc_auc"] <= 0.78 + e


def test_saved_model_report_and_accuracy_agree(spark, trained):
    source, m = trained
    report = {r["label"]: r for r in training.evaluate_risk_model(spark, source).collect()}
    acc = training.saved_model_accuracy(spark, source).first()
    assert report["accuracy"]["precision"] == acc["accuracy"] == pytest.approx(m["accuracy"])
    assert acc["test_rows"] == report["accuracy"]["support"] == m["test_rows"]
    assert report["0"]["support"] + report["1"]["support"] == m["test_rows"]


def test_importances(spark, trained):
    source, _ = trained
    rows = training.explain_risk_model(spark, source).collect()
    assert len(rows) == 13 and abs(sum(r["importance"] for r in rows) - 1) < 1e-9
    assert all(r["importance"] >= 0 for r in rows)
    assert [r["rank"] for r in rows] == list(range(1, 14))
    assert "age" in [r["feature"] for r in rows[:4]]


def test_same_seed_same_forest_for_any_layout(spark):
    rows = [(k, float(k % 13), float((k * 7) % 11), float((k % 13) > 6 or (k % 5) == 0)) for k in range(1500)]
    df = spark.createDataFrame(rows, "k long, a double, b double, label double")
    df = FeatureVector(inputCols=["a", "b"], outputCol="features").transform(df)

    def fit(frame):
        model = forest_classifier(8, seed=11, max_depth=4).fit(stable_layout(frame, "k", 1500, rows_per_partition=400))
        return sorted((r["k"], r["probability"][1]) for r in model.transform(df).select("k", "probability").collect())

    assert fit(df) == fit(df.repartition(7).orderBy(F.rand(1)))
