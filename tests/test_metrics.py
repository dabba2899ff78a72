"""Evaluation metrics against golden values and brute-force versions."""

import random

import pytest
from pyspark.sql import functions as F

from cardiolens.operators import metrics


def _golden_rows():
    return [(0, 0)] * 73 + [(0, 1)] * 34 + [(1, 0)] * 54 + [(1, 1)] * 39


def test_golden_report(spark):
    df = spark.createDataFrame(_golden_rows(), "y int, p int")
    cm = metrics.confusion_matrix(df, "y", "p")
    assert sorted(tuple(r) for r in cm.collect()) == [(0, 0, 73), (0, 1, 34), (1, 0, 54), (1, 1, 39)]
    report = {r["label"]: r for r in metrics.classification_report(cm).collect()}
    assert report["accuracy"]["precision"] == pytest.approx(0.56) and report["accuracy"]["support"] == 200
    assert report["0"]["precision"] == pytest.approx(0.5748, abs=5e-5)
    assert report["0"]["recall"] == pytest.approx(0.6822, abs=5e-5)
    assert report["1"]["f1_score"] == pytest.approx(0.4699, abs=5e-5)
    assert report["macro avg"]["f1_score"] == pytest.approx(0.5469, abs=5e-5)
    assert report["weighted avg"]["precision"] == pytest.approx(0.5559, abs=5e-5)
    assert list(report) == ["0", "1", "accuracy", "macro avg", "weighted avg"]


def test_zero_cells_and_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "y int, p int")
    cm = {(r[0], r[1]): r[2] for r in metrics.confusion_matrix(df, "y", "p").collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 0}
    report = {r["label"]: r for r in metrics.classification_report(metrics.confusion_matrix(df, "y", "p")).collect()}
    assert report["1"]["precision"] == 0.0 and report["1"]["f1_score"] == 0.0


def test_golden_auc(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first()["auc"] == 0.75
    tied = spark.createDataFrame([(0, 0.5), (1, 0.5), (1, 0.5)], "y int, s double")
    assert metrics.roc_auc(tied, "y", "s").first()["auc"] == 0.5
    one_class = spark.createDataFrame([(1, 0.5), (1, 0.2)], "y int, s double")
    assert metrics.roc_auc(one_class, "y", "s").first()["auc"] is None


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y != 1]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def _brute_roc(rows):
    scores = sorted({s for _, s in rows}, reverse=True)
    P = sum(1 for y, _ in rows if y == 1)
    N = len(rows) - P
    pts = []
    for t in scores:
        tp = sum(1 for y, s in rows if s >= t and y == 1)
        fp = sum(1 for y, s in rows if s >= t and y != 1)
        pts.append((t, tp, fp))
    keep = [pts[0]]
    for i in range(1, len(pts) - 1):
        d2tp = (pts[i + 1][1] - pts[i][1]) - (pts[i][1] - pts[i - 1][1])
        d2fp = (pts[i + 1][2] - pts[i][2]) - (pts[i][2] - pts[i - 1][2])
        if d2tp != 0 or d2fp != 0:
            keep.append(pts[i])
    if len(pts) > 1:
        keep.append(pts[-1])
    return [(float("inf"), 0.0, 0.0)] + [(t, fp / N, tp / P) for t, tp, fp in keep]


def test_roc_and_auc_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.random() < 0.4 + 0.02 * (k % 10), round(rng.gauss(0, 1) + 0.1 * (k % 10), 1)) for k in range(1500)]
    rows = [(int(y), s) for y, s in rows]
    df = spark.createDataFrame(rows, "y int, s double").repartition(5)
    assert metrics.roc_auc(df, "y", "s").first()["auc"] == pytest.approx(_brute_auc(rows), abs=1e-12)
    curve = sorted((r["threshold"], r["fpr"], r["tpr"]) for r in metrics.roc_curve(df, "y", "s").collect())
    want = sorted(_brute_roc(rows))
    assert len(curve) == len(want)
    for got_point, want_point in zip(curve, want):
        assert got_point == pytest.approx(want_point)


def test_binned_auc_is_close(spark):
    rng = random.Random(5)
    rows = [(int(rng.random() < 0.5), rng.gauss(0, 1)) for _ in range(4000)]
    rows = [(y, s + 0.6 * y) for y, s in rows]
    df = spark.createDataFrame(rows, "y int, s double")
    approx = metrics.binned_roc_auc(df, "y", "s", digits=2).first()
    fine = metrics.binned_roc_auc(df, "y", "s").first()
    assert abs(fine["auc"] - _brute_auc(rows)) < 1e-4
    assert abs(approx["auc"] - _brute_auc(rows)) < 0.005
    assert approx["positives"] == sum(y for y, _ in rows)


def test_binned_auc_of_small_scores(spark):
    rows = [(int(i % 3 == 0), (i + 40 * (i % 3 == 0)) * 1e-8) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "y int, s double")
    assert metrics.binned_roc_auc(df, "y", "s").first()["auc"] == pytest.approx(_brute_auc(rows))


def test_accuracy(spark):
    df = spark.createDataFrame([(1, 1), (0, 1), (1, 1)], "y int, p int")
    row = metrics.accuracy(df, "y", "p").first()
    assert (row["rows"], row["correct"]) == (3, 2) and row["accuracy"] == pytest.approx(2 / 3)
    empty = metrics.accuracy(df.where(F.lit(False)), "y", "p").first()
    assert empty["rows"] == 0 and empty["accuracy"] is None


def test_report_of_fractional_and_many_classes(spark):
    rows = spark.createDataFrame([(0.0, 0.5), (0.5, 0.5), (0.5, 0.0)], "y double, p double")
    labels = [r["label"] for r in metrics.classification_report(metrics.confusion_matrix(rows, "y", "p")).collect()]
    assert labels == ["0", "0.5", "accuracy", "macro avg", "weighted avg"]
    many = spark.range(3000).selectExpr("id % 1500 AS y", "id % 1500 AS p")
    matrix = metrics.confusion_matrix(many, "y", "p")
    assert matrix.count() == 1500**2 and matrix.where("count > 0").count() == 1500
    assert metrics.classification_report(matrix).where("f1_score = 1").count() == 1503


def test_areas_of_groups_over_many_range_partitions(spark):
    rng = random.Random(6)
    rows = [(rng.choice("abc"), rng.randint(0, 1), round(rng.random(), rng.choice([1, 6]))) for _ in range(3000)] + [("one class", 1, 0.5)]
    df = spark.createDataFrame(rows, "g string, y int, s double")
    counts = metrics.score_counts(df, "y", "s", by=["g"])
    for size in (100, 1_000_000):
        found = {r["g"]: r["auc"] for r in metrics.auc_from_ranked(metrics.running_counts_from_top(counts, ["g"], size), ["g"]).collect()}
        assert found.pop("one class") is None
        assert found == {g: pytest.approx(_brute_auc([(y, s) for own, y, s in rows if own == g])) for g in "abc"}
    running = metrics.running_counts_from_top(metrics.score_counts(df, "y", "s"), scores_per_bucket=150)
    assert {(r["tp"], r["fp"]) for r in running.collect()} == {
        (sum(y for _, y, s in rows if s >= t), sum(1 - y for _, y, s in rows if s >= t)) for t in {s for *_, s in rows}}
