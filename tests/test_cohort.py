"""The synthetic cohort and the logistic label draw follow their distributions."""

import math

import numpy as np
from pyspark.sql import functions as F

from cardiolens import presets
from cardiolens.operators.synth import generate_cohort
from cardiolens.plans import rules


def test_cohort_distributions_and_repeatability(spark):
    keys = spark.range(20000).withColumnRenamed("id", "key")
    cohort = generate_cohort(keys, "key").cache()
    n = cohort.count()
    assert n == 20000 and cohort.select("row_id").distinct().count() == n
    for column, levels in presets.COHORT_CATEGORIES.items():
        counts = {r[0]: r[1] for r in cohort.groupBy(column).count().collect()}
        for level, p in levels:
            se = math.sqrt(p * (1 - p) / n)
            assert abs(counts.get(level, 0) / n - p) <= 4 * se, (column, level)
    ages = cohort.agg(F.min("age"), F.max("age"), F.avg("age")).first()
    assert ages[0] == 25 and ages[1] == 80 and abs(ages[2] - 52.5) < 0.01 * 52.5
    h = cohort.agg(F.min("height"), F.max("height"), F.avg("height")).first()
    assert h[0] >= 145 and h[1] <= 200 and abs(h[2] - 168) < 0.01 * 168
    assert cohort.where(F.expr("height * 10 != rint(height * 10)")).count() == 0
    again = generate_cohort(keys.repartition(9).orderBy(F.rand(4)), "key")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, cohort.collect()))


def test_label_share_follows_the_model(spark):
    keys = spark.range(20000).withColumnRenamed("id", "key")
    cohort = generate_cohort(keys, "key").toPandas()
    risk = (0.04 * (cohort.age - 45) + 0.015 * (cohort.weight - 75)
            + cohort.cholesterol.map({"High": 0.7, "Medium": 0.35}).fillna(0)
            + cohort.glucose.map({"High": 0.55, "Medium": 0.25}).fillna(0)
            + cohort.blood_sugar.map({"High": 0.65, "Medium": 0.3}).fillna(0)
            + 0.45 * (cohort.smoking == "Yes") + 0.25 * (cohort.drinking == "Yes")
            - 0.22 * (cohort.yoga == "Yes") - 0.3 * (cohort.exercise == "Yes") - 0.2 * (cohort.gym == "Yes"))
    x, w = np.polynomial.hermite.hermgauss(40)
    q = np.array([np.sum(w / (1 + np.exp(-(-1.2 + r + 0.6 * math.sqrt(2) * x)))) / math.sqrt(math.pi) for r in risk])
    share, expected = cohort.heart_disease.mean(), q.mean()
    assert abs(share - expected) <= 4 * math.sqrt(expected * (1 - expected) / len(q))


def test_logistic_labels_are_calibrated(spark, data_dir):
    labels = rules.cohort_logistic_labels(spark, f"{data_dir}/sf0.01").toPandas()
    # exp may differ in the last bit between math libraries
    assert np.allclose(labels.p, 1 / (1 + np.exp(1.2 - labels.risk)), rtol=1e-14, atol=0)
    x, w = np.polynomial.hermite.hermgauss(40)
    q = np.array([np.sum(w / (1 + np.exp(-(-1.2 + r + 0.6 * math.sqrt(2) * x)))) / math.sqrt(math.pi) for r in labels.risk])
    bins = np.minimum((q * 10).astype(int), 9)
    for b in range(10):
        sel = bins == b
        m = int(sel.sum())
        if m == 0:
            continue
        Q = q[sel].mean()
        assert abs(labels.label[sel].mean() - Q) <= 4 * math.sqrt(Q * (1 - Q) / m) + 0.002
    again = rules.cohort_logistic_labels(spark, f"{data_dir}/sf0.01").toPandas()
    assert sorted(zip(again.record_id, again.label)) == sorted(zip(labels.record_id, labels.label))
