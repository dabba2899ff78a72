"""Queries built on the linear heart-risk score and the BMI rules: the rule
prediction and its evaluation, label draws, the synthetic cohort and the
BMI and clinic summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens import presets
from cardiolens.functions import risk as risk_fn
from cardiolens.functions import rules
from cardiolens.operators import metrics
from cardiolens.operators.synth import generate_cohort as draw_cohort
from cardiolens.plans import preprocessing as prep
from cardiolens.plans import sql_parts as sp
from cardiolens.plans import workspace as ws
from cardiolens.sources.reports import write_report
from cardiolens.sources.tables import read_table

_LEVEL_INPUTS = presets.CATEGORICAL_COLUMNS[1:]
_RISK_INPUTS = ["age", "weight"] + _LEVEL_INPUTS + ["heart_disease"]


def cohort_linear_risk(spark: SparkSession, source: str) -> DataFrame:
    """The linear heart-risk score of every distinct patient record."""
    records = prep.distinct_patients(spark, source, columns=_RISK_INPUTS)
    return risk_fn.with_linear_risk(records).select("record_id", "heart_disease", "risk")


def risk_sql(prefix: str = "") -> str:
    """Reference SQL of the linear risk score over columns named as in the patient table."""
    n = lambda c: f"lower(trim({prefix}{c}))"
    levels = " + ".join(
        f"CASE WHEN {n(c)} = 'high' THEN {w['High']!r}::DOUBLE WHEN {n(c)} = 'medium' THEN {w['Medium']!r}::DOUBLE ELSE 0.0::DOUBLE END"
        for c, w in presets.LEVEL_WEIGHTS.items()
    )
    habits = "".join(
        f" {'+' if w > 0 else '-'} CASE WHEN {n(c)} = 'yes' THEN {abs(w)!r}::DOUBLE ELSE 0.0::DOUBLE END" for c, w in presets.HABIT_WEIGHTS
    )
    present = " AND ".join(f"{prefix}{c} IS NOT NULL" for c in ["age", "weight"] + _LEVEL_INPUTS)
    return (f"CASE WHEN {present} THEN 0.04::DOUBLE * ({prefix}age - 45) + 0.015::DOUBLE * ({prefix}weight - 75) + {levels}{habits} END")


COHORT_LINEAR_RISK_SQL = f"""
SELECT record_id, heart_disease, {risk_sql()} AS risk FROM ({sp.DISTINCT_PATIENTS})"""


def cohort_logistic_labels(spark: SparkSession, source: str, seed: int = presets.DEFAULT_SEED) -> DataFrame:
    """Fresh 0/1 labels drawn from the logistic model on each record's risk,
    seeded per record so the draw is repeatable on any partitioning."""
    scored = cohort_linear_risk(spark, source).where(F.col("risk").isNotNull())
    return scored.select(
        "record_id", "risk", risk_fn.noise_free_probability(F.col("risk")).alias("p"),
        risk_fn.logistic_label(F.col("risk"), seed, F.col("record_id")).alias("label"),
    )



def rule_rows(spark: SparkSession, source: str) -> DataFrame:
    """Distinct records with a label and a risk score, and the rule prediction."""
    records = prep.distinct_patients(spark, source, F.col("heart_disease").isNotNull(), columns=_RISK_INPUTS)
    scored = risk_fn.with_linear_risk(records).select("record_id", "heart_disease", "risk").where(F.col("risk").isNotNull())
    return scored.withColumn("prediction", (F.col("risk") > F.lit(presets.RULE_THRESHOLD)).cast("int"))


_RULE_ROWS_SQL = f"""SELECT record_id, heart_disease, risk, CAST(risk > 1.2::DOUBLE AS INTEGER) AS prediction
FROM ({COHORT_LINEAR_RISK_SQL}) WHERE heart_disease IS NOT NULL AND risk IS NOT NULL"""


def rule_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Share of records whose rule prediction matches the recorded diagnosis."""
    return metrics.accuracy(rule_rows(spark, source), "heart_disease", "prediction")


RULE_ACCURACY_SQL = f"""
SELECT count(*) AS rows, coalesce(sum(CAST(heart_disease = prediction AS BIGINT)), 0) AS correct,
       CASE WHEN count(*) > 0 THEN sum(CAST(heart_disease = prediction AS BIGINT)) / count(*) END AS accuracy
FROM ({_RULE_ROWS_SQL})"""


def rule_confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Counts by recorded diagnosis and rule prediction, zero cells included."""
    cm = metrics.confusion_matrix(rule_rows(spark, source), "heart_disease", "prediction")
    return cm.select(F.col("actual").cast("int"), F.col("predicted").cast("int"), "count")


_CONFUSION_SQL = f"""
WITH r AS ({_RULE_ROWS_SQL}),
c AS (SELECT heart_disease AS v FROM r UNION SELECT prediction FROM r)
SELECT a.v AS actual, p.v AS predicted,
  (SELECT count(*) FROM r WHERE r.heart_disease = a.v AND r.prediction = p.v) AS count
FROM c a, c p"""
RULE_CONFUSION_MATRIX_SQL = _CONFUSION_SQL


def rule_classification_report(spark: SparkSession, source: str) -> DataFrame:
    """Precision, recall, F1 and support per class with accuracy and averages;
    also written as CSV and as 4-decimal fixed-width text."""
    cm = metrics.confusion_matrix(rule_rows(spark, source), "heart_disease", "prediction")
    report = metrics.classification_report(cm)
    write_report(report, f"{ws.workspace(spark, source, 'patients')}/rule_report")
    return report


RULE_CLASSIFICATION_REPORT_SQL = f"""
WITH cm AS ({_CONFUSION_SQL}),
k AS (SELECT actual AS cls,
        (SELECT sum(count) FROM cm x WHERE x.actual = cm.actual) AS support,
        (SELECT sum(count) FROM cm x WHERE x.predicted = cm.actual) AS pred,
        (SELECT sum(count) FROM cm x WHERE x.actual = cm.actual AND x.predicted = cm.actual) AS tp
      FROM cm GROUP BY actual),
s AS (SELECT cls, support, CASE WHEN pred > 0 THEN tp / pred ELSE 0.0 END AS precision,
             CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall, tp FROM k),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM s)
SELECT CAST(cls AS VARCHAR) AS label, precision, recall, f1 AS f1_score, CAST(support AS DOUBLE) AS support FROM f
UNION ALL SELECT 'accuracy', sum(tp) / sum(support), sum(tp) / sum(support), sum(tp) / sum(support), sum(support) FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f"""


def rule_roc_curve(spark: SparkSession, source: str) -> DataFrame:
    """Receiver operating curve of the risk score against the recorded diagnosis."""
    return metrics.roc_curve(rule_rows(spark, source), "heart_disease", "risk")


RULE_ROC_CURVE_SQL = f"""
WITH r AS ({_RULE_ROWS_SQL}),
c AS (SELECT risk AS score, sum(CAST(heart_disease = 1 AS BIGINT)) AS pos, sum(CAST(heart_disease <> 1 AS BIGINT)) AS neg
      FROM r GROUP BY risk),
t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM c),
run AS (SELECT score, pos, neg, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
               lead(pos) OVER (ORDER BY score DESC) AS np, lead(neg) OVER (ORDER BY score DESC) AS nn,
               row_number() OVER (ORDER BY score DESC) AS i FROM c),
kept AS (SELECT score AS threshold, tp, fp FROM run WHERE i = 1 OR np IS NULL OR NOT (pos = np AND neg = nn)
         UNION ALL SELECT 'Infinity'::DOUBLE, 0, 0)
SELECT threshold, CASE WHEN P > 0 AND N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 AND N > 0 THEN tp / P END AS tpr
FROM kept, t"""


def rule_roc_auc(spark: SparkSession, source: str) -> DataFrame:
    """Exact area under the curve of the risk score, with class sizes."""
    return metrics.roc_auc(rule_rows(spark, source), "heart_disease", "risk")


RULE_ROC_AUC_SQL = f"""
WITH r AS ({_RULE_ROWS_SQL}),
c AS (SELECT risk AS score, sum(CAST(heart_disease = 1 AS BIGINT)) AS pos, sum(CAST(heart_disease <> 1 AS BIGINT)) AS neg
      FROM r GROUP BY risk),
run AS (SELECT pos, neg, coalesce(sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above FROM c)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN CAST(sum(CAST(neg AS HUGEINT) * (2 * above + pos)) AS DOUBLE) / (2.0 * sum(pos) * sum(neg)) END AS auc,
       coalesce(sum(pos), 0) AS positives, coalesce(sum(neg), 0) AS negatives
FROM run"""


def binned_roc_auc(spark: SparkSession, source: str, digits: int = 4) -> DataFrame:
    """Approximate AUC of the risk score, rounded to a few decimals."""
    return metrics.binned_roc_auc(rule_rows(spark, source), "heart_disease", "risk", digits=digits)


def generate_cohort(spark: SparkSession, source: str, seed: int = presets.DEFAULT_SEED) -> DataFrame:
    """A synthetic cohort, one patient per distinct record key of the patient
    table, drawn from the project's distributions and label model; written to
    the work folder."""
    keys = read_table(spark, source, "patients").select("record_id").distinct()
    cohort = draw_cohort(keys, "record_id", seed)
    return ws.write_table(cohort, f"{ws.workspace(spark, source, 'patients')}/cohort_seed{seed}")


def _label_sql(seed: int, key: str, risk: str) -> str:
    noise = f"(0.6::DOUBLE * {sp.keyed_normal_sql(seed, 'noise', key)})"
    logit = f"((-1.2::DOUBLE + {risk}) + {noise})"
    return f"CAST({sp.keyed_uniform_sql(seed, 'label', key)} < 1.0::DOUBLE / (1.0::DOUBLE + exp(-{logit})) AS INTEGER)"


def _category_sql(u: str, choices) -> str:
    cases, total = [], 0.0
    for level, p in choices[:-1]:
        total += p
        cases.append(f"WHEN {u} < {total!r}::DOUBLE THEN '{level}'")
    return f"CASE {' '.join(cases)} ELSE '{choices[-1][0]}' END"


def _cohort_sql(seed: int = presets.DEFAULT_SEED) -> str:
    u = lambda tag: sp.keyed_uniform_sql(seed, tag, "row_id")
    cols = [f"CAST(25 + floor(56.0::DOUBLE * {u('age')}) AS INTEGER) AS age",
            f"{_category_sql(u('gender'), presets.COHORT_CATEGORIES['gender'])} AS gender"]
    for name in ("height", "weight"):
        mean, sd, lo, hi = presets.COHORT_NORMALS[name]
        x = f"({mean!r}::DOUBLE + {sd!r}::DOUBLE * {sp.keyed_normal_sql(seed, name, 'row_id')})"
        cols.append(f"round_even(least({hi!r}::DOUBLE, greatest({lo!r}::DOUBLE, {x})) * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS {name}")
    for name in presets.CATEGORICAL_COLUMNS[1:]:
        cols.append(f"{_category_sql(u(name), presets.COHORT_CATEGORIES[name])} AS {name}")
    return f"""
WITH k AS (SELECT DISTINCT record_id AS row_id FROM patients),
d AS (SELECT row_id, {', '.join(cols)} FROM k)
SELECT *, {_label_sql(seed, 'row_id', risk_sql())} AS heart_disease FROM d"""


GENERATE_COHORT_SQL = _cohort_sql()

COHORT_LOGISTIC_LABELS_SQL = f"""
SELECT record_id, risk, 1.0::DOUBLE / (1.0::DOUBLE + exp(1.2::DOUBLE - risk)) AS p,
       {_label_sql(presets.DEFAULT_SEED, 'record_id', 'risk')} AS label
FROM ({COHORT_LINEAR_RISK_SQL}) WHERE risk IS NOT NULL"""


# --- BMI classes and clinic rates ---------------------------------------------

def bmi_status_class(spark: SparkSession, source: str) -> DataFrame:
    """Unrounded BMI, its weight class and meter position per record."""
    records = prep.distinct_patients(spark, source, F.col("height").isNotNull() & F.col("weight").isNotNull())
    bmi = rules.unrounded_bmi(F.col("height"), F.col("weight"))
    return records.select("record_id", bmi.alias("bmi")).select(
        "record_id", "bmi", rules.bmi_status(F.col("bmi")).alias("bmi_status"),
        rules.percent_scale(F.col("bmi"), presets.BMI_FULL_SCALE).alias("bmi_scaled"))


def _bmi_sql(h: str, w: str) -> str:
    return f"({w} / (greatest({h} / 100.0, 0.01) * greatest({h} / 100.0, 0.01)))"


def _bmi_status_sql(b: str) -> str:
    return (f"CASE WHEN {b} < 18.5 THEN 'Underweight' WHEN {b} < 25.0 THEN 'Normal' "
            f"WHEN {b} < 30.0 THEN 'Overweight' ELSE 'Obese' END")


BMI_STATUS_CLASS_SQL = f"""
SELECT record_id, bmi, {_bmi_status_sql('bmi')} AS bmi_status, least(100.0, greatest(0.0, bmi / 40.0 * 100.0)) AS bmi_scaled
FROM (SELECT record_id, {_bmi_sql('height', 'weight')} AS bmi FROM ({sp.DISTINCT_PATIENTS})
      WHERE height IS NOT NULL AND weight IS NOT NULL)"""


def bmi_class_disease_rate(spark: SparkSession, source: str) -> DataFrame:
    """Records per BMI class and the diagnosed share in each."""
    records = prep.distinct_patients(
        spark, source, F.col("height").isNotNull() & F.col("weight").isNotNull() & F.col("heart_disease").isNotNull())
    status = rules.bmi_status(rules.unrounded_bmi(F.col("height"), F.col("weight")))
    return records.groupBy(status.alias("bmi_status")).agg(
        F.count(F.lit(1)).alias("patients"), F.sum((F.col("heart_disease") == 1).cast("long")).alias("positives")
    ).withColumn("rate", F.col("positives") / F.col("patients"))


BMI_CLASS_DISEASE_RATE_SQL = f"""
SELECT {_bmi_status_sql(_bmi_sql('height', 'weight'))} AS bmi_status, count(*) AS patients,
       sum(CAST(heart_disease = 1 AS BIGINT)) AS positives, sum(CAST(heart_disease = 1 AS BIGINT)) / count(*) AS rate
FROM ({sp.DISTINCT_PATIENTS}) WHERE height IS NOT NULL AND weight IS NOT NULL AND heart_disease IS NOT NULL
GROUP BY 1"""


def disease_rate_by_clinic(spark: SparkSession, source: str) -> DataFrame:
    """Diagnosed share of records per clinic, with clinic name and region.

    Counts are aggregated per clinic first (partial aggregation absorbs a
    clinic holding a large share of rows), then joined to the clinic list.
    """
    records = prep.distinct_patients(spark, source, F.col("heart_disease").isNotNull())
    per_clinic = records.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum((F.col("heart_disease") == 1).cast("long")).alias("positives"))
    clinics = read_table(spark, source, "clinics").select("clinic_id", "clinic_name", "region")
    return clinics.join(per_clinic, "clinic_id", "left").select(
        "clinic_id", "clinic_name", "region", F.coalesce(F.col("records"), F.lit(0)).alias("records"),
        F.coalesce(F.col("positives"), F.lit(0)).alias("positives"),
        F.when(F.col("records") > 0, F.col("positives") / F.col("records")).alias("rate"))


DISEASE_RATE_BY_CLINIC_SQL = f"""
WITH r AS (SELECT clinic_id, count(*) AS records, sum(CAST(heart_disease = 1 AS BIGINT)) AS positives
           FROM ({sp.DISTINCT_PATIENTS}) WHERE heart_disease IS NOT NULL GROUP BY clinic_id)
SELECT c.clinic_id, c.clinic_name, c.region, coalesce(r.records, 0) AS records, coalesce(r.positives, 0) AS positives,
       CASE WHEN r.records > 0 THEN r.positives / r.records END AS rate
FROM clinics c LEFT JOIN r ON c.clinic_id = r.clinic_id"""
