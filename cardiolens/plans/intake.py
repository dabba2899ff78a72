"""Queries over risk-calculator submissions: blood pressure classes, form
validation, the calculator's rule chain and per-clinic summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolens import presets
from cardiolens.functions import risk as risk_fn
from cardiolens.functions import rules
from cardiolens.functions.rounding import round_nearest_half_even
from cardiolens.operators.validate import intake_input_columns
from cardiolens.operators.validate import intake_model_inputs as to_model_inputs
from cardiolens.operators.validate import validate_forms
from cardiolens.plans import sql_parts as sp
from cardiolens.plans.rules import risk_sql
from cardiolens.plans import workspace as ws
from cardiolens.sources.tables import distinct_by_key, read_table

RULE_COLUMNS = ["form_id", "clinic_id", "p", "prediction", "probability", "confidence", "bp_status", "overall_level",
                "combined_probability", "bmi", "bmi_status", "bmi_scaled"]


def distinct_forms(spark: SparkSession, source: str, where: Column | None = None, columns=None) -> DataFrame:
    """Forms once per form_id. Repeats are exact copies, so a row filter may
    run before the deduplication, where it reaches the Parquet scan."""
    forms = read_table(spark, source, "intake_forms")
    return distinct_by_key(forms if where is None else forms.where(where), "form_id", columns)


FORM_FIELDS = ["clinic_id", "age", "systolic_bp", "diastolic_bp", "height", "weight", "gender", "blood_sugar",
               "smoking_drinking", "glucose", "cholesterol"]


def _both_pressures() -> Column:
    return F.col("systolic_bp").isNotNull() & F.col("diastolic_bp").isNotNull()


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def with_bp_class(df: DataFrame) -> DataFrame:
    s, d = F.col("systolic_bp"), F.col("diastolic_bp")
    return df.withColumns({"bp_status": rules.bp_status(s, d), "severity": rules.bp_severity(s, d)}).withColumn(
        "adjustment", rules.bp_adjustment(F.col("bp_status")))


def blood_pressure_class(spark: SparkSession, source: str) -> DataFrame:
    """Five-way blood pressure class, severity and risk adjustment per form."""
    forms = distinct_forms(spark, source, _both_pressures())
    return with_bp_class(forms).select("form_id", "systolic_bp", "diastolic_bp", "bp_status", "severity", "adjustment")


def _bp_sql(s: str, d: str, index: int) -> str:
    classes = [presets.BP_CRISIS, presets.BP_STAGE2, presets.BP_STAGE1, presets.BP_ELEVATED, presets.BP_NORMAL]
    v = lambda cls: f"'{cls[index]}'" if index < 2 else f"{cls[index]!r}::DOUBLE"
    return (f"CASE WHEN {s} > 180 OR {d} > 120 THEN {v(classes[0])} WHEN {s} >= 140 OR {d} >= 90 THEN {v(classes[1])} "
            f"WHEN {s} >= 130 OR {d} >= 80 THEN {v(classes[2])} WHEN {s} >= 120 AND {d} < 80 THEN {v(classes[3])} "
            f"ELSE {v(classes[4])} END")


BLOOD_PRESSURE_CLASS_SQL = f"""
SELECT form_id, systolic_bp, diastolic_bp, {_bp_sql('systolic_bp', 'diastolic_bp', 0)} AS bp_status,
       {_bp_sql('systolic_bp', 'diastolic_bp', 1)} AS severity, {_bp_sql('systolic_bp', 'diastolic_bp', 2)} AS adjustment
FROM (SELECT DISTINCT * FROM intake_forms) WHERE systolic_bp IS NOT NULL AND diastolic_bp IS NOT NULL"""


def blood_pressure_advice(spark: SparkSession, source: str) -> DataFrame:
    """The advice for each blood pressure class, and the distinct submissions that receive it."""
    classes = [presets.BP_CRISIS, presets.BP_STAGE2, presets.BP_STAGE1, presets.BP_ELEVATED, presets.BP_NORMAL]
    table = spark.createDataFrame([(name, severity, presets.BP_ADVICE[name]) for name, severity, _ in classes],
                                  "bp_status string, severity string, advice string")
    counts = blood_pressure_class(spark, source).groupBy("bp_status").agg(F.count(F.lit(1)).alias("forms"))
    return table.join(counts, "bp_status", "left").select(
        "bp_status", "severity", "advice", F.coalesce("forms", F.lit(0)).cast("long").alias("forms"))


def intake_model_inputs(spark: SparkSession, source: str) -> DataFrame:
    """The twelve model inputs of every distinct submission."""
    return to_model_inputs(distinct_forms(spark, source))


INTAKE_MODEL_INPUTS_SQL = """
SELECT form_id, CAST(age AS DOUBLE) AS age, gender, height, weight,
  CASE cholesterol WHEN 'Normal' THEN 'Medium' WHEN 'Low' THEN 'Low' WHEN 'High' THEN 'High' END AS cholesterol,
  CASE glucose WHEN 'Normal' THEN 'Medium' WHEN 'Low' THEN 'Low' WHEN 'High' THEN 'High' END AS glucose,
  CASE blood_sugar WHEN 'Normal' THEN 'Medium' WHEN 'Low' THEN 'Low' WHEN 'High' THEN 'High' END AS blood_sugar,
  smoking_drinking AS smoking, smoking_drinking AS drinking, 'No' AS yoga, 'No' AS exercise, 'No' AS gym
FROM (SELECT DISTINCT * FROM intake_forms)"""


def validate_intake_forms(spark: SparkSession, source: str) -> DataFrame:
    """Check each submission against the form's rule set; forms are written
    with their errors, invalid ones to a partition of their own."""
    checked = validate_forms(distinct_forms(spark, source, columns="*"))
    valid, invalid = ws.write_checked(checked, f"{ws.workspace(spark, source, 'intake_forms')}/checked_forms")
    return valid.union(invalid).select("form_id", "clinic_id", "is_valid", "errors")


def _form_checks_sql() -> str:
    order = ["age", "systolic_bp", "diastolic_bp", "height", "weight", "gender", "blood_sugar", "smoking_drinking",
             "glucose", "cholesterol"]
    parts = []
    for c in order:
        if c in presets.FORM_RANGES:
            lo, hi = presets.FORM_RANGES[c]
            cond = f"{c} IS NULL OR NOT ({c} BETWEEN {lo} AND {hi})"
        else:
            choices = ", ".join(f"'{v}'" for v in presets.FORM_CHOICES[c])
            cond = f"{c} IS NULL OR {c} NOT IN ({choices})"
        parts.append(f"CASE WHEN {cond} THEN '{c}' END")
    return f"list_filter([{', '.join(parts)}], lambda x: x IS NOT NULL)"


VALIDATE_INTAKE_FORMS_SQL = f"""
SELECT form_id, clinic_id, len(errors) = 0 AS is_valid, errors
FROM (SELECT form_id, clinic_id, {_form_checks_sql()} AS errors FROM (SELECT DISTINCT * FROM intake_forms))"""


def apply_rule_chain(inputs: DataFrame, p: Column, prediction: Column, height: str = "height",
                     weight: str = "weight") -> DataFrame:
    """The calculator's rules after the model: low-marker penalty,
    confidence, blood pressure class and adjustment, combined level, BMI."""
    markers = [F.col("form_cholesterol"), F.col("form_glucose"), F.col("form_blood_sugar")]
    staged = inputs.withColumns({"p": p, "prediction": prediction})
    staged = staged.withColumn("probability", rules.low_marker_penalty(F.col("p"), rules.low_marker_count(markers)))
    staged = staged.withColumns({
        "confidence": rules.confidence(F.col("probability"), F.col("prediction")),
        "bp_status": rules.bp_status(F.col("systolic_bp"), F.col("diastolic_bp")),
        "bmi": rules.unrounded_bmi(F.col(height), F.col(weight)),
    })
    staged = staged.withColumn("combined_probability", rules.combined_probability(F.col("probability"), F.col("bp_status")))
    return staged.withColumns({
        "overall_level": rules.risk_level(F.col("combined_probability")),
        "bmi_status": rules.bmi_status(F.col("bmi")),
        "bmi_scaled": rules.percent_scale(F.col("bmi"), presets.BMI_FULL_SCALE),
    })


def valid_form_inputs(forms: DataFrame) -> DataFrame:
    """Valid forms with their model inputs next to the form fields the rules
    read; one projection, no shuffle."""
    valid = validate_forms(forms).where(F.col("is_valid"))
    return valid.select(
        "form_id", "clinic_id", "systolic_bp", "diastolic_bp",
        F.col("cholesterol").alias("form_cholesterol"), F.col("glucose").alias("form_glucose"),
        F.col("blood_sugar").alias("form_blood_sugar"),
        *[v.alias(k) for k, v in intake_input_columns().items()])


def rule_risk(forms: DataFrame) -> DataFrame:
    """Rule chain over valid forms with the noise-free label model standing in
    for the forest: p = sigmoid(risk - 1.2) rounded to 4 decimals."""
    inputs = risk_fn.with_linear_risk(valid_form_inputs(forms))
    staged = inputs.withColumn("_p_raw", risk_fn.noise_free_probability(F.col("risk")))
    staged = staged.withColumn("_p", round_nearest_half_even(F.col("_p_raw"), 4))
    prediction = F.when(F.col("_p").isNotNull(), (F.col("_p") > F.lit(0.5)).cast("int"))
    chained = apply_rule_chain(staged, F.col("_p"), prediction)
    return chained.select(*RULE_COLUMNS)


def intake_rule_risk(spark: SparkSession, source: str) -> DataFrame:
    """The calculator's risk rules for every valid intake form."""
    return rule_risk(distinct_forms(spark, source, columns=FORM_FIELDS))


def bp_status_by_clinic_day(spark: SparkSession, source: str) -> DataFrame:
    """Daily submissions per clinic and blood pressure class (UTC day of submission)."""
    forms = distinct_forms(spark, source, _both_pressures())
    return forms.groupBy(
        "clinic_id", utc_day(F.col("submitted_at")).alias("day"),
        rules.bp_status(F.col("systolic_bp"), F.col("diastolic_bp")).alias("bp_status"),
    ).agg(F.count(F.lit(1)).alias("forms"))


BP_STATUS_BY_CLINIC_DAY_SQL = f"""
SELECT clinic_id, CAST(timezone('UTC', submitted_at) AS DATE) AS day, {_bp_sql('systolic_bp', 'diastolic_bp', 0)} AS bp_status,
       count(*) AS forms
FROM (SELECT DISTINCT * FROM intake_forms) WHERE systolic_bp IS NOT NULL AND diastolic_bp IS NOT NULL
GROUP BY 1, 2, 3"""


def risk_level_by_clinic(spark: SparkSession, source: str) -> DataFrame:
    """Spread of valid submissions over overall risk levels per clinic."""
    scored = intake_rule_risk(spark, source)
    # Summing values fixed to 10 decimals is exact, so the mean does not depend on the
    # order in which partitions add their rows.
    exact = F.col("combined_probability").cast("decimal(38,10)")
    per_level = scored.groupBy("clinic_id", "overall_level").agg(
        F.count(F.lit(1)).alias("forms"), F.sum(exact).alias("_total")
    ).withColumn("mean_combined", F.col("_total").cast("double") / F.col("forms")).drop("_total")
    # One row per clinic and level present: a small table, so a per-clinic window over it is cheap.
    share = F.col("forms") / F.sum("forms").over(Window.partitionBy("clinic_id"))
    clinics = read_table(spark, source, "clinics").select("clinic_id", "clinic_name")
    return per_level.withColumn("share", share).join(clinics, "clinic_id", "left").select(
        "clinic_id", "clinic_name", "overall_level", "forms", "mean_combined", "share")


def _rule_chain_sql(p: str, prediction: str) -> str:
    """Rule columns after the model, over a relation with p and prediction columns."""
    low = " + ".join(f"CAST(form_{c} = 'Low' AS INTEGER)" for c in ["cholesterol", "glucose", "blood_sugar"])
    status = _bp_sql("systolic_bp", "diastolic_bp", 0)
    adjustment = _bp_sql("systolic_bp", "diastolic_bp", 2)
    bmi = "(weight / (greatest(height / 100.0::DOUBLE, 0.01::DOUBLE) * greatest(height / 100.0::DOUBLE, 0.01::DOUBLE)))"
    return f"""
s1 AS (SELECT *, least(1.0::DOUBLE, {p} + least(0.04::DOUBLE, 0.02::DOUBLE * ({low}))) AS probability,
              {status} AS bp_status, {adjustment} AS adjustment, {bmi} AS bmi FROM scored),
s2 AS (SELECT *, CASE WHEN {prediction} = 1 THEN probability ELSE 1.0::DOUBLE - probability END AS confidence,
              least(1.0::DOUBLE, probability + adjustment) AS combined_probability FROM s1)
SELECT form_id, clinic_id, {p} AS p, {prediction} AS prediction, probability, confidence, bp_status,
  CASE WHEN combined_probability < 0.30::DOUBLE THEN 'Low' WHEN combined_probability < 0.50::DOUBLE THEN 'Moderate' ELSE 'High' END AS overall_level,
  combined_probability, bmi,
  CASE WHEN bmi < 18.5::DOUBLE THEN 'Underweight' WHEN bmi < 25.0::DOUBLE THEN 'Normal' WHEN bmi < 30.0::DOUBLE THEN 'Overweight' ELSE 'Obese' END AS bmi_status,
  least(100.0::DOUBLE, greatest(0.0::DOUBLE, bmi / 40.0::DOUBLE * 100.0::DOUBLE)) AS bmi_scaled
FROM s2"""


def _intake_rule_risk_sql() -> str:
    level = lambda c: f"CASE {c} WHEN 'Normal' THEN 'Medium' WHEN 'Low' THEN 'Low' WHEN 'High' THEN 'High' END"
    p = sp.round_nearest_sql("1.0::DOUBLE / (1.0::DOUBLE + exp(1.2::DOUBLE - risk))", 4)
    return f"""
WITH f AS (SELECT DISTINCT * FROM intake_forms),
v AS (SELECT * FROM f WHERE len({_form_checks_sql()}) = 0),
i AS (SELECT form_id, clinic_id, systolic_bp, diastolic_bp, cholesterol AS form_cholesterol, glucose AS form_glucose,
             blood_sugar AS form_blood_sugar, CAST(age AS DOUBLE) AS age, gender, height, weight,
             {level('cholesterol')} AS cholesterol, {level('glucose')} AS glucose, {level('blood_sugar')} AS blood_sugar,
             smoking_drinking AS smoking, smoking_drinking AS drinking, 'No' AS yoga, 'No' AS exercise, 'No' AS gym FROM v),
r AS (SELECT *, {risk_sql()} AS risk FROM i),
scored AS (SELECT *, {p} AS p_rounded FROM r),
{_rule_chain_sql('p_rounded', 'CAST(p_rounded > 0.5::DOUBLE AS INTEGER)')}"""


INTAKE_RULE_RISK_SQL = _intake_rule_risk_sql()

RISK_LEVEL_BY_CLINIC_SQL = f"""
WITH r AS ({INTAKE_RULE_RISK_SQL}),
g AS (SELECT clinic_id, overall_level, count(*) AS forms,
             CAST(sum(CAST(combined_probability AS DECIMAL(38, 10))) AS DOUBLE) / count(*) AS mean_combined
      FROM r GROUP BY 1, 2)
SELECT g.clinic_id, c.clinic_name, g.overall_level, g.forms, g.mean_combined,
       g.forms / sum(g.forms) OVER (PARTITION BY g.clinic_id) AS share
FROM g LEFT JOIN clinics c ON g.clinic_id = c.clinic_id"""

STREAM_INTAKE_BP_COUNTS_SQL = f"""
WITH f AS (SELECT *, date_trunc('hour', timezone('UTC', submitted_at)) AS window_start
           FROM (SELECT DISTINCT * FROM intake_forms) WHERE systolic_bp IS NOT NULL AND diastolic_bp IS NOT NULL)
SELECT window_start, clinic_id, {_bp_sql('systolic_bp', 'diastolic_bp', 0)} AS bp_status, count(*) AS forms
FROM f WHERE timezone('UTC', received_at) <= window_start + INTERVAL 7 HOUR
GROUP BY 1, 2, 3"""
