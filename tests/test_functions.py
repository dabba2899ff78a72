"""Column functions: rounding, rules, parsing and the risk score."""

import math

import pytest
from pyspark.sql import functions as F

from cardiolens.functions import risk, rules, text
from cardiolens.functions.rounding import round_nearest_half_even, round_scaled_half_even


def _values(spark, column, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(column).collect()]


def test_scaled_rounding_follows_the_double_product(spark):
    got = _values(spark, round_scaled_half_even(F.col("x"), 2), [(2.675,), (0.125,), (1.005,), (None,)], "x double")
    # 2.675 * 100 is exactly 267.5 in double, so half-to-even gives 268.
    assert got == [2.68, 0.12, 1.0, None]


def test_nearest_rounding_uses_the_exact_binary_value(spark):
    xs = [2.675, 0.125, 0.375, 1.005, 0.5, 12.345, -2.675, 28.374999999999996, 0.49999999999999994]
    got = _values(spark, round_nearest_half_even(F.col("x"), 2), [(x,) for x in xs], "x double")
    assert got == [round(x, 2) for x in xs]
    four = _values(spark, round_nearest_half_even(F.col("x"), 4), [(x,) for x in xs], "x double")
    assert four == [round(x, 4) for x in xs]


def test_nearest_rounding_matches_python_on_many_values(spark):
    import random
    rng = random.Random(7)
    xs = [rng.uniform(0, 60) for _ in range(3000)] + [k / 1000 for k in range(0, 3000)] + [k / 8 for k in range(200)]
    got = _values(spark, round_nearest_half_even(F.col("x"), 2), [(x,) for x in xs], "x double")
    assert got == [round(x, 2) for x in xs]


@pytest.mark.parametrize("s,d,status", [
    (119, 79, "Normal"), (120, 79, "Elevated"), (129, 79, "Elevated"), (120, 80, "High Blood Pressure (Stage 1)"),
    (130, 79, "High Blood Pressure (Stage 1)"), (139, 89, "High Blood Pressure (Stage 1)"),
    (140, 70, "High Blood Pressure (Stage 2)"), (110, 90, "High Blood Pressure (Stage 2)"),
    (180, 120, "High Blood Pressure (Stage 2)"), (181, 70, "Hypertensive Crisis"), (110, 121, "Hypertensive Crisis"),
    (None, 80, None),
])
def test_blood_pressure_class(spark, s, d, status):
    got = _values(spark, rules.bp_status(F.col("s"), F.col("d")), [(s, d)], "s int, d int")
    assert got == [status]


def test_low_marker_penalty_and_confidence(spark):
    rows = [(0.5, 0), (0.5, 1), (0.5, 2), (0.5, 3), (0.99, 2), (None, 2)]
    got = _values(spark, rules.low_marker_penalty(F.col("p"), F.col("n")), rows, "p double, n int")
    assert got == [0.5, 0.52, 0.54, 0.54, 1.0, None]
    conf = _values(spark, rules.confidence(F.col("p"), F.col("k")), [(0.53, 0), (0.53, 1), (None, 1)], "p double, k int")
    assert conf[0] == pytest.approx(0.47) and conf[1] == 0.53 and conf[2] is None


def test_combined_risk_levels(spark):
    rows = [(0.29, "Normal"), (0.30, "Normal"), (0.50, "Normal"), (0.9, "Hypertensive Crisis"),
            (0.2, "unknown"), (0.41 + 0.04, "Elevated"), (None, "Normal")]
    df = spark.createDataFrame(rows, "p double, s string").select(
        rules.combined_probability(F.col("p"), F.col("s")).alias("c"))
    df = df.select("c", rules.risk_level(F.col("c")).alias("level"))
    got = [tuple(r) for r in df.collect()]
    assert [g[1] for g in got] == ["Low", "Moderate", "High", "High", "Low", "Moderate", None]
    assert got[3][0] == 1.0
    assert got[5][0] == 0.49999999999999994


def test_bmi_class_boundaries(spark):
    rows = [(200.0, 73.9), (200.0, 74.0), (200.0, 100.0), (200.0, 120.0), (0.0, 50.0), (1.7, 60.0)]
    df = spark.createDataFrame(rows, "h double, w double").select(rules.unrounded_bmi(F.col("h"), F.col("w")).alias("b"))
    got = [r[0] for r in df.select(rules.bmi_status(F.col("b"))).collect()]
    assert got == ["Underweight", "Normal", "Overweight", "Obese", "Obese", "Obese"]
    scaled = [r[0] for r in df.select(rules.percent_scale(F.col("b"), 40.0)).collect()]
    assert scaled[1] == pytest.approx(18.5 / 40 * 100) and scaled[4] == 100.0


def test_form_defaults_give_stage1_and_normal_bmi(spark):
    df = spark.createDataFrame([(120, 80, 170.0, 60.0)], "s int, d int, h double, w double")
    row = df.select(rules.bp_status(F.col("s"), F.col("d")), rules.unrounded_bmi(F.col("h"), F.col("w"))).first()
    assert row[0] == "High Blood Pressure (Stage 1)" and round(row[1], 2) == 20.76


def test_training_and_scoring_bmi(spark):
    df = spark.createDataFrame([(170.0, 82.0), (0.0, 80.0), (None, 80.0), (-5.0, 80.0)], "h double, w double")
    train = [r[0] for r in df.select(rules.training_bmi(F.col("h"), F.col("w"))).collect()]
    score = [r[0] for r in df.select(rules.scoring_bmi(F.col("h"), F.col("w"))).collect()]
    assert train[0] == 28.37 and score[0] == 28.37
    assert train[1:] == [None, None, None] and score[1:] == [None, None, None]


@pytest.mark.parametrize("field,raw,expected", [
    ("gender", " M ", "Male"), ("gender", "female", "Female"), ("gender", "Man", None), ("gender", None, None),
    ("cholesterol", "normal", "Medium"), ("cholesterol", "MED", "Medium"), ("cholesterol", " Low ", "Low"),
    ("cholesterol", "Very High", None), ("smoking", "True", "Yes"), ("smoking", "1", "Yes"), ("smoking", "n", "No"),
    ("smoking", "1.0", None), ("smoking", "maybe", None), ("smoking", " yes\t", "Yes"),
])
def test_canonical_levels(spark, field, raw, expected):
    from cardiolens import presets
    got = _values(spark, text.canonical_level(F.col("v"), presets.synonyms_for(field)), [(raw,)], "v string")
    assert got == [expected]


@pytest.mark.parametrize("raw,expected", [
    (" 61 ", 61.0), ("54.0", 54.0), ("-1", -1.0), ("+2.5e1", 25.0), (".5", 0.5), ("1.", 1.0),
    ("170.4 cm", None), ("nan", None), ("NA", None), ("", None), ("1e999", None), ("fifty", None), (None, None),
])
def test_parse_decimal(spark, raw, expected):
    assert _values(spark, text.parse_decimal(F.col("v")), [(raw,)], "v string") == [expected]


def test_linear_risk_ignores_case_and_space(spark):
    cols = ["cholesterol", "glucose", "blood_sugar", "smoking", "drinking", "yoga", "exercise", "gym"]
    schema = "age int, weight double, " + ", ".join(f"{c} string" for c in cols)
    rows = [(54, 82.0, "High", "Medium", "High", "Yes", "No", "No", "No", "No"),
            (54, 82.0, " high", "MEDIUM", "HIGH ", "yes", "no", "No", "No", "No"),
            (54, 82.0, None, "Medium", "High", "Yes", "No", "No", "No", "No")]
    df = spark.createDataFrame(rows, schema)
    got = [r["risk"] for r in risk.with_linear_risk(df).collect()]
    expected = 0.04 * (54 - 45) + 0.015 * (82.0 - 75) + 0.7 + 0.25 + 0.65 + 0.45
    assert got[0] == pytest.approx(expected) and got[0] == got[1] and got[2] is None


def test_keyed_uniform_matches_the_md5_rule(spark):
    got = _values(spark, risk.keyed_uniform(42, "age", F.col("k")), [(0,)], "k long")[0]
    assert got == (1775662378177663 + 0.5) / 2 ** 52
    age = 25 + math.floor(56 * got)
    assert age == 47


def test_bmi_of_a_tiny_height_is_infinite(spark):
    df = spark.createDataFrame([(1e-200, 70.0), (170.0, 70.0)], "h double, w double")
    found = df.select(rules.training_bmi(F.col("h"), F.col("w")), rules.scoring_bmi(F.col("h"), F.col("w"))).collect()
    assert [tuple(r) for r in found] == [(float("inf"), float("inf")), (24.22, 24.22)]
