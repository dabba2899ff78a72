"""Persistable ML stages: fitted state, transforms and save/load."""

import random
import statistics

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from cardiolens.operators.stages import (ClassIndex, DropFirstEncoder, ExactImputer, FeatureVector, LevelCoder,
                                         PopulationScaler, TargetCoder, TrainingBmi, exact_medians)


def test_median_and_mode_fill(spark):
    df = spark.createDataFrame(
        [(1, "Yes", None), (2, "No", None), (3, None, None), (4, "No", None), (None, "Yes", None)],
        "a int, b string, c double")
    model = ExactImputer(numericCols=["a", "c"], textCols=["b"]).fit(df)
    out = model.transform(df).collect()
    assert [r["a"] for r in out] == [1.0, 2.0, 3.0, 4.0, 2.5]
    assert [r["b"] for r in out][2] == "No"  # Yes and No tie twice; the smaller string wins
    assert all(r["c"] is None for r in out)  # an all-null column stays null


def test_level_codes_are_code_point_ordered(spark):
    df = spark.createDataFrame([("Low",), ("Medium",), ("High",), ("high",), (" Medium",), (None,)], "v string")
    model = LevelCoder(inputCols=["v"]).fit(df)
    assert model.vocabularies()["v"] == [" Medium", "High", "Low", "Medium", "high"]
    codes = [r["v"] for r in model.transform(df).collect()]
    assert codes == [2, 3, 1, 4, 0, None]
    decoded = [r[0] for r in model.transform(df).select(model.decode("v", F.col("v"))).collect()]
    assert decoded == ["Low", "Medium", "High", "high", " Medium", None]


def test_population_scaler(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, 5.0)], "x double, k double")
    model = PopulationScaler(inputCols=["x", "k"]).fit(df)
    stats = model.stats()
    assert stats["x"]["mean"] == 2.0 and abs(stats["x"]["std"] - (2 / 3) ** 0.5) < 1e-12
    assert stats["k"]["scale"] == 1.0  # a constant column is left at scale 1
    out = model.transform(df).collect()
    assert out[3]["x"] is None and out[0]["k"] == 0.0


def test_drop_first_indicators(spark):
    df = spark.createDataFrame([("b", "z", 1), ("a", "z", 2), (None, "z", 3), ("c", "z", 4)], "c string, k string, n int")
    model = DropFirstEncoder(inputCols=["c", "k"]).fit(df)
    out = model.transform(df)
    assert out.columns == ["n", "c_b", "c_c"]  # a constant text column disappears
    assert [(r["c_b"], r["c_c"]) for r in out.collect()] == [(1, 0), (0, 0), (0, 0), (0, 1)]
    positional = DropFirstEncoder(inputCols=["c"], positional=True).fit(df)
    assert positional.transform(df).columns[-2:] == ["_indicator_0", "_indicator_1"]
    assert positional.indicator_names() == ["c_b", "c_c"]


def test_target_codes(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",)], "t string")
    model = TargetCoder(inputCols=["t"], outputCol="code").fit(df)
    assert [r["code"] for r in model.transform(df).collect()] == [1, 0, -1, 2]


def test_a_column_of_many_levels_is_coded(spark):
    df = spark.range(20_000).selectExpr("id", "concat('level-', lpad(id, 5, '0')) AS v").union(
        spark.createDataFrame([(-1, None), (-2, "level-00007")], "id bigint, v string"))
    coded = LevelCoder(inputCols=["v"]).fit(df).transform(df)
    assert coded.where("id >= 0 and v = id").count() == 20_000
    assert {r["id"]: r["v"] for r in coded.where("id < 0").collect()} == {-1: None, -2: 7}


def test_exact_median_of_a_million_distinct_values(spark):
    df = spark.range(1_000_001).selectExpr("id * 0.25 AS x", "if(id < 10, id, null) AS few", "cast(null as double) AS none")
    assert exact_medians(df, ["x", "few", "none"]) == {"x": 125_000.0, "few": 4.5, "none": None}



def test_pipeline_with_custom_stages_round_trips(spark, scratch):
    from pyspark.ml.classification import RandomForestClassifier
    rows = [(float(i % 7), "A" if i % 3 else "B", 150.0 + i % 40, 60.0 + i % 30, float(i % 2)) for i in range(200)]
    df = spark.createDataFrame(rows, "age double, g string, height double, weight double, y double")
    pipeline = Pipeline(stages=[
        ExactImputer(numericCols=["age"], textCols=["g"]),
        TrainingBmi(inputCols=["height", "weight"], outputCol="BMI"),
        LevelCoder(inputCols=["g"]),
        PopulationScaler(inputCols=["age", "BMI"]),
        ClassIndex(inputCols=["y"], outputCol="label"),
        FeatureVector(inputCols=["age", "g", "BMI"], outputCol="features"),
        RandomForestClassifier(numTrees=5, seed=1, maxDepth=3),
    ])
    model = pipeline.fit(df)
    model.write().overwrite().save(f"{scratch}/model")
    loaded = PipelineModel.load(f"{scratch}/model")
    a = model.transform(df).select("probability").collect()
    b = loaded.transform(df).select("probability").collect()
    assert a == b


def test_align_and_validate_records(spark):
    import pytest
    from cardiolens.operators.validate import align_features, validate_records
    df = spark.createDataFrame([(1, 2.0, "x", 9), (2, -1.0, None, 9)], "k int, a double, b string, extra int")
    assert align_features(df, ["b", "a"], key="k").columns == ["k", "b", "a"]
    with pytest.raises(ValueError, match="missing required columns"):
        align_features(df, ["zzz"])
    checks = [("a", F.col("a") <= 0), ("b", F.col("b").isNull())]
    out = validate_records(df, checks)
    assert [r["errors"] for r in out.orderBy("k").collect()] == [[], ["a", "b"]]
    with pytest.raises(ValueError, match="failing fields a, b"):
        validate_records(df, checks, on_error="raise")


def test_synthesize_table_from_a_spec(spark):
    from cardiolens.operators.synth import synthesize_table
    keys = spark.range(3000).withColumnRenamed("id", "key")
    spec = {"n": ("uniform_int", 1, 6), "c": ("category", [("a", 0.25), ("b", 0.75)]),
            "z": ("normal", 0.0, 1.0, -2.0, 2.0, 2)}
    out = synthesize_table(keys, "key", spec, seed=7)
    stats = out.agg(F.min("n"), F.max("n"), F.avg((F.col("c") == "a").cast("double")), F.min("z"), F.max("z")).first()
    assert (stats[0], stats[1]) == (1, 6) and abs(stats[2] - 0.25) < 0.04 and stats[3] >= -2 and stats[4] <= 2


def test_forest_on_150_classes(spark):
    from cardiolens.operators.forest import forest_classifier

    df = spark.range(3000).selectExpr("cast(id % 150 as double) AS x", "id % 150 * 0.5 AS y")
    model = Pipeline(stages=[ClassIndex(inputCols=["y"], outputCol="label"), FeatureVector(inputCols=["x"], outputCol="features"),
                             forest_classifier(3, 1, max_depth=10, max_bins=160, features_per_split="all")]).fit(df)
    assert model.stages[-1].numClasses == 150
    assert model.transform(df.drop("y")).where("prediction between 0 and 149").count() == 3000


def test_saved_steps_leave_rows_without_their_column_alone(spark):
    df = spark.createDataFrame([(1.0, "a", 1.0), (None, "b", None)], "x double, t string, y double")
    steps = [ExactImputer(numericCols=["x", "y"], textCols=[]).fit(df), TargetCoder(inputCols=["t"], outputCol="code").fit(df)]
    rows = df.select("x")
    for step in steps:
        rows = step.transform(rows)
    assert [tuple(r) for r in rows.collect()] == [(1.0,), (1.0,)]


def test_medians_with_ever_narrower_brackets(spark):
    rng = random.Random(3)
    rows = [(rng.gauss(0, 1), float(rng.randint(0, 3)), rng.random() if i % 3 else None) for i in range(20_001)]
    df = spark.createDataFrame(rows, "x double, few double, gaps double")
    expected = {c: statistics.median(v for v in column if v is not None) for c, column in zip(df.columns, zip(*rows))}
    assert exact_medians(df, df.columns, accuracy=50, values_at_once=10) == expected
