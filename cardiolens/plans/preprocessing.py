"""Cleaning and encoding patient records for training.

The fitted preprocessor (fill values, BMI rule and level codes) is one
``PipelineModel``; the processed table and the model are written once per
input and reused by every job that starts from processed records.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens import presets
from cardiolens.operators.materialize import materialized
from cardiolens.operators.profile import missing_counts
from cardiolens.operators.stages import ExactImputer, ExactImputerModel, LevelCoder, LevelCoderModel, TrainingBmi
from cardiolens.plans import workspace as ws
from cardiolens.sources.tables import distinct_by_key, read_table

PROCESSED_COLUMNS = [
    "record_id", "patient_id", "clinic_id", "recorded_at", "age", "gender", "height", "weight",
    "cholesterol", "glucose", "blood_sugar", "smoking", "drinking", "yoga", "exercise", "gym",
    "heart_disease", "BMI",
]


def distinct_patients(spark: SparkSession, source: str, where=None, columns=None) -> DataFrame:
    """Patient records as loaded, exact copies counted once. Copies are
    identical, so a row filter may run first, where it reaches the scan;
    ``columns`` keeps only the columns a job reads (see ``distinct_by_key``)."""
    records = read_table(spark, source, "patients")
    return distinct_by_key(records if where is None else records.where(where), "record_id", columns)


def preprocessor() -> Pipeline:
    """Fill numeric nulls (label included) with exact medians and text nulls
    with modes, derive BMI from the filled values, then code the nine text
    columns by code-point order."""
    return Pipeline(stages=[
        ExactImputer(numericCols=presets.NUMERIC_COLUMNS + [presets.LABEL], textCols=presets.CATEGORICAL_COLUMNS),
        TrainingBmi(inputCols=["height", "weight"], outputCol=presets.BMI, rounding="scaled"),
        LevelCoder(inputCols=presets.CATEGORICAL_COLUMNS),
    ])


def fit_preprocessor(records: DataFrame) -> PipelineModel:
    return preprocessor().fit(records)


def processed_paths(spark: SparkSession, source: str) -> dict:
    root = ws.workspace(spark, source, "patients")
    return {"table": f"{root}/processed", "model": f"{root}/preprocessor", "fills": f"{root}/fill_values",
            "codes": f"{root}/category_codes", "nulls": f"{root}/processed_nulls"}


def run_preprocessing(spark: SparkSession, source: str) -> DataFrame:
    """Fit and apply the preprocessor; write the processed table, the model,
    the fill values, the codes and the count of nulls left after cleaning
    (zero unless a column is entirely null); return the processed rows.

    The distinct records are computed once and checkpointed, so both fits
    and the final write read them without deduplicating again.
    """
    paths = processed_paths(spark, source)
    records = materialized(distinct_patients(spark, source, columns="*"))
    model = fit_preprocessor(records)
    model.write().overwrite().save(paths["model"])
    ws.commit(spark, paths["model"])
    imputer = _stage(model, ExactImputerModel)
    coder = _stage(model, LevelCoderModel)
    fills = [(c, None if v is None else str(v)) for c, v in imputer.fill_values().items()]
    ws.write_table(spark.createDataFrame(fills, "column_name string, fill_value string"), paths["fills"])
    codes = [(c, lv, i) for c, levels in coder.vocabularies().items() for i, lv in enumerate(levels)]
    ws.write_table(spark.createDataFrame(codes, "column_name string, level string, code int"), paths["codes"])
    processed = ws.write_table(model.transform(records).select(*PROCESSED_COLUMNS), paths["table"])
    ws.write_table(missing_counts(processed, "processed"), paths["nulls"])
    return processed


def processed_patients(spark: SparkSession, source: str) -> DataFrame:
    """The processed table of ``source``, written on first use."""
    paths = processed_paths(spark, source)
    if ws.committed(spark, paths["table"]) and ws.committed(spark, paths["model"]):
        return ws.read_committed(spark, paths["table"], "processed patient table")
    return run_preprocessing(spark, source)


def saved_preprocessor(spark: SparkSession, source: str) -> PipelineModel:
    paths = processed_paths(spark, source)
    if not ws.committed(spark, paths["model"]):
        processed_patients(spark, source)
    return PipelineModel.load(paths["model"])


def _stage(model: PipelineModel, kind):
    for stage in model.stages:
        if isinstance(stage, kind):
            return stage
    raise ValueError(f"the saved model has no {kind.__name__} stage")


def stage_of(model: PipelineModel, kind):
    """The first stage of a fitted pipeline of the given type."""
    return _stage(model, kind)


def preprocess_null_report(spark: SparkSession, source: str) -> DataFrame:
    """Null cells that cleaning filled, and those left after it, for each column
    of the processed table and in total (column ``*``)."""
    processed_patients(spark, source)
    left = ws.read_committed(spark, processed_paths(spark, source)["nulls"], "null report").select("column_name", "missing")
    raw = missing_counts(distinct_patients(spark, source, columns="*"), "patients").select(
        "column_name", F.col("missing").alias("before"))
    columns = left.where("column_name <> '*'").join(raw, "column_name", "left").select(
        "column_name", F.coalesce(F.col("before") - F.col("missing"), F.lit(0)).cast("long").alias("filled"), "missing")
    return columns.union(columns.agg(F.lit("*"), F.coalesce(F.sum("filled"), F.lit(0)), F.coalesce(F.sum("missing"), F.lit(0))))


def remaining_nulls(spark: SparkSession, source: str) -> int:
    """Null cells left after cleaning, as reported by the last preprocessing run."""
    nulls = ws.read_committed(spark, processed_paths(spark, source)["nulls"], "null report")
    return nulls.where(F.col("column_name") == "*").first()["missing"]
