"""Quick checks over all data tables: sizes, missing cells, proposed targets
and whether a table can be trained on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cardiolens.operators import profile
from cardiolens.operators.validate import check_trainable, detect_target
from cardiolens.sources import schemas
from cardiolens.sources.tables import distinct_by_key, read_table, stored_table

SHAPE_TABLES = ["clinics", "patients", "score_requests", "intake_forms", "study_upload"]
RAW_TABLES = ["patients", "score_requests", "intake_forms", "study_upload"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_shapes(spark: SparkSession, source: str) -> DataFrame:
    """Rows, distinct keys and columns of every data table."""
    return _union([profile.table_shape(stored_table(spark, source, t), t, schemas.KEYS[t]) for t in SHAPE_TABLES])


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(DISTINCT {schemas.KEYS[t]}) AS distinct_keys, "
    f"CAST({len(schemas.BY_NAME[t].fields)} AS INTEGER) AS columns FROM {t}" for t in SHAPE_TABLES)


def missing_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Null cells per column and in total for each raw table, copies included."""
    return _union([profile.missing_counts(stored_table(spark, source, t), t) for t in RAW_TABLES])


def _missing_sql() -> str:
    parts = []
    for t in RAW_TABLES:
        cols = [f.name for f in schemas.BY_NAME[t].fields]
        for c in cols:
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing FROM {t}")
        total = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in cols)
        parts.append(f"SELECT '{t}', '*', {total} FROM {t}")
    return " UNION ALL ".join(parts)


MISSING_VALUE_COUNTS_SQL = _missing_sql()


def detect_target_column(spark: SparkSession, source: str) -> DataFrame:
    """The proposed target of each raw table, from its column names alone."""
    rows = []
    for t in RAW_TABLES:
        name, matched = detect_target(stored_table(spark, source, t).columns)
        rows.append((t, name, matched))
    return spark.createDataFrame(rows, "table_name string, target_column string, matched boolean")


TRAINABLE_TABLES = {"patients": ["record_id", "patient_id", "recorded_at"], "study_upload": ["record_no"]}


def check_trainable_tables(spark: SparkSession, source: str) -> DataFrame:
    """Rows, features and target classes of each trainable table, and whether training can start."""
    frames = []
    for t, excluded in TRAINABLE_TABLES.items():
        rows = distinct_by_key(read_table(spark, source, t), schemas.KEYS[t])
        target, _ = detect_target(rows.columns)
        frames.append(check_trainable(rows, target, excluded).selectExpr(f"'{t}' AS table_name", "*"))
    return _union(frames)


CHECK_TRAINABLE_TABLES_SQL = """
SELECT 'patients' AS table_name, 'heart_disease' AS target_column, count(*) AS rows, CAST(13 AS INTEGER) AS features,
       count(DISTINCT heart_disease) AS classes, count(*) > 0 AND count(DISTINCT heart_disease) >= 2 AS trainable
FROM (SELECT DISTINCT * FROM patients)
UNION ALL
SELECT 'study_upload', 'disease', count(*), CAST(12 AS INTEGER),
       count(DISTINCT disease) + max(CAST(disease IS NULL AS INTEGER)),
       count(*) > 0 AND count(DISTINCT disease) + max(CAST(disease IS NULL AS INTEGER)) >= 2
FROM (SELECT DISTINCT * FROM study_upload)"""

DETECT_TARGET_COLUMN_SQL = """
SELECT * FROM (VALUES ('patients', 'heart_disease', true), ('score_requests', 'request_id', false),
                      ('intake_forms', 'form_id', false), ('study_upload', 'disease', true))
  AS t(table_name, target_column, matched)"""
