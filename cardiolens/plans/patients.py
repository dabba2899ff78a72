"""Queries over patient records: cleaning, encoding, scaling, CSV exchange,
the current-record table and exploration."""

from __future__ import annotations

import hashlib
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolens import presets
from cardiolens.functions import rules
from cardiolens.operators import profile
from cardiolens.operators.materialize import materialized
from cardiolens.operators.merge import upsert_latest
from cardiolens.operators.stages import LevelCoderModel, exact_fill_values, population_stats
from cardiolens.plans import preprocessing as prep
from cardiolens.plans import sql_parts as sp
from cardiolens.plans import workspace as ws
from cardiolens.sources import csv as csv_io
from cardiolens.sources import schemas
from cardiolens.sources.tables import read_table

_NUMERIC = presets.NUMERIC_COLUMNS
_TEXT = presets.CATEGORICAL_COLUMNS


# --- filling missing values -------------------------------------------------

def impute_numeric_median(spark: SparkSession, source: str) -> DataFrame:
    """Fill missing age, height and weight with each column's exact median over distinct records."""
    records = materialized(prep.distinct_patients(spark, source, columns=_NUMERIC))
    fills = exact_fill_values(records, _NUMERIC, [])
    return records.select("record_id", *[
        (F.col(c).cast("double") if fills[c] is None else F.coalesce(F.col(c).cast("double"), F.lit(fills[c]))).alias(c)
        for c in _NUMERIC
    ])


IMPUTE_NUMERIC_MEDIAN_SQL = f"""
WITH d AS ({sp.DISTINCT_PATIENTS})
SELECT record_id, {", ".join(f"coalesce(CAST({c} AS DOUBLE), {sp.median_sql('d', c)}) AS {c}" for c in _NUMERIC)}
FROM d"""


def approx_median_impute(spark: SparkSession, source: str, accuracy: int = 10_000) -> DataFrame:
    """Fill missing age, height and weight with an approximate median.

    ``percentile_approx`` keeps a bounded sketch per partition, so memory does
    not grow with the number of distinct values; its rank error is at most
    ``1 / accuracy`` of the rows.
    """
    records = prep.distinct_patients(spark, source)
    row = records.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in _NUMERIC]).collect()[0]
    return records.select("record_id", *[
        (F.col(c).cast("double") if row[c] is None else F.coalesce(F.col(c).cast("double"), F.lit(float(row[c])))).alias(c)
        for c in _NUMERIC
    ])


def impute_categorical_mode(spark: SparkSession, source: str) -> DataFrame:
    """Fill missing answers with each column's most frequent value (ties to the smallest)."""
    records = prep.distinct_patients(spark, source, columns=_TEXT)
    fills = exact_fill_values(records, [], _TEXT)
    return records.select("record_id", *[
        (F.col(c) if fills[c] is None else F.coalesce(F.col(c), F.lit(fills[c]))).alias(c) for c in _TEXT
    ])


IMPUTE_CATEGORICAL_MODE_SQL = f"""
WITH d AS ({sp.DISTINCT_PATIENTS})
SELECT record_id, {", ".join(f"coalesce({c}, {sp.mode_sql('d', c)}) AS {c}" for c in _TEXT)}
FROM d"""


# --- derived columns and codes ----------------------------------------------

def patient_bmi(spark: SparkSession, source: str) -> DataFrame:
    """Training-time BMI per distinct record, rounded to two decimals half to even."""
    records = prep.distinct_patients(spark, source)
    return records.select("record_id", rules.training_bmi(F.col("height"), F.col("weight")).alias("BMI"))


PATIENT_BMI_SQL = f"""
SELECT record_id, {sp.training_bmi_sql('height', 'weight')} AS BMI FROM ({sp.DISTINCT_PATIENTS})"""


def category_code_vocabulary(spark: SparkSession, source: str) -> DataFrame:
    """Code of every level of the nine text columns, and the records holding it."""
    records = prep.distinct_patients(spark, source, columns=_TEXT)
    pairs = records.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in _TEXT
    ])).alias("p")).select("p.*").where(F.col("level").isNotNull())
    counts = pairs.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"))
    # The level table has one row per distinct level, so ranking it per column is small.
    code = F.row_number().over(Window.partitionBy("column_name").orderBy("level")) - 1
    return counts.select("column_name", "level", code.cast("int").alias("code"), "rows")


CATEGORY_CODE_VOCABULARY_SQL = f"""
WITH d AS ({sp.DISTINCT_PATIENTS}),
p AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS level FROM d WHERE {c} IS NOT NULL" for c in _TEXT)})
SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INTEGER) AS code,
       count(*) AS rows
FROM p GROUP BY column_name, level"""


def preprocess_patients(spark: SparkSession, source: str) -> DataFrame:
    """Clean and encode patient records for training; writes the processed
    table, the fitted preprocessor, fill values and codes."""
    return prep.run_preprocessing(spark, source)


PREPROCESS_PATIENTS_SQL = sp.processed_sql()


def decode_category_codes(spark: SparkSession, source: str) -> DataFrame:
    """Turn the coded text columns of processed records back into their levels."""
    processed = prep.processed_patients(spark, source)
    coder = prep.stage_of(prep.saved_preprocessor(spark, source), LevelCoderModel)
    vocab = coder.vocabularies()
    return processed.select("record_id", *[
        (coder.decode(c, F.col(c)) if c in vocab else F.col(c)).alias(c) for c in _TEXT
    ])


DECODE_CATEGORY_CODES_SQL = IMPUTE_CATEGORICAL_MODE_SQL


# --- scaling ----------------------------------------------------------------

def population_scaler_fit(spark: SparkSession, source: str) -> DataFrame:
    """Mean and population standard deviation of age, height, weight and BMI."""
    processed = prep.processed_patients(spark, source)
    stats = population_stats(processed, presets.SCALED_COLUMNS)
    rows = [(c, s["mean"], s["std"], s["scale"], s["rows"]) for c, s in stats.items()]
    return spark.createDataFrame(rows, "column_name string, mean double, std double, scale double, rows bigint")


POPULATION_SCALER_FIT_SQL = f"""
WITH p AS ({sp.processed_sql()})
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, avg({c}) AS mean, stddev_pop({c}) AS std, CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale, count({c}) AS rows FROM p" for c in presets.SCALED_COLUMNS)}"""


def standardize_numeric_features(spark: SparkSession, source: str) -> DataFrame:
    """Standardize age, height, weight and BMI with population statistics of all processed rows."""
    processed = prep.processed_patients(spark, source)
    stats = population_stats(processed, presets.SCALED_COLUMNS)
    out = []
    for c in presets.SCALED_COLUMNS:
        s = stats[c]
        out.append(F.col(c) if s["mean"] is None else ((F.col(c) - F.lit(s["mean"])) / F.lit(s["scale"])).alias(c))
    return processed.select("record_id", *out)


STANDARDIZE_NUMERIC_FEATURES_SQL = f"""
WITH p AS ({sp.processed_sql()})
SELECT record_id, {", ".join(f"({c} - avg({c}) OVER ()) / (CASE WHEN stddev_pop({c}) OVER () = 0 THEN 1.0 ELSE stddev_pop({c}) OVER () END) AS {c}" for c in presets.SCALED_COLUMNS)}
FROM p"""


# --- CSV exchange -----------------------------------------------------------

def patients_csv_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write distinct patient records as headed CSV files and read them back
    under the declared schema."""
    records = prep.distinct_patients(spark, source, columns="*")
    folder = f"{ws.workspace(spark, source, 'patients')}/patients_csv/{uuid4().hex}"
    csv_io.write_csv(records, folder)
    return csv_io.read_csv(spark, folder, schemas.PATIENTS)


PATIENTS_CSV_ROUND_TRIP_SQL = f"""
SELECT record_id, patient_id, clinic_id, recorded_at, age,
  {", ".join(f"CASE WHEN {c} IN ({', '.join(repr(t) for t in presets.CSV_MISSING_TOKENS)}) THEN NULL ELSE {c} END AS {c}" if c in _TEXT else c for c in ["gender", "height", "weight"] + _TEXT[1:] + ["heart_disease"])}
FROM ({sp.DISTINCT_PATIENTS})"""


# --- current record per patient ---------------------------------------------

def merge_visits_in_batches(spark: SparkSession, visits: DataFrame, table: str, boundaries: list) -> DataFrame:
    """Upsert visits into the patient table at ``table`` one ``recorded_at``
    batch at a time. Each batch writes a new snapshot and a commit marker; a
    committed batch is skipped on re-run, so a stopped load resumes where it
    left off and re-running changes nothing. A snapshot is known by the
    bounds of all batches in it, so other boundaries start a load of their own."""
    edges = [None] + list(boundaries) + [None]
    current = None
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        bounds = hashlib.sha1(repr(edges[:i + 2]).encode()).hexdigest()[:12]
        snapshot = f"{table}/snapshot={i:05d}-{bounds}"
        if ws.committed(spark, snapshot):
            current = ws.read_committed(spark, snapshot, "patient table")
            continue
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("recorded_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("recorded_at") < F.lit(hi))
        batch = visits.where(cond)
        current = ws.write_table(upsert_latest(current, batch, "patient_id", ["recorded_at", "record_id"]), snapshot)
    return current


def latest_patient_records(spark: SparkSession, source: str) -> DataFrame:
    """Each patient's latest visit as the current record, merged quarter by quarter."""
    visits = read_table(spark, source, "patients")
    bounds = visits.agg(F.min("recorded_at"), F.max("recorded_at")).collect()[0]
    boundaries = []
    if bounds[0] is not None:
        start = F.date_trunc("quarter", F.lit(bounds[0]))
        quarters = spark.range(1).select(F.explode(F.sequence(
            F.add_months(start, 3).cast("timestamp"), F.lit(bounds[1]).cast("timestamp"), F.expr("INTERVAL 3 MONTHS")
        )).alias("b")).collect()
        boundaries = [r["b"] for r in quarters]
    table = f"{ws.workspace(spark, source, 'patients')}/current_patients"
    return merge_visits_in_batches(spark, visits, table, boundaries)


LATEST_PATIENT_RECORDS_SQL = f"""
WITH d AS ({sp.DISTINCT_PATIENTS})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY patient_id) AS visits,
         row_number() OVER (PARTITION BY patient_id ORDER BY recorded_at DESC, record_id DESC) AS rn
  FROM d) WHERE rn = 1"""


# --- exploration ------------------------------------------------------------

_CORR_COLUMNS = ["age", "gender", "height", "weight", "cholesterol", "glucose", "blood_sugar", "smoking",
                 "drinking", "yoga", "exercise", "gym", "heart_disease", "BMI"]


def class_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Processed records per diagnosis class, in class order."""
    return profile.class_distribution(prep.processed_patients(spark, source), presets.LABEL)


CLASS_DISTRIBUTION_SQL = f"""
WITH p AS ({sp.processed_sql()})
SELECT heart_disease AS class, count(*) AS count FROM p WHERE heart_disease IS NOT NULL GROUP BY 1 ORDER BY 1"""


def numeric_correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Pearson correlation of every pair of numeric processed columns."""
    return profile.correlation_matrix(prep.processed_patients(spark, source), _CORR_COLUMNS)


NUMERIC_CORRELATION_MATRIX_SQL = f"""
WITH p AS ({sp.processed_sql()}),
pairs AS ({" UNION ALL ".join(f"SELECT '{a}' AS row_column, '{b}' AS col_column, CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM p" for a in _CORR_COLUMNS for b in _CORR_COLUMNS)})
SELECT row_column, col_column,
  CASE WHEN stddev_pop(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
        AND stddev_pop(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
       THEN CASE WHEN row_column = col_column THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END END AS corr
FROM pairs GROUP BY row_column, col_column"""


def age_bmi_histograms(spark: SparkSession, source: str) -> DataFrame:
    """20-bin equal-width histograms of age and BMI, empty bins included."""
    return profile.histograms(prep.processed_patients(spark, source), ["age", "BMI"], bins=20)


def _histogram_sql(col: str) -> str:
    return f"""SELECT '{col}' AS column_name, b.k AS bin, b.lower, b.upper,
  (SELECT count(*) FROM p WHERE p.{col} >= b.lower AND (p.{col} < b.upper OR (b.k = 19 AND p.{col} <= b.upper))) AS count
FROM (SELECT CAST(k AS INTEGER) AS k, k * w + lo AS lower, CASE WHEN k = 19 THEN hi ELSE (k + 1) * w + lo END AS upper
      FROM range(20) t(k), (SELECT CASE WHEN min({col}) = max({col}) THEN min({col}) - 0.5 ELSE min({col}) END AS lo,
                               CASE WHEN min({col}) = max({col}) THEN max({col}) + 0.5 ELSE max({col}) END AS hi,
                               (CASE WHEN min({col}) = max({col}) THEN 1.0 ELSE max({col}) - min({col}) END) / 20 AS w
                        FROM p WHERE {col} IS NOT NULL)) b"""


AGE_BMI_HISTOGRAMS_SQL = f"""
WITH p AS ({sp.processed_sql()})
{_histogram_sql('age')}
UNION ALL
{_histogram_sql('BMI')}"""


def age_bmi_density(spark: SparkSession, source: str) -> DataFrame:
    """Gaussian density curves of age and BMI on the histogram count scale."""
    return profile.density_curves(prep.processed_patients(spark, source), ["age", "BMI"], points=200, bins=20)


def _density_sql(col: str) -> str:
    return f"""SELECT '{col}' AS column_name, CAST(g.j AS INTEGER) AS point, g.x,
  sum(v.m * exp(-0.5 * ((g.x - v.v) / s.h) * ((g.x - v.v) / s.h)) / sqrt(2 * pi())) * s.w / s.h AS density
FROM (SELECT min({col}) AS lo, max({col}) AS hi, stddev_samp({col}) * pow(count({col}), -0.2) AS h,
             (max({col}) - min({col})) / 20 AS w FROM p WHERE {col} IS NOT NULL) s,
     LATERAL (SELECT j, CASE WHEN j = 199 THEN s.hi ELSE j * ((s.hi - s.lo) / 199) + s.lo END AS x FROM range(200) t(j)) g,
     (SELECT CAST({col} AS DOUBLE) AS v, count(*) AS m FROM p WHERE {col} IS NOT NULL GROUP BY 1) v
WHERE s.h > 0
GROUP BY g.j, g.x, s.w, s.h"""


AGE_BMI_DENSITY_SQL = f"""
WITH p AS ({sp.processed_sql()})
{_density_sql('age')}
UNION ALL
{_density_sql('BMI')}"""


def marker_level_counts(spark: SparkSession, source: str) -> DataFrame:
    """Counts of cholesterol and glucose levels Low, Medium, High, in that order."""
    decoded = decode_category_codes(spark, source)
    return profile.level_counts(decoded, ["cholesterol", "glucose"], ["Low", "Medium", "High"])


MARKER_LEVEL_COUNTS_SQL = f"""
WITH d AS ({IMPUTE_CATEGORICAL_MODE_SQL}),
g AS (SELECT * FROM (VALUES ('cholesterol'), ('glucose')) c(column_name),
                    (VALUES ('Low', 1), ('Medium', 2), ('High', 3)) l(level, position))
SELECT g.column_name, g.level, g.position,
  CASE WHEN g.column_name = 'cholesterol' THEN (SELECT count(*) FROM d WHERE d.cholesterol = g.level)
       ELSE (SELECT count(*) FROM d WHERE d.glucose = g.level) END AS count
FROM g"""


def preview_patients(spark: SparkSession, source: str) -> DataFrame:
    """The first five distinct patient records by record key."""
    return profile.preview(read_table(spark, source, "patients"), "record_id", 5)


PREVIEW_PATIENTS_SQL = f"""
SELECT * FROM ({sp.DISTINCT_PATIENTS}) ORDER BY record_id LIMIT 5"""


def explore_patients(spark: SparkSession, source: str) -> DataFrame:
    """One exploration report over processed patients, as a long table:
    section, name, item, position, lower, upper, value. Sections are class
    counts, correlations, histograms, density curves and marker level counts."""
    null_s, null_i, null_d = F.lit(None).cast("string"), F.lit(None).cast("int"), F.lit(None).cast("double")
    classes = class_distribution(spark, source).select(
        F.lit("class_distribution").alias("section"), F.lit(presets.LABEL).alias("name"),
        F.col("class").cast("string").alias("item"), null_i.alias("position"), null_d.alias("lower"),
        null_d.alias("upper"), F.col("count").cast("double").alias("value"))
    corr = numeric_correlation_matrix(spark, source).select(
        F.lit("correlation").alias("section"), F.col("row_column").alias("name"), F.col("col_column").alias("item"),
        null_i.alias("position"), null_d.alias("lower"), null_d.alias("upper"), F.col("corr").alias("value"))
    hist = age_bmi_histograms(spark, source).select(
        F.lit("histogram").alias("section"), F.col("column_name").alias("name"), null_s.alias("item"),
        F.col("bin").alias("position"), "lower", "upper", F.col("count").cast("double").alias("value"))
    dens = age_bmi_density(spark, source).select(
        F.lit("density").alias("section"), F.col("column_name").alias("name"), null_s.alias("item"),
        F.col("point").alias("position"), F.col("x").alias("lower"), F.col("x").alias("upper"),
        F.col("density").alias("value"))
    levels = marker_level_counts(spark, source).select(
        F.lit("marker_levels").alias("section"), F.col("column_name").alias("name"), F.col("level").alias("item"),
        "position", null_d.alias("lower"), null_d.alias("upper"), F.col("count").cast("double").alias("value"))
    return classes.unionByName(corr).unionByName(hist).unionByName(dens).unionByName(levels)
