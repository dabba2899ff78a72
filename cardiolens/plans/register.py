"""The current heart risk of every patient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolens.plans import preprocessing as prep
from cardiolens.plans import training
from cardiolens.plans import workspace as ws
from cardiolens.sources.tables import read_table

#: Patients of a clinic are ranked in groups of equal width in probability.
RANK_GROUPS = 1000


def rank_in_groups(rows: DataFrame, by: str, score: str, key: str) -> DataFrame:
    """Add ``rank`` within ``by``: highest ``score`` (0 to 1) first, ties to the smaller key.

    Rows are ranked inside narrow bands of the score, and the bands above are
    counted, so that no task has to order a whole large ``by`` group.
    """
    banded = rows.withColumn("_band", F.floor(F.col(score) * RANK_GROUPS).cast("int"))
    above = Window.partitionBy(by).orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = banded.groupBy(by, "_band").agg(F.count("*").alias("_own")).select(
        F.col(by).alias("_by"), F.col("_band").alias("_of"), F.coalesce(F.sum("_own").over(above), F.lit(0)).alias("_above"))
    own = F.row_number().over(Window.partitionBy(by, "_band").orderBy(F.desc(score), key))
    joined = banded.withColumn("_place", own).join(bands, F.col(by).eqNullSafe(F.col("_by")) & (F.col("_band") == F.col("_of")))
    return joined.select(*rows.columns, (F.col("_place") + F.col("_above")).cast("int").alias("rank"))


def patient_risk_register(spark: SparkSession, source: str) -> DataFrame:
    """Every patient's risk at the latest visit and at the one before, with the
    rank within the clinic, by the saved model; the register is written."""
    model = training.load_risk_model(spark, source)
    visits = ws.read_committed(spark, prep.processed_paths(spark, source)["table"], "processed patient table")
    newest = Window.partitionBy("patient_id").orderBy(F.desc("recorded_at"), F.desc("record_id"))
    recent = visits.withColumn("place", F.row_number().over(newest)).where("place <= 2")
    scored = training.score_processed(model, recent, ["patient_id", "record_id", "clinic_id", "place"])

    def at(place: int, name: str) -> Column:
        return F.max(F.when(F.col("place") == place, F.col(name)))

    current = scored.groupBy("patient_id").agg(
        at(1, "record_id").alias("record_id"), at(1, "clinic_id").alias("clinic_id"), at(1, "probability").alias("probability"),
        at(2, "probability").alias("previous_probability"))
    ranked = rank_in_groups(current, "clinic_id", "probability", "patient_id")
    clinics = read_table(spark, source, "clinics").select("clinic_id", "clinic_name")
    register = ranked.join(clinics, "clinic_id", "left").select(
        "patient_id", "record_id", "clinic_id", "clinic_name", "probability", "previous_probability",
        F.col("rank").alias("clinic_rank"))
    return ws.write_table(register, f"{ws.workspace(spark, source, 'patients', 'clinics')}/risk_register")


def patient_risk_register_with_model(spark: SparkSession, source: str) -> DataFrame:
    """``patient_risk_register``, training the risk model first if none is saved."""
    training.ensure_risk_model(spark, source)
    return patient_risk_register(spark, source)
