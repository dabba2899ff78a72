"""Calculator submissions as they arrive: hourly blood pressure counts with a
lateness cut-off, and the rule chain with quarantine of invalid forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.functions import rules
from cardiolens.operators.validate import validate_forms
from cardiolens.plans import intake as intake_plans
from cardiolens.plans import workspace as ws
from cardiolens.streaming.runner import (accept, hour_start, read_output, run_to_end, stream_tag, table_stream,
                                         write_batch_output)

LATENESS_HOURS = 6
COUNT_SCHEMA = "window_start timestamp, clinic_id int, bp_status string, forms bigint"


def _folders(spark: SparkSession, source: str, job: str) -> dict:
    root = f"{ws.stream_root(spark, source)}/{job}"
    return {n: f"{root}/{n}" for n in ["checkpoint", "counts", "late", "results", "quarantine"]}


def hourly_bp_counts(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                     folders: dict | None = None) -> DataFrame:
    """Count forms per UTC hour of submission, clinic and blood pressure class.

    A form counts only when it arrives at most six hours after its hour
    ends; later forms go to the late-rows output. The rule depends on each
    form alone, so counts do not depend on how arrivals fall into batches.
    """
    f = folders or _folders(spark, source, "intake_bp_counts")
    tag = stream_tag(f["checkpoint"])
    forms = table_stream(spark, source, "intake_forms", max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = accept(batch, f["checkpoint"], "form_id", "received_at", batch_id)
        classified = fresh.where(F.col("systolic_bp").isNotNull() & F.col("diastolic_bp").isNotNull()).select(
            "*", hour_start(F.col("submitted_at")).alias("window_start"),
            rules.bp_status(F.col("systolic_bp"), F.col("diastolic_bp")).alias("bp_status"))
        deadline = F.col("window_start") + F.expr(f"INTERVAL {1 + LATENESS_HOURS} HOURS")
        on_time = F.col("received_at") <= deadline
        counts = classified.where(on_time).groupBy("window_start", "clinic_id", "bp_status").agg(
            F.count(F.lit(1)).alias("forms"))
        write_batch_output(counts, f["counts"], tag, batch_id)
        write_batch_output(classified.where(~on_time), f["late"], tag, batch_id)
        fresh.unpersist()

    run_to_end(forms, f["checkpoint"], on_batch)
    counts = read_output(spark, f["counts"], COUNT_SCHEMA, tag)
    return counts.groupBy("window_start", "clinic_id", "bp_status").agg(F.sum("forms").cast("long").alias("forms"))


def stream_intake_bp_counts(spark: SparkSession, source: str) -> DataFrame:
    """Hourly blood pressure class counts per clinic from the form stream."""
    return hourly_bp_counts(spark, source)


def rule_risk_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                     folders: dict | None = None) -> DataFrame:
    """Apply the calculator's rule chain to forms as they arrive; invalid
    forms go to quarantine once each; results are appended per batch."""
    f = folders or _folders(spark, source, "intake_rule_risk")
    tag = stream_tag(f["checkpoint"])
    forms = table_stream(spark, source, "intake_forms", max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = accept(batch, f["checkpoint"], "form_id", "received_at", batch_id)
        write_batch_output(validate_forms(fresh).where(~F.col("is_valid")), f["quarantine"], tag, batch_id)
        write_batch_output(intake_plans.rule_risk(fresh), f["results"], tag, batch_id)
        fresh.unpersist()

    run_to_end(forms, f["checkpoint"], on_batch)
    schema = ", ".join(f"{c} {t}" for c, t in [
        ("form_id", "bigint"), ("clinic_id", "int"), ("p", "double"), ("prediction", "int"), ("probability", "double"),
        ("confidence", "double"), ("bp_status", "string"), ("overall_level", "string"),
        ("combined_probability", "double"), ("bmi", "double"), ("bmi_status", "string"), ("bmi_scaled", "double")])
    return read_output(spark, f["results"], schema, tag).select(*intake_plans.RULE_COLUMNS)


def stream_intake_rule_risk(spark: SparkSession, source: str) -> DataFrame:
    """The rule chain over the form stream, exactly once across restarts."""
    return rule_risk_stream(spark, source)
