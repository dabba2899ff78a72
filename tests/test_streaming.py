"""Streams over arriving files give the batch answer, across stops and restarts."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cardiolens.plans import intake as intake_plans
from cardiolens.streaming import intake as intake_stream


def _land(data_dir, scratch, table, parts):
    """Copy a table into a landing folder as ``parts`` files in arrival order."""
    src = pq.read_table(f"{data_dir}/sf0.001/{table}.parquet")
    landing = f"{scratch}/tables/{table}.parquet"
    import os
    os.makedirs(landing, exist_ok=True)
    step = -(-src.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = src.slice(i * step, step)
        path = f"{landing}/part-{i:03d}.parquet"
        pq.write_table(chunk, f"{scratch}/staged-{table}-{i:03d}.parquet")
        files.append((f"{scratch}/staged-{table}-{i:03d}.parquet", path))
    return f"{scratch}/tables", files


def _folders(scratch, job):
    return {n: f"{scratch}/{job}/{n}" for n in ["checkpoint", "counts", "late", "results", "quarantine", "table"]}


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _arrive(files, upto):
    for staged, path in files[:upto]:
        import os
        if not os.path.exists(path):
            shutil.copyfile(staged, path)


def test_bp_counts_survive_restarts(spark, data_dir, scratch):
    source, files = _land(data_dir, scratch, "intake_forms", 4)
    folders = _folders(scratch, "bp")
    _arrive(files, 2)
    partial = intake_stream.hourly_bp_counts(spark, source, max_files_per_trigger=1, folders=folders)
    assert partial.count() > 0
    _arrive(files, 4)
    final = intake_stream.hourly_bp_counts(spark, source, max_files_per_trigger=1, folders=folders)
    again = intake_stream.hourly_bp_counts(spark, source, max_files_per_trigger=1, folders=folders)
    forms = spark.read.parquet(f"{data_dir}/sf0.001/intake_forms.parquet").dropDuplicates(["form_id"]).where(
        F.col("systolic_bp").isNotNull() & F.col("diastolic_bp").isNotNull())
    window = F.timestamp_micros(F.floor(F.unix_micros("submitted_at") / 3_600_000_000) * 3_600_000_000)
    expected = forms.withColumn("window_start", window).where(
        F.col("received_at") <= F.col("window_start") + F.expr("INTERVAL 7 HOURS")).groupBy(
        "window_start", "clinic_id", intake_plans.rules.bp_status(F.col("systolic_bp"), F.col("diastolic_bp")).alias("bp_status")
    ).agg(F.count(F.lit(1)).alias("forms"))
    assert _sorted(final) == _sorted(expected) == _sorted(again)
    late = spark.read.parquet(folders["late"])
    counted = final.agg(F.sum("forms")).first()[0]
    assert late.count() + counted == forms.count()


def test_rule_risk_stream_equals_batch(spark, data_dir, scratch):
    source, files = _land(data_dir, scratch, "intake_forms", 3)
    folders = _folders(scratch, "risk")
    _arrive(files, 1)
    intake_stream.rule_risk_stream(spark, source, max_files_per_trigger=1, folders=folders)
    _arrive(files, 3)
    streamed = intake_stream.rule_risk_stream(spark, source, max_files_per_trigger=1, folders=folders)
    batch = intake_plans.intake_rule_risk(spark, f"{data_dir}/sf0.001")
    assert _sorted(streamed) == _sorted(batch)
    quarantine = spark.read.parquet(folders["quarantine"])
    assert quarantine.count() == quarantine.select("form_id").distinct().count()


def test_default_folders_resume_as_files_arrive(spark, data_dir, scratch):
    source, files = _land(data_dir, scratch, "intake_forms", 3)
    _arrive(files, 1)
    first = intake_stream.stream_intake_rule_risk(spark, source).count()
    _arrive(files, 3)
    streamed = intake_stream.stream_intake_rule_risk(spark, source)
    batch = intake_plans.intake_rule_risk(spark, f"{data_dir}/sf0.001")
    assert 0 < first < streamed.count()
    assert _sorted(streamed) == _sorted(batch)


def test_new_files_leave_other_tables_work_in_place(spark, data_dir, scratch):
    from cardiolens.plans import workspace

    source, files = _land(data_dir, scratch, "score_requests", 2)
    shutil.copyfile(f"{data_dir}/sf0.001/patients.parquet", f"{source}/patients.parquet")
    _arrive(files, 1)
    model, requests = (workspace.workspace(spark, source, name) for name in ("patients", "score_requests"))
    _arrive(files, 2)
    assert workspace.workspace(spark, source, "patients") == model
    assert workspace.workspace(spark, source, "score_requests") != requests
