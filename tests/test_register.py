"""Reports made from saved work: the risk register, filled nulls and advice."""

import pytest

from cardiolens.plans import intake, preprocessing, register, training


def test_rank_in_groups(spark):
    rows = [(k, k % 3 if k % 7 else None, (k * 37 % 101) // 5 / 20) for k in range(300)]
    df = spark.createDataFrame(rows, "k int, g int, p double")
    found = {r["k"]: r["rank"] for r in register.rank_in_groups(df, "g", "p", "k").collect()}
    for g in (None, 0, 1, 2):
        own = sorted((-p, k) for k, of, p in rows if of == g)
        assert [found[k] for _, k in own] == list(range(1, len(own) + 1))


def test_register_lists_every_patient(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    training.train_risk_model(spark, source, num_trees=5, max_depth=4)
    rows = register.patient_risk_register(spark, source).collect()
    raw = spark.read.parquet(f"{source}/patients.parquet").distinct().collect()
    visits = {}
    for r in raw:
        visits.setdefault(r["patient_id"], []).append((r["recorded_at"], r["record_id"], r["clinic_id"]))
    assert {r["patient_id"] for r in rows} == set(visits) and len(rows) == len(visits)
    for r in rows:
        own = sorted(visits[r["patient_id"]])
        assert (r["record_id"], r["clinic_id"]) == own[-1][1:]
        assert (r["previous_probability"] is None) == (len(own) == 1) and 0 <= r["probability"] <= 1


def test_null_report_adds_up_to_the_raw_nulls(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    found = {r["column_name"]: (r["filled"], r["missing"]) for r in preprocessing.preprocess_null_report(spark, source).collect()}
    raw = [r.asDict() for r in spark.read.parquet(f"{source}/patients.parquet").distinct().collect()]
    assert set(found) == {*preprocessing.PROCESSED_COLUMNS, "*"}
    assert all(sum(found[c]) == sum(r[c] is None for r in raw) for c in raw[0])
    assert found["*"] == tuple(sum(v[i] for c, v in found.items() if c != "*") for i in (0, 1))


def test_advice_for_every_class(spark, data_dir):
    rows = intake.blood_pressure_advice(spark, f"{data_dir}/sf0.001").collect()
    assert len({r["advice"] for r in rows}) == len(rows) == 5 and all(r["advice"].strip() for r in rows)
    assert sum(r["forms"] for r in rows) == intake.blood_pressure_class(spark, f"{data_dir}/sf0.001").count()


@pytest.mark.parametrize("job", [register.patient_risk_register])
def test_register_needs_a_saved_model(spark, scratch, data_dir, job):
    spark.read.parquet(f"{data_dir}/sf0.001/patients.parquet").limit(3).write.parquet(f"{scratch}/patients.parquet")
    with pytest.raises(FileNotFoundError, match="no saved risk model"):
        job(spark, scratch)
