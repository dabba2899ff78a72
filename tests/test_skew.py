"""A key holding a third of all rows: deduplication, upserts and per-key
aggregates stay exact (the hot copies are combined map-side)."""

import datetime

from cardiolens.operators.merge import latest_per_key
from cardiolens.sources.tables import distinct_by_key


def test_hot_copy_group(spark):
    hot = [(1, "same", 2.0)] * 6000
    rest = [(k, f"v{k}", float(k)) for k in range(2, 12002)]
    df = spark.createDataFrame(hot + rest, "k long, v string, x double").repartition(8)
    for columns in (None, "*", ["v"]):
        out = distinct_by_key(df, "k", columns)
        assert out.count() == 12001
        assert out.where("k = 1").count() == 1


def test_hot_patient_upsert(spark):
    t0 = datetime.datetime(2026, 1, 1)
    hot = [(i, 7, t0 + datetime.timedelta(minutes=i), f"r{i}") for i in range(5000)]
    rest = [(10_000 + i, 100 + i, t0, "x") for i in range(10_000)]
    df = spark.createDataFrame(hot + rest, "record_id long, patient_id long, recorded_at timestamp, v string")
    out = latest_per_key(df.repartition(8), "patient_id", ["recorded_at", "record_id"])
    row = out.where("patient_id = 7").first()
    assert (row["record_id"], row["visits"], row["v"]) == (4999, 5000, "r4999")
    assert out.count() == 10_001
