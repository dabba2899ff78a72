"""Keyed merges: the current-record table and loading each key once."""

import datetime

from pyspark.sql import functions as F

from cardiolens.operators.merge import upsert_latest
from cardiolens.plans.patients import merge_visits_in_batches


def _visits(spark):
    t = lambda d, h=0: datetime.datetime(2026, 1, d, h)
    rows = [
        (1, 10, t(1), "a"), (2, 10, t(5), "b"), (2, 10, t(5), "b"), (3, 10, t(5), None),
        (4, 20, t(2), "c"), (5, 30, t(9), "d"), (6, 30, t(3), "e"), (7, 30, t(9), "f"),
    ]
    return spark.createDataFrame(rows, "record_id long, patient_id long, recorded_at timestamp, v string")


def _expected():
    # latest by (recorded_at, record_id); visits = distinct records
    return {10: (3, None, 3), 20: (4, "c", 1), 30: (7, "f", 3)}


def _as_map(df):
    return {r["patient_id"]: (r["record_id"], r["v"], r["visits"]) for r in df.collect()}


def test_upsert_any_batch_boundaries(spark):
    visits = _visits(spark)
    one = upsert_latest(None, visits, "patient_id", ["recorded_at", "record_id"])
    assert _as_map(one) == _expected()
    early = visits.where(F.col("recorded_at") < F.lit(datetime.datetime(2026, 1, 4)))
    late = visits.where(F.col("recorded_at") >= F.lit(datetime.datetime(2026, 1, 4)))
    two = upsert_latest(upsert_latest(None, early, "patient_id", ["recorded_at", "record_id"]), late,
                        "patient_id", ["recorded_at", "record_id"])
    assert _as_map(two) == _expected()


def test_batched_merge_resumes_and_reruns(spark, scratch):
    visits = _visits(spark)
    bounds = [datetime.datetime(2026, 1, d) for d in (2, 4, 6)]
    first = merge_visits_in_batches(spark, visits, f"{scratch}/t", bounds)
    assert _as_map(first) == _expected()
    again = merge_visits_in_batches(spark, visits, f"{scratch}/t", bounds)
    assert _as_map(again) == _expected()
    other = merge_visits_in_batches(spark, visits, f"{scratch}/u", [datetime.datetime(2026, 1, 5)])
    assert _as_map(other) == _expected()


def test_other_boundaries_load_the_same_table(spark, scratch):
    import datetime

    from cardiolens.plans.patients import merge_visits_in_batches

    day = lambda n: datetime.datetime(2026, 1, n)
    visits = spark.createDataFrame([(k, k % 8, day(1 + k)) for k in range(24)], "record_id bigint, patient_id bigint, recorded_at timestamp")
    tables = [sorted(tuple(r) for r in merge_visits_in_batches(spark, visits, f"{scratch}/current", bounds).collect())
              for bounds in ([], [day(5)], [day(9), day(15)])]
    assert len(tables[0]) == 8 and tables[0] == tables[1] == tables[2]
