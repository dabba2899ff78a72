"""Drift of requests from training records, on distributions worked out by hand."""

import datetime

import pytest

from cardiolens import presets
from cardiolens.plans.drift import request_drift_report, value_drift

MAY, JUNE = datetime.date(2026, 5, 1), datetime.date(2026, 6, 1)


def test_distances(spark):
    def table(rows, first, kind):
        names = [first, *presets.REQUEST_FIELDS] if first else presets.REQUEST_FIELDS
        types = ", ".join(f"{n} {'date' if n == first else kind if n in presets.REQUEST_NUMERIC_FIELDS else 'string'}" for n in names)
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], types)

    requests = table([{"month": MAY, "gym": a, "age": b} for a, b in ((" YES ", "1"), ("no", " 2.0"), ("No", "x"), ("N", None))]
                     + [{"month": JUNE, "gym": "perhaps", "age": "3"}], "month", "string")
    records = table([{"gym": "Yes", "age": 2.0}, {"gym": "No", "age": 3.0}], None, "double")
    found = {(r["month"], r["field"]): (r["requests"], r["distance"]) for r in value_drift(requests, records).collect()}
    assert len(found) == 2 * len(presets.REQUEST_FIELDS)
    assert found[MAY, "gym"] == (4, pytest.approx(0.25)) and found[MAY, "age"] == (2, pytest.approx(0.5))
    assert found[JUNE, "gym"] == (0, None) and found[JUNE, "age"] == (1, pytest.approx(0.5))
    assert found[MAY, "yoga"] == (0, None)


def test_report_covers_every_month_and_field(spark, data_dir):
    rows = request_drift_report(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == len({r["month"] for r in rows}) * 12
    assert all(r["month"].day == 1 and r["distance"] is not None and 0 <= r["distance"] <= 1 for r in rows if r["requests"])
