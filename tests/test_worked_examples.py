"""Jobs over a few made-up rows, with results worked out by hand."""

import datetime

import pytest

from cardiolens.plans import patients, rules, workspace
from cardiolens.sources import schemas
from cardiolens.sources.reports import report_text, write_report

NOON = datetime.datetime(2026, 3, 1, 12)


def request(request_id, clinic_id=1, **fields):
    sent = {"age": " 54.0", "height": "170.4 cm", "weight": "68", "gender": "female", "cholesterol": "HIGH", "glucose": "Normal",
            "blood_sugar": " low ", "smoking": "Y", "drinking": "0", "yoga": "no", "exercise": "true", "gym": "No", **fields}
    if sent["height"] == "170.4 cm":
        sent["height"] = "170"
    return {"request_id": request_id, "clinic_id": clinic_id, "measured_at": NOON, "received_at": NOON, "comment": None, **sent}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Forty patients of the same age and build, three clinics, one of them empty, and five requests."""
    folder = str(tmp_path_factory.mktemp("tables"))
    people = [{"record_id": k, "patient_id": k, "clinic_id": 1 if k % 4 else 2, "recorded_at": NOON, "age": 50,
               "gender": "Male" if k % 2 else "Female", "height": 170.0, "weight": 68.0,
               **{m: ("High", "Low", "Medium")[k % 3] for m in ("cholesterol", "glucose", "blood_sugar")},
               **{h: "Yes" if k % 5 else "No" for h in ("smoking", "drinking", "yoga", "exercise", "gym")},
               "heart_disease": None if k == 39 else int(k < 10)} for k in range(40)]
    clinics = [{"clinic_id": c, "clinic_name": f"Clinic {c}", "region": "North", "opened_on": NOON.date(), "beds": 1} for c in (1, 2, 3)]
    requests = [request(1), request(2, smoking="maybe", height="0"), request(3, clinic_id=9, age="fifty"), request(4, height="180", weight="81"),
                request(5, clinic_id=9)]
    for name, rows in (("patients", people), ("clinics", clinics), ("score_requests", [*requests, requests[1]])):
        schema = schemas.BY_NAME[name]
        spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_disease_rate_of_an_empty_clinic(spark, tables):
    assert rows_of(rules.disease_rate_by_clinic(spark, tables)) == [
        (1, "Clinic 1", "North", 29, 7, 7 / 29), (2, "Clinic 2", "North", 10, 3, 0.3), (3, "Clinic 3", "North", 0, 0, None)]


def test_exploration_report(spark, tables):
    report = {(r["section"], r["name"], r["item"], r["position"]): r["value"] for r in patients.explore_patients(spark, tables).collect()}
    classes = {item: value for (section, _, item, _), value in report.items() if section == "class_distribution"}
    assert sorted(classes.values()) == [10, 30]  # the missing diagnosis gets the median, 0
    assert sum(v for (section, name, *_), v in report.items() if (section, name) == ("histogram", "age")) == 40
    levels = {item: value for (section, name, item, _), value in report.items() if (section, name) == ("marker_levels", "glucose")}
    assert levels == {"High": 14, "Low": 13, "Medium": 13}
    assert report["correlation", "age", "age", None] is None  # constant
    assert report["correlation", "cholesterol", "glucose", None] == pytest.approx(1)


def test_report_text(spark, scratch):
    report = spark.createDataFrame([("0", 0.5, 1.0, 2 / 3, 3.0), ("1", 0.0, 0.0, 0.0, 2.0), ("accuracy", 0.6, 0.6, 0.6, 5.0)],
                                   "label string, precision double, recall double, f1_score double, support double").coalesce(1)
    expected = ["              precision    recall  f1-score   support", "", "           0    0.5000    1.0000    0.6667         3",
                "           1    0.0000    0.0000    0.0000         2", "", "    accuracy                        0.6000         5"]
    assert [r["value"] for r in report_text(report).collect()] == expected
    write_report(report, scratch)
    assert [r["value"] for r in spark.read.text(f"{scratch}/report.txt").collect()] == expected
    assert spark.read.csv(f"{scratch}/report.csv", header=True).first()["label"] == "0"
