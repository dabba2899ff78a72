"""Declared schemas of the input tables, so reads never infer types."""

from pyspark.sql import types as T

_S, _I, _L, _D, _B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
_TS, _DT = T.TimestampType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CLINICS = _struct(("clinic_id", _I), ("clinic_name", _S), ("region", _S), ("opened_on", _DT), ("beds", _I))

PATIENTS = _struct(
    ("record_id", _L), ("patient_id", _L), ("clinic_id", _I), ("recorded_at", _TS),
    ("age", _I), ("gender", _S), ("height", _D), ("weight", _D),
    ("cholesterol", _S), ("glucose", _S), ("blood_sugar", _S),
    ("smoking", _S), ("drinking", _S), ("yoga", _S), ("exercise", _S), ("gym", _S),
    ("heart_disease", _I),
)

SCORE_REQUESTS = _struct(
    ("request_id", _L), ("clinic_id", _I), ("measured_at", _TS), ("received_at", _TS),
    ("age", _S), ("gender", _S), ("height", _S), ("weight", _S),
    ("cholesterol", _S), ("glucose", _S), ("blood_sugar", _S),
    ("smoking", _S), ("drinking", _S), ("yoga", _S), ("exercise", _S), ("gym", _S),
    ("comment", _S),
)

INTAKE_FORMS = _struct(
    ("form_id", _L), ("clinic_id", _I), ("submitted_at", _TS), ("received_at", _TS),
    ("age", _I), ("systolic_bp", _I), ("diastolic_bp", _I), ("height", _D), ("weight", _D),
    ("gender", _S), ("blood_sugar", _S), ("smoking_drinking", _S), ("glucose", _S), ("cholesterol", _S),
)

STUDY_UPLOAD = _struct(
    ("record_no", _S), ("age", _I), ("sex", _S), ("chest_pain", _S), ("resting_bp", _I),
    ("serum_chol", _D), ("fasting_sugar", _B), ("rest_ecg", _S), ("max_hr", _I),
    ("exercise_angina", _S), ("st_depression", _D), ("smoker", _B), ("region", _S), ("disease", _S),
)

BY_NAME = {
    "clinics": CLINICS,
    "patients": PATIENTS,
    "score_requests": SCORE_REQUESTS,
    "intake_forms": INTAKE_FORMS,
    "study_upload": STUDY_UPLOAD,
}

# Key column of each table: its first column.
KEYS = {
    "clinics": "clinic_id",
    "patients": "record_id",
    "score_requests": "request_id",
    "intake_forms": "form_id",
    "study_upload": "record_no",
}
