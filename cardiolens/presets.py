"""Column names, vocabularies, coefficients and thresholds of the heart-disease
risk model. Every operator takes these as parameters; this module is the preset
that reproduces the project's own behaviour."""

# Raw patient table: numeric measurements, the nine categorical answers and the label.
NUMERIC_COLUMNS = ["age", "height", "weight"]
CATEGORICAL_COLUMNS = [
    "gender", "cholesterol", "glucose", "blood_sugar",
    "smoking", "drinking", "yoga", "exercise", "gym",
]
LABEL = "heart_disease"
BMI = "BMI"

# Order of the 13 model features, and the four standardized ones.
FEATURE_ORDER = [
    "age", "gender", "height", "weight", "cholesterol", "glucose", "blood_sugar",
    "smoking", "drinking", "yoga", "exercise", "gym", "BMI",
]
SCALED_COLUMNS = ["age", "height", "weight", "BMI"]

# The twelve fields a scoring request carries, in the order errors are listed.
REQUEST_FIELDS = [
    "age", "gender", "height", "weight", "cholesterol", "glucose", "blood_sugar",
    "smoking", "drinking", "yoga", "exercise", "gym",
]
REQUEST_NUMERIC_FIELDS = ["age", "height", "weight"]

# Accepted spellings when scoring, after stripping white space and lower-casing.
GENDER_SYNONYMS = {"m": "Male", "male": "Male", "f": "Female", "female": "Female"}
LEVEL_SYNONYMS = {"low": "Low", "normal": "Medium", "medium": "Medium", "med": "Medium", "high": "High"}
YES_NO_SYNONYMS = {
    "yes": "Yes", "y": "Yes", "true": "Yes", "1": "Yes",
    "no": "No", "n": "No", "false": "No", "0": "No",
}
LEVEL_FIELDS = ["cholesterol", "glucose", "blood_sugar"]
HABIT_FIELDS = ["smoking", "drinking", "yoga", "exercise", "gym"]


def synonyms_for(field: str) -> dict:
    """Accepted spellings of one request field."""
    if field == "gender":
        return GENDER_SYNONYMS
    if field in LEVEL_FIELDS:
        return LEVEL_SYNONYMS
    if field in HABIT_FIELDS:
        return YES_NO_SYNONYMS
    raise ValueError(f"no vocabulary for field {field!r}")


# Linear heart-risk score: centred age and weight, marker levels and habits.
AGE_CENTER, AGE_WEIGHT = 45, 0.04
WEIGHT_CENTER, WEIGHT_WEIGHT = 75, 0.015
LEVEL_WEIGHTS = {
    "cholesterol": {"High": 0.70, "Medium": 0.35},
    "glucose": {"High": 0.55, "Medium": 0.25},
    "blood_sugar": {"High": 0.65, "Medium": 0.30},
}
# Habit terms in the order they are added; negative weights lower the risk.
HABIT_WEIGHTS = [("smoking", 0.45), ("drinking", 0.25), ("yoga", -0.22), ("exercise", -0.30), ("gym", -0.20)]

# Logistic label model on top of the risk score.
LOGIT_INTERCEPT = -1.2
LABEL_NOISE_SD = 0.6
RULE_THRESHOLD = 1.2  # rule prediction: 1 when risk > 1.2
DEFAULT_SEED = 42

# Synthetic cohort distributions: weighted categories in listed order.
COHORT_AGE_RANGE = (25, 80)
COHORT_CATEGORIES = {
    "gender": [("Male", 0.52), ("Female", 0.48)],
    "cholesterol": [("Low", 0.30), ("Medium", 0.45), ("High", 0.25)],
    "glucose": [("Low", 0.35), ("Medium", 0.45), ("High", 0.20)],
    "blood_sugar": [("Low", 0.40), ("Medium", 0.40), ("High", 0.20)],
    "smoking": [("Yes", 0.30), ("No", 0.70)],
    "drinking": [("Yes", 0.35), ("No", 0.65)],
    "yoga": [("Yes", 0.35), ("No", 0.65)],
    "exercise": [("Yes", 0.45), ("No", 0.55)],
    "gym": [("Yes", 0.30), ("No", 0.70)],
}
# Clipped normals: (mean, standard deviation, lower clip, upper clip).
COHORT_NORMALS = {"height": (168.0, 10.0, 145.0, 200.0), "weight": (72.0, 14.0, 40.0, 140.0)}

# Blood pressure classes, first match wins: (status, severity, risk adjustment).
BP_CRISIS = ("Hypertensive Crisis", "error", 0.30)
BP_STAGE2 = ("High Blood Pressure (Stage 2)", "warning", 0.20)
BP_STAGE1 = ("High Blood Pressure (Stage 1)", "warning", 0.10)
BP_ELEVATED = ("Elevated", "info", 0.05)
BP_NORMAL = ("Normal", "success", 0.0)

# What to tell a person in each blood pressure class.
BP_ADVICE = {
    "Hypertensive Crisis": "This reading is dangerously high. Get urgent medical help now.",
    "High Blood Pressure (Stage 2)": "Your blood pressure is high. Have a doctor review it soon.",
    "High Blood Pressure (Stage 1)": "Your blood pressure is raised. Change your lifestyle, such as diet and exercise, and have it followed up.",
    "Elevated": "Your blood pressure is above normal. A healthier lifestyle should bring it down.",
    "Normal": "Your blood pressure is in the normal range.",
}

# BMI classes: upper bounds (exclusive) of Underweight, Normal and Overweight.
BMI_UNDERWEIGHT, BMI_NORMAL, BMI_OVERWEIGHT = 18.5, 25.0, 30.0
BMI_FULL_SCALE = 40.0  # BMI meter shows bmi / 40 as a percentage

# Combined risk levels: Low below 0.30, Moderate below 0.50, else High.
RISK_LOW_BELOW, RISK_MODERATE_BELOW = 0.30, 0.50
LOW_MARKER_STEP, LOW_MARKER_CAP = 0.02, 0.04

# Risk calculator form: inclusive ranges and accepted values.
FORM_RANGES = {
    "age": (1, 120), "systolic_bp": (50, 250), "diastolic_bp": (30, 150),
    "height": (50, 250), "weight": (10, 300),
}
FORM_CHOICES = {
    "gender": ["Male", "Female"],
    "blood_sugar": ["Normal", "Low", "High"],
    "glucose": ["Normal", "Low", "High"],
    "cholesterol": ["Normal", "Low", "High"],
    "smoking_drinking": ["Yes", "No"],
}
# Form marker answers as model levels.
FORM_LEVEL_TO_MODEL = {"Normal": "Medium", "Low": "Low", "High": "High"}

# Scoring output labels.
RISK_LABEL_POSITIVE = "Heart disease risk"
RISK_LABEL_NEGATIVE = "No heart disease risk"

# Column names that the training form proposes as the target, in this order of preference.
TARGET_NAMES = ["target", "output", "heart_disease", "disease", "label"]

# Tokens read as missing in CSV files (the common spreadsheet and pandas set).
CSV_MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Forest settings.
RISK_FOREST_TREES = 100
UPLOAD_FOREST_TREES = 200
FEATURES_PER_SPLIT = "3"
TEST_SIZE = 0.2
