"""Shared fragments of the reference SQL (DuckDB dialect) that tests compare
queries against. Each fragment expands to plain SQL text."""

DISTINCT_PATIENTS = "SELECT DISTINCT * FROM patients"

CATEGORICAL = ["gender", "cholesterol", "glucose", "blood_sugar", "smoking", "drinking", "yoga", "exercise", "gym"]


def median_sql(table: str, column: str) -> str:
    """Exact median: the middle value, or the mean of the two middle values."""
    return (
        f"(SELECT avg(v) FROM (SELECT CAST({column} AS DOUBLE) AS v, "
        f"row_number() OVER (ORDER BY {column}) AS rn, count(*) OVER () AS n "
        f"FROM {table} WHERE {column} IS NOT NULL) WHERE rn = (n + 1) // 2 OR rn = (n + 2) // 2)"
    )


def mode_sql(table: str, column: str) -> str:
    """Most frequent non-null value, ties to the smallest string."""
    return (
        f"(SELECT v FROM (SELECT {column} AS v, count(*) AS c FROM {table} WHERE {column} IS NOT NULL "
        f"GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)"
    )


def training_bmi_sql(height: str, weight: str) -> str:
    """BMI in double, times 100, rounded half to even, divided by 100."""
    return (
        f"CASE WHEN {height} > 0 AND {weight} IS NOT NULL THEN "
        f"round_even({weight} / (({height} / 100.0) * ({height} / 100.0)) * 100.0, 0) / 100.0 END"
    )


def processed_sql() -> str:
    """The processed patient table: fills, BMI and level codes."""
    fills = ",\n".join(
        [f"coalesce(CAST({c} AS DOUBLE), {median_sql('d', c)}) AS {c}" for c in ["age", "height", "weight", "heart_disease"]]
        + [f"coalesce({c}, {mode_sql('d', c)}) AS {c}" for c in CATEGORICAL]
    )
    codes = ",\n".join(
        f"CAST(dense_rank() OVER (ORDER BY {c}) - 1 AS INTEGER) AS {c}_code" for c in CATEGORICAL
    )
    return f"""
WITH d AS ({DISTINCT_PATIENTS}),
f AS (SELECT record_id, patient_id, clinic_id, recorded_at, {fills} FROM d),
c AS (SELECT *, {codes} FROM f)
SELECT record_id, patient_id, clinic_id, recorded_at, age,
  CASE WHEN gender IS NULL THEN NULL ELSE gender_code END AS gender, height, weight,
  {", ".join(f"CASE WHEN {c} IS NULL THEN NULL ELSE {c}_code END AS {c}" for c in CATEGORICAL[1:])},
  heart_disease, {training_bmi_sql('height', 'weight')} AS BMI
FROM c"""


def round_nearest_sql(x: str, digits: int) -> str:
    """The ``digits``-decimal value nearest to the exact double ``x``, exact ties to even."""
    s = f"{float(10 ** digits)!r}::DOUBLE"
    prod = f"(({x}) * {s})"
    c = f"(({x}) * 134217729.0::DOUBLE)"
    hi = f"({c} - ({c} - ({x})))"
    lo = f"(({x}) - {hi})"
    err = f"(({hi} * {s} - {prod}) + {lo} * {s})"
    half = f"({prod} - floor({prod}) = 0.5::DOUBLE)"
    return (f"(CASE WHEN {half} AND {err} > 0 THEN ceil({prod}) WHEN {half} AND {err} < 0 THEN floor({prod}) "
            f"ELSE round_even({prod}, 0) END / {s})")


def strip_lower_sql(col: str) -> str:
    """Stripped, lower-cased text, as synonyms are looked up."""
    return f"lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"


def keyed_uniform_sql(seed: int, tag: str, key: str) -> str:
    """Uniform draw from the first 13 hex digits of md5('<seed>:<tag>:<key>')."""
    return (f"((CAST(('0x' || substr(md5('{seed}:{tag}:' || CAST({key} AS VARCHAR)), 1, 13)) AS BIGINT) + 0.5::DOUBLE)"
            f" / 4503599627370496.0::DOUBLE)")


def keyed_normal_sql(seed: int, tag: str, key: str) -> str:
    """Standard normal draw from two keyed uniforms (Box-Muller)."""
    u1 = keyed_uniform_sql(seed, f"{tag}_1", key)
    u2 = keyed_uniform_sql(seed, f"{tag}_2", key)
    return f"(sqrt(-2.0::DOUBLE * ln({u1})) * cos({2 * 3.141592653589793!r}::DOUBLE * {u2}))"
