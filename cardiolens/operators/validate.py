"""Projections, predicates and validation of incoming records.

Invalid rows are never silently dropped: checks produce an ``errors`` array
listing failing fields, so jobs can pass valid rows on and quarantine the
rest with their reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from cardiolens import presets
from cardiolens.functions.text import canonical_level, first_matching_name, parse_decimal
from cardiolens.operators.stages import quoted


def require_columns(df: DataFrame, names: list[str]) -> None:
    """Fail clearly when required columns are missing; runs no job."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def align_features(df: DataFrame, names: list[str], key: str | None = None) -> DataFrame:
    """Columns in training order, extras dropped; fails clearly on a missing one."""
    require_columns(df, names + ([key] if key else []))
    return df.select(*([quoted(key)] if key else []), *[quoted(n) for n in names])


def validate_records(df: DataFrame, checks: list[tuple[str, Column]], on_error: str = "quarantine") -> DataFrame:
    """Add ``errors`` (failing check names, in order) and ``is_valid``.

    With ``on_error="raise"`` the job stops at the first invalid row with a
    message naming its failing fields, as a single-record call would; with
    ``"quarantine"`` invalid rows stay in the result for routing.
    """
    checked = df.withColumn("errors", errors_array(checks)).withColumn("is_valid", F.size("errors") == 0)
    if on_error == "raise":
        bad = checked.where(~F.col("is_valid")).select("errors").limit(1).collect()
        if bad:
            raise ValueError(f"invalid record: failing fields {', '.join(bad[0]['errors'])}")
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'raise' or 'quarantine'")
    return checked


def select_numeric(df: DataFrame) -> list[str]:
    """Names of numeric and boolean columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (NumericType, BooleanType))]


def errors_array(checks: list[tuple[str, Column]]) -> Column:
    """Names of the failing checks, in the given order, each once."""
    flagged = F.array(*[F.when(failed, F.lit(name)) for name, failed in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def canonical_requests(df: DataFrame, key: str = "request_id", keep: list[str] | None = None) -> DataFrame:
    """Parse loosely typed request fields into canonical model inputs.

    Numbers become doubles when the stripped text is a finite decimal; level
    answers are mapped from their accepted spellings; anything else is null.
    """
    keep = ["clinic_id"] if keep is None else keep  # columns that pass through unchanged
    fields = {}
    for name in presets.REQUEST_FIELDS:
        if name in presets.REQUEST_NUMERIC_FIELDS:
            fields[name] = parse_decimal(F.col(name))
        else:
            fields[name] = canonical_level(F.col(name), presets.synonyms_for(name))
    return df.select(F.col(key), *[F.col(k) for k in keep], *[v.alias(k) for k, v in fields.items()])


def request_checks(canonical: DataFrame) -> list[tuple[str, Column]]:
    """Scoring rule set: every field present and accepted; height above 0."""
    checks = []
    for name in presets.REQUEST_FIELDS:
        failed = F.col(name).isNull()
        if name == "height":
            failed = failed | (F.col(name) <= 0)
        checks.append((name, failed))
    return checks


def validate_requests(canonical: DataFrame, key: str = "request_id") -> DataFrame:
    """Add ``errors`` and ``is_valid`` to canonical requests."""
    errors = errors_array(request_checks(canonical))
    return canonical.withColumn("errors", errors).withColumn("is_valid", F.size("errors") == 0)


def form_checks() -> list[tuple[str, Column]]:
    """Risk-calculator rule set, in the table's column order: inclusive ranges
    for the measurements, exact choices for the answers; a null fails."""
    order = ["age", "systolic_bp", "diastolic_bp", "height", "weight", "gender", "blood_sugar",
             "smoking_drinking", "glucose", "cholesterol"]
    checks = []
    for name in order:
        col = F.col(name)
        if name in presets.FORM_RANGES:
            lo, hi = presets.FORM_RANGES[name]
            ok = col.between(lo, hi)
        else:
            ok = col.isin(presets.FORM_CHOICES[name])
        checks.append((name, col.isNull() | ~ok))
    return checks


def validate_forms(df: DataFrame) -> DataFrame:
    """Add ``errors`` and ``is_valid`` to intake forms."""
    errors = errors_array(form_checks())
    return df.withColumn("errors", errors).withColumn("is_valid", F.size("errors") == 0)


def intake_input_columns() -> dict[str, Column]:
    """The twelve model inputs as expressions over calculator form columns:
    one smoking/drinking answer fills both habits; yoga, exercise and gym are
    'No'; marker answer 'Normal' is the model level 'Medium'."""
    to_model = F.create_map(*[F.lit(v) for pair in presets.FORM_LEVEL_TO_MODEL.items() for v in pair])
    level = lambda c: F.try_element_at(to_model, F.col(c))
    return {
        "age": F.col("age").cast("double"), "gender": F.col("gender"), "height": F.col("height"),
        "weight": F.col("weight"), "cholesterol": level("cholesterol"), "glucose": level("glucose"),
        "blood_sugar": level("blood_sugar"), "smoking": F.col("smoking_drinking"),
        "drinking": F.col("smoking_drinking"), "yoga": F.lit("No"), "exercise": F.lit("No"), "gym": F.lit("No"),
    }


def intake_model_inputs(df: DataFrame, key: str = "form_id") -> DataFrame:
    """Map calculator submissions to the twelve model inputs."""
    return df.select(F.col(key), *[v.alias(k) for k, v in intake_input_columns().items()])


def detect_target(columns: list[str]) -> tuple[str, bool]:
    """The column the training form proposes as target, and whether a name matched."""
    return first_matching_name(columns, presets.TARGET_NAMES)


def check_trainable(df: DataFrame, target: str, excluded: list[str]) -> DataFrame:
    """One row: target_column, rows, features, classes, trainable.

    A null counts as a class of its own for a text target and is ignored for
    a numeric one.
    """
    features = len([c for c in df.columns if c != target and c not in excluded])
    is_text = isinstance(df.schema[target].dataType, StringType)
    t = quoted(target)
    classes = F.count_distinct(t) + (F.max(t.isNull().cast("int")) if is_text else F.lit(0))
    return df.agg(F.count(F.lit(1)).alias("rows"), classes.cast("long").alias("classes")).select(
        F.lit(target).alias("target_column"), "rows", F.lit(features).alias("features"), "classes",
        ((F.col("rows") > 0) & F.lit(features > 0) & (F.col("classes") >= 2)).alias("trainable"),
    )


def assert_trainable(df: DataFrame, target: str, excluded: list[str]) -> None:
    """Stop with a clear message unless there are rows, a feature and two classes."""
    row = check_trainable(df, target, excluded).collect()[0]
    if row["rows"] == 0:
        raise ValueError("the table has no rows to train on")
    if row["features"] == 0:
        raise ValueError("no feature columns remain after removing the target")
    if row["classes"] < 2:
        raise ValueError(f"target {target!r} must contain at least two classes, found {row['classes']}")
