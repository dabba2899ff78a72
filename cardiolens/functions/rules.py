"""The risk calculator's rules as Column expressions.

Each rule returns null for null input; Spark's ``least`` and ``greatest`` skip
nulls, so every use is guarded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardiolens import presets
from cardiolens.functions.rounding import round_nearest_half_even, round_scaled_half_even

_BP_ORDER = [presets.BP_CRISIS, presets.BP_STAGE2, presets.BP_STAGE1, presets.BP_ELEVATED, presets.BP_NORMAL]


def _bp_pick(systolic: Column, diastolic: Column, index: int) -> Column:
    s, d = systolic.cast("int"), diastolic.cast("int")
    value = lambda cls: F.lit(cls[index])
    picked = (
        F.when((s > 180) | (d > 120), value(presets.BP_CRISIS))
        .when((s >= 140) | (d >= 90), value(presets.BP_STAGE2))
        .when((s >= 130) | (d >= 80), value(presets.BP_STAGE1))
        .when((s >= 120) & (d < 80), value(presets.BP_ELEVATED))
        .otherwise(value(presets.BP_NORMAL))
    )
    return F.when(s.isNotNull() & d.isNotNull(), picked)


def bp_status(systolic: Column, diastolic: Column) -> Column:
    """Five-way blood pressure class; pressures are truncated to integers."""
    return _bp_pick(systolic, diastolic, 0)


def bp_severity(systolic: Column, diastolic: Column) -> Column:
    return _bp_pick(systolic, diastolic, 1)


def bp_adjustment(status: Column) -> Column:
    """Risk added for a blood pressure class; an unknown class adds 0."""
    mapping = F.create_map(*[F.lit(v) for cls in _BP_ORDER for v in (cls[0], cls[2])])
    return F.when(status.isNotNull(), F.coalesce(F.try_element_at(mapping, status), F.lit(0.0)))


def low_marker_count(markers: list[Column]) -> Column:
    """How many of the marker answers equal 'Low'."""
    total = F.lit(0)
    for m in markers:
        total = total + F.when(m == F.lit("Low"), 1).otherwise(0)
    return total


def low_marker_penalty(probability: Column, low_count: Column) -> Column:
    """``min(1, p + min(0.04, 0.02 * low))``: low markers raise the risk."""
    step = F.lit(presets.LOW_MARKER_STEP) * low_count
    capped = F.least(F.lit(presets.LOW_MARKER_CAP), step)
    return F.when(probability.isNotNull(), F.least(F.lit(1.0), probability + capped))


def confidence(probability: Column, prediction: Column) -> Column:
    """Probability of the predicted class: p for class 1, else 1 - p."""
    return F.when(prediction == 1, probability).when(prediction.isNotNull(), F.lit(1.0) - probability)


def combined_probability(probability: Column, status: Column) -> Column:
    """Probability plus the blood pressure adjustment, capped at 1."""
    return F.when(probability.isNotNull(), F.least(F.lit(1.0), probability + bp_adjustment(status)))


def risk_level(combined: Column) -> Column:
    """'Low' below 0.30, 'Moderate' below 0.50, else 'High'."""
    return (
        F.when(combined < presets.RISK_LOW_BELOW, F.lit("Low"))
        .when(combined < presets.RISK_MODERATE_BELOW, F.lit("Moderate"))
        .when(combined.isNotNull(), F.lit("High"))
    )


def unrounded_bmi(height_cm: Column, weight_kg: Column) -> Column:
    """BMI for the weight-class rule: height floored at 0.01 m, not rounded."""
    metres = F.greatest(height_cm / F.lit(100.0), F.lit(0.01))
    return F.when(height_cm.isNotNull() & weight_kg.isNotNull(), weight_kg / (metres * metres))


def bmi_status(bmi: Column) -> Column:
    """Underweight below 18.5, Normal below 25, Overweight below 30, else Obese."""
    return (
        F.when(bmi < presets.BMI_UNDERWEIGHT, F.lit("Underweight"))
        .when(bmi < presets.BMI_NORMAL, F.lit("Normal"))
        .when(bmi < presets.BMI_OVERWEIGHT, F.lit("Overweight"))
        .when(bmi.isNotNull(), F.lit("Obese"))
    )


def percent_scale(x: Column, full_scale: float) -> Column:
    """``x / full_scale * 100`` clamped to 0..100, as the meters show it."""
    scaled = x / F.lit(full_scale) * F.lit(100.0)
    return F.when(x.isNotNull(), F.least(F.lit(100.0), F.greatest(F.lit(0.0), scaled)))


def risk_label(prediction: Column) -> Column:
    return (
        F.when(prediction == 1, F.lit(presets.RISK_LABEL_POSITIVE))
        .when(prediction.isNotNull(), F.lit(presets.RISK_LABEL_NEGATIVE))
    )


def _weight_per_area(height_cm: Column, weight_kg: Column) -> Column:
    """``w / (h/100)^2``; infinite where a tiny height's square is zero, as in double arithmetic."""
    metres = height_cm / F.lit(100.0)
    return F.coalesce(F.try_divide(weight_kg, metres * metres), F.signum(weight_kg) * F.lit(float("inf")))


def training_bmi(height_cm: Column, weight_kg: Column) -> Column:
    """BMI as computed for training: ``w / (h/100)^2`` in double, then
    multiplied by 100, rounded half to even and divided by 100. Null for a
    missing or non-positive height."""
    return F.when((height_cm > 0) & weight_kg.isNotNull(), round_scaled_half_even(_weight_per_area(height_cm, weight_kg), 2))


def scoring_bmi(height_cm: Column, weight_kg: Column) -> Column:
    """BMI as computed when scoring: the 2-decimal value nearest to the double
    ``w / (h/100)^2``, exact ties to even."""
    return F.when((height_cm > 0) & weight_kg.isNotNull(), round_nearest_half_even(_weight_per_area(height_cm, weight_kg), 2))
