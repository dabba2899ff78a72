"""Synthetic patient cohorts drawn per row from keyed hashes.

Every draw is a function of the seed, a tag and the row key, so the same keys
give the same rows on any partitioning, and another engine with MD5 can
reproduce them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolens import presets
from cardiolens.functions.risk import keyed_normal, keyed_uniform, linear_risk, logistic_label
from cardiolens.functions.rounding import round_scaled_half_even


def weighted_category(u: Column, choices: list[tuple[str, float]]) -> Column:
    """The first level whose cumulative probability exceeds ``u``."""
    expr = F.lit(choices[-1][0])
    cumulative = []
    total = 0.0
    for level, p in choices:
        total += p
        cumulative.append((level, total))
    for level, bound in reversed(cumulative[:-1]):
        expr = F.when(u < F.lit(bound), F.lit(level)).otherwise(expr)
    return expr


def clipped_normal(z: Column, mean: float, sd: float, lo: float, hi: float, digits: int = 1) -> Column:
    """``mean + sd * z`` clipped to [lo, hi], then rounded half to even."""
    x = F.lit(mean) + F.lit(sd) * z
    return round_scaled_half_even(F.least(F.lit(hi), F.greatest(F.lit(lo), x)), digits)


def draw_column(spec: tuple, seed: int, tag: str, key: Column) -> Column:
    """One column from its distribution spec, drawn per row from keyed hashes:
    ``("uniform_int", lo, hi)`` (inclusive), ``("category", [(level, p), ...])``
    or ``("normal", mean, sd, lo, hi, digits)`` (clipped, then rounded)."""
    kind = spec[0]
    if kind == "uniform_int":
        lo, hi = spec[1], spec[2]
        return (F.lit(lo) + F.floor(F.lit(hi - lo + 1) * keyed_uniform(seed, tag, key))).cast("int")
    if kind == "category":
        return weighted_category(keyed_uniform(seed, tag, key), spec[1])
    if kind == "normal":
        mean, sd, lo, hi, digits = spec[1:]
        return clipped_normal(keyed_normal(seed, tag, key), mean, sd, lo, hi, digits)
    raise ValueError(f"unknown distribution {kind!r}")


def synthesize_table(keys: DataFrame, key: str, spec: dict[str, tuple], seed: int = presets.DEFAULT_SEED,
                     key_name: str = "row_id") -> DataFrame:
    """A table with one row per key and one column per spec entry, each
    drawn from a hash of (seed, column name, key)."""
    k = F.col(key)
    return keys.select(k.alias(key_name), *[draw_column(s, seed, name, k).alias(name) for name, s in spec.items()])


def cohort_spec() -> dict[str, tuple]:
    """The patient cohort's distributions, in table column order."""
    lo, hi = presets.COHORT_AGE_RANGE
    spec = {"age": ("uniform_int", lo, hi), "gender": ("category", presets.COHORT_CATEGORIES["gender"])}
    for name in ("height", "weight"):
        spec[name] = ("normal", *presets.COHORT_NORMALS[name], 1)
    for name in presets.CATEGORICAL_COLUMNS[1:]:
        spec[name] = ("category", presets.COHORT_CATEGORIES[name])
    return spec


def generate_cohort(keys: DataFrame, key: str, seed: int = presets.DEFAULT_SEED) -> DataFrame:
    """One synthetic patient per key, with a label from the logistic model."""
    drawn = synthesize_table(keys, key, cohort_spec(), seed)
    risk = linear_risk(F.col("age"), F.col("weight"), {c: F.col(c) for c in presets.CATEGORICAL_COLUMNS[1:]})
    return drawn.withColumn("heart_disease", logistic_label(risk, seed, F.col("row_id")))
