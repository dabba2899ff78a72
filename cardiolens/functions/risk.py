"""The linear heart-risk score, the logistic label model and keyed random draws."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardiolens import presets
from cardiolens.functions.text import normalized


def _level_is(text: Column, level: str, normalized_input: bool = False) -> Column:
    """Level comparison that ignores case and surrounding white space."""
    return (text if normalized_input else normalized(text)) == F.lit(level.lower())


def linear_risk(age: Column, weight: Column, levels: dict[str, Column], normalized_input: bool = False) -> Column:
    """Weighted sum of centred age and weight, marker levels and habits.

    ``levels`` maps each of cholesterol, glucose, blood_sugar, smoking,
    drinking, yoga, exercise and gym to its column. Terms are added in a fixed
    order so the double result is reproducible. Null when any input is null.
    """
    risk = F.lit(presets.AGE_WEIGHT) * (age - F.lit(presets.AGE_CENTER))
    risk = risk + F.lit(presets.WEIGHT_WEIGHT) * (weight - F.lit(presets.WEIGHT_CENTER))
    for name, level_weights in presets.LEVEL_WEIGHTS.items():
        col = levels[name]
        term = F.lit(0.0)
        for level, w in level_weights.items():
            term = F.when(_level_is(col, level, normalized_input), F.lit(w)).otherwise(term)
        risk = risk + term
    for name, w in presets.HABIT_WEIGHTS:
        hit = F.when(_level_is(levels[name], "Yes", normalized_input), F.lit(abs(w))).otherwise(F.lit(0.0))
        risk = risk + hit if w > 0 else risk - hit
    inputs_present = age.isNotNull() & weight.isNotNull()
    for col in levels.values():
        inputs_present = inputs_present & col.isNotNull()
    return F.when(inputs_present, risk)


def with_linear_risk(df, out: str = "risk", age: str = "age", weight: str = "weight",
                     level_cols: list[str] | None = None):
    """Add the linear risk score as column ``out``.

    Each level column is normalized once in its own projection, so the
    stripping and lower-casing is not repeated for every level compared.
    """
    level_cols = presets.CATEGORICAL_COLUMNS[1:] if level_cols is None else level_cols
    temps = {f"_norm_{c}": normalized(F.col(c)) for c in level_cols}
    staged = df.withColumns(temps)
    levels = {c: F.col(f"_norm_{c}") for c in level_cols}
    return staged.withColumn(out, linear_risk(F.col(age), F.col(weight), levels, normalized_input=True)).drop(*temps)


def noise_free_probability(risk: Column) -> Column:
    """``1 / (1 + exp(1.2 - risk))``: the label probability without noise."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-presets.LOGIT_INTERCEPT) - risk))


def keyed_uniform(seed: int, tag: str, key: Column) -> Column:
    """A uniform draw in (0, 1) that depends only on seed, tag and key.

    The first 13 hex digits of ``md5("<seed>:<tag>:<key>")`` give 52 bits;
    the draw is ``(h + 0.5) / 2**52``. The same draw is reproducible in any
    engine with MD5, independent of partitioning or file order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:{tag}:"), key.cast("string")))
    bits = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(2 ** 52))


def keyed_normal(seed: int, tag: str, key: Column) -> Column:
    """A standard normal draw from two keyed uniforms (Box-Muller)."""
    u1 = keyed_uniform(seed, f"{tag}_1", key)
    u2 = keyed_uniform(seed, f"{tag}_2", key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def logistic_label(risk: Column, seed: int, key: Column,
                   intercept: float = presets.LOGIT_INTERCEPT,
                   noise_sd: float = presets.LABEL_NOISE_SD) -> Column:
    """Draw a 0/1 label: 1 when ``u < sigmoid(intercept + risk + noise)``."""
    noise = F.lit(noise_sd) * keyed_normal(seed, "noise", key)
    logit = F.lit(intercept) + risk + noise
    threshold = F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))
    return F.when(risk.isNotNull(), (keyed_uniform(seed, "label", key) < threshold).cast("int"))
