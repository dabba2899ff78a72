"""Decimal rounding of doubles with exactly specified semantics.

Spark's ``round`` is half-up and ``bround`` rounds the shortest decimal string,
so neither gives the two rules used by the risk model:

* ``round_scaled_half_even``: multiply, round half to even on the double
  product, divide (training-time BMI).
* ``round_nearest_half_even``: the decimal nearest to the exact binary value of
  the double, exact ties to even (scoring-time BMI and probabilities).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def round_scaled_half_even(x: Column, digits: int) -> Column:
    """``rint(x * 10**digits) / 10**digits``; null stays null."""
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_nearest_half_even(x: Column, digits: int) -> Column:
    """Round to the ``digits``-decimal value nearest to the exact value of ``x``.

    The product ``x * 10**digits`` is formed with its exact rounding error
    (Dekker's split; the scale has few significant bits, so the error term is
    exact). The rounded product only lands on a half-integer when the true
    product is at, just above or just below that half; the error's sign then
    decides, and a zero error is a true tie, resolved to even.
    """
    scale = float(10 ** digits)
    s = F.lit(scale)
    product = x * s
    c = x * F.lit(_SPLITTER)
    high = c - (c - x)
    low = x - high
    error = (high * s - product) + low * s
    halfway = (product - F.floor(product)) == F.lit(0.5)
    whole = (
        F.when(halfway & (error > 0), F.ceil(product).cast("double"))
        .when(halfway & (error < 0), F.floor(product).cast("double"))
        .otherwise(F.rint(product))
    )
    return F.when(x.isNull() | F.isnan(x), x).otherwise(whole / s)
