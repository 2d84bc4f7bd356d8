"""Rounding, exact means and number formatting.

All rounding in the price-bar tables is "halves away from zero" applied to the value
scaled by ``10**n``: ``rnd(x, n) = round(x * 10**n) / 10**n``. Spark's ``round`` with
scale 0 rounds the double's shortest decimal form half-up, which for a scaled value
is exactly half away from zero. The same rule is implemented for Python workers in
``round_half_away`` so that the recursive averages agree bit for bit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used for exact window sums: 20 integer digits, 18 fractional digits.
EXACT_DECIMAL = "decimal(38,18)"


def rnd(col: Column | str, places: int) -> Column:
    """Round a double column half away from zero to ``places`` decimals."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    return F.round(c * F.lit(scale)) / F.lit(scale)


def rnd_decimal(col: Column, places: int) -> Column:
    """Round an exact decimal half away from zero and return it as a double."""
    return F.round(col, places).cast("double")


def exact(col: Column | str) -> Column:
    """The exact decimal value of a double, for sums that must not lose digits."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(EXACT_DECIMAL)


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL: Spark orders NaN above every number, which would poison
    comparisons and aggregates downstream."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def plain_number(col: Column | str) -> Column:
    """Print a number as a plain decimal with at most 6 decimals and no trailing
    zeros or point: 15.0 -> '15', 15.01 -> '15.01', -3.5 -> '-3.5'."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.try_cast("decimal(38,6)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")


def round_half_away(x: float) -> float:
    """Python twin of ``F.round(x)``: nearest integer, halves away from zero."""
    if x != x or x in (math.inf, -math.inf):
        return x
    t = math.trunc(x)
    f = x - t
    if f >= 0.5:
        t += 1
    elif f <= -0.5:
        t -= 1
    return float(t) + 0.0


def rnd_py(x: float, places: int) -> float:
    """Python twin of ``rnd``."""
    scale = float(10 ** places)
    return round_half_away(x * scale) / scale
