"""Rounding and guarded arithmetic.

All money and ratio outputs use one rounding rule: scale by 10^places, round
half to even (``rint``), scale back. This is the rule of NumPy and pandas
``round``; Spark's ``round`` (half up) and ``bround`` on the unscaled double
disagree with it on many ties of binary fractions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(col: Column | str, places: int) -> Column:
    """Half-to-even rounding of a double at ``places`` decimals."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def r2(col: Column | str) -> Column:
    return round_even(col, 2)


def r3(col: Column | str) -> Column:
    return round_even(col, 3)


def r4(col: Column | str) -> Column:
    return round_even(col, 4)


def r5(col: Column | str) -> Column:
    return round_even(col, 5)


def r6(col: Column | str) -> Column:
    return round_even(col, 6)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, NULL when ``den`` is NULL or zero (never raises under ANSI)."""
    return F.when(den != 0, num / den)


def cents_mean(col: Column | str) -> Column:
    """Mean of a column of cent amounts, summed exactly as integer cents.

    The result does not depend on partitioning or summation order, and a
    half-cent mean stays an exact tie for half-to-even rounding.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(F.rint(c * 100).cast("long")) / F.count(c) / 100.0
