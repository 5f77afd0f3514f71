"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_even(col, digits: int = 0) -> Column:
    """NumPy-style rounding of a double: ties to even on the scaled binary value.

    ``bround`` works on the decimal text of the double and so rounds 1.015 to 1.02;
    ``rint`` on the scaled value gives NumPy's 1.01.
    """
    scale = 10.0 ** digits
    if digits == 0:
        return F.rint(_c(col))
    return F.rint(_c(col) * scale) / scale


def safe_div(num, den) -> Column:
    """``num / den`` as double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def pct(num, den) -> Column:
    """``100 * num / den``, NULL when the divisor is 0."""
    return F.lit(100.0) * safe_div(num, den)
