"""Rounding, truncation and division rules as native Spark expressions.

Three rounding rules are in use:

* ``round_half_up``: SQL report rounding. Spark's ``round`` on a double reads the double as its
  shortest decimal text and rounds halves away from zero, so 1.005 gives 1.01.
* ``round_half_even``: array-style rounding, ``rint(x * 10^d) / 10^d``, so 1.015 gives 1.01.
* ``int_part``: truncation toward zero of a double, as a cast to INT does.

Divisions never raise: a zero denominator gives NULL (``ratio``) or IEEE signed infinity
(``ieee_ratio``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def round_half_up(col: Column, digits: int) -> Column:
    """Round halves away from zero on the double's shortest decimal text."""
    return F.round(col, digits)


def round_half_even(col: Column, digits: int) -> Column:
    """``rint(x * 10^digits) / 10^digits``: nearest, halves to even, on the scaled double."""
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def int_part(col: Column) -> Column:
    """Integer part toward zero, as INT; NULL stays NULL."""
    return col.cast("int")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` in double precision; NULL when ``den`` is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ieee_ratio(num: Column, den: Column) -> Column:
    """``num / den`` with IEEE behaviour on a zero denominator.

    A non-zero numerator over zero gives signed infinity; 0/0 gives NULL (not NaN), and any NULL
    operand gives NULL.
    """
    n = num.cast("double")
    d = den.cast("double")
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(
            d == 0,
            F.when(n > 0, F.lit(POS_INF)).when(n < 0, F.lit(NEG_INF)).otherwise(F.lit(None).cast("double")),
        )
        .otherwise(F.try_divide(n, d))
    )


def clip(col: Column, low: float, high: float) -> Column:
    """Clip into ``[low, high]``; NULL stays NULL (``least``/``greatest`` alone would not)."""
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(col.cast("double"), F.lit(float(low))), F.lit(float(high)))
    )


def flag(condition: Column) -> Column:
    """A boolean that is false, not NULL, when the condition cannot be decided."""
    return F.coalesce(condition, F.lit(False))
