"""Null-safe arithmetic that follows pandas' missing-value rules under ANSI SQL.

ANSI mode makes ``/`` raise on a zero divisor; the helpers here return null
instead, and treat NaN as missing, which is what the analyses expect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftwright.functions.dates import as_column

# Money, quantities and points are summed as decimals with this many places, so
# a total is the exact sum of the line values and summation order cannot change it.
SUM_SCALE = 6
SUM_TYPE = f"decimal(22,{SUM_SCALE})"


def finite_or_null(c: str | Column) -> Column:
    """Null for NaN and for plus or minus infinity."""
    col = as_column(c)
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double; null for a zero or null divisor or a non-finite result."""
    q = F.try_divide(as_column(num).cast("double"), as_column(den).cast("double"))
    return finite_or_null(q)


def safe_log1p(c: str | Column) -> Column:
    """``ln(1 + x)``, null where ``1 + x <= 0``."""
    col = as_column(c).cast("double")
    return F.when(col > F.lit(-1.0), F.log1p(col))


def exact_sum(c: str | Column) -> Column:
    """Sum of a numeric column with nulls as 0, exact in decimal and rounded once to double."""
    return F.coalesce(F.sum(F.coalesce(as_column(c), F.lit(0)).cast(SUM_TYPE)), F.lit(0).cast(SUM_TYPE))


def as_exact(c: str | Column) -> Column:
    """A value cast to the exact decimal used by :func:`exact_sum`; null counts 0."""
    return F.coalesce(as_column(c).cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE))


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves to even, on the binary value.

    ``bround`` works on the decimal expansion and differs from rounding the
    scaled double (``rint``) at values such as 1.015.
    """
    scale = float(10 ** places)
    return F.rint(as_column(c) * F.lit(scale)) / F.lit(scale)
