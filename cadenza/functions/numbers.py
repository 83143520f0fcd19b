"""Rounding and ratio expressions with exact decimal arithmetic.

Floating-point sums depend on the order rows arrive in, which differs between runs and
partitionings. Means and percentages are therefore computed on decimals and rounded there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadenza.functions.text import as_col

#: Decimal used to sum measures exactly; 12 fractional digits cover the exports' precision.
EXACT = "decimal(38,12)"


def exact_mean(c, places: int) -> Column:
    """Mean of the non-null values, rounded to ``places`` with ties to even; NULL if none."""
    c = as_col(c)
    total = F.sum(c.cast(EXACT))
    n = F.count(c)
    mean = F.try_divide(total, n.cast("decimal(20,0)"))
    return F.bround(mean, places).cast("double")


def percent(numerator, denominator, places: int = 2) -> Column:
    """``numerator * 100 / denominator`` rounded half away from zero; NULL when dividing by 0."""
    num = as_col(numerator).cast("decimal(20,0)") * F.lit(100)
    den = F.nullif(as_col(denominator).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    return F.round(F.try_divide(num, den), places).cast("double")


def hours(ms) -> Column:
    """Milliseconds as hours (double)."""
    return as_col(ms).cast("double") / 3_600_000.0


def minutes(ms) -> Column:
    """Milliseconds as minutes (double)."""
    return as_col(ms).cast("double") / 60_000.0
