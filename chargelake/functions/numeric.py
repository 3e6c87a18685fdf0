"""Numeric column helpers shared by the marts and reports.

Rounding and summing must give the same digits on every engine and every
partitioning of the data, because the daily and station figures aggregate
values that were already rounded at session grain. Two rules achieve that:

* ``rnd`` rounds half away from zero on the double value, computed as
  ``round(x * 10^n) / 10^n``. Rounding ``x * 10^n`` to an integer is exact,
  so the result does not depend on how the double prints.
* ``exact_sum`` adds values as decimals, so the order in which partial sums
  meet after a shuffle cannot change the last digit. Values that do not fit a
  decimal (NaN, infinities, magnitudes beyond 10^22) make the group fall back
  to the double sum, which propagates NaN and infinity as a double would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision used for exact sums: 22 integer digits and 6 fraction digits.
# Every rounded measure has at most 3 fraction digits.
EXACT_DECIMAL = "decimal(28,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: Column | str, digits: int) -> Column:
    """Round a double half away from zero to ``digits`` decimals; NaN stays NaN."""
    scale = float(10**digits)
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale)


def exact_sum(c: Column | str) -> Column:
    """Sum a double column through decimals, as a double.

    NULLs are skipped and an all-NULL group sums to NULL. If any non-NULL value
    has no decimal form (NaN, infinity, too large), the plain double sum is
    returned so that NaN and infinity propagate.
    """
    x = _col(c).cast("double")
    as_decimal = x.try_cast(EXACT_DECIMAL)
    unconvertible = F.count_if(x.isNotNull() & as_decimal.isNull())
    return F.when(unconvertible > 0, F.sum(x)).otherwise(
        F.sum(as_decimal).cast("double")
    )


def exact_mean(c: Column | str) -> Column:
    """Exact sum of the non-NULL values divided by their count (NULL if none)."""
    x = _col(c)
    return exact_sum(x) / F.count(x)


def is_finite_number(c: Column | str) -> Column:
    """True when the double is neither NULL nor NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)
