"""Exact money arithmetic.

Charges are DECIMAL(10,2).  Summing them as decimals is exact; the result is
turned into a double only at the end, so totals agree to the cent with any
other engine that sums decimals.  Means divide the exact sum by the count of
non-NULL values instead of using a decimal ``avg``, whose scale is capped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c) -> Column:
    """Sum as an exact decimal (NULL when there is no non-NULL value)."""
    return F.sum(_col(c).cast("decimal(20,2)"))


def money_sum(c) -> Column:
    """Exact decimal sum returned as a double; NULL when there is nothing."""
    return exact_sum(c).cast("double")


def money_sum_or_zero(c) -> Column:
    """Exact sum as a double, 0.0 when there is no non-NULL value."""
    return F.coalesce(money_sum(c), F.lit(0.0))


def money_mean(c) -> Column:
    """Mean of non-NULL values from the exact sum; NULL when there is none."""
    col = _col(c)
    return F.try_divide(exact_sum(col).cast("double"), F.count(col).cast("double"))
