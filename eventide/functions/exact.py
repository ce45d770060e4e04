"""Sums of doubles that don't depend on the order of the rows and take any value.

A double that ``decimal(38,18)`` holds exactly is summed as a decimal. Others, such as 1e21 or
1e-20, are summed as doubles beside it, so that no value stops a job or is cut.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,18)"
# Larger values are left to doubles: a million of this size still fit the decimal sum.
LARGEST = 1e14


def exact(value: Column) -> Column:
    """``value`` as a decimal, or NULL where that would change or overflow it."""
    number = F.when(F.abs(value) < LARGEST, value).try_cast(EXACT)
    return F.when(number.cast("double") == value, number)


def rest(value: Column) -> Column:
    """``value`` where ``exact`` is NULL."""
    return F.when(exact(value).isNull(), value)


def exact_sum(value: Column) -> Column:
    """Aggregate: the sum as a double; NULL without a non-NULL value."""
    return F.when(F.count(value) > 0, F.coalesce(F.sum(exact(value)).cast("double"), F.lit(0.0))
                  + F.coalesce(F.sum(rest(value)), F.lit(0.0)))
