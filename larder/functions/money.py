"""Exact decimal arithmetic for money and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
SUM_MONEY = "decimal(28,2)"
AMOUNT = "decimal(10,2)"
# The largest value a stored DECIMAL(10,2) amount can hold.
MAX_AMOUNT = "99999999.99"

# Just above what any stored column can hold. Amounts beyond it count as this, so that they stay comparable.
AMOUNT_CEILING = "10000000000000000"


def wide_amount(col: Column) -> Column:
    """An amount rounded half-up to cents, in a type wider than stored amounts: a value that can't be stored
    stays larger than any that can, instead of becoming NULL."""
    ceiling = F.lit(AMOUNT_CEILING).cast(SUM_MONEY)
    return F.when(col > ceiling, ceiling).otherwise(F.round(col, 2).try_cast(SUM_MONEY))


def cents(col: Column, to: str = MONEY) -> Column:
    """Round half-up to two decimals (Spark's ``round`` on decimals is half-up)."""
    return F.round(col, 2).cast(to)


def mean_as_double(col: Column) -> Column:
    """The plain mean of the non-NULL values as a double, computed from an exact decimal sum."""
    return F.sum(col).cast("double") / F.count(col)
