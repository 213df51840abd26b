"""Money handling: exact decimal sums, cent comparison of stored doubles.

Sums run on ``decimal(18,2)`` amounts, so they are exact; the fact stores
them as doubles.  To test whether a stored double and a fresh decimal sum
are the same total, both are brought to whole cents first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(38,2)"


def as_cents(column: Column) -> Column:
    """Round a double or decimal total to cents; null stays null."""
    return column.cast(CENTS)


def zero_if_null(column: Column) -> Column:
    return F.coalesce(as_cents(column), F.lit(0).cast(CENTS))


def differs_in_cents(left: Column, right: Column) -> Column:
    """Totals differ at cent precision, a missing or null total being 0."""
    return zero_if_null(left) != zero_if_null(right)


def to_double(column: Column) -> Column:
    return column.cast("double")
