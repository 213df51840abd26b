"""Top-k operators with deterministic tie-breaking.

``top_k`` is a global sort with a limit, which Spark plans as
``TakeOrderedAndProject``: every task keeps its own k best and one task
merges them, so nothing but k rows per task moves.  ``top_n_per_group``
is a ``row_number`` window with a rank filter, planned as a
``WindowGroupLimit`` before and after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, tie_breakers: Sequence[str]) -> list[Column]:
    return [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_breakers]


def top_k(df: DataFrame, measure: str, k: int,
          tie_breakers: Sequence[str] = ()) -> DataFrame:
    """The k rows with the greatest measure; nulls last, ties by the breakers."""
    return df.orderBy(*_order(measure, tie_breakers)).limit(k)


def rank_within(df: DataFrame, groups: Sequence[str], measure: str,
                tie_breakers: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Number rows 1..n per group by descending measure."""
    w = Window.partitionBy(*groups).orderBy(*_order(measure, tie_breakers))
    return df.withColumn(rank_col, F.row_number().over(w))


def top_n_per_group(df: DataFrame, groups: Sequence[str], measure: str, n: int,
                    tie_breakers: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """At most n rows per group; ties never widen the result."""
    ranked = rank_within(df, groups, measure, tie_breakers, rank_col)
    return ranked.where(F.col(rank_col) <= n)
