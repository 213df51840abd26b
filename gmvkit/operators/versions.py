"""Selection over the versioned fact: newest, as of an instant, audits.

The fact keeps one row per key (``gmv_date``, ``subsidiary``) and
calculation.  A null subsidiary is a key value, so every join or match on
the key is null-safe.  Grouping and window partitioning already treat
null as one group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gmvkit.functions.clock import instant_literal
from gmvkit.operators.latest import latest_records
from gmvkit.sources import schemas as S


def key_match(left: DataFrame, right: DataFrame,
              keys: list[str] | None = None) -> Column:
    """Null-safe equality on the fact key between two aliased frames."""
    keys = keys or S.FACT_KEY
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def newest_versions(fact: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each key's row with the greatest stamp, the flag ignored."""
    return latest_records(fact, keys or S.FACT_KEY, order="calculation_timestamp")


def pruned_to(df: DataFrame, column: str, wanted: DataFrame, of: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the values of column ``of`` of ``wanted``, a stored table.

    Only the least and the greatest value come to the driver.  As literal bounds
    they prune partitions and row groups, and they let Spark prune the partitions
    between them by the values themselves when it runs the join.
    """
    of = of or column
    least, greatest = wanted.agg(F.min(of), F.max(of)).first()
    values = wanted.where(F.col(of).between(F.lit(least), F.lit(greatest))).select(F.col(of).alias(column)).distinct()
    return df.where(F.col(column).between(F.lit(least), F.lit(greatest))).join(values, column, "left_semi")


def on_dates(df: DataFrame, dates: DataFrame, column: str = "gmv_date") -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the ``gmv_date`` values of ``dates``, a stored table."""
    return pruned_to(df, column, dates, "gmv_date")


def known_at(fact: DataFrame, instant: str | dt.datetime) -> DataFrame:
    """Versions calculated at or before ``instant`` (UTC)."""
    return fact.where(F.col("calculation_timestamp") <= instant_literal(instant))


def as_of(fact: DataFrame, instant: str | dt.datetime) -> DataFrame:
    """Each key's value as it was known at ``instant``."""
    return newest_versions(known_at(fact, instant))


def latest_flagged(fact: DataFrame) -> DataFrame:
    """Rows carrying the newest-version flag, as stored."""
    return fact.where(F.col("is_latest"))


def in_period(fact: DataFrame, start: str | dt.date | None,
              end: str | dt.date | None, column: str = "gmv_date") -> DataFrame:
    """Closed business-date range; either end may be open.

    On the partitioned fact the literal bounds prune partitions.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.to_date(F.lit(str(start))))
    if end is not None:
        cond = cond & (F.col(column) <= F.to_date(F.lit(str(end))))
    return fact.where(cond)
