"""Run clocks: the processing day and the calculation stamp.

Both are parameters of a run, fixed once, so that a missed day can be
rerun and every row of a run carries the same stamp.  The defaults
reproduce the daily schedule: yesterday's arrivals, stamped now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Daily runs for arrival day D are stamped on D + 1 at this UTC time.
RUN_HOUR_UTC = 6


def processing_date(spark: SparkSession) -> dt.date:
    """Yesterday in the session time zone, evaluated once on the cluster."""
    row = spark.range(1).select(
        F.date_sub(F.current_timestamp(), 1).cast("date").alias("d")).first()
    return row["d"]


def calculation_clock(spark: SparkSession) -> dt.datetime:
    """The instant that stamps a run, as naive UTC, read once so every row shares it."""
    micros = spark.range(1).select(F.unix_micros(F.current_timestamp()).alias("t")).first()["t"]
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


def parse_day(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def parse_instant(value: str | dt.datetime) -> dt.datetime:
    """A naive UTC ``datetime`` from an ISO string or a ``datetime``."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return parse_instant(dt.datetime.fromisoformat(value))


def instant_literal(value: str | dt.datetime) -> Column:
    """A UTC instant as a timestamp literal, independent of the session zone."""
    instant = parse_instant(value)
    epoch = dt.datetime(1970, 1, 1)
    micros = (instant - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def stamp_after_day(day: Column) -> Column:
    """The run stamp of arrival day ``day``: the next day at 06:00 UTC."""
    seconds = (F.unix_date(day).cast("long") + 1) * 86400 + RUN_HOUR_UTC * 3600
    return F.timestamp_seconds(seconds)


def stamp_after(day: str | dt.date) -> dt.datetime:
    """Python value of :func:`stamp_after_day` for one day."""
    d = parse_day(day)
    return dt.datetime(d.year, d.month, d.day) + dt.timedelta(days=1, hours=RUN_HOUR_UTC)
