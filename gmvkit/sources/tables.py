"""Reading the logs and the fact, and taking arrival-day slices.

Every reader selects columns by name, so a partitioned copy (which moves
the partition column last) reads the same as a flat file, and Catalyst
prunes the Parquet scan to what a query uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gmvkit.sources import schemas as S


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its known column order."""
    df = spark.read.parquet(table_path(data_dir, name))
    columns = {
        S.PURCHASE: S.PURCHASE_COLUMNS,
        S.PURCHASE_EXTRA_INFO: S.EXTRA_INFO_COLUMNS,
        S.PRODUCT_ITEM: S.ITEM_COLUMNS,
        S.FACT: S.FACT_COLUMNS,
    }.get(name)
    return df.select(*columns) if columns else df


def read_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.PURCHASE)


def read_extra_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.PURCHASE_EXTRA_INFO)


def read_product_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.PRODUCT_ITEM)


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.FACT)


def as_date(value: str | dt.date) -> Column:
    """A date literal from an ISO string or a ``date``."""
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def as_timestamp(value: str | dt.datetime) -> Column:
    """A timestamp literal read in the session time zone (UTC for jobs)."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.to_timestamp(F.lit(value))


def arrival_slice(log: DataFrame, day: str | dt.date) -> DataFrame:
    """Rows of a change log that arrived on ``day``.

    The arrival day is ``transaction_date``; the day of
    ``transaction_datetime`` is not used, so a version made earlier but
    delivered on ``day`` belongs to this slice.  On a log partitioned by
    ``transaction_date`` this filter prunes to one partition.
    """
    return log.where(F.col(S.ARRIVAL_DAY) == as_date(day))


def arrived_by(log: DataFrame, day: str | dt.date) -> DataFrame:
    """Rows of a change log that had arrived by the end of ``day``."""
    return log.where(F.col(S.ARRIVAL_DAY) <= as_date(day))


def extract_arrival_day(spark: SparkSession, data_dir: str,
                        day: str | dt.date) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One arrival day of all three logs, as the daily job reads them."""
    return (
        arrival_slice(read_purchase(spark, data_dir), day),
        arrival_slice(read_product_item(spark, data_dir), day),
        arrival_slice(read_extra_info(spark, data_dir), day),
    )
