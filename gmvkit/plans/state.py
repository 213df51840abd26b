"""Compacting the change logs into current state, and log housekeeping.

* current state of purchases, items and extra info (latest version per key)
* the state as known at the end of a past arrival day
* an in-place merge of one arrival day into a kept state table
* removal of exact replays, and the arrival-day slice the daily job reads

Latest versions are decided by ``transaction_datetime``, never by arrival
order: a version that arrives later but was made earlier does not win.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gmvkit.functions.clock import parse_day
from gmvkit.operators.latest import latest_records
from gmvkit.session import new_work_dir, unique_name
from gmvkit.sinks.state_table import StateTable
from gmvkit.sources import schemas as S
from gmvkit.sources.tables import (arrival_slice, arrived_by, extract_arrival_day, read_extra_info,
                                   read_product_item, read_purchase)

MIN_BUCKETS = 16
# The most buckets that Spark allows a table by default.
MAX_BUCKETS = 100_000


def current_state(log: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: its newest version, every column unchanged."""
    return latest_records(log, keys)


def state_as_of(log: DataFrame, day: str | dt.date, keys: list[str]) -> DataFrame:
    """Each key's newest version among rows that had arrived by the end of ``day``."""
    return latest_records(arrived_by(log, day), keys)


# Rows per written file of the deduplicated log (a few hundred MB of Parquet).
ROWS_PER_FILE = 4_000_000


def day_file_counts(log: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rows (``_rows``) and writers (``_files``) per arrival day (``_day``).

    A day gets one writer per ``rows_per_file`` of its rows.  The result
    has one row per arrival day (calendar-sized) and is computed from a
    scan of the day column alone.
    """
    return (log.groupBy(F.col(S.ARRIVAL_DAY).alias("_day"))
            .agg(F.count(F.lit(1)).alias("_rows"))
            .withColumn("_files", F.ceil(F.col("_rows") / F.lit(rows_per_file)).cast("int")))


def dedup_log(log: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Each distinct row once (nulls equal), clustered for a write by arrival day.

    Repeats are removed by an aggregate over all columns that combines
    copies map-side, so a row replayed a huge number of times sends one
    copy per task to the shuffle.  The distinct rows are then spread for
    the write by arrival day and a hash bucket of the whole row: each day
    gets as many writers as its own row count needs, so a day, or a key,
    holding a large share of the log is split over many tasks while a
    quiet day is written as one file.  The number of writer partitions
    follows the whole log's row count.
    """
    columns = log.columns
    files = day_file_counts(log, rows_per_file)
    total = files.agg(F.sum("_rows")).first()[0]
    partitions = max(log.sparkSession.sparkContext.defaultParallelism,
                     -(-(total or 0) // rows_per_file))
    per_day = F.coalesce(F.col("_files"), F.lit(1))
    bucket = F.pmod(F.xxhash64(*columns), per_day).alias("_file_bucket")
    return (log.dropDuplicates()
            .join(files, F.col(S.ARRIVAL_DAY).eqNullSafe(F.col("_day")), "left")
            .select(*columns, bucket)
            .repartition(int(partitions), S.ARRIVAL_DAY, "_file_bucket")
            .select(*columns))


def bucket_count(log: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Buckets for the state of ``log``: one per ``rows_per_file`` rows, within Spark's limits."""
    return min(max(MIN_BUCKETS, -(-log.count() // rows_per_file)), MAX_BUCKETS)


def write_state_table(spark: SparkSession, state: DataFrame, keys: list[str], purpose: str,
                      buckets: int) -> DataFrame:
    """Save a state as a catalog table bucketed and sorted by its key, then read it.

    Bucketing by the entity key lets later joins and aggregations on that
    key read co-located data without another shuffle.
    """
    name = unique_name(purpose)
    location = new_work_dir(spark, purpose)
    (state.write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
          .option("path", location).saveAsTable(name))
    return spark.table(name).select(*state.columns)


def write_dedup_log(spark: SparkSession, log: DataFrame, location: str) -> DataFrame:
    """Write the deduplicated log partitioned by arrival day and read it back."""
    (dedup_log(log).sortWithinPartitions(S.ARRIVAL_DAY).write.mode("errorifexists")
        .partitionBy(S.ARRIVAL_DAY).parquet(location))
    return spark.read.parquet(location).select(*log.columns)


# Runners over a folder of tables.

def purchase_current_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_purchase(spark, data_dir)
    return write_state_table(spark, current_state(log, S.PURCHASE_KEY), S.PURCHASE_KEY, "purchase_state", bucket_count(log))


def product_item_current_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_product_item(spark, data_dir)
    return write_state_table(spark, current_state(log, S.ITEM_KEY), S.ITEM_KEY, "product_item_state", bucket_count(log))


def extra_info_current_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_extra_info(spark, data_dir)
    return write_state_table(spark, current_state(log, S.PURCHASE_KEY), S.PURCHASE_KEY, "extra_info_state", bucket_count(log))


def purchase_state_as_of_job(spark: SparkSession, data_dir: str,
                             day: str = "2022-06-30") -> DataFrame:
    return state_as_of(read_purchase(spark, data_dir), day, S.PURCHASE_KEY)


def purchase_state_merge_job(spark: SparkSession, data_dir: str,
                             day: str = "2022-07-01") -> DataFrame:
    """Build the state through the day before ``day``, then merge ``day``'s arrivals in place."""
    purchase = read_purchase(spark, data_dir)
    d = parse_day(day)
    table = StateTable(spark, new_work_dir(spark, "purchase-state"), S.PURCHASE_SCHEMA,
                       buckets=bucket_count(purchase))
    table.build(arrived_by(purchase, d - dt.timedelta(days=1)))
    table.merge(arrival_slice(purchase, d))
    return table.read()


def purchase_log_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_dedup_log(spark, read_purchase(spark, data_dir), new_work_dir(spark, "purchase-dedup"))


def write_arrival_day(spark: SparkSession, data_dir: str, day: str | dt.date, location: str) -> dict[str, DataFrame]:
    """Write one arrival day of each of the three logs under ``location``, and read them back."""
    slices = dict(zip((S.PURCHASE, S.PRODUCT_ITEM, S.PURCHASE_EXTRA_INFO), extract_arrival_day(spark, data_dir, day)))
    for name, rows in slices.items():
        rows.write.parquet(f"{location}/{name}")
    return {name: spark.read.schema(rows.schema).parquet(f"{location}/{name}") for name, rows in slices.items()}


def arrival_day_extract_job(spark: SparkSession, data_dir: str, day: str = "2022-03-15") -> DataFrame:
    """Extract one arrival day as the daily job reads it; the purchase slice is returned."""
    return write_arrival_day(spark, data_dir, day, new_work_dir(spark, "arrival-day"))[S.PURCHASE]


# Reference SQL (DuckDB).

def _latest_sql(table: str, keys: str, where: str = "") -> str:
    return f"""
SELECT * FROM {table} {where}
QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY transaction_datetime DESC) = 1
"""


PURCHASE_CURRENT_STATE_SQL = _latest_sql("purchase", "purchase_id, purchase_partition")
PRODUCT_ITEM_CURRENT_STATE_SQL = _latest_sql("product_item", "prod_item_id, prod_item_partition")
EXTRA_INFO_CURRENT_STATE_SQL = _latest_sql("purchase_extra_info", "purchase_id, purchase_partition")
PURCHASE_STATE_AS_OF_SQL = _latest_sql("purchase", "purchase_id, purchase_partition",
                                       "WHERE transaction_date <= DATE '2022-06-30'")
PURCHASE_STATE_MERGE_SQL = _latest_sql("purchase", "purchase_id, purchase_partition",
                                       "WHERE transaction_date <= DATE '2022-07-01'")
PURCHASE_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM purchase"
ARRIVAL_DAY_EXTRACT_SQL = "SELECT * FROM purchase WHERE transaction_date = DATE '2022-03-15'"
