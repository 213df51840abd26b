"""Replaying the stored logs through the streaming queries.

Each runner lands a stored log into a fresh landing folder one arrival
quarter at a time (oldest first), runs the streaming query over it until
everything available is processed, and returns the query's result table.
The same runners serve to backfill a streaming deployment from history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gmvkit.session import new_work_dir
from gmvkit.sources import schemas as S
from gmvkit.sources.tables import read_extra_info, read_purchase
from gmvkit.streaming.arrival_volume import new_result_table, read_result, start_arrival_volume
from gmvkit.streaming.gmv_totals import TotalsTable, log_stream, start_gmv_totals
from gmvkit.streaming.landing import arrival_profile, land_in_order
from gmvkit.streaming.partitions import state_partitions
from gmvkit.streaming.purchase_state import new_state_table, start_purchase_state

CHUNK = "quarter"


def _replayed(spark: SparkSession, log: DataFrame, schema: T.StructType, work: str, name: str) -> DataFrame:
    """``log`` landed in arrival order and read as a stream, about one arrival period per micro-batch."""
    landing = f"{work}/landing-{name}"
    profile = arrival_profile(log, CHUNK)
    files = land_in_order(spark, log, landing, f"{work}/staging-{name}",
                          [start for start, _ in profile], CHUNK, rows=[n for _, n in profile])
    return log_stream(spark, landing, schema, files)


def streaming_purchase_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-purchase-state")
    purchase = _replayed(spark, read_purchase(spark, data_dir), S.PURCHASE_SCHEMA, work, "purchase")
    state = new_state_table(spark, f"{work}/state")
    start_purchase_state(purchase, state, f"{work}/checkpoint").awaitTermination()
    return state.read()


def streaming_gmv_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-gmv-totals")
    purchase = _replayed(spark, read_purchase(spark, data_dir), S.PURCHASE_SCHEMA, work, "purchase")
    extra = _replayed(spark, read_extra_info(spark, data_dir), S.EXTRA_INFO_SCHEMA, work, "extra")
    totals = TotalsTable(spark, f"{work}/totals")
    start_gmv_totals(purchase, extra, totals, f"{work}/checkpoint").awaitTermination()
    return totals.read()


def arrival_volume_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-arrival-volume")
    purchase = _replayed(spark, read_purchase(spark, data_dir), S.PURCHASE_SCHEMA, work, "purchase")
    table = new_result_table(spark, f"{work}/result")
    # One state record per hour of the calendar, whatever the log's size.
    query = start_arrival_volume(purchase, table, f"{work}/checkpoint",
                                 partitions=state_partitions(spark, 0))
    query.awaitTermination()
    return read_result(table)


# Reference SQL (DuckDB) for the final results.

STREAMING_PURCHASE_STATE_SQL = """
SELECT * FROM purchase
QUALIFY row_number() OVER (PARTITION BY purchase_id, purchase_partition
                           ORDER BY transaction_datetime DESC) = 1
"""

STREAMING_GMV_TOTALS_SQL = """
WITH lp AS (
  SELECT * FROM purchase QUALIFY row_number() OVER (
    PARTITION BY purchase_id, purchase_partition ORDER BY transaction_datetime DESC) = 1),
lx AS (
  SELECT purchase_id, purchase_partition, subsidiary FROM purchase_extra_info
  QUALIFY row_number() OVER (PARTITION BY purchase_id, purchase_partition
                             ORDER BY transaction_datetime DESC) = 1)
SELECT lp.release_date AS gmv_date, lx.subsidiary,
       CAST(SUM(lp.purchase_total_value) AS DOUBLE) AS gmv_total_day
FROM lp LEFT JOIN lx USING (purchase_id, purchase_partition)
WHERE lp.purchase_status = 'APROVADA' AND lp.release_date IS NOT NULL
GROUP BY 1, 2
"""

ARRIVAL_VOLUME_BY_HOUR_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, transaction_datetime) AS window_start,
       COUNT(*) AS versions,
       COUNT(*) FILTER (WHERE purchase_status = 'APROVADA') AS approved_versions,
       CAST(SUM(purchase_total_value) FILTER (WHERE purchase_status = 'APROVADA')
            AS DECIMAL(28,2)) AS approved_value
FROM purchase GROUP BY 1
"""
