"""The building blocks of the reports and jobs, each runnable on its own.

Every function here applies one operator (a scan, filter, join,
aggregate, window, sort or sink step) to the stored tables, so that the
step can be inspected, timed and checked in isolation.  They reuse the
same operator code as the end-to-end jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gmvkit.functions.predicates import in_half_open_range, is_approved
from gmvkit.operators.latest import latest_purchases, latest_records, with_subsidiary
from gmvkit.operators.versions import in_period, key_match, known_at, newest_versions
from gmvkit.plans import restatement as RS
from gmvkit.plans.rankings import REVENUE, approved_items, revenue_by_product
from gmvkit.plans.snapshot import eligible_purchases, gmv_by_day_subsidiary, gmv_snapshot
from gmvkit.plans.staging import stage
from gmvkit.session import new_work_dir, unique_name
from gmvkit.sinks.fact_table import FactTable, seed_fact_table, with_expired_flags
from gmvkit.sinks.warehouse import Warehouse, control_totals
from gmvkit.sources import schemas as S
from gmvkit.sources.tables import (as_date, read_extra_info, read_fact,
                                   read_product_item, read_purchase)

BATCH_DAY = "2022-03-15"
QUIET_DAY = "2019-01-01"


def table_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the purchase log, columns by name."""
    return read_purchase(spark, data_dir)


def published_logs(spark: SparkSession, data_dir: str) -> Warehouse:
    """The change logs of a folder as named tables, stored by arrival day."""
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse")).attach()
    warehouse.publish_logs(read_purchase(spark, data_dir), read_product_item(spark, data_dir), read_extra_info(spark, data_dir))
    return warehouse


def incremental_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows that one arrival day brought to the three logs, each read from its own partition."""
    slices = [log.arrivals(BATCH_DAY).select(F.lit(name).alias("log"), "*")
              for name, log in published_logs(spark, data_dir).logs.items()]
    return (slices[0].unionByName(slices[1], allowMissingColumns=True)
            .unionByName(slices[2], allowMissingColumns=True))


def warehouse_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the logs and the fact as named tables; their control totals per table and day."""
    warehouse = published_logs(spark, data_dir)
    warehouse.publish_fact(read_fact(spark, data_dir))
    return control_totals(warehouse)


def _copy_of_fact(spark: SparkSession, data_dir: str, purpose: str) -> FactTable:
    work = new_work_dir(spark, purpose)
    return seed_fact_table(spark, read_fact(spark, data_dir), unique_name("fct_gmv_diario"),
                           f"{work}/fct_gmv_diario")


def create_fact_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the fact table (typed, commented, partitioned, external) and fill it."""
    return _copy_of_fact(spark, data_dir, "declared").read()


def _slice_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.slice_batch(read_purchase(spark, data_dir), read_extra_info(spark, data_dir),
                          BATCH_DAY, RS.RUN_STAMP)


def expire_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact with the flag cleared on current rows of a batch's keys."""
    batch = _slice_batch(spark, data_dir)
    fact = read_fact(spark, data_dir)
    flagged = fact.where(F.col("is_latest"))
    expired = with_expired_flags(flagged, batch)
    return expired.unionByName(fact.where(~F.col("is_latest")))


def append_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact with a batch's rows appended, flags untouched."""
    return read_fact(spark, data_dir).unionByName(_slice_batch(spark, data_dir))


def skip_empty_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily run on a day without arrivals: the table is left as it was."""
    table = _copy_of_fact(spark, data_dir, "quiet-day")
    RS.run_daily(table, read_purchase(spark, data_dir), read_extra_info(spark, data_dir),
                 QUIET_DAY, RS.RUN_STAMP, "slice")
    return table.read()


def versioned_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a whole-log snapshot as new versions, replacing each matched key's flag."""
    table = _copy_of_fact(spark, data_dir, "versioned-load")
    table.load_versions(gmv_snapshot(read_purchase(spark, data_dir),
                                     read_extra_info(spark, data_dir)))
    return table.read()


def approved_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest purchase versions whose status is exactly the approved one."""
    return latest_purchases(read_purchase(spark, data_dir)).where(is_approved())


def gmv_eligible_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest purchases that count toward GMV, with their subsidiary."""
    return eligible_purchases(read_purchase(spark, data_dir), read_extra_info(spark, data_dir))


def release_year_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest approved purchases released in 2021 (start included, end excluded)."""
    released = in_half_open_range("release_date", as_date("2021-01-01"), as_date("2022-01-01"))
    return latest_purchases(read_purchase(spark, data_dir)).where(is_approved() & released)


def gmv_period_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored version of January 2023's business dates."""
    return in_period(read_fact(spark, data_dir), "2023-01-01", "2023-01-31")


def known_at_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions calculated at or before 2023-03-31 23:59:59 UTC."""
    return known_at(read_fact(spark, data_dir), "2023-03-31 23:59:59")


BEST_MONTHS_SQL = """
WITH newest AS (
    SELECT gmv_date, subsidiary, max_by(gmv_total_day, calculation_timestamp) AS total
    FROM {fact} GROUP BY gmv_date, subsidiary),
monthly AS (
    SELECT subsidiary, year(gmv_date) AS gmv_year, month(gmv_date) AS gmv_month,
           SUM(CAST(total AS DECIMAL(28, 2))) AS month_gmv
    FROM newest GROUP BY 1, 2, 3),
ranked AS (
    SELECT *, SUM(month_gmv) OVER (PARTITION BY subsidiary, gmv_year) AS year_gmv,
           row_number() OVER (PARTITION BY subsidiary, gmv_year ORDER BY month_gmv DESC NULLS LAST, gmv_month) AS place
    FROM monthly)
SELECT subsidiary, gmv_year, gmv_month AS best_month, CAST(month_gmv AS DOUBLE) AS best_gmv,
       round(CAST(month_gmv AS DOUBLE) / nullif(CAST(year_gmv AS DOUBLE), 0), 6) AS year_share
FROM ranked WHERE place = 1
"""


def sql_cte_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subsidiary's best month of every year and its share of that year's GMV, in chained SQL steps."""
    view = unique_name("fact")
    read_fact(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(BEST_MONTHS_SQL.format(fact=view))


def join_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest approved purchases joined to the latest version of their item."""
    return approved_items(read_purchase(spark, data_dir), read_product_item(spark, data_dir))


def join_subsidiary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest purchases with their latest subsidiary, null when none."""
    return with_subsidiary(latest_purchases(read_purchase(spark, data_dir)),
                           read_extra_info(spark, data_dir))


def match_current_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows marked when current and matching a batch key (null-safe)."""
    batch = _slice_batch(spark, data_dir).select(*S.FACT_KEY).distinct() \
        .withColumn("_hit", F.lit(True)).alias("b")
    fact = read_fact(spark, data_dir).alias("f")
    joined = fact.join(batch, key_match(fact, batch), "left")
    return joined.select(*[F.col(f"f.{c}") for c in S.FACT_COLUMNS],
                         (F.col("f.is_latest") & F.coalesce(F.col("b._hit"), F.lit(False)))
                         .alias("matched"))


def revenue_by_producer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved revenue released in 2021 per producer, every producer."""
    return (release_year_filter_job(spark, data_dir).groupBy("producer_id")
            .agg(F.sum("purchase_total_value").cast(REVENUE).alias("total_revenue")))


def revenue_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved item revenue per producer and product."""
    return revenue_by_product(read_purchase(spark, data_dir), read_product_item(spark, data_dir))


def gmv_by_day_subsidiary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact GMV per business date and subsidiary, before stamping."""
    totals = gmv_by_day_subsidiary(eligible_purchases(read_purchase(spark, data_dir),
                                                      read_extra_info(spark, data_dir)))
    return totals.select("gmv_date", "subsidiary", F.col("gmv_exact").cast(REVENUE).alias("gmv"))


def latest_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole newest row per purchase key."""
    return latest_purchases(read_purchase(spark, data_dir))


def rank_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions numbered per key, newest first."""
    w = Window.partitionBy(*S.FACT_KEY).orderBy(F.col("calculation_timestamp").desc())
    return read_fact(spark, data_dir).withColumn("version_rank", F.row_number().over(w))


def snapshot_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five snapshot rows by business date and subsidiary."""
    snapshot = stage(gmv_snapshot(read_purchase(spark, data_dir), read_extra_info(spark, data_dir)),
                     "preview")
    return snapshot.orderBy(F.col("gmv_date"), F.col("subsidiary").asc_nulls_first()).limit(5)


def refund_retraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero versions of stored totals that no purchase of the logs supports any longer."""
    recomputed = gmv_by_day_subsidiary(eligible_purchases(read_purchase(spark, data_dir), read_extra_info(spark, data_dir)))
    return RS.emptied_keys(newest_versions(read_fact(spark, data_dir)), recomputed)


# Reference SQL (DuckDB).

_LP = """(SELECT * FROM purchase QUALIFY row_number() OVER (
            PARTITION BY purchase_id, purchase_partition ORDER BY transaction_datetime DESC) = 1)"""
_LI = """(SELECT * FROM product_item QUALIFY row_number() OVER (
            PARTITION BY prod_item_id, prod_item_partition ORDER BY transaction_datetime DESC) = 1)"""
_LX = """(SELECT purchase_id, purchase_partition, subsidiary FROM purchase_extra_info
          QUALIFY row_number() OVER (PARTITION BY purchase_id, purchase_partition
                                     ORDER BY transaction_datetime DESC) = 1)"""
_BATCH = RS._slice_batch_sql(BATCH_DAY, RS.RUN_STAMP)

TABLE_SCAN_SQL = "SELECT * FROM purchase"

INCREMENTAL_EXTRACT_SQL = f"""
SELECT 'purchase' AS log, * FROM purchase WHERE transaction_date = DATE '{BATCH_DAY}'
UNION ALL BY NAME
SELECT 'product_item' AS log, * FROM product_item WHERE transaction_date = DATE '{BATCH_DAY}'
UNION ALL BY NAME
SELECT 'purchase_extra_info' AS log, * FROM purchase_extra_info WHERE transaction_date = DATE '{BATCH_DAY}'
"""

WAREHOUSE_PUBLISH_SQL = """
SELECT 'bronze.purchase' AS table_name, transaction_date AS day, count(*) AS row_count,
       CAST(sum(purchase_total_value) AS DOUBLE) AS control_total FROM purchase GROUP BY ALL
UNION ALL
SELECT 'bronze.product_item', transaction_date, count(*), CAST(sum(purchase_value) AS DOUBLE) FROM product_item GROUP BY ALL
UNION ALL
SELECT 'bronze.purchase_extra_info', transaction_date, count(*), NULL FROM purchase_extra_info GROUP BY ALL
UNION ALL
SELECT 'silver.fct_gmv_diario', gmv_date, count(*), sum(gmv_total_day) FROM fct_gmv_diario GROUP BY ALL
"""

CREATE_FACT_TABLE_SQL = "SELECT * FROM fct_gmv_diario"

EXPIRE_VERSIONS_SQL = f"""
WITH new AS ({_BATCH})
SELECT f.gmv_date, f.subsidiary, f.gmv_total_day, f.calculation_timestamp,
       CASE WHEN f.is_latest AND EXISTS (SELECT 1 FROM new n WHERE n.gmv_date = f.gmv_date
                         AND n.subsidiary IS NOT DISTINCT FROM f.subsidiary)
            THEN FALSE ELSE f.is_latest END AS is_latest
FROM fct_gmv_diario f
"""

APPEND_VERSIONS_SQL = f"SELECT * FROM fct_gmv_diario UNION ALL SELECT * FROM ({_BATCH})"

SKIP_EMPTY_BATCH_SQL = "SELECT * FROM fct_gmv_diario"

VERSIONED_LOAD_SQL = RS._after_load_sql(f"""
SELECT gmv_date, subsidiary, CAST(total AS DOUBLE) AS gmv_total_day,
       TIMESTAMPTZ '2024-01-15 06:00:00+00' AS calculation_timestamp, TRUE AS is_latest
FROM ({RS._snapshot_totals_sql('TRUE', 'TRUE')})""", True)

APPROVED_FILTER_SQL = f"SELECT * FROM {_LP} p WHERE purchase_status = 'APROVADA'"

GMV_ELIGIBLE_FILTER_SQL = f"""
SELECT p.purchase_id, p.purchase_partition, p.purchase_status, p.release_date,
       p.purchase_total_value, p.transaction_datetime, x.subsidiary
FROM (SELECT purchase_id, purchase_partition, purchase_status, release_date,
             purchase_total_value, transaction_datetime FROM {_LP} q) p
LEFT JOIN {_LX} x USING (purchase_id, purchase_partition)
WHERE p.purchase_status = 'APROVADA' AND p.release_date IS NOT NULL
"""

RELEASE_YEAR_FILTER_SQL = f"""
SELECT * FROM {_LP} p WHERE purchase_status = 'APROVADA'
  AND release_date >= DATE '2021-01-01' AND release_date < DATE '2022-01-01'
"""

GMV_PERIOD_FILTER_SQL = """
SELECT * FROM fct_gmv_diario WHERE gmv_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
"""

KNOWN_AT_FILTER_SQL = """
SELECT * FROM fct_gmv_diario WHERE calculation_timestamp <= TIMESTAMPTZ '2023-03-31 23:59:59+00'
"""

# The same months found another way: those that no other month of the year beats.
SQL_CTE_SQL = """
WITH newest AS (
    SELECT * FROM fct_gmv_diario f WHERE NOT EXISTS (
        SELECT 1 FROM fct_gmv_diario g WHERE g.gmv_date = f.gmv_date AND g.subsidiary IS NOT DISTINCT FROM f.subsidiary
        AND g.calculation_timestamp > f.calculation_timestamp)),
months AS (
    SELECT subsidiary, date_trunc('month', gmv_date) AS month_start, sum(CAST(gmv_total_day AS DECIMAL(28, 2))) AS total
    FROM (SELECT DISTINCT * EXCLUDE (is_latest) FROM newest) GROUP BY ALL)
SELECT m.subsidiary, year(m.month_start) AS gmv_year, month(m.month_start) AS best_month, CAST(m.total AS DOUBLE) AS best_gmv,
       round(CAST(m.total AS DOUBLE) / nullif(CAST((SELECT sum(o.total) FROM months o WHERE year(o.month_start) = year(m.month_start)
             AND o.subsidiary IS NOT DISTINCT FROM m.subsidiary) AS DOUBLE), 0), 6) AS year_share
FROM months m WHERE NOT EXISTS (
    SELECT 1 FROM months o WHERE year(o.month_start) = year(m.month_start) AND o.subsidiary IS NOT DISTINCT FROM m.subsidiary
    AND (coalesce(o.total, -1e18) > coalesce(m.total, -1e18)
         OR coalesce(o.total, -1e18) = coalesce(m.total, -1e18) AND o.month_start < m.month_start))
"""

JOIN_ITEMS_SQL = f"""
SELECT p.prod_item_id, p.prod_item_partition, p.purchase_id, p.purchase_partition,
       p.producer_id, p.purchase_status, p.release_date, p.purchase_total_value,
       i.product_id, i.purchase_value
FROM {_LP} p JOIN {_LI} i
  ON p.prod_item_id = i.prod_item_id AND p.prod_item_partition = i.prod_item_partition
WHERE p.purchase_status = 'APROVADA'
"""

JOIN_SUBSIDIARY_SQL = f"""
SELECT p.*, x.subsidiary FROM {_LP} p LEFT JOIN {_LX} x USING (purchase_id, purchase_partition)
"""

MATCH_CURRENT_VERSIONS_SQL = f"""
WITH new AS ({_BATCH})
SELECT f.*, (f.is_latest AND EXISTS (SELECT 1 FROM new n WHERE n.gmv_date = f.gmv_date
                         AND n.subsidiary IS NOT DISTINCT FROM f.subsidiary)) AS matched
FROM fct_gmv_diario f
"""

REVENUE_BY_PRODUCER_SQL = f"""
SELECT producer_id, CAST(SUM(purchase_total_value) AS DECIMAL(28,2)) AS total_revenue
FROM {_LP} p WHERE purchase_status = 'APROVADA'
  AND release_date >= DATE '2021-01-01' AND release_date < DATE '2022-01-01'
GROUP BY producer_id
"""

REVENUE_BY_PRODUCT_SQL = f"""
SELECT p.producer_id, i.product_id, CAST(SUM(i.purchase_value) AS DECIMAL(28,2)) AS total_revenue
FROM {_LP} p JOIN {_LI} i
  ON p.prod_item_id = i.prod_item_id AND p.prod_item_partition = i.prod_item_partition
WHERE p.purchase_status = 'APROVADA'
GROUP BY 1, 2
"""

GMV_BY_DAY_SUBSIDIARY_SQL = f"""
SELECT gmv_date, subsidiary, CAST(total AS DECIMAL(28,2)) AS gmv
FROM ({RS._snapshot_totals_sql('TRUE', 'TRUE')})
"""

LATEST_RECORDS_SQL = f"SELECT * FROM {_LP} p"

RANK_VERSIONS_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY gmv_date, subsidiary
                                  ORDER BY calculation_timestamp DESC) AS INTEGER) AS version_rank
FROM fct_gmv_diario
"""

REFUND_RETRACTION_SQL = """
WITH sold AS (
    SELECT DISTINCT p.release_date, x.subsidiary
    FROM (SELECT purchase_id, purchase_partition, arg_max(purchase, transaction_datetime) AS p FROM purchase GROUP BY ALL)
    LEFT JOIN (SELECT purchase_id, purchase_partition, arg_max(purchase_extra_info, transaction_datetime) AS x
               FROM purchase_extra_info GROUP BY ALL) USING (purchase_id, purchase_partition)
    WHERE p.purchase_status = 'APROVADA' AND p.release_date IS NOT NULL)
SELECT gmv_date, subsidiary, CAST(0 AS DOUBLE) AS gmv_total_day, TIMESTAMPTZ '2024-06-01 06:00:00+00' AS calculation_timestamp,
       TRUE AS is_latest
FROM (SELECT gmv_date, subsidiary, max(f) AS f FROM (
          SELECT gmv_date, subsidiary, {'t': calculation_timestamp, 'v': gmv_total_day} AS f FROM fct_gmv_diario) GROUP BY ALL) AS fct
WHERE coalesce(round(f.v, 2), 0) <> 0
  AND NOT EXISTS (SELECT 1 FROM sold s WHERE s.release_date = gmv_date AND s.subsidiary IS NOT DISTINCT FROM
                  fct.subsidiary)
"""

SNAPSHOT_PREVIEW_SQL = """
SELECT * FROM ({snapshot}) ORDER BY gmv_date, subsidiary NULLS FIRST LIMIT 5
""".format(snapshot=f"""
SELECT gmv_date, subsidiary, CAST(total AS DOUBLE) AS gmv_total_day,
       TIMESTAMPTZ '2024-01-15 06:00:00+00' AS calculation_timestamp, TRUE AS is_latest
FROM ({RS._snapshot_totals_sql('TRUE', 'TRUE')})""")

