"""Daily GMV snapshot: the core transformation of the daily job.

From the two purchase logs: the latest version per purchase key, its
latest subsidiary (left join, null when none), kept when approved and
released, summed per release date and subsidiary, then stamped as one
calculation with the newest-version flag set.

Plan shape: the two latest-version windows and the left join share one
shuffle on the purchase key; the sum is partial before its shuffle on
(release date, subsidiary), so only one row per group and task moves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gmvkit.functions.clock import instant_literal
from gmvkit.functions.predicates import is_gmv_eligible
from gmvkit.operators.latest import latest_purchases, with_subsidiary
from gmvkit.plans.staging import preview, stage
from gmvkit.sources import schemas as S
from gmvkit.sources.tables import read_extra_info, read_purchase

SNAPSHOT_STAMP = "2024-01-15 06:00:00"

_PURCHASE_FIELDS = [*S.PURCHASE_KEY, "purchase_status", "release_date",
                    "purchase_total_value", S.VERSION_ORDER]


def eligible_purchases(purchase: DataFrame, extra_info: DataFrame) -> DataFrame:
    """Latest purchase versions that count toward GMV, with their subsidiary.

    The eligibility filter stays above the window: filtering versions
    first would revive a purchase whose approval was later refunded.
    """
    latest = latest_purchases(purchase.select(*_PURCHASE_FIELDS))
    joined = with_subsidiary(latest, extra_info)
    return joined.where(is_gmv_eligible())


def gmv_by_day_subsidiary(eligible: DataFrame) -> DataFrame:
    """Exact decimal GMV per release date and subsidiary (null its own group)."""
    return (eligible.groupBy(F.col("release_date").alias("gmv_date"), "subsidiary")
                    .agg(F.sum("purchase_total_value").alias("gmv_exact")))


def stamp_version(totals: DataFrame, stamp: str | dt.datetime) -> DataFrame:
    """Fact rows: totals as doubles, one calculation stamp, flag set."""
    return totals.select(
        "gmv_date", "subsidiary",
        F.col("gmv_exact").cast("double").alias("gmv_total_day"),
        instant_literal(stamp).alias("calculation_timestamp"),
        F.lit(True).alias("is_latest"),
    )


def gmv_snapshot(purchase: DataFrame, extra_info: DataFrame,
                 stamp: str | dt.datetime = SNAPSHOT_STAMP) -> DataFrame:
    """GMV per business date and subsidiary from the latest purchase states."""
    return stamp_version(gmv_by_day_subsidiary(eligible_purchases(purchase, extra_info)), stamp)


def gmv_snapshot_job(spark: SparkSession, data_dir: str,
                     stamp: str | dt.datetime = SNAPSHOT_STAMP) -> DataFrame:
    """Snapshot over the whole logs, staged once and previewed in the log."""
    snapshot = stage(gmv_snapshot(read_purchase(spark, data_dir),
                                  read_extra_info(spark, data_dir), stamp), "snapshot")
    preview(snapshot, "GMV snapshot", order=S.FACT_KEY)
    return snapshot


_LATEST_PURCHASE_SQL = """
    SELECT * FROM purchase
    QUALIFY row_number() OVER (PARTITION BY purchase_id, purchase_partition
                               ORDER BY transaction_datetime DESC) = 1"""

_LATEST_SUBSIDIARY_SQL = """
    SELECT purchase_id, purchase_partition, subsidiary FROM purchase_extra_info
    QUALIFY row_number() OVER (PARTITION BY purchase_id, purchase_partition
                               ORDER BY transaction_datetime DESC) = 1"""

# Reference SQL (DuckDB) for the snapshot over the whole logs.
GMV_SNAPSHOT_SQL = f"""
WITH lp AS ({_LATEST_PURCHASE_SQL}),
     lx AS ({_LATEST_SUBSIDIARY_SQL})
SELECT lp.release_date AS gmv_date, lx.subsidiary,
       CAST(SUM(lp.purchase_total_value) AS DOUBLE) AS gmv_total_day,
       TIMESTAMPTZ '2024-01-15 06:00:00+00' AS calculation_timestamp,
       TRUE AS is_latest
FROM lp LEFT JOIN lx USING (purchase_id, purchase_partition)
WHERE lp.purchase_status = 'APROVADA' AND lp.release_date IS NOT NULL
GROUP BY lp.release_date, lx.subsidiary
"""
