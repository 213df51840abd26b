"""Month-by-month views of the purchase log: producer statements and refund cohorts.

Statements follow arrival (``transaction_date``): a month, once closed, never
changes.  Cohorts follow the event times of approvals and losses.

Skew: a purchase's versions are first reduced to one per month, and a
producer's changes to one row per month, each by an aggregate that combines
map-side.  The windows run over those rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gmvkit.functions.clock import utc_date
from gmvkit.functions.predicates import APPROVED, REVERSAL_STATUSES
from gmvkit.operators.sequence import null_safe_equal
from gmvkit.sources import schemas as S
from gmvkit.sources.tables import read_purchase

REVENUE = "decimal(28,2)"


def producer_monthly_statement(purchase: DataFrame) -> DataFrame:
    """Opening GMV, what was added and taken back, and closing GMV per producer and month.

    Months in which none of a producer's purchases changed have no row.
    """
    state = F.struct(S.VERSION_ORDER, "purchase_status", "release_date", "producer_id", "purchase_total_value")
    monthly = (purchase.where(F.col(S.ARRIVAL_DAY).isNotNull())
               .groupBy(*S.PURCHASE_KEY, F.trunc(S.ARRIVAL_DAY, "month").alias("month"))
               .agg(F.max(state).alias("newest")))
    months = Window.partitionBy(*S.PURCHASE_KEY).orderBy("month")
    known = monthly.withColumn("after", F.max("newest").over(months)) \
        .withColumn("before", F.lag("after").over(months))

    def counted(version: str) -> Column:
        counts = (F.col(f"{version}.purchase_status") == APPROVED) & F.col(f"{version}.release_date").isNotNull()
        return F.when(counts, F.coalesce(f"{version}.purchase_total_value", F.lit(0))).otherwise(0).cast(REVENUE)

    same = F.col("before.producer_id").eqNullSafe(F.col("after.producer_id"))
    old, new = counted("before"), counted("after")
    changes = F.when(same, F.array(F.struct(F.col("after.producer_id").alias("producer_id"),
                                            (new - old).cast(REVENUE).alias("change")))) \
        .otherwise(F.array(F.struct(F.col("before.producer_id").alias("producer_id"), (-old).cast(REVENUE).alias("change")),
                           F.struct(F.col("after.producer_id").alias("producer_id"), new.alias("change"))))
    change = F.col("change")
    moved = (known.select("month", F.inline(changes)).where(change != 0)
             .groupBy("producer_id", "month")
             .agg(F.sum(F.greatest(change, F.lit(0).cast(REVENUE))).cast(REVENUE).alias("added"),
                  F.sum(F.least(change, F.lit(0).cast(REVENUE))).cast(REVENUE).alias("removed")))
    so_far = Window.partitionBy("producer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("added") + F.col("removed")).over(so_far)
    return moved.withColumn("closing", closing.cast(REVENUE)).select(
        "producer_id", "month", (F.col("closing") - F.col("added") - F.col("removed")).cast(REVENUE).alias("opening"),
        "added", "removed", "closing")


def refund_cohorts(purchase: DataFrame) -> DataFrame:
    """Purchases and value of each approval month, and how much of it was lost by each age in months.

    A purchase is lost at its first refund, cancellation or chargeback after
    its first approval.  Every age up to the log's last month has a row.
    """
    at = F.col(S.VERSION_ORDER)
    approved = (purchase.where(F.col("purchase_status") == APPROVED)
                .groupBy(*S.PURCHASE_KEY)
                .agg(F.min(at).alias("approved_at"), F.min_by("purchase_total_value", at).alias("value")))
    reversals = purchase.where(F.col("purchase_status").isin(REVERSAL_STATUSES)).select(
        *(F.col(k).alias(f"_{k}") for k in S.PURCHASE_KEY), at.alias("lost_at"))
    same_key = null_safe_equal([F.col(k) for k in S.PURCHASE_KEY], [F.col(f"_{k}") for k in S.PURCHASE_KEY])
    outcomes = (approved.join(reversals, same_key & (F.col("lost_at") > F.col("approved_at")), "left")
                .groupBy(*S.PURCHASE_KEY, "approved_at", "value").agg(F.min("lost_at").alias("lost_at")))

    def month_number(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day)

    made, lost = utc_date(F.col("approved_at")), utc_date(F.col("lost_at"))
    by_age = (outcomes.groupBy(F.trunc(made, "month").alias("cohort_month"),
                               (month_number(lost) - month_number(made)).alias("age"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("v")))
    last = purchase.agg(F.max(at).alias("last")).select(month_number(utc_date(F.col("last")))).first()[0]
    ages = F.sequence(F.lit(0), F.lit(last) - month_number(F.col("cohort_month")))
    cohorts = (by_age.groupBy("cohort_month").agg(F.sum("n").alias("purchases"), F.sum("v").alias("value"))
               .select("*", F.explode(ages).alias("age")))
    younger = Window.partitionBy("cohort_month").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0)
    return cohorts.join(by_age, ["cohort_month", "age"], "left").select(
        "cohort_month", "age", "purchases", F.coalesce("value", zero).cast(REVENUE).alias("value"),
        F.coalesce(F.sum("n").over(younger), zero).cast("long").alias("lost_purchases"),
        F.coalesce(F.sum("v").over(younger), zero).cast(REVENUE).alias("lost_value"))


# Runners over a folder of tables.

def producer_monthly_statement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return producer_monthly_statement(read_purchase(spark, data_dir))


def refund_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refund_cohorts(read_purchase(spark, data_dir))


# Reference SQL (DuckDB).

PRODUCER_MONTHLY_STATEMENT_SQL = """
WITH m AS (
  SELECT month, lead(month) OVER (ORDER BY month) AS next_month
  FROM (SELECT DISTINCT CAST(date_trunc('month', transaction_date) AS DATE) AS month
        FROM purchase WHERE transaction_date IS NOT NULL)),
known AS (
  SELECT m.month, m.next_month, p.* FROM m JOIN purchase p ON p.transaction_date < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, purchase_id, purchase_partition
                             ORDER BY transaction_datetime DESC) = 1),
counted AS (
  SELECT *, coalesce(purchase_total_value, 0) AS v FROM known
  WHERE purchase_status = 'APROVADA' AND release_date IS NOT NULL),
changes AS (
  SELECT month, producer_id, SUM(v) AS change
  FROM (SELECT month, purchase_id, purchase_partition, producer_id, v FROM counted
        UNION ALL
        SELECT next_month, purchase_id, purchase_partition, producer_id, -v FROM counted
        WHERE next_month IS NOT NULL)
  GROUP BY month, purchase_id, purchase_partition, producer_id HAVING SUM(v) <> 0),
monthly AS (
  SELECT producer_id, month, SUM(greatest(change, 0)) AS added, SUM(least(change, 0)) AS removed
  FROM changes GROUP BY ALL),
closed AS (
  SELECT *, SUM(added + removed) OVER (PARTITION BY producer_id ORDER BY month) AS closing FROM monthly)
SELECT producer_id, month, CAST(closing - added - removed AS DECIMAL(28,2)) AS opening,
       CAST(added AS DECIMAL(28,2)) AS added, CAST(removed AS DECIMAL(28,2)) AS removed,
       CAST(closing AS DECIMAL(28,2)) AS closing
FROM closed
"""

REFUND_COHORTS_SQL = """
WITH a AS (
  SELECT purchase_id, purchase_partition, transaction_datetime AS approved_at, purchase_total_value AS v
  FROM purchase WHERE purchase_status = 'APROVADA'
  QUALIFY row_number() OVER (PARTITION BY purchase_id, purchase_partition ORDER BY transaction_datetime) = 1),
k AS (
  SELECT CAST(date_trunc('month', approved_at) AS DATE) AS cohort_month, v,
         (SELECT MIN(transaction_datetime) FROM purchase l
          WHERE l.purchase_id IS NOT DISTINCT FROM a.purchase_id
            AND l.purchase_partition IS NOT DISTINCT FROM a.purchase_partition
            AND l.purchase_status IN ('REEMBOLSADA', 'CANCELADA', 'CHARGEBACK')
            AND l.transaction_datetime > a.approved_at) AS lost_at
  FROM a),
c AS (
  SELECT cohort_month, unnest(range(0, 1 + date_diff('month', cohort_month, (
           SELECT CAST(date_trunc('month', MAX(transaction_datetime)) AS DATE) FROM purchase)))) AS age
  FROM (SELECT DISTINCT cohort_month FROM k))
SELECT c.cohort_month, CAST(c.age AS INTEGER) AS age, COUNT(*) AS purchases,
       CAST(coalesce(SUM(k.v), 0) AS DECIMAL(28,2)) AS value,
       COUNT(*) FILTER (WHERE lost) AS lost_purchases,
       CAST(coalesce(SUM(k.v) FILTER (WHERE lost), 0) AS DECIMAL(28,2)) AS lost_value
FROM c JOIN (SELECT *, CAST(date_trunc('month', lost_at) AS DATE) AS lost_month FROM k) k USING (cohort_month),
     LATERAL (SELECT coalesce(date_diff('month', k.cohort_month, k.lost_month) <= c.age, FALSE) AS lost)
GROUP BY c.cohort_month, c.age
"""
