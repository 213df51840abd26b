"""Data-quality and referential checks on the change logs.

These reports explain where GMV can go wrong: replayed or late rows,
malformed statuses and amounts, purchases whose item or subsidiary is
missing, totals that disagree with their item, subsidiary switches and
the status funnel.  Every per-row test is a built-in column expression;
the per-key tests are aggregates keyed by the entity key, and windows
over rows already reduced to one per key and day or hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gmvkit.functions.clock import utc_date
from gmvkit.functions.predicates import APPROVED, is_approved, is_gmv_eligible
from gmvkit.operators.latest import latest_items, latest_purchases, latest_records
from gmvkit.operators.sequence import consecutive_pairs, null_safe_equal
from gmvkit.plans.snapshot import eligible_purchases
from gmvkit.plans.staging import stage
from gmvkit.session import new_work_dir
from gmvkit.sources import schemas as S
from gmvkit.sources.tables import read_extra_info, read_product_item, read_purchase

REVENUE = "decimal(28,2)"


def flag_purchase_rows(purchase: DataFrame) -> DataFrame:
    """Each distinct purchase row with its ``copies`` and one boolean column per test.

    Copies beyond the first of a row are repeats.  ``stale`` marks a row
    when its key already had a row on an earlier arrival day with a
    greater ``transaction_datetime``.  Both come from aggregates that
    combine rows map-side (the copies of a row, then each key's newest
    version per arrival day), so neither a row replayed very many times
    nor a purchase with very many versions lands whole in one task; the
    per-key window runs over one row per key and arrival day.
    """
    columns = purchase.columns
    distinct = purchase.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    day_key = [*S.PURCHASE_KEY, S.ARRIVAL_DAY]
    earlier_days = (Window.partitionBy(*S.PURCHASE_KEY).orderBy(F.unix_date(S.ARRIVAL_DAY))
                    .rangeBetween(Window.unboundedPreceding, -1))
    prior = (distinct.groupBy(*day_key).agg(F.max(S.VERSION_ORDER).alias("_day_newest"))
             .select(*[F.col(c).alias(f"_{c}") for c in day_key],
                     F.max("_day_newest").over(earlier_days).alias("_prior_newest")))
    same_day_key = null_safe_equal([F.col(c) for c in day_key], [F.col(f"_{c}") for c in day_key])
    made_on = utc_date(F.col(S.VERSION_ORDER))
    status = F.col("purchase_status")
    amount = F.col("purchase_total_value")
    return (distinct.join(prior, same_day_key, "left")
            .select(*columns, "copies",
                    (F.col("copies") > 1).alias("repeat"),
                    (F.col(S.ARRIVAL_DAY) > made_on).alias("late"),
                    (F.col(S.ARRIVAL_DAY) < made_on).alias("early"),
                    F.coalesce(F.col("_prior_newest") > F.col(S.VERSION_ORDER),
                               F.lit(False)).alias("stale"),
                    status.isNull().alias("null_status"),
                    F.coalesce((status != F.lit(APPROVED))
                               & (F.upper(F.trim(status)) == F.lit(APPROVED)),
                               F.lit(False)).alias("near_miss_status"),
                    amount.isNull().alias("null_amount"),
                    F.coalesce(amount < 0, F.lit(False)).alias("negative_amount")))


QUALITY_FLAGS = ["late", "early", "stale", "null_status", "near_miss_status", "null_amount",
                 "negative_amount"]


def purchase_log_quality(flagged: DataFrame) -> DataFrame:
    """Per arrival day: row count and the count of rows failing each test, copies included."""
    copies = F.col("copies")

    def rows_where(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), copies).otherwise(F.lit(0))).cast("long")

    counts = [rows_where(f).alias(f"{f}_rows" if f in ("late", "early", "stale") else f)
              for f in QUALITY_FLAGS]
    return (flagged.groupBy(S.ARRIVAL_DAY)
            .agg(F.sum(copies).cast("long").alias("rows"),
                 F.sum(copies - 1).cast("long").alias("repeat_rows"), *counts)
            .select(S.ARRIVAL_DAY, "rows", "repeat_rows", "late_rows", "early_rows", "stale_rows",
                    "null_status", "near_miss_status", "null_amount", "negative_amount"))


def quarantine_rows(flagged: DataFrame) -> DataFrame:
    """Distinct rows failing any test, with their copies and failed tests; the log keeps them.

    ``repeat`` is listed when the row occurs more than once: ``copies - 1``
    of its occurrences are repeats.
    """
    tests = ["repeat"] + QUALITY_FLAGS
    reasons = F.filter(F.array(*[F.when(F.col(t), F.lit(t)) for t in tests]), lambda x: x.isNotNull())
    return (flagged.withColumn("reasons", reasons)
            .where(F.size("reasons") > 0)
            .select(*S.PURCHASE_COLUMNS, "copies", "reasons"))


def item_purchase_reconciliation(purchase: DataFrame, product_item: DataFrame) -> DataFrame:
    """Approved purchases whose total differs from their linked item's value.

    The items are stored first, so that adaptive execution can split an item
    that a large share of all purchases links.
    """
    latest = latest_purchases(purchase.select(*S.PURCHASE_KEY, *S.ITEM_KEY, "purchase_status",
                                              "purchase_total_value", S.VERSION_ORDER))
    items = stage(latest_items(product_item.select(*S.ITEM_KEY, "purchase_value", S.VERSION_ORDER))
                  .drop(S.VERSION_ORDER), "latest-items")
    joined = (latest.where(is_approved() & F.col("prod_item_id").isNotNull()
                           & F.col("prod_item_partition").isNotNull())
              .join(items, S.ITEM_KEY, "inner"))
    return (joined.where(~F.col("purchase_total_value").eqNullSafe(F.col("purchase_value")))
            .select(*S.PURCHASE_KEY, *S.ITEM_KEY, "purchase_total_value", "purchase_value",
                    (F.col("purchase_total_value") - F.col("purchase_value"))
                    .cast("decimal(19,2)").alias("difference")))


def purchases_missing_item(purchase: DataFrame, product_item: DataFrame) -> DataFrame:
    """Approved purchases whose item link is empty or resolves to no item.

    Purchases that no item matches are stored first.  Only the item ids that
    they name are then looked up again, instead of gathering every id there is.
    """
    latest = latest_purchases(purchase.select(*S.PURCHASE_KEY, *S.ITEM_KEY, "purchase_status",
                                              S.VERSION_ORDER)).where(is_approved())
    item_keys = product_item.select(*S.ITEM_KEY).distinct()
    no_link = F.col("prod_item_id").isNull() | F.col("prod_item_partition").isNull()
    # Purchases without a link can match nothing; they bypass the joins, so
    # the null key (possibly a large share of rows) is not one hot partition.
    missing = stage(latest.where(no_link).unionByName(latest.where(~no_link).join(item_keys, S.ITEM_KEY, "left_anti"))
                    .select(*S.PURCHASE_KEY, *S.ITEM_KEY), "missing-items")
    unlinked = missing.where(no_link).withColumn("reason", F.lit("no_link"))
    unmatched = missing.where(~no_link)
    item_ids = (product_item.select("prod_item_id").join(unmatched, "prod_item_id", "left_semi")
                .distinct().withColumn("_id_exists", F.lit(True)))
    return unlinked.unionByName(
        unmatched.join(item_ids, "prod_item_id", "left")
        .select(*S.PURCHASE_KEY, *S.ITEM_KEY,
                F.when(F.col("_id_exists"), "other_partition").otherwise("no_item").alias("reason")))


def purchases_without_subsidiary(purchase: DataFrame, extra_info: DataFrame) -> DataFrame:
    """GMV-eligible purchases that land in the null-subsidiary group, and why."""
    latest = latest_purchases(purchase.select(*S.PURCHASE_KEY, "purchase_status", "release_date",
                                              "purchase_total_value", S.VERSION_ORDER))
    subsidiaries = (latest_records(extra_info.select(*S.PURCHASE_KEY, "subsidiary", S.VERSION_ORDER),
                                   S.PURCHASE_KEY)
                    .select(*S.PURCHASE_KEY, "subsidiary", F.lit(True).alias("_has_row")))
    joined = latest.where(is_gmv_eligible()).join(subsidiaries, S.PURCHASE_KEY, "left")
    return (joined.where(F.col("subsidiary").isNull())
            .select(*S.PURCHASE_KEY, "release_date", "purchase_total_value",
                    F.when(F.col("_has_row"), "null_value").otherwise("no_row").alias("reason")))


def subsidiary_switches(extra_info: DataFrame) -> DataFrame:
    """Purchase keys whose subsidiary changed between consecutive versions."""
    rows = extra_info.dropDuplicates()
    pairs = consecutive_pairs(rows, S.PURCHASE_KEY, S.VERSION_ORDER, ["subsidiary"])
    switches = (pairs.where(~F.col("prev_subsidiary").eqNullSafe(F.col("subsidiary")))
                .groupBy(*S.PURCHASE_KEY).agg(F.count(F.lit(1)).alias("switches")))
    ends = (rows.groupBy(*S.PURCHASE_KEY)
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min(F.struct(S.VERSION_ORDER, "subsidiary")).alias("_first"),
                 F.max(F.struct(S.VERSION_ORDER, "subsidiary")).alias("_last")))
    return (ends.join(switches, S.PURCHASE_KEY)
            .select(*S.PURCHASE_KEY, "versions", "switches",
                    F.col("_first.subsidiary").alias("first_subsidiary"),
                    F.col("_last.subsidiary").alias("latest_subsidiary")))


def purchase_status_transitions(purchase: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive versions, equal statuses included."""
    rows = purchase.select(*S.PURCHASE_COLUMNS).dropDuplicates()
    pairs = consecutive_pairs(rows, S.PURCHASE_KEY, S.VERSION_ORDER, ["purchase_status"])
    per_key = (pairs.groupBy(F.col("prev_purchase_status").alias("from_status"),
                             F.col("purchase_status").alias("to_status"), *S.PURCHASE_KEY)
               .agg(F.count(F.lit(1)).alias("_pairs")))
    return (per_key.groupBy("from_status", "to_status")
            .agg(F.sum("_pairs").cast("long").alias("transitions"),
                 F.count(F.lit(1)).alias("purchases")))


# A spelling group with fewer eligible purchases than this is not a known subsidiary
# (junk or a one-off value).  A count, not a share: growth of other subsidiaries must
# not make a small one unknown.
KNOWN_FROM = 5


def subsidiary_variants(purchase: DataFrame, extra_info: DataFrame) -> DataFrame:
    """Monthly GMV of purchases whose subsidiary is a variant spelling or a rare value.

    Spellings are grouped by their trimmed, lower-cased form.  A group's
    canonical spelling is its most frequent one among GMV-eligible
    purchases (ties to the smaller string); every other spelling is a
    ``variant`` of it.  A group holding fewer than ``KNOWN_FROM``
    of those purchases is ``rare`` (no known subsidiary), whatever its
    spelling.  Amounts are first summed per (month, spelling) with a
    map-side combine; the classification works on one row per distinct
    spelling, so a subsidiary holding most purchases is never a hot join
    key, and nothing about the spellings is collected to the driver.
    """
    eligible = eligible_purchases(purchase, extra_info).where(F.col("subsidiary").isNotNull())
    monthly = (eligible.groupBy(F.trunc("release_date", "month").alias("month"), "subsidiary")
               .agg(F.count(F.lit(1)).alias("purchases"),
                    F.sum("purchase_total_value").cast(REVENUE).alias("gmv")))
    spellings = (monthly.groupBy("subsidiary").agg(F.sum("purchases").alias("n"))
                 .withColumn("form", F.lower(F.trim(F.col("subsidiary")))))
    forms = (spellings.groupBy("form")
             .agg(F.sum("n").alias("form_n"),
                  F.min_by("subsidiary", F.struct(-F.col("n"), F.col("subsidiary")))
                  .alias("_canonical")))
    rare = F.col("form_n") < KNOWN_FROM
    classified = (spellings.join(forms, "form")
                  .select("subsidiary",
                          F.when(~rare, F.col("_canonical")).alias("canonical"),
                          F.when(rare, F.lit("rare"))
                           .when(F.col("subsidiary") != F.col("_canonical"), F.lit("variant"))
                           .alias("kind"))
                  .where(F.col("kind").isNotNull()))
    return (monthly.join(classified, "subsidiary")
            .select("month", "subsidiary", "canonical", "kind", "purchases", "gmv"))


def late_arrival_profile(purchase: DataFrame) -> DataFrame:
    """Share of each month's GMV decided by versions arriving after the business date."""
    latest = latest_purchases(purchase.select(*S.PURCHASE_KEY, "purchase_status", "release_date",
                                              "purchase_total_value", S.VERSION_ORDER,
                                              S.ARRIVAL_DAY))
    lag = F.datediff(S.ARRIVAL_DAY, "release_date")
    bucket = (F.when(lag <= 0, "on_time").when(lag <= 3, "1-3")
              .when(lag <= 30, "4-30").otherwise("31+"))
    return (latest.where(is_gmv_eligible())
            .groupBy(F.trunc("release_date", "month").alias("month"), bucket.alias("lag_bucket"))
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum("purchase_total_value").cast(REVENUE).alias("gmv")))


# Runners over a folder of tables.

def purchase_log_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report per arrival day; failing rows go to a quarantine table."""
    flagged = stage(flag_purchase_rows(read_purchase(spark, data_dir)), "purchase-quality")
    quarantine_rows(flagged).write.parquet(new_work_dir(spark, "purchase-quarantine"))
    return purchase_log_quality(flagged)


def item_purchase_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_purchase_reconciliation(read_purchase(spark, data_dir),
                                        read_product_item(spark, data_dir))


def purchases_missing_item_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases_missing_item(read_purchase(spark, data_dir), read_product_item(spark, data_dir))


def purchases_without_subsidiary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases_without_subsidiary(read_purchase(spark, data_dir),
                                        read_extra_info(spark, data_dir))


def subsidiary_switches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return subsidiary_switches(read_extra_info(spark, data_dir))


def purchase_status_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_status_transitions(read_purchase(spark, data_dir))


def subsidiary_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return subsidiary_variants(read_purchase(spark, data_dir), read_extra_info(spark, data_dir))


def late_arrival_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrival_profile(read_purchase(spark, data_dir))


# Reference SQL (DuckDB).

_LP = """(SELECT * FROM purchase QUALIFY row_number() OVER (
            PARTITION BY purchase_id, purchase_partition ORDER BY transaction_datetime DESC) = 1)"""
_LI = """(SELECT * FROM product_item QUALIFY row_number() OVER (
            PARTITION BY prod_item_id, prod_item_partition ORDER BY transaction_datetime DESC) = 1)"""

PURCHASE_LOG_QUALITY_SQL = """
WITH r AS (
  SELECT p.*,
         row_number() OVER (PARTITION BY purchase_id, purchase_partition, producer_id, prod_item_id,
                            prod_item_partition, purchase_status, release_date,
                            purchase_total_value, transaction_datetime, transaction_date) > 1 AS rep,
         coalesce(MAX(transaction_datetime) OVER (
             PARTITION BY purchase_id, purchase_partition ORDER BY transaction_date
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
           > transaction_datetime, FALSE) AS stale
  FROM purchase p)
SELECT transaction_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE rep) AS repeat_rows,
       COUNT(*) FILTER (WHERE transaction_date > CAST(transaction_datetime AS DATE)) AS late_rows,
       COUNT(*) FILTER (WHERE transaction_date < CAST(transaction_datetime AS DATE)) AS early_rows,
       COUNT(*) FILTER (WHERE stale) AS stale_rows,
       COUNT(*) FILTER (WHERE purchase_status IS NULL) AS null_status,
       COUNT(*) FILTER (WHERE purchase_status <> 'APROVADA'
                         AND upper(trim(purchase_status)) = 'APROVADA') AS near_miss_status,
       COUNT(*) FILTER (WHERE purchase_total_value IS NULL) AS null_amount,
       COUNT(*) FILTER (WHERE purchase_total_value < 0) AS negative_amount
FROM r GROUP BY transaction_date
"""

ITEM_PURCHASE_RECONCILIATION_SQL = f"""
SELECT p.purchase_id, p.purchase_partition, p.prod_item_id, p.prod_item_partition,
       p.purchase_total_value, i.purchase_value,
       CAST(p.purchase_total_value - i.purchase_value AS DECIMAL(19,2)) AS difference
FROM {_LP} p JOIN {_LI} i
  ON p.prod_item_id = i.prod_item_id AND p.prod_item_partition = i.prod_item_partition
WHERE p.purchase_status = 'APROVADA'
  AND p.purchase_total_value IS DISTINCT FROM i.purchase_value
"""

PURCHASES_MISSING_ITEM_SQL = f"""
SELECT p.purchase_id, p.purchase_partition, p.prod_item_id, p.prod_item_partition,
       CASE WHEN p.prod_item_id IS NULL OR p.prod_item_partition IS NULL THEN 'no_link'
            WHEN EXISTS (SELECT 1 FROM product_item i WHERE i.prod_item_id = p.prod_item_id)
              THEN 'other_partition'
            ELSE 'no_item' END AS reason
FROM {_LP} p
WHERE p.purchase_status = 'APROVADA'
  AND NOT EXISTS (SELECT 1 FROM product_item i WHERE i.prod_item_id = p.prod_item_id
                  AND i.prod_item_partition = p.prod_item_partition)
"""

PURCHASES_WITHOUT_SUBSIDIARY_SQL = f"""
WITH x AS (
  SELECT purchase_id, purchase_partition, subsidiary FROM purchase_extra_info
  QUALIFY row_number() OVER (PARTITION BY purchase_id, purchase_partition
                             ORDER BY transaction_datetime DESC) = 1)
SELECT p.purchase_id, p.purchase_partition, p.release_date, p.purchase_total_value,
       CASE WHEN x.purchase_id IS NULL THEN 'no_row' ELSE 'null_value' END AS reason
FROM {_LP} p LEFT JOIN x USING (purchase_id, purchase_partition)
WHERE p.purchase_status = 'APROVADA' AND p.release_date IS NOT NULL AND x.subsidiary IS NULL
"""

SUBSIDIARY_VARIANTS_SQL = f"""
WITH x AS (
  SELECT purchase_id, purchase_partition, subsidiary FROM purchase_extra_info
  QUALIFY row_number() OVER (PARTITION BY purchase_id, purchase_partition
                             ORDER BY transaction_datetime DESC) = 1),
m AS (
  SELECT CAST(date_trunc('month', p.release_date) AS DATE) AS month, x.subsidiary,
         COUNT(*) AS purchases, CAST(SUM(p.purchase_total_value) AS DECIMAL(28,2)) AS gmv
  FROM {_LP} p JOIN x USING (purchase_id, purchase_partition)
  WHERE p.purchase_status = 'APROVADA' AND p.release_date IS NOT NULL
    AND x.subsidiary IS NOT NULL
  GROUP BY 1, 2),
sp AS (SELECT subsidiary, lower(trim(subsidiary)) AS form, SUM(purchases) AS n
       FROM m GROUP BY subsidiary),
f AS (SELECT form, SUM(n) AS form_n, first(subsidiary ORDER BY n DESC, subsidiary) AS canon
      FROM sp GROUP BY form),
c AS (
  SELECT sp.subsidiary,
         CASE WHEN f.form_n >= {KNOWN_FROM} THEN f.canon END AS canonical,
         CASE WHEN f.form_n < {KNOWN_FROM} THEN 'rare'
              WHEN sp.subsidiary <> f.canon THEN 'variant' END AS kind
  FROM sp JOIN f USING (form))
SELECT m.month, m.subsidiary, c.canonical, c.kind, m.purchases, m.gmv
FROM m JOIN c USING (subsidiary) WHERE c.kind IS NOT NULL
"""

SUBSIDIARY_SWITCHES_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchase_extra_info),
o AS (
  SELECT *, row_number() OVER w AS n, lag(subsidiary) OVER w AS prev
  FROM d WINDOW w AS (PARTITION BY purchase_id, purchase_partition ORDER BY transaction_datetime))
SELECT purchase_id, purchase_partition, COUNT(*) AS versions,
       COUNT(*) FILTER (WHERE n > 1 AND prev IS DISTINCT FROM subsidiary) AS switches,
       arg_min_null(subsidiary, transaction_datetime) AS first_subsidiary,
       arg_max_null(subsidiary, transaction_datetime) AS latest_subsidiary
FROM o GROUP BY 1, 2
HAVING COUNT(*) FILTER (WHERE n > 1 AND prev IS DISTINCT FROM subsidiary) > 0
"""

PURCHASE_STATUS_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchase),
o AS (
  SELECT purchase_id, purchase_partition, lag(purchase_status) OVER w AS from_status,
         purchase_status AS to_status, row_number() OVER w AS n
  FROM d WINDOW w AS (PARTITION BY purchase_id, purchase_partition ORDER BY transaction_datetime))
SELECT from_status, to_status, COUNT(*) AS transitions,
       COUNT(DISTINCT (purchase_id, purchase_partition)) AS purchases
FROM o WHERE n > 1 GROUP BY 1, 2
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH e AS (
  SELECT *, transaction_date - release_date AS lag FROM {_LP} p
  WHERE purchase_status = 'APROVADA' AND release_date IS NOT NULL)
SELECT CAST(date_trunc('month', release_date) AS DATE) AS month,
       CASE WHEN lag <= 0 THEN 'on_time' WHEN lag <= 3 THEN '1-3'
            WHEN lag <= 30 THEN '4-30' ELSE '31+' END AS lag_bucket,
       COUNT(*) AS purchases, CAST(SUM(purchase_total_value) AS DECIMAL(28,2)) AS gmv
FROM e GROUP BY 1, 2
"""
