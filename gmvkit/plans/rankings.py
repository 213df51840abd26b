"""Revenue rankings and producer/product views over the latest purchase states.

All reports first reduce the change logs to one row per entity (the
latest version), so a repeated or superseded approval never counts twice.
Sums are exact decimals; ties break by the lower id, with null ids last.

Skew: one producer can hold a large share of all purchases.  Every
per-producer sum here is a hash aggregate with a partial (map-side) step,
so the hot producer contributes one row per task to the shuffle, not one
row per purchase.  Item revenue counts purchases per item before joining
the items, so a popular item is not a hot join key.  Per-group rankings
run on the aggregated rows, whose count is bounded by the number of
distinct producers or products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gmvkit.functions.predicates import in_half_open_range, is_approved, is_gmv_eligible
from gmvkit.operators.latest import latest_items, latest_purchases, with_subsidiary
from gmvkit.operators.ranking import top_k, top_n_per_group
from gmvkit.plans.staging import stage
from gmvkit.sources import schemas as S
from gmvkit.sources.tables import as_date, read_extra_info, read_product_item, read_purchase

REVENUE = "decimal(28,2)"

_PURCHASE_FIELDS = [*S.PURCHASE_KEY, "producer_id", *S.ITEM_KEY, "purchase_status",
                    "release_date", "purchase_total_value", S.VERSION_ORDER]


def _latest(purchase: DataFrame) -> DataFrame:
    return latest_purchases(purchase.select(*_PURCHASE_FIELDS))


def _released_in_year(year: int):
    return in_half_open_range("release_date", as_date(f"{year}-01-01"),
                              as_date(f"{year + 1}-01-01"))


def approved_items(purchase: DataFrame, product_item: DataFrame,
                   require_release: bool = False) -> DataFrame:
    """Latest approved purchases joined to the latest version of their item.

    Inner equi-join on the two-column item key: purchases without a
    matching item drop out, and an item linked by two purchases counts
    twice.  Both sides grow with sales, so the join is left to the
    optimizer (sort-merge, or broadcast when adaptive execution measures
    a small side) rather than forced.  The items are stored first: with a
    plain shuffle on either side, adaptive execution can split an item
    that a large share of all purchases links.
    """
    latest = _latest(purchase)
    keep = is_gmv_eligible() if require_release else is_approved()
    items = stage(latest_items(product_item.select(*S.ITEM_KEY, "product_id", "purchase_value",
                                                   S.VERSION_ORDER)).drop(S.VERSION_ORDER), "latest-items")
    return latest.where(keep).drop(S.VERSION_ORDER).join(items, S.ITEM_KEY, "inner")


def top_producers(purchase: DataFrame, year: int = 2021, k: int = 50) -> DataFrame:
    """The k producers with the most approved revenue released in ``year``."""
    revenue = (_latest(purchase)
               .where(is_approved() & _released_in_year(year))
               .groupBy("producer_id")
               .agg(F.sum("purchase_total_value").cast(REVENUE).alias("total_revenue")))
    return top_k(revenue, "total_revenue", k, tie_breakers=["producer_id"])


def linked_items(purchase: DataFrame, product_item: DataFrame, groups: list,
                 require_release: bool = False) -> DataFrame:
    """Latest approved purchases counted per ``groups`` and item, joined to the item.

    Every purchase contributes its item's value, so counting purchases
    per (group, item key) before the join gives the same sums and counts
    as joining each purchase (``_linked`` times the item's value): the
    join then carries one row per (group, item) instead of one per
    purchase, and an item linked by a large share of all purchases is no
    longer a hot join key.  Purchases without a matching item drop out.
    """
    keep = is_gmv_eligible() if require_release else is_approved()
    counted = (_latest(purchase).where(keep)
               .groupBy(*groups, *S.ITEM_KEY)
               .agg(F.count(F.lit(1)).cast("decimal(18,0)").alias("_linked")))
    items = latest_items(product_item.select(*S.ITEM_KEY, "product_id", "purchase_value",
                                             S.VERSION_ORDER)).drop(S.VERSION_ORDER)
    return counted.join(items, S.ITEM_KEY, "inner")


def _item_revenue() -> Column:
    return F.sum(F.col("_linked") * F.col("purchase_value")).cast(REVENUE)


def _linked_count() -> Column:
    return F.sum("_linked").cast("long")


def revenue_by_product(purchase: DataFrame, product_item: DataFrame) -> DataFrame:
    """Approved item revenue per producer and product, all time."""
    return (linked_items(purchase, product_item, ["producer_id"])
            .groupBy("producer_id", "product_id")
            .agg(_item_revenue().alias("total_revenue")))


def top_products_per_producer(purchase: DataFrame, product_item: DataFrame,
                              n: int = 2) -> DataFrame:
    """Each producer's n best products by approved item revenue, all time."""
    best = top_n_per_group(revenue_by_product(purchase, product_item), ["producer_id"], "total_revenue", n,
                           tie_breakers=["product_id"], rank_col="product_rank")
    return (best.orderBy(F.col("producer_id").asc_nulls_last(), "product_rank")
                .select("producer_id", "product_id", "total_revenue"))


def producer_yearly_revenue(purchase: DataFrame) -> DataFrame:
    """Approved released revenue and purchase count per year and producer."""
    return (_latest(purchase).where(is_gmv_eligible())
            .groupBy(F.year("release_date").alias("year"), "producer_id")
            .agg(F.sum("purchase_total_value").cast(REVENUE).alias("total_revenue"),
                 F.count(F.lit(1)).alias("purchases")))


def top_producers_by_month(purchase: DataFrame, k: int = 10) -> DataFrame:
    """The k producers with the most approved revenue in each release month."""
    revenue = (_latest(purchase).where(is_gmv_eligible())
               .groupBy(F.trunc("release_date", "month").alias("month"), "producer_id")
               .agg(F.sum("purchase_total_value").cast(REVENUE).alias("total_revenue")))
    return (top_n_per_group(revenue, ["month"], "total_revenue", k, tie_breakers=["producer_id"])
            .select("month", "producer_id", "total_revenue", "rank"))


def product_revenue_ranking(purchase: DataFrame, product_item: DataFrame,
                            k: int = 100) -> DataFrame:
    """The k products with the most approved item revenue, ranked 1..k.

    The global top-k is a ``TakeOrderedAndProject``; the rank is numbered
    on those k rows only.
    """
    revenue = (linked_items(purchase, product_item, [])
               .groupBy("product_id")
               .agg(_item_revenue().alias("total_revenue"), _linked_count().alias("purchases")))
    best = top_k(revenue, "total_revenue", k, tie_breakers=["product_id"])
    ranked = top_n_per_group(best, [], "total_revenue", k, tie_breakers=["product_id"])
    return ranked.select("product_id", "total_revenue", "purchases", "rank")


def top_producers_per_subsidiary(purchase: DataFrame, extra_info: DataFrame,
                                 year: int = 2021, k: int = 10) -> DataFrame:
    """The k producers with the most approved ``year`` revenue within each subsidiary."""
    approved = _latest(purchase).where(is_approved() & _released_in_year(year))
    revenue = (with_subsidiary(approved, extra_info)
               .groupBy("subsidiary", "producer_id")
               .agg(F.sum("purchase_total_value").cast(REVENUE).alias("total_revenue")))
    return (top_n_per_group(revenue, ["subsidiary"], "total_revenue", k,
                            tie_breakers=["producer_id"])
            .select("subsidiary", "producer_id", "total_revenue", "rank"))


def lost_gmv_by_producer(purchase: DataFrame) -> DataFrame:
    """Revenue that once counted as GMV but no longer does, per producer.

    One hash aggregate per purchase key finds the latest version's
    producer and eligibility and the amount of the last eligible version
    (``max_by`` ignores rows whose ordering value is null), then a second
    aggregate sums lost keys per producer.
    """
    eligible = is_gmv_eligible()
    per_key = (purchase.select(*S.PURCHASE_KEY, "producer_id", "purchase_total_value",
                               S.VERSION_ORDER, eligible.alias("eligible"))
               .groupBy(*S.PURCHASE_KEY)
               .agg(F.max_by("producer_id", S.VERSION_ORDER).alias("producer_id"),
                    F.max_by("eligible", S.VERSION_ORDER).alias("latest_eligible"),
                    F.max("eligible").alias("ever_eligible"),
                    F.max_by("purchase_total_value",
                             F.when(F.col("eligible"), F.col(S.VERSION_ORDER))).alias("lost_amount")))
    lost = per_key.where(F.col("ever_eligible") & ~F.col("latest_eligible"))
    return (lost.groupBy("producer_id")
                .agg(F.count(F.lit(1)).alias("lost_purchases"),
                     F.sum("lost_amount").cast(REVENUE).alias("lost_value")))


def gmv_by_producer_day(purchase: DataFrame) -> DataFrame:
    """Current GMV and purchase count per business date and producer."""
    return (_latest(purchase).where(is_gmv_eligible())
            .groupBy(F.col("release_date").alias("gmv_date"), "producer_id")
            .agg(F.sum("purchase_total_value").cast(REVENUE).alias("gmv"),
                 F.count(F.lit(1)).alias("purchases")))


def gmv_by_product_day(purchase: DataFrame, product_item: DataFrame) -> DataFrame:
    """Current GMV per business date and product, from item values."""
    return (linked_items(purchase, product_item, [F.col("release_date").alias("gmv_date")],
                         require_release=True)
            .groupBy("gmv_date", "product_id")
            .agg(_item_revenue().alias("gmv"), _linked_count().alias("purchases")))


def approved_not_released(purchase: DataFrame) -> DataFrame:
    """Approved revenue still waiting for a release date, per producer."""
    pending = _latest(purchase).where(is_approved() & F.col("release_date").isNull())
    return (pending.groupBy("producer_id")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum("purchase_total_value").cast(REVENUE).alias("pending_value"),
                 F.min(S.VERSION_ORDER).alias("oldest_version")))


# Runners over a folder of tables.

def top_producers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_producers(read_purchase(spark, data_dir))


def top_products_per_producer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_per_producer(read_purchase(spark, data_dir),
                                     read_product_item(spark, data_dir))


def producer_yearly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return producer_yearly_revenue(read_purchase(spark, data_dir))


def top_producers_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_producers_by_month(read_purchase(spark, data_dir))


def product_revenue_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_revenue_ranking(read_purchase(spark, data_dir),
                                   read_product_item(spark, data_dir))


def top_producers_per_subsidiary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_producers_per_subsidiary(read_purchase(spark, data_dir),
                                        read_extra_info(spark, data_dir))


def lost_gmv_by_producer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lost_gmv_by_producer(read_purchase(spark, data_dir))


def gmv_by_producer_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gmv_by_producer_day(read_purchase(spark, data_dir))


def gmv_by_product_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gmv_by_product_day(read_purchase(spark, data_dir), read_product_item(spark, data_dir))


def approved_not_released_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approved_not_released(read_purchase(spark, data_dir))


# Reference SQL (DuckDB) for the reports above.

_LP = """(SELECT * FROM purchase QUALIFY row_number() OVER (
            PARTITION BY purchase_id, purchase_partition ORDER BY transaction_datetime DESC) = 1)"""
_LI = """(SELECT * FROM product_item QUALIFY row_number() OVER (
            PARTITION BY prod_item_id, prod_item_partition ORDER BY transaction_datetime DESC) = 1)"""
_LX = """(SELECT purchase_id, purchase_partition, subsidiary FROM purchase_extra_info
          QUALIFY row_number() OVER (PARTITION BY purchase_id, purchase_partition
                                     ORDER BY transaction_datetime DESC) = 1)"""

TOP_PRODUCERS_SQL = f"""
SELECT producer_id, CAST(SUM(purchase_total_value) AS DECIMAL(28,2)) AS total_revenue
FROM {_LP} p
WHERE purchase_status = 'APROVADA'
  AND release_date >= DATE '2021-01-01' AND release_date < DATE '2022-01-01'
GROUP BY producer_id
ORDER BY total_revenue DESC NULLS LAST, producer_id ASC NULLS LAST
LIMIT 50
"""

# Found without ranking: a product stays if fewer than two of its producer's products come before it.
TOP_PRODUCTS_PER_PRODUCER_SQL = f"""
WITH sold AS (
  SELECT producer_id, product_id, CAST(SUM(purchase_value) AS DECIMAL(28,2)) AS earned
  FROM {_LP} p JOIN {_LI} i USING (prod_item_id, prod_item_partition)
  WHERE purchase_status = 'APROVADA' GROUP BY ALL),
placed AS (
  SELECT s.producer_id, s.product_id, s.earned, COUNT(o.before) AS ahead
  FROM sold s LEFT JOIN (SELECT *, TRUE AS before FROM sold) o
    ON o.producer_id IS NOT DISTINCT FROM s.producer_id
   AND (coalesce(o.earned, -1e20) > coalesce(s.earned, -1e20)
        OR o.earned IS NOT DISTINCT FROM s.earned AND coalesce(o.product_id, 9e18) < coalesce(s.product_id, 9e18))
  GROUP BY ALL)
SELECT producer_id, product_id, earned AS total_revenue FROM placed
WHERE ahead < 2
ORDER BY producer_id NULLS LAST, ahead
"""

PRODUCER_YEARLY_REVENUE_SQL = f"""
SELECT CAST(year(release_date) AS INTEGER) AS year, producer_id,
       CAST(SUM(purchase_total_value) AS DECIMAL(28,2)) AS total_revenue,
       COUNT(*) AS purchases
FROM {_LP} p
WHERE purchase_status = 'APROVADA' AND release_date IS NOT NULL
GROUP BY 1, 2
"""

TOP_PRODUCERS_BY_MONTH_SQL = f"""
WITH revenue AS (
  SELECT CAST(date_trunc('month', release_date) AS DATE) AS month, producer_id,
         CAST(SUM(purchase_total_value) AS DECIMAL(28,2)) AS total_revenue
  FROM {_LP} p
  WHERE purchase_status = 'APROVADA' AND release_date IS NOT NULL
  GROUP BY 1, 2)
SELECT month, producer_id, total_revenue,
       CAST(row_number() OVER (PARTITION BY month
            ORDER BY total_revenue DESC NULLS LAST, producer_id ASC NULLS LAST) AS INTEGER) AS rank
FROM revenue
QUALIFY rank <= 10
"""

PRODUCT_REVENUE_RANKING_SQL = f"""
WITH revenue AS (
  SELECT i.product_id, CAST(SUM(i.purchase_value) AS DECIMAL(28,2)) AS total_revenue,
         COUNT(*) AS purchases
  FROM {_LP} p JOIN {_LI} i
    ON p.prod_item_id = i.prod_item_id AND p.prod_item_partition = i.prod_item_partition
  WHERE p.purchase_status = 'APROVADA'
  GROUP BY i.product_id)
SELECT product_id, total_revenue, purchases,
       CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST,
                                        product_id ASC NULLS LAST) AS INTEGER) AS rank
FROM revenue
QUALIFY rank <= 100
"""

TOP_PRODUCERS_PER_SUBSIDIARY_SQL = f"""
WITH revenue AS (
  SELECT x.subsidiary, p.producer_id,
         CAST(SUM(p.purchase_total_value) AS DECIMAL(28,2)) AS total_revenue
  FROM {_LP} p LEFT JOIN {_LX} x USING (purchase_id, purchase_partition)
  WHERE p.purchase_status = 'APROVADA'
    AND p.release_date >= DATE '2021-01-01' AND p.release_date < DATE '2022-01-01'
  GROUP BY 1, 2)
SELECT subsidiary, producer_id, total_revenue,
       CAST(row_number() OVER (PARTITION BY subsidiary
            ORDER BY total_revenue DESC NULLS LAST, producer_id ASC NULLS LAST) AS INTEGER) AS rank
FROM revenue
QUALIFY rank <= 10
"""

LOST_GMV_BY_PRODUCER_SQL = f"""
WITH flagged AS (
  SELECT *, (purchase_status = 'APROVADA' AND release_date IS NOT NULL) IS TRUE AS eligible
  FROM purchase),
latest AS (
  SELECT * FROM flagged QUALIFY row_number() OVER (
    PARTITION BY purchase_id, purchase_partition ORDER BY transaction_datetime DESC) = 1),
last_eligible AS (
  SELECT * FROM flagged WHERE eligible QUALIFY row_number() OVER (
    PARTITION BY purchase_id, purchase_partition ORDER BY transaction_datetime DESC) = 1)
SELECT l.producer_id, COUNT(*) AS lost_purchases,
       CAST(SUM(e.purchase_total_value) AS DECIMAL(28,2)) AS lost_value
FROM latest l JOIN last_eligible e USING (purchase_id, purchase_partition)
WHERE NOT l.eligible
GROUP BY l.producer_id
"""

GMV_BY_PRODUCER_DAY_SQL = f"""
SELECT release_date AS gmv_date, producer_id,
       CAST(SUM(purchase_total_value) AS DECIMAL(28,2)) AS gmv, COUNT(*) AS purchases
FROM {_LP} p
WHERE purchase_status = 'APROVADA' AND release_date IS NOT NULL
GROUP BY 1, 2
"""

GMV_BY_PRODUCT_DAY_SQL = f"""
SELECT p.release_date AS gmv_date, i.product_id,
       CAST(SUM(i.purchase_value) AS DECIMAL(28,2)) AS gmv, COUNT(*) AS purchases
FROM {_LP} p JOIN {_LI} i
  ON p.prod_item_id = i.prod_item_id AND p.prod_item_partition = i.prod_item_partition
WHERE p.purchase_status = 'APROVADA' AND p.release_date IS NOT NULL
GROUP BY 1, 2
"""

APPROVED_NOT_RELEASED_SQL = f"""
SELECT producer_id, COUNT(*) AS purchases,
       CAST(SUM(purchase_total_value) AS DECIMAL(28,2)) AS pending_value,
       MIN(transaction_datetime) AS oldest_version
FROM {_LP} p
WHERE purchase_status = 'APROVADA' AND release_date IS NULL
GROUP BY producer_id
"""
