"""Versioned daily GMV per product, restated as purchases and items change.

A product's total of a business date is the value of the items sold in the
purchases that count toward that date.  Both sides change over time: a purchase
is approved, refunded or moved to another date, and an item's value or product
is corrected, or the item arrives after its purchase.  One new item version
changes every purchase linked to it.

The change logs are never joined day by day.  Each side becomes a list of
changes, and the changes meet once, on the item key:

* purchases: by how many a business date's purchases of an item grew or shrank
  on an arrival day (``item_purchase_moves``), counted before any join, so that
  an item sold a million times a day is one row;
* items: what an item was from one arrival day until the next change
  (``item_periods``).

A move of ``n`` purchases adds ``n`` times the item's value from that day on and
takes it back on the day the item changes, when the next period adds it anew.
Summed per business date, product and day, and run forward, these give every
version (``gmv_by_product_history``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gmvkit.functions.clock import parse_day, stamp_after_day
from gmvkit.functions.money import CENTS, zero_if_null
from gmvkit.functions.predicates import is_gmv_eligible
from gmvkit.operators.versions import key_match, newest_versions, on_dates
from gmvkit.plans.staging import stage
from gmvkit.session import new_work_dir, unique_name
from gmvkit.sinks.fact_table import FactTable
from gmvkit.sources import schemas as S
from gmvkit.sources.tables import arrival_slice, arrived_by, read_product_item, read_purchase

PRODUCT_KEY = ["gmv_date", "product_id"]


def _day_states(log: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``state``: the newest version of each key among the rows arrived by the end of each of its arrival days."""
    version = F.struct(F.col(S.VERSION_ORDER), *columns)
    per_day = log.groupBy(*keys, F.col(S.ARRIVAL_DAY).alias("day")).agg(F.max(version).alias("state"))
    so_far = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("state", F.max("state").over(so_far))


def item_purchase_moves(purchase: DataFrame) -> DataFrame:
    """How many more (or fewer) purchases of an item count toward a business date since an arrival day."""
    states = _day_states(purchase.select(*S.PURCHASE_KEY, "purchase_status", "release_date", *S.ITEM_KEY,
                                         S.VERSION_ORDER, S.ARRIVAL_DAY),
                         S.PURCHASE_KEY, ["purchase_status", "release_date", *S.ITEM_KEY])
    counts = (is_gmv_eligible("state.purchase_status", "state.release_date")
              & F.col("state.prod_item_id").isNotNull() & F.col("state.prod_item_partition").isNotNull())
    place = F.when(counts, F.struct(F.col("state.release_date").alias("gmv_date"), *[f"state.{c}" for c in S.ITEM_KEY]))
    days = Window.partitionBy(*S.PURCHASE_KEY).orderBy("day")
    moved = (states.select(*S.PURCHASE_KEY, "day", place.alias("now"))
             .withColumn("before", F.lag("now").over(days))
             .where(~F.col("now").eqNullSafe(F.col("before"))))
    ends = F.array(F.struct(F.col("now").alias("place"), F.lit(1).alias("purchases")),
                   F.struct(F.col("before").alias("place"), F.lit(-1).alias("purchases")))
    return (moved.select("day", F.inline(ends)).where(F.col("place").isNotNull())
            .select("day", "place.*", "purchases").groupBy("gmv_date", *S.ITEM_KEY, "day")
            .agg(F.sum("purchases").alias("purchases")).where(F.col("purchases") != 0))


def item_periods(product_item: DataFrame) -> DataFrame:
    """Product and value of each item from arrival day ``since`` until ``until`` (null: to this day)."""
    states = _day_states(product_item, S.ITEM_KEY, ["product_id", "purchase_value"])
    days = Window.partitionBy(*S.ITEM_KEY).orderBy("day")
    what = F.struct("state.product_id", "state.purchase_value")
    return (states.select(*S.ITEM_KEY, F.col("day").alias("since"), what.alias("what"))
            .withColumn("before", F.lag("what").over(days.orderBy("since")))
            .where(F.col("before").isNull() | ~F.col("what").eqNullSafe(F.col("before")))
            .select(*S.ITEM_KEY, "since", F.lead("since").over(days.orderBy("since")).alias("until"),
                    "what.product_id", zero_if_null(F.col("what.purchase_value")).alias("value")))


def product_deltas(purchase: DataFrame, product_item: DataFrame) -> DataFrame:
    """By how much each business date and product's total changed on each arrival day."""
    pairs = (item_purchase_moves(purchase).join(item_periods(product_item), S.ITEM_KEY)
             .where(F.col("until").isNull() | (F.col("until") > F.col("day")))
             .withColumn("amount", F.col("purchases") * F.col("value")))
    begins = F.struct(F.greatest("day", "since").alias("day"), F.col("amount").cast(CENTS).alias("amount"))
    ends = F.struct(F.col("until").alias("day"), (-F.col("amount")).cast(CENTS).alias("amount"))
    return (pairs.select(*PRODUCT_KEY, F.inline(F.array(begins, ends))).where(F.col("day").isNotNull())
            .groupBy(*PRODUCT_KEY, "day").agg(F.sum("amount").alias("delta")).where(F.col("delta") != 0))


def gmv_by_product_history(purchase: DataFrame, product_item: DataFrame,
                           through: str | dt.date | None = None) -> DataFrame:
    """Every version of every business date and product that daily restating runs would have left.

    ``through`` is the last arrival day that counts (default: all).  A total
    that its last change emptied is kept as 0; keys never above or below 0 have no rows.
    """
    if through is not None:
        purchase, product_item = arrived_by(purchase, through), arrived_by(product_item, through)
    days = Window.partitionBy(*PRODUCT_KEY).orderBy("day")
    total = F.sum("delta").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return product_deltas(purchase, product_item).select(
        *PRODUCT_KEY, total.cast("double").alias("gmv_total_day"),
        stamp_after_day(F.col("day")).alias("calculation_timestamp"), F.lead("day").over(days).isNull().alias("is_latest"))


def day_versions(purchase: DataFrame, product_item: DataFrame, stored: DataFrame, day: str | dt.date) -> DataFrame:
    """The versions that arrival day ``day`` adds to a history that runs to the day before.

    Only purchases and items that changed on that day are followed, and the
    other purchases of changed items; their part in older totals cancels out.
    What is followed is stored, so that its real size decides how the whole logs
    are searched for it: those of a usual day are then read without a shuffle.
    """
    purchase, product_item = arrived_by(purchase, day), arrived_by(product_item, day)
    items = stage(arrival_slice(product_item, day).select(*S.ITEM_KEY).distinct(), "changed-items")
    changed = stage(arrival_slice(purchase, day).select(*S.PURCHASE_KEY)
                    .unionByName(purchase.join(items, S.ITEM_KEY, "left_semi").select(*S.PURCHASE_KEY)).distinct(), "changed-purchases")
    followed = stage(purchase.join(changed, S.PURCHASE_KEY, "left_semi"), "followed-purchases")
    linked = stage(followed.select(*S.ITEM_KEY).distinct(), "linked-items")
    deltas = stage(product_deltas(followed, product_item.join(linked, S.ITEM_KEY, "left_semi"))
                   .where(F.col("day") == F.lit(parse_day(day))), "product-deltas")
    d, s = deltas.alias("d"), newest_versions(on_dates(stored, deltas), PRODUCT_KEY).alias("s")
    return d.join(s, key_match(d, s, PRODUCT_KEY), "left").select(
        "d.gmv_date", "d.product_id", (zero_if_null(F.col("s.gmv_total_day")) + F.col("d.delta")).cast("double").alias("gmv_total_day"),
        stamp_after_day(F.col("d.day")).alias("calculation_timestamp"), F.lit(True).alias("is_latest"))


def add_day(table: FactTable, purchase: DataFrame, product_item: DataFrame, day: str | dt.date) -> int:
    """Restate a stored product history after one more arrival day; returns the number of new versions.

    Days are added in order; repeating the last one changes nothing.  The first
    day starts the history with everything that arrived by then.
    """
    if not table.exists():
        return table.load_versions(gmv_by_product_history(purchase, product_item, day))
    newest = table.read().agg(F.max("calculation_timestamp") >= stamp_after_day(F.lit(parse_day(day)))).first()[0]
    return 0 if newest else table.load_versions(day_versions(purchase, product_item, table.read(), day))


def new_product_table(spark: SparkSession, name: str, location: str) -> FactTable:
    return FactTable(spark, name, location, dimension="product_id")


def gmv_by_product_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product history up to the day before the last arrivals, then add that day as the daily job does."""
    purchase, product_item = read_purchase(spark, data_dir), read_product_item(spark, data_dir)
    table = new_product_table(spark, unique_name("fct_gmv_product"), new_work_dir(spark, "product-history") + "/fct_gmv_product")
    last = (purchase.select(S.ARRIVAL_DAY).unionByName(product_item.select(S.ARRIVAL_DAY))
            .agg(F.max(S.ARRIVAL_DAY)).first()[0])
    if last is None:
        table.declare()
        return table.read()
    # Stored first, as creating a table looks at its rows before it writes them.
    table.create_from(stage(gmv_by_product_history(purchase, product_item, last - dt.timedelta(days=1)), "first-history"))
    add_day(table, purchase, product_item, last)
    return table.read()


# Reference SQL (DuckDB): the total of every key on every arrival day, recomputed from that day's latest versions.
GMV_BY_PRODUCT_HISTORY_SQL = """
WITH days AS (SELECT DISTINCT transaction_date AS day FROM purchase
              UNION SELECT DISTINCT transaction_date FROM product_item),
sold AS (
    SELECT * FROM (
        SELECT day, purchase_id, purchase_partition, arg_max(p, p.transaction_datetime) AS p
        FROM days JOIN purchase p ON p.transaction_date <= day
        GROUP BY day, purchase_id, purchase_partition)
    WHERE p.purchase_status = 'APROVADA' AND p.release_date IS NOT NULL),
priced AS (
    SELECT day, prod_item_id, prod_item_partition, arg_max(i, i.transaction_datetime) AS i
    FROM days JOIN product_item i ON i.transaction_date <= day
    GROUP BY day, prod_item_id, prod_item_partition),
totals AS (
    SELECT s.day, s.p.release_date AS gmv_date, r.i.product_id AS product_id, sum(r.i.purchase_value) AS total
    FROM sold s JOIN priced r ON r.day = s.day AND r.prod_item_id = s.p.prod_item_id
                             AND r.prod_item_partition = s.p.prod_item_partition
    GROUP BY ALL),
keys AS (SELECT gmv_date, product_id, min(day) AS born FROM totals GROUP BY ALL),
walked AS (
    SELECT k.gmv_date, k.product_id, d.day, coalesce(t.total, 0) AS total
    FROM keys k JOIN days d ON d.day >= k.born
    LEFT JOIN totals t ON t.day = d.day AND t.gmv_date = k.gmv_date AND t.product_id IS NOT DISTINCT FROM k.product_id),
changes AS (
    SELECT *, lag(total, 1, 0) OVER (PARTITION BY gmv_date, product_id ORDER BY day) AS before FROM walked)
SELECT gmv_date, product_id, CAST(total AS DOUBLE) AS gmv_total_day,
       CAST(day + INTERVAL 30 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC' AS calculation_timestamp,
       lead(day) OVER (PARTITION BY gmv_date, product_id ORDER BY day) IS NULL AS is_latest
FROM changes WHERE total <> before
"""
