"""One gapless timeline per purchase from the three change logs.

Purchase and item versions become periods, from one version to the next.  A
purchase's periods are cut where its linked item changes.  Its subsidiaries then
join them in order of time, and neighbours with equal values are merged.  Event
times decide, not arrival days.

Subsidiaries come last, as they would only widen what is dealt by item: they are
dealt by purchase together with the cut periods, and one sort serves all windows.
Skew: item periods are stored before they are joined, so adaptive execution can
split an item that a large share of purchases links; purchases without a link are
spread over all tasks of that join.  The last windows hold one purchase's timeline
at a time.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gmvkit.plans.staging import stage
from gmvkit.sources import schemas as S
from gmvkit.sources.tables import read_extra_info, read_product_item, read_purchase

STATE = ["producer_id", "purchase_status", "release_date", "purchase_total_value", "subsidiary",
         "product_id", "purchase_value"]


def version_periods(log: DataFrame, keys: list[str], values: list[str], name: str) -> DataFrame:
    """Keys, values and the period ``<name>_from`` to ``<name>_to`` (null: still open) of every version."""
    start = F.col(f"{name}_from")
    # Dealt by key first: removing repeats and the window then need no shuffle of their own.
    versions = log.where(F.col(S.VERSION_ORDER).isNotNull()) \
        .select(*keys, *values, F.col(S.VERSION_ORDER).alias(f"{name}_from")).repartition(*keys) \
        .dropDuplicates([*keys, f"{name}_from"])
    return versions.withColumn(f"{name}_to", F.lead(start).over(Window.partitionBy(*keys).orderBy(start)))


def _from_the_beginning(periods: DataFrame, keys: list[str], values: list[str], name: str) -> DataFrame:
    """``periods`` and, before the first one of each key, a period without values."""
    start, end = f"{name}_from", f"{name}_to"
    period = F.struct(*values, start, end)
    empty = F.struct(*(F.lit(None).cast(periods.schema[v].dataType).alias(v) for v in values),
                     F.lit("0001-01-01").cast("timestamp").alias(start), F.col(start).alias(end))
    first = F.lag(start).over(Window.partitionBy(*keys).orderBy(start)).isNull()
    return periods.withColumn("_first", first) \
        .select(*keys, F.inline(F.when(F.col("_first"), F.array(empty, period)).otherwise(F.array(period))))


def _cut(periods: DataFrame, other: DataFrame, same: Column, values: list[str], name: str) -> DataFrame:
    """Cut each period where ``other`` changes, and add its values (null before its first version)."""
    start, end = F.col(f"{name}_from"), F.col(f"{name}_to")
    overlap = (start < F.coalesce("valid_to", start + F.expr("INTERVAL 1 SECOND"))) \
        & (end.isNull() | (end > F.col("valid_from")))
    return periods.join(other, same & overlap, "left").select(
        *(periods[c] for c in periods.columns if c not in ("valid_from", "valid_to")), *(other[v] for v in values),
        F.greatest("valid_from", start).alias("valid_from"), F.least("valid_to", end).alias("valid_to"))


def purchase_timeline(purchase: DataFrame, extra_info: DataFrame, product_item: DataFrame) -> DataFrame:
    """Status, amount, subsidiary and product of every purchase over time, one row per unchanged period."""
    periods = version_periods(purchase, S.PURCHASE_KEY, [*S.ITEM_KEY, *STATE[:4]], "valid")
    # A link with a null part names no item: its null partition matches none, and any number in place of the id spreads such rows.
    linked = F.col("prod_item_id").isNotNull() & F.col("prod_item_partition").isNotNull()
    linking = periods.select(*S.PURCHASE_KEY, *STATE[:4], "valid_from", "valid_to",
                             F.when(linked, F.col("prod_item_id")).otherwise(F.xxhash64(*S.PURCHASE_KEY)).alias("link_id"),
                             F.when(linked, F.col("prod_item_partition")).alias("link_partition"))
    items = stage(_from_the_beginning(version_periods(product_item, S.ITEM_KEY, STATE[5:], "item"), S.ITEM_KEY, STATE[5:], "item"),
                  "item-periods")
    itemized = _cut(linking, items, _same(linking, ["link_id", "link_partition"], items, S.ITEM_KEY), STATE[5:], "item")
    bought = itemized.select(*S.PURCHASE_KEY, "valid_from", F.struct(*(c for c in STATE if c != "subsidiary")).alias("bought"))
    placed = extra_info.dropna(subset=[*S.PURCHASE_KEY, S.VERSION_ORDER]) \
        .select(*S.PURCHASE_KEY, F.col(S.VERSION_ORDER).alias("valid_from"), F.struct("subsidiary").alias("placed"))
    in_time = Window.partitionBy(*S.PURCHASE_KEY).orderBy("valid_from")
    # Rows of the same instant are peers in this window, so each has what all of them changed.
    known = [F.last(c, ignorenulls=True).over(in_time).alias(c) for c in ("bought", "placed")]
    cut = bought.unionByName(placed, allowMissingColumns=True).select(*S.PURCHASE_KEY, "valid_from", *known) \
        .where(F.col("bought").isNotNull()).select(*S.PURCHASE_KEY, "valid_from", "bought.*", "placed.subsidiary")
    state = F.struct(*STATE)
    changed = cut.withColumn("before", F.lag(state).over(in_time)) \
        .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(state))
    return changed.withColumn("valid_to", F.lead("valid_from").over(in_time)) \
        .select(*S.PURCHASE_KEY, "valid_from", "valid_to", *STATE)


def _same(left: DataFrame, left_keys: list[str], right: DataFrame, right_keys: list[str]) -> Column:
    return reduce(and_, (left[a] == right[b] for a, b in zip(left_keys, right_keys)))


def purchase_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_timeline(read_purchase(spark, data_dir), read_extra_info(spark, data_dir),
                             read_product_item(spark, data_dir))


# Reference SQL (DuckDB): the state at every instant at which any log changes.

PURCHASE_TIMELINE_SQL = """
WITH p AS (SELECT DISTINCT * EXCLUDE (transaction_date) FROM purchase),
x AS (SELECT DISTINCT purchase_id, purchase_partition, subsidiary, transaction_datetime FROM purchase_extra_info),
i AS (SELECT DISTINCT prod_item_id, prod_item_partition, product_id, purchase_value, transaction_datetime
      FROM product_item),
moments AS (
  SELECT purchase_id, purchase_partition, transaction_datetime AS t FROM p
  UNION SELECT purchase_id, purchase_partition, transaction_datetime FROM x
  UNION SELECT p.purchase_id, p.purchase_partition, i.transaction_datetime
        FROM p JOIN i USING (prod_item_id, prod_item_partition)),
bought AS (
  SELECT m.purchase_id, m.purchase_partition, m.t, p.producer_id, p.purchase_status, p.release_date,
         p.purchase_total_value, p.prod_item_id, p.prod_item_partition
  FROM moments m ASOF JOIN p ON m.purchase_id = p.purchase_id AND m.purchase_partition = p.purchase_partition
                            AND m.t >= p.transaction_datetime),
placed AS (
  SELECT b.*, x.subsidiary
  FROM bought b ASOF LEFT JOIN x ON b.purchase_id = x.purchase_id AND b.purchase_partition = x.purchase_partition
                                AND b.t >= x.transaction_datetime),
states AS (
  SELECT s.purchase_id, s.purchase_partition, s.t,
         {'a': s.producer_id, 'b': s.purchase_status, 'c': s.release_date, 'd': s.purchase_total_value,
          'e': s.subsidiary, 'f': i.product_id, 'g': i.purchase_value} AS s
  FROM placed s ASOF LEFT JOIN i ON s.prod_item_id = i.prod_item_id
       AND s.prod_item_partition = i.prod_item_partition AND s.t >= i.transaction_datetime),
changed AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY purchase_id, purchase_partition ORDER BY t)
  QUALIFY row_number() OVER w = 1 OR lag(s) OVER w IS DISTINCT FROM s)
SELECT purchase_id, purchase_partition, t AS valid_from,
       lead(t) OVER (PARTITION BY purchase_id, purchase_partition ORDER BY t) AS valid_to,
       s.a AS producer_id, s.b AS purchase_status, s.c AS release_date, s.d AS purchase_total_value,
       s.e AS subsidiary, s.f AS product_id, s.g AS purchase_value
FROM changed
"""
