"""Latest-version selection over change logs.

A change log holds full-row versions of an entity; the version with the
greatest ``transaction_datetime`` is the entity's state.  Rows that tie on
that column are copies, so which one wins does not matter.

The selection is a ``row_number() == 1`` window.  Catalyst turns the rank
filter into a ``WindowGroupLimit`` that runs before and after the shuffle,
so each map task forwards at most one row per key it holds, and the
shuffle is keyed by the entity key alone.  A later join on the same key
reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gmvkit.sources import schemas as S


def latest_records(df: DataFrame, keys: Sequence[str],
                   order: str = S.VERSION_ORDER,
                   tie_breakers: Sequence[Column] = ()) -> DataFrame:
    """The whole newest row per key; a null order value sorts last."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last(), *tie_breakers)
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def latest_purchases(purchase: DataFrame) -> DataFrame:
    """Current state of every purchase key."""
    return latest_records(purchase, S.PURCHASE_KEY)


def latest_items(product_item: DataFrame) -> DataFrame:
    """Current state of every item key."""
    return latest_records(product_item, S.ITEM_KEY)


def latest_subsidiaries(extra_info: DataFrame) -> DataFrame:
    """Each purchase key's subsidiary on its newest extra-info version, as stored."""
    return latest_records(
        extra_info.select(*S.PURCHASE_KEY, "subsidiary", S.VERSION_ORDER),
        S.PURCHASE_KEY,
    ).select(*S.PURCHASE_KEY, "subsidiary")


def with_subsidiary(purchases: DataFrame, extra_info: DataFrame) -> DataFrame:
    """Attach the latest subsidiary to purchase rows; null when none exists.

    Left join on the two-column purchase key.  The extra-info side is
    reduced to key and subsidiary first, so no arrival column is
    duplicated.
    """
    return purchases.join(latest_subsidiaries(extra_info), S.PURCHASE_KEY, "left")
