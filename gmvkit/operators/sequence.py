"""Consecutive versions of each entity, without sending a whole entity to one task.

Status funnels and subsidiary switches look at every pair of consecutive
versions of a key.  A window over the key alone would put all versions
of a key in one task, so a purchase with a huge number of versions
would stall the job.  Here the versions are cut into time segments (one
hour of ``order`` by default):

* pairs inside a segment come from a window over (key, segment);
* pairs that cross segments join each segment's first version to the
  last version of the key's previous non-empty segment, found with a
  window over one summary row per (key, segment).

Only the summary window is per key, and it holds one row per segment
the key has versions in, a number bounded by the calendar.  Ties in
``order`` are broken by the carried values, the same way in both parts,
so every version has exactly one predecessor.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_SECONDS = 3600


def time_segment(order: str, seconds: int = SEGMENT_SECONDS) -> Column:
    """The segment of a timestamp: whole ``seconds``-long spans since the epoch."""
    return F.floor(F.unix_micros(F.col(order)) / F.lit(seconds * 1_000_000))


def consecutive_pairs(rows: DataFrame, keys: Sequence[str], order: str, values: Sequence[str],
                      segment: Column | None = None) -> DataFrame:
    """Every pair of consecutive rows per key, ordered by ``order`` then ``values``.

    Returns ``keys`` with ``prev_<v>`` and ``<v>`` for each value column;
    the first row of a key has no pair.  ``rows`` should hold each
    version once (remove exact repeats first).
    """
    keys, values = list(keys), list(values)
    seg = (segment if segment is not None else time_segment(order)).alias("_seg")
    carried = [order, *values]
    staged = rows.select(*keys, *carried, seg)

    in_segment = Window.partitionBy(*keys, "_seg").orderBy(*carried)
    inner = (staged
             .select(*keys, *values,
                     *[F.lag(v).over(in_segment).alias(f"prev_{v}") for v in values],
                     F.row_number().over(in_segment).alias("_n"))
             .where(F.col("_n") > 1)
             .select(*keys, *[f"prev_{v}" for v in values], *values))

    version = F.struct(*[F.col(c) for c in carried])
    ends = (staged.groupBy(*keys, "_seg")
            .agg(F.min(version).alias("_first"), F.max(version).alias("_last")))
    by_segment = Window.partitionBy(*keys).orderBy("_seg")
    crossing = (ends.select(*keys, "_first", F.lag("_last").over(by_segment).alias("_prev"))
                .where(F.col("_prev").isNotNull())
                .select(*keys, *[F.col(f"_prev.{v}").alias(f"prev_{v}") for v in values],
                        *[F.col(f"_first.{v}").alias(v) for v in values]))
    return inner.unionByName(crossing)


def null_safe_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """All pairs equal, nulls equal to nulls."""
    return reduce(lambda a, b: a & b, [l.eqNullSafe(r) for l, r in zip(left, right)])
