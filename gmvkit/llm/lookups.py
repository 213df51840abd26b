"""Keeping or dropping rows by a list of ids without shuffling the other rows.

Texts are large and most of them are not concerned, so a bit map of the listed
ids is looked at first.  Its size is fixed: a longer list marks more rows than
it names, which costs time but changes no result, as marked rows are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Longs in a bit map.
MAP_LONGS = 1 << 18


def _marked(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_listed``, which is false only for keys that ``ids`` does not have."""
    place = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(64 * MAP_LONGS))
    bits = ids.select(place.alias("_place")).groupBy(F.shiftright("_place", 6).alias("_long")) \
        .agg(F.expr("bit_or(shiftleft(1L, cast(_place & 63 as int)))").alias("_bits"))
    placed = rows.withColumn("_place", place).withColumn("_long", F.shiftright("_place", 6))
    listed = F.expr("coalesce(shiftright(_bits, cast(_place & 63 as int)) & 1, 0) = 1")
    return placed.join(F.broadcast(bits), "_long", "left").select(*rows.columns, listed.alias("_listed"))


def rows_among(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in the column of that name in ``ids``, a stored table."""
    return _marked(rows, ids, key).where("_listed").drop("_listed").join(ids, key, "left_semi").select(*rows.columns)


def rows_without(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is null or not in the column of that name in ``ids``, a stored table."""
    marked = _marked(rows, ids, key)
    rest = marked.where("_listed").join(ids, key, "left_anti")
    return marked.where("not _listed").select(*rows.columns).unionByName(rest.select(*rows.columns))
