"""Restating one arrival day without reading the logs again.

Two small tables are kept beside the logs.  One has the current state of every
purchase, with every business date it ever had, stored by ranges of purchase
ids; ids rise with time, so a day's arrivals touch few ranges.  The other has
the amount and the number of counted purchases per business date and
subsidiary.  A day's run then reads that day's partition of both logs, the
id ranges of the purchases in it, and the business dates that they touch.

A key whose number of purchases falls to 0 was emptied by refunds,
cancellations or moves; its row stays, so that its date is replaced as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gmvkit.functions.clock import instant_literal, parse_day
from gmvkit.operators.versions import key_match, newest_versions, on_dates, pruned_to
from gmvkit.plans.restatement import (P_STATE, X_STATE, change_events, changed_totals, contribution, fact_rows,
                                      summed_moves)
from gmvkit.plans.staging import stage
from gmvkit.sinks.fact_table import FactTable
from gmvkit.sinks.swaps import SwappedPartitions, has_files
from gmvkit.sources import schemas as S
from gmvkit.sources.tables import arrived_by

IDS_PER_RANGE = 4_000_000

STATES = T.StructType([
    T.StructField("purchase_id", T.LongType()), T.StructField("purchase_partition", T.IntegerType()),
    T.StructField("p", P_STATE), T.StructField("x", X_STATE), T.StructField("dates", T.ArrayType(T.DateType())),
    T.StructField("id_range", T.LongType())])
TOTALS = T.StructType([
    T.StructField("gmv_date", T.DateType()), T.StructField("subsidiary", T.StringType()),
    T.StructField("gmv_exact", T.DecimalType(38, 2)), T.StructField("purchases", T.LongType()),
    T.StructField("day", T.DateType())])


def purchase_states(purchase: DataFrame, extra_info: DataFrame, ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """The newest purchase and extra-info version of each key among the given rows, and its business dates."""
    return (change_events(purchase, extra_info).groupBy(*S.PURCHASE_KEY)
            .agg(F.max("p").alias("p"), F.max("x").alias("x"), F.collect_set("p.release_date").alias("dates"))
            .withColumn("id_range", F.floor(F.col("purchase_id") / F.lit(ids_per_range))))


class KeptTotals:
    """Purchase states and exact totals after the last arrival day that was added."""

    def __init__(self, spark: SparkSession, location: str, ids_per_range: int = IDS_PER_RANGE):
        self.spark, self.ids_per_range = spark, ids_per_range
        self.states = SwappedPartitions(spark, f"{location}/purchases", STATES, "id_range")
        self.totals = SwappedPartitions(spark, f"{location}/totals", TOTALS, "gmv_date")

    def last_day(self, before: dt.date | None = None) -> dt.date | None:
        """The newest arrival day that changed a total, of those before ``before``."""
        totals = self._read(self.totals)
        return totals.where(F.col("day") < F.lit(before) if before else F.lit(True)).agg(F.max("day")).first()[0]

    def _read(self, table: SwappedPartitions) -> DataFrame:
        table.settle()
        if not has_files(self.spark, table.location):
            return self.spark.createDataFrame([], table.schema)
        return self.spark.read.schema(table.schema).parquet(table.location).select(*table.schema.fieldNames())

    def build(self, purchase: DataFrame, extra_info: DataFrame, through: str | dt.date) -> None:
        """Start from the whole logs, as they were at the end of arrival day ``through``."""
        day = F.lit(parse_day(through))
        self.states.swap(purchase_states(arrived_by(purchase, through), arrived_by(extra_info, through), self.ids_per_range))
        before = self._read(self.states).select(day.alias("day"), "p", "x", F.lit(None).cast(P_STATE).alias("none"))
        moves = summed_moves(before.select("day", contribution().alias("cur"), contribution("none").alias("prev")))
        self.totals.swap(moves.withColumnRenamed("delta", "gmv_exact"))

    def add_day(self, purchase: DataFrame, extra_info: DataFrame, day: str | dt.date) -> tuple[DataFrame, DataFrame]:
        """Fold in what the logs got on ``day``; returns the touched dates and all totals on them.

        Days are added in order, and rows of days that were left out since the
        last change are folded in as well.  Repeating the last day, also after a
        run that was cut short, adds nothing twice and returns the same totals.
        """
        day, last = parse_day(day), self.last_day()
        if last is not None and day < last:
            raise ValueError(f"arrivals of {day} come after those of {last}")
        since = self.last_day(before=day)
        purchase, extra_info = (log.where(F.col(S.ARRIVAL_DAY) > F.lit(since)) if since else log
                                for log in (arrived_by(purchase, day), arrived_by(extra_info, day)))
        arrived = stage(purchase_states(purchase, extra_info, self.ids_per_range), "arrived-states")
        known = pruned_to(self._read(self.states), "id_range", arrived)
        a, k = arrived.alias("a"), known.alias("k")
        merged = stage(a.join(k, S.PURCHASE_KEY, "left").select(
            *S.PURCHASE_KEY, F.greatest("a.p", "k.p").alias("p"), F.greatest("a.x", "k.x").alias("x"),
            F.array_union("a.dates", F.coalesce("k.dates", F.array().cast("array<date>"))).alias("dates"), "a.id_range",
            F.col("k.p").alias("old_p"), F.col("k.x").alias("old_x")), "merged-states")
        dates = stage(merged.select(F.explode("dates").alias("gmv_date")).distinct(), "touched-dates")
        moves = summed_moves(merged.select(F.lit(day).alias("day"), contribution().alias("cur"),
                                           contribution("old_p", "old_x").alias("prev")))
        t, m = on_dates(self._read(self.totals), dates).alias("t"), moves.alias("m")
        # a key that already has this day was written by a run that stopped before storing the states
        new = F.when(F.col("t.day") == F.lit(day), F.lit(0)).otherwise(F.lit(1))
        self.totals.swap(t.join(m, key_match(t, m), "full_outer").select(
            F.coalesce("t.gmv_date", "m.gmv_date").alias("gmv_date"),
            F.when(F.col("t.gmv_date").isNotNull(), F.col("t.subsidiary")).otherwise(F.col("m.subsidiary")).alias("subsidiary"),
            *[(F.coalesce(f"t.{kept}", F.lit(0)) + new * F.coalesce(f"m.{moved}", F.lit(0))).cast(kind).alias(kept)
              for kept, moved, kind in (("gmv_exact", "delta", "decimal(38,2)"), ("purchases", "purchases", "long"))],
            F.coalesce("m.day", "t.day").alias("day")))
        self.states.swap(known.join(arrived, S.PURCHASE_KEY, "left_anti").unionByName(merged.drop("old_p", "old_x")))
        return dates, on_dates(self._read(self.totals), dates)


def restate_day(table: FactTable, kept: KeptTotals, purchase: DataFrame, extra_info: DataFrame,
                day: str | dt.date, stamp: str | dt.datetime) -> int:
    """The restating daily run from one day's arrivals alone; returns the number of new versions.

    Without kept totals, they are first built from what the logs held the day before.
    """
    if kept.last_day() is None:
        kept.build(purchase, extra_info, parse_day(day) - dt.timedelta(days=1))
    dates, totals = kept.add_day(purchase, extra_info, day)
    stored = table.read() if table.exists() else table.spark.createDataFrame([], table.schema)
    current = newest_versions(on_dates(stored, dates)).select(*S.FACT_KEY, "gmv_total_day")
    return table.load_versions(fact_rows(changed_totals(totals, current), instant_literal(stamp)))
