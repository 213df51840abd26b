"""Restating GMV when purchases, corrections or refunds arrive late.

Two daily job modes share one loader (``sinks.fact_table``):

* ``slice``   the job as first coded: a day's log slice is snapshotted on
  its own and each resulting total replaces the key's previous one.  A
  late sale of 7 turns a total of 100 into 7, a refund is never
  subtracted, and extra info arriving another day leaves the subsidiary
  null.  Kept for comparison and replay.
* ``restate`` the documented behaviour: every business date touched by
  the day's arrivals is recomputed from all rows arrived so far, and only
  keys whose total changed get a new version (0 when emptied).

Beyond single days, the module rebuilds whole histories in one job,
without looping over days and without a calendar cross join:

``daily_change_totals``
    For each purchase key, the state at the end of each of its arrival
    days (latest purchase version and latest extra-info version as of
    that day) is a running max over the key's arrivals.  When a state's
    contribution (business date, subsidiary, amount) changes, it emits
    a -old/+new delta; deltas summed per fact key and day and then run
    forward give each key's total after every day on which it changed.
    Shuffles: one on the purchase key (both logs together), one partial
    aggregate on (date, subsidiary, day), one window on the fact key.

Late data has no age limit, so nothing here uses a watermark.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gmvkit.functions.clock import instant_literal, parse_day, stamp_after, stamp_after_day, utc_date
from gmvkit.functions.money import CENTS, as_cents, differs_in_cents, zero_if_null
from gmvkit.functions.predicates import is_gmv_eligible
from gmvkit.operators.latest import latest_records
from gmvkit.operators.versions import key_match, newest_versions, on_dates
from gmvkit.plans.snapshot import eligible_purchases, gmv_by_day_subsidiary, gmv_snapshot
from gmvkit.plans.staging import stage
from gmvkit.session import new_work_dir, unique_name
from gmvkit.sinks.fact_table import FactTable, seed_fact_table
from gmvkit.sources import schemas as S
from gmvkit.sources.tables import (arrival_slice, arrived_by, read_extra_info, read_fact,
                                   read_purchase)

log = logging.getLogger("gmvkit")

RESTATE_DAY = "2023-02-10"
RUN_STAMP = "2024-06-01 06:00:00"
# Where the registered history reports stop; jobs run to the logs' last arrival day.
LAST_ARRIVAL_DAY = "2023-12-31"

# A purchase key's state: its latest purchase version and latest extra-info
# version, each led by the version's transaction_datetime so that the
# greatest struct is the newest version.
P_STATE = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("purchase_status", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("purchase_total_value", S.MONEY),
])
X_STATE = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("subsidiary", T.StringType()),
])


def fact_rows(totals: DataFrame, stamp: Column) -> DataFrame:
    """Fact rows from exact totals: 0 for an emptied key, one stamp, flag set."""
    return totals.select(
        "gmv_date", "subsidiary",
        zero_if_null(F.col("gmv_exact")).cast("double").alias("gmv_total_day"),
        stamp.alias("calculation_timestamp"),
        F.lit(True).alias("is_latest"))


# Single day, restating mode.

def touched_dates(purchase: DataFrame, extra_info: DataFrame, day: str | dt.date) -> DataFrame:
    """Business dates of any counted version of a purchase that changed on ``day``.

    Includes the dates a purchase moved away from, so a move or refund
    recomputes the old date too.
    """
    counted = arrived_by(purchase, day)
    changed = (arrival_slice(purchase, day).select(*S.PURCHASE_KEY)
               .unionByName(arrival_slice(extra_info, day).select(*S.PURCHASE_KEY))
               .distinct())
    return (counted.join(changed, S.PURCHASE_KEY, "left_semi")
            .where(F.col("release_date").isNotNull())
            .select(F.col("release_date").alias("gmv_date")).distinct())


def recompute_dates(purchase: DataFrame, extra_info: DataFrame, day: str | dt.date,
                    dates: DataFrame) -> DataFrame:
    """Exact totals of the given business dates over rows arrived by ``day``.

    Only purchases with some counted version on one of the dates can end
    on one of them, so the latest-version window runs on those alone.
    """
    counted = arrived_by(purchase, day)
    candidates = (on_dates(counted, dates, "release_date")
                  .select(*S.PURCHASE_KEY).distinct())
    p = counted.join(candidates, S.PURCHASE_KEY, "left_semi")
    x = arrived_by(extra_info, day).join(candidates, S.PURCHASE_KEY, "left_semi")
    totals = gmv_by_day_subsidiary(eligible_purchases(p, x))
    return on_dates(totals, dates)


def changed_totals(recomputed: DataFrame, current: DataFrame) -> DataFrame:
    """Keys whose recomputed exact total differs in cents from the current stored one.

    ``recomputed`` has ``gmv_exact``; ``current`` has ``gmv_total_day``.
    A full outer join with a null-safe subsidiary match; a missing or
    null total on either side counts as 0.
    """
    r, c = recomputed.alias("r"), current.alias("c")
    joined = r.join(c, key_match(r, c), "full_outer")
    return (joined.where(differs_in_cents(F.col("r.gmv_exact"), F.col("c.gmv_total_day")))
            .select(F.coalesce(F.col("r.gmv_date"), F.col("c.gmv_date")).alias("gmv_date"),
                    F.when(F.col("r.gmv_date").isNotNull(), F.col("r.subsidiary"))
                     .otherwise(F.col("c.subsidiary")).alias("subsidiary"),
                    F.col("r.gmv_exact")))


def late_data_restatement(purchase: DataFrame, extra_info: DataFrame, fact: DataFrame,
                          day: str | dt.date = RESTATE_DAY,
                          stamp: str | dt.datetime = RUN_STAMP) -> DataFrame:
    """New versions implied by one arrival day: changed totals of touched dates."""
    dates = stage(touched_dates(purchase, extra_info, day), "touched-dates")
    recomputed = recompute_dates(purchase, extra_info, day, dates)
    current = newest_versions(on_dates(fact, dates)).select(
        "gmv_date", "subsidiary", "gmv_total_day")
    return fact_rows(changed_totals(recomputed, current), instant_literal(stamp))


def slice_batch(purchase: DataFrame, extra_info: DataFrame, day: str | dt.date,
                stamp: str | dt.datetime) -> DataFrame:
    """The coded job's batch: a snapshot of one arrival day's slice of both logs."""
    return gmv_snapshot(arrival_slice(purchase, day), arrival_slice(extra_info, day), stamp)


def run_daily(table: FactTable, purchase: DataFrame, extra_info: DataFrame,
              day: str | dt.date, stamp: str | dt.datetime, mode: str = "restate") -> int:
    """One daily run: compute the batch for ``day`` and load it with ``stamp``.

    Returns the number of versions added.  An empty batch writes nothing
    and does not create the table; rerunning with the same day and stamp
    adds nothing.
    """
    if mode == "slice":
        batch = slice_batch(purchase, extra_info, day, stamp)
    elif mode == "restate":
        spark = purchase.sparkSession
        stored = table.read() if table.exists() else spark.createDataFrame([], S.FACT_SCHEMA)
        batch = late_data_restatement(purchase, extra_info, stored, day, stamp)
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'slice' or 'restate'")
    return table.load_versions(batch)


def last_arrival_day(*logs: DataFrame) -> dt.date:
    """The newest arrival day in any of the change logs."""
    days = [log_.agg(F.max(S.ARRIVAL_DAY)).first()[0] for log_ in logs]
    return max((d for d in days if d is not None), default=dt.date(1970, 1, 1))


# Whole histories in one job.

def change_events(purchase: DataFrame, extra_info: DataFrame) -> DataFrame:
    """Both purchase logs as one: a purchase version ``p`` or an extra-info version ``x`` per row."""
    p_struct = F.struct(F.col(S.VERSION_ORDER).alias("ts"), "purchase_status", "release_date",
                        "purchase_total_value")
    x_struct = F.struct(F.col(S.VERSION_ORDER).alias("ts"), "subsidiary")
    return (purchase.select(*S.PURCHASE_KEY, S.ARRIVAL_DAY, p_struct.alias("p"), F.lit(None).cast(X_STATE).alias("x"))
            .unionByName(extra_info.select(*S.PURCHASE_KEY, S.ARRIVAL_DAY, F.lit(None).cast(P_STATE).alias("p"),
                                           x_struct.alias("x"))))


def end_of_day_states(purchase: DataFrame, extra_info: DataFrame,
                      through: str | dt.date) -> DataFrame:
    """Each purchase key's state at the end of each of its arrival days.

    The state is the latest purchase version and the latest extra-info
    version among rows arrived by that day, each carried as a whole
    struct (``p``, ``x``), so a change to null is not filled from older
    versions.
    """
    # The per-day maxima are combined map-side before any shuffle, so a
    # purchase with a huge number of versions sends one row per task and
    # day; only those rows are shuffled again for the per-key window.
    per_day = (change_events(arrived_by(purchase, through), arrived_by(extra_info, through))
               .groupBy(*S.PURCHASE_KEY, S.ARRIVAL_DAY)
               .agg(F.max("p").alias("p"), F.max("x").alias("x")))
    running = (Window.partitionBy(*S.PURCHASE_KEY).orderBy(S.ARRIVAL_DAY)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_day.select(*S.PURCHASE_KEY, F.col(S.ARRIVAL_DAY).alias("day"),
                          F.max("p").over(running).alias("p"),
                          F.max("x").over(running).alias("x"))


def contribution(p: str = "p", x: str = "x") -> Column:
    """Where a purchase in this state counts and with how much; null if it does not count."""
    return F.when(is_gmv_eligible(f"{p}.purchase_status", f"{p}.release_date"), F.struct(
        F.col(f"{p}.release_date").alias("gmv_date"), F.col(f"{x}.subsidiary").alias("subsidiary"),
        F.coalesce(F.col(f"{p}.purchase_total_value"), F.lit(0).cast(S.MONEY)).alias("amount")))


def summed_moves(changes: DataFrame) -> DataFrame:
    """What each fact key gains and loses per day when contributions go from ``prev`` to ``cur``."""
    moves = F.array(
        F.when(F.col("cur").isNotNull(), F.struct(
            F.col("cur.gmv_date").alias("gmv_date"), F.col("cur.subsidiary").alias("subsidiary"),
            F.col("cur.amount").cast(CENTS).alias("amount"), F.lit(1).alias("purchases"))),
        F.when(F.col("prev").isNotNull(), F.struct(
            F.col("prev.gmv_date").alias("gmv_date"), F.col("prev.subsidiary").alias("subsidiary"),
            (-F.col("prev.amount")).cast(CENTS).alias("amount"), F.lit(-1).alias("purchases"))))
    exploded = (changes.where(~F.col("cur").eqNullSafe(F.col("prev")))
                .select("day", F.explode(moves).alias("m")).where(F.col("m").isNotNull()))
    return (exploded.groupBy(F.col("m.gmv_date").alias("gmv_date"),
                             F.col("m.subsidiary").alias("subsidiary"), "day")
            .agg(F.sum("m.amount").alias("delta"), F.sum("m.purchases").alias("purchases")))


def contribution_deltas(states: DataFrame) -> DataFrame:
    """-old/+new amounts on each day a fact key's total changes."""
    w = Window.partitionBy(*S.PURCHASE_KEY).orderBy("day")
    changes = states.select("day", contribution().alias("cur"), F.lag(contribution()).over(w).alias("prev"))
    return summed_moves(changes).drop("purchases").where(F.col("delta") != 0)


def emptied_keys(current: DataFrame, recomputed: DataFrame, stamp: str | dt.datetime = RUN_STAMP) -> DataFrame:
    """Zero versions of current fact keys that refunds, cancellations or moves left without any purchase.

    ``recomputed`` has a row for every key with purchases, also where their amounts add up to 0.
    """
    c, r = current.where(zero_if_null(F.col("gmv_total_day")) != 0).alias("c"), recomputed.select(*S.FACT_KEY).alias("r")
    return c.join(r, key_match(c, r), "left_anti").select(
        *S.FACT_KEY, F.lit(0.0).alias("gmv_total_day"), instant_literal(stamp).alias("calculation_timestamp"),
        F.lit(True).alias("is_latest"))


def daily_change_totals(purchase: DataFrame, extra_info: DataFrame,
                        through: str | dt.date) -> DataFrame:
    """Each fact key's exact total after every arrival day on which it changed."""
    deltas = contribution_deltas(end_of_day_states(purchase, extra_info, through))
    w = (Window.partitionBy(*S.FACT_KEY).orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return deltas.withColumn("gmv_exact", F.sum("delta").over(w).cast(CENTS)).drop("delta")


def history_backfill(purchase: DataFrame, extra_info: DataFrame,
                     through: str | dt.date | None = None) -> DataFrame:
    """The history that daily restating runs through ``through`` (default: all arrivals) would leave."""
    through = through or last_arrival_day(purchase, extra_info)
    totals = daily_change_totals(purchase, extra_info, through)
    w = Window.partitionBy(*S.FACT_KEY).orderBy("day")
    return (totals.select(
                "gmv_date", "subsidiary",
                F.col("gmv_exact").cast("double").alias("gmv_total_day"),
                stamp_after_day(F.col("day")).alias("calculation_timestamp"),
                F.lead("day").over(w).isNull().alias("is_latest")))


def slice_history_replay(purchase: DataFrame, extra_info: DataFrame,
                         through: str | dt.date | None = None) -> DataFrame:
    """The table that the coded job run on every arrival day would leave.

    Each arrival day's batch is the snapshot of that day's slice alone,
    so the day joins the keys of the latest-version windows, of the
    subsidiary join and of the grouping.  Each batch row replaces the
    key's flag: the last row of a key is the flagged one.
    """
    through = through or last_arrival_day(purchase, extra_info)
    p = arrived_by(purchase, through).select(*S.PURCHASE_KEY, "purchase_status", "release_date",
                                             "purchase_total_value", S.VERSION_ORDER, S.ARRIVAL_DAY)
    x = arrived_by(extra_info, through).select(*S.PURCHASE_KEY, "subsidiary", S.VERSION_ORDER,
                                               S.ARRIVAL_DAY)
    slice_key = [*S.PURCHASE_KEY, S.ARRIVAL_DAY]
    latest_p = latest_records(p, slice_key)
    latest_x = latest_records(x, slice_key).select(*slice_key, "subsidiary")
    batches = (latest_p.join(latest_x, slice_key, "left").where(is_gmv_eligible())
               .groupBy(F.col("release_date").alias("gmv_date"), "subsidiary",
                        F.col(S.ARRIVAL_DAY).alias("day"))
               .agg(F.sum("purchase_total_value").alias("gmv_exact")))
    w = Window.partitionBy(*S.FACT_KEY).orderBy("day")
    return batches.select("gmv_date", "subsidiary",
                          F.col("gmv_exact").cast("double").alias("gmv_total_day"),
                          stamp_after_day(F.col("day")).alias("calculation_timestamp"),
                          F.lead("day").over(w).isNull().alias("is_latest"))


def catch_up_versions(purchase: DataFrame, extra_info: DataFrame, fact: DataFrame,
                      first_day: str | dt.date, through: str | dt.date) -> DataFrame:
    """Versions that restating runs for every day in [first_day, through] would add.

    Equivalent to running the days in order, computed in one job: on a
    day d, a key gets a version when its date is touched by d's arrivals
    and its total after d differs from its newest version so far.  Since
    an unchanged touched key keeps its value, that is the same as
    differing from its total at the previous touched day (the stored
    newest value before the first).  Returned rows carry ``day``.
    """
    lo, hi = parse_day(first_day), parse_day(through)
    states = end_of_day_states(purchase, extra_info, hi)
    # Touched (date, day) pairs: every release date a changed purchase has
    # had in versions arrived by that day.
    p = arrived_by(purchase, hi).select(*S.PURCHASE_KEY, S.ARRIVAL_DAY, "release_date")
    x = arrived_by(extra_info, hi).select(*S.PURCHASE_KEY, S.ARRIVAL_DAY)
    arrivals = (p.select(*S.PURCHASE_KEY, F.col(S.ARRIVAL_DAY).alias("day"))
                .unionByName(x.select(*S.PURCHASE_KEY, F.col(S.ARRIVAL_DAY).alias("day")))
                .where(F.col("day") >= F.lit(lo)).distinct())
    dated = p.where(F.col("release_date").isNotNull()).select(
        *S.PURCHASE_KEY, F.col(S.ARRIVAL_DAY).alias("seen"), F.col("release_date").alias("gmv_date"))
    first_seen = dated.groupBy(*S.PURCHASE_KEY, "gmv_date").agg(F.min("seen").alias("seen"))
    touched = (arrivals.join(first_seen, S.PURCHASE_KEY)
               .where(F.col("seen") <= F.col("day"))
               .select("gmv_date", "day").distinct())
    touched = stage(touched, "catch-up-touched")
    deltas = contribution_deltas(states)
    stored = newest_versions(fact).select("gmv_date", "subsidiary",
                                          as_cents(F.col("gmv_total_day")).alias("stored"))
    keys = (deltas.select(*S.FACT_KEY).unionByName(stored.select(*S.FACT_KEY)).distinct())
    probes = touched.join(keys, "gmv_date").select(*S.FACT_KEY, "day", F.lit(True).alias("probe"),
                                                   F.lit(None).cast(CENTS).alias("delta"))
    events = deltas.select(*S.FACT_KEY, "day", F.lit(False).alias("probe"), "delta")
    running = (Window.partitionBy(*S.FACT_KEY).orderBy("day", "probe")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    valued = (events.unionByName(probes)
              .withColumn("total", F.coalesce(F.sum("delta").over(running), F.lit(0).cast(CENTS)))
              .where(F.col("probe")).drop("probe", "delta"))
    s, v = stored.alias("s"), valued.alias("v")
    with_stored = (v.join(s, key_match(v, s), "left")
                   .select("v.gmv_date", "v.subsidiary", "v.day", "v.total",
                           F.coalesce(F.col("s.stored"), F.lit(0).cast(CENTS)).alias("stored")))
    w = Window.partitionBy(*S.FACT_KEY).orderBy("day")
    before = F.coalesce(F.lag("total").over(w), F.col("stored"))
    return (with_stored.withColumn("before", before)
            .where(F.col("total") != F.col("before"))
            .select("gmv_date", "subsidiary", "day", F.col("total").alias("gmv_exact")))


def resume_day(fact: DataFrame) -> dt.date | None:
    """The first missed arrival day: the day after the newest stored calculation's run day."""
    return fact.agg(F.max(utc_date(F.col("calculation_timestamp"))).alias("d")).first()["d"]


def catch_up(table: FactTable, purchase: DataFrame, extra_info: DataFrame,
             through: str | dt.date | None = None, per_day: bool = False) -> int:
    """Run every missed arrival day from the table's last calculation through ``through``.

    By default the versions of all missed days are computed in one job
    and landed in one write (flags set as the day-by-day runs would leave
    them).  ``per_day=True`` runs the daily restating job once per day,
    in order, which gives the same table.  Either way a failure before a
    write leaves the table as the last completed load left it, and a
    rerun resumes from there.
    """
    first = resume_day(table.read())
    hi = parse_day(through or last_arrival_day(purchase, extra_info))
    if first is None or first > hi:
        return 0
    if per_day:
        added = 0
        day = first
        while day <= hi:
            added += run_daily(table, purchase, extra_info, day, stamp_after(day), "restate")
            day += dt.timedelta(days=1)
        return added
    versions = stage(catch_up_versions(purchase, extra_info, table.read(), first, hi), "catch-up")
    if versions.isEmpty():
        return 0
    w = Window.partitionBy(*S.FACT_KEY).orderBy("day")
    rows = versions.select("gmv_date", "subsidiary",
                           F.col("gmv_exact").cast("double").alias("gmv_total_day"),
                           stamp_after_day(F.col("day")).alias("calculation_timestamp"),
                           F.lead("day").over(w).isNull().alias("is_latest"))
    return table.load_versions(rows)


def fact_reconciliation(purchase: DataFrame, extra_info: DataFrame, fact: DataFrame) -> DataFrame:
    """Stored newest total of every key against a fresh recomputation from the logs."""
    recomputed = gmv_by_day_subsidiary(eligible_purchases(purchase, extra_info)).alias("r")
    stored = newest_versions(fact).select(*S.FACT_KEY, "gmv_total_day").alias("c")
    joined = recomputed.join(stored, key_match(recomputed, stored), "full_outer")
    return joined.select(
        F.coalesce(F.col("r.gmv_date"), F.col("c.gmv_date")).alias("gmv_date"),
        F.when(F.col("r.gmv_date").isNotNull(), F.col("r.subsidiary"))
         .otherwise(F.col("c.subsidiary")).alias("subsidiary"),
        F.col("c.gmv_total_day").alias("stored_total"),
        F.col("r.gmv_exact").cast("double").alias("recomputed_total"),
        differs_in_cents(F.col("r.gmv_exact"), F.col("c.gmv_total_day")).alias("differs"))


def full_refresh_versions(purchase: DataFrame, extra_info: DataFrame, fact: DataFrame,
                          stamp: str | dt.datetime = RUN_STAMP) -> DataFrame:
    """New versions for every key whose whole-log total differs from the stored one."""
    recomputed = gmv_by_day_subsidiary(eligible_purchases(purchase, extra_info))
    current = newest_versions(fact).select(*S.FACT_KEY, "gmv_total_day")
    return fact_rows(changed_totals(recomputed, current), instant_literal(stamp))


def slice_restate_comparison(purchase: DataFrame, extra_info: DataFrame,
                             through: str | dt.date | None = None) -> DataFrame:
    """Per key: newest total left by the slice job against the restating history."""
    sliced = newest_versions(slice_history_replay(purchase, extra_info, through)).select(
        *S.FACT_KEY, F.col("gmv_total_day").alias("slice_total"), F.lit(True).alias("in_slice"))
    restated = newest_versions(history_backfill(purchase, extra_info, through)).select(
        *S.FACT_KEY, F.col("gmv_total_day").alias("restate_total"), F.lit(True).alias("in_restate"))
    a, b = sliced.alias("a"), restated.alias("b")
    joined = a.join(b, key_match(a, b), "full_outer")
    slice_value = F.when(F.col("a.in_slice"), F.col("a.slice_total")).otherwise(F.lit(0.0))
    restate_value = F.when(F.col("b.in_restate"), F.col("b.restate_total")).otherwise(F.lit(0.0))
    return joined.select(
        F.coalesce(F.col("a.gmv_date"), F.col("b.gmv_date")).alias("gmv_date"),
        F.when(F.col("a.in_slice"), F.col("a.subsidiary")).otherwise(F.col("b.subsidiary"))
         .alias("subsidiary"),
        F.col("a.slice_total"), F.col("b.restate_total"),
        (slice_value - restate_value).alias("difference"))


# Runners over a folder of tables.

def _seeded_table(spark: SparkSession, data_dir: str, purpose: str) -> FactTable:
    work = new_work_dir(spark, purpose)
    return seed_fact_table(spark, read_fact(spark, data_dir), unique_name("fct_gmv_diario"),
                           f"{work}/fct_gmv_diario")


def _new_table(spark: SparkSession, purpose: str) -> FactTable:
    work = new_work_dir(spark, purpose)
    return FactTable(spark, unique_name("fct_gmv_diario"), f"{work}/fct_gmv_diario")


def daily_gmv_run_job(spark: SparkSession, data_dir: str, day: str = "2022-03-15",
                      stamp: str = RUN_STAMP) -> DataFrame:
    """The coded daily job on a copy of the stored fact: slice mode."""
    table = _seeded_table(spark, data_dir, "daily-run")
    run_daily(table, read_purchase(spark, data_dir), read_extra_info(spark, data_dir), day, stamp,
              "slice")
    return table.read()


def daily_gmv_restate_run_job(spark: SparkSession, data_dir: str, day: str = RESTATE_DAY,
                              stamp: str = RUN_STAMP) -> DataFrame:
    """The documented daily job on a copy of the stored fact: restate mode."""
    table = _seeded_table(spark, data_dir, "restate-run")
    run_daily(table, read_purchase(spark, data_dir), read_extra_info(spark, data_dir), day, stamp,
              "restate")
    return table.read()


def late_data_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_data_restatement(read_purchase(spark, data_dir), read_extra_info(spark, data_dir),
                                 read_fact(spark, data_dir))


def history_backfill_job(spark: SparkSession, data_dir: str,
                         through: str = LAST_ARRIVAL_DAY) -> DataFrame:
    """Rebuild the history from the logs and write it partitioned by ``gmv_date``."""
    table = _new_table(spark, "backfill")
    history = history_backfill(read_purchase(spark, data_dir), read_extra_info(spark, data_dir),
                               through)
    table.create_from(history)
    return table.read()


def slice_history_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return slice_history_replay(read_purchase(spark, data_dir), read_extra_info(spark, data_dir),
                                LAST_ARRIVAL_DAY)


def catch_up_runs_job(spark: SparkSession, data_dir: str,
                      through: str = LAST_ARRIVAL_DAY) -> DataFrame:
    table = _seeded_table(spark, data_dir, "catch-up")
    catch_up(table, read_purchase(spark, data_dir), read_extra_info(spark, data_dir), through)
    return table.read()


def full_refresh_load_job(spark: SparkSession, data_dir: str, stamp: str = RUN_STAMP) -> DataFrame:
    table = _seeded_table(spark, data_dir, "full-refresh")
    versions = full_refresh_versions(read_purchase(spark, data_dir),
                                     read_extra_info(spark, data_dir), table.read(), stamp)
    table.load_versions(versions)
    return table.read()


def initial_load_job(spark: SparkSession, data_dir: str,
                     stamp: str = "2024-01-15 06:00:00") -> DataFrame:
    """Create the fact from a first snapshot batch when it does not exist yet."""
    table = _new_table(spark, "initial-load")
    batch = stage(gmv_snapshot(read_purchase(spark, data_dir), read_extra_info(spark, data_dir),
                               stamp), "initial-batch")
    table.create_from(batch)
    return table.read()


def fact_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_reconciliation(read_purchase(spark, data_dir), read_extra_info(spark, data_dir),
                               read_fact(spark, data_dir))


def slice_restate_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return slice_restate_comparison(read_purchase(spark, data_dir),
                                    read_extra_info(spark, data_dir), LAST_ARRIVAL_DAY)



# Reference SQL (DuckDB).  The history oracles are brute force: they
# recompute every key's total for every arrival day from scratch, so they
# share no logic with the delta-based jobs above.

def _epoch_stamp(day_expr: str) -> str:
    """SQL for the run stamp of an arrival day: the next day at 06:00 UTC."""
    return f"to_timestamp(CAST(({day_expr} - DATE '1970-01-01') AS BIGINT) * 86400 + 108000)"


_LATEST = "QUALIFY row_number() OVER (PARTITION BY {part} ORDER BY transaction_datetime DESC) = 1"


def _snapshot_totals_sql(p_where: str, x_where: str) -> str:
    lp = f"SELECT * FROM purchase WHERE {p_where} " + _LATEST.format(
        part="purchase_id, purchase_partition")
    lx = (f"SELECT purchase_id, purchase_partition, subsidiary FROM purchase_extra_info "
          f"WHERE {x_where} " + _LATEST.format(part="purchase_id, purchase_partition"))
    return f"""
  SELECT lp.release_date AS gmv_date, lx.subsidiary, SUM(lp.purchase_total_value) AS total
  FROM ({lp}) lp LEFT JOIN ({lx}) lx USING (purchase_id, purchase_partition)
  WHERE lp.purchase_status = 'APROVADA' AND lp.release_date IS NOT NULL
  GROUP BY 1, 2"""


def _late_data_sql(day: str, stamp: str) -> str:
    counted = f"transaction_date <= DATE '{day}'"
    return f"""
WITH changed AS (
  SELECT purchase_id, purchase_partition FROM purchase WHERE transaction_date = DATE '{day}'
  UNION SELECT purchase_id, purchase_partition FROM purchase_extra_info
  WHERE transaction_date = DATE '{day}'),
touched AS (
  SELECT DISTINCT p.release_date AS gmv_date FROM purchase p
  JOIN changed c USING (purchase_id, purchase_partition)
  WHERE p.{counted} AND p.release_date IS NOT NULL),
recomputed AS (SELECT * FROM ({_snapshot_totals_sql(counted, counted)})
               WHERE gmv_date IN (SELECT gmv_date FROM touched)),
cur AS (
  SELECT gmv_date, subsidiary, gmv_total_day FROM fct_gmv_diario
  WHERE gmv_date IN (SELECT gmv_date FROM touched)
  QUALIFY row_number() OVER (PARTITION BY gmv_date, subsidiary
                             ORDER BY calculation_timestamp DESC) = 1)
SELECT coalesce(r.gmv_date, c.gmv_date) AS gmv_date,
       CASE WHEN r.gmv_date IS NOT NULL THEN r.subsidiary ELSE c.subsidiary END AS subsidiary,
       CAST(coalesce(r.total, 0) AS DOUBLE) AS gmv_total_day,
       TIMESTAMPTZ '{stamp}+00' AS calculation_timestamp, TRUE AS is_latest
FROM recomputed r FULL OUTER JOIN cur c
  ON r.gmv_date = c.gmv_date AND r.subsidiary IS NOT DISTINCT FROM c.subsidiary
WHERE coalesce(CAST(r.total AS DECIMAL(38,2)), 0)
   <> coalesce(CAST(c.gmv_total_day AS DECIMAL(38,2)), 0)
"""


def _after_load_sql(new_rows_sql: str, only_flagged: bool) -> str:
    flag_test = "f.is_latest AND " if only_flagged else ""
    return f"""
WITH new AS ({new_rows_sql})
SELECT f.gmv_date, f.subsidiary, f.gmv_total_day, f.calculation_timestamp,
       CASE WHEN {flag_test}EXISTS (SELECT 1 FROM new n WHERE n.gmv_date = f.gmv_date
                         AND n.subsidiary IS NOT DISTINCT FROM f.subsidiary)
            THEN FALSE ELSE f.is_latest END AS is_latest
FROM fct_gmv_diario f
UNION ALL
SELECT gmv_date, subsidiary, gmv_total_day, calculation_timestamp, is_latest FROM new
"""


def _slice_batch_sql(day: str, stamp: str) -> str:
    on_day = f"transaction_date = DATE '{day}'"
    return f"""
SELECT gmv_date, subsidiary, CAST(total AS DOUBLE) AS gmv_total_day,
       TIMESTAMPTZ '{stamp}+00' AS calculation_timestamp, TRUE AS is_latest
FROM ({_snapshot_totals_sql(on_day, on_day)})
"""


def _brute_force_history_sql(through: str) -> str:
    """Totals of every key after every arrival day, recomputed from scratch."""
    return f"""
WITH days AS (
  SELECT transaction_date AS d FROM purchase WHERE transaction_date <= DATE '{through}'
  UNION SELECT transaction_date FROM purchase_extra_info WHERE transaction_date <= DATE '{through}'),
lp AS (
  SELECT days.d, p.* FROM days JOIN purchase p ON p.transaction_date <= days.d
  QUALIFY row_number() OVER (PARTITION BY days.d, p.purchase_id, p.purchase_partition
                             ORDER BY p.transaction_datetime DESC) = 1),
lx AS (
  SELECT days.d, x.purchase_id, x.purchase_partition, x.subsidiary
  FROM days JOIN purchase_extra_info x ON x.transaction_date <= days.d
  QUALIFY row_number() OVER (PARTITION BY days.d, x.purchase_id, x.purchase_partition
                             ORDER BY x.transaction_datetime DESC) = 1),
tot AS (
  SELECT lp.d, lp.release_date AS gmv_date, lx.subsidiary,
         coalesce(SUM(lp.purchase_total_value), 0) AS total
  FROM lp LEFT JOIN lx ON lp.d = lx.d AND lp.purchase_id = lx.purchase_id
                      AND lp.purchase_partition = lx.purchase_partition
  WHERE lp.purchase_status = 'APROVADA' AND lp.release_date IS NOT NULL
  GROUP BY 1, 2, 3),
keys AS (SELECT DISTINCT gmv_date, subsidiary FROM tot),
grid AS (
  SELECT k.gmv_date, k.subsidiary, days.d, coalesce(t.total, 0) AS total
  FROM keys k CROSS JOIN days
  LEFT JOIN tot t ON t.d = days.d AND t.gmv_date = k.gmv_date
                 AND t.subsidiary IS NOT DISTINCT FROM k.subsidiary),
chg AS (
  SELECT *, lag(total, 1, 0) OVER (PARTITION BY gmv_date, subsidiary ORDER BY d) AS prev
  FROM grid)
SELECT gmv_date, subsidiary, d, total FROM chg WHERE total <> prev
"""


LATE_DATA_RESTATEMENT_SQL = _late_data_sql(RESTATE_DAY, RUN_STAMP)

DAILY_GMV_RESTATE_RUN_SQL = _after_load_sql(_late_data_sql(RESTATE_DAY, RUN_STAMP), False)

DAILY_GMV_RUN_SQL = _after_load_sql(_slice_batch_sql("2022-03-15", RUN_STAMP), True)

HISTORY_BACKFILL_SQL = f"""
WITH v AS ({_brute_force_history_sql(LAST_ARRIVAL_DAY)})
SELECT gmv_date, subsidiary, CAST(total AS DOUBLE) AS gmv_total_day,
       {_epoch_stamp('d')} AS calculation_timestamp,
       d = MAX(d) OVER (PARTITION BY gmv_date, subsidiary) AS is_latest
FROM v
"""

SLICE_HISTORY_REPLAY_SQL = f"""
WITH lp AS (
  SELECT * FROM purchase WHERE transaction_date <= DATE '{LAST_ARRIVAL_DAY}'
  QUALIFY row_number() OVER (PARTITION BY purchase_id, purchase_partition, transaction_date
                             ORDER BY transaction_datetime DESC) = 1),
lx AS (
  SELECT purchase_id, purchase_partition, transaction_date, subsidiary FROM purchase_extra_info
  WHERE transaction_date <= DATE '{LAST_ARRIVAL_DAY}'
  QUALIFY row_number() OVER (PARTITION BY purchase_id, purchase_partition, transaction_date
                             ORDER BY transaction_datetime DESC) = 1),
b AS (
  SELECT lp.transaction_date AS d, lp.release_date AS gmv_date, lx.subsidiary,
         SUM(lp.purchase_total_value) AS total
  FROM lp LEFT JOIN lx USING (purchase_id, purchase_partition, transaction_date)
  WHERE lp.purchase_status = 'APROVADA' AND lp.release_date IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT gmv_date, subsidiary, CAST(total AS DOUBLE) AS gmv_total_day,
       {_epoch_stamp('d')} AS calculation_timestamp,
       d = MAX(d) OVER (PARTITION BY gmv_date, subsidiary) AS is_latest
FROM b
"""

_FULL_REFRESH_NEW_SQL = f"""
WITH recomputed AS ({_snapshot_totals_sql('TRUE', 'TRUE')}),
cur AS (
  SELECT gmv_date, subsidiary, gmv_total_day FROM fct_gmv_diario
  QUALIFY row_number() OVER (PARTITION BY gmv_date, subsidiary
                             ORDER BY calculation_timestamp DESC) = 1)
SELECT coalesce(r.gmv_date, c.gmv_date) AS gmv_date,
       CASE WHEN r.gmv_date IS NOT NULL THEN r.subsidiary ELSE c.subsidiary END AS subsidiary,
       CAST(coalesce(r.total, 0) AS DOUBLE) AS gmv_total_day,
       TIMESTAMPTZ '{RUN_STAMP}+00' AS calculation_timestamp, TRUE AS is_latest
FROM recomputed r FULL OUTER JOIN cur c
  ON r.gmv_date = c.gmv_date AND r.subsidiary IS NOT DISTINCT FROM c.subsidiary
WHERE coalesce(CAST(r.total AS DECIMAL(38,2)), 0)
   <> coalesce(CAST(c.gmv_total_day AS DECIMAL(38,2)), 0)
"""

FULL_REFRESH_LOAD_SQL = _after_load_sql(_FULL_REFRESH_NEW_SQL, False)

INITIAL_LOAD_SQL = f"""
SELECT gmv_date, subsidiary, CAST(total AS DOUBLE) AS gmv_total_day,
       TIMESTAMPTZ '2024-01-15 06:00:00+00' AS calculation_timestamp, TRUE AS is_latest
FROM ({_snapshot_totals_sql('TRUE', 'TRUE')})
"""

FACT_RECONCILIATION_SQL = f"""
WITH recomputed AS ({_snapshot_totals_sql('TRUE', 'TRUE')}),
cur AS (
  SELECT gmv_date, subsidiary, gmv_total_day FROM fct_gmv_diario
  QUALIFY row_number() OVER (PARTITION BY gmv_date, subsidiary
                             ORDER BY calculation_timestamp DESC) = 1)
SELECT coalesce(r.gmv_date, c.gmv_date) AS gmv_date,
       CASE WHEN r.gmv_date IS NOT NULL THEN r.subsidiary ELSE c.subsidiary END AS subsidiary,
       c.gmv_total_day AS stored_total, CAST(r.total AS DOUBLE) AS recomputed_total,
       coalesce(CAST(r.total AS DECIMAL(38,2)), 0)
         <> coalesce(CAST(c.gmv_total_day AS DECIMAL(38,2)), 0) AS differs
FROM recomputed r FULL OUTER JOIN cur c
  ON r.gmv_date = c.gmv_date AND r.subsidiary IS NOT DISTINCT FROM c.subsidiary
"""

SLICE_RESTATE_COMPARISON_SQL = f"""
WITH s AS (SELECT * FROM ({SLICE_HISTORY_REPLAY_SQL}) WHERE is_latest),
r AS (SELECT * FROM ({HISTORY_BACKFILL_SQL}) WHERE is_latest)
SELECT coalesce(s.gmv_date, r.gmv_date) AS gmv_date,
       CASE WHEN s.gmv_date IS NOT NULL THEN s.subsidiary ELSE r.subsidiary END AS subsidiary,
       s.gmv_total_day AS slice_total, r.gmv_total_day AS restate_total,
       (CASE WHEN s.gmv_date IS NOT NULL THEN s.gmv_total_day ELSE 0 END)
       - (CASE WHEN r.gmv_date IS NOT NULL THEN r.gmv_total_day ELSE 0 END) AS difference
FROM s FULL OUTER JOIN r
  ON s.gmv_date = r.gmv_date AND s.subsidiary IS NOT DISTINCT FROM r.subsidiary
"""

CATCH_UP_RUNS_SQL = _after_load_sql(f"""
WITH first AS (
  SELECT CAST(timezone('UTC', MAX(calculation_timestamp)) AS DATE) AS d0 FROM fct_gmv_diario),
days AS (
  SELECT transaction_date AS d FROM purchase, first
  WHERE transaction_date >= first.d0 AND transaction_date <= DATE '{LAST_ARRIVAL_DAY}'
  UNION
  SELECT transaction_date FROM purchase_extra_info, first
  WHERE transaction_date >= first.d0 AND transaction_date <= DATE '{LAST_ARRIVAL_DAY}'),
changed AS (
  SELECT purchase_id, purchase_partition, transaction_date AS d FROM purchase
  WHERE transaction_date IN (SELECT d FROM days)
  UNION
  SELECT purchase_id, purchase_partition, transaction_date FROM purchase_extra_info
  WHERE transaction_date IN (SELECT d FROM days)),
touched AS (
  SELECT DISTINCT c.d, p.release_date AS gmv_date
  FROM changed c JOIN purchase p USING (purchase_id, purchase_partition)
  WHERE p.transaction_date <= c.d AND p.release_date IS NOT NULL),
lp AS (
  SELECT days.d, p.* FROM days JOIN purchase p ON p.transaction_date <= days.d
  QUALIFY row_number() OVER (PARTITION BY days.d, p.purchase_id, p.purchase_partition
                             ORDER BY p.transaction_datetime DESC) = 1),
lx AS (
  SELECT days.d, x.purchase_id, x.purchase_partition, x.subsidiary
  FROM days JOIN purchase_extra_info x ON x.transaction_date <= days.d
  QUALIFY row_number() OVER (PARTITION BY days.d, x.purchase_id, x.purchase_partition
                             ORDER BY x.transaction_datetime DESC) = 1),
tot AS (
  SELECT lp.d, lp.release_date AS gmv_date, lx.subsidiary, SUM(lp.purchase_total_value) AS total
  FROM lp LEFT JOIN lx ON lp.d = lx.d AND lp.purchase_id = lx.purchase_id
                      AND lp.purchase_partition = lx.purchase_partition
  WHERE lp.purchase_status = 'APROVADA' AND lp.release_date IS NOT NULL
  GROUP BY 1, 2, 3),
stored AS (
  SELECT gmv_date, subsidiary, gmv_total_day FROM fct_gmv_diario
  QUALIFY row_number() OVER (PARTITION BY gmv_date, subsidiary
                             ORDER BY calculation_timestamp DESC) = 1),
all_keys AS (SELECT gmv_date, subsidiary FROM stored
             UNION SELECT gmv_date, subsidiary FROM tot),
valued AS (
  SELECT k.gmv_date, k.subsidiary, t.d,
         coalesce(CAST(tt.total AS DECIMAL(38,2)), 0) AS total,
         coalesce(CAST(s.gmv_total_day AS DECIMAL(38,2)), 0) AS stored_total
  FROM touched t JOIN all_keys k ON k.gmv_date = t.gmv_date
  LEFT JOIN tot tt ON tt.d = t.d AND tt.gmv_date = k.gmv_date
                  AND tt.subsidiary IS NOT DISTINCT FROM k.subsidiary
  LEFT JOIN stored s ON s.gmv_date = k.gmv_date AND s.subsidiary IS NOT DISTINCT FROM k.subsidiary),
chg AS (
  SELECT *, coalesce(lag(total) OVER (PARTITION BY gmv_date, subsidiary ORDER BY d),
                     stored_total) AS before_total
  FROM valued)
SELECT gmv_date, subsidiary, CAST(total AS DOUBLE) AS gmv_total_day,
       {_epoch_stamp('d')} AS calculation_timestamp,
       d = MAX(d) OVER (PARTITION BY gmv_date, subsidiary) AS is_latest
FROM chg WHERE total <> before_total
""", False)
