"""Reads and maintenance of the stored GMV history.

The fact holds every calculation of each key (``gmv_date``, ``subsidiary``),
a null subsidiary being a key value.  Current reads use the stored flag;
point-in-time reads ignore it and pick each key's newest version at or
before an instant.  The maintenance jobs (flag repair, compaction) rewrite
only the ``gmv_date`` partitions they change.

All windows here partition by the fact key or by subsidiary; the fact is
sized by calendar days times subsidiaries, not by sales volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gmvkit.functions.clock import instant_literal, parse_day, utc_date
from gmvkit.functions.money import as_cents
from gmvkit.operators.versions import as_of, in_period, latest_flagged, newest_versions
from gmvkit.plans.staging import stage
from gmvkit.session import new_work_dir, unique_name
from gmvkit.sinks.fact_table import FactTable, seed_fact_table
from gmvkit.sources import schemas as S
from gmvkit.sources.tables import read_fact

READ_COLUMNS = ["gmv_date", "subsidiary", "gmv_total_day"]


def _key_window():
    return Window.partitionBy(*S.FACT_KEY)


def current_gmv(fact: DataFrame, start: str | dt.date | None = None,
                end: str | dt.date | None = None) -> DataFrame:
    """Flagged rows as stored, optionally within a closed date range."""
    return in_period(latest_flagged(fact), start, end).select(*READ_COLUMNS)


def gmv_as_of(fact: DataFrame, instant: str | dt.datetime = "2023-03-31 23:59:59",
              start: str | dt.date | None = "2023-01-01",
              end: str | dt.date | None = "2023-01-31") -> DataFrame:
    """Each key's total as known at ``instant``; keys first calculated later are absent."""
    return as_of(in_period(fact, start, end), instant).select(*READ_COLUMNS)


def history_audit(fact: DataFrame) -> DataFrame:
    """Per key: versions, flagged rows, newest stamp and total, and validity."""
    newest = F.max("calculation_timestamp")
    return (fact.groupBy(*S.FACT_KEY)
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_if(F.col("is_latest")).alias("flagged"),
                 newest.alias("latest_calculation"),
                 F.max_by("gmv_total_day", "calculation_timestamp").alias("latest_total"),
                 F.max(F.when(F.col("is_latest"), F.col("calculation_timestamp"))).alias("_flagged_at"))
            .withColumn("is_valid", (F.col("flagged") == 1)
                        & F.coalesce(F.col("_flagged_at") == F.col("latest_calculation"), F.lit(False)))
            .drop("_flagged_at"))


def repair_latest_flags(fact: DataFrame) -> DataFrame:
    """Repeats collapsed; the flag set exactly on each key's newest version."""
    rows = fact.dropDuplicates()
    newest = F.max("calculation_timestamp").over(_key_window())
    return rows.withColumn("is_latest", F.col("calculation_timestamp") == newest).select(*S.FACT_COLUMNS)


def history_compaction(fact: DataFrame) -> DataFrame:
    """Drop versions that repeat their key's previous total; flag the last kept row.

    Dropping a version equal to its predecessor leaves every as-of
    answer unchanged.
    """
    w = Window.partitionBy(*S.FACT_KEY).orderBy("calculation_timestamp")
    rows = fact.dropDuplicates()
    marked = (rows.withColumn("_previous", F.lag("gmv_total_day").over(w))
                  .withColumn("_first", F.row_number().over(w) == 1))
    kept = marked.where(F.col("_first") | ~F.col("_previous").eqNullSafe(F.col("gmv_total_day")))
    last = F.max("calculation_timestamp").over(_key_window())
    return kept.withColumn("is_latest", F.col("calculation_timestamp") == last).select(*S.FACT_COLUMNS)


def gmv_version_changes(fact: DataFrame) -> DataFrame:
    """Every stored version with its predecessor's total and the change."""
    w = Window.partitionBy(*S.FACT_KEY).orderBy("calculation_timestamp")
    rows = fact.dropDuplicates()
    number = F.row_number().over(w)
    previous = F.lag("gmv_total_day").over(w)
    return (rows.select("gmv_date", "subsidiary", "calculation_timestamp",
                        number.cast("int").alias("version_number"), "gmv_total_day",
                        previous.alias("previous_total"))
                .withColumn("change", F.when(F.col("version_number") == 1, F.col("gmv_total_day"))
                            .otherwise(F.col("gmv_total_day") - F.col("previous_total"))))


def restatement_lag(fact: DataFrame) -> DataFrame:
    """Per key: how long after its first calculation the total kept changing.

    Versions are the key's distinct (stamp, total) pairs in stamp order
    (ties by total).  A change is a version whose total differs from its
    predecessor's in cents (null differs from any amount).  ``last_change``
    is the stamp of the newest change, or the first calculation when the
    total never changed; ``open_days`` counts UTC days from the first
    calculation to it and ``settled_after_days`` days from the business
    date to it.  One window over the fact key, whose versions are bounded
    by the calendar days it was recalculated on.
    """
    rows = fact.select(*S.FACT_KEY, "calculation_timestamp", "gmv_total_day").dropDuplicates()
    w = Window.partitionBy(*S.FACT_KEY).orderBy("calculation_timestamp", "gmv_total_day")
    previous = F.lag(as_cents(F.col("gmv_total_day"))).over(w)
    marked = rows.withColumn(
        "_changed", (F.row_number().over(w) > 1)
        & ~previous.eqNullSafe(as_cents(F.col("gmv_total_day"))))
    ts = F.col("calculation_timestamp")
    per_key = (marked.groupBy(*S.FACT_KEY)
               .agg(F.count(F.lit(1)).alias("versions"),
                    F.count_if(F.col("_changed")).alias("changes"),
                    F.min(ts).alias("first_calculation"),
                    F.max(F.when(F.col("_changed"), ts)).alias("_last_changed")))
    last_change = F.coalesce(F.col("_last_changed"), F.col("first_calculation"))
    return per_key.select(
        *S.FACT_KEY, "versions", "changes", "first_calculation", last_change.alias("last_change"),
        F.datediff(utc_date(last_change), utc_date(F.col("first_calculation"))).alias("open_days"),
        F.datediff(utc_date(last_change), F.col("gmv_date")).alias("settled_after_days"))


def gmv_restatement_diff(fact: DataFrame,
                         first: str | dt.datetime = "2022-12-31 23:59:59.999999",
                         second: str | dt.datetime = "2023-03-31 23:59:59.999999") -> DataFrame:
    """Keys whose known total differs between two instants.

    One aggregate per key computes both as-of values (``max_by`` ignores
    rows whose stamp is past the instant), so no self-join is needed.
    """
    t1, t2 = instant_literal(first), instant_literal(second)
    ts = F.col("calculation_timestamp")
    per_key = (fact.where(ts <= F.greatest(t1, t2))
               .groupBy(*S.FACT_KEY)
               .agg(F.max(ts <= t1).alias("known_1"), F.max(ts <= t2).alias("known_2"),
                    F.max_by("gmv_total_day", F.when(ts <= t1, ts)).alias("total_t1"),
                    F.max_by("gmv_total_day", F.when(ts <= t2, ts)).alias("total_t2")))
    changed = ((F.col("known_1") != F.col("known_2"))
               | (F.col("known_1") & ~F.col("total_t1").eqNullSafe(F.col("total_t2"))))
    return per_key.where(changed).select(*S.FACT_KEY, "total_t1", "total_t2")


def monthly_gmv_by_subsidiary(fact: DataFrame) -> DataFrame:
    """Monthly GMV per subsidiary from each key's newest version."""
    newest = newest_versions(fact)
    return (newest.groupBy(F.trunc("gmv_date", "month").alias("month"), "subsidiary")
            .agg(F.sum("gmv_total_day").alias("gmv_month"),
                 F.count(F.lit(1)).alias("days")))


def gmv_month_to_date(fact: DataFrame) -> DataFrame:
    """Month-to-date GMV per subsidiary on every business date with a key."""
    newest = newest_versions(fact).select(*READ_COLUMNS)
    w = (Window.partitionBy("subsidiary", F.trunc("gmv_date", "month"))
         .orderBy("gmv_date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return newest.withColumn("month_to_date", F.sum(F.coalesce("gmv_total_day", F.lit(0.0))).over(w))


def gmv_rolling_7day(fact: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day GMV per subsidiary, a window by date, not by rows."""
    newest = newest_versions(fact).select(*READ_COLUMNS)
    w = (Window.partitionBy("subsidiary").orderBy(F.unix_date("gmv_date"))
         .rangeBetween(-(days - 1), 0))
    return newest.withColumn("rolling_7day", F.sum(F.coalesce("gmv_total_day", F.lit(0.0))).over(w))


def gmv_as_of_series(fact: DataFrame, month_start: str = "2023-01-01", month_end: str = "2023-01-31",
                     first_day: str = "2023-02-01", last_day: str = "2023-06-30") -> DataFrame:
    """A month's GMV per subsidiary as known at the end of each day of a range.

    Each key's value known at the end of day d is its newest version
    stamped before d + 1 at 00:00 UTC.  Per key and stamp day only the
    last version of the day matters; it holds from that day until the
    next stamp day.  Those validity intervals are expanded over the as-of
    days (keys of one month times days of the range, a calendar-bounded
    count) and summed per day and subsidiary.
    """
    lo, hi = parse_day(first_day), parse_day(last_day)
    month = in_period(fact, month_start, month_end)
    stamped = month.withColumn("stamp_day", utc_date(F.col("calculation_timestamp")))
    per_day = (stamped.groupBy(*S.FACT_KEY, "stamp_day")
               .agg(F.max_by("gmv_total_day", "calculation_timestamp").alias("value")))
    w = Window.partitionBy(*S.FACT_KEY).orderBy("stamp_day")
    valid = (per_day
             .withColumn("valid_to", F.date_sub(F.lead("stamp_day").over(w), 1))
             .withColumn("valid_from", F.greatest("stamp_day", F.lit(lo)))
             .withColumn("valid_to", F.least(F.coalesce("valid_to", F.lit(hi)), F.lit(hi)))
             .where(F.col("valid_from") <= F.col("valid_to")))
    days = valid.select("subsidiary", "value",
                        F.explode(F.sequence("valid_from", "valid_to")).alias("as_of_day"))
    return (days.groupBy("as_of_day", "subsidiary")
            .agg(F.sum("value").alias("gmv_month"), F.count(F.lit(1)).alias("days_known")))


# CSV form of the fact, as the project's sample file is shaped.

# An empty field is a null subsidiary, so an empty text needs a marker.
CSV_EMPTY_TEXT = "<empty>"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def write_fact_csv(fact: DataFrame, path: str) -> None:
    """Write the fact as CSV with a header; null subsidiary as an empty field."""
    marked = F.when(F.col("subsidiary") == "", CSV_EMPTY_TEXT).otherwise(F.col("subsidiary"))
    (fact.withColumn("subsidiary", marked).select(*S.FACT_COLUMNS).write.mode("errorifexists")
         .option("header", True)
         .option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False)
         .option("dateFormat", "yyyy-MM-dd")
         .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
         .option("timeZone", "UTC")
         .csv(path))


def read_fact_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a fact CSV back with the declared schema."""
    rows = (spark.read.schema(S.FACT_SCHEMA)
            .option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .option("timeZone", "UTC")
            .option("mode", "FAILFAST")
            .csv(path))
    return rows.withColumn("subsidiary", F.when(F.col("subsidiary") == CSV_EMPTY_TEXT, "")
                           .otherwise(F.col("subsidiary")))


# Runners over a folder of tables.

def current_gmv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_gmv(read_fact(spark, data_dir))


def current_gmv_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_gmv(read_fact(spark, data_dir), "2023-01-01", "2023-01-31")


def gmv_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gmv_as_of(read_fact(spark, data_dir))


def history_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_audit(read_fact(spark, data_dir))


def history_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_compaction(read_fact(spark, data_dir))


def gmv_version_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gmv_version_changes(read_fact(spark, data_dir))


def restatement_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatement_lag(read_fact(spark, data_dir))


def gmv_restatement_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gmv_restatement_diff(read_fact(spark, data_dir))


def monthly_gmv_by_subsidiary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_gmv_by_subsidiary(read_fact(spark, data_dir))


def gmv_month_to_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gmv_month_to_date(read_fact(spark, data_dir))


def gmv_rolling_7day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gmv_rolling_7day(read_fact(spark, data_dir))


def gmv_as_of_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gmv_as_of_series(read_fact(spark, data_dir))


def repair_table_flags(table: FactTable) -> int:
    """Repair the flags of a stored table, rewriting only partitions that change.

    A partition changes when one of its rows gets another flag or when it
    holds exact repeats.  Returns the number of rewritten partitions.
    """
    stored = table.read()
    repaired = stage(repair_latest_flags(stored), "fact-repaired")
    counts = ["gmv_date", "subsidiary", "gmv_total_day", "calculation_timestamp", "is_latest"]
    before = stored.groupBy(*counts).agg(F.count(F.lit(1)).alias("n"))
    after = repaired.groupBy(*counts).agg(F.count(F.lit(1)).alias("n"))
    b, a = before.alias("b"), after.alias("a")
    same = F.lit(True)
    for c in counts + ["n"]:
        same = same & F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
    changed = (b.join(a, same, "full_outer")
               .where(F.col("b.n").isNull() | F.col("a.n").isNull())
               .select(F.coalesce(F.col("b.gmv_date"), F.col("a.gmv_date")).alias("gmv_date"))
               .distinct())
    changed = stage(changed, "fact-changed-dates")
    n = changed.count()
    if n:
        table.rewrite_dates(repaired.join(changed, "gmv_date", "left_semi"), changed)
    return n


def repair_latest_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the stored fact in place and return the repaired table."""
    work = new_work_dir(spark, "repair")
    table = seed_fact_table(spark, read_fact(spark, data_dir), unique_name("fct_gmv_diario"),
                            f"{work}/fct_gmv_diario")
    repair_table_flags(table)
    return table.read()


def fact_csv_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored fact to CSV and read it back."""
    path = new_work_dir(spark, "fact-csv")
    write_fact_csv(read_fact(spark, data_dir), path)
    return read_fact_csv(spark, path)


# Reference SQL (DuckDB) for the reads above.

_NEWEST = """(SELECT * FROM fct_gmv_diario QUALIFY row_number() OVER (
                PARTITION BY gmv_date, subsidiary ORDER BY calculation_timestamp DESC) = 1)"""

CURRENT_GMV_SQL = """
SELECT gmv_date, subsidiary, gmv_total_day FROM fct_gmv_diario WHERE is_latest
"""

CURRENT_GMV_PERIOD_SQL = """
SELECT gmv_date, subsidiary, gmv_total_day FROM fct_gmv_diario
WHERE is_latest AND gmv_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
"""

GMV_AS_OF_SQL = """
SELECT gmv_date, subsidiary, gmv_total_day FROM fct_gmv_diario
WHERE calculation_timestamp <= TIMESTAMPTZ '2023-03-31 23:59:59+00'
  AND gmv_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
QUALIFY row_number() OVER (PARTITION BY gmv_date, subsidiary
                           ORDER BY calculation_timestamp DESC) = 1
"""

HISTORY_AUDIT_SQL = """
SELECT gmv_date, subsidiary, COUNT(*) AS versions,
       COUNT(*) FILTER (WHERE is_latest) AS flagged,
       MAX(calculation_timestamp) AS latest_calculation,
       arg_max_null(gmv_total_day, calculation_timestamp) AS latest_total,
       (COUNT(*) FILTER (WHERE is_latest) = 1
        AND coalesce(MAX(calculation_timestamp) FILTER (WHERE is_latest)
                     = MAX(calculation_timestamp), FALSE)) AS is_valid
FROM fct_gmv_diario
GROUP BY gmv_date, subsidiary
"""

REPAIR_LATEST_FLAGS_SQL = """
SELECT gmv_date, subsidiary, gmv_total_day, calculation_timestamp,
       calculation_timestamp = MAX(calculation_timestamp) OVER (
           PARTITION BY gmv_date, subsidiary) AS is_latest
FROM (SELECT DISTINCT * FROM fct_gmv_diario)
"""

HISTORY_COMPACTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM fct_gmv_diario),
o AS (
  SELECT *, row_number() OVER w AS rn, lag(gmv_total_day) OVER w AS prev
  FROM d WINDOW w AS (PARTITION BY gmv_date, subsidiary ORDER BY calculation_timestamp)),
k AS (SELECT * FROM o WHERE rn = 1 OR prev IS DISTINCT FROM gmv_total_day)
SELECT gmv_date, subsidiary, gmv_total_day, calculation_timestamp,
       calculation_timestamp = MAX(calculation_timestamp) OVER (
           PARTITION BY gmv_date, subsidiary) AS is_latest
FROM k
"""

GMV_VERSION_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM fct_gmv_diario)
SELECT gmv_date, subsidiary, calculation_timestamp,
       CAST(row_number() OVER w AS INTEGER) AS version_number,
       gmv_total_day, lag(gmv_total_day) OVER w AS previous_total,
       CASE WHEN row_number() OVER w = 1 THEN gmv_total_day
            ELSE gmv_total_day - lag(gmv_total_day) OVER w END AS change
FROM d WINDOW w AS (PARTITION BY gmv_date, subsidiary ORDER BY calculation_timestamp)
"""

RESTATEMENT_LAG_SQL = """
WITH d AS (SELECT DISTINCT gmv_date, subsidiary, calculation_timestamp, gmv_total_day
           FROM fct_gmv_diario),
v AS (
  SELECT *, row_number() OVER w > 1
            AND CAST(lag(gmv_total_day) OVER w AS DECIMAL(38,2))
                IS DISTINCT FROM CAST(gmv_total_day AS DECIMAL(38,2)) AS changed
  FROM d WINDOW w AS (PARTITION BY gmv_date, subsidiary
                      ORDER BY calculation_timestamp, gmv_total_day)),
k AS (
  SELECT gmv_date, subsidiary, COUNT(*) AS versions, COUNT(*) FILTER (WHERE changed) AS changes,
         MIN(calculation_timestamp) AS first_calculation,
         COALESCE(MAX(calculation_timestamp) FILTER (WHERE changed),
                  MIN(calculation_timestamp)) AS last_change
  FROM v GROUP BY gmv_date, subsidiary)
SELECT *,
       CAST(date_diff('day', CAST(timezone('UTC', first_calculation) AS DATE),
                      CAST(timezone('UTC', last_change) AS DATE)) AS INTEGER) AS open_days,
       CAST(date_diff('day', gmv_date, CAST(timezone('UTC', last_change) AS DATE)) AS INTEGER)
         AS settled_after_days
FROM k
"""

GMV_RESTATEMENT_DIFF_SQL = """
WITH a AS (
  SELECT gmv_date, subsidiary, gmv_total_day AS total_t1 FROM fct_gmv_diario
  WHERE calculation_timestamp <= TIMESTAMPTZ '2022-12-31 23:59:59.999999+00'
  QUALIFY row_number() OVER (PARTITION BY gmv_date, subsidiary
                             ORDER BY calculation_timestamp DESC) = 1),
b AS (
  SELECT gmv_date, subsidiary, gmv_total_day AS total_t2 FROM fct_gmv_diario
  WHERE calculation_timestamp <= TIMESTAMPTZ '2023-03-31 23:59:59.999999+00'
  QUALIFY row_number() OVER (PARTITION BY gmv_date, subsidiary
                             ORDER BY calculation_timestamp DESC) = 1)
SELECT b.gmv_date, b.subsidiary, a.total_t1, b.total_t2
FROM b LEFT JOIN a ON a.gmv_date = b.gmv_date AND a.subsidiary IS NOT DISTINCT FROM b.subsidiary
WHERE a.gmv_date IS NULL OR a.total_t1 IS DISTINCT FROM b.total_t2
"""

MONTHLY_GMV_BY_SUBSIDIARY_SQL = f"""
SELECT CAST(date_trunc('month', gmv_date) AS DATE) AS month, subsidiary,
       SUM(gmv_total_day) AS gmv_month, COUNT(*) AS days
FROM {_NEWEST} n
GROUP BY 1, 2
"""

GMV_MONTH_TO_DATE_SQL = f"""
SELECT gmv_date, subsidiary, gmv_total_day,
       SUM(coalesce(gmv_total_day, 0)) OVER (
           PARTITION BY subsidiary, date_trunc('month', gmv_date) ORDER BY gmv_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month_to_date
FROM {_NEWEST} n
"""

GMV_ROLLING_7DAY_SQL = f"""
SELECT gmv_date, subsidiary, gmv_total_day,
       SUM(coalesce(gmv_total_day, 0)) OVER (
           PARTITION BY subsidiary ORDER BY gmv_date
           RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS rolling_7day
FROM {_NEWEST} n
"""

GMV_AS_OF_SERIES_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS as_of_day
  FROM generate_series(DATE '2023-02-01', DATE '2023-06-30', INTERVAL 1 DAY) t(d)),
known AS (
  SELECT days.as_of_day, f.subsidiary, f.gmv_date, f.gmv_total_day
  FROM days JOIN fct_gmv_diario f
    ON f.calculation_timestamp < CAST(days.as_of_day + INTERVAL 1 DAY AS TIMESTAMPTZ)
  WHERE f.gmv_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
  QUALIFY row_number() OVER (PARTITION BY days.as_of_day, f.gmv_date, f.subsidiary
                             ORDER BY f.calculation_timestamp DESC) = 1)
SELECT as_of_day, subsidiary, SUM(gmv_total_day) AS gmv_month, COUNT(*) AS days_known
FROM known GROUP BY 1, 2
"""

FACT_CSV_EXPORT_SQL = """
SELECT gmv_date, subsidiary, gmv_total_day,
       date_trunc('millisecond', calculation_timestamp) AS calculation_timestamp, is_latest
FROM fct_gmv_diario
"""
