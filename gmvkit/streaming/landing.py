"""Landing a change log as a sequence of files for a file stream source.

A file stream source picks up new files oldest first.  ``land_in_order``
writes the log in arrival-day chunks, one write per chunk, so a stream
reading the folder with ``maxFilesPerTrigger`` sees the rows in
``transaction_date`` order.  Each chunk is written into a staging folder
and then renamed into the landing folder as whole files, so the source
never sees a partly written file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gmvkit.sources import schemas as S


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


# Rows of the log that one task reads when a log is replayed, and so the most that it lands in one file.
ROWS_PER_LANDED_FILE = 500_000


def publish(spark: SparkSession, rows: DataFrame, landing: str, staging: str, name: str,
            files: int = 1) -> int:
    """Write ``rows`` as at most ``files`` files and move them into ``landing`` whole; returns their number.

    ``files`` is also the number of tasks that read what ``rows`` come from,
    so it must follow the size of that source, not of ``rows``.
    """
    rows.coalesce(files).write.mode("errorifexists").parquet(f"{staging}/{name}")
    fs, jvm = _fs(spark, landing)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(landing))
    written = fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{staging}/{name}"))
    parts = [status.getPath() for status in written
             if status.getPath().getName().endswith(".parquet")]
    for i, path in enumerate(sorted(parts, key=lambda p: p.getName())):
        suffix = "" if len(parts) == 1 else f"-{i:05d}"
        fs.rename(path, jvm.org.apache.hadoop.fs.Path(f"{landing}/{name}{suffix}.parquet"))
    return len(parts)


def arrival_profile(log: DataFrame, unit: str = "month") -> list[tuple]:
    """(period start, rows) for every arrival period of a log, oldest first.

    One aggregate pass; the result has one row per calendar period.
    """
    period = F.trunc(S.ARRIVAL_DAY, unit)
    counted = log.groupBy(period.alias("p")).count().orderBy("p")
    return [(r["p"], r["count"]) for r in counted.collect()]


def arrival_chunks(log: DataFrame, unit: str = "month") -> list:
    """The distinct arrival periods of a log, oldest first (a calendar-sized list)."""
    return [start for start, _ in arrival_profile(log, unit)]


def land_in_order(spark: SparkSession, log: DataFrame, landing: str, staging: str,
                  periods: list, unit: str = "month", rows: list[int] | None = None,
                  rows_per_file: int = ROWS_PER_LANDED_FILE) -> int:
    """Land ``log`` one arrival period at a time, oldest first; returns the most files of a period.

    Every period is picked from the whole log, so ``rows`` (the row count of
    each period, when known) sizes the number of tasks from their sum: none
    reads much more than ``rows_per_file`` rows, however large the log is.
    The periods are written in order, so every file of a period is older
    than the files of the next one and the stream reads them in order.  A
    stream that takes the returned number of files at once needs no more
    micro-batches than there are periods.
    """
    files = 1 if rows is None else max(1, -(-sum(rows) // rows_per_file))
    day, period = F.col(S.ARRIVAL_DAY), F.trunc(S.ARRIVAL_DAY, unit)
    # The plain comparison lets the Parquet reader skip what is older than the period.
    return max((publish(spark, log.where((day >= F.lit(start)) & (period == F.lit(start))), landing, staging,
                        f"part-{i:05d}", files)
                for i, start in enumerate(periods)), default=1)
