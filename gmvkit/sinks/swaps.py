"""Partitioned Parquet folders whose partitions are replaced all or not at all.

Parquet has no transactions, and a dynamic partition overwrite that stops
half-way leaves old partitions deleted and new ones missing.  So the new
partitions are stored elsewhere first and noted beside the table under the
next number.  A swap that was cut short is repeated before anything else is
read or written, also by another process, and only the newest one can be
open: an old unfinished swap never overwrites a later load.  One writer at a
time is assumed.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gmvkit.session import new_work_dir

log = logging.getLogger("gmvkit")

# Notes of partition swaps; readers of the table skip names with an underscore.
NOTES = "_swaps"
NOTE_SCHEMA = "number long, staged string, done boolean"


def has_files(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> bool:
    """Whether a folder exists and, unless its schema is known, holds Parquet files."""
    try:
        (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


class SwappedPartitions:
    """A folder partitioned by one column, written only by whole partitions."""

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType, partition: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.partition = partition
        self._swaps: int | None = None  # number of the newest swap, once known to be finished

    def arranged(self, rows: DataFrame) -> DataFrame:
        """How rows are spread over tasks and files; tables may choose another way."""
        return rows.hint("rebalance", F.col(self.partition))

    def swapped(self, rows: DataFrame) -> None:
        """Called after the partitions of ``rows`` were replaced."""

    def settle(self) -> None:
        """Finish an interrupted swap unless this user of the table knows of none."""
        if self._swaps is None:
            self.finish_swaps()

    def finish_swaps(self) -> None:
        """Repeat the newest swap if it began but did not end."""
        notes, newest = f"{self.location}/{NOTES}", None
        if has_files(self.spark, notes, NOTE_SCHEMA):
            newest = (self.spark.read.schema(NOTE_SCHEMA).parquet(notes)
                      .groupBy("number", "staged").agg(F.max("done").alias("done"))
                      .orderBy(F.desc("number")).first())
        if newest and not newest["done"]:
            log.warning("Finishing an interrupted load of %s", self.location)
            self._swap_from(newest["staged"])
            self._note(newest["number"], newest["staged"], done=True)
        self._swaps = newest["number"] if newest else 0

    def swap(self, rows: DataFrame) -> None:
        """Replace exactly the partitions present in ``rows``; other partitions stay untouched."""
        self.settle()
        number, staged = self._swaps + 1, new_work_dir(self.spark, "swap")
        rows.select(*self.schema.fieldNames()).write.parquet(staged)
        self._swaps = None
        self._note(number, staged, done=False)
        self._swap_from(staged)
        self._note(number, staged, done=True)
        self._swaps = number

    def _note(self, number: int, staged: str, done: bool) -> None:
        note = self.spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(staged).alias("staged"),
                                          F.lit(done).alias("done"))
        note.coalesce(1).write.mode("append").parquet(f"{self.location}/{NOTES}")

    def _swap_from(self, staged: str) -> None:
        rows = self.spark.read.schema(self.schema).parquet(staged)
        (self.arranged(rows).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy(self.partition)
             .parquet(self.location))
        self.swapped(rows)
