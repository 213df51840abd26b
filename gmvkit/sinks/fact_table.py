"""The versioned daily GMV fact: a Parquet table partitioned by ``gmv_date``.

Every calculation of a key (``gmv_date`` and a dimension: ``subsidiary``, or
``product_id`` for the product history) is kept as its own row; ``is_latest``
marks the newest.  Loading a batch of new versions clears the flag on the
stored rows of the batch's keys (null matching null) and appends the batch,
and both changes land in one swap of the touched ``gmv_date`` partitions
(see ``sinks.swaps``).  Any stored history can be rebuilt from the change
logs (see ``plans.restatement.history_backfill``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gmvkit.operators.versions import key_match, on_dates
from gmvkit.plans.staging import preview, stage
from gmvkit.sinks.swaps import SwappedPartitions, has_files
from gmvkit.sources import schemas as S

log = logging.getLogger("gmvkit")

DIMENSION_COMMENTS = {
    "subsidiary": "Reporting company; NULL when the purchase has none",
    "product_id": "Product sold; NULL when the item names none",
}

FACT_DDL = """
CREATE TABLE IF NOT EXISTS {name} (
    gmv_date DATE COMMENT 'Business date of the GMV, from the release date',
    {dimension} {type} COMMENT '{comment}',
    gmv_total_day DOUBLE COMMENT 'GMV of the key as calculated',
    calculation_timestamp TIMESTAMP COMMENT 'When this total was calculated',
    is_latest BOOLEAN COMMENT 'True on the newest calculation of the key'
)
USING PARQUET
PARTITIONED BY (gmv_date)
COMMENT 'Daily GMV per {dimension}, every calculation kept as a version'
LOCATION '{location}'
"""


def _clustered_by_date(rows: DataFrame) -> DataFrame:
    """Rows range-partitioned and sorted by ``gmv_date`` for a partitioned write.

    Each business date lands whole in one task, so every ``gmv_date``
    partition gets one file, and each task writes its dates one after
    another.  The task count follows the number of dates (up to twice the
    cluster's parallelism): a partitioned write costs per file, so a
    small fact spread over many dates still needs many writers, which
    adaptive coalescing by bytes would not give it.
    """
    dates = rows.select("gmv_date").distinct().count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(dates, 2 * parallelism))
    return rows.repartitionByRange(tasks, "gmv_date").sortWithinPartitions("gmv_date")


def add_partitions(spark: SparkSession, name: str, column: str, rows: DataFrame) -> None:
    """Register the days of ``rows`` as partitions of a catalog table, without listing the others."""
    days = [r[0] for r in rows.select(column).distinct().collect()]
    if days:
        partitions = " ".join(f"PARTITION ({column} = " + (f"DATE '{d}')" if d else "NULL)") for d in days)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")
    spark.catalog.refreshTable(name)


def with_expired_flags(stored: DataFrame, batch_keys: DataFrame,
                       key: list[str] | None = None) -> DataFrame:
    """Clear ``is_latest`` on stored rows whose key is in ``batch_keys``.

    A left join on the fact key with a null-safe match; rows of other keys
    keep their flag as stored.
    """
    key = key or S.FACT_KEY
    keys = batch_keys.select(*key).distinct().withColumn("_matched", F.lit(True)).alias("b")
    s = stored.alias("s")
    joined = s.join(keys, key_match(s, keys, key), "left")
    return joined.select(
        *[F.col(f"s.{c}") for c in stored.columns if c != "is_latest"],
        F.when(F.col("b._matched"), F.lit(False)).otherwise(F.col("s.is_latest")).alias("is_latest"),
    )


class FactTable(SwappedPartitions):
    """A named, path-backed fact table in the session catalog."""

    def __init__(self, spark: SparkSession, name: str, location: str, dimension: str = "subsidiary"):
        super().__init__(spark, location, S.fact_schema(dimension), "gmv_date")
        self.name = name
        self.dimension = dimension
        self.columns = self.schema.fieldNames()
        self.key = ["gmv_date", dimension]

    # Reading

    def exists(self) -> bool:
        """Whether the table is known by name or its location holds a history, which is then registered."""
        self.settle()
        if not self.spark.catalog.tableExists(self.name):
            if not has_files(self.spark, self.location):
                return False
            self.declare()
            self.spark.catalog.recoverPartitions(self.name)
        return True

    def read(self) -> DataFrame:
        self.exists()
        return self.spark.table(self.name).select(*self.columns)

    # Creating

    def declare(self) -> None:
        """Create the empty table if absent: typed, commented, partitioned, external."""
        self.spark.sql(FACT_DDL.format(
            name=self.name, location=self.location, dimension=self.dimension,
            type=self.schema[self.dimension].dataType.simpleString(), comment=DIMENSION_COMMENTS[self.dimension]))

    def create_from(self, batch: DataFrame) -> bool:
        """First load: fill the table from ``batch`` unless it has rows or the batch is empty."""
        if self.exists() and not self.read().isEmpty():
            return False
        if batch.isEmpty():
            log.warning("Empty batch: table %s not created", self.name)
            return False
        self.declare()
        self.swap(batch)
        log.info("Created %s at %s", self.name, self.location)
        return True

    # Writing

    def arranged(self, rows: DataFrame) -> DataFrame:
        return _clustered_by_date(rows)

    def swapped(self, rows: DataFrame) -> None:
        """Tell the catalog of the written partitions."""
        if self.spark.catalog.tableExists(self.name):
            add_partitions(self.spark, self.name, "gmv_date", rows)

    def load_versions(self, batch: DataFrame) -> int:
        """Append new versions and clear the flag of their keys' older rows, in one write.

        Batch rows whose key and stamp are already stored are dropped
        first, so rerunning a load with the same stamp changes nothing.
        Returns the number of rows added.
        """
        batch = stage(batch.select(*self.columns), "fact-batch")
        if not preview(batch, f"New versions for {self.name}"):
            log.warning("No new GMV versions to load into %s", self.name)
            return 0
        self._swaps = None  # another user of the table may have left an open swap
        if not self.exists():
            self.create_from(batch)
            return batch.count()
        # Only the partitions of the batch's dates are read, both to drop
        # versions already stored and to rebuild those partitions.
        touched = on_dates(self.read(), batch)
        b, s = batch.alias("b"), touched.alias("s")
        already = key_match(b, s, self.key) & (F.col("b.calculation_timestamp") == F.col("s.calculation_timestamp"))
        fresh = b.join(s, already, "left_anti")
        added = fresh.count()
        if added == 0:
            log.warning("Every version in the batch is already stored in %s", self.name)
            return 0
        self.swap(with_expired_flags(touched, fresh, self.key).unionByName(fresh))
        log.info("Loaded %d new versions into %s", added, self.name)
        return added

    def rewrite_dates(self, rows: DataFrame, dates: DataFrame) -> None:
        """Replace the partitions of ``dates`` with ``rows`` (which must cover them)."""
        if not dates.isEmpty():
            self.swap(rows)


def seed_fact_table(spark: SparkSession, rows: DataFrame, name: str, location: str) -> FactTable:
    """Create a fact table holding ``rows`` as stored, repeats included.

    Used to start a job from an existing history, e.g. a copy of the
    stored fact, without touching the original files.
    """
    table = FactTable(spark, name, location)
    table.declare()
    if not rows.isEmpty():
        table.swap(rows)
    return table
