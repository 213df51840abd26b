"""Kept current-state tables of a change log, merged in place.

The table holds one row per entity key: its version with the greatest
``transaction_datetime``.  Rows are spread over ``key_bucket`` partitions
by a hash of the key, so a merge rewrites only the buckets that received
arrivals and leaves every other bucket's files alone.  Merging is
idempotent: a version already stored, or older than the stored one,
changes nothing, so replaying a batch after a failure is safe.  Buckets are
replaced by swaps that survive a crash (see ``sinks.swaps``).

A merge rewrites whole buckets, which many small batches would repeat for the
whole table.  ``add`` therefore stores a batch beside the buckets, where readers
find it at once, and merges such batches when their files outweigh the merged ones:
all merges together then write a small multiple of what arrived.  Added rows lie
in a folder named after the newest swap, so the swap that merges them also
retires them, in one step.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gmvkit.operators.latest import latest_records
from gmvkit.plans.staging import stage
from gmvkit.sinks.swaps import SwappedPartitions, has_files
from gmvkit.sources import schemas as S

log = logging.getLogger("gmvkit")

BUCKET = "key_bucket"
# Folder of added versions; readers of the buckets skip names with an underscore.
ADDED = "_added"
DEFAULT_BUCKETS = 64


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


class StateTable(SwappedPartitions):
    """A latest-version table keyed by ``keys`` at ``location``."""

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType,
                 keys: Sequence[str] = tuple(S.PURCHASE_KEY), buckets: int = DEFAULT_BUCKETS,
                 order: str = S.VERSION_ORDER):
        super().__init__(spark, location, T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())]), BUCKET)
        self.columns = list(schema.fieldNames())
        self.keys = list(keys)
        self.buckets = buckets
        self.order = order

    def newest(self, rows: DataFrame) -> DataFrame:
        """One row per key; tables with another rule for what is current may replace it."""
        return latest_records(rows, self.keys, self.order)

    def _stored(self) -> DataFrame:
        self.settle()
        return self.spark.read.schema(self.schema).parquet(self.location)

    def _added(self) -> DataFrame | None:
        """Versions added since the newest swap; None if none ever were."""
        self.settle()
        folder = f"{self.location}/{ADDED}"
        schema = T.StructType([*(self.schema[c] for c in self.columns), T.StructField("after", T.LongType())])
        if not has_files(self.spark, folder, schema):
            return None
        return self.spark.read.schema(schema).parquet(folder).where(F.col("after") >= self._swaps).select(*self.columns)

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns).withColumn(BUCKET, key_bucket(self.keys, self.buckets))

    def versions(self) -> DataFrame:
        """Merged and added rows as they are stored: a key may have several, the current one among them."""
        stored, added = self._stored().select(*self.columns), self._added()
        return stored if added is None else stored.unionByName(added)

    def read(self) -> DataFrame:
        stored, added = self._stored().select(*self.columns), self._added()
        return stored if added is None or added.isEmpty() else self.newest(stored.unionByName(added))

    def build(self, log_rows: DataFrame) -> None:
        """Make the state from a whole log, or from all its own versions: the latest version of every key."""
        self.swap(self.newest(self._bucketed(log_rows)))

    def add(self, arrivals: DataFrame) -> None:
        """Upsert arriving versions, at most a few per key, at a cost that follows their number."""
        self._swaps = None  # another user of the table may have merged meanwhile
        self.settle()
        arrivals.select(*self.columns).write.mode("append").parquet(f"{self.location}/{ADDED}/after={self._swaps}")
        if self._bytes(f"{ADDED}/after={self._swaps}") > self._bytes(f"{BUCKET}=*"):
            self.build(self.versions())

    def _bytes(self, folders: str) -> int:
        """Size of the files in ``folders``, a name or pattern below the table, as the file system lists them."""
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(f"{self.location}/{folders}")
        fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        return sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(path))

    def merge(self, arrivals: DataFrame) -> int:
        """Upsert arriving versions; returns the number of rewritten buckets.

        A key is replaced when an arrival is newer, inserted when new, and
        unchanged otherwise.  Only buckets holding arrivals are rewritten.
        """
        self._swaps = None  # another user of the table may have left an open swap
        batch = stage(self.newest(self._bucketed(arrivals)), "state-batch")
        added = self._added()
        return self._merge(batch if added is None else batch.unionByName(self._bucketed(added)))

    def _merge(self, batch: DataFrame) -> int:
        buckets = [r[0] for r in batch.select(BUCKET).distinct().collect()]
        if not buckets:
            return 0
        current = (self._stored()
                   .where(F.col(BUCKET).isin(buckets))
                   .select(*self.columns, BUCKET))
        self.swap(self.newest(current.unionByName(batch)))
        log.info("Merged arrivals into %d of %d buckets of %s", len(buckets), self.buckets,
                 self.location)
        return len(buckets)
