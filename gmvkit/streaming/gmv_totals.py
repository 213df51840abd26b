"""Daily GMV per subsidiary kept up to date while both change logs stream in.

Both logs are read as streams and unioned into one stream of events keyed
by purchase.  A kept table holds, per purchase key, its newest purchase
version and newest extra-info version (by ``transaction_datetime``,
whatever the arrival order).  Each micro-batch is compared with it: where a
purchase's GMV contribution (business date, subsidiary, amount) changes, an
exact -old/+new delta in cents results.  A refund retracts, a late row of
any age counts, and a later extra-info row moves the amount between
subsidiaries.  Nothing is dropped by lateness.

Each micro-batch's deltas are summed per (date, subsidiary) and folded
into a small totals table written as one committed version per batch id.
Only then are its events added to the kept purchases.  A batch replayed after
a restart finds its version already committed and skips it, and events added
twice change nothing, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gmvkit.functions.predicates import is_gmv_eligible
from gmvkit.operators.versions import key_match
from gmvkit.plans.staging import stage
from gmvkit.sinks.state_table import StateTable
from gmvkit.sinks.swaps import has_files
from gmvkit.sources import schemas as S

# What GMV needs of a purchase version (no date: it does not count) and of an extra-info version.
SALE = T.StructType([
    T.StructField("at", T.TimestampType()),
    T.StructField("gmv_date", T.DateType()),
    T.StructField("cents", T.LongType()),
])
PLACE = T.StructType([
    T.StructField("at", T.TimestampType()),
    T.StructField("subsidiary", T.StringType()),
])
EVENT_SCHEMA = T.StructType([
    *(S.PURCHASE_SCHEMA[k] for k in S.PURCHASE_KEY),
    T.StructField("sale", SALE),
    T.StructField("place", PLACE),
])

TOTALS_SCHEMA = T.StructType([
    T.StructField("gmv_date", T.DateType()),
    T.StructField("subsidiary", T.StringType()),
    T.StructField("cents", T.LongType()),
    T.StructField("purchases", T.LongType()),
    T.StructField("priced", T.LongType()),
])


def purchase_events(purchase: DataFrame) -> DataFrame:
    cents = (F.col("purchase_total_value") * 100).cast("long")
    sale = F.struct(F.col(S.VERSION_ORDER).alias("at"), F.when(is_gmv_eligible(), F.col("release_date")).alias("gmv_date"),
                    cents.alias("cents"))
    return purchase.where(F.col(S.VERSION_ORDER).isNotNull()) \
        .select(*S.PURCHASE_KEY, sale.alias("sale"), F.lit(None).cast(PLACE).alias("place"))


def extra_info_events(extra_info: DataFrame) -> DataFrame:
    place = F.struct(F.col(S.VERSION_ORDER).alias("at"), "subsidiary")
    return extra_info.where(F.col(S.VERSION_ORDER).isNotNull()) \
        .select(*S.PURCHASE_KEY, F.lit(None).cast(SALE).alias("sale"), place.alias("place"))


class KeptPurchases(StateTable):
    """Newest purchase version and newest extra-info version of every purchase key."""

    def __init__(self, spark: SparkSession, location: str, buckets: int = 16):
        super().__init__(spark, location, EVENT_SCHEMA, buckets=buckets)
        if not has_files(spark, self.location, self.schema):
            self.build(spark.createDataFrame([], EVENT_SCHEMA))

    def newest(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in EVENT_SCHEMA.fieldNames()]
        return rows.groupBy(*S.PURCHASE_KEY, *others).agg(F.max("sale").alias("sale"), F.max("place").alias("place"))


def contribution_deltas(known: DataFrame, arrivals: DataFrame) -> DataFrame:
    """What ``arrivals`` change in the GMV of purchases whose earlier events are ``known``."""
    def contribution(sale: str, place: str) -> Column:
        date = F.col(f"{sale}.gmv_date")
        return F.when(date.isNotNull(), F.struct(date.alias("gmv_date"), F.col(f"{place}.subsidiary").alias("subsidiary"),
                                                 F.col(f"{sale}.cents").alias("cents")))

    def signed(sign: int, of: str) -> Column:
        return F.struct(F.lit(sign).cast("long").alias("sign"), F.col(of).alias("of"))

    earlier = F.col("earlier")
    events = known.withColumn("earlier", F.lit(True)).unionByName(arrivals.withColumn("earlier", F.lit(False)))
    # Dealt by purchase first: nearly all rows have different keys, so combining before the shuffle would only widen them.
    purchases = events.repartition(*S.PURCHASE_KEY).groupBy(*S.PURCHASE_KEY).agg(
        F.max(F.when(earlier, F.col("sale"))).alias("old_sale"), F.max(F.when(earlier, F.col("place"))).alias("old_place"),
        F.max("sale").alias("sale"), F.max("place").alias("place"))
    changed = purchases.select(contribution("old_sale", "old_place").alias("before"), contribution("sale", "place").alias("after")) \
        .where(~F.col("before").eqNullSafe(F.col("after")))
    return changed.select(F.inline(F.array(signed(-1, "before"), signed(1, "after")))).where(F.col("of").isNotNull()) \
        .select("of.gmv_date", "of.subsidiary", (F.col("sign") * F.coalesce("of.cents", F.lit(0))).alias("cents"),
                F.col("sign").alias("purchases"), F.when(F.col("of.cents").isNull(), 0).otherwise(F.col("sign")).alias("priced"))


class TotalsTable:
    """Running GMV totals per (date, subsidiary), one committed version per batch."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.location)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _committed_versions(self) -> list[int]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.location)
        if not fs.exists(root):
            return []
        versions = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(int(name[2:]))
        return sorted(versions)

    def _version_path(self, version: int) -> str:
        return f"{self.location}/v={version:012d}"

    def read_raw(self) -> DataFrame:
        versions = self._committed_versions()
        if not versions:
            return self.spark.createDataFrame([], TOTALS_SCHEMA)
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(self._version_path(versions[-1]))

    def read(self) -> DataFrame:
        """Current totals: keys with at least one eligible purchase."""
        raw = self.read_raw()
        total = (F.col("cents").cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")
        return raw.select("gmv_date", "subsidiary",
                          F.when(F.col("priced") > 0, total.cast("double")).alias("gmv_total_day"))

    def apply(self, deltas: DataFrame, batch_id: int) -> None:
        """Fold one batch's deltas into a new version, unless already committed."""
        committed = self._committed_versions()
        if batch_id in committed:
            return
        # Kept for the emptiness test and the write, so the comparison with
        # all purchases runs once; the sums have one row per (date, subsidiary).
        summed = (deltas.groupBy("gmv_date", "subsidiary")
                  .agg(F.sum("cents").alias("cents"), F.sum("purchases").alias("purchases"),
                       F.sum("priced").alias("priced"))
                  .persist())
        try:
            if not summed.isEmpty():
                self._write_version(summed, committed, batch_id)
        finally:
            summed.unpersist()

    def _write_version(self, summed: DataFrame, committed: list[int], batch_id: int) -> None:
        earlier = [v for v in committed if v < batch_id]
        previous = (self.spark.read.schema(TOTALS_SCHEMA).parquet(self._version_path(earlier[-1]))
                    if earlier else self.spark.createDataFrame([], TOTALS_SCHEMA))
        a, b = previous.alias("a"), summed.alias("b")
        merged = a.join(b, key_match(a, b), "full_outer").select(
            F.coalesce(F.col("a.gmv_date"), F.col("b.gmv_date")).alias("gmv_date"),
            F.when(F.col("a.gmv_date").isNotNull(), F.col("a.subsidiary"))
             .otherwise(F.col("b.subsidiary")).alias("subsidiary"),
            *[(F.coalesce(F.col(f"a.{c}"), F.lit(0)) + F.coalesce(F.col(f"b.{c}"), F.lit(0)))
              .cast("long").alias(c) for c in ("cents", "purchases", "priced")])
        (merged.where(F.col("purchases") > 0).coalesce(1)
               .write.mode("overwrite").parquet(self._version_path(batch_id)))


def start_gmv_totals(purchase_stream: DataFrame, extra_info_stream: DataFrame,
                     totals: TotalsTable, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Start the continuous GMV totals query over the two log streams.

    The kept purchases lie in the checkpoint folder, as they belong to the
    progress noted there.
    """
    events = purchase_events(purchase_stream).unionByName(extra_info_events(extra_info_stream))
    purchases = KeptPurchases(totals.spark, f"{checkpoint}/purchases")

    def fold(batch: DataFrame, batch_id: int) -> None:
        arrivals = stage(purchases.newest(batch), "gmv-arrivals")
        totals.apply(contribution_deltas(purchases.versions(), arrivals), batch_id)
        purchases.add(arrivals)

    writer = events.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def log_stream(spark: SparkSession, landing: str, schema: T.StructType,
               files_per_batch: int = 1) -> DataFrame:
    """A change log read as a stream of Parquet files from ``landing``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))
