"""Hourly volume of purchase changes in event-time windows over the streamed log.

Tumbling one-hour windows on ``transaction_datetime`` (UTC, on the hour)
count every version, repeats included, and the approved ones with their
value.  Every row counts however late it arrives, so the aggregation has
no watermark; its state is one record per hour of the calendar.  In
update mode each micro-batch emits the new totals of the windows it
touched, and those rows replace the stored ones in a result table keyed
by window start; replaying a batch writes the same values again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gmvkit.functions.predicates import is_approved
from gmvkit.sinks.state_table import StateTable
from gmvkit.sources import schemas as S
from gmvkit.streaming.partitions import starting_with_partitions

RESULT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("versions", T.LongType()),
    T.StructField("approved_versions", T.LongType()),
    T.StructField("approved_value", T.DecimalType(28, 2)),
    T.StructField("batch_id", T.LongType()),
])


def hourly_volume(purchase: DataFrame) -> DataFrame:
    """Per one-hour window: versions, approved versions and approved value."""
    approved = is_approved()
    return (purchase.groupBy(F.window(S.VERSION_ORDER, "1 hour"))
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_if(approved).alias("approved_versions"),
                 F.sum(F.when(approved, F.col("purchase_total_value"))).alias("approved_value"))
            .select(F.col("window.start").alias("window_start"), "versions",
                    "approved_versions", "approved_value"))


def new_result_table(spark: SparkSession, location: str, buckets: int = 8) -> StateTable:
    table = StateTable(spark, location, RESULT_SCHEMA, keys=["window_start"], buckets=buckets,
                       order="batch_id")
    table.build(spark.createDataFrame([], RESULT_SCHEMA))
    return table


def read_result(table: StateTable) -> DataFrame:
    return table.read().drop("batch_id")


def start_arrival_volume(stream: DataFrame, table: StateTable, checkpoint: str,
                         available_now: bool = True,
                         partitions: int | None = None) -> StreamingQuery:
    """Start the hourly aggregation, upserting updated windows into ``table``.

    ``partitions`` sets the number of state partitions on a first start
    (see ``gmvkit.streaming.partitions``); the aggregation is partial
    before the shuffle, so each batch sends at most one row per task and
    hour to the state.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("batch_id", F.lit(batch_id).cast("long")))

    writer = (hourly_volume(stream).writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    with starting_with_partitions(stream.sparkSession, partitions):
        return writer.start()
