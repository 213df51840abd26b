"""Current purchase state kept up to date from the change log read as a stream.

Each micro-batch is upserted into a kept state table (one row per purchase
key, bucket-partitioned by key hash).  The upsert keeps the version with
the greater ``transaction_datetime``, so a late row older than the stored
version changes nothing, and replaying a batch after a restart from the
checkpoint is harmless: nothing is lost or applied twice.  A micro-batch
costs in proportion to its own rows, not to the state (see ``StateTable.add``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gmvkit.operators.latest import latest_purchases
from gmvkit.sinks.state_table import StateTable
from gmvkit.sources import schemas as S


def purchase_log_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The purchase log read as a stream of Parquet files from ``landing``, oldest first."""
    return (spark.readStream.schema(S.PURCHASE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def start_purchase_state(stream: DataFrame, state: StateTable, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the upsert of every micro-batch into ``state``."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        state.add(latest_purchases(batch))

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def new_state_table(spark: SparkSession, location: str, buckets: int = 16) -> StateTable:
    """An empty purchase state table at ``location``."""
    table = StateTable(spark, location, S.PURCHASE_SCHEMA, buckets=buckets)
    table.build(spark.createDataFrame([], S.PURCHASE_SCHEMA))
    return table
