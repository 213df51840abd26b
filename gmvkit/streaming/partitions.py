"""How many state partitions a stateful streaming query starts with.

A stateful query takes its number of state partitions from the session's
``spark.sql.shuffle.partitions`` when it first starts and keeps it in its
checkpoint; a restart reuses the stored number whatever the session says.
Every micro-batch runs one state-store task per partition, so a state far
smaller than the configured count pays for idle tasks in every batch,
while a large state needs enough partitions to keep each task's share in
memory.  ``state_partitions`` sizes the count from the expected number of
state records, never above what the session is configured for.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# State records one partition holds comfortably (a few hundred bytes each).
ROWS_PER_STATE_PARTITION = 2_000_000


def state_partitions(spark: SparkSession, state_rows: int) -> int:
    """Partitions for a state of about ``state_rows`` records.

    At least the cluster's default parallelism (every core gets a share),
    at most the session's shuffle partitions.
    """
    configured = int(spark.conf.get(SHUFFLE_PARTITIONS))
    needed = -(-max(state_rows, 0) // ROWS_PER_STATE_PARTITION)
    return max(1, min(configured, max(spark.sparkContext.defaultParallelism, needed)))


@contextmanager
def starting_with_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start a streaming query with ``partitions`` shuffle partitions.

    The streaming query copies the session's settings when it is created,
    so the session's own value is restored as soon as the query has
    started.  ``None`` leaves the session's value in force.
    """
    if partitions is None:
        yield
        return
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)
