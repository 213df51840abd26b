"""Materializing intermediate results and previewing them in the job log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gmvkit.session import new_work_dir

log = logging.getLogger("gmvkit")


def stage(df: DataFrame, purpose: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint root and read it back.

    This cuts the lineage (later actions do not recompute the plan, and a
    lost executor does not force a recomputation from the raw logs) and
    gives later steps a stable input even when they overwrite what the
    plan read.
    """
    spark: SparkSession = df.sparkSession
    path = new_work_dir(spark, purpose)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    staged = spark.read.parquet(path)
    return staged.select(*df.columns)


def preview(df: DataFrame, title: str, order: list[str] | None = None, n: int = 5) -> list:
    """Log up to ``n`` rows of ``df`` (sorted by ``order`` when given)."""
    view = df.orderBy(*order) if order else df
    rows = view.limit(n).collect()
    log.info("%s (%d preview rows)", title, len(rows))
    for row in rows:
        log.info("  %s", row.asDict())
    return rows
