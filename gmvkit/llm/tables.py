"""Reading input tables and staging intermediate ones in the shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gmvkit.session import new_work_dir

#: Folders of the tables staged since the innermost ``settled`` began.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own running tasks.
    """
    path = new_work_dir(df.sparkSession, purpose)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Stage what ``make()`` returns, then remove the tables that were staged on the way to it."""
    passing: list[str] = []
    outer = _passing.set(passing)
    try:
        df = make()
    finally:
        _passing.reset(outer)
    result = staged(df, purpose)
    for path in passing:
        _remove(df.sparkSession, path)
    return result


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
