"""The raw change logs and the GMV fact as named tables under one folder.

``bronze.purchase``, ``bronze.product_item`` and ``bronze.purchase_extra_info``
hold the logs, partitioned by arrival day; ``silver.fct_gmv_diario`` holds the
versioned fact.  All are external Parquet tables.  A session without a shared
metastore finds them by calling ``attach``, which registers them from their
locations; where the catalog is shared, that changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gmvkit.sinks.fact_table import FactTable, add_partitions
from gmvkit.sinks.swaps import has_files
from gmvkit.sources import schemas as S
from gmvkit.sources.tables import as_date

# About this many rows make one file of a large arrival day.
ROWS_PER_FILE = 4_000_000

LOG_COMMENTS = {
    S.PURCHASE: "Change log: one full row per change of a purchase",
    S.PRODUCT_ITEM: "Change log of the items sold",
    S.PURCHASE_EXTRA_INFO: "Change log of the reporting subsidiary of purchases",
}
FACT_NAME = f"silver.{S.FACT}"


def table_location(spark: SparkSession, name: str) -> str | None:
    """Where the catalog's table lies, None if there is none; an error for tables that own their files."""
    if not spark.catalog.tableExists(name):
        return None
    about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    if about["Type"] != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")
    return about["Location"]


def _bare(path: str) -> str:
    """A path without ``file:`` and repeated slashes, for comparison."""
    return "/" + path.removeprefix("file:").lstrip("/") if path.startswith(("file:", "/")) else path.rstrip("/")


class LogTable:
    """A change log stored by arrival day."""

    def __init__(self, spark: SparkSession, name: str, location: str, schema: T.StructType, comment: str):
        self.spark, self.name, self.location, self.schema, self.comment = spark, name, location, schema, comment

    def declare(self) -> None:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING PARQUET "
                       f"PARTITIONED BY ({S.ARRIVAL_DAY}) COMMENT '{self.comment}' LOCATION '{self.location}'")

    def publish(self, rows: DataFrame) -> None:
        """Store all rows, repeats included; arrival days that are already stored are replaced.

        The source keeps its rows, so a write that was cut short is simply repeated.
        Ranges of arrival day and version time split a large day over many tasks,
        while quiet days get one file each.
        """
        tasks = max(2 * self.spark.sparkContext.defaultParallelism, rows.count() // ROWS_PER_FILE)
        (rows.select(*self.schema.fieldNames())
             .repartitionByRange(tasks, S.ARRIVAL_DAY, S.VERSION_ORDER).sortWithinPartitions(S.ARRIVAL_DAY)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(S.ARRIVAL_DAY).parquet(self.location))
        add_partitions(self.spark, self.name, S.ARRIVAL_DAY, rows)

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.schema.fieldNames())

    def arrivals(self, day: str | dt.date) -> DataFrame:
        """One arrival day, read from its partition alone."""
        return self.read().where(F.col(S.ARRIVAL_DAY) == as_date(day))


class Warehouse:
    """The four named tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.logs = {name: LogTable(spark, f"bronze.{name}", f"{self.root}/bronze/{name}", S.SCHEMAS[name], comment)
                     for name, comment in LOG_COMMENTS.items()}
        self.fact = FactTable(spark, FACT_NAME, f"{self.root}/silver/{S.FACT}")

    def attach(self) -> Warehouse:
        """Create both databases and the tables if absent, and find what their folders hold.

        Names that point elsewhere are pointed here; the files of the other tables stay.
        """
        own_catalog = self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        for database in ("bronze", "silver"):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}/{database}'")
        for table in (*self.logs.values(), self.fact):
            location = table_location(self.spark, table.name)
            if location is not None and _bare(location) != _bare(table.location):
                self.spark.sql(f"DROP TABLE {table.name}")
                location = None
            if location is None:
                table.declare()
            # a catalog of this session alone does not know what other processes wrote
            if (location is None or own_catalog) and has_files(self.spark, table.location):
                self.spark.catalog.recoverPartitions(table.name)
        self.fact.settle()
        return self

    def publish_logs(self, purchase: DataFrame, product_item: DataFrame, extra_info: DataFrame) -> None:
        """Store the logs as they are; publishing the same rows again changes nothing."""
        for name, rows in ((S.PURCHASE, purchase), (S.PRODUCT_ITEM, product_item), (S.PURCHASE_EXTRA_INFO, extra_info)):
            self.logs[name].publish(rows)

    def publish_fact(self, fact: DataFrame) -> None:
        """Store a first history; a fact that already has rows is left alone, as daily runs may have added to it."""
        if self.fact.read().isEmpty() and not fact.isEmpty():
            self.fact.swap(fact)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Rows and amounts per table and day, read back by the tables' names."""
    amounts = {f"bronze.{S.PURCHASE}": "purchase_total_value", f"bronze.{S.PRODUCT_ITEM}": "purchase_value",
               f"bronze.{S.PURCHASE_EXTRA_INFO}": None, FACT_NAME: "gmv_total_day"}
    parts = []
    for name, amount in amounts.items():
        day = "gmv_date" if name == FACT_NAME else S.ARRIVAL_DAY
        total = F.sum(amount) if amount else F.lit(None)
        parts.append(warehouse.spark.table(name).groupBy(F.col(day).alias("day"))
                     .agg(F.count("*").alias("row_count"), total.cast("double").alias("control_total"))
                     .select(F.lit(name).alias("table_name"), "day", "row_count", "control_total"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
