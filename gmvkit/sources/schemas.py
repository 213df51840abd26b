"""Column names, keys and schemas of the change logs and the GMV fact."""

from __future__ import annotations

from pyspark.sql import types as T

PURCHASE = "purchase"
PURCHASE_EXTRA_INFO = "purchase_extra_info"
PRODUCT_ITEM = "product_item"
FACT = "fct_gmv_diario"

PURCHASE_KEY = ["purchase_id", "purchase_partition"]
ITEM_KEY = ["prod_item_id", "prod_item_partition"]
FACT_KEY = ["gmv_date", "subsidiary"]

VERSION_ORDER = "transaction_datetime"
ARRIVAL_DAY = "transaction_date"

PURCHASE_COLUMNS = [
    "purchase_id", "purchase_partition", "producer_id", "prod_item_id",
    "prod_item_partition", "purchase_status", "release_date",
    "purchase_total_value", "transaction_datetime", "transaction_date",
]
EXTRA_INFO_COLUMNS = [
    "purchase_id", "purchase_partition", "subsidiary",
    "transaction_datetime", "transaction_date",
]
ITEM_COLUMNS = [
    "prod_item_id", "prod_item_partition", "product_id", "purchase_value",
    "transaction_datetime", "transaction_date",
]
FACT_COLUMNS = [
    "gmv_date", "subsidiary", "gmv_total_day", "calculation_timestamp",
    "is_latest",
]

MONEY = T.DecimalType(18, 2)

PURCHASE_SCHEMA = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("purchase_partition", T.IntegerType()),
    T.StructField("producer_id", T.LongType()),
    T.StructField("prod_item_id", T.LongType()),
    T.StructField("prod_item_partition", T.IntegerType()),
    T.StructField("purchase_status", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("purchase_total_value", MONEY),
    T.StructField("transaction_datetime", T.TimestampType()),
    T.StructField("transaction_date", T.DateType()),
])

EXTRA_INFO_SCHEMA = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("purchase_partition", T.IntegerType()),
    T.StructField("subsidiary", T.StringType()),
    T.StructField("transaction_datetime", T.TimestampType()),
    T.StructField("transaction_date", T.DateType()),
])

ITEM_SCHEMA = T.StructType([
    T.StructField("prod_item_id", T.LongType()),
    T.StructField("prod_item_partition", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("purchase_value", MONEY),
    T.StructField("transaction_datetime", T.TimestampType()),
    T.StructField("transaction_date", T.DateType()),
])

def fact_schema(dimension: str) -> T.StructType:
    """The versioned fact per business date and ``dimension``: subsidiary or product_id."""
    return T.StructType([
        T.StructField("gmv_date", T.DateType()),
        T.StructField(dimension, T.LongType() if dimension == "product_id" else T.StringType()),
        T.StructField("gmv_total_day", T.DoubleType()),
        T.StructField("calculation_timestamp", T.TimestampType()),
        T.StructField("is_latest", T.BooleanType()),
    ])


FACT_SCHEMA = fact_schema("subsidiary")

SCHEMAS = {
    PURCHASE: PURCHASE_SCHEMA,
    PURCHASE_EXTRA_INFO: EXTRA_INFO_SCHEMA,
    PRODUCT_ITEM: ITEM_SCHEMA,
    FACT: FACT_SCHEMA,
}
