"""Declared schemas of the stored tables and raw inputs, and a reader that enforces them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CELL = T.StructType([T.StructField("kind", T.StringType()), T.StructField("text", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("quantity", T.DecimalType(18, 2)),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("expiry_date", T.DateType()),
        T.StructField("reorder_level", T.IntegerType()),
        T.StructField("supplier_id", T.LongType()),
    ]),
    "sales_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("total_amount", T.DecimalType(18, 2)),
    ]),
    "sales_items": T.StructType([
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.DecimalType(10, 2)),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("line_total", T.DecimalType(18, 2)),
    ]),
    "stock_purchases": T.StructType([
        T.StructField("purchase_id", T.LongType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("total_amount", T.DecimalType(18, 2)),
        T.StructField("purchase_type", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("created_by", T.StringType()),
    ]),
    "stock_purchase_items": T.StructType([
        T.StructField("purchase_item_id", T.LongType()),
        T.StructField("purchase_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.DecimalType(10, 2)),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("total_price", T.DecimalType(18, 2)),
    ]),
    "alert_recipients": T.StructType([
        T.StructField("recipient_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("auto_alerts", T.BooleanType()),
        T.StructField("manual_reports", T.BooleanType()),
    ]),
    "alert_logs": T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("recipient_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("summary", T.StringType()),
    ]),
    "sale_requests": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]),
    "product_patches": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]),
    "manual_entries": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("route", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
    "recipient_updates": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("recipient_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("auto_alerts", T.BooleanType()),
        T.StructField("manual_reports", T.BooleanType()),
    ]),
    "deliveries": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("report_day", T.DateType()),
        T.StructField("recipient_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("attempted_at", T.TimestampNTZType()),
    ]),
    "workbook_files": T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("original_name", T.StringType()),
        T.StructField("media_type", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
    ]),
    "uploads": T.StructType([
        T.StructField("upload_id", T.LongType()),
        T.StructField("route", T.StringType()),
        T.StructField("original_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]),
    "sheet_rows": T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("cells", T.ArrayType(_CELL)),
    ]),
}

CELL_TYPE = _CELL


def table_path(location: str, name: str) -> str:
    """Where table ``name`` lives under ``location``: a ``name.parquet`` file or folder."""
    return os.path.join(location, f"{name}.parquet")


def read_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Scan one table with its declared schema, so a drifted file fails fast instead of mis-typing."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


class Tables:
    """Lazy access to every table under one folder: ``Tables(spark, path).products``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, name, self.location)


def read_jdbc_table(spark: SparkSession, name: str, url: str, partition_column: str, lower_bound: int,
                    upper_bound: int, num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read table ``name`` from a relational database in ``num_partitions`` parallel range scans
    over an integer key (usually the table's id), then cast to the declared schema so the result
    has the same types as the Parquet tables. The bounds only shape the ranges; rows outside them
    are still read by the first and last partitions."""
    raw = spark.read.jdbc(url, name, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
                          numPartitions=num_partitions, properties=properties or {})
    from pyspark.sql import functions as F
    return raw.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields))
