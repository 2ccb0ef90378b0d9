"""The landed tables, read with explicit schemas.

Each table is a Parquet dataset named ``<name>.parquet`` under a folder of
tables; the folder is always an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layouts of the landed inputs.
SCHEMAS = {
    "order_event_lines": "arrival bigint, landing_date date, source_file string, line_no bigint, line string",
    "customer_master": "customer_id string, region string, segment string, delivery_date date, row_no int",
    "product_master": "product_id string, category string, unit_cost string, delivery_date date, row_no int",
    "order_export": ("order_id string, event_id string, customer_id string, product_id string, "
                     "order_date string, status string, revenue string, quantity string"),
}


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read one landed table from the folder ``tables``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def event_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "order_event_lines")


def customer_master(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "customer_master")


def product_master(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "product_master")


def order_export(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "order_export")
