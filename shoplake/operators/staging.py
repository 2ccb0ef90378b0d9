"""Staged views of the model build: ids as text, text trimmed, casts that give null on failure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import plain_decimal, plain_whole_number, written_date


def stg_customers(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", F.trim("region").alias("region"),
                            F.trim("segment").alias("customer_segment"))


def stg_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", F.trim("category").alias("category"),
                           plain_decimal(F.col("unit_cost")).alias("unit_cost"))


def stg_orders(orders: DataFrame) -> DataFrame:
    """Every exported order row, none dropped, with typed date, status, revenue and quantity."""
    return orders.select(
        "order_id", "event_id", "customer_id", "product_id",
        written_date(F.col("order_date")).alias("order_date"),
        F.lower(F.trim("status")).alias("order_status"),
        plain_decimal(F.col("revenue")).alias("revenue"),
        plain_whole_number(F.col("quantity")).alias("quantity"))
