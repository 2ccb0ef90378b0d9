"""Sales facts: orders enriched with customer and product attributes, cost and profit.

A repeated dimension key multiplies fact rows on purpose, so that the
duplicate-order checks can see it; keys that match nothing keep the order with
nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.money import MONEY, round_money
from shoplake.functions.text import iso_date_prefix

SALES_COLUMNS = ("order_id", "event_id", "order_date", "order_status", "customer_id", "region",
                 "customer_segment", "product_id", "category", "quantity", "revenue", "unit_cost",
                 "total_cost", "estimated_profit")


# What the error of a strict cast begins with.
NOT_A_DATE, NOT_A_COST = "not a date: ", "not a cost: "


def cost_and_profit(quantity: Column, revenue: Column, unit_cost: Column) -> list[Column]:
    cost = quantity * unit_cost
    return [round_money(cost).alias("total_cost"), round_money(revenue - cost).alias("estimated_profit")]


def _strict(value: Column, original: Column, message: str) -> Column:
    """``value``, failing the query where a non-null ``original`` did not convert."""
    return F.when(original.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit(message), original))).otherwise(value)


def gold_sales(silver: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Silver orders left-joined to the current dimensions, values as delivered.

    The order date and the unit cost are cast strictly: text that does not
    convert fails the query rather than becoming null.
    """
    c = customers.select("customer_id", "region", F.col("segment").alias("customer_segment"))
    # A cost is converted once for each product; only one that an order needs can fail.
    p = products.select("product_id", "category", F.col("unit_cost").alias("_cost_text"), F.trim("unit_cost").try_cast(MONEY).alias("_cost"))
    df = silver.join(c, "customer_id", "left").join(p, "product_id", "left")
    order_date = _strict(iso_date_prefix(F.col("event_time")), F.col("event_time"), NOT_A_DATE)
    unit_cost = _strict(F.col("_cost"), F.col("_cost_text"), NOT_A_COST)
    # The filter keeps the check in plans that never use the date.
    df = df.withColumn("order_date", order_date).where(F.col("event_time").isNull() | F.col("order_date").isNotNull())
    df = df.withColumn("unit_cost", unit_cost)
    return df.select("order_id", "event_id", "order_date", F.col("status").alias("order_status"),
                     "customer_id", "region", "customer_segment", "product_id", "category",
                     "quantity", "revenue", "unit_cost",
                     *cost_and_profit(F.col("quantity"), F.col("revenue"), F.col("unit_cost")))


def fct_sales(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Staged orders left-joined to staged customers and products, orphans kept."""
    df = orders.join(customers, "customer_id", "left").join(products, "product_id", "left")
    return df.select("order_id", "event_id", "order_date", "order_status", "customer_id", "region",
                     "customer_segment", "product_id", "category", "quantity", "revenue", "unit_cost",
                     *cost_and_profit(F.col("quantity"), F.col("revenue"), F.col("unit_cost")))
