"""Values that change between deliveries: versions, and what was in force on a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.money import MONEY, net_amount, round_money
from shoplake.functions.text import plain_decimal
from shoplake.operators.keyed import latest_per_key


def versions(deliveries: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """key, valid_from, valid_to and attributes of every version of a key.

    Within a delivery the last row of a key counts.  A version begins where an
    attribute differs from the key's delivery before, outer spaces and case apart; it
    has the values of its last delivery.  Deliveries without the key change nothing.
    """
    rows = latest_per_key(deliveries.select(key, "delivery_date", "row_no", *attributes), [key, "delivery_date"], ["row_no"])
    by_date = Window.partitionBy(key).orderBy("delivery_date")  # a key has one row for each delivery at most
    plain = F.struct(*[F.lower(F.trim(a)).alias(a) for a in attributes])
    changed = F.lag(plain).over(by_date).isNull() | ~plain.eqNullSafe(F.lag(plain).over(by_date))
    numbered = rows.withColumn("_changed", changed.cast("int")).withColumn("_version", F.sum("_changed").over(by_date))
    last = F.max_by(F.struct(*attributes), "delivery_date")
    found = numbered.groupBy(key, "_version").agg(F.min("delivery_date").alias("valid_from"), last.alias("_last"))
    until = F.date_sub(F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")), 1)
    return found.select(key, "valid_from", until.alias("valid_to"), *[F.trim(f"_last.{a}").alias(a) for a in attributes])


def sales_by_version(fact: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """The versions with the orders and net revenue of the days they were valid.

    Orders from before a key's first version belong to that version.  Orders are
    added up by key and day first, so that a key with many orders is joined as a few rows.
    """
    daily = fact.groupBy(F.col(key).alias("_key"), "order_date").agg(
        F.count("*").alias("_orders"), F.sum(net_amount(F.col("status"), F.col("revenue"))).alias("_net"))
    first = F.lag("valid_from").over(Window.partitionBy(key).orderBy("valid_from")).isNull()
    during = ((F.col(key) == F.col("_key")) & (F.col("_first") | (F.col("order_date") >= F.col("valid_from")))
              & (F.col("valid_to").isNull() | (F.col("order_date") <= F.col("valid_to"))))
    return (found.withColumn("_first", first).join(daily, during, "left").groupBy(*found.columns)
            .agg(F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders"),
                 round_money(F.coalesce(F.sum("_net"), F.lit(0).cast(MONEY))).alias("net_revenue")))


def cost_history(product_master: DataFrame) -> DataFrame:
    """product_id and costs: the costs that can be read, as an array of (delivery_date, cost) by date."""
    usable = (product_master.select("product_id", "delivery_date", "row_no", plain_decimal(F.col("unit_cost")).alias("cost"))
              .filter("cost is not null"))
    per_delivery = latest_per_key(usable, ["product_id", "delivery_date"], ["row_no"])
    return per_delivery.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct("delivery_date", "cost"))).alias("costs"))


def cost_on(costs: Column, day: Column) -> Column:
    """The latest cost delivered on or before ``day``, or the earliest if there is none."""
    return F.coalesce(F.try_element_at(F.filter(costs, lambda c: c["delivery_date"] <= day), F.lit(-1)), F.get(costs, F.lit(0)))["cost"]


def profit_at_order_cost(fact: DataFrame, product_master: DataFrame, products: DataFrame) -> DataFrame:
    """Profit by month and category, at the cost when each order was placed and at the latest cost.

    ``products`` gives each product_id its category.  Orders of products without a
    cost count in orders and revenue only.  The fact is shuffled once, as sums by
    product and day; costs and categories join those.
    """
    daily = fact.groupBy("product_id", "order_date").agg(
        F.count("*").alias("orders"), F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"))
    priced = daily.join(cost_history(product_master), "product_id", "left").join(products.select("product_id", "category"), "product_id", "left")
    quantity = F.col("quantity").cast("decimal(18,0)")
    priced = (priced.withColumn("at_order", quantity * cost_on(F.col("costs"), F.col("order_date")))
              .withColumn("latest", quantity * F.try_element_at("costs", F.lit(-1))["cost"]))
    total = lambda c: F.sum(c).cast(MONEY)
    return priced.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"), "category").agg(
        F.sum("orders").alias("orders"), total("revenue").alias("revenue"), total("at_order").alias("cost_at_order"),
        total("latest").alias("cost_latest"), total(F.col("revenue") - F.col("at_order")).alias("profit_at_order"),
        total(F.col("revenue") - F.col("latest")).alias("profit_latest"))
