"""Type-1 dimensions built from dated deliveries.

Every delivery row carries its ``delivery_date`` and its position ``row_no``
within the file; the latest delivery, then the largest row, wins per key, and
keys left out of later files keep their last row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.keyed import latest_per_key


def upsert_dimension(deliveries: DataFrame, key: str, attributes: list[str],
                     as_of: Column | None = None) -> DataFrame:
    """Latest delivered row per key, optionally limited to deliveries on or before ``as_of``."""
    rows = deliveries if as_of is None else deliveries.filter(F.col("delivery_date") <= as_of)
    cols = [key, *attributes, "delivery_date", "row_no"]
    latest = latest_per_key(rows.select(*cols), key, ["delivery_date", "row_no"])
    return latest.select(key, *attributes, "delivery_date")


def current_customers(customer_master: DataFrame) -> DataFrame:
    """customer_id, region, segment, delivery_date after all deliveries."""
    return upsert_dimension(customer_master, "customer_id", ["region", "segment"])


def current_products(product_master: DataFrame) -> DataFrame:
    """product_id, category, unit_cost (as text), delivery_date after all deliveries."""
    return upsert_dimension(product_master, "product_id", ["category", "unit_cost"])


def first_delivery(deliveries: DataFrame, key: str, alias: str) -> DataFrame:
    """One row per key with the date it was first delivered.

    A key is known to a batch landing on day D exactly when this date is on or
    before D, which is what a type-1 upsert of the deliveries up to D gives.
    """
    return deliveries.groupBy(key).agg(F.min("delivery_date").alias(alias))
