"""Validation rules as ordered reason expressions.

Each rule list is a chain of ``when`` clauses without ``otherwise``: the first
failing rule names the reason, a number too large for its column among them, and a row that passes every rule gets null.
The member types come from :func:`shoplake.sources.events.parse_events`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.money import MONEY, STATUSES
from shoplake.functions.text import cut_decimal, iso_date_prefix

# Reason strings written to the quarantine and the Silver side output.
MALFORMED = "malformed json"
INVALID = "invalid measure or status"
UNKNOWN_CUSTOMER = "unknown customer"
UNKNOWN_PRODUCT = "unknown product"


def missing_field(name: str) -> str:
    return f"missing field: {name}"


def invalid_type(name: str) -> str:
    return f"invalid type: {name}"


def absent(name: str) -> Column:
    """The member is missing from the object or is JSON null."""
    t = F.col(f"t_{name}")
    return t.isNull() | (t == "null")


def present(name: str) -> Column:
    return ~absent(name)


def warehouse_measure_reason() -> Column:
    """revenue, then quantity, then status; JSON numbers and an exact status are required."""
    revenue = (F.when(absent("revenue"), missing_field("revenue"))
               .when(F.col("t_revenue") != "number", invalid_type("revenue"))
               .when((F.col("n_revenue") < 0) | F.col("v_revenue").isNull(), INVALID))
    quantity = (F.when(absent("quantity"), missing_field("quantity"))
                .when(F.col("t_quantity") != "number", invalid_type("quantity"))
                .when((F.col("n_quantity") <= 0) | ~F.col("whole_quantity") | F.col("v_quantity").isNull(), INVALID))
    status = (F.when(absent("status"), missing_field("status"))
              .when(F.col("t_status") != "string", invalid_type("status"))
              .when(~F.col("status").isin(*STATUSES), INVALID))
    return F.coalesce(revenue, quantity, status)


def reference_reason(customer_known: Column, product_known: Column) -> Column:
    """Customer first, then product: absent or null, else not an exactly equal known key."""
    customer = (F.when(absent("customer_id"), missing_field("customer_id"))
                .when(~F.coalesce(customer_known, F.lit(False)), UNKNOWN_CUSTOMER))
    product = (F.when(absent("product_id"), missing_field("product_id"))
               .when(~F.coalesce(product_known, F.lit(False)), UNKNOWN_PRODUCT))
    return F.coalesce(customer, product)


def order_id_reason() -> Column:
    oid = F.col("order_id")
    return F.when(oid.isNull() | (oid == ""), missing_field("order_id"))


def event_time_reason() -> Column:
    return (F.when(absent("event_time"), missing_field("event_time"))
            .when(iso_date_prefix(F.col("event_time")).isNull(), invalid_type("event_time")))


# Silver accepts a revenue string holding a decimal number, surrounding white space allowed.
SILVER_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*\z"


def silver_revenue() -> Column:
    """Revenue as Silver reads it: a JSON number or a decimal string, as decimal(18,2)."""
    text = F.col("s_revenue")
    from_text = F.when(text.rlike(SILVER_DECIMAL_TEXT), cut_decimal(F.trim(text, F.lit(" \t\r\n"))))
    exact = F.when(F.col("t_revenue") == "number", F.col("d_revenue")).otherwise(from_text)
    return exact


def silver_quantity_value() -> Column:
    """Quantity as Silver reads it: a JSON number or a string of digits, exact."""
    text = F.col("s_quantity")
    from_text = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("decimal(38,10)"))
    return F.when(F.col("t_quantity") == "number", F.col("d_quantity")).otherwise(from_text)


def silver_measure_reason() -> Column:
    revenue = silver_revenue()
    quantity = silver_quantity_value()
    r = (F.when(absent("revenue"), missing_field("revenue"))
         .when(revenue.isNull(), invalid_type("revenue"))
         .when((revenue < 0) | silver_clean_revenue().isNull(), INVALID))
    q = (F.when(absent("quantity"), missing_field("quantity"))
         .when(quantity.isNull(), invalid_type("quantity"))
         .when((F.floor(quantity) < 1) | silver_clean_quantity().isNull(), INVALID))
    return F.coalesce(r, q)


def silver_clean_revenue() -> Column:
    return F.round(silver_revenue(), 2).try_cast(MONEY)


def silver_clean_quantity() -> Column:
    return F.round(silver_quantity_value(), 0).try_cast("int")
