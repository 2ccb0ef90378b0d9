"""The model build on made-up exported orders."""

from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.operators import marts, quality, staging
from shoplake.operators.enrich import fct_sales
from shoplake.plans.models import MART_NAMES, build_models, run_model_build

ORDER_SCHEMA = ("order_id string, event_id string, customer_id string, product_id string, order_date string, "
                "status string, revenue string, quantity string")

# Made-up export rows, including padded, mixed-case and unparseable values.
ORDERS = [
    ("O1", "E1", "C1", "P1", "2026-01-01", " Completed ", "10.00", "1"),
    ("O2", "E2", "C1", "P1", "2026/01/01", "returned", "1,234.50", "2.0"),
    ("O3", "E3", "C2", "P9", "2026-02-30", "", "abc", "two"),
    ("O3", "E4", None, "P2", None, None, "5.005", " 3"),
    (None, "E5", "c1", "P1", "2026-01-02", "cancelled", "-1.00", "0"),
]


def _inputs(spark):
    orders = spark.createDataFrame(ORDERS, ORDER_SCHEMA)
    customers = spark.createDataFrame([("C1", " North", "Consumer "), ("C2", None, "SMB")],
                                      "customer_id string, region string, segment string")
    products = spark.createDataFrame([("P1", " Home", " 2.50 "), ("P2", "Toys", "n/a")],
                                     "product_id string, category string, unit_cost string")
    return {"stg_orders": staging.stg_orders(orders), "stg_customers": staging.stg_customers(customers),
            "stg_products": staging.stg_products(products)}


def test_staging_casts(spark):
    stg = _inputs(spark)["stg_orders"].collect()
    assert [r["order_status"] for r in stg] == ["completed", "returned", "", None, "cancelled"]
    assert [None if r["revenue"] is None else str(r["revenue"]) for r in stg] == [
        "10.00", None, None, "5.01", "-1.00"]
    assert [r["quantity"] for r in stg] == [1, 2, None, 3, 0]
    assert [None if r["order_date"] is None else r["order_date"].isoformat() for r in stg] == [
        "2026-01-01", "2026-01-01", None, None, "2026-01-02"]


def test_fact_marts_and_tests(spark, scratch):
    models = build_models(_inputs(spark))
    fct = models["fct_sales"].collect()
    assert len(fct) == 5
    first = [r for r in fct if r["event_id"] == "E1"][0]
    assert (first["region"], first["customer_segment"], first["category"]) == ("North", "Consumer", "Home")
    assert (first["total_cost"], first["estimated_profit"]) == (Decimal("2.50"), Decimal("7.50"))
    assert quality.mart_reconciliation(models["fct_sales"], {MART_NAMES[k]: models[k] for k in MART_NAMES}
                                       ).count() == 0
    seg = {r["customer_segment"]: r for r in models["mart_customer_segments"].collect()}
    assert seg["Consumer"]["total_customers"] == 1 and seg[None]["total_customers"] == 1
    results = {r["test_name"]: r["failures"] for r in run_model_build(spark, _inputs(spark), scratch).collect()}
    assert len(results) == 16
    assert results["unique_stg_orders_order_id"] == 1
    assert results["not_null_stg_orders_order_id"] == 1
    assert results["relationships_stg_orders_customer_id"] == 1
    assert results["relationships_stg_orders_product_id"] == 1
    assert results["mart_reconciliation"] == 0


def test_reconciliation_tolerance(spark):
    fact = spark.createDataFrame([(Decimal("10.00"), Decimal("4.00"))],
                                 "revenue decimal(18,2), estimated_profit decimal(18,2)")

    def mart(rev):
        return spark.createDataFrame([(1, Decimal(rev), Decimal("4.00"))],
                                     "total_orders bigint, total_revenue decimal(18,2), estimated_profit decimal(18,2)")
    assert quality.mart_reconciliation(fact, {"m": mart("10.01")}).count() == 0
    assert quality.mart_reconciliation(fact, {"m": mart("10.02")}).count() == 1
    assert quality.mart_reconciliation(fact, {"m": mart("10.01")}, tolerance=None).count() == 1


def test_empty_fact_fails_reconciliation(spark):
    models = build_models({k: v.filter(F.lit(False)) for k, v in _inputs(spark).items()})
    assert quality.mart_reconciliation(models["fct_sales"], {MART_NAMES[k]: models[k] for k in MART_NAMES}
                                       ).count() == 3


def test_marts_on_a_repeated_dimension_key(spark):
    stg = _inputs(spark)
    stg["stg_products"] = stg["stg_products"].unionByName(stg["stg_products"])
    fct = fct_sales(stg["stg_orders"], stg["stg_customers"], stg["stg_products"])
    assert fct.count() == 9
    assert quality.unique_violations(fct, "fct_sales", "order_id").count() == 3
    assert marts.approx_segment_customers(fct).filter("customer_segment is null").first()["approx_customers"] == 1
