"""The model build: staged views, the sales fact, three marts and sixteen data tests.

Inputs are the order export and the current customer and product
dimensions.  Staged models are exposed as temporary views, the fact and the
marts are written as tables, and every test runs even after another fails.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import marts, quality, staging
from shoplake.operators.dimensions import current_customers, current_products
from shoplake.operators.enrich import fct_sales as _fct_sales
from shoplake.session import work_folder
from shoplake.sources import tables as T

# Keys declared unique, as (model, column).
UNIQUE_KEYS = (("stg_orders", "order_id"), ("stg_customers", "customer_id"),
               ("stg_products", "product_id"), ("fct_sales", "order_id"))
# Columns declared not null, as (model, column).
NOT_NULL = (("stg_orders", "order_id"), ("stg_orders", "customer_id"), ("stg_orders", "product_id"),
            ("stg_orders", "order_date"), ("stg_orders", "revenue"), ("stg_orders", "quantity"),
            ("stg_customers", "customer_id"), ("stg_products", "product_id"), ("fct_sales", "order_id"))
# Declared relationships, as (child model, column, parent model, field).
RELATIONSHIPS = (("stg_orders", "customer_id", "stg_customers", "customer_id"),
                 ("stg_orders", "product_id", "stg_products", "product_id"))
# Names the reconciliation gives each mart.
MART_NAMES = {"mart_daily_sales": "daily_sales", "mart_category_performance": "category_performance",
              "mart_customer_segments": "customer_segments"}


def staged(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return {
        "stg_orders": staging.stg_orders(T.order_export(spark, tables)),
        "stg_customers": staging.stg_customers(current_customers(T.customer_master(spark, tables))),
        "stg_products": staging.stg_products(current_products(T.product_master(spark, tables))),
    }


def build_models(stg: dict[str, DataFrame]) -> dict[str, DataFrame]:
    fct = _fct_sales(stg["stg_orders"], stg["stg_customers"], stg["stg_products"])
    return {**stg, "fct_sales": fct,
            "mart_daily_sales": marts.mart_daily_sales(fct),
            "mart_category_performance": marts.mart_category_performance(fct),
            "mart_customer_segments": marts.mart_customer_segments(fct)}


def _models(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return build_models(staged(spark, tables))


def stg_customers(spark: SparkSession, tables: str) -> DataFrame:
    return staged(spark, tables)["stg_customers"]


def stg_products(spark: SparkSession, tables: str) -> DataFrame:
    return staged(spark, tables)["stg_products"]


def stg_orders(spark: SparkSession, tables: str) -> DataFrame:
    return staged(spark, tables)["stg_orders"]


def fct_sales(spark: SparkSession, tables: str) -> DataFrame:
    return _models(spark, tables)["fct_sales"]


def mart_daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    return _models(spark, tables)["mart_daily_sales"]


def mart_category_performance(spark: SparkSession, tables: str) -> DataFrame:
    return _models(spark, tables)["mart_category_performance"]


def mart_customer_segments(spark: SparkSession, tables: str) -> DataFrame:
    return _models(spark, tables)["mart_customer_segments"]


def approx_segment_customers(spark: SparkSession, tables: str) -> DataFrame:
    return marts.approx_segment_customers(fct_sales(spark, tables))


def dashboard_sales_cube(spark: SparkSession, tables: str) -> DataFrame:
    return marts.sales_cube(fct_sales(spark, tables))


def reconcile(models: dict[str, DataFrame]) -> DataFrame:
    return quality.mart_reconciliation(models["fct_sales"], {MART_NAMES[k]: models[k] for k in MART_NAMES})


def mart_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    return reconcile(_models(spark, tables))


def unique_rows(models: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [quality.unique_violations(models[m], m, c) for m, c in UNIQUE_KEYS])


def not_null_rows(models: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for model in dict.fromkeys(m for m, _ in NOT_NULL):
        cols = [c for m, c in NOT_NULL if m == model]
        parts.append(quality.null_counts(models[model], model, cols))
    return reduce(DataFrame.unionByName, parts)


def relationship_rows(models: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        quality.relationship_violations(models[c], c, col, models[p], f) for c, col, p, f in RELATIONSHIPS])


def unique_violations(spark: SparkSession, tables: str) -> DataFrame:
    return unique_rows(_models(spark, tables))


def not_null_violations(spark: SparkSession, tables: str) -> DataFrame:
    return not_null_rows(_models(spark, tables)).filter("null_rows > 0")


def relationship_violations(spark: SparkSession, tables: str) -> DataFrame:
    return relationship_rows(_models(spark, tables))


def test_results(models: dict[str, DataFrame]) -> DataFrame:
    """One row per declared test: test_name, failures, passed."""
    unique = unique_rows(models).groupBy("model", "column_name").count()
    unique = (_declared(models, UNIQUE_KEYS).join(unique, ["model", "column_name"], "left")
              .select(F.concat_ws("_", F.lit("unique"), "model", "column_name").alias("test_name"),
                      F.coalesce("count", F.lit(0)).cast("bigint").alias("failures")))
    nulls = not_null_rows(models).select(
        F.concat_ws("_", F.lit("not_null"), "model", "column_name").alias("test_name"),
        F.col("null_rows").cast("bigint").alias("failures"))
    rel = relationship_rows(models).groupBy("model", "column_name").agg(F.sum("rows").alias("n"))
    decl = _declared(models, tuple((c, col) for c, col, _, _ in RELATIONSHIPS))
    rel = decl.join(rel, ["model", "column_name"], "left").select(
        F.concat_ws("_", F.lit("relationships"), "model", "column_name").alias("test_name"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("failures"))
    recon = reconcile(models).agg(F.count("*").alias("failures")).select(
        F.lit("mart_reconciliation").alias("test_name"), "failures")
    tests = unique.unionByName(nulls).unionByName(rel).unionByName(recon)
    return tests.withColumn("passed", F.col("failures") == 0)


def _declared(models: dict[str, DataFrame], pairs) -> DataFrame:
    spark = next(iter(models.values())).sparkSession
    return spark.createDataFrame(list(pairs), "model string, column_name string")


def run_model_build(spark: SparkSession, stg_inputs: dict[str, DataFrame], root: str) -> DataFrame:
    """Expose staged views, write the fact and marts as tables under ``root``, run the tests."""
    database = f"model_build_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    models = {}
    for name in ("stg_orders", "stg_customers", "stg_products"):
        stg_inputs[name].createOrReplaceTempView(name)
        models[name] = spark.table(name)
    built = build_models(models)
    for name in ("fct_sales", "mart_daily_sales", "mart_category_performance", "mart_customer_segments"):
        built[name].write.mode("overwrite").saveAsTable(f"{database}.{name}")
        models[name] = spark.table(f"{database}.{name}")
    return test_results(models)


def model_build(spark: SparkSession, tables: str) -> DataFrame:
    return run_model_build(spark, staged(spark, tables), work_folder(spark, "model-build"))
