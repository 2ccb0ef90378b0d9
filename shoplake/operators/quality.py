"""Data-quality checks and reconciliation.

Each check is one aggregate over the table it guards, so a check costs one
scan; marker joins bring the dimension keys alongside the fact rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.money import MONEY


def _marker(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(key).distinct().withColumn(flag, F.lit(True))


def warehouse_quality_report(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """unique_order_ids, nonnegative_revenue, valid_customer_fk, valid_product_fk, has_rows.

    A null order id fails uniqueness, a null key fails its foreign-key check,
    and a null revenue passes the sign check.
    """
    df = (fact.select("order_id", "customer_id", "product_id", "revenue")
          .join(_marker(customers, "customer_id", "_c"), "customer_id", "left")
          .join(_marker(products, "product_id", "_p"), "product_id", "left"))
    totals = df.agg(
        F.count("*").alias("_rows"), F.count_distinct("order_id").alias("_ids"),
        F.count_if(F.col("revenue") < 0).alias("_negative"),
        F.count_if(F.col("_c").isNull()).alias("_orphan_c"),
        F.count_if(F.col("_p").isNull()).alias("_orphan_p"))
    return totals.select(
        (F.col("_rows") == F.col("_ids")).alias("unique_order_ids"),
        (F.col("_negative") == 0).alias("nonnegative_revenue"),
        (F.col("_orphan_c") == 0).alias("valid_customer_fk"),
        (F.col("_orphan_p") == 0).alias("valid_product_fk"),
        (F.col("_rows") > 0).alias("has_rows"))


def unique_violations(df: DataFrame, model: str, column: str) -> DataFrame:
    """model, column_name, value, occurrences for non-null values that repeat."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column).count().filter("count > 1")
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), F.col("count").alias("occurrences")))


def null_counts(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """model, column_name, null_rows for every listed column, from one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.stack(F.lit(len(columns)), *[x for c in columns for x in (F.lit(c), F.col(c))])
    return counts.select(stacked.alias("column_name", "null_rows")).select(
        F.lit(model).alias("model"), "column_name", "null_rows")


def relationship_violations(child: DataFrame, model: str, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-null child keys with no equal parent key, with their row counts."""
    keys = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows"))
    parents = parent.select(F.col(field).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return (keys.join(parents, column, "left_anti")
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), "rows"))


def _sum_or_null(df: DataFrame, name: str, orders: str, revenue: str, profit: str) -> DataFrame:
    return df.agg(F.lit(name).alias("mart_name"),
                  F.sum(orders).cast("bigint").alias("total_orders"),
                  F.sum(revenue).alias("total_revenue"),
                  F.sum(profit).alias("total_profit"))


def mart_totals(marts: dict[str, DataFrame]) -> DataFrame:
    """mart_name with the sums of total_orders, total_revenue and estimated_profit of each mart."""
    parts = [_sum_or_null(df, name, "total_orders", "total_revenue", "estimated_profit")
             for name, df in marts.items()]
    return reduce(DataFrame.unionByName, parts)


def fact_totals(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count("*").alias("_orders"), F.sum("revenue").alias("_revenue"),
                    F.sum("estimated_profit").alias("_profit"))


def mart_reconciliation(fact: DataFrame, marts: dict[str, DataFrame], tolerance: str | None = "0.01") -> DataFrame:
    """Marts whose totals disagree with the fact.

    Order totals must match null-safely; revenue and profit may differ by at
    most ``tolerance`` (exactly, when None) and must not be null.
    """
    m = mart_totals(marts).crossJoin(fact_totals(fact))
    if tolerance is None:
        off = (~F.col("total_revenue").eqNullSafe(F.col("_revenue"))
               | ~F.col("total_profit").eqNullSafe(F.col("_profit")))
    else:
        tol = F.lit(tolerance).cast("decimal(4,2)")
        off = ((F.abs(F.col("total_revenue") - F.col("_revenue")) > tol)
               | (F.abs(F.col("total_profit") - F.col("_profit")) > tol))
    bad = (~F.col("total_orders").eqNullSafe(F.col("_orders")) | F.coalesce(off, F.lit(False))
           | F.col("total_revenue").isNull() | F.col("total_profit").isNull())
    return m.filter(bad).select("mart_name", "total_orders",
                                F.col("total_revenue").cast(MONEY).alias("total_revenue"),
                                F.col("total_profit").cast(MONEY).alias("total_profit"))


# Messages of the Gold publication gate, in the order the checks run.
ROW_COUNT_MISMATCH = "Silver-to-Gold row count mismatch"
DUPLICATE_ORDERS = "Duplicate Gold orders: {n}"
MISSING_REFERENCES = "Missing reference data: {n}"
RECONCILIATION_FAILED = "Gold reconciliation failed: {mart}"


def gold_quality_checks(silver: DataFrame, gold: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """rows_conserved, duplicate_orders, missing_references, marts_reconciled in one row."""
    return gold_check_details(silver, gold, marts).select("rows_conserved", "duplicate_orders", "missing_references", "marts_reconciled")


def gold_check_details(silver: DataFrame, gold: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """The checks, the names of marts that are off, and the fact's orders, revenue and profit, in one row."""
    g = gold.agg(
        F.count("*").alias("_rows"), F.count_distinct("order_id").alias("_ids"),
        F.count_if(F.col("region").isNull() | F.col("customer_segment").isNull()
                   | F.col("category").isNull() | F.col("unit_cost").isNull()).alias("missing_references"),
        F.sum("revenue").alias("_revenue"), F.sum("estimated_profit").alias("_profit"))
    s = silver.agg(F.count("*").alias("_silver_rows"))
    off = exact_mismatches(marts, g)
    return (g.crossJoin(s).crossJoin(off).select(
        (F.col("_rows") == F.col("_silver_rows")).alias("rows_conserved"),
        (F.col("_rows") - F.col("_ids")).alias("duplicate_orders"),
        "missing_references",
        (F.size("_bad_names") == 0).alias("marts_reconciled"), F.col("_bad_names").alias("marts_off"),
        F.col("_rows").alias("orders"), F.col("_revenue").cast(MONEY).alias("revenue"), F.col("_profit").cast(MONEY).alias("estimated_profit")))


def exact_mismatches(marts: dict[str, DataFrame], g: DataFrame) -> DataFrame:
    totals = mart_totals(marts).crossJoin(g.select("_rows", "_revenue", "_profit"))
    ok = ((F.col("total_orders") == F.col("_rows")) & (F.col("total_revenue") == F.col("_revenue"))
          & (F.col("total_profit") == F.col("_profit")))
    return totals.agg(F.array_sort(F.collect_list(F.when(~F.coalesce(ok, F.lit(False)), F.col("mart_name")))).alias("_bad_names"))
