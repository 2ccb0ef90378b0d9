"""Sales marts.

Net marts read the incremental order fact; ``net`` is revenue when completed,
minus revenue when returned and 0 otherwise.  Gross marts read an enriched
sales fact and count every status.  Money is summed exactly as decimals and
rounded once to cents; means and percentages come from
:func:`shoplake.functions.money.rounded_ratio`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.money import COMPLETED, MONEY, RETURNED, mean_money, net_amount, percent, round_money



def _net():
    return net_amount(F.col("status"), F.col("revenue"))


def net_daily_sales(fact: DataFrame) -> DataFrame:
    """order_date, orders, net_revenue, avg_order_value (completed only), returns; by date."""
    completed = F.col("status") == COMPLETED
    per_day = fact.groupBy("order_date").agg(
        F.count("*").alias("orders"),
        F.sum(_net()).alias("_net"),
        F.sum(F.when(completed, F.col("revenue"))).alias("_completed_revenue"),
        F.count_if(completed).alias("_completed"),
        F.count_if(F.col("status") == RETURNED).alias("returns"))
    return per_day.select(
        "order_date", "orders", round_money(F.col("_net")).alias("net_revenue"),
        mean_money(F.col("_completed_revenue"), F.col("_completed")).alias("avg_order_value"),
        "returns").orderBy("order_date")


def daily_partials(fact: DataFrame) -> DataFrame:
    """Per-day partial sums of the net daily report; partials of disjoint fact rows add up."""
    completed = F.col("status") == COMPLETED
    return fact.groupBy("order_date").agg(
        F.count("*").alias("orders"), F.sum(_net()).alias("net"),
        F.sum(F.when(completed, F.col("revenue"))).alias("completed_revenue"),
        F.count_if(completed).alias("completed"),
        F.count_if(F.col("status") == RETURNED).alias("returns"))


def daily_from_partials(parts: DataFrame) -> DataFrame:
    """The net daily report from partial sums of any number of loads."""
    per_day = parts.groupBy("order_date").agg(
        F.sum("orders").alias("orders"), F.sum("net").alias("_net"),
        F.sum("completed_revenue").alias("_completed_revenue"), F.sum("completed").alias("_completed"),
        F.sum("returns").alias("returns"))
    return per_day.select(
        "order_date", F.col("orders").cast("bigint").alias("orders"),
        round_money(F.col("_net")).alias("net_revenue"),
        mean_money(F.col("_completed_revenue"), F.col("_completed")).alias("avg_order_value"),
        F.col("returns").cast("bigint").alias("returns")).orderBy("order_date")


def net_category_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """category, orders, net_revenue, return_rate_pct over facts with a product row; by net revenue."""
    joined = fact.join(products.select("product_id", "category"), "product_id", "inner")
    per = joined.groupBy("category").agg(
        F.count("*").alias("orders"), F.sum(_net()).alias("_net"),
        F.count_if(F.col("status") == RETURNED).alias("_returned"))
    return (per.select("category", "orders", round_money(F.col("_net")).alias("net_revenue"),
                       percent(F.col("_returned"), F.col("orders")).alias("return_rate_pct"))
            .orderBy(F.desc("net_revenue"), "category"))


def net_customer_segments(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """segment, region, active_customers, net_revenue, revenue_per_customer; by net revenue.

    Net revenue is first summed per customer (a partial aggregate, so one very
    large customer does not load a single task), then per segment and region.
    """
    joined = fact.join(customers.select("customer_id", "segment", "region"), "customer_id", "inner")
    per_customer = joined.groupBy("segment", "region", "customer_id").agg(F.sum(_net()).alias("_net"))
    per = per_customer.groupBy("segment", "region").agg(
        F.count("*").alias("active_customers"), F.sum("_net").alias("_net"))
    return (per.select("segment", "region", "active_customers",
                       round_money(F.col("_net")).alias("net_revenue"),
                       mean_money(F.col("_net"), F.col("active_customers")).alias("revenue_per_customer"))
            .orderBy(F.desc("net_revenue"), "segment", "region"))


def net_monthly_growth(fact: DataFrame) -> DataFrame:
    """month, net_revenue, mom_growth_pct against the latest earlier month with rows."""
    monthly = fact.groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.sum(_net()).alias("_net"))
    # One row per month, so an unpartitioned window is small.
    prev = F.lag("_net").over(Window.orderBy("month"))
    return (monthly.withColumn("_prev", prev)
            .select("month", round_money(F.col("_net")).alias("net_revenue"),
                    percent(F.col("_net") - F.col("_prev"), F.col("_prev")).alias("mom_growth_pct"))
            .orderBy("month"))


def late_arrival_profile(fact: DataFrame) -> DataFrame:
    """days_late (landing day minus order date), orders, net_revenue; by days_late."""
    days = F.datediff("landing_date", "order_date").cast("int")
    per = fact.groupBy(days.alias("days_late")).agg(F.count("*").alias("orders"), F.sum(_net()).alias("_net"))
    return per.select("days_late", "orders", round_money(F.col("_net")).alias("net_revenue")).orderBy("days_late")


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-order cohort month that orders in each later month."""
    month_index = F.year("order_date") * 12 + F.month("order_date") - 1
    active = fact.select("customer_id", month_index.alias("_m")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("_m").alias("_c"))
    sizes = cohorts.groupBy("_c").agg(F.count("*").alias("cohort_size"))
    counts = (active.join(cohorts, "customer_id").groupBy("_c", "_m")
              .agg(F.count("*").alias("customers")))
    label = F.format_string("%04d-%02d", F.floor(F.col("_c") / 12).cast("int"), (F.col("_c") % 12 + 1).cast("int"))
    return (counts.join(sizes, "_c")
            .select(label.alias("cohort_month"), (F.col("_m") - F.col("_c")).cast("int").alias("months_since"),
                    "cohort_size", "customers",
                    percent(F.col("customers"), F.col("cohort_size")).alias("retention_pct"))
            .orderBy("cohort_month", "months_since"))


# ------------------------------------------------------------- gross marts

def _gross(fact: DataFrame, key: str) -> DataFrame:
    return fact.groupBy(key).agg(
        F.count("*").alias("total_orders"),
        round_money(F.sum("revenue")).alias("total_revenue"),
        round_money(F.sum("estimated_profit")).alias("estimated_profit"))


def gold_daily_sales(gold: DataFrame) -> DataFrame:
    return _gross(gold, "order_date").orderBy(F.asc_nulls_last("order_date"))


def gold_category_performance(gold: DataFrame) -> DataFrame:
    return _gross(gold, "category").orderBy(F.desc("total_revenue"), F.asc_nulls_last("category"))


def gold_customer_segments(gold: DataFrame) -> DataFrame:
    return _gross(gold, "customer_segment").orderBy(F.desc("total_revenue"), F.asc_nulls_last("customer_segment"))


def mart_daily_sales(fct: DataFrame) -> DataFrame:
    """order_date with orders, units, revenue, cost, profit and mean order value, all statuses."""
    return fct.groupBy("order_date").agg(
        F.count("*").alias("total_orders"),
        F.sum("quantity").alias("total_units_sold"),
        round_money(F.sum("revenue")).alias("total_revenue"),
        round_money(F.sum("total_cost")).alias("total_cost"),
        round_money(F.sum("estimated_profit")).alias("estimated_profit"),
        mean_money(F.sum("revenue"), F.count("revenue")).alias("average_order_value"))


def mart_category_performance(fct: DataFrame) -> DataFrame:
    """category with orders, units, revenue, cost, profit and profit margin percent."""
    return fct.groupBy("category").agg(
        F.count("*").alias("total_orders"),
        F.sum("quantity").alias("units_sold"),
        round_money(F.sum("revenue")).alias("total_revenue"),
        round_money(F.sum("total_cost")).alias("total_cost"),
        round_money(F.sum("estimated_profit")).alias("estimated_profit"),
        percent(F.sum("estimated_profit"), F.sum("revenue")).alias("estimated_profit_margin_pct"))


def mart_customer_segments(fct: DataFrame) -> DataFrame:
    """customer_segment with exact distinct customers, orders, units, revenue, profit and means."""
    customers = F.count_distinct("customer_id")
    return fct.groupBy("customer_segment").agg(
        customers.alias("total_customers"),
        F.count("*").alias("total_orders"),
        F.sum("quantity").alias("total_units_sold"),
        round_money(F.sum("revenue")).alias("total_revenue"),
        round_money(F.sum("estimated_profit")).alias("estimated_profit"),
        mean_money(F.sum("revenue"), F.count("revenue")).alias("average_order_value"),
        mean_money(F.sum("revenue"), customers).alias("revenue_per_customer"))


def approx_segment_customers(fct: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """customer_segment, total_orders, approx_customers from a HyperLogLog++ sketch."""
    return fct.groupBy("customer_segment").agg(
        F.count("*").alias("total_orders"),
        F.approx_count_distinct("customer_id", rsd=relative_error).alias("approx_customers"))


CUBE_DIMENSIONS = ("month", "region", "customer_segment", "category")


def sales_cube(fct: DataFrame) -> DataFrame:
    """Sales, profit and distinct customers for every combination of month, region, segment and category.

    ``grouped_by`` names the dimensions of a row; the others are null there and mean
    all.  A null in a named dimension means unknown.  Rows are added up by customer
    before they are multiplied by the 16 groupings.
    """
    measures = {"total_orders": "orders", "total_units_sold": "units", "total_revenue": "revenue", "estimated_profit": "profit"}
    dealt = fct.withColumn("month", F.date_format("order_date", "yyyy-MM")).groupBy(*CUBE_DIMENSIONS, "customer_id").agg(
        F.count("*").alias("orders"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"), F.sum("estimated_profit").alias("profit"))
    named = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in CUBE_DIMENSIONS])
    rows = dealt.cube(*CUBE_DIMENSIONS).agg(named.alias("grouped_by"), F.count_distinct("customer_id").alias("total_customers"),
                                            *[F.sum(c).alias(name) for name, c in measures.items()])
    return rows.select("grouped_by", *CUBE_DIMENSIONS, "total_orders", "total_customers", "total_units_sold",
                       F.col("total_revenue").cast(MONEY).alias("total_revenue"), F.col("estimated_profit").cast(MONEY).alias("estimated_profit"))
