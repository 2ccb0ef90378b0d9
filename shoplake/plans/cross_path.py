"""Reports that compare the incremental path with the Silver path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.silver import SilverSplit
from shoplake.plans import medallion
from shoplake.plans import warehouse as wh
from shoplake.plans import warehouse_queries as wq
from shoplake.sources import tables as T


def _both_paths(spark: SparkSession, tables: str) -> tuple[wh.LoadOutcome, SilverSplit]:
    """The load and the Silver split of all landed lines, which are parsed once for both."""
    parsed, masters = medallion.parsed_lines(spark, tables), (T.customer_master(spark, tables), T.product_master(spark, tables))
    return wh.run_batches(parsed, *masters), medallion.split_lines(parsed, *masters)


def path_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """Order ids accepted by exactly one of the two paths."""
    load, split = _both_paths(spark, tables)
    w = wh.fact_rows(load).select("order_id", F.lit(True).alias("in_warehouse"))
    s = split.clean.select("order_id", F.lit(True).alias("in_silver"))
    both = w.join(s, "order_id", "full_outer").select(
        "order_id", F.coalesce("in_warehouse", F.lit(False)).alias("in_warehouse"),
        F.coalesce("in_silver", F.lit(False)).alias("in_silver"))
    return both.filter(F.col("in_warehouse") != F.col("in_silver"))


def reject_reason_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Reject counts per path and reason."""
    load, split = _both_paths(spark, tables)
    q = wq.quarantine_rows(load).select(F.lit("warehouse").alias("path"), "reason")
    s = split.rejected.select(F.lit("silver").alias("path"), "reason")
    return (q.unionByName(s).groupBy("path", "reason").agg(F.count("*").alias("rejects"))
            .orderBy("path", "reason"))
