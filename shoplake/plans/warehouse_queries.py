"""Reports of the incremental warehouse path, each a function of (spark, tables folder).

These compute the load for every landed file at once (see
:mod:`shoplake.plans.warehouse`) without writing; the writing job that keeps
the tables between runs is :mod:`shoplake.plans.incremental`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.rules import present, reference_reason, warehouse_measure_reason
from shoplake.operators import affinity, forecast, history, marts
from shoplake.operators.dimensions import current_customers as _current_customers
from shoplake.operators.dimensions import current_products as _current_products
from shoplake.operators.dimensions import first_delivery
from shoplake.operators.keyed import spread
from shoplake.operators.quality import warehouse_quality_report as _quality
from shoplake.operators.staging import stg_products
from shoplake.plans import warehouse as wh
from shoplake.session import stored, work_folder
from shoplake.sources import lake
from shoplake.sources import tables as T
from shoplake.sources.events import event_scan_strict as _strict
from shoplake.sources.events import event_scan_tolerant as _tolerant
from shoplake.sources.events import parse_events


def _load(spark: SparkSession, tables: str) -> wh.LoadOutcome:
    return wh.run_batches(T.event_lines(spark, tables), T.customer_master(spark, tables),
                          T.product_master(spark, tables))


def _fact(spark: SparkSession, tables: str) -> DataFrame:
    return wh.fact_rows(_load(spark, tables))


def event_scan_tolerant(spark: SparkSession, tables: str) -> DataFrame:
    return _tolerant(spread(T.event_lines(spark, tables), "arrival"))


def event_scan_strict(spark: SparkSession, tables: str) -> DataFrame:
    return _strict(spread(T.event_lines(spark, tables), "arrival"))


def current_customers(spark: SparkSession, tables: str) -> DataFrame:
    return _current_customers(T.customer_master(spark, tables))


def current_products(spark: SparkSession, tables: str) -> DataFrame:
    return _current_products(T.product_master(spark, tables))


def event_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Duplicate marking of the load over the whole input, as if every batch commits."""
    parsed = parse_events(spread(T.event_lines(spark, tables), "arrival")).filter(F.col("t_event_id") == "string")
    # Both sides of the join below read the ids, so the lines are parsed once for them.
    ids = stored(parsed.select("arrival", "event_id", present("ingested_at").alias("keeps")), "event-ids")
    repeated = (ids.groupBy("event_id").agg(F.count("*").alias("_n"),
                                            F.min(F.when(F.col("keeps"), F.col("arrival"))).alias("_kept"))
                .filter("_n > 1").drop("_n").withColumn("_shared", F.lit(True)))
    df = ids.join(repeated, "event_id", "left")
    kept = F.when(F.col("_shared"), F.col("_kept")).when(F.col("keeps"), F.col("arrival"))
    df = df.withColumn("kept_arrival", kept)
    return df.select("arrival", "event_id", "kept_arrival",
                     F.coalesce(F.col("kept_arrival") < F.col("arrival"), F.lit(False)).alias("is_duplicate"))


def measure_rejects(spark: SparkSession, tables: str) -> DataFrame:
    parsed = parse_events(spread(T.event_lines(spark, tables), "arrival")).filter("parsed")
    return parsed.select("arrival", "event_id", warehouse_measure_reason().alias("reason"))


def reference_rejects(spark: SparkSession, tables: str) -> DataFrame:
    parsed = parse_events(spread(T.event_lines(spark, tables), "arrival")).filter("parsed")
    df = (parsed.join(first_delivery(T.customer_master(spark, tables), "customer_id", "_cs"), "customer_id", "left")
                .join(first_delivery(T.product_master(spark, tables), "product_id", "_ps"), "product_id", "left"))
    reason = reference_reason(F.col("_cs") <= F.col("landing_date"), F.col("_ps") <= F.col("landing_date"))
    return df.select("arrival", "customer_id", "product_id", reason.alias("reason"))


def order_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return _load(spark, tables).conflicts.select("arrival", "source_file", "order_id", "event_id", "conflict")


def warehouse_ingest_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Per-batch outcome of the load, computed without writing."""
    return _load(spark, tables).batches.orderBy("batch_start").select(*wh.BATCH_COLUMNS)


def warehouse_fact_orders(spark: SparkSession, tables: str) -> DataFrame:
    return _fact(spark, tables).select(*wh.FACT_COLUMNS)


def warehouse_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    return quarantine_rows(_load(spark, tables))


def quarantine_rows(load: wh.LoadOutcome) -> DataFrame:
    rejects = wh.reject_rows(load)
    return wh.quarantine_view(rejects.select("event_id", "reason", "payload", "arrival")).select(
        "event_id", "reason", "payload")


def warehouse_raw_events(spark: SparkSession, tables: str) -> DataFrame:
    return wh.archive_rows(_load(spark, tables)).select("event_id", "payload", "ingested_at")


def warehouse_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """The summary, also written as one JSON record."""
    summary = stored(run_summary(_load(spark, tables).batches), "run-summary")
    lake.export_record(summary, work_folder(spark, "run-summary-json"))
    return summary


def run_summary(batches: DataFrame) -> DataFrame:
    """Totals over committed batches, failed batches and their lines, and the final fact size."""
    done = F.col("committed")
    return batches.agg(
        F.sum(F.when(done, F.col("received"))).alias("received"),
        F.sum("inserted").alias("inserted"),
        F.sum("duplicates").alias("duplicates"),
        F.sum("rejected").alias("rejected"),
        F.count_if(~done).alias("failed_batches"),
        F.coalesce(F.sum(F.when(~done, F.col("received"))), F.lit(0)).cast("bigint").alias("failed_lines"),
        F.max("fact_orders").alias("fact_orders")).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("received", "inserted", "duplicates", "rejected", "failed_batches", "failed_lines",
                    "fact_orders")])


def _reported(report: DataFrame, name: str, order: list) -> DataFrame:
    """The report, computed once, and written as a CSV file with a header beside it."""
    report = stored(report, name)
    lake.export_report(report, work_folder(report.sparkSession, f"{name}-csv"), order)
    return report


def net_daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    return _reported(marts.net_daily_sales(_fact(spark, tables)), "net-daily-sales", ["order_date"])


def net_category_performance(spark: SparkSession, tables: str) -> DataFrame:
    return _reported(marts.net_category_performance(_fact(spark, tables), current_products(spark, tables)), "net-category-performance", [F.desc("net_revenue"), "category"])


def net_customer_segments(spark: SparkSession, tables: str) -> DataFrame:
    return _reported(marts.net_customer_segments(_fact(spark, tables), current_customers(spark, tables)), "net-customer-segments", [F.desc("net_revenue"), "segment", "region"])


def net_monthly_growth(spark: SparkSession, tables: str) -> DataFrame:
    return _reported(marts.net_monthly_growth(_fact(spark, tables)), "net-monthly-growth", ["month"])


def late_arrival_profile(spark: SparkSession, tables: str) -> DataFrame:
    return marts.late_arrival_profile(_fact(spark, tables))


def cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    return marts.cohort_retention(_fact(spark, tables))


def customer_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of a customer's region and segment, with the sales made under it."""
    found = history.versions(T.customer_master(spark, tables), "customer_id", ["region", "segment"])
    return history.sales_by_version(_fact(spark, tables), found, "customer_id")


def profit_at_order_cost(spark: SparkSession, tables: str) -> DataFrame:
    """Profit by month and category at the cost of the order's day, beside the latest cost."""
    return history.profit_at_order_cost(_fact(spark, tables), T.product_master(spark, tables), stg_products(current_products(spark, tables)))


def product_affinity(spark: SparkSession, tables: str) -> DataFrame:
    """The ten products most often bought by the same customers, for each product."""
    return affinity.product_affinity(_fact(spark, tables))


def demand_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly units of every current product, beside the forecast made three weeks before."""
    sold = stored(forecast.weekly_units(_fact(spark, tables)), "weekly-units")
    return forecast.demand_forecast(sold, current_products(spark, tables))


def warehouse_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    report = _quality(_fact(spark, tables), current_customers(spark, tables), current_products(spark, tables))
    return export_quality(report, work_folder(spark, "quality-report-json"))


class QualityCheckFailed(RuntimeError):
    """A data check of the warehouse is false; the message names it."""


def export_quality(report: DataFrame, path: str) -> DataFrame:
    """Write the one-row report as a JSON record; then fail if any check is false."""
    report = stored(report, "quality-report")
    lake.export_record(report, path)
    if failed := [check for check, passed in report.first().asDict().items() if not passed]:
        raise QualityCheckFailed(", ".join(failed))
    return report


def unretried_reference_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined unknown-key rejects whose key was delivered later; the load never retries them."""
    q = wh.quarantine_view(wh.reject_rows(_load(spark, tables)).select(
        "event_id", "reason", "payload", "arrival"))
    return unretried_from_quarantine(q, T.customer_master(spark, tables), T.product_master(spark, tables))


def unretried_from_quarantine(quarantine: DataFrame, customer_master: DataFrame,
                              product_master: DataFrame) -> DataFrame:
    obj = F.try_parse_json(F.col("payload"))
    q = (quarantine.filter(F.col("reason").isin("unknown customer", "unknown product"))
         .withColumn("missing_key", F.when(F.col("reason") == "unknown customer",
                                           F.try_variant_get(obj, "$.customer_id", "string"))
                     .otherwise(F.try_variant_get(obj, "$.product_id", "string"))))
    firsts = (first_delivery(customer_master, "customer_id", "delivered_on")
              .select(F.col("customer_id").alias("missing_key"), "delivered_on", F.lit("unknown customer").alias("reason"))
              .unionByName(first_delivery(product_master, "product_id", "delivered_on")
                           .select(F.col("product_id").alias("missing_key"), "delivered_on",
                                   F.lit("unknown product").alias("reason"))))
    return q.join(firsts, ["reason", "missing_key"]).select("event_id", "reason", "missing_key", "delivered_on")


def event_corrections_dropped(spark: SparkSession, tables: str) -> DataFrame:
    """Duplicate lines whose JSON object differs from the kept line's, with the changed member names."""
    # Stored, the duplicates have a known size, so few of them pick their lines without moving all others.
    dups = stored(event_duplicates(spark, tables).filter("is_duplicate"), "duplicates")
    lines = T.event_lines(spark, tables).select("arrival", "line")
    pairs = (lines.join(dups, "arrival")
             .join(lines.select(F.col("arrival").alias("kept_arrival"), F.col("line").alias("kept_line")),
                   "kept_arrival"))
    members = lambda line: F.variant_get(F.parse_json(F.col(line)), "$", "map<string,variant>")
    # The one-element array has both objects parsed once for a pair, not once for each use.
    pairs = pairs.select("arrival", "event_id", "kept_arrival", F.explode(F.array(F.struct(
        members("line").alias("a"), members("kept_line").alias("b")))).alias("_o")).select("*", F.col("_o.a").alias("_a"), F.col("_o.b").alias("_b"))
    keys = F.array_union(F.map_keys("_a"), F.map_keys("_b"))

    def differs(k):
        x, y = F.element_at(F.col("_a"), k), F.element_at(F.col("_b"), k)
        both_numbers = (F.schema_of_variant(x).rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)")
                        & F.schema_of_variant(y).rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"))
        same_number = F.try_variant_get(x, "$", "decimal(38,10)") == F.try_variant_get(y, "$", "decimal(38,10)")
        same = F.when(x.isNull() | y.isNull(), F.lit(False)).when(
            both_numbers, F.coalesce(same_number, F.to_json(x) == F.to_json(y))).otherwise(
            F.to_json(x) == F.to_json(y))
        return ~same

    changed = F.array_sort(F.filter(keys, differs))
    return (pairs.withColumn("changed_fields", changed).filter(F.size("changed_fields") > 0)
            .select("arrival", "event_id", "kept_arrival", "changed_fields"))
