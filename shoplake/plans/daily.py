"""The order fact by order date: daily refresh after each load, and corrections of loaded orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.money import MONEY, net_amount
from shoplake.operators.keyed import latest_per_key
from shoplake.plans import warehouse as wh
from shoplake.session import stored, work_folder
from shoplake.sources import tables as T
from shoplake.sources.partitioned import PartitionedTable

FACT_SCHEMA = "order_id string, event_id string, customer_id string, product_id string, order_date date, status string, revenue decimal(18,2), quantity int"
LOG_SCHEMA = "source_file string, order_date date, batch_start bigint, orders_added bigint, orders bigint, net_revenue decimal(18,2), previous_net_revenue decimal(18,2)"


def _net(prefix: str = ""):
    return net_amount(F.col(f"{prefix}status"), F.col(f"{prefix}revenue"))


class DailySales:
    """The order fact by order date, and a log of how each batch changed the days it touched."""

    def __init__(self, spark: SparkSession, root: str):
        self.fact = PartitionedTable(spark, f"{root}/fact", FACT_SCHEMA, "order_date")
        self.log = PartitionedTable(spark, f"{root}/log", LOG_SCHEMA, "order_date")

    def refresh(self, load: wh.LoadOutcome) -> DataFrame:
        """Add a load's accepted orders; returns the log rows of its batches.

        Only the days that the load touches are read and written.  A load that was
        refreshed before, or partly so, adds nothing twice.
        """
        orders = stored(wh.fact_rows(load, "source_file"), "accepted-orders")
        days = stored(orders.select("order_date").distinct(), "touched-days")
        before = self.fact.read(days)
        new = orders.join(before.select("event_id"), "event_id", "left_anti")
        self.fact.replace(before.unionByName(new.select(*wh.FACT_COLUMNS)), days)

        logged = self.log.read(days)
        batches = (orders.groupBy("source_file", "order_date").agg(F.min("arrival").alias("batch_start"), F.count("*").alias("orders_added"), F.sum(_net()).alias("_net"))
                   .join(logged.select("source_file", "order_date"), ["source_file", "order_date"], "left_anti"))
        last = logged.groupBy("order_date").agg(F.max_by(F.struct("orders", "net_revenue"), "batch_start").alias("_last"))
        so_far = Window.partitionBy("order_date").orderBy("batch_start").rowsBetween(Window.unboundedPreceding, 0)  # a day's batches are few
        total = lambda column, known: F.sum(column).over(so_far) + F.coalesce(f"_last.{known}", F.lit(0))
        rows = (batches.join(last, "order_date", "left").withColumn("orders", total("orders_added", "orders"))
                .withColumn("net_revenue", total("_net", "net_revenue").cast(MONEY)))
        earlier = F.lag("net_revenue").over(Window.partitionBy("order_date").orderBy("batch_start"))
        rows = stored(rows.withColumn("previous_net_revenue", F.coalesce(earlier, F.col("_last.net_revenue"))).select(*self.log.columns), "daily-log")
        self.log.replace(logged.unionByName(rows), days)
        return rows.drop("batch_start")


def corrections(load: wh.LoadOutcome, fact: DataFrame, closings: Column | None = None) -> DataFrame:
    """The re-sent lines that correct an archived event, with the event's row of ``fact`` as ``old_`` columns.

    An event's correction is its last valid line after the archived one, also if its
    batch did not commit.  It does not apply when another event holds its order id,
    in the fact or by an earlier correction.

    ``closings`` gives each line an array of later days.  Each such day, ``closing``, then
    has its own corrections: those that the lines landed by then make.
    """
    kept = F.col("committed") & F.col("archived")
    # The few valid lines that are not archived themselves look for their event's archived line.
    # Once stored, they are known to be few, and pick their rows from the archive and the fact where these are read.
    late = stored(load.lines.filter(F.col("acceptable") & ~kept), "late-lines")
    wanted = lambda rows, by, key: rows.join(by.select(key), key, "left_semi")
    closing, landed = [], []
    if closings is not None:
        late, closing, landed = late.withColumn("closing", F.explode(closings)), ["closing"], [F.col("landing_date").alias("_held_since")]
    archived = load.lines.filter(kept).select("event_id", F.col("arrival").alias("_archived"))
    found = late.join(wanted(archived, late, "event_id"), "event_id").filter("arrival > _archived").select("arrival", *closing, *wh.FACT_COLUMNS)
    found = stored(latest_per_key(found, ["event_id", *closing], ["arrival"]), "last-lines")
    first = found.groupBy("order_id", *closing).agg(F.min("arrival").alias("_first"))
    holders = wanted(fact, found, "order_id").select("order_id", F.col("event_id").alias("_holder"), *landed)
    old = wanted(fact, found, "event_id").select("event_id", F.struct(*wh.FACT_COLUMNS).alias("_old"))
    unheld = F.col("_holder").isNull() | (F.col("_holder") == F.col("event_id"))
    if closings is not None:
        unheld = unheld | (F.col("_held_since") > F.col("closing"))
    free = (found.join(first, ["order_id", *closing]).filter("arrival = _first").join(holders, "order_id", "left")
            .filter(unheld).join(old, "event_id", "left"))
    changed = F.col("_old").isNull() | ~F.struct(*wh.FACT_COLUMNS).eqNullSafe(F.col("_old"))
    return free.filter(changed).select("arrival", *closing, *wh.FACT_COLUMNS, *[F.col(f"_old.{c}").alias(f"old_{c}") for c in wh.FACT_COLUMNS])


def apply_corrections(load: wh.LoadOutcome, fact: PartitionedTable) -> DataFrame:
    """Correct the fact, rewriting only the days that hold a changed order; returns one row per changed order.

    Applied again, it finds nothing to change.
    """
    found = stored(corrections(load, fact.read()), "corrections")
    days = stored(found.select("order_date").union(found.select("old_order_date")).filter("order_date is not null").distinct(), "corrected-days")
    if not days.isEmpty():
        kept = fact.read(days).join(found.select("event_id"), "event_id", "left_anti")
        fact.replace(kept.unionByName(found.select(*wh.FACT_COLUMNS)), days)
    old_net = F.when(F.col("old_status").isNull(), F.lit(0)).otherwise(_net("old_"))
    return found.select("event_id", "order_id", F.col("arrival").alias("correction_arrival"), "old_status", "status", "old_revenue", "revenue",
                        (_net() - old_net).cast(MONEY).alias("net_change"))


def settled_load(spark: SparkSession, tables: str) -> wh.LoadOutcome:
    """The load of all landed lines, with their fates stored."""
    load = wh.run_batches(T.event_lines(spark, tables), T.customer_master(spark, tables), T.product_master(spark, tables))
    load.lines = stored(load.lines, "fates")
    return load


def incremental_daily_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """How each landed file changed the sales of the days it has orders for."""
    return DailySales(spark, work_folder(spark, "daily-sales")).refresh(settled_load(spark, tables))


def warehouse_apply_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the corrected re-sends that the load skipped as duplicates, and report each changed order."""
    load, daily = settled_load(spark, tables), DailySales(spark, work_folder(spark, "corrected-sales"))
    orders = stored(wh.fact_rows(load), "accepted-orders")
    daily.fact.replace(orders, orders.select("order_date"))
    return apply_corrections(load, daily.fact)
