"""Month-end close: what becomes known in a month is booked in that month.

Late orders, corrections and returns change the totals of earlier order months.  The
ledger books each change in the month whose lines brought it, so a closed month keeps
its rows, and all bookings of an order month add up to its corrected totals.
"""

from __future__ import annotations

import datetime as dt
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.money import COMPLETED, MONEY, RETURNED
from shoplake.plans import warehouse as wh
from shoplake.plans.daily import corrections, settled_load
from shoplake.session import stored, work_folder
from shoplake.sources.partitioned import PartitionedTable

MEASURES = ("orders", "completed_revenue", "returned_revenue")
LEDGER_SCHEMA = ("booked_month string, order_month string, orders bigint, completed_revenue decimal(18,2), "
                 "returned_revenue decimal(18,2), net_revenue decimal(18,2)")


def _month(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def _entries(rows: DataFrame, booked: Column, sign: int = 1, prefix: str = "") -> DataFrame:
    """Orders added (or, with ``sign`` -1, taken back) by the day they are booked on and their order month."""
    status, revenue = F.col(f"{prefix}status"), F.col(f"{prefix}revenue")
    amount = lambda wanted: F.when(status == wanted, sign * revenue).otherwise(F.lit(0)).cast(MONEY)
    return rows.select(booked.alias("closing"), _month(F.col(f"{prefix}order_date")).alias("order_month"), F.lit(sign).cast("bigint").alias("orders"),
                       amount(COMPLETED).alias("completed_revenue"), amount(RETURNED).alias("returned_revenue"))


def changes_by_month(load: wh.LoadOutcome, closings: list[dt.date]) -> DataFrame:
    """How the corrected fact changed from each closing day to the next, by order month.

    ``closings`` are the last days of the months in which lines landed: one for each
    calendar month.  Only re-sent lines are looked at once for each of them.
    """
    days = F.array(*[F.lit(day) for day in closings])
    fact = stored(wh.fact_rows(load), "accepted-orders")
    found = stored(corrections(load, fact, F.filter(days, lambda day: day >= F.col("landing_date"))), "corrections-by-month")
    # What holds at a closing day is booked there and taken back at the next, where what holds then is booked.
    following = F.create_map(*[F.lit(day) for pair in pairwise(closings) for day in pair]) if len(closings) > 1 else None
    new, old = found, found.filter("old_status is not null")
    parts = [_entries(fact, F.last_day("landing_date")), _entries(new, F.col("closing")), _entries(old, F.col("closing"), -1, "old_")]
    if following is not None:
        parts += [_entries(new, following[F.col("closing")], -1), _entries(old, following[F.col("closing")], 1, "old_")]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.filter("closing is not null").groupBy("closing", "order_month").agg(*[F.sum(m).alias(m) for m in MEASURES])


class MonthLedger:
    """Bookings by the month they were made in; a month is written once."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = PartitionedTable(spark, root, LEDGER_SCHEMA, "booked_month")

    def close(self, load: wh.LoadOutcome) -> DataFrame:
        """Book every month with landed lines after the last closed one; returns the whole ledger.

        ``load`` covers all lines so far.  Lines of a closed month that came after its
        close are booked in the next month.
        """
        closed = self.table.current().agg(F.max("booked_month")).first()[0] or ""
        landed = load.lines.select(F.last_day("landing_date").alias("day")).distinct().orderBy("day").collect()  # one row for each month
        closings = [row["day"] for row in landed]
        fresh = [day for day in closings if f"{day:%Y-%m}" > closed]
        if fresh:
            booked = self.table.read().select(F.lit(fresh[0]).alias("closing"), "order_month", *[(-F.col(m)).alias(m) for m in MEASURES])
            rows = (changes_by_month(load, closings).withColumn("closing", F.greatest("closing", F.lit(fresh[0]))).unionByName(booked)
                    .groupBy(_month(F.col("closing")).alias("booked_month"), "order_month").agg(
                        F.sum("orders").alias("orders"), *[F.sum(m).cast(MONEY).alias(m) for m in MEASURES[1:]])
                    .filter(" or ".join(f"{m} <> 0" for m in MEASURES))
                    .withColumn("net_revenue", (F.col("completed_revenue") - F.col("returned_revenue")).cast(MONEY)))
            months = self.table.spark.createDataFrame([(f"{day:%Y-%m}",) for day in fresh], "booked_month string")
            self.table.replace(rows, months)
        return self.table.read()


def month_end_close(spark: SparkSession, tables: str) -> DataFrame:
    """Close every month with landed lines, in a new ledger."""
    return MonthLedger(spark, work_folder(spark, "month-ledger")).close(settled_load(spark, tables))
