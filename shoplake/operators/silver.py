"""Silver cleansing of the full-refresh path.

Parsed lines without an order id are rejected first and never count as
duplicates.  Of the rest, the first line per order id (exact text, by
arrival) is kept whether valid or not; later lines are duplicates.  A kept
line is clean when revenue and quantity convert and both keys are known;
status and times are not checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import rules

SILVER_COLUMNS = ("arrival", "order_id", "event_id", "customer_id", "product_id", "event_time",
                  "ingested_at", "status", "revenue", "quantity")


@dataclass
class SilverSplit:
    lines: DataFrame      # every parsed line with kept, duplicate, reason
    clean: DataFrame
    rejected: DataFrame


def _known(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(key).distinct().withColumn(flag, F.lit(True))


# What the split needs to know of a line.
LINE_COLUMNS = ("arrival", "landing_date", "parsed", "order_id", "event_id", "customer_id", "product_id", "event_time", "ingested_at", "status",
                "has_order", "clean_revenue", "clean_quantity", "measure_reason", "no_customer", "no_product")


def silver_lines(parsed: DataFrame) -> DataFrame:
    """Add what Silver can say of a line by itself: its measures as Silver reads them and which of its members fail."""
    has_order = F.col("order_id").isNotNull() & (F.col("order_id") != "")
    return (parsed.withColumn("has_order", has_order).withColumn("clean_revenue", rules.silver_clean_revenue())
            .withColumn("clean_quantity", rules.silver_clean_quantity()).withColumn("measure_reason", rules.silver_measure_reason())
            .withColumn("no_customer", rules.absent("customer_id")).withColumn("no_product", rules.absent("product_id")))


def silver_reason() -> F.Column:
    """The first failing Silver rule of a line with an order id, else null."""
    customer = (F.when(F.col("no_customer"), rules.missing_field("customer_id"))
                .when(~F.coalesce(F.col("_customer_known"), F.lit(False)), rules.UNKNOWN_CUSTOMER))
    product = (F.when(F.col("no_product"), rules.missing_field("product_id"))
               .when(~F.coalesce(F.col("_product_known"), F.lit(False)), rules.UNKNOWN_PRODUCT))
    return F.coalesce(F.col("measure_reason"), customer, product)


def repeated_orders(lines: DataFrame) -> DataFrame:
    """Order ids that more than one line has."""
    return lines.filter("parsed and has_order").groupBy("order_id").agg(F.count("*").alias("_n"), F.min("arrival").alias("_first")).filter("_n > 1").drop("_n")


def silver_split(parsed: DataFrame, customers: DataFrame, products: DataFrame) -> SilverSplit:
    """Split parsed lines into clean rows, rejected rows with a reason, and duplicates.

    The first line per order id is found by aggregating only order ids that
    occur more than once; that set is small, so the join back is a broadcast
    when adaptive execution measures it so, and no window sends one busy order
    id to a single task.
    """
    lines = silver_lines(parsed)
    df = judged(lines, repeated_orders(lines), customers, products)
    rejected = (df.filter(~F.col("duplicate") & F.col("reason").isNotNull())
                .select("arrival", "order_id", "reason", F.col("line").alias("payload")))
    return SilverSplit(df, clean_rows(df), rejected)


def judged(lines: DataFrame, first: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Parsed lines of :func:`silver_lines` with their reason and whether they are duplicates.

    ``first`` has the arrival of the first line, ``_first``, for every order id that more than one line has.
    """
    df = (lines.filter("parsed").join(first, "order_id", "left")
          .join(_known(customers, "customer_id", "_customer_known"), "customer_id", "left")
          .join(_known(products, "product_id", "_product_known"), "product_id", "left"))
    return (df.withColumn("has_order", F.coalesce("has_order", F.lit(False)))
            .withColumn("kept_arrival", F.when(F.col("has_order"), F.coalesce("_first", "arrival")))
            .withColumn("duplicate", F.col("has_order") & (F.col("arrival") > F.col("kept_arrival")))
            .withColumn("rule_reason", F.when(F.col("has_order"), silver_reason()))
            .withColumn("reason", F.when(~F.col("has_order"), rules.missing_field("order_id"))
                        .when(~F.col("duplicate"), F.col("rule_reason"))))


def clean_rows(df: DataFrame) -> DataFrame:
    """The judged lines that Silver keeps."""
    return (df.filter(F.col("has_order") & ~F.col("duplicate") & F.col("reason").isNull())
            .withColumns({"revenue": F.col("clean_revenue"), "quantity": F.col("clean_quantity")}).select(*SILVER_COLUMNS))


def silver_counts(parsed_all: DataFrame, split: SilverSplit) -> DataFrame:
    """events, clean, rejected, duplicates and unparsed in one row, from one pass over the lines."""
    d = split.lines
    line_counts = parsed_all.agg(F.count_if(~F.col("parsed")).alias("unparsed"))
    counts = d.agg(
        F.count("*").alias("events"),
        F.count_if(F.col("has_order") & ~F.col("duplicate") & F.col("reason").isNull()).alias("clean"),
        F.count_if(~F.col("duplicate") & F.col("reason").isNotNull()).alias("rejected"),
        F.count_if("duplicate").alias("duplicates"))
    return counts.crossJoin(line_counts).select("events", "clean", "rejected", "duplicates", "unparsed")


def silver_lost_corrections(split: SilverSplit) -> DataFrame:
    """Orders whose kept line was rejected while a later line of the order would have been clean."""
    d = split.lines.filter("has_order")
    kept_bad = d.filter(~F.col("duplicate") & F.col("reason").isNotNull() & F.col("_first").isNotNull())
    later_clean = (d.filter(F.col("duplicate") & F.col("rule_reason").isNull())
                   .groupBy("order_id").agg(F.min("arrival").alias("first_clean_arrival")))
    return (kept_bad.join(later_clean, "order_id")
            .select("order_id", F.col("arrival").alias("kept_arrival"), "reason", "first_clean_arrival"))
