"""The full-refresh Bronze -> Silver -> Gold path.

Silver cleans the parsed events (first line per order id, valid measures and
known keys); Gold enriches them with the current dimensions, builds three
marts and is published only when its quality gate passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.money import MONEY
from shoplake.operators import marts, quality
from shoplake.operators.dimensions import current_customers, current_products
from shoplake.operators.enrich import NOT_A_COST, NOT_A_DATE
from shoplake.operators.enrich import gold_sales as _gold_sales
from shoplake.operators.keyed import spread
from shoplake.operators.silver import LINE_COLUMNS, SILVER_COLUMNS, SilverSplit, clean_rows, judged, repeated_orders, silver_lines, silver_split
from shoplake.operators.silver import silver_counts as _silver_counts
from shoplake.operators.silver import silver_lost_corrections as _lost
from shoplake.session import stored, work_folder
from shoplake.sources import lake
from shoplake.sources import tables as T
from shoplake.sources.events import MALFORMED_LINE, parse_events, strict_parse
from shoplake.sources.published import PublishedTables

GATE_SCHEMA = ("passed boolean, failed_check string, orders bigint, revenue decimal(18,2), "
               "estimated_profit decimal(18,2), marts_checked int")
REFRESH_SCHEMA = ("outcome string, failed_step string, orders bigint, revenue decimal(18,2), "
                  "estimated_profit decimal(18,2), marts_checked int")

VERSION_SCHEMA = ("refresh_date date, published boolean, failed_check string, live_version date, orders bigint, "
                  "revenue decimal(18,2), estimated_profit decimal(18,2)")
GOLD_BUILD = "gold build"


def parsed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The parsed lines, stored once: filters on parsed fields would otherwise repeat the parse."""
    return stored(parse_events(spread(T.event_lines(spark, tables), "arrival")), "bronze")


def split_lines(parsed: DataFrame, customer_master: DataFrame, product_master: DataFrame) -> SilverSplit:
    return silver_split(parsed, current_customers(customer_master), current_products(product_master))


def _split(spark: SparkSession, tables: str) -> SilverSplit:
    return split_lines(parsed_lines(spark, tables), T.customer_master(spark, tables), T.product_master(spark, tables))


def silver_clean_orders(spark: SparkSession, tables: str) -> DataFrame:
    return _split(spark, tables).clean


def silver_rejected_orders(spark: SparkSession, tables: str) -> DataFrame:
    return _split(spark, tables).rejected


def silver_counts(spark: SparkSession, tables: str) -> DataFrame:
    parsed = parsed_lines(spark, tables)
    split = silver_split(parsed, current_customers(T.customer_master(spark, tables)),
                         current_products(T.product_master(spark, tables)))
    return _silver_counts(parsed, split)


def silver_lost_corrections(spark: SparkSession, tables: str) -> DataFrame:
    return _lost(_split(spark, tables))


def build_gold(silver: DataFrame, customers: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The Gold fact and its three marts."""
    gold = _gold_sales(silver, customers, products)
    return {
        "gold_sales": gold,
        "mart_daily_sales": marts.gold_daily_sales(gold),
        "mart_category_performance": marts.gold_category_performance(gold),
        "mart_customer_segments": marts.gold_customer_segments(gold),
    }


def _gold(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return build_gold(stored(silver_clean_orders(spark, tables), "silver"), current_customers(T.customer_master(spark, tables)),
                      current_products(T.product_master(spark, tables)))


def gold_sales(spark: SparkSession, tables: str) -> DataFrame:
    return _gold(spark, tables)["gold_sales"]


def gold_daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    return _gold(spark, tables)["mart_daily_sales"]


def gold_category_performance(spark: SparkSession, tables: str) -> DataFrame:
    return _gold(spark, tables)["mart_category_performance"]


def gold_customer_segments(spark: SparkSession, tables: str) -> DataFrame:
    return _gold(spark, tables)["mart_customer_segments"]


def _marts(layers: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {k: v for k, v in layers.items() if k.startswith("mart_")}


def _checked_layers(spark: SparkSession, tables: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Silver, and Gold with marts that read the stored fact."""
    silver = stored(silver_clean_orders(spark, tables), "silver")
    gold = stored(_gold_sales(silver, current_customers(T.customer_master(spark, tables)), current_products(T.product_master(spark, tables))), "gold")
    return silver, {"gold_sales": gold, **build_gold_marts(gold)}


def gold_quality_checks(spark: SparkSession, tables: str) -> DataFrame:
    silver, layers = _checked_layers(spark, tables)
    return quality.gold_quality_checks(silver, layers["gold_sales"], _marts(layers))


def run_gate(silver: DataFrame, layers: dict[str, DataFrame]) -> dict:
    """Run the Gold checks in order; the first failure stops the gate.

    Only the one summary row of the checks reaches the driver.
    """
    row = quality.gold_check_details(silver, layers["gold_sales"], _marts(layers)).first()
    failed = None
    if not row["rows_conserved"]:
        failed = quality.ROW_COUNT_MISMATCH
    elif row["duplicate_orders"] != 0:
        failed = quality.DUPLICATE_ORDERS.format(n=row["duplicate_orders"])
    elif row["missing_references"] != 0:
        failed = quality.MISSING_REFERENCES.format(n=row["missing_references"])
    elif not row["marts_reconciled"]:
        order = ["mart_daily_sales", "mart_category_performance", "mart_customer_segments"]
        first = min(row["marts_off"], key=order.index)
        failed = quality.RECONCILIATION_FAILED.format(mart=first)
    if failed:
        return {"passed": False, "failed_check": failed, "orders": None, "revenue": None,
                "estimated_profit": None, "marts_checked": None}
    return {"passed": True, "failed_check": None, "orders": row["orders"], "revenue": row["revenue"],
            "estimated_profit": row["estimated_profit"], "marts_checked": 3}


def gold_quality_gate(spark: SparkSession, tables: str) -> DataFrame:
    return spark.createDataFrame([run_gate(*_checked_layers(spark, tables))], GATE_SCHEMA)


def build_gold_marts(gold: DataFrame) -> dict[str, DataFrame]:
    return {"mart_daily_sales": marts.gold_daily_sales(gold),
            "mart_category_performance": marts.gold_category_performance(gold),
            "mart_customer_segments": marts.gold_customer_segments(gold)}


def publish_gold(silver: DataFrame, customers: DataFrame, products: DataFrame, gold: PublishedTables, label: str = "") -> dict:
    """Write the Gold fact and marts as a new version, check them, and switch readers to it if all is well.

    Returns the gate's result; ``failed_check`` is 'gold build' if a date or a cost of
    the fact does not convert.  Whatever fails, the version before stays live.
    """
    tables = {"gold_sales": _gold_sales(silver, customers, products)}
    for name in ("mart_daily_sales", "mart_category_performance", "mart_customer_segments"):
        tables[name] = lambda written, name=name: build_gold_marts(written["gold_sales"])[name]
    try:
        content, written = gold.write(tables)
    except Exception as error:
        if NOT_A_DATE not in str(error) and NOT_A_COST not in str(error):
            raise
        return {"passed": False, "failed_check": GOLD_BUILD, "orders": None, "revenue": None, "estimated_profit": None, "marts_checked": None}
    gate = run_gate(silver, written)
    if gate["passed"]:
        gold.switch(content, label)
    return gate


def refresh(spark: SparkSession, lines: DataFrame, customer_master: DataFrame, product_master: DataFrame,
            root: str) -> dict:
    """Bronze to Silver to Gold, published under ``root`` only when the gate passes.

    Steps: strict read (a malformed line fails it and nothing is written);
    Silver written, replacing earlier output; Gold fact and marts written as a
    version of their own and checked; readers switched to it when the gate passes.
    """
    outcome = {"outcome": "failed", "orders": None, "revenue": None, "estimated_profit": None,
               "marts_checked": None}
    try:
        parsed = stored(strict_parse(spread(lines, "arrival")), "bronze")
    except Exception as error:
        if MALFORMED_LINE not in str(error):
            raise
        return {**outcome, "failed_step": "bronze read"}
    customers, products = current_customers(customer_master), current_products(product_master)
    silver = silver_split(parsed, customers, products).clean.select(*SILVER_COLUMNS)
    lake.write_layer(silver, f"{root}/silver/clean_orders")
    silver = lake.read_layer(spark, f"{root}/silver/clean_orders")
    gate = publish_gold(silver, customers, products, PublishedTables(spark, f"{root}/gold"))
    if not gate["passed"]:
        return {**outcome, "failed_step": GOLD_BUILD if gate["failed_check"] == GOLD_BUILD else "quality gate"}
    return {"outcome": "published", "failed_step": None, "orders": gate["orders"], "revenue": gate["revenue"],
            "estimated_profit": gate["estimated_profit"], "marts_checked": gate["marts_checked"]}


def refresh_at_deliveries(parsed: DataFrame, customer_master: DataFrame, product_master: DataFrame, root: str) -> list[tuple]:
    """Refresh Gold as of every delivery day and the last landing day; returns a VERSION_SCHEMA row for each.

    Each refresh sees only what had arrived by its day.  The days are as few as deliveries.
    What a line says by itself, and which order ids come again at all, is found once for all refreshes.
    """
    spark = parsed.sparkSession
    lines = stored(silver_lines(parsed).select(*LINE_COLUMNS), "silver-lines")
    again = stored(repeated_orders(lines).select("order_id"), "repeated-order-ids")
    again = stored(lines.filter("parsed").join(again, "order_id").select("order_id", "arrival", "landing_date"), "repeated-orders")
    deliveries = customer_master.select("delivery_date").union(product_master.select("delivery_date"))
    days = deliveries.union(lines.select(F.max("landing_date"))).filter("delivery_date is not null").distinct()
    gold, rows, live = PublishedTables(spark, f"{root}/gold"), [], (None,) * 4
    for day in sorted(r[0] for r in days.collect()):
        so_far = lambda master: master.filter(F.col("delivery_date") <= F.lit(day))
        customers, products = current_customers(so_far(customer_master)), current_products(so_far(product_master))
        landed = lambda rows: rows.filter(F.col("landing_date") <= F.lit(day))
        first = landed(again).groupBy("order_id").agg(F.min("arrival").alias("_first"))
        silver = clean_rows(judged(landed(lines), first, customers, products))
        lake.write_layer(silver, f"{root}/silver/{day}")
        gate = publish_gold(lake.read_layer(spark, f"{root}/silver/{day}"), customers, products, gold, str(day))
        if gate["passed"]:
            live = (day, gate["orders"], gate["revenue"], gate["estimated_profit"])
        rows.append((day, gate["passed"], gate["failed_check"], *live))
    return rows


def gold_versioned_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """The outcome of every refresh, and what readers of Gold saw after it."""
    parsed = parse_events(spread(T.event_lines(spark, tables), "arrival"))
    rows = refresh_at_deliveries(parsed, T.customer_master(spark, tables), T.product_master(spark, tables), work_folder(spark, "gold-versions"))
    return spark.createDataFrame(rows, VERSION_SCHEMA)


def medallion_refresh(spark: SparkSession, tables: str) -> DataFrame:
    root = work_folder(spark, "medallion")
    result = refresh(spark, T.event_lines(spark, tables), T.customer_master(spark, tables),
                     T.product_master(spark, tables), root)
    return spark.createDataFrame([result], REFRESH_SCHEMA)


def gold_fact_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Totals of the Gold fact after a Parquet round trip, with the category count."""
    root = work_folder(spark, "gold-fact")
    gold = gold_sales(spark, tables)
    lake.write_layer(gold, f"{root}/gold_sales")
    back = lake.read_layer(spark, f"{root}/gold_sales")
    categories = marts.gold_category_performance(back).agg(F.count("*").alias("categories"))
    totals = back.agg(F.count("*").alias("orders"),
                      F.sum("revenue").cast(MONEY).alias("revenue"),
                      F.sum("total_cost").cast(MONEY).alias("total_cost"),
                      F.sum("estimated_profit").cast(MONEY).alias("estimated_profit"))
    return totals.crossJoin(categories)
