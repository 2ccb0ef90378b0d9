"""Silver cleansing and the Gold layer on a made-up week of a small shop."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lines import DAY0, LINE_SCHEMA, REMOVE, customers, event, frames, landed, products
from sequential_model import silver_model
from shoplake.operators.dimensions import current_customers, current_products
from shoplake.operators.silver import silver_counts, silver_split
from shoplake.plans import medallion
from shoplake.session import stored
from shoplake.sources import lake
from shoplake.sources.events import parse_events
from shoplake.sources.published import PublishedTables

SHOPPERS, GOODS = ["C100", "C200", "C300"], ["P70", "P71"]


def _split(spark, events, costs=("7.25", "0.99")):
    rows = landed([(0, events)])
    goods = [{**products(key, cost=cost)[0], "category": kind} for key, cost, kind in zip(GOODS, costs, ("Garden", "Books"))]
    df, cm, pm = frames(spark, rows, customers(*SHOPPERS), goods)
    parsed = stored(parse_events(df), "parsed")
    c, p = current_customers(cm), current_products(pm)
    split = silver_split(parsed, c, p)
    split.clean = stored(split.clean, "clean")
    return rows, parsed, split, c, p


def _sale(n, **values):
    return event(n, **{"customer_id": "C200", "product_id": "P71", "revenue": 13.37, "quantity": 3, **values})


def test_silver_against_line_by_line_model(spark):
    """First lines that pass, first lines that fail, and later lines of the same orders."""
    week = [_sale(1), _sale(2, revenue="4.5"), _sale(2, revenue=9), _sale(3, revenue=-0.01), _sale(3),
            _sale(4, quantity=0.49), _sale(5, quantity="12"), _sale(6, quantity="1 2"), _sale(7, quantity=1.5),
            _sale(8, revenue=False), _sale(9, revenue=REMOVE), _sale(10, order_id=REMOVE), _sale(11, order_id=""),
            _sale(12, customer_id="c200"), _sale(13, customer_id=REMOVE), _sale(14, product_id="P72"), _sale(15, status="lost")]
    rows, parsed, split, _, _ = _split(spark, week)
    clean, rejected, duplicates, events = silver_model(rows, set(SHOPPERS), set(GOODS))
    assert sorted(r["arrival"] for r in split.clean.collect()) == sorted(clean)
    assert sorted((r["arrival"], r["reason"]) for r in split.rejected.collect()) == sorted(rejected)
    counts = silver_counts(parsed, split).first()
    assert (counts["clean"], counts["rejected"], counts["duplicates"], counts["events"]) == (len(clean), len(rejected), duplicates, events)


def test_numbers_too_large_are_rejected_not_fatal(spark):
    """A revenue or quantity beyond its column rejects its own line alone."""
    huge = 10 ** 17
    _, _, split, _, _ = _split(spark, [_sale(1, revenue=huge), _sale(2, revenue=str(huge)), _sale(3, quantity=2 ** 40), _sale(4, quantity="3\n"), _sale(5)])
    assert [r["order_id"][-1] for r in split.clean.collect()] == ["5"]
    assert split.rejected.count() == 4


def test_gold_values_and_gate(spark):
    _, _, split, c, p = _split(spark, [_sale(1, product_id="P70", quantity=4, revenue=31.5), _sale(2), _sale(3, customer_id="C300", status="returned")])
    layers = medallion.build_gold(split.clean, c, p)
    profit = {r["order_id"][-1]: r["estimated_profit"] for r in layers["gold_sales"].collect()}
    assert profit == {"1": Decimal("2.50"), "2": Decimal("10.40"), "3": Decimal("10.40")}
    assert {r["category"]: r["total_orders"] for r in layers["mart_category_performance"].collect()} == {"Garden": 1, "Books": 2}
    gate = medallion.run_gate(split.clean, layers)
    assert (gate["passed"], gate["orders"], gate["revenue"], gate["estimated_profit"]) == (True, 3, Decimal("58.24"), Decimal("23.30"))


def test_gate_names_the_first_failure(spark):
    _, _, split, c, p = _split(spark, [_sale(1), _sale(2, product_id="P70")])
    twice = split.clean.unionByName(split.clean.where("product_id = 'P70'"))
    assert medallion.run_gate(twice, medallion.build_gold(twice, c, p))["failed_check"] == "Duplicate Gold orders: 1"
    without = medallion.build_gold(split.clean, c, p.where("product_id = 'P71'"))
    assert medallion.run_gate(split.clean, without)["failed_check"] == "Missing reference data: 1"


def test_every_mart_fails_on_an_invalid_date(spark):
    """Also marts that do not use the date; the time is corrupted on purpose."""
    _, _, split, c, p = _split(spark, [_sale(1), _sale(2, event_time="soon")])
    for name, layer in medallion.build_gold(split.clean, c, p).items():
        with pytest.raises(Exception, match="not a date: soon"):
            layer.collect()


@pytest.mark.parametrize("events,costs,outcome", [
    ([_sale(1), ""], ("7.25", "0.99"), ("published", None)),
    ([_sale(1), '{"cut off'], ("7.25", "0.99"), ("failed", "bronze read")),
    ([_sale(1)], ("7.25", "n/a"), ("failed", "gold build")),
])
def test_refresh_outcomes(spark, scratch, events, costs, outcome):
    goods = [*products("P70", cost=costs[0]), *products("P71", cost=costs[1])]
    _, cm, pm = frames(spark, landed([(0, [_sale(1)])]), customers(*SHOPPERS), goods)
    result = medallion.refresh(spark, spark.createDataFrame(landed([(0, events)]), LINE_SCHEMA), cm, pm, f"{scratch}/lake")
    assert (result["outcome"], result["failed_step"]) == outcome


def test_silver_plan_does_not_repeat_the_parse(spark, data_dir):
    plan = medallion.silver_clean_orders(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "parse_json" not in plan and "variant" not in plan and "ArrowEvalPython" not in plan


def test_readers_keep_the_last_good_version(spark, scratch, monkeypatch):
    """Made-up deliveries: the second has a cost that does not convert, the third a good one."""
    goods = [*products("P70", "P71"), *products("P70", day=3, cost="n/a"), *products("P70", day=5, cost="2.00")]
    lines, cm, pm = frames(spark, landed([(0, [_sale(1, product_id="P70")]), (2, [_sale(2)]), (9, [_sale(3, product_id="P70")])]), customers(*SHOPPERS), goods)
    rows = medallion.refresh_at_deliveries(stored(parse_events(lines), "parsed"), cm, pm, f"{scratch}/lake")
    day = lambda n: DAY0 + dt.timedelta(days=n)
    assert [r[:5] for r in rows] == [
        (day(-1), False, "Gold reconciliation failed: mart_daily_sales", None, None), (day(3), False, "gold build", None, None),
        (day(5), True, None, day(5), 2), (day(9), True, None, day(9), 3)]
    gold = PublishedTables(spark, f"{scratch}/lake/gold")
    assert gold.read("gold_sales").count() == 3 == gold.read("mart_daily_sales").agg({"total_orders": "sum"}).first()[0]

    # A stop after any number of written tables leaves the live version whole.
    silver = lake.read_layer(spark, f"{scratch}/lake/silver/{day(5)}")
    for writes in range(4):
        left, write = [writes], lake.write_layer

        def stopping(df, path):
            if not left[0]:
                raise KeyboardInterrupt
            left[0] -= 1
            write(df, path)

        monkeypatch.setattr(lake, "write_layer", stopping)
        with pytest.raises(KeyboardInterrupt):
            medallion.publish_gold(silver, current_customers(cm), current_products(pm), gold)
        monkeypatch.setattr(lake, "write_layer", write)
        assert gold.read("gold_sales").count() == 3 and gold.live()["label"] == str(day(9))


def test_refreshes_share_what_lines_say_by_themselves(spark, scratch, monkeypatch):
    """Made-up orders: the first comes again, with another revenue, after the first refresh."""
    calls, values = [], medallion.silver_lines
    monkeypatch.setattr(medallion, "silver_lines", lambda parsed: calls.append(1) or values(parsed))
    again = _sale(3, order_id="O000000000001", revenue=999)
    lines, cm, pm = frames(spark, landed([(0, [_sale(1)]), (2, [again, _sale(2)])]), customers(*SHOPPERS), [*products("P71"), *products("P71", day=1)])
    rows = medallion.refresh_at_deliveries(parse_events(lines), cm, pm, f"{scratch}/lake")
    assert [r[4] for r in rows] == [None, 1, 2] and rows[-1][5] < 999 and len(calls) == 1


def test_gate_stops_on_lost_rows_and_marts_that_are_off(spark):
    _, _, split, c, p = _split(spark, [_sale(1), _sale(2, product_id="P70")])
    layers = medallion.build_gold(split.clean, c, p)
    assert medallion.run_gate(split.clean, {**layers, "gold_sales": layers["gold_sales"].limit(1)})["failed_check"] == "Silver-to-Gold row count mismatch"
    off = layers["mart_customer_segments"].withColumn("total_revenue", F.col("total_revenue") + 1)
    assert medallion.run_gate(split.clean, {**layers, "mart_customer_segments": off})["failed_check"] == "Gold reconciliation failed: mart_customer_segments"
