"""Daily refresh and corrections on made-up lines."""

import os
from decimal import Decimal as D

import pytest

from lines import DAY0, customers, event, frames, landed, products
from shoplake.operators import marts
from shoplake.plans import daily
from shoplake.plans import warehouse as wh

CUST, PROD = customers("C000000001"), products("P00001")
on = lambda n, day, **over: event(n, event_time=f"2026-01-0{day}T10:00:00+00:00", **over)
ROWS = landed([
    (0, [on(1, 1), on(2, 1, status="returned", revenue=4), on(3, 2)]),
    (1, [on(4, 2), on(5, 2, quantity=0), on(6, 2, order_id="O000000000001")]),  # reuses an order id: commits nothing
    (2, [on(7, 3), on(1, 1, revenue=20), on(8, 1, status="cancelled")]),
])


def _files(root):
    return {os.path.join(d, f) for d, _, files in os.walk(f"{root}/fact/data") for f in files if f.endswith(".parquet")}


def test_days_are_refreshed_by_each_load(spark, scratch):
    lines, cm, pm = frames(spark, ROWS, CUST, PROD)
    whole = daily.DailySales(spark, f"{scratch}/whole")
    log = {(r[0][-8:-6], r[1].day): tuple(r)[2:] for r in whole.refresh(wh.run_batches(lines, cm, pm)).collect()}
    assert log == {("00", 1): (2, 2, D("6.50"), None), ("00", 2): (1, 1, D("10.50"), None), ("02", 3): (1, 1, D("10.50"), None), ("02", 1): (1, 3, D("6.50"), D("6.50"))}

    parts = daily.DailySales(spark, f"{scratch}/parts")
    first = wh.run_batches(lines.filter("arrival <= 3"), cm, pm)
    parts.refresh(first)
    before = _files(f"{scratch}/parts")
    prior = wh.PriorState(spark.createDataFrame([(f"E{n:012d}",) for n in (1, 2, 3)], "event_id string"), parts.fact.read().select("order_id"), 3, 1)
    parts.refresh(wh.run_batches(lines.filter("arrival > 3"), cm, pm, prior))
    assert before <= _files(f"{scratch}/parts") and not any("order_date=2026-01-02" in f for f in _files(f"{scratch}/parts") - before)
    assert parts.refresh(first).count() == 0
    for table in ("fact", "log"):
        rows = lambda sales: sorted(map(repr, getattr(sales, table).read().collect()))
        assert rows(parts) == rows(whole)
    report = {r["order_date"]: r["net_revenue"] for r in marts.net_daily_sales(parts.fact.read()).collect()}
    assert report == {r["order_date"]: r["net"] for r in parts.log.read().groupBy("order_date").agg({"batch_start": "max"}).join(
        parts.log.read().selectExpr("order_date", "batch_start as `max(batch_start)`", "net_revenue as net"), ["order_date", "max(batch_start)"]).collect()}


def test_corrections_replace_only_what_changed(spark, scratch):
    rows = landed([
        (0, [on(1, 1), on(2, 1), on(3, 2, quantity=0), on(4, 3), on(5, 3)]),
        (1, [on(1, 1, revenue=1), on(1, 2, revenue=20, status="returned"), on(2, 1), on(3, 2), on(4, 3, order_id="O000000000005"), on(5, 3, revenue=-1)]),
        (2, [on(6, 5), on(7, 5, order_id="O000000000006"), on(2, 1, quantity=3)]),  # commits nothing, yet its last line is a correction
    ])
    lines, cm, pm = frames(spark, rows, CUST, PROD)
    load, sales = wh.run_batches(lines, cm, pm), daily.DailySales(spark, scratch)
    orders = wh.fact_rows(load)
    sales.fact.replace(orders, orders.select("order_date"))
    old = {r["event_id"]: r for r in sales.fact.read().collect()}
    got = {r[0][-1]: tuple(r)[2:] for r in daily.apply_corrections(load, sales.fact).collect()}
    assert got == {"1": (7, "completed", "returned", D("10.50"), D("20.00"), D("-30.50")), "2": (14, "completed", "completed", D("10.50"), D("10.50"), D("0.00")),
                   "3": (9, None, "completed", None, D("10.50"), D("10.50"))}
    now = {r["event_id"]: r for r in sales.fact.read().collect()}
    assert {k[-1] for k in now if now[k] != old.get(k)} == {"1", "2", "3"} and len(now) == 5
    assert daily.apply_corrections(load, sales.fact).count() == 0


def test_a_stop_before_the_manifest_changes_nothing(spark, scratch):
    table = daily.PartitionedTable(spark, scratch, "id int, day int", "day")
    rows = lambda *r: spark.createDataFrame(list(r), "id int, day int")
    table.replace(rows((1, 1), (2, 2)), rows((0, 1), (0, 2)))

    class Stopped(Exception):
        pass

    def stop():
        raise Stopped

    table.manifest, manifest = stop, table.manifest
    with pytest.raises(Stopped):
        table.replace(rows((3, 1)), rows((0, 1)))
    table.manifest = manifest
    assert {tuple(r) for r in table.read().collect()} == {(1, 1), (2, 2)}
    table.replace(rows((3, 1)), rows((0, 1), (0, 2)))
    assert {tuple(r) for r in table.read().collect()} == {(3, 1)}


def test_accepted_orders_bring_their_file_along(spark):
    """The daily log needs each order's file, and no second look at all lines for it."""
    lines, cm, pm = frames(spark, landed([(0, [event(1)]), (1, [event(2)])]), customers("C000000001"), products("P00001"))
    rows = wh.fact_rows(wh.run_batches(lines, cm, pm), "source_file").collect()
    assert {r["event_id"][-1]: r["source_file"][-9:-6] for r in rows} == {"1": "000", "2": "001"}
