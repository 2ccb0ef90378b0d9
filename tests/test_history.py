"""Values that change between deliveries, and the sales cube, on made-up rows against plain Python."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D
from itertools import combinations

from lines import CUSTOMER_SCHEMA, DAY0, PRODUCT_SCHEMA
from shoplake.operators import history, marts

FACT_SCHEMA = "order_id string, customer_id string, product_id string, order_date date, status string, revenue decimal(18,2), quantity int"
day = lambda n: DAY0 + dt.timedelta(days=n)


def _fact(spark, rows):
    return spark.createDataFrame([(f"O{i}", *r) for i, r in enumerate(rows)], FACT_SCHEMA)


def test_versions_and_their_sales(spark):
    master = spark.createDataFrame([
        ("C1", "North", "SMB", day(0), 1), ("C1", " north", "SMB ", day(10), 1), ("C1", None, "SMB", day(20), 1), ("C1", "Wales", "SMB", day(20), 2),
        ("C1", None, "SMB", day(30), 1), ("C1", None, "SMB", day(40), 1), ("C1", "Wales", "SMB", day(50), 1), ("C2", None, None, day(20), 1)], CUSTOMER_SCHEMA)
    fact = _fact(spark, [("C1", "P", day(-5), "completed", D("10.00"), 1), ("C1", "P", day(19), "returned", D("4.00"), 1), ("C1", "P", day(20), "completed", D("1.50"), 1),
                         ("C1", "P", day(49), "cancelled", D("9.00"), 1), ("C1", "P", day(900), "completed", D("2.00"), 1)])
    found = history.versions(master, "customer_id", ["region", "segment"])
    got = sorted(tuple(r) for r in history.sales_by_version(fact, found, "customer_id").collect())
    assert got == [("C1", day(0), day(19), "north", "SMB", 2, D("6.00")), ("C1", day(20), day(29), "Wales", "SMB", 1, D("1.50")),
                   ("C1", day(30), day(49), None, "SMB", 1, D("0.00")), ("C1", day(50), None, "Wales", "SMB", 1, D("2.00")),
                   ("C2", day(20), None, None, None, 0, D("0.00"))]


def test_profit_at_the_cost_of_the_day(spark):
    master = spark.createDataFrame([
        ("P1", "Home", "2.00", day(10), 1), ("P1", "Home", " 3 ", day(10), 2), ("P1", "Home", "n/a", day(15), 1), ("P1", "Home", "5.00", day(20), 1),
        ("P2", "Toys", "TBC", day(0), 1)], PRODUCT_SCHEMA)
    products = spark.createDataFrame([("P1", "Home"), ("P2", None)], "product_id string, category string")
    fact = _fact(spark, [("C", "P1", day(1), "completed", D("10.00"), 1), ("C", "P1", day(19), "returned", D("10.00"), 2), ("C", "P1", day(20), "cancelled", D("10.00"), 1),
                         ("C", "P2", day(3), "completed", D("7.00"), 1)])
    got = {r["category"]: tuple(r) for r in history.profit_at_order_cost(fact, master, products).collect()}
    assert got == {"Home": ("2026-01", "Home", 3, D("30.00"), D("14.00"), D("20.00"), D("16.00"), D("10.00")),
                   None: ("2026-01", None, 1, D("7.00"), None, None, None, None)}


def test_cube_has_every_subtotal(spark):
    rows = [("C1", day(1), "North", "SMB", "Home", 1, D("5.00"), D("1.00")), ("C1", day(40), "North", "SMB", None, 2, D("6.00"), None),
            ("C2", None, None, "SMB", "Home", None, None, D("2.00")), (None, day(1), "North", None, "Home", 3, D("1.00"), D("1.00"))]
    fct = spark.createDataFrame(rows, "customer_id string, order_date date, region string, customer_segment string, category string, "
                                      "quantity int, revenue decimal(18,2), estimated_profit decimal(20,2)")
    add = lambda values: sum(known) if (known := [v for v in values if v is not None]) else None
    want = set()
    for size in range(5):
        for kept in combinations(range(4), size):
            groups = defaultdict(list)
            for r in rows:
                dims = (r[1] and r[1].strftime("%Y-%m"), *r[2:5])
                groups[tuple(d if i in kept else None for i, d in enumerate(dims))].append(r)
            names = ",".join(marts.CUBE_DIMENSIONS[i] for i in kept)
            want |= {(names, *dims, len(g), len({r[0] for r in g} - {None}), *(add(r[c] for r in g) for c in (5, 6, 7))) for dims, g in groups.items()}
    got = [tuple(r) for r in marts.sales_cube(fct).collect()]
    assert len(got) == len(want) and set(got) == want
