"""Month-end bookings on made-up lines, against a correction run for each month."""

import random
from collections import defaultdict

from lines import customers, event, frames, landed, products
from shoplake.plans import daily
from shoplake.plans import warehouse as wh
from shoplake.plans.month_end import MonthLedger

CUST, PROD = customers("C000000001"), products("P00001")


def _totals(spark, lines, cm, pm, root):
    """Totals by order month of the corrected fact that ``lines`` alone leave."""
    load, sales = wh.run_batches(lines, cm, pm), daily.DailySales(spark, root)
    orders = wh.fact_rows(load)
    sales.fact.replace(orders, orders.select("order_date"))
    daily.apply_corrections(load, sales.fact)
    found = defaultdict(lambda: [0, 0, 0])
    for r in sales.fact.read().collect():
        total = found[f"{r['order_date']:%Y-%m}"]
        total[0] += 1
        total[1] += r["revenue"] if r["status"] == "completed" else 0
        total[2] += r["revenue"] if r["status"] == "returned" else 0
    return found


def _files():
    """Events that are sent again later with another status, revenue, month or order id."""
    pick, sent = random.Random(9), []
    for day in (0, 12, 25, 33, 40, 95, 100):
        lines = []
        for n in range(12):
            again = sent and pick.random() < 0.5
            number = pick.choice(sent) if again else len(sent) + 1
            if not again:
                sent.append(number)
            order = pick.choice([number, number, number, 500 + number % 3]) if again else number
            lines.append(event(number, order_id=f"O{order:012d}", status=pick.choice(["completed", "returned", "cancelled"]), revenue=pick.randint(1, 9),
                               quantity=pick.choice([1, 1, 1, 0]), event_time=f"2026-0{pick.randint(1, 3)}-11T10:00:00+00:00"))
        yield day, lines


def test_bookings_are_the_difference_between_month_ends(spark, scratch):
    lines, cm, pm = frames(spark, landed(list(_files())), CUST, PROD)
    ledger, want, before, kept = MonthLedger(spark, f"{scratch}/ledger"), {}, {}, set()
    for month, end in (("2026-01", "2026-01-31"), ("2026-02", "2026-02-28"), ("2026-04", "2026-04-30")):
        so_far = lines.filter(f"landing_date <= '{end}'")
        now = _totals(spark, so_far, cm, pm, f"{scratch}/{month}")
        for key in set(now) | set(before):
            change = [a - b for a, b in zip(now.get(key, [0] * 3), before.get(key, [0] * 3))]
            if any(change):
                want[month, key] = (*change, change[1] - change[2])
        before = now
        if month != "2026-02":  # closed together with the month after it
            rows = ledger.close(wh.run_batches(so_far, cm, pm)).collect()
            assert {(r[0], r[1]): tuple(r)[2:] for r in rows} == want
            assert kept <= set(map(tuple, rows))
            kept = set(map(tuple, rows))
    assert any(min(v[:3]) < 0 for v in want.values())
    files = set(ledger.table.spark.read.parquet(f"{scratch}/ledger/data").inputFiles())
    ledger.close(wh.run_batches(lines, cm, pm))
    assert files == set(ledger.table.spark.read.parquet(f"{scratch}/ledger/data").inputFiles())
