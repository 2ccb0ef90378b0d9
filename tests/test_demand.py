"""Products bought together and weekly forecasts, on made-up orders against plain Python."""

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from shoplake.operators.affinity import product_affinity

MONDAY = dt.date(2026, 1, 5)


@pytest.mark.parametrize("block", [512, 3])
def test_partners_equal_brute_force(spark, block):
    pick = random.Random(2)
    orders = [("all", f"P{n}") for n in range(24)] + [(f"C{pick.randrange(30)}", f"P{pick.randrange(22)}") for _ in range(150)]
    orders += orders[:40] + [("alone", "P99"), ("é", "p1"), ("é", "P1"), (None, "P1"), ("C1", None)]
    buyers = defaultdict(set)
    for customer, product in orders:
        if customer and product:
            buyers[product].add(customer)
    want = {}
    for a in buyers:
        shared = [(-Fraction(len(buyers[a] & buyers[b]) ** 2, len(buyers[b])), b) for b in buyers if a != b and buyers[a] & buyers[b]]
        want |= {(a, n): (b, len(buyers[a] & buyers[b])) for n, (_, b) in enumerate(sorted(shared)[:10], 1)}
    rows = product_affinity(spark.createDataFrame(orders, "customer_id string, product_id string"), block=block).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in rows} == want and len(rows) == len(want)
    for r in rows:
        assert r["similarity"] == pytest.approx(r[3] / (len(buyers[r[0]]) * len(buyers[r[2]])) ** 0.5) and r["similarity"] <= 1


def _sales(weeks, seed=1):
    """Products with rates of their own, one of which doubles half-way; nothing is sold in week 20."""
    pick = random.Random(seed)
    return [(f"P{p}", MONDAY + dt.timedelta(days=7 * w + pick.randrange(7)), pick.randint(1, 3)) for w in range(weeks) if w != 20
            for p in range(12) for _ in range(pick.randint(0, 2 * (p + 1) * (2 if p == 3 and w > 25 else 1)))]
