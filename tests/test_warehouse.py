"""The set-wise incremental load against the line-by-line model, on made-up lines."""

import json
import random

from pyspark.sql import functions as F

from lines import REMOVE, customers, event, frames, landed, products
from sequential_model import run_load
from shoplake.plans import warehouse as wh


def check_against_model(spark, rows, cust, prod):
    lines, cm, pm = frames(spark, rows, cust, prod)
    out = wh.run_batches(lines, cm, pm)
    expected_rows, state = run_load(rows, cust, prod)
    got = {r["source_file"]: r.asDict() for r in out.batches.select(*wh.BATCH_COLUMNS).collect()}
    assert got == {r["source_file"]: r for r in expected_rows}
    fact = {r["order_id"]: r for r in wh.fact_rows(out).collect()}
    assert set(fact) == set(state["fact"])
    for oid, r in fact.items():
        e = state["fact"][oid]
        assert (r["event_id"], r["customer_id"], r["status"], r["order_date"], r["quantity"]) == (
            e["event_id"], e["customer_id"], e["status"], e["order_date"], e["quantity"])
        assert r["revenue"] == e["revenue"]
    q = wh.quarantine_view(wh.reject_rows(out).select("event_id", "reason", "payload", "arrival"))
    assert {r["event_id"]: (r["reason"], r["payload"]) for r in q.collect()} == state["quarantine"]
    archive = {r["event_id"]: r["payload"] for r in wh.archive_rows(out).collect()}
    assert archive == {k: v[0] for k, v in state["archive"].items()}
    return out


def test_fates_in_order(spark):
    rows = landed([
        (0, [event(1), event(1), event(2, revenue=-20), "", "   ", '{"event_id": "E1"', "[1, 2]",
             event(3, event_id=REMOVE), event(4, ingested_at=REMOVE), event(5, customer_id="C999"),
             event(6, product_id=" P00001"), event(7, order_id=""), event(8, event_time="junk"),
             event(9, quantity=0.5), event(10, quantity=1.0), event(11, status="Completed"),
             event(12, revenue="10.50"), '{"a": 1, "a": 2}', '{"revenue": NaN}', event(13) + " x"]),
        (1, [event(4), event(1, status="returned"), event(14, revenue=0)]),
    ])
    out = check_against_model(spark, rows, customers("C000000001"), products("P00001"))
    reasons = {r["event_id"]: r["reason"] for r in wh.reject_rows(out).collect()}
    assert reasons["E000000000002"] == "invalid measure or status"
    assert reasons["E000000000005"] == "unknown customer"
    assert reasons["E000000000008"] == "invalid type: event_time"
    assert reasons["E000000000012"] == "invalid type: revenue"
    assert reasons["E000000000004"] == "missing field: ingested_at"


def test_conflicting_batch_commits_nothing_and_frees_its_ids(spark):
    # The second file reuses an order id under a new event id, so it commits
    # nothing; its other event is then accepted from a later re-send.
    rows = landed([
        (0, [event(1), event(2)]),
        (1, [event(3, order_id="O000000000001"), event(4)]),
        (2, [event(4), event(5), event(6, order_id="O000000000005")]),
        (3, [event(7)]),
    ])
    out = check_against_model(spark, rows, customers("C000000001"), products("P00001"))
    assert out.failed_batches.count() == 2
    conflicts = {r["event_id"]: r["conflict"] for r in out.conflicts.collect()}
    assert conflicts == {"E000000000003": "earlier batch", "E000000000006": "same batch"}


def test_independent_failures_settle_together(spark, monkeypatch):
    steps, judge = [], wh._evaluate
    monkeypatch.setattr(wh, "_evaluate", lambda *a: steps.append(1) or judge(*a))
    files = [(0, [event(n) for n in range(1, 13)])]
    files += [(1, [event(100 + n, order_id=f"O{n:012d}"), event(200 + n)]) for n in range(1, 13)]
    out = check_against_model(spark, landed(files), customers("C000000001"), products("P00001"))
    assert out.failed_batches.count() == 12 and len(steps) == 2


def test_keys_known_from_their_delivery_day(spark):
    rows = landed([(0, [event(1, customer_id="C2")]), (5, [event(2, customer_id="C2")])])
    cust = customers("C000000001") + customers("C2", day=3)
    check_against_model(spark, rows, cust, products("P00001"))


def _random_lines(seed):
    rnd = random.Random(seed)
    files = []
    for f in range(8):
        lines = []
        for _ in range(rnd.randint(0, 9)):
            n = rnd.randint(1, 25)
            over = {}
            if rnd.random() < 0.2:
                over["order_id"] = f"O{rnd.randint(1, 25):012d}"
            if rnd.random() < 0.1:
                over["ingested_at"] = REMOVE
            if rnd.random() < 0.1:
                over["revenue"] = rnd.choice([-20, "5", None, 0, 12.345])
            if rnd.random() < 0.1:
                over["customer_id"] = rnd.choice(["C3", "c000000001", None])
            if rnd.random() < 0.05:
                over["event_id"] = REMOVE
            line = event(n, **over)
            if rnd.random() < 0.05:
                line = line[: rnd.randint(0, len(line) - 1)]
            lines.append(line)
        files.append((f, lines))
    return landed(files)


def test_random_inputs_match_the_model(spark):
    for seed in range(4):
        rows = _random_lines(seed)
        if rows:
            check_against_model(spark, rows, customers("C000000001") + customers("C3", day=4),
                                products("P00001"))


def test_repartitioning_changes_nothing(spark):
    rows = _random_lines(11)
    lines, cm, pm = frames(spark, rows, customers("C000000001"), products("P00001"))
    a = wh.run_batches(lines, cm, pm).batches.select(*wh.BATCH_COLUMNS)
    b = wh.run_batches(lines.repartition(7, F.rand(3)), cm, pm).batches.select(*wh.BATCH_COLUMNS)
    assert sorted(a.collect()) == sorted(b.collect())


def test_payload_kept_exactly(spark):
    raw = '{"event_id":"E000000000001", "order_id":"O1","customer_id":"C000000001","product_id":"P00001",' \
          '"event_time":"2026-01-01T23:30:00-05:00","ingested_at":"x","status":"completed",' \
          '"revenue":129.40,"quantity":2}'
    rows = landed([(0, [raw])])
    lines, cm, pm = frames(spark, rows, customers("C000000001"), products("P00001"))
    out = wh.run_batches(lines, cm, pm)
    fact = wh.fact_rows(out).collect()
    assert fact[0]["order_date"].isoformat() == "2026-01-01"
    assert str(fact[0]["revenue"]) == "129.40"
    assert wh.archive_rows(out).collect()[0]["payload"] == raw
    assert json.loads(raw)["quantity"] == fact[0]["quantity"]
