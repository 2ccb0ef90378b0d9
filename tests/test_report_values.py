"""Every report on the smallest landed tables, against plain Python over the line-by-line models."""

import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from sequential_model import _silver_reason, known_keys, parse_line, reference_reason, run_load, silver_model
from shoplake.operators.quality import warehouse_quality_report
from shoplake.plans import cross_path, medallion
from shoplake.plans import warehouse_queries as wq

CENT = Decimal("0.01")
cents = lambda v: v.quantize(CENT, ROUND_HALF_UP)
percent = lambda part, whole: cents(Decimal(100) * part / whole) if whole else None
net = lambda r: {"completed": r["revenue"], "returned": -r["revenue"]}.get(r["status"], Decimal(0))
month = lambda day: day.year * 12 + day.month - 1


@pytest.fixture(scope="module")
def model(data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lines, cm, pm = (pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in ("order_event_lines", "customer_master", "product_master"))
    _, state = run_load(lines, cm, pm)
    latest = lambda rows, key: {r[key]: r for r in sorted(rows, key=lambda r: (r["delivery_date"], r["row_no"]))}
    lines = [{**r, "obj": parse_line(r["line"])} for r in sorted(lines, key=lambda r: r["arrival"])]
    return SimpleNamespace(folder=folder, lines=lines, parsed=[r for r in lines if r["obj"] is not None], cm=cm, pm=pm, fact=list(state["fact"].values()),
                           quarantine=state["quarantine"], customers=latest(cm, "customer_id"), products=latest(pm, "product_id"))


def _grouped(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups


def _category(m):
    groups = _grouped(m.fact, lambda r: m.products[r["product_id"]]["category"])
    return [(k, len(g), cents(sum(map(net, g))), percent(sum(r["status"] == "returned" for r in g), len(g))) for k, g in groups.items()]


def _segments(m):
    groups = _grouped(m.fact, lambda r: (m.customers[r["customer_id"]]["segment"], m.customers[r["customer_id"]]["region"]))
    return [(*k, n := len({r["customer_id"] for r in g}), cents(sum(map(net, g))), cents(Decimal(sum(map(net, g))) / n)) for k, g in groups.items()]


def _growth(m):
    months = sorted((k, sum(map(net, g))) for k, g in _grouped(m.fact, lambda r: r["order_date"].strftime("%Y-%m")).items())
    return [(k, cents(v), percent(v - months[i - 1][1], months[i - 1][1]) if i else None) for i, (k, v) in enumerate(months)]


def _late(m):
    return [(k, len(g), cents(sum(map(net, g)))) for k, g in _grouped(m.fact, lambda r: (r["landing_date"] - r["order_date"]).days).items()]


def _cohorts(m):
    active = {k: {month(r["order_date"]) for r in g} for k, g in _grouped(m.fact, lambda r: r["customer_id"]).items()}
    sizes = Counter(min(v) for v in active.values())
    seen = Counter((min(v), at) for v in active.values() for at in v)
    return [(f"{c // 12:04d}-{c % 12 + 1:02d}", at - c, sizes[c], n, percent(n, sizes[c])) for (c, at), n in seen.items()]


def _kept(m):
    kept = {}
    for r in m.parsed:
        if isinstance(r["obj"].get("event_id"), str) and r["obj"].get("ingested_at") is not None:
            kept.setdefault(r["obj"]["event_id"], r)
    return kept


def _duplicates(m):
    kept = {k: r["arrival"] for k, r in _kept(m).items()}
    ids = [(r["arrival"], r["obj"]["event_id"]) for r in m.parsed if isinstance(r["obj"].get("event_id"), str)]
    return [(at, i, kept.get(i), kept.get(i, at) < at) for at, i in ids]


def _dropped(m):
    kept, out, none = _kept(m), [], object()
    typed = lambda v: (type(v) is not bool and isinstance(v, (int, float)), v)
    for r in m.parsed:
        first = kept.get(r["obj"].get("event_id")) if isinstance(r["obj"].get("event_id"), str) else None
        if first and first["arrival"] < r["arrival"]:
            a, b = r["obj"], first["obj"]
            if changed := sorted(k for k in a.keys() | b.keys() if typed(a.get(k, none)) != typed(b.get(k, none))):
                out.append((r["arrival"], a["event_id"], first["arrival"], changed))
    return out


def _references(m):
    text = lambda v: v if isinstance(v, str) else None
    return [(r["arrival"], text(r["obj"].get("customer_id")), text(r["obj"].get("product_id")), reference_reason(
        r["obj"], known_keys(m.cm, "customer_id", r["landing_date"]), known_keys(m.pm, "product_id", r["landing_date"]))) for r in m.parsed]


def _unretried(m):
    out = []
    for event_id, (reason, payload) in m.quarantine.items():
        for label, rows in (("customer", m.cm), ("product", m.pm)):
            key = parse_line(payload).get(f"{label}_id") if reason == f"unknown {label}" else None
            if days := [r["delivery_date"] for r in rows if r[f"{label}_id"] == key]:
                out.append((event_id, reason, key, min(days)))
    return out


def _silver(m):
    return silver_model(m.lines, m.customers, m.products)


def _lost(m):
    rejected, out = dict(_silver(m)[1]), []
    for order, rows in _grouped([r for r in m.parsed if isinstance(r["obj"].get("order_id"), str) and r["obj"]["order_id"]], lambda r: r["obj"]["order_id"]).items():
        good = [r["arrival"] for r in rows[1:] if not _silver_reason(r["obj"], m.customers, m.products)]
        if rows[0]["arrival"] in rejected and good:
            out.append((order, rows[0]["arrival"], rejected[rows[0]["arrival"]], good[0]))
    return out


def _clean(m):
    clean = set(_silver(m)[0])
    return {r["obj"]["order_id"]: r for r in m.parsed if r["arrival"] in clean}


def _divergence(m):
    warehouse, silver = {r["order_id"] for r in m.fact}, set(_clean(m))
    return [(o, o in warehouse, o in silver) for o in warehouse ^ silver]


def _reasons(m):
    counts = Counter(("warehouse", reason) for reason, _ in m.quarantine.values()) + Counter(("silver", reason) for _, reason in _silver(m)[1])
    return [(*k, n) for k, n in counts.items()]


@pytest.mark.parametrize("query, expected", [
    (wq.net_category_performance, _category), (wq.net_customer_segments, _segments), (wq.net_monthly_growth, _growth), (wq.late_arrival_profile, _late),
    (wq.cohort_retention, _cohorts), (wq.event_duplicates, _duplicates), (wq.event_corrections_dropped, _dropped), (wq.reference_rejects, _references),
    (wq.unretried_reference_rejects, _unretried), (medallion.silver_lost_corrections, _lost), (cross_path.path_divergence, _divergence),
    (cross_path.reject_reason_summary, _reasons)], ids=lambda f: f.__name__)
def test_report(spark, model, query, expected):
    assert sorted(map(repr, (tuple(r) for r in query(spark, model.folder).collect()))) == sorted(map(repr, expected(model)))


def test_gold_totals(spark, model):
    sales = [(Decimal(str(r["obj"]["revenue"])), Decimal(str(r["obj"]["quantity"])), model.products[r["obj"]["product_id"]]) for r in _clean(model).values()]
    cost = sum(q.quantize(Decimal(1), ROUND_HALF_UP) * Decimal(p["unit_cost"].strip()) for _, q, p in sales)
    revenue = sum(r for r, _, _ in sales)
    got = medallion.gold_fact_totals(spark, model.folder).first()
    assert tuple(got) == (len(sales), revenue, cost, revenue - cost, len({p["category"] for _, _, p in sales}))


@pytest.mark.parametrize("rows, failing", [
    ([("O1", "C1", "P1", 5), ("O1", "C1", "P1", 5)], "unique_order_ids"), ([("O1", "C1", "P1", -1)], "nonnegative_revenue"),
    ([("O1", "C9", "P1", 5)], "valid_customer_fk"), ([("O1", "C1", None, 5)], "valid_product_fk"), ([], "has_rows")])
def test_each_warehouse_check_fails_on_its_own_fault(spark, scratch, rows, failing):
    """Made-up facts, each with one fault."""
    fact = spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, revenue int")
    report = warehouse_quality_report(fact, spark.createDataFrame([("C1",)], "customer_id string"), spark.createDataFrame([("P1",)], "product_id string"))
    assert [k for k, v in report.first().asDict().items() if not v] == [failing]
    with pytest.raises(wq.QualityCheckFailed, match=failing):
        wq.export_quality(report, f"{scratch}/report")
