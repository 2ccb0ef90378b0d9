"""The tolerant and strict scans against Python's strict JSON reading."""

import json

import pytest
from pyspark.sql import functions as F

from lines import LINE_SCHEMA, event, landed
from sequential_model import parse_line
from shoplake.functions.text import plain_decimal
from shoplake.plans.warehouse_queries import event_corrections_dropped, event_duplicates
from shoplake.sources.events import event_scan_strict, event_scan_tolerant, parse_events

# Made-up lines: clean, corrupted, blank, non-objects and odd members.
ODD_LINES = [
    event(1), "", "   ", "\t", "null", "[]", "42", '"heartbeat"', '{"a": 1, "a": 2}',
    '{"revenue": NaN}', '{"revenue": Infinity}', event(2)[:40], event(3) + " trailing",
    event(4) + '{"x": 1}', '{"event_id": 7, "revenue": "129.40", "quantity": 1.0}',
    '{"event_id":"E1","revenue":129.40,"quantity":2.7,"notes":"' + "n" * 5000 + '"}',
    ' {"event_id": "E2", "status": null, "revenue": -20} ', '{"o": {"revenue": 1}, "revenue": 3}',
    '{"revenue": 129.40, "o": [{"revenue": 1.10}], "quantity" : 1e2}', '{"o": {"revenue": 129.4, "quantity": 5}, "revenue": 129.40}',
    r'{"a": "{\"revenue\": 5", "x\"revenue": 7.0, "revenue": 6.50, "quantity": "\"2\""}', '{"o": {"revenue": 1}}',
    '{"revenue": {"a": 1,  "revenue":[1, 2]} , "quantity":[ ]}', '{ "quantity" :\t[{"b": "]"},  2] }', '{"k": "revenue", "revenue"\t: "a, b" }',
]


def _written(line, name):
    """The member's text, found by decoding one JSON value after the other."""
    decoder, at = json.JSONDecoder(), line.index("{") + 1
    space = lambda i: i + len(line[i:]) - len(line[i:].lstrip(" \t\r\n,:"))
    while line[at := space(at)] != "}":
        key, at = decoder.raw_decode(line, at)
        start = space(at)
        _, at = decoder.raw_decode(line, start)
        if key == name:
            return line[start:at]


def test_tolerant_scan_matches_strict_json(spark):
    rows = landed([(0, ODD_LINES)])
    out = {r["arrival"]: r for r in event_scan_tolerant(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    for row in rows:
        got, obj = out[row["arrival"]], parse_line(row["line"])
        assert got["parsed"] == (obj is not None), row["line"][:60]
        if obj is None:
            assert got["event_id"] is None and got["revenue_json"] is None
            continue
        for name in ("event_id", "order_id", "status", "event_time"):
            assert got[name] == (obj.get(name) if isinstance(obj.get(name), str) else None)
        assert got["revenue_json"] == _written(row["line"], "revenue")
        assert got["quantity_json"] == _written(row["line"], "quantity")


def test_strict_scan_skips_blank_and_fails_on_malformed(spark):
    good = spark.createDataFrame(landed([(0, [event(1), "", "  ", event(2)])]), LINE_SCHEMA)
    assert [r["event_id"] for r in event_scan_strict(good).orderBy("arrival").collect()] == [
        "E000000000001", "E000000000002"]
    bad = spark.createDataFrame(landed([(0, [event(1), event(2)[:30]])]), LINE_SCHEMA)
    with pytest.raises(Exception, match="malformed JSON line"):
        event_scan_strict(bad).collect()


def test_measures_are_exact_however_long(spark):
    # Made-up measures with more decimals than a column keeps.
    cases = {"1.00000000001": (False, "1.00"), "1e-12": (False, "0.00"), "1.0": (True, "1.00"), "2.00000000000000000001": (False, "2.00"), "1e2": (True, "100.00"),
             "1.00499999999999": (False, "1.00"), "1.005": (False, "1.01"), "3": (True, "3.00"), "0.99999999999": (False, "1.00")}
    rows = landed([(0, ['{"revenue": %s, "quantity": %s}' % (n, n) for n in cases])])
    got = parse_events(spark.createDataFrame(rows, LINE_SCHEMA)).orderBy("arrival").collect()
    assert [(r["whole_quantity"], str(r["v_revenue"])) for r in got] == list(cases.values())
    passes = spark.createDataFrame([(n,) for n in cases], "text string").select(plain_decimal(F.col("text"))).collect()
    assert [None if r[0] is None else str(r[0]) for r in passes] == [None if "e" in n else text for n, (_, text) in cases.items()]


def _parses(df):
    return sum(df._jdf.queryExecution().optimizedPlan().toString().count(mark) for mark in ("parseJson", "ArrowEvalPython"))


def test_lines_are_parsed_once_whatever_is_filtered(spark):
    lines = spark.createDataFrame(landed([(0, [event(1), event(2, event_id=7)])]), LINE_SCHEMA)
    some = parse_events(lines).filter("parsed and t_event_id = 'string'").filter("v_revenue > 1").select("event_id", "v_quantity")
    assert _parses(some) == 1 and [tuple(r) for r in some.collect()] == [("E000000000001", 1)]


def test_half_a_surrogate_pair_is_replaced(spark):
    lines = spark.createDataFrame(landed([(0, [r'{"event_id": "E\ud83d", "order_id": "😀"}'])]), LINE_SCHEMA)
    assert tuple(parse_events(lines).select("event_id", "order_id").first()) == ("E?", "\U0001f600")


def test_duplicates_parse_no_line_twice(spark, scratch):
    spark.createDataFrame(landed([(0, [event(1), event(2), event(1)])]), LINE_SCHEMA).write.parquet(f"{scratch}/order_event_lines.parquet")
    marked = event_duplicates(spark, scratch)
    assert _parses(marked) == 0  # the ids are stored before they are grouped and joined
    assert [r["is_duplicate"] for r in marked.orderBy("arrival").collect()] == [False, False, True]


def test_corrections_parse_a_pair_once(spark, scratch):
    rows = landed([(0, [event(1), event(2), event(1, revenue=7, channel="web"), event(2)])])
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(f"{scratch}/order_event_lines.parquet")
    found = event_corrections_dropped(spark, scratch)
    assert _parses(found) == 2  # one for each line of the pair
    assert [tuple(r) for r in found.collect()] == [(3, "E000000000001", 1, ["channel", "revenue"])]
