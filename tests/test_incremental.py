"""The writing job: replays add nothing, restarts lose nothing, split runs equal one run."""

import threading

import pytest
from pyspark.sql import functions as F

from lines import REMOVE, customers, event, frames, landed, products
from sequential_model import run_load
from shoplake.plans import warehouse as wh
from shoplake.plans.incremental import TABLES, WRITE_STEPS, StopRequested, WarehouseLake
from shoplake.sources import published

ROWS = landed([
    (0, [event(1), event(2, revenue=-20), "not json"]),
    (1, [event(3, order_id="O000000000001"), event(4)]),
    (2, [event(4), event(1, status="returned"), event(5)]),
])
CUST, PROD = customers("C000000001"), products("P00001")


def _tables(lake):
    fact = sorted(tuple(r) for r in lake.fact_orders().select(*wh.FACT_COLUMNS).collect())
    raw = sorted(tuple(r) for r in lake.raw_events().select("event_id", "payload", "ingested_at").collect())
    quarantine = sorted(tuple(r) for r in lake.quarantine().select("event_id", "reason", "payload").collect())
    return fact, raw, quarantine


def test_load_matches_model_and_replay_inserts_nothing(spark, scratch):
    lines, cm, pm = frames(spark, ROWS, CUST, PROD)
    lake = WarehouseLake(spark, f"{scratch}/lake")
    first = [r.asDict() for r in lake.load(lines, cm, pm).collect()]
    expected, state = run_load(ROWS, CUST, PROD)
    assert first == expected
    before = _tables(lake)
    second = [r.asDict() for r in lake.load(lines, cm, pm).collect()]
    replay, _ = run_load(ROWS, CUST, PROD, state)
    assert second == replay
    assert all(r["inserted"] in (0, None) for r in second)
    assert _tables(lake) == before
    history = lake.run_history().orderBy("run_id").collect()
    assert [r["run_id"] for r in history] == list(range(1, len(history) + 1))
    assert all(r["received"] == r["inserted"] + r["duplicates"] + r["rejected"] for r in history)


def test_a_replay_settles_no_archived_event_again(spark, scratch, monkeypatch):
    lines, cm, pm = frames(spark, ROWS, CUST, PROD)
    lake, settled, settle = WarehouseLake(spark, f"{scratch}/lake"), [], wh.settle_batches
    lake.load(lines, cm, pm)
    archived = {r[0] for r in lake.raw_events().select("event_id").collect()}
    monkeypatch.setattr(wh, "settle_batches", lambda shared: settled.extend(r["event_id"] for r in shared.collect()) or settle(shared))
    lake.load(lines, cm, pm)
    assert archived and not archived & set(settled)


@pytest.mark.parametrize("step", WRITE_STEPS)
def test_restart_after_any_write(spark, scratch, step):
    lines, cm, pm = frames(spark, ROWS, CUST, PROD)
    whole = WarehouseLake(spark, f"{scratch}/whole")
    whole.load(lines, cm, pm)
    lake = WarehouseLake(spark, f"{scratch}/restart")
    first_two = lines.filter(lines.arrival <= 5)
    lake.load(first_two, cm, pm, resume=True)
    with pytest.raises(StopRequested):
        lake.load(lines, cm, pm, resume=True, stop_after=step)
    lake.load(lines, cm, pm, resume=True)
    assert _tables(lake) == _tables(whole)
    got = sorted(tuple(r) for r in lake.batches().select(*wh.BATCH_COLUMNS).collect())
    want = sorted(tuple(r) for r in whole.batches().select(*wh.BATCH_COLUMNS).collect())
    assert got == want


def test_a_resumed_run_does_no_finished_work_again(spark, scratch, monkeypatch):
    lines, cm, pm = frames(spark, ROWS, CUST, PROD)
    whole, lake = WarehouseLake(spark, f"{scratch}/whole"), WarehouseLake(spark, f"{scratch}/restart")
    whole.load(lines, cm, pm)
    runs, writes, settle, write = [], [], wh.run_batches, lake._write
    monkeypatch.setattr(wh, "run_batches", lambda *a: runs.append(1) or settle(*a))
    monkeypatch.setattr(lake, "_write", lambda df, name, ingest: writes.append(name) or write(df, name, ingest))
    for step in ("raw_events", "quarantine"):
        with pytest.raises(StopRequested):
            lake.load(lines, cm, pm, resume=True, stop_after=step)
    lake.load(lines, cm, pm, resume=True)
    assert len(runs) == 1 and len(writes) == len(set(writes)) == 7
    assert _tables(lake) == _tables(whole)


def test_a_stopped_run_over_other_lines_is_not_taken_up(spark, scratch):
    lines, cm, pm = frames(spark, ROWS, CUST, PROD)
    whole, lake = WarehouseLake(spark, f"{scratch}/whole"), WarehouseLake(spark, f"{scratch}/restart")
    whole.load(lines, cm, pm)
    for some in (lines, lines.filter("arrival <= 3")):
        with pytest.raises(StopRequested):
            lake.load(some, cm, pm, resume=True, stop_after="fact_orders")
    lake.load(lines, cm, pm, resume=True)
    assert _tables(lake) == _tables(whole)


def test_reports_written(spark, scratch):
    lines, cm, pm = frames(spark, ROWS, CUST, PROD)
    lake = WarehouseLake(spark, f"{scratch}/lake")
    lake.load(lines, cm, pm)
    lake.export_reports()
    daily = spark.read.option("header", True).csv(f"{scratch}/lake/reports/daily_sales").collect()
    assert [r["order_date"] for r in daily] == ["2026-01-01"]
    quality = spark.read.json(f"{scratch}/lake/reports/quality_report").first().asDict()
    assert all(quality.values())


def test_repair_takes_in_what_the_load_left_out(spark, scratch):
    rows = landed([
        (0, [event(1), event(2, customer_id="C2"), event(3, product_id="P9"), event(4, customer_id="C2", order_id="O000000000001")]),
        (1, [event(5), event(6, order_id="O000000000001"), event(7, customer_id="C2"), "not json", event(5), event(1), event(8, ingested_at=REMOVE)]),
        (2, [event(9, order_id="O000000000005"), event(10, order_id="O000000000005")]),
    ])
    lines, cm, pm = frames(spark, rows, CUST + customers("C2", day=5), PROD)
    lake = WarehouseLake(spark, f"{scratch}/lake")
    lake.load(lines, cm, pm)
    got = {r["arrival"]: tuple(r)[2:] for r in lake.repair(lines, cm, pm).collect()}
    name, failed, conflict = lambda n: f"E{n:012d}", "failed batch", "order conflict"
    assert got == {
        2: (name(2), "quarantine", "inserted", None), 3: (name(3), "quarantine", "rejected", "unknown product"), 4: (name(4), "quarantine", "rejected", conflict),
        5: (name(5), failed, "inserted", None), 6: (name(6), failed, "rejected", conflict), 7: (name(7), failed, "inserted", None),
        8: (None, failed, "rejected", "malformed json"), 9: (name(5), failed, "duplicate", None), 10: (name(1), failed, "duplicate", None),
        11: (name(8), failed, "rejected", "missing field: ingested_at"), 12: (name(9), failed, "rejected", conflict), 13: (name(10), failed, "rejected", conflict)}
    fact, raw, quarantine = _tables(lake)
    assert [r[1] for r in fact] == [name(n) for n in (1, 2, 5, 7)] and len({r[0] for r in fact}) == 4
    assert [r[0] for r in raw] == [name(n) for n in (1, 2, 3, 4, 5, 6, 7, 9, 10)]
    assert {r[0][-1]: r[1] for r in quarantine} == {"3": "unknown product", "4": conflict, "6": conflict, "8": "missing field: ingested_at", "9": conflict,
                                                    "0": conflict} | {quarantine[-1][0][-1]: "malformed json"}
    last = lake.run_history().orderBy("run_id").collect()[-1]
    assert (last["received"], last["inserted"], last["duplicates"], last["rejected"]) == (12, 3, 2, 7)
    again = lake.repair(lines, cm, pm)
    assert again.filter("outcome = 'inserted'").count() == 0 and _tables(lake)[0] == fact and _tables(lake)[1] == raw


def test_compaction_changes_files_alone(spark, scratch, monkeypatch):
    lines, cm, pm = frames(spark, ROWS, CUST, PROD)
    plain, lake = WarehouseLake(spark, f"{scratch}/plain"), WarehouseLake(spark, f"{scratch}/lake")
    batches = lambda rows: sorted(tuple(r) for r in rows.select(*wh.BATCH_COLUMNS).collect())
    for last in (3, 5):
        for one in (plain, lake):
            one.load(lines.filter(f"arrival <= {last}"), cm, pm, resume=True)
    before = _tables(lake)

    def stop(*_):
        raise StopRequested

    with monkeypatch.context() as stopped, pytest.raises(StopRequested):
        stopped.setattr(lake.merged, "switch", stop)
        lake.compact()
    assert _tables(lake) == before
    report = {r[0]: tuple(r)[1:] for r in lake.compact(ids_per_shard=1).collect()}
    assert {name: r[0] for name, r in report.items()} == {
        "fact_orders": len(before[0]), "raw_events": len(before[1]), "rejected_events": len(before[2]), "pipeline_runs": lake.run_history().count()}
    assert all(after == 1 <= files for _, files, after in report.values()) and report["fact_orders"][1] > 1
    assert _tables(lake) == before and batches(lake.batches()) == batches(plain.batches())

    one_id = spark.createDataFrame([("E000000000001",)], "event_id string")
    history = lake.known_ids("raw_events", [])(one_id)
    assert one_id.first() in history.collect() and history.count() < len(before[1])
    # New files and all earlier ones again: the merged history is known.
    assert batches(lake.load(lines, cm, pm)) == batches(plain.load(lines, cm, pm))
    assert _tables(lake) == _tables(plain)
    assert {r["files_after"] for r in lake.compact().collect()} == {1} and _tables(lake) == _tables(plain)
    assert lake.compact().filter("files_before <> files_after").isEmpty()


def test_a_load_reads_each_line_once(spark, scratch):
    lines, cm, pm = frames(spark, ROWS, CUST, PROD)
    seen = spark.sparkContext.accumulator(0)

    def note(line):
        seen.add(1)
        return line

    lake = WarehouseLake(spark, f"{scratch}/lake")
    lake.load(lines.withColumn("line", F.udf(note, "string").asNondeterministic()("line")), cm, pm)
    assert seen.value == len(ROWS)
    _, raw, quarantine = _tables(lake)
    text = {r["line"] for r in ROWS}
    assert raw and quarantine and {r[1] for r in raw} | {r[2] for r in quarantine} <= text


def test_compaction_writes_its_tables_side_by_side(spark, scratch, monkeypatch):
    lines, cm, pm = frames(spark, ROWS, CUST, PROD)
    lake, write = WarehouseLake(spark, f"{scratch}/lake"), published.lake.write_layer
    lake.load(lines, cm, pm)
    before, together = _tables(lake), threading.Barrier(len(TABLES) + 2, timeout=60)  # with the two lists of ids

    def meet(*args, **named):
        together.wait()
        write(*args, **named)

    monkeypatch.setattr(published.lake, "write_layer", meet)
    lake.compact()
    assert lake.merged.live() and _tables(lake) == before


def test_repair_classifies_each_line_once(spark, scratch, monkeypatch):
    """The made-up customer C2 is delivered after both of its events."""
    rows = landed([(0, [event(1), event(2, customer_id="C2")]), (1, [event(3, customer_id="C2")])])
    lines, cm, pm = frames(spark, rows, CUST + customers("C2", day=5), PROD)
    lake, classify, seen = WarehouseLake(spark, f"{scratch}/lake"), wh.classify_lines, spark.sparkContext.accumulator(0)
    lake.load(lines, cm, pm)

    def note(arrival):
        seen.add(1)
        return arrival

    counted = F.udf(note, "bigint").asNondeterministic()
    monkeypatch.setattr(wh, "classify_lines", lambda *a: classify(*a).withColumn("arrival", counted("arrival")))
    assert {r["outcome"] for r in lake.repair(lines, cm, pm).collect()} == {"inserted"}
    assert seen.value == 2
