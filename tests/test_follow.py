"""Loading made-up files as they land equals loading them at once."""

from lines import customers, event, frames, landed, products
from shoplake.plans import warehouse as wh
from shoplake.plans.follow import follow, landed_stream
from shoplake.plans.incremental import WarehouseLake

ROWS = landed([(0, [event(1), event(2, revenue=-20), "not json"]), (1, [event(3, order_id="O000000000001"), event(4)]), (2, [event(4), event(1), event(5)])])


def test_a_stream_goes_on_where_it_stopped(spark, scratch):
    lines, cm, pm = frames(spark, ROWS, customers("C000000001"), products("P00001"))
    whole, parts = WarehouseLake(spark, f"{scratch}/whole"), WarehouseLake(spark, f"{scratch}/parts")
    whole.load(lines, cm, pm)
    reports = []
    for first, last in ((1, 5), (6, 8)):
        lines.filter(f"arrival between {first} and {last}").coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
        follow(parts, landed_stream(spark, f"{scratch}/landed", 1), cm, pm, f"{scratch}/progress", lambda: reports.append(parts.daily_sales().first()["orders"]))
    rows = lambda lake: [tuple(r) for r in lake.batches().orderBy("batch_start").select(*wh.BATCH_COLUMNS).collect()]
    assert rows(parts) == rows(whole) and reports == [1, 3]
    assert sorted(parts.fact_orders().select(*wh.FACT_COLUMNS).collect()) == sorted(whole.fact_orders().select(*wh.FACT_COLUMNS).collect())
