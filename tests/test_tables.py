"""The whole smallest landed tables against the line-by-line models."""

import os

import pyarrow.parquet as pq

from sequential_model import run_load, silver_model
from shoplake.plans import medallion
from shoplake.plans import warehouse as wh
from shoplake.plans import warehouse_queries as wq
from shoplake.sources import tables as T


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def test_load_of_the_landed_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = wh.run_batches(T.event_lines(spark, folder), T.customer_master(spark, folder),
                         T.product_master(spark, folder))
    expected, state = run_load(_rows(folder, "order_event_lines"), _rows(folder, "customer_master"),
                               _rows(folder, "product_master"))
    got = {r["source_file"]: r.asDict() for r in out.batches.select(*wh.BATCH_COLUMNS).collect()}
    assert got == {r["source_file"]: r for r in expected}
    assert wq.warehouse_quality_report(spark, folder).first().asDict() == {
        "unique_order_ids": True, "nonnegative_revenue": True, "valid_customer_fk": True,
        "valid_product_fk": True, "has_rows": True}
    assert sum(r["orders"] for r in wq.net_daily_sales(spark, folder).collect()) == len(state["fact"])


def test_silver_of_the_landed_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    current_c = {r["customer_id"] for r in wq.current_customers(spark, folder).collect()}
    current_p = {r["product_id"] for r in wq.current_products(spark, folder).collect()}
    clean, rejected, dups, events = silver_model(_rows(folder, "order_event_lines"), current_c, current_p)
    counts = medallion.silver_counts(spark, folder).first()
    assert (counts["clean"], counts["rejected"], counts["duplicates"], counts["events"]) == (
        len(clean), len(rejected), dups, events)
    got = sorted((r["arrival"], r["reason"]) for r in medallion.silver_rejected_orders(spark, folder).collect())
    assert got == sorted(rejected)
