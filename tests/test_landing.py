"""Importing landed files: positions, text and columns, however the files are cut."""

import os

from shoplake.sources.landing import _records, import_landing


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_quoted_values_keep_their_line_breaks(spark, scratch):
    _write(f"{scratch}/landing/orders/ingest_date=2026-01-01/shard-000.jsonl", "{}\n")
    _write(f"{scratch}/landing/products/delivery_date=2026-01-01/products.csv", "product_id,category,unit_cost\nP1,Home,1\n")
    _write(f"{scratch}/landing/customers/delivery_date=2026-01-01/customers.csv", 'customer_id,region,segment\n'
           'C1,"North\n\n""upper"", part","SMB\r\nnew"\r\n\nC2,5" pipe,SMB\nC3,"a","b\n"\nC4,"x\ny","z\n,"\nC5,South,"never closed\nC6,North,SMB\n')
    import_landing(spark, scratch, f"{scratch}/bronze")
    people = spark.read.parquet(f"{scratch}/bronze/customer_master.parquet").orderBy("customer_id").collect()
    assert [tuple(r)[:3] + (r["row_no"],) for r in people] == [
        ("C1", 'North\n\n"upper", part', "SMB\r\nnew", 1), ("C2", '5" pipe', "SMB", 6), ("C3", "a", "b\n", 7), ("C4", "x\ny", "z\n,", 9),
        ("C5", "South", people[4]["segment"], 12), ("C6", "North", "SMB", 13)]


def test_files_come_back_whole_when_read_in_pieces(spark, scratch):
    files = {("2026-01-02", "shard-000"): [f"late {i} é" for i in range(200)], ("2026-01-01", "shard-001"): ["", " a ", "b\r", ""],
             ("2026-01-01", "shard-000"): ["x" * (i % 90) for i in range(300)]}
    for (day, name), lines in files.items():
        _write(f"{scratch}/landing/orders/ingest_date={day}/{name}.jsonl", "".join(f"{x}\n" for x in lines))
    _write(f"{scratch}/landing/customers/delivery_date=2026-01-01/customers.csv", 'customer_id,region,segment\nC1, North ,"a ""b"", c"\nC2,,SMB\n')
    _write(f"{scratch}/landing/customers/delivery_date=2026-02-01/customers.csv", "segment,extra,customer_id\r\nSMB,1,C3\r\n")
    _write(f"{scratch}/landing/products/delivery_date=2026-01-01/products.csv", "product_id,category,unit_cost\nP1,Home,\"12,50\"\n")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        spark.conf.set("spark.sql.files.openCostInBytes", "10")
        control = {r["source_file"]: tuple(r)[2:] for r in import_landing(spark, scratch, f"{scratch}/bronze").collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    got = spark.read.parquet(f"{scratch}/bronze/order_event_lines.parquet").orderBy("arrival").collect()
    want = [(str(day), f"landing/orders/ingest_date={day}/{name}.jsonl", n, line)
            for (day, name), lines in sorted(files.items()) for n, line in enumerate(lines, 1)]
    assert [(str(r["landing_date"]), r["source_file"], r["line_no"], r["line"]) for r in got] == want
    assert [r["arrival"] for r in got] == list(range(1, len(want) + 1))
    people = spark.read.parquet(f"{scratch}/bronze/customer_master.parquet").orderBy("customer_id").collect()
    assert [tuple(r)[:3] + (r["row_no"],) for r in people] == [("C1", " North ", 'a "b", c', 1), ("C2", None, "SMB", 2), ("C3", None, "SMB", 1)]
    assert control["landing/orders/ingest_date=2026-01-01/shard-001.jsonl"] == (4, 2, 5)
    assert control["landing/customers/delivery_date=2026-01-01/customers.csv"] == (2, 1, 22)
    assert control["landing/products/delivery_date=2026-01-01/products.csv"] == (1, 0, 11)


def test_files_without_records_are_reported(spark, scratch):
    """Made-up files: an empty one, one with a header alone, and a value with a line break."""
    _write(f"{scratch}/landing/orders/ingest_date=2026-01-01/shard-000.jsonl", "{}\n")
    _write(f"{scratch}/landing/orders/ingest_date=2026-01-02/shard-000.jsonl", "")
    _write(f"{scratch}/landing/products/delivery_date=2026-01-01/products.csv", "product_id,category,unit_cost\n")
    _write(f"{scratch}/landing/customers/delivery_date=2026-01-01/customers.csv", 'customer_id,region,segment\nC1,"a\nb",SMB\n')
    control = {(r["source_file"].split("/")[1], str(r["landing_date"])): tuple(r)[2:] for r in import_landing(spark, scratch, f"{scratch}/bronze").collect()}
    assert control == {("orders", "2026-01-01"): (1, 0, 2), ("orders", "2026-01-02"): (0, 0, 0), ("products", "2026-01-01"): (0, 0, 0), ("customers", "2026-01-01"): (1, 0, 7)}


def test_a_long_file_is_not_compared_line_with_line(spark):
    """A window up to the file's end would read, for each line, all that follow it."""
    lines = spark.createDataFrame([("a.csv", None, 1, "k")], "source_file string, landing_date date, line_no bigint, line string")
    assert "unboundedfollowing" not in _records(lines)._jdf.queryExecution().optimizedPlan().toString().lower()
