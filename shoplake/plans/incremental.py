"""The incremental warehouse load as a job that keeps its tables in a lake folder.

Layout under the lake root, every table partitioned by ``ingest`` (one value
per run of the job):

  fact_orders/   accepted events
  raw_events/    first stored copy of every event id
  quarantine/    rejected lines with key, reason and raw line (latest wins per key)
  dim_customer/, dim_product/   delivery rows upserted before the batches that see them
  daily_sales/   per-day partial sums of the net daily report, one set per run
  batches/       one row per processed batch; written last, it commits the run
  merged/        whole versions of these tables, in few files, up to a run
  settled/       the fates of all lines of a run that can be resumed

Readers only see runs that have ``batches`` rows, so a run that stops between
writes leaves nothing visible; running again reuses the same run number and
overwrites only that run's folders.  Resumed with the same input, a run keeps the
fates and the tables that it has written whole, and goes on with the rest.  A run processes any number of landed
files, each one batch, in arrival order, against the state of committed runs.

``WarehouseLake.compact`` merges the files of all committed runs into a new version.
Readers take the tables from the live version and add the runs after it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import rules
from shoplake.operators import marts
from shoplake.operators.dimensions import upsert_dimension
from shoplake.operators.keyed import latest_per_key
from shoplake.operators.quality import warehouse_quality_report
from shoplake.plans import warehouse as wh
from shoplake.plans.warehouse_queries import QualityCheckFailed, export_quality, run_summary
from shoplake.session import stored, work_folder
from shoplake.sources import lake
from shoplake.sources import tables as T
from shoplake.sources.published import PublishedTables

FACT_SCHEMA = ("order_id string, event_id string, customer_id string, product_id string, order_date date, "
               "status string, revenue decimal(18,2), quantity int, landing_date date, arrival bigint, ingest int")
ARCHIVE_SCHEMA = "event_id string, payload string, ingested_at string, arrival bigint, ingest int"
QUARANTINE_SCHEMA = "event_id string, reason string, payload string, arrival bigint, landing_date date, ingest int"
BATCH_SCHEMA = ("source_file string, committed boolean, received bigint, inserted bigint, duplicates bigint, "
                "rejected bigint, fact_orders bigint, batch_start bigint, run_id bigint, landing_date date, "
                "processed_at timestamp, ingest int")
CUSTOMER_SCHEMA = "customer_id string, region string, segment string, delivery_date date, row_no int, ingest int"
PRODUCT_SCHEMA = "product_id string, category string, unit_cost string, delivery_date date, row_no int, ingest int"
DAILY_SCHEMA = ("order_date date, orders bigint, net decimal(28,2), completed_revenue decimal(28,2), "
                "completed bigint, returns bigint, ingest int")

# Every table with the column its merged files are sorted by.
TABLES = {"fact_orders": (FACT_SCHEMA, "order_id"), "raw_events": (ARCHIVE_SCHEMA, "event_id"), "quarantine": (QUARANTINE_SCHEMA, "event_id"),
          "batches": (BATCH_SCHEMA, "batch_start"), "dim_customer": (CUSTOMER_SCHEMA, "customer_id"), "dim_product": (PRODUCT_SCHEMA, "product_id"),
          "daily_sales": (DAILY_SCHEMA, "order_date")}

# Points between writes at which a run can be stopped, in write order.
WRITE_STEPS = ("dimensions", "raw_events", "fact_orders", "quarantine", "daily_sales")


QUARANTINED, FAILED_BATCH, ORDER_CONFLICT = "quarantine", "failed batch", "order conflict"


def _shard(key: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


class StopRequested(RuntimeError):
    """Raised when a run is asked to stop after a given write."""


@dataclass
class Committed:
    ingests: list       # those after the live merged version
    last_ingest: int
    last_run_id: int
    fact_rows: int
    last_landing: object


class WarehouseLake:
    """The tables of the incremental load under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merged = PublishedTables(spark, f"{self.root}/merged")

    # ------------------------------------------------------------ reading

    def _exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)

    def _merged_up_to(self) -> tuple[int, int]:
        """The last run in the live merged version, and how many shards its id lists have."""
        live = self.merged.live()
        return tuple(map(int, live["label"].split())) if live else (0, 0)

    def _recent(self, name: str, schema: str, ingests: list | None, after: int) -> DataFrame:
        if not self._exists(name):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(f"{self.root}/{name}").filter(F.col("ingest") > after)
        if ingests is not None:
            df = df.filter(F.col("ingest").isin(ingests) if ingests else F.lit(False))
        return df

    def _table(self, name: str, schema: str, ingests: list | None = None) -> DataFrame:
        """The merged rows and those of later runs, all or the given ones."""
        after, _ = self._merged_up_to()
        df = self._recent(name, schema, ingests, after)
        return df.unionByName(self.merged.read(name)) if after else df

    def committed(self) -> Committed:
        """Runs with batch rows, and the counters they leave; one small aggregate."""
        after, _ = self._merged_up_to()
        b = self._table("batches", BATCH_SCHEMA)
        row = b.agg(F.sort_array(F.collect_set(F.when(F.col("ingest") > after, F.col("ingest")))).alias("ingests"), F.max("ingest").alias("last"),
                    F.max("run_id").alias("run"), F.max("fact_orders").alias("facts"), F.max("landing_date").alias("day")).first()
        return Committed(list(row["ingests"] or []), row["last"] or 0, row["run"] or 0, row["facts"] or 0, row["day"])

    def known_ids(self, name: str, ingests: list) -> Callable[[DataFrame], DataFrame]:
        """A function that gives the ids of a table which may equal one of some wanted ids.

        Of the merged history only the shards of the wanted ids are read.
        """
        schema, key = TABLES[name]
        after, shards = self._merged_up_to()

        def find(wanted: DataFrame) -> DataFrame:
            recent = self._recent(name, schema, ingests, after).select(key)
            if not after:
                return recent
            here = [row[0] for row in wanted.select(_shard(F.col(key), shards)).distinct().collect()]  # at most one row for each shard
            return recent.unionByName(self.merged.read(f"{name}_ids").filter(F.col("shard").isin(here)).select(key))

        return find

    def batches(self) -> DataFrame:
        done = self.committed()
        return self._table("batches", BATCH_SCHEMA, done.ingests)

    def fact_orders(self) -> DataFrame:
        return self._table("fact_orders", FACT_SCHEMA, self.committed().ingests)

    def raw_events(self) -> DataFrame:
        return self._table("raw_events", ARCHIVE_SCHEMA, self.committed().ingests)

    def quarantine(self) -> DataFrame:
        """The last reject of each key, without events that were taken in since."""
        rows = self._table("quarantine", QUARANTINE_SCHEMA, self.committed().ingests)
        return wh.quarantine_view(rows.select("event_id", "reason", "payload", "arrival")).filter("reason is not null")

    def run_history(self) -> DataFrame:
        return (self.batches().filter("committed")
                .select("run_id", "processed_at", "received", "inserted", "duplicates", "rejected"))

    def customers(self) -> DataFrame:
        rows = self._table("dim_customer", CUSTOMER_SCHEMA, self.committed().ingests).drop("ingest")
        return upsert_dimension(rows, "customer_id", ["region", "segment"])

    def products(self) -> DataFrame:
        rows = self._table("dim_product", PRODUCT_SCHEMA, self.committed().ingests).drop("ingest")
        return upsert_dimension(rows, "product_id", ["category", "unit_cost"])

    def daily_sales(self) -> DataFrame:
        """The net daily report from the per-run partial sums."""
        parts = self._table("daily_sales", DAILY_SCHEMA, self.committed().ingests)
        return marts.daily_from_partials(parts)

    # ------------------------------------------------------------ writing

    def _write(self, df: DataFrame, name: str, ingest: int) -> None:
        lake.write_layer(df, f"{self.root}/{name}/ingest={ingest}")

    def _settle(self, lines: DataFrame, customer_master: DataFrame, product_master: DataFrame, prior: wh.PriorState,
                ingest: int, resume: bool) -> tuple[wh.LoadOutcome, str | None]:
        """The outcome of a run, and the name of its input if the run can be resumed; then its fates are stored.

        The name is a digest of all rows, so fates of another input are never taken up.
        """
        if not resume:
            return wh.run_batches(lines, customer_master, product_master, prior, True), None
        digest = lambda df: df.select(F.xxhash64(*df.columns).alias("a"), F.hash(*df.columns).alias("b")).agg(
            F.concat_ws("-", F.count("*"), F.sum(F.col("a").cast("decimal(38,0)")), F.sum(F.col("b").cast("bigint"))).alias("digest"))
        parts = [digest(df).first()[0] for df in (lines, customer_master, product_master)]
        name = hashlib.sha256(" ".join(parts).encode()).hexdigest()
        place = f"settled/ingest={ingest}/{name}"
        if not self._exists(f"{place}/_SUCCESS"):
            lake.write_layer(wh.run_batches(lines, customer_master, product_master, prior, True).lines, f"{self.root}/{place}")
        fates = lake.read_layer(self.spark, f"{self.root}/{place}")
        return wh.LoadOutcome(lines, fates, wh.batch_rows(fates, prior)), name

    def _mark_whole(self, mark: str) -> None:
        """Leave an empty file beside a table's files; readers pass over its name, and writing the table again removes it."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{mark}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(path).close()

    def load(self, lines: DataFrame, customer_master: DataFrame, product_master: DataFrame,
             resume: bool = False, stop_after: str | None = None) -> DataFrame:
        """Run every batch in ``lines`` against the committed state and commit the run.

        With ``resume`` the files that already have a batch row are skipped, so
        a restarted stream or job neither counts a file twice nor skips one, and a
        stopped run over the same input goes on after its last whole table.
        Returns this run's batch rows, read back from the written table.
        """
        done = self.committed()
        ingest = done.last_ingest + 1
        if resume and done.last_ingest:
            seen = self._table("batches", BATCH_SCHEMA, done.ingests).select("source_file")
            lines = lines.join(seen, "source_file", "left_anti")
        prior = wh.PriorState() if not done.last_ingest else wh.PriorState(
            self.known_ids("raw_events", done.ingests), self.known_ids("fact_orders", done.ingests), done.fact_rows, done.last_run_id)
        outcome, name = self._settle(lines, customer_master, product_master, prior, ingest, resume)
        batches = stored(outcome.batches, "batches")
        day = batches.agg(F.max("landing_date")).first()[0]
        if day is None:
            return batches.select(*wh.BATCH_COLUMNS)
        steps = {
            "dimensions": lambda: self._write_dimensions(customer_master, product_master, done.last_landing,
                                                         day, ingest),
            # Rebalanced, a small load leaves one file and not one for each task.
            "raw_events": lambda: self._write(wh.archive_rows(outcome).hint("rebalance"), "raw_events", ingest),
            "fact_orders": lambda: self._write(wh.fact_rows(outcome), "fact_orders", ingest),
            "quarantine": lambda: self._write(wh.reject_rows(outcome).hint("rebalance"), "quarantine", ingest),
            "daily_sales": lambda: self._write(marts.daily_partials(self._recent("fact_orders", FACT_SCHEMA, [ingest], 0)),
                                               "daily_sales", ingest),
        }
        for step in WRITE_STEPS:
            mark = f"{'dim_product' if step == 'dimensions' else step}/ingest={ingest}/_whole-{name}"
            if name is None or not self._exists(mark):
                steps[step]()
                if name is not None:
                    self._mark_whole(mark)
            if stop_after == step:
                raise StopRequested(step)
        self._write(batches.withColumn("processed_at", F.current_timestamp()), "batches", ingest)
        return self._recent("batches", BATCH_SCHEMA, [ingest], 0).orderBy("batch_start").select(*wh.BATCH_COLUMNS)

    def _write_dimensions(self, customer_master: DataFrame, product_master: DataFrame, since, day, ingest):
        """Append the delivery rows that became visible since the last committed run."""
        for name, df in (("dim_customer", customer_master), ("dim_product", product_master)):
            rows = df.filter(F.col("delivery_date") <= F.lit(day))
            if since is not None:
                rows = rows.filter(F.col("delivery_date") > F.lit(since))
            self._write(rows, name, ingest)

    def repair(self, lines: DataFrame, customer_master: DataFrame, product_master: DataFrame) -> DataFrame:
        """Take in what the loads left out; returns one row per line tried again.

        Lines of batches that committed nothing, and lines quarantined for an unknown
        customer or product, are run together with all deliveries visible.  An order id
        that the fact has, or an earlier line brings, rejects its own line only.  The run
        is committed like a load; a second repair inserts nothing.
        """
        done = self.committed()
        failed = self.batches().groupBy("source_file").agg(F.bool_or("committed").alias("_ever")).filter("not _ever")
        waiting = stored(self.quarantine().filter(F.col("reason").isin(rules.UNKNOWN_CUSTOMER, rules.UNKNOWN_PRODUCT)).select("arrival"), "waiting-lines")
        again = (lines.join(waiting.select("arrival", F.lit(QUARANTINED).alias("_waiting")), "arrival", "left")
                 .join(failed.select("source_file", F.lit(FAILED_BATCH).alias("_failed")), "source_file", "left")
                 .withColumn("origin", F.coalesce("_waiting", "_failed")).filter("origin is not null"))
        again = stored(again.select(*lines.columns, "origin"), "lines-again")
        tried = stored(wh.classify_lines(again.drop("origin"), customer_master, product_master, F.lit("9999-12-31").cast("date")).join(
            again.select("arrival", "origin"), "arrival"), "classified-again")

        new = (F.col("origin") == FAILED_BATCH) & F.col("archivable")
        first = tried.filter(new).groupBy("event_id").agg(F.min("arrival").alias("_first"))
        archived = self.raw_events().select("event_id").join(tried.select("event_id"), "event_id", "left_semi").distinct()
        tried = tried.join(first, "event_id", "left").join(archived.withColumn("_archived", F.lit(True)), "event_id", "left")
        tried = tried.withColumn("dup", (F.col("origin") == FAILED_BATCH) & F.col("has_id") & (
            F.col("_archived").isNotNull() | F.coalesce(F.col("_first") < F.col("arrival"), F.lit(False))))
        brings = F.col("acceptable") & ~F.col("dup")
        orders = tried.filter(brings).groupBy("order_id").agg(F.min("arrival").alias("_brought"))
        held = self.fact_orders().select("order_id").join(orders, "order_id", "left_semi").distinct()
        tried = tried.join(orders, "order_id", "left").join(held.withColumn("_held", F.lit(True)), "order_id", "left")
        conflict = brings & (F.col("_held").isNotNull() | (F.col("_brought") < F.col("arrival")))
        tried = stored(tried.withColumn("reason", F.when(conflict, ORDER_CONFLICT).when(~F.col("dup"), F.col("reason")))
                       .withColumn("outcome", F.when(F.col("dup"), "duplicate").when(F.col("reason").isNull(), "inserted").otherwise("rejected"))
                       .withColumn("keeps", new & ~F.col("dup")), "tried-again")

        ingest, inserted = done.last_ingest + 1, tried.filter("outcome = 'inserted'")
        fact = inserted.select(*wh.FACT_COLUMNS, "landing_date", "arrival")
        # An inserted event is archived and never rejected again, so its mark outlasts every reject.
        taken_out = inserted.select("event_id", F.lit(None).cast("string").alias("reason"), F.lit(None).cast("string").alias("payload"),
                                    F.lit(2 ** 63 - 1).alias("arrival"), "landing_date")
        rejects = wh.with_text(again, tried.filter("outcome = 'rejected'").select("arrival", wh.quarantine_key().alias("event_id"), "reason", "landing_date"))
        last_day = customer_master.select("delivery_date").union(product_master.select("delivery_date")).agg(F.max("delivery_date")).first()[0]
        self._write_dimensions(customer_master, product_master, done.last_landing, last_day, ingest)
        self._write(wh.with_text(again, tried.filter("keeps").select("arrival", "event_id", "ingested_at")).select(
            "event_id", "payload", "ingested_at", "arrival"), "raw_events", ingest)
        self._write(fact, "fact_orders", ingest)
        self._write(taken_out.unionByName(rejects), "quarantine", ingest)
        self._write(marts.daily_partials(fact), "daily_sales", ingest)
        count = lambda outcome: F.count_if(F.col("outcome") == outcome)
        self._write(tried.agg(
            F.lit(f"repair-{ingest}").alias("source_file"), F.lit(True).alias("committed"), F.count("*").alias("received"), count("inserted").alias("inserted"),
            count("duplicate").alias("duplicates"), count("rejected").alias("rejected"), (count("inserted") + done.fact_rows).alias("fact_orders"),
            F.lit(2 ** 63 - 1).alias("batch_start"), F.lit(done.last_run_id + 1).cast("bigint").alias("run_id"),
            F.lit(last_day).cast("date").alias("landing_date"), F.current_timestamp().alias("processed_at")), "batches", ingest)
        return tried.select("arrival", "source_file", "event_id", "origin", "outcome", "reason")

    def _files(self, name: str, ingests: list) -> tuple[int, int]:
        """How many data files readers use for a table, and their bytes."""
        folders = [f"{self.root}/{name}/ingest={i}" for i in ingests]
        if live := self.merged.live():
            folders.append(f"{self.merged.root}/versions/{live['content']}/{name}")
        if not folders:
            return 0, 0
        found = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folders)  # lengths alone open no file
        row = found.agg(F.count("*").alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes")).first()
        return row["n"], row["bytes"]

    def compact(self, file_bytes: int = 256 << 20, ids_per_shard: int = 5_000_000) -> DataFrame:
        """Merge the files of all committed runs; returns table_name, rows, files_before and files_after.

        Files get about ``file_bytes`` each, however many runs there were.  Readers and
        loads go on with the old files until the new version is complete, and the old
        ones stay.  Known event and order ids are also listed by shards of a hash, so
        that a later load reads those of its own ids only.  Without a new run nothing is written.
        """
        done = self.committed()
        before = {name: self._files(name, done.ingests) for name in TABLES}
        if done.ingests:
            merged = {}
            for name, (schema, key) in TABLES.items():
                rows, (files, size) = self._table(name, schema, done.ingests), before[name]
                if name == "quarantine":  # readers see the last row of a key
                    rows = latest_per_key(rows, key, ["arrival"]).select(*rows.columns)
                merged[name] = rows.repartitionByRange(max(1, min(files, -(-size // file_bytes))), key).sortWithinPartitions(key)
            shards = max(1, -(-self.raw_events().count() // ids_per_shard))
            for name in ("raw_events", "fact_orders"):
                schema, key = TABLES[name]
                merged[f"{name}_ids"] = self._table(name, schema, done.ingests).select(key, _shard(F.col(key), shards).alias("shard")).repartition("shard")
            # A table has few files and so few tasks; together the tables keep a cluster busy.
            content, _ = self.merged.write(merged, {"raw_events_ids": "shard", "fact_orders_ids": "shard"}, at_once=len(merged))
            self.merged.switch(content, f"{done.last_ingest} {shards}")
        seen = {"fact_orders": ("fact_orders", self.fact_orders()), "raw_events": ("raw_events", self.raw_events()),
                "rejected_events": ("quarantine", self.quarantine()), "pipeline_runs": ("batches", self.run_history())}
        left = self.committed().ingests
        report = [(shown, rows.count(), before[name][0], self._files(name, left)[0]) for shown, (name, rows) in seen.items()]
        return self.spark.createDataFrame(report, "table_name string, rows bigint, files_before bigint, files_after bigint")

    # ------------------------------------------------------------ reports

    def export_reports(self, folder: str | None = None) -> None:
        """Write the four net reports as CSV and the run summary and quality report as JSON.

        Raises :class:`QualityCheckFailed` after writing when a check is false.
        """
        out = (folder or f"{self.root}/reports").rstrip("/")
        fact, customers, products = self.fact_orders(), self.customers(), self.products()
        lake.export_report(marts.net_daily_sales(fact), f"{out}/daily_sales", ["order_date"])
        lake.export_report(marts.net_category_performance(fact, products), f"{out}/category_performance",
                           [F.desc("net_revenue"), "category"])
        lake.export_report(marts.net_customer_segments(fact, customers), f"{out}/customer_segments",
                           [F.desc("net_revenue"), "segment", "region"])
        lake.export_report(marts.net_monthly_growth(fact), f"{out}/monthly_growth", ["month"])
        lake.export_record(run_summary(self.batches()), f"{out}/run_summary")
        export_quality(warehouse_quality_report(fact, customers, products), f"{out}/quality_report")


# ---------------------------------------------------------------- report queries

def _inputs(spark: SparkSession, tables: str):
    return T.event_lines(spark, tables), T.customer_master(spark, tables), T.product_master(spark, tables)


def warehouse_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Load every landed file into a new lake folder, export the reports, return the batch rows."""
    lake_ = WarehouseLake(spark, work_folder(spark, "warehouse"))
    rows = lake_.load(*_inputs(spark, tables))
    lake_.export_reports()
    return rows


def warehouse_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Load everything, then run every batch again; returns the batch rows of the second pass."""
    lake_ = WarehouseLake(spark, work_folder(spark, "warehouse-replay"))
    lake_.load(*_inputs(spark, tables))
    return lake_.load(*_inputs(spark, tables))


def warehouse_restart(spark: SparkSession, tables: str) -> DataFrame:
    """Stop a load after each write in turn, resume, and return the committed batch rows.

    Every attempt but the last stops after one more of the writes; each
    resumed attempt goes on with the uncommitted run over the same files.  The
    result equals one uninterrupted load.
    """
    lake_ = WarehouseLake(spark, work_folder(spark, "warehouse-restart"))
    for step in WRITE_STEPS:
        try:
            lake_.load(*_inputs(spark, tables), resume=True, stop_after=step)
        except StopRequested:
            pass
    lake_.load(*_inputs(spark, tables), resume=True)
    return lake_.batches().orderBy("batch_start").select(*wh.BATCH_COLUMNS)


def warehouse_run_history(spark: SparkSession, tables: str) -> DataFrame:
    lake_ = WarehouseLake(spark, work_folder(spark, "warehouse-history"))
    lake_.load(*_inputs(spark, tables))
    return lake_.run_history()


def warehouse_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Load everything, then take in failed batches and events whose keys were delivered later."""
    lake_ = WarehouseLake(spark, work_folder(spark, "warehouse-repair"))
    lake_.load(*_inputs(spark, tables))
    return lake_.repair(*_inputs(spark, tables))


def warehouse_compact(spark: SparkSession, tables: str) -> DataFrame:
    """Load everything, then merge the files of each table."""
    lake_ = WarehouseLake(spark, work_folder(spark, "warehouse-compact"))
    lake_.load(*_inputs(spark, tables))
    return lake_.compact()
