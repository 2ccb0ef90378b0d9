"""The incremental load and its daily report, kept current while files land.

A micro-batch holds the landed files that arrived since the last one.  Each file is a
batch of the load as always, so how files are cut into micro-batches changes nothing.
Files that the warehouse has taken in are skipped, which makes a micro-batch that is
run again after a stop harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans import warehouse as wh
from shoplake.plans.incremental import WarehouseLake
from shoplake.session import work_folder
from shoplake.sources import tables as T
from shoplake.sources.published import PublishedTables


def landed_stream(spark: SparkSession, folder: str, files: int = 1000) -> DataFrame:
    """Landed lines from the Parquet files that appear under ``folder``, up to so many files at a time."""
    return spark.readStream.schema(T.SCHEMAS["order_event_lines"]).option("maxFilesPerTrigger", files).parquet(folder)


def follow(lake: WarehouseLake, stream: DataFrame, customer_master: DataFrame, product_master: DataFrame,
           progress: str, after: Callable[[], None] = lambda: None) -> None:
    """Load everything that has landed, one micro-batch after the other; ``after`` runs when one is committed.

    ``progress`` is the folder where the stream keeps its position; with the same
    folder, the next call goes on from there.
    """
    def load(lines: DataFrame, _: int) -> None:
        lake.load(lines, customer_master, product_master, resume=True)
        after()

    (stream.writeStream.foreachBatch(load).option("checkpointLocation", progress)
     .trigger(availableNow=True).start().awaitTermination())


def _follow_tables(spark: SparkSession, tables: str, root: str, after: Callable[[WarehouseLake], None]) -> WarehouseLake:
    lake = WarehouseLake(spark, f"{root}/warehouse")
    landed = f"{tables.rstrip('/')}/order_event_lines.parque[t]"  # a pattern, because a stream takes a folder or a pattern, not a file
    follow(lake, landed_stream(spark, landed), T.customer_master(spark, tables),
           T.product_master(spark, tables), f"{root}/progress", lambda: after(lake))
    return lake


def warehouse_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """The batch rows after the landed lines were loaded as a stream."""
    lake = _follow_tables(spark, tables, work_folder(spark, "stream-ingest"), lambda _: None)
    return lake.batches().orderBy("batch_start").select(*wh.BATCH_COLUMNS)


def stream_net_daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    """The daily report as published after the last micro-batch."""
    root = work_folder(spark, "stream-daily-sales")
    report = PublishedTables(spark, f"{root}/report")
    _follow_tables(spark, tables, root, lambda lake: report.switch(report.write({"net_daily_sales": lake.daily_sales()})[0]))
    return report.read("net_daily_sales").orderBy(F.col("order_date"))
