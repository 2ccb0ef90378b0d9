"""Several tables that are published together, as one whole version.

A version's tables are written in full to a folder of their own.  Readers follow the
last row of a small manifest, so one write switches them to all the new tables at once,
and a build, a check or a write that fails leaves the live version as it was.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shoplake.sources import lake
from shoplake.sources.partitioned import exists

MANIFEST = "version int, content string, label string"


class PublishedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def live(self) -> Row | None:
        """version, content and label of what readers see; None before the first publication."""
        if not exists(self.spark, f"{self.root}/manifest"):
            return None
        return self.spark.read.schema(MANIFEST).parquet(f"{self.root}/manifest").orderBy(F.desc("version")).first()

    def read(self, name: str) -> DataFrame:
        return lake.read_layer(self.spark, f"{self.root}/versions/{self.live()['content']}/{name}")

    def write(self, tables: dict[str, DataFrame], by: dict[str, str] | None = None, at_once: int = 1) -> tuple[str, dict[str, DataFrame]]:
        """Write a version that is not live yet; returns its folder's name and its tables as written.

        Tables are written in order; a function among them makes its table from those before.
        ``by`` names the column that a table is partitioned by, where it is.  With ``at_once``
        over 1, so many tables are written side by side, and none can be a function.
        """
        content, written = uuid.uuid4().hex, {}

        def put(name: str) -> None:
            path, table = f"{self.root}/versions/{content}/{name}", tables[name]
            parted = {"by": by[name]} if by and name in by else {}
            lake.write_layer(table(written) if callable(table) else table, path, **parted)
            written[name] = lake.read_layer(self.spark, path)

        if at_once == 1:
            for name in tables:
                put(name)
        else:
            with ThreadPoolExecutor(at_once) as pool:
                list(pool.map(put, tables))  # raises what a write raised
        return content, written

    def switch(self, content: str, label: str = "") -> None:
        """Make a written version the live one."""
        last = self.live()
        row = [(last["version"] + 1 if last else 1, content, label)]
        self.spark.createDataFrame(row, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")
