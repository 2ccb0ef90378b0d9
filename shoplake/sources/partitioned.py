"""A Parquet table whose partitions are replaced whole, each change published at once.

New content goes to a folder of its own.  A small manifest, written last, says which
folder holds each partition from then on.  Readers see all of a change or nothing of
it, a stopped change leaves the table as it was, and partitions that a change does not
name keep their files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


class PartitionedTable:
    """Rows of ``schema`` under ``root``, partitioned by the column ``by``, which is never null."""

    def __init__(self, spark: SparkSession, root: str, schema: str, by: str):
        self.spark, self.root, self.by = spark, root.rstrip("/"), by
        fields = spark.createDataFrame([], schema).schema
        self.columns = fields.names
        self.kind = fields[by].dataType.simpleString()
        self.schema = f"{schema}, content string"

    def manifest(self) -> DataFrame:
        """The partition, its folder and the number of the change, for every partition ever written."""
        schema = f"{self.by} {self.kind}, content string, change int"
        if not exists(self.spark, f"{self.root}/manifest"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/manifest")

    def current(self) -> DataFrame:
        newest = Window.partitionBy(self.by).orderBy(F.desc("change"))
        return self.manifest().withColumn("_n", F.row_number().over(newest)).filter("_n = 1").select(self.by, "content")

    def read(self, partitions: DataFrame | None = None) -> DataFrame:
        """All rows, or those of the given partitions; other partitions' files are not opened."""
        if not exists(self.spark, f"{self.root}/manifest"):
            return self.spark.createDataFrame([], self.schema).select(*self.columns)
        wanted = self.current()
        if partitions is not None:
            wanted = wanted.join(partitions.select(self.by), self.by, "left_semi")
        rows = self.spark.read.schema(self.schema).parquet(f"{self.root}/data")
        return rows.join(wanted, [self.by, "content"], "left_semi").select(*self.columns)

    def replace(self, rows: DataFrame, partitions: DataFrame) -> None:
        """From now on ``partitions`` hold exactly ``rows``; those without rows are empty."""
        content = uuid.uuid4().hex
        # A partition's rows go to a few files, however many tasks made them.
        rows.select(*self.columns).withColumn("content", F.lit(content)).repartition(self.by).write.mode("append").partitionBy("content", self.by).parquet(f"{self.root}/data")
        last = self.manifest().agg(F.max("change")).first()[0] or 0
        (partitions.select(self.by).distinct().select(self.by, F.lit(content).alias("content"), F.lit(last + 1).alias("change"))
         .coalesce(1).write.mode("append").parquet(f"{self.root}/manifest"))
