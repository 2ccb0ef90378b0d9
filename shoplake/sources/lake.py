"""Lake layers and report files.

Layers are Snappy Parquet datasets; reports are small ordered CSV files and
one-record JSON files.  Every write replaces only the folder it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_layer(df: DataFrame, path: str, by: str | None = None) -> None:
    """Write a layer, with one folder for each value of ``by`` if it is given."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path, partitionBy=by)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a written layer; a missing folder is an error."""
    return spark.read.parquet(path)


def export_report(df: DataFrame, path: str, order: list[str] | None = None) -> None:
    """One CSV file with a header; null is an empty field.

    Reports are marts with one row per day, month, category or segment, so a
    single output file is small by construction.
    """
    out = df.coalesce(1)
    if order:
        out = out.sortWithinPartitions(*order)
    out.write.mode("overwrite").option("header", True).option("nullValue", "").option(
        "emptyValue", "").csv(path)


def export_record(df: DataFrame, path: str) -> None:
    """A one-row summary as a JSON record."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)
