"""Keyed selection that stays balanced when one key holds a large share of rows.

A window partitioned by a key sends every row of that key to one task; when a
single key carries a third of the data that task does a third of the work.
Aggregating first and joining back keeps the heavy lifting in partial
(map-side) aggregation, and the join back is split by adaptive execution when
a key is skewed, or becomes a broadcast when the per-key side turns out small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple (ties must be copies)."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def earliest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (ties must be copies)."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread a scan that arrives in fewer partitions than the cluster has cores.

    Large landed tables arrive in many splits and are left alone; a table in a
    single unsplittable file would otherwise be parsed by one task.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
