"""Shared text handling: UTF-8 columns in Arrow batches, word tables, staging.

Words are what bytes.split() returns: runs without space, tab, line feed,
vertical tab, form feed or carriage return.  bytes.lower() folds A-Z only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplake.session import work_folder

WORDS_KEPT = 400_000  # entries of a task's word table before it starts afresh


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")


def read_labels(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/labels.parquet")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    What follows survives a lost executor without computing ``df`` again, and
    reads only the columns it needs.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A string column as UTF-8 bytes; null becomes empty."""
    return [v or b"" for v in batch.column(name).cast(pa.large_binary()).to_pylist()]


def map_texts(df: DataFrame, ddl: str, run: Callable[[Iterator[pa.RecordBatch]], Iterable[list[tuple]]]) -> DataFrame:
    """Run a Python generator over a task's Arrow batches.

    ``run`` yields lists of rows, each row a tuple in the order of ``ddl``.
    """
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def arrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in run(batches):
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return df.mapInArrow(arrow, ddl)


class WordHashes(dict):
    """Eight bytes of hash for each word, computed once while the table lasts."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_digest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint64)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return hashes[:0]
    out = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(width):
            out = (out ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
    return out


def crc_fold(column: str, folds: int) -> Column:
    """The fold of a row: crc32 of the id as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(text, label) of about ``limit`` labelled documents at most.

    Rows are picked by a hash of their id, so the sample is the same on every
    run.  Only ids and labels of the sample are broadcast: ``limit`` bounds them.
    """
    marked = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    picked = hashed_share(marked, "doc_id", limit)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")


def hashed_share(rows: DataFrame, column: str, limit: int, total: int | None = None) -> DataFrame:
    """The rows whose hashed ``column`` falls in the share that leaves about ``limit`` of ``total``, by default of all rows."""
    share = min(1.0, limit / max(1, rows.count() if total is None else total))
    return rows.where(F.pmod(F.xxhash64(F.lit("share"), column), F.lit(1_000_000)) < int(share * 1_000_000))


def one_of_copies(sample: DataFrame) -> DataFrame:
    """One text of nearly every group of copies and near copies in a bounded (text, label) sample.

    Texts count as copies when their smallest five-word hash is the same, so
    that what copies have in common does not pass for a trait of their label.
    """
    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text, label in zip(utf8(batch, "text"), batch.column("label").to_pylist()):
                words = text.lower().split()
                found = windows(hashes.of(words), min(5, len(words) or 1))
                rows.append((text.decode(), label, int(found.min().view(np.int64)) if len(found) else 0))
            yield rows

    return map_texts(sample, "text string, label int, copies long", run).dropDuplicates(["copies", "label"]).drop("copies")
