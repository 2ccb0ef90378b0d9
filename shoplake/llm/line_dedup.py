"""Reversible removal of lines that many documents share.

An index holds an exact reference-count table (line key, documents with it) and,
in shards, cuckoo filters of the keys in at least ``min_docs`` documents.
Documents can be added and deleted: counts move up or down, and only keys that
cross the limit enter or leave their shard's filter.  A filter that has grown to
several layers does not tell which one holds a key, so it is filled afresh from
the exact counts when keys leave it.  New documents are screened
by the filters first; the few keys that pass are confirmed by exact counts, so a
false positive never costs a line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.text import map_texts, read_documents, stage, utf8

SLOTS, KICKS = 4, 500
FILTERS = "shard long, layers array<binary>"


def line_key(line: bytes) -> bytes:
    """128 bits for a line without outer white space and case of A-Z; empty for an empty line."""
    line = line.strip().lower()
    return xxhash.xxh3_128_digest(line) if line else b""


class CuckooFilter:
    """Sixteen-bit fingerprints in buckets of four, each in one of two buckets."""

    def __init__(self, table: np.ndarray):
        self.table, self.mask = table.reshape(-1, SLOTS), len(table) // SLOTS - 1

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for so many keys at 80 % load."""
        return cls(np.zeros(SLOTS << max(4, int(keys / SLOTS / 0.8).bit_length()), np.uint16))

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each 64-bit key."""
        marks = (keys >> np.uint64(48)).astype(np.int64) % 65535 + 1
        first = (keys & np.uint64(self.mask)).astype(np.int64)
        return marks, first, first ^ self.step(marks)

    def step(self, marks):
        return marks * 0x5BD1E995 & self.mask

    def has(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self.places(keys)
        marks = marks[:, None]
        return ((self.table[first] == marks) | (self.table[second] == marks)).any(1)

    def insert(self, key: np.uint64) -> bool:
        """False, with the filter as it was, when there is no room."""
        mark, first, second = (int(x[0]) for x in self.places(np.array([key])))
        moved, at = [], first
        for bucket in (first, second):
            if len(free := np.flatnonzero(self.table[bucket] == 0)):
                self.table[bucket, free[0]] = mark
                return True
        for kick in range(KICKS):
            slot = kick % SLOTS
            moved.append((at, slot, int(self.table[at, slot])))
            mark, self.table[at, slot] = moved[-1][2], mark
            at ^= int(self.step(mark))
            if len(free := np.flatnonzero(self.table[at] == 0)):
                self.table[at, free[0]] = mark
                return True
        for at, slot, old in reversed(moved):
            self.table[at, slot] = old
        return False

    def delete(self, key: np.uint64) -> bool:
        mark, first, second = (int(x[0]) for x in self.places(np.array([key])))
        for bucket in (first, second):
            if len(held := np.flatnonzero(self.table[bucket] == mark)):
                self.table[bucket, held[0]] = 0
                return True
        return False


def _layers(filters: pa.Table) -> list[CuckooFilter]:
    found = filters.column("layers").to_pylist()
    return [CuckooFilter(np.frombuffer(x, np.uint16).copy()) for x in (found[0] if found else [])]


def _hashes(keys: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(keys.column("key").to_pylist()), np.uint64)[::2]


def _change(key: tuple, filters: pa.Table, changes: pa.Table) -> pa.Table:
    """A shard's filter after its changes; a full filter gets another, larger layer."""
    layers = _layers(filters)
    for value, enters in zip(_hashes(changes), changes.column("enters").to_pylist()):
        if not enters:
            layers[0].delete(value)  # the only one, see LineIndex.changed
        elif not any(layer.insert(value) for layer in reversed(layers)):
            layers.append(CuckooFilter.sized(max(changes.num_rows, 2 * sum(x.table.size for x in layers))))
            layers[-1].insert(value)
    return pa.table({"shard": [key[0].as_py()], "layers": [[x.table.tobytes() for x in layers]]},
                    pa.schema([("shard", pa.int64()), ("layers", pa.list_(pa.binary()))]))


def _screen(key: tuple, filters: pa.Table, keys: pa.Table) -> pa.Table:
    layers = _layers(filters)
    if not keys.num_rows or not layers:
        return keys.select(["key"]).slice(0, 0)
    values = _hashes(keys)
    return keys.select(["key"]).filter(pa.array(np.logical_or.reduce([layer.has(values) for layer in layers])))


@dataclass(frozen=True)
class LineIndex:
    """The index as two stored tables; ``changed`` returns the next version and leaves this one whole."""

    counts: DataFrame  # key binary, docs long
    filters: DataFrame  # FILTERS
    shards: int
    min_docs: int

    @classmethod
    def empty(cls, spark: SparkSession, min_docs: int = 10, shards: int = 64) -> LineIndex:
        """Choose ``shards`` so that each holds at most some hundred thousand keys."""
        return cls(spark.createDataFrame([], "key binary, docs long"), spark.createDataFrame([], FILTERS), shards, min_docs)

    def save(self, folder: str) -> None:
        """Keep the index in a new folder, to add and delete documents in a later session."""
        self.counts.write.parquet(f"{folder}/counts")
        self.filters.write.parquet(f"{folder}/filters")
        self.counts.sparkSession.createDataFrame([(self.shards, self.min_docs)], "shards int, min_docs int").write.parquet(f"{folder}/settings")

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> LineIndex:
        settings = spark.read.parquet(f"{folder}/settings").first()
        return cls(spark.read.parquet(f"{folder}/counts"), spark.read.parquet(f"{folder}/filters"), settings["shards"], settings["min_docs"])

    def shard(self) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(self.shards))

    def changed(self, keys: DataFrame, by: int) -> LineIndex:
        """Add (``by`` = 1) or delete (-1) documents, given as what ``document_keys`` returns."""
        delta = keys.select(F.explode("keys").alias("key"), F.lit(0).cast("long").alias("before"), F.lit(by).cast("long").alias("change"))
        known = self.counts.select("key", F.col("docs").alias("before"), F.lit(0).cast("long").alias("change"))
        sums = stage(known.unionAll(delta).groupBy("key").agg(F.sum("before").alias("before"), (F.sum("before") + F.sum("change")).alias("docs")), "line-counts")
        enters = F.col("docs") >= self.min_docs
        crossing = (sums.where(enters != (F.col("before") >= self.min_docs))
                    .select(self.shard().alias("shard"), "key", enters.alias("enters")))
        filters = self.filters
        if by < 0:
            afresh = F.broadcast(filters.where(F.size("layers") > 1).select("shard").join(crossing, "shard", "left_semi"))
            members = sums.where(enters).select(self.shard().alias("shard"), "key", F.lit(True).alias("enters"))
            filters = filters.join(afresh, "shard", "left_anti")
            crossing = crossing.join(afresh, "shard", "left_anti").unionByName(members.join(afresh, "shard", "left_semi"))
        filters = filters.groupBy("shard").cogroup(crossing.groupBy("shard")).applyInArrow(_change, FILTERS)
        return LineIndex(sums.where("docs > 0").select("key", "docs"), stage(filters, "line-filters"), self.shards, self.min_docs)

    def common(self, keys: DataFrame) -> DataFrame:
        """(doc_id, common): the keys of each document that at least ``min_docs`` documents have."""
        pairs = keys.select("doc_id", F.explode("keys").alias("key"))
        distinct = pairs.select("key").distinct().withColumn("shard", self.shard())
        passed = self.filters.groupBy("shard").cogroup(distinct.groupBy("shard")).applyInArrow(_screen, "key binary")
        exact = passed.join(self.counts.where(F.col("docs") >= self.min_docs), "key").select("key")
        return pairs.join(exact, "key").groupBy("doc_id").agg(F.collect_set("key").alias("common"))


def document_keys(docs: DataFrame) -> DataFrame:
    """doc_id and the distinct keys of each document's lines; empty lines have none."""
    def run(batches):
        for batch in batches:
            yield [(doc, list({line_key(line) for line in text.split(b"\n")} - {b""}))
                   for doc, text in zip(batch.column("doc_id").to_pylist(), utf8(batch, "text"))]

    return stage(map_texts(docs.select("doc_id", "text"), "doc_id long, keys array<binary>", run), "line-keys")


def without_lines(texts: pd.Series, common: pd.Series) -> pd.DataFrame:
    """The text without the lines whose keys are given, and how many lines it had and lost."""
    rows = []
    for text, keys in zip(texts, common):
        lines = (text or "").split("\n")
        drop = set(keys) if keys is not None else ()
        kept = [x for x in lines if line_key(x.encode()) not in drop] if drop else lines
        rows.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "kept"])


def _cut(docs: DataFrame, index: LineIndex, keys: DataFrame) -> DataFrame:
    """``row`` with all columns of a document, and ``lines`` with n_lines, n_dropped and the kept text."""
    split = F.pandas_udf(without_lines, "n_lines long, n_dropped long, kept string")
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    joined = rows.join(index.common(keys), F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left")
    return joined.select("row", split("row.text", "common").alias("lines"))


def remove_common_lines(docs: DataFrame, index: LineIndex, keys: DataFrame) -> DataFrame:
    """All columns of ``docs``, and ``lines`` with n_lines, n_dropped and the kept text.

    A null text is one empty line.  A document that loses every line keeps an
    empty text.  A column that is called ``lines`` already gives way.
    """
    return _cut(docs, index, keys).select(*[F.col(f"row.`{c}`") for c in docs.columns if c != "lines"], "lines")


def _index(docs: DataFrame, min_docs: int) -> tuple[LineIndex, DataFrame]:
    keys = document_keys(docs)
    lines = keys.agg(F.sum(F.size("keys"))).first()[0] or 0
    return LineIndex.empty(docs.sparkSession, min_docs, max(64, lines // 200_000)).changed(keys, 1), keys


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that at least ten documents have."""
    docs = read_documents(spark, tables).select("doc_id", "text")
    return remove_common_lines(docs, *_index(docs, 10)).select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))


def drop_common_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """The same documents and columns, with common lines removed from ``text``, and n_chars to match.

    Each row counts as a document, also if it repeats another.  Null texts become empty.
    """
    new = {"text": F.col("lines.kept")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("lines.kept").cast(docs.schema["n_chars"].dataType)
    return _cut(docs, *_index(docs, min_docs)).select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
