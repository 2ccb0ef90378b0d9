"""Near duplicates by a grouped prefix join on word shingles.

Documents with one and the same shingle set count as one.  Of each set only a
prefix is indexed: two sets as similar as asked always share a shingle of their
prefixes.  Shingles are ordered rarest first, so prefixes seldom meet by chance.
Documents whose prefixes mostly agree are collapsed into a group around the
document with the smallest id; group pairs that share too few prefix shingles
for any of their members are dropped; the others, and the groups themselves, are
expanded and their members' whole sets compared in blocks.  A block returns a
spanning forest of its links, never all its pairs.  Within a group, members are first
compared with the hub; only those that do not link to it meet all others, so a large
group of near copies costs in proportion to its size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.components import components
from shoplake.llm.text import WordHashes, map_texts, read_documents, stage, utf8, windows

WIDTH, PERCENT = 5, 80  # words in a shingle; least Jaccard similarity of a link
BLOCK = 256  # documents of each of the two sides compared in one task at a time
TOGETHER = 2_000_000  # shingles held while looking for common ones
SPREAD = 256  # remainders by which the shingles of a set are counted
BROADCAST_IDS = 2_000_000  # ids that may be broadcast: 16 MB
ORDERED = 1_000_000  # common shingles whose order is broadcast: 16 MB


def shingles(text: bytes, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct shingles of a text; a shorter text is one shingle."""
    words = text.lower().split()
    return np.unique(windows(hashes.of(words), min(WIDTH, len(words)))) if words else np.zeros(0, np.uint64)


def common_shingles(docs: DataFrame, share: float = 1 / 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in at least about ``share`` of the documents, sorted, and the magnitude of their counts.

    They only order the prefixes, and any order gives the same links, so those
    seen fewer than four times by every task may be missing, and only the most
    common ``ORDERED`` are told apart.
    """
    def run(batches):
        hashes, held, documents, size = WordHashes(), [], 0, 0

        def frequent():
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            return list(zip(values[counts > 3].view(np.int64).tolist(), counts[counts > 3].tolist()))

        for batch in batches:
            for text in utf8(batch, "text"):
                documents += 1
                held.append(shingles(text, hashes))
                size += len(held[-1])
                if size > TOGETHER:
                    yield frequent()
                    held, size = [], 0
        yield (frequent() if held else []) + [(None, documents)]

    counts = stage(map_texts(docs.select("text"), "shingle long, docs long", run).groupBy("shingle").agg(F.sum("docs").alias("docs")), "common-shingles")
    total = counts.where("shingle is null").agg(F.sum("docs")).first()[0] or 0
    rows = counts.where(F.col("shingle").isNotNull() & (F.col("docs") >= max(4, share * total))).orderBy(F.desc("docs"), "shingle").limit(ORDERED).toPandas()
    values = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], np.log2(rows["docs"].to_numpy(np.float64)[order]).astype(np.uint64)


def prefixes(docs: DataFrame) -> DataFrame:
    """doc_id, number of shingles, 128 bits of the set, its prefix, and how many shingles each of 256 remainders has."""
    common, size = docs.sparkSession.sparkContext.broadcast(common_shingles(docs)), PERCENT / 100

    def run(batches):
        hashes, (known, counts) = WordHashes(), common.value
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), utf8(batch, "text")):
                found = shingles(text, hashes)
                n = len(found)
                keep = n - math.ceil(size * n - 1e-9) + 1 if n else 0
                rank = np.zeros(n, np.uint64)
                if len(known) and n:
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    rank = np.where(known[at] == found, counts[at] + np.uint64(1), rank)
                first = found[np.lexsort((found, rank))[:keep]]
                spread = np.bincount((found % np.uint64(SPREAD)).astype(np.int64), minlength=SPREAD)
                rows.append((doc, n, xxhash.xxh3_128_digest(found.tobytes()), first.view(np.int64).tolist(),
                             np.minimum(spread, 255).astype(np.uint8).tobytes()))
            yield rows

    return stage(map_texts(docs.select("doc_id", "text"), "doc_id long, n long, same binary, prefix array<long>, spread binary", run), "prefixes")


def least_shared(low: Column, high: Column) -> Column:
    """The fewest prefix shingles that two similar sets share, given their smaller and larger size.

    Similar sets share s = t / (1 + t) of both sizes; at most t of the larger
    lies beyond the prefixes.
    """
    t = PERCENT / 100
    return t / (1 + t) * (low + high) - t * high - F.lit(1e-6)


def groups(shared: DataFrame, sizes: DataFrame) -> DataFrame:
    """(doc_id, n, grp): each document under the hub that most of its prefix names, if it is close enough."""
    votes = shared.groupBy("doc_id", "hub").agg(F.count("*").alias("votes"))
    best = votes.groupBy("doc_id").agg(F.max(F.struct("votes", (-F.col("hub")).alias("hub"))).alias("best"))
    best = stage(best.select("doc_id", "best.votes", (-F.col("best.hub")).alias("hub")).join(sizes, "doc_id"), "hubs")
    hubs = best.where("hub = doc_id").select("hub", F.col("n").alias("hub_n"))
    small, large = F.least("n", "hub_n"), F.greatest("n", "hub_n")
    near = (best.where("hub <> doc_id").join(hubs, "hub")
            .where((100 * small >= PERCENT * large) & (F.col("votes") >= 0.5 * least_shared(small, large)))
            .select("doc_id", F.col("hub").alias("grp")))
    return stage(best.select("doc_id", "n").join(near, "doc_id", "left").withColumn("grp", F.coalesce("grp", "doc_id")), "groups")


def may_link(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of single documents whose sets can overlap enough.

    Two sets share at most the smaller of their counts for each remainder.
    """
    def run(batches):
        for batch in batches:
            table = lambda c: np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SPREAD)
            least = np.minimum(table("spread_a"), table("spread_b"))
            both, sizes = least.sum(1, dtype=np.int64), np.array(batch.column("sizes"))
            keep = (100 * both >= PERCENT * (sizes - both)) | (least == 255).any(1)
            yield [pair for pair, kept in zip(zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()), keep) if kept]

    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("spread").alias(f"spread_{x}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("sizes", F.col("n_a") + F.col("n_b"))
    return map_texts(joined.select("a", "b", "sizes", "spread_a", "spread_b"), "a long, b long", run)


def _links(key: tuple, table: pa.Table) -> pa.Table:
    """Star-shaped trees over the linked documents of one block; the hub is the middle of its own."""
    table = table.take(pc.sort_indices(pc.not_equal(table["doc_id"], key[0])))
    hashes, sets = WordHashes(), {}
    for doc, text in zip(table.column("doc_id").to_pylist(), table.column("text").cast(pa.large_binary()).to_pylist()):
        sets[doc] = shingles(text or b"", hashes)
    ids, found = list(sets), list(sets.values())
    sizes = np.array([len(x) for x in found])
    values, counts = np.unique(np.concatenate(found), return_counts=True)
    values = values[counts > 1]
    both = np.zeros((len(ids), len(ids)), np.float32)
    spots = [np.searchsorted(values, x[np.isin(x, values, assume_unique=True)]) for x in found]
    for start in range(0, len(values), 8192):  # a bounded part of the shingles at a time
        part = np.zeros((len(ids), min(8192, len(values) - start)), np.float32)
        for row, at in enumerate(spots):
            part[row, at[np.searchsorted(at, start):np.searchsorted(at, start + 8192)] - start] = 1
        both += part @ part.T
    linked = 100 * both >= PERCENT * (sizes[:, None] + sizes[None] - both)
    root = np.arange(len(ids))
    for row in range(len(ids)):
        joined = np.unique(root[linked[row]])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    edges = [(ids[row], ids[at]) for row, at in enumerate(root) if at != row]
    return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()), "b": pa.array([b for _, b in edges], pa.int64())})


def links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b): edges that connect exactly the documents that chains of links connect."""
    posts = sets.select(F.explode("prefix").alias("shingle"), "doc_id")
    hubs = posts.groupBy("shingle").agg(F.min("doc_id").alias("hub"), F.count("*").alias("docs")).where("docs > 1")
    shared = stage(posts.join(hubs.select("shingle", "hub"), "shingle"), "shared-shingles")
    grouped = groups(shared, sets.select("doc_id", "n"))
    sizes = grouped.groupBy("grp").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.count("*").alias("docs"))

    index = shared.select("shingle", "doc_id").join(grouped, "doc_id").groupBy("shingle", "grp").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    side = lambda table, x: table.select(*[F.col(c).alias(x if c == "grp" else c if c == "shingle" else f"{c}_{x}") for c in table.columns])
    alike = f"a < b and 100 * high_a >= {PERCENT} * low_b and 100 * high_b >= {PERCENT} * low_a"
    met = side(index, "a").join(side(index, "b"), "shingle").where(alike).groupBy("a", "b").agg(F.count("*").alias("met"))
    close = stage(met.join(side(sizes, "a"), "a").join(side(sizes, "b"), "b").where(alike)
                  .where(F.col("met") >= least_shared(F.least("low_a", "low_b"), F.greatest("high_a", "high_b")))
                  .select("a", "b", "docs_a", "docs_b"), "close-groups")
    single = "docs_a = 1 and docs_b = 1"
    pick = lambda x, y: F.when(F.col("docs_b") > F.col("docs_a"), F.col(x)).otherwise(F.col(y))
    pairs = (close.where(f"not ({single})").select(pick("b", "a").alias("hub"), pick("a", "b").alias("grp"))
             .unionAll(may_link(close.where(single).select("a", "b"), sets)))
    pairs = stage(pairs.distinct(), "group-pairs")

    # Members and hub first; the hub comes into every block of its group.
    many = sizes.where("docs > 1").select("grp", F.ceil(F.col("docs") / BLOCK).cast("int").alias("parts"))
    block = lambda parts: F.pmod(F.xxhash64("doc_id"), parts).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    members = grouped.select("doc_id", "grp").join(many, "grp").withColumnRenamed("grp", "hub")
    inside = (members.where("doc_id <> hub").select("hub", "doc_id", block("parts").alias("i"), F.lit(0).alias("j"))
              .unionAll(members.where("doc_id = hub").select("hub", "doc_id", every("parts"), F.lit(0))))
    near = stage(compared(docs, inside), "hub-links")

    # Who does not link to the hub goes round all blocks of the group, and so do the groups that may link to it.
    rest = members.where("doc_id <> hub").join(near.select(F.col("a").alias("doc_id"), F.col("b").alias("hub")), ["doc_id", "hub"], "left_anti")
    guests = stage(rest.select("hub", "doc_id").unionAll(pairs.join(grouped.select("doc_id", "grp"), "grp").select("hub", "doc_id")), "guests")
    tables = guests.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("tables")).join(
        sizes.select(F.col("grp").alias("hub"), F.ceil(F.col("docs") / BLOCK).cast("int").alias("parts")), "hub")
    residents = grouped.select("doc_id", F.col("grp").alias("hub")).join(tables, "hub")
    meetings = (residents.select("hub", "doc_id", block("parts").alias("i"), every("tables").alias("j"))
                .unionAll(guests.join(tables, "hub").select("hub", "doc_id", every("parts"), block("tables"))))
    return near.unionAll(compared(docs, meetings.distinct()))


def compared(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """The links within each block (hub, i, j) of documents; only their texts are moved."""
    blocks = stage(blocks, "blocks")
    ids = blocks.select("doc_id").distinct()
    few = ids.count() <= BROADCAST_IDS
    texts = docs.select("doc_id", "text").join(F.broadcast(ids) if few else ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return blocks.join(texts, "doc_id").groupBy("hub", "i", "j").applyInArrow(_links, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every document.

    Two documents link when their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; component_id is the smallest doc_id that links
    reach.  Texts without words are alone.  Repeated rows of one doc_id count
    once; doc_id must not be null.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sets = prefixes(docs).dropDuplicates(["doc_id"])
    copies = sets.where("n > 0").groupBy("same").agg(F.min("doc_id").alias("first"))
    firsts = sets.join(copies.select(F.col("first").alias("doc_id")), "doc_id").select("doc_id", "n", "prefix", "spread")
    found = components(links(docs, firsts)).select(F.col("node").alias("first"), "component")
    named = copies.join(found, "first", "left").select("same", F.coalesce("component", "first").alias("component"))
    return (sets.select("doc_id", "n", "same").join(named, "same", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_documents(spark, tables))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each component, all columns as they are.

    Rows that repeat this id, or have none, all stay, and so do texts without words.
    """
    others = near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
