"""Collocations: phrases whose words meet more often than their parts would by chance.

All phrases of up to ``DEPTH`` words are counted from the suffixes of the texts, each
cut off after that many words.  A first scan measures how many suffixes begin with
which words.  Prefixes are put together into groups that fit a memory budget; a
prefix that is too common for one group is divided by its next word.  A second scan
deals the suffixes out by group, alike ones already added up, and each group sorts
its own into a subtree whose leaves are suffixes.  The count of a phrase is the total
of the leaves below it.

Texts are split at ``.,;:!?`` and line breaks, and phrases never cross a split.  A-Z
counts as lower case.  Null and empty texts have no words, a null language is ``und``,
and repeated rows count each time.  Columns other than lang and text are never read.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.text import WORDS_KEPT, map_texts, read_documents, stage, utf8

DEPTH = 3  # words in a suffix, and in the longest phrase
CHUNK = 2_000_000  # words whose suffixes are added up before they are dealt out
BUDGET = 2_000_000  # suffixes in a group
BUCKETS = 1 << 16  # hashed prefixes of one length that are measured
PART = 1_000_000  # bytes of a long text that are split into words at a time

SPLIT = b"."  # stands for all splits; no word contains it
FOLD = bytes.maketrans(string.ascii_uppercase.encode() + b",;:!?\n\x0b\x0c\r", string.ascii_lowercase.encode() + SPLIT * 9)
Suffixes = tuple[np.ndarray, np.ndarray]  # language and first word, second and third word: two codes in a long each


class Codes(dict):
    """Numbers for words in order of appearance; 0 is a split, or no word."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = len(self)
        return code


def parts(text: bytes) -> Iterator[bytes]:
    """A folded text in parts that end at splits, where there are any."""
    start = 0
    while start < len(text):
        end = text.find(SPLIT, start + PART) + 1 or len(text)
        yield text[start:end]
        start = end


def suffixes(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[list[bytes], Suffixes]]:
    """The suffixes of about ``size`` words at a time, with the words that their codes stand for."""
    codes, found, langs, held = Codes({SPLIT: 0}), [], [], 0

    def chunk():
        words = np.concatenate(found + [np.zeros(DEPTH - 1, np.int64)])
        first, second, third = words[:-2], words[1:-1], words[2:]
        lang = np.repeat(langs, [len(f) for f in found])
        kept = first > 0
        return [b"", *list(codes)[1:]], (lang[kept] << 32 | first[kept], (second << 32 | np.where(second > 0, third, 0))[kept])

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), utf8(batch, "text")):
            for part in parts(text.translate(FOLD)):
                words = (part + SPLIT).replace(SPLIT, b" . ").split()
                found.append(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)))
                langs.append(codes[b"und" if lang is None else lang.encode()])
                held += len(words)
                if held > size or len(codes) > WORDS_KEPT:
                    yield chunk()
                    codes, found, langs, held = Codes({SPLIT: 0}), [], [], 0
    if found:
        yield chunk()


def added_up(keys: Suffixes, counts: np.ndarray) -> tuple[Suffixes, np.ndarray]:
    """Equal suffixes as one, in the order of their tree."""
    order = np.lexsort(keys[::-1])
    a, b = keys[0][order], keys[1][order]
    starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][:len(a)])
    return (a[starts], b[starts]), np.add.reduceat(counts[order], starts) if len(a) else counts


def prefix_hashes(words: list[bytes], keys: Suffixes) -> list[np.ndarray]:
    """A hash for the language and the first one, two and three words of each suffix."""
    known = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)
    low = (1 << 32) - 1
    out, last = [], known[keys[0] >> 32]
    with np.errstate(over="ignore"):
        for codes in (keys[0] & low, keys[1] >> 32, keys[1] & low):
            last = (last ^ known[codes]) * np.uint64(0x9E3779B97F4A7C15)
            last = last ^ last >> np.uint64(29)
            out.append(last)
    return out


class Groups:
    """Which group takes a suffix: that of its first word, or, for prefixes beyond the budget, of its first two or all words."""

    def __init__(self, loads: np.ndarray, budget: int):
        self.of_bucket, self.first_of_level = [], [0]
        for load in loads:
            light = load <= budget
            groups = np.cumsum(np.where(light, load, 0)) // budget
            self.of_bucket.append(np.where(light, groups + self.first_of_level[-1], -1))
            self.first_of_level.append(self.first_of_level[-1] + int(groups[-1]) + 1)
        self.rest = max(1, math.ceil(loads[-1][loads[-1] > budget].sum() / budget))

    def of(self, hashes: list[np.ndarray]) -> np.ndarray:
        found = self.first_of_level[-1] + (hashes[-1] % np.uint64(self.rest)).astype(np.int64)
        for table, hashed in zip(self.of_bucket[::-1], hashes[-2::-1]):
            group = table[(hashed % np.uint64(len(table))).astype(np.int64)]
            found = np.where(group >= 0, group, found)
        return found


def vertical_groups(texts: DataFrame, budget: int, buckets: int, chunk: int) -> Groups:
    """Measure hashed prefixes of one and two words, and group them."""
    def run(batches):
        loads = np.zeros((DEPTH - 1, buckets), np.int64)
        for words, keys in suffixes(batches, chunk):
            for load, hashed in zip(loads, prefix_hashes(words, keys)):
                load += np.bincount((hashed % np.uint64(buckets)).astype(np.int64), minlength=buckets)
        level, bucket = np.nonzero(loads)
        yield list(zip(level.tolist(), bucket.tolist(), loads[level, bucket].tolist()))

    loads = np.zeros((DEPTH - 1, buckets), np.int64)
    rows = map_texts(texts, "level int, bucket int, load long", run).groupBy("level", "bucket").agg(F.sum("load").alias("load")).toPandas()
    loads[rows["level"], rows["bucket"]] = rows["load"]
    return Groups(loads, budget)


def subtree(rows: pa.Table, min_count: int) -> pa.Table:
    """(lang, words, phrase, count) of the phrases in the suffixes of one group.

    Phrases seen fewer than ``min_count`` times are left out if this group has all
    their suffixes.  A phrase of 0 words counts all words of a language.
    """
    level = rows["level"][0].as_py()
    flat = lambda name: rows[name].combine_chunks().flatten()
    words = flat("words").dictionary_encode()
    sizes = pc.list_value_length(rows["words"]).to_numpy()
    start = np.repeat(np.cumsum(sizes) - sizes, pc.list_value_length(rows["counts"]).to_numpy())
    codes = words.indices.to_numpy().astype(np.int64)
    lang, first, second, third = (codes[flat(c).to_numpy() + start] for c in ("lang", "first", "second", "third"))
    (a, b), counts = added_up((lang << 32 | first, second << 32 | third), flat("counts").to_numpy().astype(np.int64))
    none, low, table = words.dictionary.index("").as_py(), (1 << 32) - 1, words.dictionary
    columns = [a >> 32, a & low, b >> 32, b & low]

    out, begins = [], np.zeros(len(a), bool)
    begins[:1] = True
    for depth, column in enumerate(columns):
        begins[1:] |= column[1:] != column[:-1]
        nodes = np.flatnonzero(begins)
        total = np.add.reduceat(counts, nodes)
        # Suffixes dealt out by more words than a phrase has may lie in other groups too.
        kept = (total >= min_count) | (depth <= level)
        if depth:
            kept &= column[nodes] != none
        nodes, total = nodes[kept], total[kept]
        phrase = [table.take(pa.array(c[nodes])) for c in columns[1:depth + 1]]
        out.append(pa.table({
            "lang": table.take(pa.array(columns[0][nodes])), "words": pa.array(np.full(len(nodes), depth, np.int32)),
            "phrase": pc.binary_join_element_wise(*phrase, " ") if depth else pa.array([""] * len(nodes), pa.string()), "count": pa.array(total)}))
    return pa.concat_tables(out)


def phrase_counts(docs: DataFrame, min_count: int, budget: int = BUDGET, buckets: int = BUCKETS, chunk: int = CHUNK) -> DataFrame:
    """(lang, words, phrase, count) of all phrases of up to three words seen ``min_count`` times.

    The row of 0 words holds the number of words of a language.
    """
    texts = docs.select("lang", "text")
    groups = docs.sparkSession.sparkContext.broadcast(vertical_groups(texts, budget, buckets, chunk))

    def deal(batches):
        low = (1 << 32) - 1
        for words, keys in suffixes(batches, chunk):
            keys, counts = added_up(keys, np.ones(len(keys[0]), np.int64))
            group = groups.value.of(prefix_hashes(words, keys))
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[order])) + 1
            rows = []
            for own in np.split(order, cuts) if len(order) else []:
                a, b = keys[0][own], keys[1][own]
                used, codes = np.unique(np.concatenate([[0], a >> 32, a & low, b >> 32, b & low]), return_inverse=True)
                number = int(group[own[0]])
                level = int(np.searchsorted(groups.value.first_of_level[1:], number, side="right"))
                rows.append((level, number, [words[i].decode() for i in used], *codes[1:].astype(np.int32).reshape(4, -1), counts[own].astype(np.int32)))
                if len(rows) == 64:
                    yield rows
                    rows = []
            yield rows

    ints = ", ".join(f"{c} array<int>" for c in ("lang", "first", "second", "third", "counts"))
    dealt = map_texts(texts, f"level int, grp int, words array<string>, {ints}", deal)
    found = dealt.groupBy("grp").applyInArrow(lambda rows: subtree(rows, min_count), "lang string, words int, phrase string, count long")
    return (found.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))
            .where((F.col("count") >= min_count) | (F.col("words") == 0)))


def _whole(number: Column | str) -> Column:
    return F.col(number).cast("decimal(16,0)") if isinstance(number, str) else number.cast("decimal(16,0)")


def collocations(docs: DataFrame, min_count: int = 10, held_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two and three words of each language.

    A phrase of count a is cut in two parts of counts l and r; its score is
    floor(1,000,000 a a / (l r)) at the cut that scores lowest, the first of equals.
    Phrases are left out if a longer one around them has ``held_percent`` of their
    count.  Returns lang, rank, phrase, a, l, r, n (words of the language) and score,
    ranked by score, count and phrase.
    """
    counts = stage(phrase_counts(docs, min_count), "phrases")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))
    part = lambda n: F.substring_index("phrase", " ", n)
    cuts = phrases.withColumn("cut", F.explode(F.when(F.col("words") == 2, F.array(F.lit(1))).otherwise(F.array(F.lit(1), F.lit(2)))))
    cuts = cuts.select("*", F.when(F.col("cut") == 1, part(1)).otherwise(part(2)).alias("left"),
                       F.when(F.col("words") - F.col("cut") == 1, part(-1)).otherwise(part(-2)).alias("right"))
    named = lambda text, count: counts.where("words in (1, 2)").select("lang", F.col("phrase").alias(text), F.col("count").alias(count))
    cuts = cuts.join(named("left", "l"), ["lang", "left"]).join(named("right", "r"), ["lang", "right"])
    score = F.call_function("div", _whole("a") * _whole("a") * F.lit(1_000_000).cast("decimal(7,0)"), _whole("l") * _whole("r"))
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "words", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")).select("lang", "phrase", "words", "a", "least.score", "least.l", "least.r"))

    longer = phrases.where("words = 3").select("lang", F.explode(F.array(part(2), part(-2))).alias("phrase"), F.col("a").alias("longer"))
    held = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    scored = scored.join(held, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {held_percent} * a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of ``documents``."""
    return collocations(read_documents(spark, tables))
