"""Quality rules: text statistics, and lines that many documents of a host share.

Lines are hashed after folding case and outer white space.  For each host the
distinct documents with a line are counted, exact copies once.  Lines in a fixed
number of documents are boilerplate, however large the host is; a document that
little is left of without them is rejected.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.text import WordHashes, map_texts, read_documents, stage, utf8, windows

SYMBOLS = b"#*$%&|<>"
CONTINUED = bytes(range(128, 192))  # bytes that continue a code point
WHITE = b" \t\n\v\f\r"
COLUMNS = ("row long, doc_id long, host string, text_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, lines array<long>, line_words array<int>")


def measures(text: bytes, hashes: WordHashes) -> tuple:
    """Words, their code points, symbols, repeated lines, words in repeated three-word runs; then lines with their words."""
    codes = hashes.of(text.split())
    seen, repeated, lines = set(), 0, {}
    for line in text.split(b"\n"):
        if n := len(line.split()):
            repeated += line in seen
            seen.add(line)
            key = xxhash.xxh3_64_intdigest(line.strip().lower()) - (1 << 63)
            lines[key] = lines.get(key, 0) + n
    runs, again = windows(codes, 3), 0
    if len(runs):
        _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
        starts = (times >= 2)[which]
        covered = np.zeros(len(codes), bool)
        for shift in range(3):
            covered[shift:shift + len(starts)] |= starts
        again = int(covered.sum())
    return (len(codes), len(text.translate(None, WHITE + CONTINUED)), len(text) - len(text.translate(None, SYMBOLS)),
            repeated, again, list(lines), list(lines.values()))


def judge(docs: DataFrame, host: str = "source", min_docs: int = 10, min_words: int = 50,
          max_repeat: float = 0.5, min_left: float = 0.3) -> DataFrame:
    """Statistics and a verdict for every document.

    A line is removed when at least ``min_docs`` distinct documents of the host
    have it.  ``kept`` is false with under ``min_words`` words, with over
    ``max_repeat`` of them in repeated runs, or when under ``min_left`` of the
    words are left.  Null texts have no words; documents without a host form one
    host.  Repeated rows are judged one by one.
    """
    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            yield [(row, doc, name, xxhash.xxh3_64_intdigest(text) - (1 << 63), *measures(text, hashes))
                   for row, doc, name, text in zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(),
                                                   batch.column("host").to_pylist(), utf8(batch, "text"))]

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.coalesce(F.col(host), F.lit("")).alias("host"), "text")
    measured = stage(map_texts(rows, COLUMNS, run), "line-rules")
    distinct = measured.select("host", "text_hash", "lines").dropDuplicates(["host", "text_hash"])
    common = (distinct.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("docs"))
              .where(F.col("docs") >= min_docs).select("host", "line"))
    removed = (measured.select("row", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("of"))
               .select("row", "host", F.col("of.lines").alias("line"), F.col("of.line_words").alias("words"))
               .join(common, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("n_common_words")))
    words = F.col("n_words")
    failed = (words < min_words) | (F.col("n_repeat_words") > max_repeat * words)
    return (measured.drop("lines", "line_words", "text_hash", "host").join(removed, "row", "left").drop("row")
            .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (words - F.col("n_common_words") >= min_left * words)))


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """The rules on every document, with its source as the host."""
    return judge(read_documents(spark, tables))
