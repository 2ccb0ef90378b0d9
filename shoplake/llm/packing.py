"""Packing of tokenised documents into training sequences by harmonic classes.

A piece of class k is at most 1/k of a sequence long, and k pieces of the class
fill one sequence.  How a document is cut depends on its length alone: whole
sequences first, then pieces of exactly 1/k, until the rest wastes at most
``slack`` tokens in its class.  Each task fills the sequences of every class on
its own; only the few pieces that are left over in open sequences are shuffled,
put together by class across tasks, and the last of them (under ``classes``
squared / 2 pieces, whatever the input) packed first-fit.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm.text import WORDS_KEPT, map_texts, read_documents, stage, utf8

PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
         "sequence_id long, offset long, slots int, worker int, nth int")
OUTPUT = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
# Sequence ids of the three steps never meet: a task's own, those put together
# by class across tasks, and the last ones.
ACROSS, LAST = 1 << 61, 1 << 62


class WordIds:
    """Token ids of texts, with each distinct word encoded once.

    The tokenizer never joins characters across white space, so a text's ids are
    those of its words in a row.  New words of letters alone, which are nearly
    all, are merged in bulk by ``tiktoken`` from the same vocabulary: a merge's
    rank is its token's id, and ``END`` stands for the end of a word.  All other
    words, and texts that may spell a special token, go through the tokenizer.
    """

    END = "\x01"
    # Letters whose lower case is one letter, and at most one mark after them.
    LETTERS = regex.compile(r"(?V1)^([\p{L}--[\u0130]]+)([.,!?;:]?)$", regex.MULTILINE)

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        hidden = (b for b in range(256) if b not in shown)
        byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
        ranks, ends = {}, set()
        for piece, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            stem = piece.removesuffix("</w>")
            if all(c in byte_of for c in stem) and stem:
                ranks.setdefault(bytes(byte_of[c] for c in stem) + self.END.encode() * (stem != piece), rank)
                ends.update([rank] * (stem != piece))
        self.merges = tiktoken.Encoding("words", pat_str="[^ ]+", mergeable_ranks=ranks, special_tokens={})
        self.is_end = np.zeros(max(ranks.values()) + 1, bool)
        self.is_end[list(ends)] = True
        self.table: dict[bytes, bytes] = {}

    def exactly(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        if b"<|" in text:
            return self.exactly(text.decode())
        words = text.lower().split()
        ids = list(map(self.table.get, words))
        if None in ids:
            if len(self.table) > WORDS_KEPT:
                self.table.clear()
                self.learn(set(words))
            else:
                self.learn({word for word, known in zip(words, ids) if known is None})
            ids = map(self.table.__getitem__, words)
        return b"".join(ids)

    def learn(self, words: set[bytes]) -> None:
        joined = b"\n".join(words).decode()
        whole = self.LETTERS.findall(joined) if is_normalized("NFC", joined) and "\u03a3" not in joined else []
        if whole:
            text = f"{self.END} ".join(stem for stem, _ in whole) + self.END
            ids = np.array(self.merges.encode_ordinary(text if text.isascii() else text.lower()), "<u4")
            ends = (4 * (np.flatnonzero(self.is_end[ids]) + 1)).tolist()
            data, start = ids.tobytes(), 0
            marks = {mark: self.exactly(mark) for mark in {mark for _, mark in whole}}
            for (stem, mark), end in zip(whole, ends, strict=True):
                self.table[(stem + mark).encode()] = data[start:end] + marks[mark]
                start = end
        for word in words.difference(self.table) if len(whole) < len(words) else ():
            self.table[word] = self.exactly(word.decode())


@lru_cache(100_000)
def cut(tokens: int, capacity: int, slack: int, classes: int) -> list[tuple[int, int, int]]:
    """(start, length, class) of the pieces of a document of so many tokens."""
    pieces, start = [], 0
    while rest := tokens - start:
        slots = min(classes, max(1, capacity // rest))
        length = min(rest, capacity)
        if slots < classes and capacity // slots - length > slack:
            slots += 1
            length = capacity // slots
        pieces.append((start, length, slots))
        start += length
    return pieces


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2,
         slack: int = 24, classes: int = 64) -> DataFrame:
    """Where each piece of each document lies in sequences of ``capacity`` tokens.

    ``docs`` has doc_id and text; other columns are ignored.  A null or empty
    text is the end id alone.  Repeated rows are packed as often as they occur.
    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    """
    def run(batches):
        words, end = WordIds(tokenizer), end_id.to_bytes(4, "little")
        worker, filled = TaskContext.get().partitionId(), 0
        opened = {}  # class: the pieces of its open sequence
        for batch in batches:
            out = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), utf8(batch, "text")):
                ids = memoryview(words.encode(text) + end)
                tokens = len(ids) // 4
                for start, length, slots in cut(tokens, capacity, slack, classes):
                    held = opened.setdefault(slots, [])
                    held.append((doc, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), tokens))
                    if len(held) == slots:
                        offset = 0
                        for piece in opened.pop(slots):
                            out.append((*piece, worker << 32 | filled, offset, slots, worker, None))
                            offset += piece[2]
                        filled += 1
            yield out
        yield [(*piece, None, None, slots, worker, nth)
               for slots, held in opened.items() for nth, piece in enumerate(held)]

    pieces = stage(map_texts(docs.select("doc_id", "text"), PIECE, run), "packing")
    own = pieces.where("sequence_id is not null").select(OUTPUT)

    left = pieces.where("sequence_id is null")
    counts = left.groupBy("slots", "worker").agg(F.count("*").alias("here"))
    by_class = Window.partitionBy("slots")
    counts = counts.select("slots", "worker", F.sum("here").over(by_class).alias("total"),
                           (F.sum("here").over(by_class.orderBy("worker")) - F.col("here")).alias("before"))
    ranked = left.join(counts, ["slots", "worker"]).withColumn("rank", F.col("before") + F.col("nth"))
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") / F.col("slots")))
    whole = F.col("bin") < F.floor(F.col("total") / F.col("slots"))
    in_bin = Window.partitionBy("slots", "bin").orderBy("rank")
    across = (ranked.where(whole)
              .withColumn("sequence_id", F.lit(ACROSS) + F.shiftleft(F.col("slots").cast("long"), 40) + F.col("bin"))
              .withColumn("offset", F.sum("length").over(in_bin) - F.col("length")))

    def first_fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        used, places = [], []
        for length in rows["length"]:
            at = next((i for i, n in enumerate(used) if n + length <= capacity), len(used))
            if at == len(used):
                used.append(0)
            places.append((LAST + at, used[at]))
            used[at] += length
        rows["sequence_id"], rows["offset"] = zip(*places)
        return rows[OUTPUT]

    last = (ranked.where(~whole).select(*OUTPUT).groupBy(F.lit("last"))
            .applyInPandas(first_fit, ", ".join(PIECE.split(", ")[:len(OUTPUT)])))
    return own.unionByName(across.select(OUTPUT)).unionByName(last)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, packed into sequences of 4,096 tokens."""
    return pack(read_documents(spark, tables), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
