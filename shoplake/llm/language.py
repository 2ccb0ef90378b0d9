"""Language identification by compression.

A text is encoded by zstandard once for each language, with a dictionary of raw
text in that language, and goes to the language that makes it smallest.  Texts
are encoded in blocks, so that a long text cannot serve as its own dictionary
and a passage in another language weighs no more than its length.
"""

from __future__ import annotations

import math

import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.text import crc_fold, hashed_share, map_texts, read_documents

LETTER = regex.compile(r"\p{L}")
NO_LETTER = bytes(b for b in range(128) if not chr(b).isalpha())


def plain(text: str) -> bytes:
    """Lower case, with one space for each run of ASCII characters that are no letters."""
    return b" ".join(text.lower().encode().translate(bytes.maketrans(NO_LETTER, b" " * len(NO_LETTER))).split())


def coder(dictionary: bytes, block: int) -> zstandard.ZstdCompressor:
    """Encodes blocks with a raw-content dictionary; matches of three bytes count, since syllables are short."""
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=block, dict_size=len(dictionary), min_match=3, write_content_size=False)
    data.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=settings)


def learn_dictionaries(docs: DataFrame, per_language: int = 256, excerpt: int = 384) -> dict[str, bytes]:
    """A raw-content dictionary for each language of ``docs`` (text, lang).

    About ``per_language`` distinct texts of each language, or all if it has fewer,
    give ``excerpt`` characters each, from a place in the text that its hash
    names.  Only these reach the driver.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    # Hashes stand for the texts, so that counting does not move whole texts.
    sizes = known.select("lang", F.xxhash64("text").alias("text")).distinct().groupBy("lang").count().collect()
    found = {}
    for name, size in sorted(map(tuple, sizes)):
        texts = hashed_share(known.where(F.col("lang") == name), "text", per_language, size).select("text").distinct()
        length = F.length("text")
        start = 1 + F.when(length > excerpt, F.pmod(F.xxhash64("text"), length - excerpt)).otherwise(0)
        parts = texts.select(F.substring("text", start.cast("int"), F.lit(excerpt)).alias("part")).orderBy(F.xxhash64("part"), "part")
        found[name] = b" ".join(plain(row["part"]) for row in parts.collect())
    return found


def identify(docs: DataFrame, dictionaries: dict[str, bytes], block: int = 1024, margin: float = 0.02) -> DataFrame:
    """doc_id, lang_pred, score and confident for every whole text.

    ``und`` with score 0 stands for a text that is null or has no letter, or
    when there is no dictionary.  ``confident`` is false where the runner-up's
    code is less than ``margin`` longer: a caller that must not guess drops
    those.  At a tie the first language by name wins.
    """
    def run(batches):
        coders = {name: coder(data, block) for name, data in sorted(dictionaries.items())}
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                if not coders or not text or not LETTER.search(text):
                    rows.append((doc, "und", 0.0, False))
                    continue
                letters = plain(text)
                blocks = [letters[i:i + block] for i in range(0, len(letters), block)]
                sizes = {name: sum(len(c.compress(b)) for b in blocks) for name, c in coders.items()}
                best = min(sizes, key=sizes.get)
                others = [size / sizes[best] - 1 for name, size in sizes.items() if name != best]
                rows.append((doc, best, 1 / (1 + sum(math.exp(-50 * x) for x in others)), min(others, default=1.0) >= margin))
            yield rows

    return map_texts(docs.select("doc_id", "text"), "doc_id long, lang_pred string, score double, confident boolean", run)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned outside fold 2 of 4."""
    docs = read_documents(spark, tables)
    fold = crc_fold("doc_id", 4)
    return identify(docs, learn_dictionaries(docs.where(fold != 2))).select(
        "doc_id", (fold == 2).alias("held_out"), "lang_pred", "score", "confident")
