"""From raw documents to packed training sequences.

Each stage takes what the one before it kept; all but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.line_dedup import drop_common_lines
from shoplake.llm.near_duplicates import keep_one_of_each
from shoplake.llm.packing import pack
from shoplake.llm.quality import drop_poor
from shoplake.llm.text import read_documents, stage
from shoplake.llm.toxicity import drop_toxic


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_poor(spark, docs, tables)


def not_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the toxicity lexicon rejects."""
    return drop_toxic(spark, docs, tables)


def without_common_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove lines that at least ten of the remaining documents have."""
    return drop_common_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place all tokens of the remaining documents in sequences of 4,096."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("line dedup", without_common_lines),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read_documents(spark, tables)
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables), name.replace(" ", "-"))
    return docs
