"""A quality classifier learned from trusted positives and unlabelled web text.

Positive-unlabelled learning: no document counts as a negative example.  The
classifier minimises the non-negative unbiased risk, in which the unlabelled
text's risk as negatives, less the share that positives cause in it (by the
class prior), stands in for the risk of true negatives and is kept from falling
below zero.  The model is a logistic score over binned traits of a text's shape.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.text import (WordHashes, crc_fold, hashed_share, labelled_sample, map_texts,
                               read_documents, read_labels, utf8, windows)

UPPER, LOWER, DIGITS = slice(65, 91), slice(97, 123), slice(48, 58)
SYMBOLS, STOPS, WHITE = list(b"#*$%&|<>@^~=_+{}[]\\/"), list(b".,;:!?"), list(b" \t\n\v\f\r")


def traits(text: bytes, hashes: WordHashes) -> list[float]:
    """What the shape of a text tells: lengths, kinds of characters, repetition."""
    words, size = text.split(), len(text) or 1
    if not words:
        return [0.0] * 13
    chars = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    codes, n = hashes.of(words), len(words)
    triples = windows(codes, 3)
    letters = chars[UPPER].sum() + chars[LOWER].sum() + chars[128:].sum()
    return [np.log1p(n), (size - chars[WHITE].sum()) / n, chars[UPPER].sum() / max(1, letters), chars[DIGITS].sum() / size,
            chars[SYMBOLS].sum() / n, chars[STOPS].sum() / n, chars[33] / n, chars[124] / n, letters / size,
            float((codes[1:] == codes[:-1]).sum()) / n, len(np.unique(codes)) / n ** 0.8,
            len(np.unique(triples)) / max(1, len(triples)), n / (1 + chars[10])]


@dataclass(frozen=True)
class QualityModel:
    edges: np.ndarray  # bin edges of each trait
    weights: np.ndarray  # one for each bin, and the bias

    def bins(self, rows: np.ndarray) -> np.ndarray:
        """A row of 0 and 1 for each text: the bin of each trait, and 1 for the bias."""
        width = self.edges.shape[1] + 1
        at = (rows[:, :, None] > self.edges[None]).sum(2) + np.arange(rows.shape[1]) * width
        out = np.zeros((len(rows), rows.shape[1] * width + 1))
        np.put_along_axis(out, at, 1.0, 1)
        out[:, -1] = 1.0
        return out

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.bins(rows) @ self.weights))


def learn(positive: np.ndarray, unlabelled: np.ndarray, prior: float, bins: int = 10,
          steps: int = 600, rate: float = 0.05, decay: float = 1e-4) -> QualityModel:
    """Minimise prior * E_p[l(g)] + max(0, E_u[l(-g)] - prior * E_p[l(-g)]) for the logistic loss l."""
    edges = np.quantile(unlabelled, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    tails = np.quantile(unlabelled, [0.02, 0.05, 0.95, 0.98], axis=0).T
    edges = np.sort(np.hstack([edges, tails]), axis=1)
    model = QualityModel(edges, np.zeros(positive.shape[1] * (edges.shape[1] + 1) + 1))
    p, u = model.bins(positive), model.bins(unlabelled)
    weights, mean, spread = model.weights, 0.0, 0.0
    for step in range(1, steps + 1):
        gp, gu = p @ weights, u @ weights
        at_p, at_u = 1 / (1 + np.exp(-gp)), 1 / (1 + np.exp(-gu))
        negative = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        grad_negative = at_u @ u / len(u) - prior * (at_p @ p) / len(p)
        # Below zero the model overfits the unlabelled text: step back from that part alone.
        grad = (prior * ((at_p - 1) @ p) / len(p) + grad_negative if negative >= 0 else -grad_negative) + decay * weights
        mean, spread = 0.9 * mean + 0.1 * grad, 0.999 * spread + 0.001 * grad ** 2
        weights = weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(edges, weights)


def text_traits(texts: DataFrame) -> np.ndarray:
    """The traits of a bounded sample of texts, on the driver."""
    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            yield [(traits(text, hashes),) for text in utf8(batch, "text")]

    return np.array([row[0] for row in map_texts(texts.select("text"), "traits array<double>", run).collect()])


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id and score of every whole text; a null text scores as an empty one, and 1 without a model."""
    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            found = np.array([traits(text, hashes) for text in utf8(batch, "text")])
            scores = model.score(found) if model else np.ones(len(found))
            yield list(zip(batch.column("doc_id").to_pylist(), scores.tolist()))

    return map_texts(docs.select("doc_id", "text"), "doc_id long, score double", run)


def fit(spark: SparkSession, tables: str, max_positive: int = 10_000, max_unlabelled: int = 20_000) -> QualityModel | None:
    """Learn from bounded samples: positives outside fold 2 of 4, and documents whatever their label.

    The class prior is the share of positives among the labels outside that
    fold.  Without a positive label there is no model.
    """
    docs = read_documents(spark, tables)
    labels = read_labels(spark, tables).where((crc_fold("doc_id", 4) != 2) & F.col("quality").isNotNull())
    prior = labels.agg(F.avg("quality")).first()[0]
    if not prior:
        return None
    positive = text_traits(labelled_sample(docs, labels.where("quality = 1"), "quality", max_positive))
    return learn(positive, text_traits(hashed_share(docs, "doc_id", max_unlabelled)), prior) if len(positive) else None


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, told apart at a score of 0.7."""
    return score_quality(read_documents(spark, tables), fit(spark, tables)).select(
        "doc_id", (crc_fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def drop_poor(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without those that score under 0.7."""
    poor = score_quality(docs, fit(spark, tables)).where("score < 0.7").select("doc_id").distinct()
    return docs.join(poor, "doc_id", "left_anti").select(docs.columns)
