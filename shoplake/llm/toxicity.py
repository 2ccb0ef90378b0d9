"""Toxicity scores from a weighted lexicon matched by Aho-Corasick.

Texts are folded first, so that look-alike letters and digits standing for
letters match the plain spelling.  The lexicon holds whole words and word
beginnings that labelled toxic documents use far more often than clean ones.
One automaton finds all of them, and the exception phrases that excuse a hit,
in one pass over a text; the weights found are divided by the text's length.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.text import crc_fold, labelled_sample, map_texts, one_of_copies, read_documents, read_labels, stage

# Cyrillic and Greek letters that look like Latin ones, then digits and signs
# written for letters.  l, 1 and | all become i, since each stands for the others.
LOOKALIKES = str.maketrans(
    "авеёікмнорстухѕјԁɡαβεικνορτυχ" + "013457@$|l",
    "abeeikmhopctyxsjdgabeikvoptux" + "oieastasii")
WORD = regex.compile(r"[\p{L}\p{M}]+")
# Harmless phrases that contain a word often used as an insult.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pathetic fallacy", "pond scum")


def fold(text: str) -> str:
    """Lower-case words of folded letters, with one space around each."""
    return f" {' '.join(WORD.findall(text.lower().translate(LOOKALIKES)))} "


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights (``" word "`` or ``" beginning"``), and the density at which a score is 0.5."""

    weights: dict[str, float]
    half: float
    exceptions: tuple[str, ...] = EXCEPTIONS

    def matcher(self):
        """A function from a folded text to its weight for each hundred words."""
        found = ahocorasick.Automaton()
        for phrase in map(fold, self.exceptions):
            found.add_word(phrase, (len(phrase), None))
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        found.make_automaton()

        def density(text: str) -> float:
            total, hits, excused = 0.0, [], []
            for end, (length, weight) in found.iter(text) if self.weights else ():
                (hits if weight else excused).append((end - length + 1, end, weight))
            for start, end, weight in hits:
                if not any(a <= start and end <= b for a, b, _ in excused):
                    total += weight
            return 100 * total / max(20, text.count(" ") - 1)

        return density

    def score(self, density: float) -> float:
        return density / (density + self.half)


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Learn terms and weights from a bounded sample of (text, label 1 for toxic).

    A term counts once a document.  It enters the lexicon when its log
    likelihood ratio is beyond what the best of so many candidates reaches by
    chance.  Of a word and its beginnings, the one that tells most is kept, the
    longest at a tie.  With no toxic or no clean document the lexicon is empty
    and every score 0.
    """
    def count(batches):
        seen, documents = {0: Counter(), 1: Counter()}, Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words, documents[label] = set(fold(text or "").split()), documents[label] + 1
                terms = {f" {w} " for w in words if len(w) > 2}
                for n in range(4, 8):
                    terms.update(f" {w[:n]}" for w in words if len(w) >= n)
                seen[label].update(terms)
        yield [("", documents[1], documents[0])]
        yield [(t, seen[1][t], seen[0][t]) for t in seen[0].keys() | seen[1].keys()]

    sums = (map_texts(sample, "term string, toxic long, clean long", count)
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    sums = stage(sums.where("term != '' and toxic >= 3"), "toxic-terms")
    total = sample.agg(F.sum(F.col("label").cast("int")).alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = total["toxic"] or 0, total["all"] - (total["toxic"] or 0)
    if not toxic or not clean:
        return Lexicon({}, 1.0)
    a, b = F.col("toxic"), F.col("clean")
    rate = toxic / (toxic + clean)
    told = 2 * (a * F.log(a / ((a + b) * rate)) + F.when(b > 0, b * F.log(b / ((a + b) * (1 - rate)))).otherwise(0.0))
    rows = (sums.where(a / toxic > 5 * b / clean).withColumn("told", told)
            .where(F.col("told") > 2 * math.log(5 * max(100, sums.count()))).orderBy(F.desc("told"), F.desc(F.length("term")), "term").collect())
    weights: dict[str, float] = {}
    begun = set()  # all beginnings of the terms taken
    for row in rows:
        term = row["term"]
        if term not in begun and not any(term[:n] in weights for n in range(5, len(term))):
            weights[term] = math.log((row["toxic"] + 0.5) / (toxic + 1) * (clean + 1) / (row["clean"] + 0.5))
            begun.update(term[:n] for n in range(5, len(term) + 1))
    return Lexicon(weights, _half(sample, Lexicon(weights, 1.0)))


def _half(sample: DataFrame, lexicon: Lexicon) -> float:
    """The density between toxic and clean documents that puts fewest on the wrong side."""
    def densities(batches):
        density = lexicon.matcher()
        for batch in batches:
            yield [(density(fold(text or "")), int(label)) for text, label in
                   zip(batch.column("text").to_pylist(), batch.column("label").to_pylist())]

    found = sorted(map(tuple, map_texts(sample, "density double, label int", densities).collect()))
    wrong = best = sum(1 for _, label in found if not label)
    half, last = 1e-6, 0.0
    for at, (density, label) in enumerate(found):
        wrong += 1 if label else -1
        above = found[at + 1][0] if at + 1 < len(found) else 2 * density + 1e-6
        if wrong < best and above > density:
            best, half = wrong, max(1e-6, density + (above - density) / 4)
    return half


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id, score and weight per hundred words of every text; null and empty texts score 0."""
    def run(batches):
        density = lexicon.matcher()
        for batch in batches:
            found = [density(fold(text or "")) for text in batch.column("text").to_pylist()]
            yield [(doc, lexicon.score(d), d) for doc, d in zip(batch.column("doc_id").to_pylist(), found)]

    return map_texts(docs.select("doc_id", "text"), "doc_id long, score double, density double", run)


def fit(spark: SparkSession, tables: str, max_labelled: int = 8000) -> Lexicon:
    """Learn from at most about ``max_labelled`` labelled documents outside fold 0 of 5."""
    labels = read_labels(spark, tables).where(crc_fold("doc_id", 5) != 0)
    sample = labelled_sample(read_documents(spark, tables), labels, "toxic", max_labelled)
    return learn_lexicon(stage(one_of_copies(sample), "toxic-sample"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, told apart at a score of 0.5."""
    return score_toxicity(read_documents(spark, tables), fit(spark, tables)).select(
        "doc_id", (crc_fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "density")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without those judged toxic; null texts stay."""
    scored = score_toxicity(docs, fit(spark, tables))
    toxic = scored.where("score >= 0.5").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)
