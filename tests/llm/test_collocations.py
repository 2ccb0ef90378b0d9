"""Phrase counts and scores of small made-up texts, against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shoplake.llm import collocations

ODD = [("en", None), (None, "new york, New York. new york"), ("", "a b a b a b"), ("en", ""), ("en", " \t .;:"), (None, "x\x1cy é퟿ z"), ("en", "en en en")]


def _rows():
    pick = random.Random(8)
    words = ["the", "The", "of", "new", "york", "times", "Été", "|", "日本", "x1"]
    return ODD * 3 + [(pick.choice(["en", "de"]), " ".join(pick.choices(words, k=30)) + pick.choice([".", "\n", ""]) + " new york times" * 2) for _ in range(60)]


def _counts(rows):
    phrases, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = "und" if lang is None else lang, re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in (1, 2, 3):
                phrases[lang].update(zip(*[found[i:] for i in range(size)]))
    return phrases, words


def _expected(rows, least, top):
    out = set()
    phrases, total = _counts(rows)
    for lang, f in phrases.items():
        inside = {part for t, n in f.items() if len(t) == 3 and n >= least for part in (t[:2], t[1:]) if 2 * n >= f[part]}
        found = []
        for t, a in f.items():
            if len(t) > 1 and a >= least and t not in inside:
                score, cut = min((1_000_000 * a * a // (f[t[:k]] * f[t[k:]]), k) for k in range(1, len(t)))
                found.append((-score, -a, " ".join(t).encode(), f[t[:cut]], f[t[cut:]]))
        out |= {(lang, rank, t.decode(), -a, l, r, total[lang], -score) for rank, (score, a, t, l, r) in enumerate(sorted(found)[:top], 1)}
    return out


def test_collocations_equal_plain_counting(spark):
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1, "p") for r in rows], "lang string, text string, words int, phrase string").repartition(4)
    got = {tuple(r) for r in collocations.collocations(docs, min_count=5, top=40).collect()}
    assert got == _expected(rows, 5, 40) and len(got) > 40


@pytest.mark.parametrize("budget, chunk", [(1, 50), (40, 300), (500, 2_000_000)])
def test_counts_are_the_same_however_suffixes_are_grouped(spark, budget, chunk):
    rows = _rows()
    got = {(r[0], r[2]): r[3] for r in collocations.phrase_counts(spark.createDataFrame(rows, "lang string, text string"), 2, budget, 64, chunk).collect()}
    phrases, total = _counts(rows)
    want = {(lang, " ".join(t)): n for lang, f in phrases.items() for t, n in f.items() if n >= 2}
    assert got == want | {(lang, ""): n for lang, n in total.items() if n}


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_long_texts_are_split_into_words_in_parts():
    text = b"ab." * 1_000_000 + b"cd"
    assert b"".join(collocations.parts(text)) == text and len(list(collocations.parts(text))) == 3
