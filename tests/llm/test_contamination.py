"""Benchmark passages in small made-up documents, against a word-by-word search."""

import hashlib
import random
import re

import pytest

from shoplake.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [("b", "One two, three four five six seven eight nine ten eleven twelve."), ("a", "two three four five six seven eight nine ten eleven"),
         ("short", "Été 42"), ("none", "?!"), ("null", None), (None, "words of an item that has no id at all, but ten or more")]


def _words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _expected(texts, width=10):
    runs = {}
    for item, text in ITEMS:
        words = _words(text)
        for at in range(len(words) - min(width, len(words)) + 1 if words else 0):
            runs.setdefault(tuple(words[at:at + width]), set()).add(item)
    rows = []
    for text in texts:
        words, hit, items = _words(text), set(), set()
        for run, holders in runs.items():
            for at in range(len(words) - len(run) + 1):
                if tuple(words[at:at + len(run)]) == run:
                    hit.update(range(at, at + len(run)))
                    items |= holders
        names = sorted(items - {None})
        rows.append((len(words), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)))
    return rows


def _texts():
    pick = random.Random(4)
    base = _words(ITEMS[0][1])
    texts = [None, "", "...", "one TWO three--four five six seven eight nine ten eleven", "été 42", "42 été 42 été", ITEMS[5][1] * 2]
    for _ in range(40):
        at = pick.randrange(3)
        texts.append(" ".join(pick.choices(base, k=20) + base[at:at + pick.choice([8, 9, 10, 12])] * pick.choice([1, 2]) + ["x"]))
    return texts + ["filler " * 30_000 + ITEMS[1][1]]


@pytest.mark.parametrize("hashes", [4_000_000, 2])  # the second needs several scans
def test_report_equals_a_plain_search(spark, monkeypatch, hashes):
    monkeypatch.setattr(contamination, "HASHES", hashes)
    texts = _texts()
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    docs = spark.createDataFrame([(i, t, [1], "k") for i, t in enumerate(texts)], "doc_id long, text string, words array<int>, key string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in contamination.report(docs, items).collect()}
    assert [got[i] for i in range(len(texts))] == _expected(texts)


def test_documents_are_dropped_or_cut(spark):
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    passage = "(ONE two, three four five six seven eight nine ten) "
    rows = [(1, "clean text", "a"), (1, "Été, 42!", "b"), (None, passage + "rest.", "c"), (None, None, "d"), (2, "«Before " + passage + "after", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string")
    kept = contamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {r["hash"] for r in kept.collect()} == {"a", "d"}
    cut = contamination.cut_passages(docs, items)
    assert cut.columns == docs.columns
    assert {r["hash"]: r["text"] for r in cut.collect()} == {"a": "clean text", "b": "", "c": "(rest.", "d": None, "e": "«Before (after"}


@pytest.mark.parametrize("texts, items", [([], ITEMS), (["some text"], []), (["some text"], [("x", None)])])
def test_nothing_to_find(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contamination.report(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert [(r["n_words"], r["contaminated"]) for r in found] == [(2, False)] * len(texts)


def test_tables_with_odd_rows(spark, data_dir):
    found = contamination.contaminated_documents(spark, f"{data_dir}/odd")
    assert found.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert 0 < found.where("contaminated").count() < found.count()
