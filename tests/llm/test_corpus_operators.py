"""Corpus operators on small made-up texts, against brute force, round trips and the tokenizers themselves."""

import os
import random
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm import (language, line_dedup, line_rules, near_duplicates, packing, pieces, quality, toxicity,
                          url_reputation, winnowing)
from shoplake.llm.components import components
from shoplake.llm.text import WordHashes

WORDS = ["river", "stone", "Été", "walks", "under,", "the", "old", "bridge.", "naïve", "42", "co-op", "日本", "x" * 40]
ODD = [None, "", " ", "\n\n", "one", "İ Σας ½ don't", "<|endoftext|> end", "a\x1cb c", "😀 ok", "tab\tand  spaces "]


def _texts(n, seed=7):
    pick = random.Random(seed)
    return ODD + [" ".join(pick.choices(WORDS, k=pick.choice([1, 4, 60, 900]))) for _ in range(n)]


def _docs(spark, texts):
    """Documents with a source and a column whose name an operator also uses."""
    rows = [(i, t, "src", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lines int").repartition(3)


def _brute_components(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def test_near_duplicates_equal_brute_force(spark):
    pick, base = random.Random(3), [f"w{i}" for i in range(120)]
    texts = ODD + ["Same text here"] * 3 + ["same TEXT here"]
    for _ in range(60):  # a chain of edits, not all within reach of each other
        base[pick.randrange(len(base))] = f"n{pick.random()}"
        texts.append(" ".join(base))
    got = {r[0]: (r[1], r[2]) for r in near_duplicates.near_duplicates(_docs(spark, texts)).collect()}
    assert got == _brute_components(texts)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (31, 31)], "a long, b long")
    assert {r[0]: r[1] for r in components(edges).collect()} == {i: 0 for i in range(21)} | {30: 30, 31: 30}


def test_packing_places_every_id_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts, tokenizer = _texts(40), Tokenizer.from_file(path)
    rows = packing.pack(_docs(spark, texts), path, capacity=512).collect()
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert [r["start"] for r in own] == [sum(r["length"] for r in own[:n]) for n in range(len(own))]
        assert sum(r["length"] for r in own) == len(ids) == own[0]["doc_tokens"]
    for sequence in {r["sequence_id"] for r in rows}:
        own = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        assert [at for at, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 512


@pytest.mark.parametrize("part", [1_000_000, 5])
def test_pieces_equal_the_model_and_decode(monkeypatch, part):
    monkeypatch.setattr(pieces, "PART", part)
    path, pick = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), random.Random(1)
    texts = [t or "" for t in _texts(30)] + ["aaaaaaa ==== def f(x):\n        return   x"]
    texts += ["".join(pick.choices(["a", "ab", " ", "  ", "▁", "é", "\n", "the", "日"], k=9)) for _ in range(500)]
    coder, model = pieces.PieceCoder(path), sentencepiece.SentencePieceProcessor(model_file=path)
    ids = coder.encode(texts)
    assert [i.tolist() for i in ids] == model.encode(texts)
    assert [coder.decode(i) for i in ids] == [t.replace("▁", " ") for t in texts]


def test_encoded_documents_decode_again(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = _texts(5) + ["repeated row"] * 2 + ["long " * 300_000, "a▁b"]
    docs = spark.createDataFrame([(i, t, "ids") for i, t in enumerate(texts)] + [(None, "no id", "ids")], "doc_id long, text string, ids string").repartition(3)
    encoded = pieces.encode(docs, path)
    assert {r["doc_id"] for r in encoded.where("not round_trip").collect()} == {len(texts) - 1}  # its mark reads as a space
    assert {r["doc_id"]: r["text"] for r in pieces.decode(encoded, path).collect()} == {None: "no id"} | {i: (t or "").replace("▁", " ") for i, t in enumerate(texts)}


def test_common_lines_leave_and_return(spark, scratch):
    texts = [None, ""] + [f"own {i}\n Shared LINE \n\nshared line" for i in range(3)]
    docs = _docs(spark, texts)
    keys = line_dedup.document_keys(docs)
    index = line_dedup.LineIndex.empty(spark, min_docs=3, shards=2).changed(keys, 1)
    got = {r["doc_id"]: r["lines"] for r in line_dedup.remove_common_lines(docs, index, keys).collect()}
    assert tuple(got[0]) == tuple(got[1]) == (1, 0, "")
    assert tuple(got[3]) == (4, 2, "own 1\n")
    folder = f"{scratch}/index"
    index.save(folder)
    fewer = line_dedup.LineIndex.open(spark, folder).changed(keys.where("doc_id = 4"), -1)
    assert fewer.common(keys).count() == 0
    assert fewer.changed(keys.where("doc_id = 4"), 1).common(keys).count() == 3


def test_deleted_lines_leave_the_marks_of_others(spark):
    key = lambda mark, bucket: (mark << 48 | bucket).to_bytes(8, "little") + bytes(8)
    held, gone = key(7, 19), key(7, 3)  # alike in a filter of 16 buckets, not in a larger one
    change = lambda index, keys, by: index.changed(spark.createDataFrame([(1, keys)], "doc_id long, keys array<binary>"), by)
    index = line_dedup.LineIndex.empty(spark, min_docs=1, shards=1)
    for keys in ([held], [key(1000 + i, i) for i in range(100)], [gone]):
        index = change(index, keys, 1)
    assert len(index.filters.first()["layers"]) == 2
    fewer = change(index, [gone], -1)
    asked = spark.createDataFrame([(1, [held]), (2, [gone])], "doc_id long, keys array<binary>")
    assert [r["doc_id"] for r in fewer.common(asked).collect()] == [1]


def test_cuckoo_filter_holds_what_it_was_given():
    import numpy as np
    keys = np.random.default_rng(1).integers(0, 2 ** 63, 3000).astype(np.uint64)
    held = line_dedup.CuckooFilter.sized(3000)
    assert all(held.insert(k) for k in keys) and held.has(keys).all()
    assert all(held.delete(k) for k in keys[:1500]) and held.has(keys[1500:]).all() and held.has(keys[:1500]).mean() < 0.01


def test_fingerprints_meet_in_any_long_shared_run(spark):
    pick = random.Random(5)
    noise = lambda: "".join(pick.choices("abcdefghij", k=90))
    run = "".join(pick.choices("klmnopqrst", k=winnowing.GRAM + winnowing.WINDOW - 1))
    rows = spark.createDataFrame([(noise() + run + noise(), noise() + run.upper() + "\n" + noise()) for _ in range(20)] + [("", None)], "a string, b string")
    a, b = (winnowing.marks(winnowing.fingerprint(F.col(c))) for c in "ab")
    likeness = [r[0] for r in rows.select(winnowing.likeness(a, b)).collect()]
    assert all(0 < x < 1 for x in likeness[:-1]) and likeness[-1] == 1


def test_clashing_columns_stay(spark):
    rows = [(i, f"own {i}\nshared", f"c{i}", [i], "k") for i in range(12)] + [(None, "shared", "n", [0], "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, common string, lines array<int>, row string")
    got = line_dedup.drop_common_lines(docs)
    assert got.columns == docs.columns
    assert {tuple(map(str, r)) for r in got.collect()} == {(str(i), f"own {i}" if i is not None else "", *map(str, r)) for i, _, *r in rows}


def test_line_rules_measures():
    got = line_rules.measures("a b é\n\na b é\n# a b é x".encode(), WordHashes())
    assert got[:5] == (11, 11, 1, 1, 9)
    assert line_rules.measures(b"", WordHashes())[:5] == (0, 0, 0, 0, 0)


def test_a_template_gets_one_verdict_at_every_host_size(spark):
    template = "\n".join(f"menu entry {i} of the same template" for i in range(12))
    rows = [(f"{template}\nown words {host} {i}", host) for host in ("small", "large") for i in range(12)]
    rows += [(" ".join(f"w{i}x{k}" for k in range(60)), "large") for i in range(600)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in line_rules.judge(docs).where("kept").collect()}
    assert kept == set(range(24, 624))


def test_url_rules_and_reputation(spark):
    urls = [("http://A.example.org/fr/x?q", "org/fr/"), ("https://b.net", None), ("https://b.net/x", "net/"), ("b.net/x", None), (None, None)]
    pages = [(i, u, True) for i, (u, _) in enumerate(urls)] + [(10 + i, "http://bad.example.org/x", False) for i in range(40)]
    pages += [(100 + i, f"http://h{i % 9}.example.org/x", True) for i in range(90)]
    got = {r["page_id"]: r for r in url_reputation.judge(spark.createDataFrame(pages, "page_id long, url string, good boolean")).collect()}
    assert [got[i]["rule"] for i in range(5)] == [rule for _, rule in urls]
    assert (got[3]["host"], got[0]["host"], got[0]["path"]) == ("", "a.example.org", "/fr/x")
    assert {got[10 + i]["verdict"] for i in range(40)} == {"block"} and {got[100 + i]["verdict"] for i in range(90)} == {"allow"}


@pytest.mark.parametrize("largest", [60, 6000])
def test_hosts_without_text_are_blocked_beside_a_host_of_any_size(spark, tmp_path, largest):
    """Made-up pages: two hosts have menus and scripts alone."""
    hosts = {"big.example.net": largest, "bare.example.com": 30, "empty.example.org": 30} | {f"h{i}.example.com": 20 for i in range(20)}
    page = lambda host: "<nav>" + "menu " * 60 + "</nav>" + ("" if host[:4] in ("bare", "empt") else "<p>" + "word " * 60)
    urls = [(f"http://{host}/en-gb/{i}", page(host)) for host, n in hosts.items() for i in range(n)]
    pages = spark.createDataFrame([(i, *u) for i, u in enumerate(urls)] + [(None, None, None)], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = url_reputation.page_verdicts(spark, str(tmp_path)).where("rule is null and verdict = 'block'")
    assert {r[0]: r[1] for r in got.groupBy("host").count().collect()} == {"bare.example.com": 30, "empty.example.org": 30}


def test_lexicon_sees_through_disguises_and_excuses_phrases():
    density = toxicity.Lexicon({toxicity.fold("moron"): 2.0, toxicity.fold("trash"): 1.0}, 1.0).matcher()
    assert density(toxicity.fold("you m0rоn")) > 0  # a digit and a Cyrillic letter
    assert density(toxicity.fold("the trash can is full")) == 0 == density(toxicity.fold("oxymoronic"))


def test_languages_and_texts_without_letters(spark):
    words = {"aa": ["kelo", "mivu", "tasa", "rino"], "bb": ["schrumpf", "gextz", "plonkt", "wurdh"]}
    pick = random.Random(2)
    rows = [(i, " ".join(pick.choices(words[lang], k=50)), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    docs = spark.createDataFrame(rows + [(90, None, "aa"), (91, "12 !", None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, language.learn_dictionaries(docs)).collect()}
    assert got == {i: lang for i, _, lang in rows} | {90: "und", 91: "und"}


def test_copies_take_no_place_in_a_dictionary(spark):
    texts = [f"text number {name}" for name in ("one", "two", "three", "four", "five")]
    rows = spark.range(100_000).select(F.lit("aa").alias("lang"), F.element_at(
        F.array(*map(F.lit, texts)), F.greatest(F.lit(1), F.col("id") - 99_994).cast("int")).alias("text"))
    learned = language.learn_dictionaries(rows)["aa"]
    assert all(text.encode() in learned for text in texts)


def test_quality_learns_without_negatives():
    pick, hashes = random.Random(4), WordHashes()
    good = lambda: " ".join("".join(pick.choices("aeioustrn", k=pick.randint(2, 9))) for _ in range(80)).encode()
    bad = lambda: b" ".join([b"BUY!!", b"NOW$$"] * 40)
    rows = lambda make, n: quality.np.array([quality.traits(make(), hashes) for _ in range(n)])
    model = quality.learn(rows(good, 300), quality.np.vstack([rows(good, 320), rows(bad, 80)]), 0.8)
    assert model.score(rows(good, 50)).min() > 0.7 > model.score(rows(bad, 5)).max()


@pytest.mark.parametrize("operator", [
    lambda docs: near_duplicates.keep_one_of_each(docs), lambda docs: line_dedup.drop_common_lines(docs),
    lambda docs: line_rules.judge(docs), lambda docs: toxicity.score_toxicity(docs, toxicity.Lexicon({}, 1.0)),
    lambda docs: packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
