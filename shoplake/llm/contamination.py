"""Passages of benchmark items in documents, found in DataFrame functions alone.

Texts are compared as runs of ``WIDTH`` words without case and punctuation.  The
hashes of all runs of the items are a set that is broadcast; the runs of every
document are looked up in it as they are scanned, and each hit is verified word
by word.  What is found can be reported, cut out of the texts, or cost a document
its place.

A benchmark with more runs than one broadcast may hold is looked up in several
scans, each with its share of the runs.  An item of fewer words is one shorter run;
items without words never match.  Null texts have no words.  Items without an id
mark words but are not listed.  Rows that repeat a doc_id are judged by their own
texts, and columns of documents other than doc_id and text are never looked at.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.text import read_documents, stage
from shoplake.llm.winnowing import let

WIDTH = 10  # words in a run
HASHES = 4_000_000  # hashes in one broadcast: about 100 MB
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # letters, digits and everything beyond ASCII
BETWEEN = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + BETWEEN, string.ascii_lowercase + " " * len(BETWEEN))
    return F.array_remove(F.split(plain, " "), "")


def run_hashes(words: Column, width: int) -> Column:
    """A hash for the run that begins at each word; at the end of the text runs are shorter."""
    def longer(step: int):
        return lambda a: F.transform(a, lambda x, i: F.xxhash64(x, F.get(a, i + step)))

    found, covered = F.transform(words, lambda w: F.xxhash64(w)), 1
    while covered < width:
        step = min(covered, width - covered)  # the two halves may overlap
        found, covered = let(found, longer(step)), covered + step
    return found


def item_runs(items: DataFrame, width: int = WIDTH) -> tuple[DataFrame, DataFrame, list[int]]:
    """The distinct runs of (item_id, text) with their hash and the name of the list of items
    that have them; those lists; and the lengths of runs that occur."""
    worded = items.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words")).where("size(words) > 0")
    worded = worded.withColumn("width", F.least(F.size("words"), F.lit(width)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)
    runs = worded.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, F.col("width")))).alias("run"))
    runs = runs.groupBy("run").agg(F.array_sort(F.collect_set("item")).alias("items"))
    runs = stage(runs.withColumn("held_by", F.md5(F.to_json("items"))), "item-runs")
    widths = sorted(r[0] for r in runs.select(F.size("run")).distinct().collect())  # at most ``width`` numbers
    hashed = F.coalesce(*[F.when(F.size("run") == w, F.get(run_hashes(F.col("run"), w), F.lit(0))) for w in widths], F.lit(0))
    return runs.select(hashed.alias("hash"), "run", "held_by"), runs.select("held_by", "items").dropDuplicates(["held_by"]), widths


def _key(docs: DataFrame) -> Column:
    """Tells rows apart by their id and text, also where ids repeat or are null."""
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"]))


def passages(docs: DataFrame, items: DataFrame, width: int = WIDTH) -> tuple[DataFrame, DataFrame]:
    """(key, spans, held_by) of every document that shares a run with an item, and the lists of items.

    ``spans`` are the runs found, as sorted pairs of 1-based first word and number
    of words; ``held_by`` names the lists of items that have them.
    """
    runs, lists, widths = item_runs(items, width)
    hashes, size = runs.select("hash").distinct(), runs.count()
    shares = max(1, -(-size // HASHES))
    texts = docs.select(_key(docs).alias("key"), words_of(docs["text"]).alias("words"))
    starts = texts.select("key", "words", F.posexplode(let(F.col("words"), lambda w: F.concat(
        F.array().cast("array<bigint>"), *[run_hashes(w, k) for k in widths]))).alias("at", "hash"))
    # Runs of the first length come first, then those of the next, each as many as there are words.
    first = (F.col("at") % F.size("words") + 1).alias("first")
    found = None
    for share in range(shares):
        part = hashes.where(F.pmod("hash", F.lit(shares)) == share)
        hits = starts.join(F.broadcast(part), "hash", "left_semi").select("key", "hash", first, F.slice("words", first, F.lit(width)).alias("words"))
        found = hits if found is None else found.unionAll(hits)
    sure = found.join(runs, "hash").where(F.slice("words", F.lit(1), F.size("run")) == F.col("run"))
    spans = F.array_sort(F.collect_set(F.struct("first", F.size("run").alias("words"))))
    return sure.groupBy("key").agg(spans.alias("spans"), F.array_sort(F.collect_set("held_by")).alias("held_by")), lists


def words_covered(spans: Column) -> Column:
    """Words inside any of the sorted spans."""
    end = lambda s: s["first"] + s["words"]
    state = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(spans, state, lambda done, s: F.struct(
        (done["words"] + F.greatest(F.lit(0), end(s) - F.greatest(s["first"], done["end"]))).alias("words"),
        F.greatest(done["end"], end(s)).alias("end")), lambda done: done["words"])


def report(docs: DataFrame, items: DataFrame, width: int = WIDTH) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256 and contaminated for every row of ``docs``."""
    found, lists = passages(docs, items, width)
    found = stage(found.select("key", words_covered(F.col("spans")).alias("n_hit"), "held_by"), "passages")
    # Many documents share one passage, so lists of items are put together once for each combination.
    items_of = (found.select("held_by").distinct().withColumn("name", F.explode("held_by"))
                .join(lists.withColumnRenamed("held_by", "name"), "name").select("held_by", F.explode_outer("items").alias("item"))
                .groupBy("held_by").agg(F.array_sort(F.collect_set("item")).alias("items"))
                .select("held_by", F.size("items").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256")))
    count = lambda column: F.coalesce(column, F.lit(0)).cast("long")
    return (docs.select("doc_id", _key(docs).alias("key"), count(F.regexp_count("text", F.lit(WORD))).alias("n_words"))
            .join(found.join(items_of, "held_by").drop("held_by"), "key", "left")
            .select("doc_id", "n_words", count(F.col("n_hit")).alias("n_hit"), count(F.col("n_items")).alias("n_items"),
                    F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated")))


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = WIDTH) -> DataFrame:
    """The documents that share no run with an item, all columns as they are."""
    found, _ = passages(docs, items, width)
    return docs.join(found.select(F.col("key").alias("found key")), _key(docs) == F.col("found key"), "left_anti")


def cut_passages(docs: DataFrame, items: DataFrame, width: int = WIDTH) -> DataFrame:
    """All documents, without the words of runs that they share with an item.

    What stands between a word and the next goes with the word.  Other columns stay.
    """
    found, _ = passages(docs, items, width)
    found = found.select(F.col("key").alias("found key"), F.col("spans").alias("found spans"))
    lead = F.regexp_extract("text", r"\A[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    pieces = F.regexp_extract_all("text", F.lit(WORD + r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"), F.lit(0))
    inside = lambda i: F.exists("found spans", lambda s: (s["first"] <= i + 1) & (i + 1 < s["first"] + s["words"]))
    cut = F.concat(lead, F.array_join(F.filter(pieces, lambda piece, i: ~inside(i)), ""))
    text = F.when(F.col("found spans").isNull(), F.col("text")).otherwise(cut).alias("text")
    return docs.join(found, _key(docs) == F.col("found key"), "left").select(*[text if c == "text" else docs[c] for c in docs.columns])


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What every document shares with the items of ``benchmark``."""
    return report(read_documents(spark, tables), spark.read.parquet(f"{tables.rstrip('/')}/benchmark.parquet"))
