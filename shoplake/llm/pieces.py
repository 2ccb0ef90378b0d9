"""SentencePiece encoding and decoding over a trie of distinct words.

The distinct words of a batch, each marked by the space before it, are sorted,
which is the depth-first order of their trie.  A forward pass keeps for every
prefix the last piece of its best segmentation; a word takes over the states of
the prefix it shares with the one before and goes on from there.

The pass serves models of merged pairs (BPE), whose scores rank merges and do not
add up along a path.  There the best segmentation of a prefix is the only one in
which no two neighbouring pieces would have merged differently, so the pass asks
that of each new piece and its neighbour instead of comparing sums.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import filterfalse

import ahocorasick
import numpy as np
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.text import WORDS_KEPT, map_texts, read_documents

MARK = "▁"  # stands for a space in the model's pieces
WORD = regex.compile(" ( *[^ ]+| *)")
BEFORE_WORD = regex.compile("(?<! ) ")
PART = 1_000_000  # characters of a long text that are split into words at a time
TEXTS = 1000  # texts whose new words are segmented together


class PieceCoder:
    """Encodes and decodes with the pieces and merge ranks of a model file.

    Like the model itself it puts a space before the text, and takes U+2581 in a
    text for a space.  Characters without a piece become their UTF-8 bytes.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.text = [model.id_to_piece(i).replace(MARK, " ") for i in every]
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.rank = {self.text[i]: -model.get_score(i) for i in plain}
        self.bytes = {int(self.text[i][3:5], 16): i for i in every if model.is_byte(i)}
        self.value = [b""] * len(every)
        for i in plain:
            self.value[i] = self.text[i].encode()
        for byte, i in self.bytes.items():
            self.value[i] = bytes([byte])
        # Both ends of the pieces that merging can make; the trie finds those that end at each character.
        self.ends = {i: ends for i in plain if (ends := self.outer(self.text[i]))}
        self.trie = ahocorasick.Automaton()
        for i in self.ends:
            self.trie.add_word(self.text[i], (len(self.text[i]), i))
        self.trie.make_automaton()
        self.fit: dict[int, bool] = {}
        self.table: dict[str, bytes] = {}  # a word without the space before it, and its ids

    def outer(self, piece: str) -> tuple[list, list] | None:
        """The symbols at the left and the right end of a piece while it is merged, each with
        the rank of the merge that ends it; None if merging its characters gives something else."""
        parts, left, right = list(piece), [], []
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            at = ranks.index(best := min(ranks))
            if best == math.inf:
                return None
            if at == 0:
                left.append((parts[0], best))
            if at == len(parts) - 2:
                right.append((parts[-1], best))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        whole = [(piece, math.inf)]
        return left + whole, right + whole

    def stay_apart(self, first: int, second: int) -> bool:
        """Whether merging the characters of both ends with these two pieces."""
        right, left, i, j = self.ends[first][1], self.ends[second][0], 0, 0
        while True:
            (a, a_ends), (b, b_ends) = right[i], left[j]
            across = self.rank.get(a + b, math.inf)
            if across < a_ends and across <= b_ends:
                return False
            if a_ends == b_ends == math.inf:
                return True
            i, j = (i + 1, j) if a_ends <= b_ends else (i, j + 1)

    def learn(self, words: Iterable[str]) -> None:
        """Segment words in one walk over their trie."""
        before, last, start, fit = "", [None], [0], self.fit  # by length of prefix: its last piece, if any, and where that begins
        for word in sorted(words):
            marked = " " + word
            shared, size = len(os.path.commonprefix((before, marked))), len(marked)
            last[shared + 1:] = start[shared + 1:] = [None] * (size - shared)
            for at, (length, piece) in self.trie.iter(marked):
                end, begin = at + 1, at + 1 - length
                if end <= shared or last[end] is not None:
                    continue
                if (previous := last[begin]) is not None:
                    apart = fit.get(key := previous << 20 | piece)
                    if apart is None:
                        apart = fit[key] = self.stay_apart(previous, piece)
                    if not apart:
                        continue
                last[end], start[end] = piece, begin
            found, end = [], size
            while end:
                if (piece := last[end]) is None:  # no piece has this character
                    found.append(b"".join(self.bytes[b].to_bytes(4, "little") for b in marked[end - 1].encode()))
                    end -= 1
                else:
                    found.append(piece.to_bytes(4, "little"))
                    end = start[end]
            self.table[word] = b"".join(reversed(found))
            before = marked

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text.  Tables of words and neighbours start afresh when they are full."""
        if len(self.table) > WORDS_KEPT:
            self.table.clear()
        if len(self.fit) > WORDS_KEPT:
            self.fit.clear()
        new: set[str] = set()
        for text in texts:
            for words in split_words(text):
                new.update(filterfalse(self.table.__contains__, words))
        self.learn(new)
        return [np.frombuffer(b"".join(b"".join(map(self.table.__getitem__, words)) for words in split_words(text)), np.int32) for text in texts]

    def decode(self, ids: np.ndarray | list[int]) -> str:
        return b"".join(map(self.value.__getitem__, np.asarray(ids).tolist())).decode(errors="replace").removeprefix(" ")


def split_words(text: str) -> Iterator[list[str]]:
    """The words of a text in lists of bounded length, each without the first of the spaces before it."""
    text, start = text.replace(MARK, " "), 0
    while start < len(text):
        cut = BEFORE_WORD.search(text, start + PART) if len(text) > start + PART else None
        part = text[start:cut.start() if cut else len(text)]
        yield WORD.findall(" " + part) if "  " in part or part[0] == " " or part[-1] == " " else part.split(" ")
        start += len(part) + 1
    if text and start == len(text):
        yield [""]  # the text ends with the space that a list was cut at


@lru_cache(1)
def piece_coder(model: str) -> PieceCoder:
    """The coder of a worker process, kept from task to task."""
    return PieceCoder(model)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, ids of every whole text, and round_trip: whether they decode to it again.

    Null and empty texts have no ids, and decode to an empty text.  Repeated rows are
    encoded each; columns other than doc_id and text are not read.
    """
    def run(batches):
        coder = piece_coder(model)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = coder.encode(texts)
                yield [(doc, own, coder.decode(own) == text) for doc, own, text in zip(part.column("doc_id").to_pylist(), ids, texts)]

    return map_texts(docs.select("doc_id", "text"), "doc_id long, ids array<int>, round_trip boolean", run)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id and the text that its ids stand for; null for null ids."""
    def run(batches):
        coder = piece_coder(model)
        for batch in batches:
            yield [(doc, None if ids is None else coder.decode(ids)) for doc, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ids")))]

    return map_texts(encoded.select("doc_id", "ids"), "doc_id long, text string", run)


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ids of every document, and whether they decode to its text again."""
    found = encode(read_documents(spark, tables), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "round_trip")
