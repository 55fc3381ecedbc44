"""Training documents that contain benchmark items, also edited ones.

Rare word pairs of the items are looked up in every document. Where enough of an
item's pairs stand close together, a Smith-Waterman alignment compares the item
with the passage, so copies with words changed, added or left out still score
high. Every passage that reaches the limits is found; see ``SeedIndex``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.documents import read_documents, read_table

# Share of an item's words that a passage has to match, less those it changes.
MIN_SCORE = 0.35

# Words that have to match beside that, or all of a shorter item: stock phrases have fewer.
MIN_MATCHED = 8

# Rare word pairs of an item that have to stand close together before passages are aligned.
SEED_HITS = 3

# Benchmark words held by a task at once; a larger benchmark takes more passes.
BLOCK_WORDS = 500_000

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_TO_SPACES = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(_TO_SPACES).lower().split()


def alignment_score(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment per word of ``item``, the passage word it ends before, and its matches.

    A match counts 1; a changed, added or missing word counts -1. Of equally good
    alignments the first end and the most matches are given.
    """
    # Each value is a score in units of ``one`` plus the matches behind it.
    one = 1 << 31
    steps = np.arange(len(passage) + 1) * one
    row = np.zeros(len(passage) + 1, np.int64)
    best, end, most = 0, 0, 0
    for word in item:
        kept = np.maximum(row - one, 0)
        kept[1:] = np.maximum(kept[1:], row[:-1] + np.where(passage == word, one + 1, -one))
        row = np.maximum.accumulate(kept + steps) - steps
        row[row < one] = 0
        top = int(row.max())
        if top // one > best:
            best = top // one
            end = int((row >= best * one).argmax())
        most = max(most, top)
    return best / max(len(item), 1), end, most % one


class SeedIndex:
    """Benchmark items and the rare word pairs by which documents are matched with them.

    Where an alignment matches words in several runs, each gap between runs costs
    a point. An alignment of at least ``p`` points therefore keeps ``p - 1`` pairs of
    consecutive words of the item. Of an item's n pairs it then keeps ``k`` among
    the n - (p - 1) + k rarest, which are its seeds; the commonest pairs, which
    stock phrases are made of, lead nowhere.
    """

    def __init__(self, rows: list[tuple[int, list[bytes]]], min_score: float = MIN_SCORE, min_matched: int = MIN_MATCHED):
        self.words: dict[bytes, int] = {}
        self.ids = [i for i, _ in rows]
        self.items = [np.array([self.words.setdefault(w, len(self.words)) for w in text], np.int64) for _, text in rows]
        self.min_score = min_score
        self.length = np.array([len(i) for i in self.items], np.int64)
        self.least = np.minimum(min_matched, self.length)
        self.kept = np.maximum(np.ceil(min_score * self.length - 1e-9).astype(np.int64) - 1, 1)
        self.hits = np.minimum(self.kept, SEED_HITS)
        self.pairs = [self._pairs(i) if len(i) > 2 else i[:0] for i in self.items]
        codes, in_items = np.unique(np.concatenate([np.zeros(0, np.int64), *map(np.unique, self.pairs)]), return_counts=True)
        seeds = []
        for pairs, kept, hits in zip(self.pairs, self.kept, self.hits):
            number = np.searchsorted(codes, pairs)
            rarest = np.lexsort([number, in_items[number]])[:len(pairs) - kept + hits]
            seeds.append(np.unique(number[rarest]))
        number = np.concatenate([np.zeros(0, np.int64), *seeds])
        order = np.argsort(number, kind="stable")
        self.seeded = np.repeat(np.arange(len(rows)), [len(i) for i in seeds])[order]
        self.codes, count = np.unique(number, return_counts=True)
        self.codes, self.first = codes[self.codes], np.r_[0, np.cumsum(count)]

    def _pairs(self, ids: np.ndarray) -> np.ndarray:
        """Code of each word with the next; -1 with a word that no item has."""
        return np.where((ids[:-1] >= 0) & (ids[1:] >= 0), ids[:-1] * len(self.words) + ids[1:], -1)

    def _candidates(self, pairs: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``item, from, to`` of the passages with enough seeds of an item close together."""
        places = np.flatnonzero(pairs >= 0)
        number = np.searchsorted(self.codes, pairs[places])
        known = number < len(self.codes)
        known[known] = self.codes[number[known]] == pairs[places[known]]
        places, number = places[known], number[known]
        low, count = self.first[number], self.first[number + 1] - self.first[number]
        places = np.repeat(places, count)
        item = self.seeded[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        order = np.argsort(item, kind="stable")
        item, places = item[order], places[order]
        last = np.arange(len(item)) + self.hits[item] - 1
        reach = 2 * self.length[item]
        inside = np.minimum(last, len(item) - 1)
        close = (last < len(item)) & (item[inside] == item) & (places[inside] - places < reach)
        item, start, end = item[close], (places - reach)[close], (places[inside] + reach)[close]
        # Passages of one item that overlap are compared as one.
        new = np.flatnonzero(np.r_[True, (item[1:] != item[:-1]) | (start[1:] > end[:-1])][:len(item)])
        ends = end[np.r_[new[1:], len(item)] - 1] if len(item) else end
        return zip(item[new].tolist(), np.maximum(start[new], 0).tolist(), ends.tolist())

    def matches(self, text: str | None) -> list[tuple[int, float, int]]:
        """``item id, score, end word`` of each item that the text contains."""
        words = _words(text)
        ids = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        pairs = self._pairs(ids)
        best: dict[int, tuple[float, int]] = {}
        for i, a, b in self._candidates(pairs):
            if np.isin(self.pairs[i], pairs[a:b]).sum() < self.kept[i]:
                continue
            passage, least = ids[a:b], self.least[i]
            score, end, matched = alignment_score(self.items[i], passage)
            if score >= self.min_score and matched >= least and score > best.get(i, (0.0, 0))[0]:
                best[i] = score, int(a + end)
        return [(self.ids[i], score, end) for i, (score, end) in sorted(best.items())]


def _blocks(benchmark: DataFrame, key: str, text: str, limit: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The items in blocks of about ``limit`` words, read one partition at a time."""
    block, size = [], 0
    rows = benchmark.select(F.col(key).alias("key"), F.col(text).alias("text")).filter("key is not null").distinct()
    for row in rows.toLocalIterator():
        words = _words(row.text)
        if block and size + len(words) > limit:
            yield block
            block, size = [], 0
        block.append((row.key, words))
        size += len(words)
    if block:
        yield block


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    min_score: float = MIN_SCORE,
    min_matched: int = MIN_MATCHED,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return ``key, item_id, score, end_word`` for each item that a document contains.

    ``score`` is the best alignment per item word (1.0: a whole copy) and
    ``end_word`` counts the document's words up to the end of that passage. Words
    are compared without case and punctuation. A passage also has to match
    ``min_matched`` words, or all of a shorter item. Null texts contain nothing and
    items of under three words are never found. Items with a null key are
    skipped; items that repeat a key with another text can each give a row.
    """
    found = None
    for block in _blocks(benchmark, item_key, item_text, block_words):
        part = _matches(docs, key, text, SeedIndex(block, min_score, min_matched))
        found = part if found is None else found.union(part)
    return found if found is not None else _matches(docs, key, text, SeedIndex([]))


def _matches(docs: DataFrame, key: str, text: str, index: SeedIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)
    names = ("item_id", "score", "end_word")

    @F.pandas_udf("array<struct<item_id long, score double, end_word long>>")
    def match(texts: pd.Series) -> pd.Series:
        found = [[dict(zip(names, m)) for m in shared.value.matches(t)] for t in texts]
        return pd.Series(found, dtype=object)

    return docs.select(F.col(key).alias(key), F.explode(match(text)).alias("found")).select(key, "found.*")


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with the score of the closest passage."""
    return find_contamination(read_documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
