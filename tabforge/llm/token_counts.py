"""Token counts of whole texts under a byte-level BPE vocabulary.

Such a vocabulary never merges across a space that follows a visible
character, so a text's count is the sum over its words, each with the space
before it. The lengths of the frequent words of a small sample are worked out
once and broadcast; other words are encoded by the worker that meets them and
kept in its cache. Words are never shuffled.
"""

from __future__ import annotations

import functools
import os
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.documents import read_documents
from tabforge.llm.token_ids import tokenizer_path

# Most words in the broadcast table, and the texts and words of each from which it is
# drawn. They only decide how much is looked up instead of encoded, never a count.
FREQUENT_WORDS = 20_000
SAMPLE_TEXTS = 1000
SAMPLE_WORDS = 1000

# Words one worker keeps before it starts afresh.
MAX_CACHED_WORDS = 1_000_000

MAX_TOKENS = 1024

# A space that follows white space does not start a word of its own.
_LOOSE = re.compile(r"[\s\x1c-\x1f\x85]\x20")


def frequent_words(docs: DataFrame, text: str = "text", size: int = FREQUENT_WORDS) -> list[str]:
    """At most ``size`` words that occur more than once in a bounded sample of the texts, the most frequent first."""
    words = F.slice(F.split(text, " "), 1, SAMPLE_WORDS)
    sample = docs.filter(F.col(text).isNotNull()).select(words.alias("words")).take(SAMPLE_TEXTS)
    counted = Counter(word for row in sample for word in row.words)
    return [word for word, n in counted.most_common(size) if n > 1]


class _Lengths(dict):
    """Token count by word, the space before it included; new words are encoded."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]

    def whole(self, text: str) -> int:
        """Count of a text by itself."""
        return len(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> int:
        n = self[word] = self.whole(" " + word)
        return n

    def count(self, text: str | None) -> int:
        """Tokens of a whole text as the tokenizer gives them; null has none."""
        if not text:
            return 0
        if _LOOSE.search(text) or text[-1].isspace() or any(s in text for s in self._special):
            return self.whole(text)
        if len(self) > MAX_CACHED_WORDS:
            self.clear()
        first, *rest = text.split(" ")
        return self.whole(first) + sum(map(self.__getitem__, rest))


@functools.lru_cache(maxsize=2)
def _lengths(path: str) -> _Lengths:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Lengths(path)


def count_tokens(docs: DataFrame, text: str, path: str) -> Column:
    """Column with the number of tokens of ``text`` in ``docs``; null counts none.

    Counts equal the tokenizer's own for the whole text, without added special
    tokens. Special strings inside a text count as the tokenizer reads them.
    """
    table = _lengths(path)
    frequent = {word: table[word] for word in frequent_words(docs, text)}
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        lengths = _lengths(path)
        if len(lengths) < len(shared.value) or not lengths.keys() >= shared.value.keys():
            lengths.update(shared.value)
        return texts.map(lengths.count)

    return count(text)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit."""
    docs = read_documents(spark, base_dir)
    tokens = count_tokens(docs, "text", tokenizer_path("byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    found = docs.select("doc_id", size.alias("n_bytes"), tokens.alias("n_tokens"))
    return found.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
