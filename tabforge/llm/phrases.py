"""Fingerprints of texts by the phrases that a Lempel-Ziv compressor would find.

A text is parsed from left to right into phrases, each the shortest run of words
that has not been a phrase before. Texts that compress well together share many
phrases. A fingerprint keeps the smallest hashes of a text's phrases, and the
likeness of two fingerprints estimates the share of phrases that both texts have
among all of theirs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Hashes in a fingerprint. Texts with fewer phrases are compared exactly, others
# with a standard error of 0.06 at most.
HASHES = 64

# Texts with fewer words than one in so many characters are parsed by character.
MAX_WORD_LENGTH = 16

# Words whose hashes a worker keeps before it starts afresh.
_MAX_CACHED_WORDS = 250_000

_MASK = (1 << 64) - 1
_MULTIPLIER = 0x9E3779B97F4A7C15


class _WordHashes(dict):
    """64-bit hashes by word; a word that is asked for first is hashed then."""

    def __missing__(self, word: str) -> int:
        from xxhash import xxh64_intdigest

        self[word] = made = xxh64_intdigest(word.encode("utf-8"))
        return made


_hashes = _WordHashes()


def phrase_hashes(text: str | None) -> np.ndarray:
    """One hash for each phrase of a text, in ascending order."""
    words = (text or "").split()
    if words and len(words) * MAX_WORD_LENGTH < len(text):
        words = "".join(words)
    if len(_hashes) > _MAX_CACHED_WORDS:
        _hashes.clear()
    phrases, phrase = set(), 0
    for word in map(_hashes.__getitem__, words):
        phrase = (phrase ^ word) * _MULTIPLIER & _MASK
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = 0
    return np.unique(np.fromiter(phrases, np.uint64, len(phrases)) >> np.uint64(32)).astype(">u4")


def fingerprint_column(text: str | Column, hashes: int = HASHES) -> Column:
    """The ``hashes`` smallest phrase hashes of each text, four bytes each.

    Equal texts have equal fingerprints. Texts without words (null, empty,
    blank) have an empty one.
    """

    @F.pandas_udf("binary")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([phrase_hashes(t)[:hashes].tobytes() for t in texts], dtype=object)

    return fingerprints(text)


def likeness(a: list[bytes], b: list[bytes], hashes: int = HASHES) -> np.ndarray:
    """Estimated share of common phrases for each pair of fingerprints."""
    none = 1 << 32
    both = np.full((len(a), 2 * hashes), none, np.int64)
    for row, pair in zip(both, zip(a, b)):
        for at, made in zip((0, hashes), pair):
            row[at:at + len(made) // 4] = np.frombuffer(made, ">u4")
    both.sort(axis=1)
    again = np.zeros(both.shape, bool)
    again[:, 1:] = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] < none)
    # The smallest hashes of all phrases of both texts are a fair sample of them.
    number = np.cumsum(~again & (both < none), axis=1)
    common = (again & (number <= hashes)).sum(1)
    total = np.minimum(number[:, -1], hashes)
    return np.where(total, common / np.maximum(total, 1), 1.0)


def likeness_column(a: str | Column, b: str | Column, hashes: int = HASHES) -> Column:
    """Likeness of two fingerprints, from 0 to 1; 1 for two texts without words.

    It is null if a fingerprint is null.
    """

    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        known = a.notna() & b.notna()
        out = pd.Series(np.nan, a.index, dtype="Float64").where(known)
        out[known] = likeness(a[known].tolist(), b[known].tolist(), hashes)
        return out

    return compared(a, b)
