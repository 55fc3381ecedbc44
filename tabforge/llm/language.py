"""Language of a text by prediction by partial matching (PPM) over bytes.

For each language a variable-order context model gives every byte a code
length: the longest known context predicts it, and an escape probability leads
to shorter contexts for bytes that it has not seen. The language whose frozen
model codes the text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.documents import read_documents

# Bytes of context that a prediction looks back on; three of them and the next
# byte make one 32-bit pattern.
ORDER = 3

# Labelled documents per language that the models learn from, about.
TRAINING_DOCUMENTS = 800

UNDETERMINED = "und"

_START = b"\n" * ORDER
_CHUNK = 1 << 20


def _patterns(data: bytes) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it, as one integer."""
    b = np.frombuffer(_START + data, np.uint8).astype(np.uint32)
    return (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]


def count_patterns(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """``lang, pattern, n``: how often each byte pattern occurs in a language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for name, texts in rows.groupby("lang")["text"]:
                found = [_patterns(t.encode("utf-8")) for t in texts]
                pattern, n = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"lang": name, "pattern": pattern.astype(np.int64), "n": n})

    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = rows.mapInPandas(count, "lang string, pattern long, n long")
    return counts.groupBy("lang", "pattern").agg(F.sum("n").alias("n"))


def _predict(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of the next byte (last axis), escaping to ``shorter`` contexts.

    A context seen n times with u different bytes gives escape u / (n + u),
    shared among the bytes it has not seen as the shorter context shares it.
    """
    total = counts.sum(-1, keepdims=True)
    kinds = (counts > 0).sum(-1, keepdims=True)
    unseen = np.where(counts > 0, 0.0, shorter)
    rest = unseen.sum(-1, keepdims=True)
    escape = np.divide(kinds, total + kinds, out=np.ones(total.shape), where=total > 0)
    escape = np.where(rest > 0, escape, 0.0)
    seen = np.divide(counts, total, out=np.zeros(counts.shape), where=total > 0)
    return seen * (1 - escape) + escape * unseen / np.where(rest > 0, rest, 1)


def _bits(p: np.ndarray) -> np.ndarray:
    return -np.log2(np.maximum(p, 1e-30)).astype(np.float32)


@dataclass
class _Contexts:
    """Code lengths of the symbols that contexts of one length have met in any language.

    A symbol's row is the start of its block of 64 symbols and the number of
    lower symbols that the context has met in the block. Other symbols cost what
    the shorter context asks, and the context's escape.
    """

    met: np.ndarray  # context x block: a bit for each symbol
    start: np.ndarray  # context x block: row of the block's first symbol
    bits: np.ndarray  # row x language
    escape: np.ndarray  # context x language

    @classmethod
    def build(cls, n_contexts: int, keys: np.ndarray, size: int, counts, shorter: np.ndarray):
        """From sorted ``keys`` (context * size + symbol), each language's ``counts`` of them and ``shorter`` chances.

        Returns the contexts and the chance of every key in each language.
        """
        context, symbol = np.divmod(keys, size)
        blocks = -(-size // 64)
        block = context * blocks + symbol // 64
        met = np.zeros(n_contexts * blocks, np.uint64)
        np.bitwise_or.at(met, block, np.uint64(1) << (symbol % 64).astype(np.uint64))
        start = np.searchsorted(block, np.arange(n_contexts * blocks)).astype(np.int32)
        chance = np.empty(shorter.shape)
        escape = np.empty((n_contexts, shorter.shape[1]), np.float32)
        for i in range(shorter.shape[1]):
            n, other = counts(i), shorter[:, i]
            seen = n > 0
            total = np.bincount(context, n, n_contexts)
            kinds = np.bincount(context[seen], minlength=n_contexts)
            rest = 1 - np.bincount(context[seen], other[seen], n_contexts)
            rest = np.where((rest > 1e-12) & (kinds < size), rest, 0.0)
            leave = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0) * (rest > 0)
            share = leave / np.where(rest > 0, rest, 1)
            own = n / np.maximum(total, 1)[context] * (1 - leave[context])
            chance[:, i] = np.where(seen, own, share[context] * other)
            escape[:, i] = _bits(share)
        return cls(met, start, _bits(chance), escape), chance

    def add_bits(self, context: np.ndarray, symbol: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Add to ``total`` what this length settles; returns which symbols are left to shorter contexts."""
        block = context * (len(self.met) // max(len(self.escape), 1)) + (symbol >> 6)
        bit = np.uint64(1) << (symbol & 63).astype(np.uint64)
        met = self.met[block]
        left = (met & bit) == 0
        row = self.start[block] + np.bitwise_count(met & (bit - np.uint64(1)))
        total += self.bits[row[~left]].sum(0, np.float64)
        total += self.escape[context[left]].sum(0, np.float64)
        return left


@dataclass
class LanguageModels:
    """Code lengths of each byte in each context, for all languages at once.

    Only bytes that a context has met are stored for contexts of two and three bytes.
    """

    languages: list[str]
    symbol: np.ndarray  # symbol of a byte; bytes never met share the last one
    context: np.ndarray  # number of the context of the last three symbols, or -1
    three: _Contexts
    two: _Contexts
    one: np.ndarray  # last symbol and next one x language

    @classmethod
    def from_counts(cls, counts: pd.DataFrame) -> LanguageModels:
        """Build from rows ``lang, pattern, n``; without rows no language is known."""
        languages = sorted(counts["lang"].unique())
        pattern = counts["pattern"].to_numpy(np.int64)
        parts = np.stack([(pattern >> s) & 255 for s in (24, 16, 8, 0)]).astype(np.uint8)
        known = np.unique(np.r_[parts.ravel(), np.frombuffer(_START, np.uint8)])
        size = len(known) + 1
        symbol = np.full(256, size - 1, np.int64)
        symbol[known] = np.arange(size - 1)
        a, b, c, d = symbol[parts]
        lang = np.searchsorted(languages, counts["lang"]) if languages else np.zeros(0, np.int64)
        n = counts["n"].to_numpy(np.int64)

        def tally(rows, length):
            return lambda i: np.bincount(rows[lang == i], n[lang == i], length)

        spare = 256 - len(known)
        uniform = np.r_[np.full(size - 1, 1 / 256), spare / 256]
        one = np.empty((size * size, len(languages)))
        for i in range(len(languages)):
            p = _predict(tally(d, size)(i)[None], uniform[None])
            one[:, i] = _predict(tally(c * size + d, size * size)(i).reshape(size, size), p).ravel()

        pairs, row = np.unique((b * size + c) * size + d, return_inverse=True)
        two, chance = _Contexts.build(size * size, pairs, size, tally(row, len(pairs)), one[pairs % (size * size)])

        longest, number = np.unique((a * size + b) * size + c, return_inverse=True)
        context = np.full(size**3, -1, np.int32)
        context[longest] = np.arange(len(longest))
        triples, row = np.unique(number * size + d, return_inverse=True)
        shorter = longest[triples // size] % (size * size) * size + triples % size
        three, _ = _Contexts.build(
            len(longest), triples, size, tally(row, len(triples)), chance[np.searchsorted(pairs, shorter)])
        bits = _bits(one).reshape(size, size, len(languages))
        bits[:, -1] += np.log2(max(spare, 1))
        return cls(languages, symbol.astype(np.int32), context, three, two, bits.reshape(size * size, -1))

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language's model needs for the whole text."""
        data = _START + text.encode("utf-8")
        size = round(len(self.context) ** (1 / 3))
        total = np.zeros(len(self.languages))
        for at in range(0, len(data) - ORDER, _CHUNK):
            s = self.symbol[np.frombuffer(data[at:at + _CHUNK + ORDER], np.uint8)]
            pair, last, following = s[1:-2] * size + s[2:-1], s[2:-1], s[3:]
            context = self.context[s[:-3] * (size * size) + pair]
            left = context < 0
            left[~left] = self.three.add_bits(context[~left], following[~left], total)
            pair, last, following = pair[left], last[left], following[left]
            left = self.two.add_bits(pair, following, total)
            total += self.one[last[left] * size + following[left]].sum(0, np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its share of the likelihood; undetermined without letters."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        bits = self.code_lengths(text)
        best = int(np.argmin(bits))
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def fit(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    training_documents: int = TRAINING_DOCUMENTS,
) -> LanguageModels:
    """Learn one model per non-null value of ``lang``.

    About ``training_documents`` documents of each language are used, chosen by
    a hash of ``key`` so that reruns learn the same. Null texts are skipped.
    """
    labelled = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {row[0]: row[1] for row in labelled.groupBy(lang).count().collect()}
    scale = 1 << 30
    share = F.lit(0)
    for name, n in sizes.items():
        share = F.when(F.col(lang) == name, min(scale, scale * training_documents // n)).otherwise(share)
    chosen = labelled.filter(F.pmod(F.xxhash64(F.lit("language"), F.col(key)), F.lit(scale)) < share)
    return LanguageModels.from_counts(count_patterns(chosen, text, lang).toPandas())


def predict_column(models: LanguageModels, text: Column) -> Column:
    """Struct ``lang, score`` for each text; null texts are undetermined."""
    shared = _broadcast(models)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        frozen = shared.value
        return pd.DataFrame([frozen.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def _broadcast(models: LanguageModels):
    return SparkSession.active().sparkContext.broadcast(models)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the ids."""
    docs = read_documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    models = fit(docs.filter(~held_out))
    found = predict_column(models, F.col("text"))
    return (
        docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
    )
