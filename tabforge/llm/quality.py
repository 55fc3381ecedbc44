"""Quality rules for documents: fixed limits, then boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.boosted_trees import BoostedTrees, fit_trees
from tabforge.llm.documents import read_documents, read_table
from tabforge.runtime import join_lookup

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Labelled documents that the trees learn from, about.
TRAINING_DOCUMENTS = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Shares that the trees judge by, and how the score may follow each of them:
# more symbols, repeats, capitals or stray marks never make a text better.
SHARES = {
    "symbols": -1, "duplicate_lines": -1, "repeated_words": -1, "capitals": -1,
    "marks": -1, "digits": 0, "word_length": 0, "different_words": 1,
}


def _byte_set(characters: str | bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(characters.encode() if isinstance(characters, str) else characters)] = 1
    return table


_SPACES = _byte_set(" \t\n\v\f\r")
_SYMBOLS = _byte_set("#*$%&|<>")
_CAPITALS = _byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _byte_set("0123456789")
_MARKS = _byte_set("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
_STARTS = 1 - _byte_set(bytes(range(128, 192)))  # bytes that begin a code point


def _repeated_words(words: list[bytes]) -> tuple[int, int]:
    """Words inside any three-word window found twice or more, and different words."""
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    if len(ids) < 3:
        return 0, len(number)
    pairs = np.unique(ids[:-2] * len(number) + ids[1:-1], return_inverse=True)[1]
    _, window, times = np.unique(
        pairs * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    inside = np.zeros(len(ids), bool)
    for shift in range(3):
        inside[shift:len(ids) - 2 + shift] |= again
    return int(inside.sum()), len(number)


def text_statistics(text: str | None) -> tuple[float, ...]:
    """``COUNTS``, then ``SHARES``, of one text; a null text has no words."""
    data = (text or "").encode("utf-8")
    words = data.split()
    size = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = int(size @ _STARTS - size @ _SPACES)
    lines = [line for line in data.split(b"\n") if line.strip()]
    duplicates = len(lines) - len(set(lines))
    repeated, different = _repeated_words(words)
    n, c = max(len(words), 1), max(chars, 1)
    return (
        len(words), chars, int(size @ _SYMBOLS), duplicates, repeated,
        size @ _SYMBOLS / c, duplicates / max(len(lines), 1), repeated / n, size @ _CAPITALS / c,
        size @ _MARKS / c, size @ _DIGITS / c, chars / n, different / n,
    )


def _statistics(texts: pd.Series) -> np.ndarray:
    width = len(COUNTS) + len(SHARES)
    return np.array([text_statistics(t) for t in texts], float).reshape(-1, width)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    training_documents: int = TRAINING_DOCUMENTS,
) -> BoostedTrees:
    """Learn ``label`` (0 or 1) from about ``training_documents`` labelled documents.

    They are chosen by a hash of ``key``. Null labels are skipped; a document
    labelled more than once counts once for each label.
    """
    known = labels.filter(F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).alias("label"))
    scale = 1 << 30
    share = min(scale, scale * training_documents // max(known.count(), 1))
    known = known.filter(F.pmod(F.xxhash64(F.lit("quality"), "key"), F.lit(scale)) < share)
    rows = join_lookup(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), known, "key")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _statistics(batch["text"])[:, len(COUNTS):]
            yield pd.DataFrame({"label": batch["label"].astype(float), "x": list(found)})

    sample = rows.mapInPandas(measure, "label double, x array<double>").toPandas()
    x = np.array(sample["x"].tolist(), float).reshape(-1, len(SHARES))
    order = np.lexsort([*x.T, sample["label"]])
    return fit_trees(x[order], sample["label"].to_numpy(float)[order], np.array(list(SHARES.values())))


def judge_quality(
    docs: DataFrame, trees: BoostedTrees, key: str = "doc_id", text: str = "text", keep_from: float = 0.5
) -> DataFrame:
    """Return the key, ``COUNTS``, ``base_failed``, ``kept`` and ``score`` per row.

    A text fails the base rules with under 50 words or with over half of its
    words in repeated windows. The others are kept if the trees give them
    ``keep_from`` at least. Null and blank texts have no words and fail.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf(f"{' long, '.join(COUNTS)} long, base_failed boolean, score double, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = _statistics(texts)
        out = pd.DataFrame(found[:, :len(COUNTS)].astype(np.int64), columns=COUNTS)
        out["base_failed"] = (out["n_words"] < MIN_WORDS) | (
            100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * out["n_words"])
        out["score"] = shared.value.probability(found[:, len(COUNTS):])
        out["kept"] = ~out["base_failed"] & (out["score"] >= keep_from)
        return out

    names = (*COUNTS, "base_failed", "kept", "score")
    found = docs.select(F.col(key), judge(text).alias("judged"))
    return found.select(key, *(F.col(f"judged.{name}") for name in names))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    docs = read_documents(spark, base_dir)
    return judge_quality(docs, fit_quality(docs, read_table(spark, base_dir, "labels")))
