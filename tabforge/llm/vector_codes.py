"""Short codes for vectors by product quantisation with exact search.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in that part's codebook. The nearest entry is found by slices:
the entries' coordinates are sorted in each dimension, and beside each place
stands a bit mask of the entries before it. The entries within a radius of a
point in one dimension are then the difference of two masks, and the masks of
all dimensions ANDed leave those in the box around the point. An entry nearer
than the radius lies in that box; if none does, the point is looked up again
with a larger radius. So no nearest entry is missed. Distances to the entries in
the boxes of many points come from one matrix product.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.documents import read_table
from tabforge.llm.vectors import MAX_COMPONENT, is_usable, scaled
from tabforge.runtime import ensure_checkpoint_dir, join_lookup

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4

# Points looked up at once; bounds the distances held by a task.
_CHUNK = 2048

# Components of a part up to which squared distances are whole numbers that a double holds exactly.
_EXACT_WIDTH = (1 << 51) // MAX_COMPONENT**2

# More than any squared distance.
_FAR = 1 << 62


class SlicedCodebook:
    """Entries of one codebook, ready for exact nearest-entry look-ups."""

    def __init__(self, entries: np.ndarray):
        size, width = entries.shape
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, 0).T.copy()
        number = np.arange(size)
        bits = np.zeros((size, -(-size // 64)), np.uint64)
        bits[number, number // 64] = np.uint64(1) << (number % 64).astype(np.uint64)
        # before[dimension, n]: the n entries with the smallest coordinates there.
        self.before = np.zeros((width, size + 1, bits.shape[1]), np.uint64)
        self.before[:, 1:] = np.bitwise_or.accumulate(bits[order.T], axis=1)
        self.exact = entries.astype(np.float64 if width <= _EXACT_WIDTH else np.int64)
        self.squares = (self.exact**2).sum(1)
        apart = self.apart(entries, number)
        np.fill_diagonal(apart, apart.max(initial=0))
        self.radius = int(np.sqrt(np.median(apart.min(1)))) + 1

    def in_box(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries that lie within ``radius`` of each point in every dimension."""
        found = np.repeat(self.before[:1, -1] if len(self.before) else self._all(), len(points), axis=0)
        for values, before, x in zip(self.sorted, self.before, points.T):
            low, high = np.searchsorted(values, x - radius), np.searchsorted(values, x + radius, "right")
            found &= before[high] ^ before[low]
        return found

    def _all(self) -> np.ndarray:
        """Mask of all entries, for points without dimensions."""
        size = len(self.entries)
        inside = np.packbits(np.arange(-(-size // 64) * 64) < size, bitorder="little")
        return inside.view("<u8").astype(np.uint64)[None]

    def apart(self, points: np.ndarray, among: np.ndarray) -> np.ndarray:
        """Squared distances of the points to the entries with the numbers ``among``."""
        points = points.astype(self.exact.dtype)
        return (points**2).sum(1)[:, None] + self.squares[among] - 2 * points @ self.exact[among].T

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of and squared distance to the nearest entry; ties go to the lower number."""
        number, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        for at in range(0, len(points), _CHUNK):
            open_ = np.arange(at, min(at + _CHUNK, len(points)))
            radius = np.full(len(open_), self.radius, np.int64)
            while len(open_):
                masks = self.in_box(points[open_], radius).astype("<u8").view(np.uint8)
                inside = np.unpackbits(masks, axis=1, count=len(self.entries), bitorder="little").astype(bool)
                found, among = inside.any(1), np.flatnonzero(inside.any(0))
                exact, wider = np.zeros(len(open_), bool), 2 * radius
                if len(among):
                    apart = np.where(inside[:, among], self.apart(points[open_], among), self.exact.dtype.type(_FAR))
                    best = apart.argmin(1)[found]
                    least = apart[found, best].astype(np.int64)
                    number[open_[found]], distance[open_[found]] = among[best], least
                    # What lies outside the box is farther away than the radius.
                    exact[found] = least <= radius[found] ** 2
                    wider[found] = np.sqrt(least).astype(np.int64) + 1
                open_, radius = open_[~exact], wider[~exact]
        return number, distance


def _cut(whole: np.ndarray, parts: int) -> list[np.ndarray]:
    if whole.shape[1] % parts:
        raise ValueError(f"vectors of {whole.shape[1]} components cannot be cut into {parts} equal parts")
    return np.split(whole, parts, axis=1)


def fit(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> np.ndarray:
    """Codebooks for the vectors, as integers ``[part, entry, position]``.

    Each starts as that part of the vectors with the smallest keys (of rows that
    repeat a key, the least vectors first). In each round, an entry becomes the
    mean, rounded down, of the parts nearest to it; an entry without any stays.
    Only sums for each entry leave the tasks. Vectors that are null or hold null
    or non-finite components are left out; without any other, there are no entries.
    """
    rows = vectors.filter(is_usable(vector)).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    first = rows.filter("key is not null").orderBy("key", "vector").limit(entries).toPandas()
    if first.empty:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.stack(_cut(scaled(first["vector"], scale), parts))
    for _ in range(rounds):
        books = _means(rows.select("vector"), books, scale)
    return books


def _means(rows: DataFrame, books: np.ndarray, scale: int) -> np.ndarray:
    """The codebooks with each entry moved to the mean of the parts nearest to it."""
    parts, size, width = books.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        searched = [SlicedCodebook(book) for book in books]
        total, count = np.zeros((parts, size, width), np.int64), np.zeros((parts, size), np.int64)
        for batch in batches:
            if len(batch):
                for part, points in enumerate(_cut(scaled(batch["vector"], scale), parts)):
                    number, _ = searched[part].nearest(points)
                    np.add.at(total[part], number, points)
                    count[part] += np.bincount(number, minlength=size)
        part, entry = np.nonzero(count)
        if len(part):
            yield pd.DataFrame(
                {"part": part, "entry": entry, "n": count[part, entry], "total": total[part, entry].tolist()})

    found = rows.mapInPandas(sums, "part int, entry int, n long, total array<long>")
    added = F.array(*(F.sum(F.col("total")[i]) for i in range(width))).alias("total")
    moved = books.copy()
    for row in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), added).collect():
        moved[row.part, row.entry] = np.array(row.total, np.int64) // row.n
    return moved


def code_column(books: np.ndarray, vector: str | Column, scale: int = SCALE) -> Column:
    """``code, error`` of each usable vector: two hex digits a part, and its squared distance to the entries."""

    @F.pandas_udf("code string, error long")
    def codes(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        searched = None
        for vectors in batches:
            number, error = np.zeros((len(vectors), len(books)), np.uint8), np.zeros(len(vectors), np.int64)
            if len(vectors):
                searched = searched or [SlicedCodebook(book) for book in books]
                for part, points in enumerate(_cut(scaled(vectors, scale), len(books))):
                    number[:, part], distance = searched[part].nearest(points)
                    error += distance
            yield pd.DataFrame({"code": [row.tobytes().hex() for row in number], "error": error})

    return codes(vector)


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error summed over embeddings of the same label.

    Embeddings that are null or hold null or non-finite components are left out.
    """
    vectors = read_table(spark, base_dir, "embeddings")
    books = fit(vectors)
    ensure_checkpoint_dir(spark)
    coded = vectors.filter(is_usable("embedding")).select(
        "vec_id", F.isnull("label").alias("unlabelled"), F.coalesce("label", F.lit(0)).alias("label"),
        code_column(books, "embedding").alias("coded"),
    ).select("vec_id", "unlabelled", "label", "coded.*").checkpoint()
    labels = coded.groupBy("unlabelled", "label").agg(F.sum("error").alias("label_error"))
    return join_lookup(coded, labels, ["unlabelled", "label"]).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
