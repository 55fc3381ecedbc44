"""Hard negatives: the most similar vectors of another label, within a window of similarity.

Scores are inner products of whole numbers. They are computed in single
precision and are exact all the same: components are taken modulo several small
primes, so that no sum in a matrix product outgrows what float32 holds exactly,
and the signed scores are put together from the remainders (Chinese remainder
theorem).

Vectors travel in tiles of some thousand rows. Each tile of anchors meets each
tile of the table once; a task keeps only the best rows of each anchor.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.vectors import is_usable, scaled
from tabforge.runtime import ensure_checkpoint_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 10

# A negative's score lies between these percentages of the positive's.
WINDOW = (30, 90)

# Vectors in a tile of the table take this much memory, those in a tile of anchors an eighth.
_TILE_BYTES = 1 << 20

# Found rows that a task holds before it returns them.
_HELD_ROWS = 1 << 20

_TILE = "slot int, id binary, label binary, vector binary, positives binary"
_INTEGERS = {"id": np.int64, "label": np.int64, "vector": np.int32, "positives": np.int64}


def moduli(width: int, bound: int) -> list[int]:
    """Odd primes whose remainders identify every whole number up to ``bound`` in size.

    They are so small that ``width`` products of remainders add up to less than 2^24.
    """
    limit = 2 * int(np.sqrt((1 << 24) / max(width, 1)))
    primes, product = [], 1
    for n in range(limit - 1 + limit % 2, 2, -2):
        if product > 2 * bound:
            break
        if all(n % k for k in range(3, int(np.sqrt(n)) + 1, 2)):
            primes.append(n)
            product *= n
    if product <= 2 * bound:
        raise ValueError(f"vectors of {width} components with scores up to {bound} are too large")
    return primes


def _balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -prime/2 and prime/2."""
    half = prime // 2
    return (values + half) % prime - half


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner product of each row of ``a`` with each row of ``b``, both whole numbers."""
    norms = [np.sqrt((m.astype(np.float64) ** 2).sum(1).max(initial=0)) for m in (a, b)]
    scores, product = np.zeros((len(a), len(b)), np.int64), 1
    for prime in moduli(a.shape[1], int(norms[0] * norms[1]) + 1):
        left, right = (_balanced(m, prime).astype(np.float32) for m in (a, b))
        remainder = (left @ right.T).astype(np.int64)
        # The next digit makes the sum so far agree with this prime as well.
        scores += product * _balanced((remainder - scores) % prime * pow(product, -1, prime), prime)
        product *= prime
    return scores


def select_in_windows(
    scores: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, window and column of the best ``count`` allowed scores in each row's windows.

    Window ``w`` of a row holds the scores from ``low[row, w]`` to ``high[row, w]``.
    Equal scores are taken in the order of the columns.
    """
    size = scores.shape[1]
    none = np.iinfo(np.int64).max
    # One number for score and column, so that one sort settles both.
    ranked = np.sort(np.where(allowed, np.arange(size) - scores * size, none), axis=1)
    rows, windows, columns = [], [], []
    for w in range(low.shape[1]):
        start = (ranked < -high[:, w, None] * size).sum(1)
        place = start[:, None] + np.arange(min(count, size))
        value = np.take_along_axis(ranked, np.minimum(place, size - 1), 1)
        row, n = np.nonzero((place < size) & (value < (1 - low[:, w, None]) * size))
        rows.append(row)
        windows.append(np.full(len(row), w))
        columns.append(value[row, n] % size)
    return np.concatenate(rows), np.concatenate(windows), np.concatenate(columns)


def _tiles(batches: Iterator[pd.DataFrame], scale: int, slots: int, tile_bytes: int) -> Iterator[pd.DataFrame]:
    """The rows of a partition in tiles, each sorted by id."""

    def tile(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", kind="stable")
        parts = {"id": rows["id"], "label": rows["label"], "vector": scaled(rows["vector"], scale),
                 "positives": np.stack(rows["positives"].to_list()) if "positives" in rows else []}
        packed = {c: [np.ascontiguousarray(v, _INTEGERS[c]).tobytes()] for c, v in parts.items()}
        return pd.DataFrame({"slot": zlib.crc32(packed["id"][0]) % slots} | packed)

    held = None
    for rows in batches:
        held = rows if held is None else pd.concat([held, rows], ignore_index=True)
        while len(held):
            size = max(tile_bytes // (4 * max(len(held["vector"].iloc[0]), 1)), 16)
            if len(held) < size:
                break
            yield tile(held[:size])
            held = held[size:]
    if held is not None and len(held):
        yield tile(held)


def _unpacked(row, side: str) -> dict[str, np.ndarray]:
    parts = {c: np.frombuffer(getattr(row, f"{side}_{c}"), kind) for c, kind in _INTEGERS.items()}
    size = len(parts["id"])
    return parts | {c: parts[c].reshape(size, -1) for c in ("vector", "positives")}


def _best_of(found: list[pd.DataFrame], count: int) -> pd.DataFrame:
    """The best ``count`` rows for each anchor and window."""
    rows = pd.concat(found, ignore_index=True)
    order = np.lexsort([rows["id"], -rows["score"], rows["window"], rows["anchor"]])
    rows = rows.iloc[order]
    return rows[(rows.groupby(["anchor", "window"], sort=False).cumcount() < count).to_numpy()]


def _search(
    batches: Iterator[pd.DataFrame], count: int, percent: tuple[int, int] | None
) -> Iterator[pd.DataFrame]:
    """The best rows for the anchors of each pair of tiles, as far as the task has seen.

    Without ``percent`` rows of the anchor's label are searched, else rows of
    other labels with that share of each positive's score.
    """
    held, size = {}, 0
    for batch in batches:
        for row in batch.itertuples(index=False):
            a, b = _unpacked(row, "a"), _unpacked(row, "b")
            scores = exact_scores(a["vector"], b["vector"])
            same = a["label"][:, None] == b["label"]
            if percent is None:
                allowed = same & (a["id"][:, None] != b["id"])
                low, high = scores.min(1, keepdims=True), scores.max(1, keepdims=True)
            else:
                allowed = ~same
                low, high = -(-percent[0] * a["positives"] // 100), percent[1] * a["positives"] // 100
            at, window, column = select_in_windows(scores, allowed, low, high, count)
            found = pd.DataFrame({"anchor": a["id"][at], "window": window, "id": b["id"][column],
                                  "score": scores[at, column]})
            before = held.get(row.a_id)
            held[row.a_id] = found if before is None else _best_of([before, found], count)
            size += len(held[row.a_id]) - (0 if before is None else len(before))
            if size > _HELD_ROWS:
                yield from held.values()
                held, size = {}, 0
    yield from held.values()


def _best_rows(
    anchors: DataFrame, rows: DataFrame, count: int, scale: int, percent: tuple[int, int] | None = None
) -> DataFrame:
    """``anchor, window, rank, id, score`` of the best rows in each window of each anchor."""
    slots = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    table = rows.mapInPandas(partial(_tiles, scale=scale, slots=slots, tile_bytes=_TILE_BYTES), _TILE)
    asked = anchors.mapInPandas(partial(_tiles, scale=scale, slots=slots, tile_bytes=_TILE_BYTES // 8), _TILE)
    asked = asked.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    left, right = (t.select("slot", *(F.col(c).alias(f"{side}_{c}") for c in _INTEGERS))
                   for t, side in ((asked, "a"), (table, "b")))
    found = left.join(right, "slot").mapInPandas(
        partial(_search, count=count, percent=percent), "anchor long, window int, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count)


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    scale: int = SCALE,
) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the ``positives`` rows of its label with the highest
    scores, itself left out. For each, the ``negatives`` best rows of other labels
    follow whose score lies within ``window``, in percent of the positive's score.
    Equal scores are ordered by key. A score is the inner product of the vectors'
    components, each times ``scale`` and rounded down.

    Rows with a null key or label take no part, nor do vectors that are null or
    hold null or non-finite components. Of anchors that repeat a key, the one
    with the least label and vector counts; other repeated rows are all searched.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = is_usable(vector) & F.col(key).isNotNull() & F.col(label).isNotNull()
    parts = [F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")]
    rows = vectors.filter(usable).select(*parts)
    anchors = (
        vectors.filter(usable & is_anchor).select(*parts)
        .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*").checkpoint()
    )
    nearest = _best_rows(anchors, rows, positives, scale).select(
        "anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")).checkpoint()
    # Where an anchor has fewer positives, no score lies within the window of -1.
    by_rank = F.map_from_entries(F.collect_list(F.struct("window", "positive_score")))
    scores = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)),
                         lambda i: F.coalesce(F.try_element_at(by_rank, i), F.lit(-1)))
    asked = nearest.groupBy(F.col("anchor").alias("id")).agg(scores.alias("positives"))
    found = _best_rows(anchors.join(asked, "id"), rows, negatives, scale, window)
    return found.join(nearest, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
