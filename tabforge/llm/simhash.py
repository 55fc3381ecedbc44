"""Near-duplicate documents by SimHash fingerprints and vantage points.

Fingerprints of unrelated texts lie about 32 bits apart, give or take 4, so one
tree over all 64 bits could prune next to nothing at a radius of a few bits.
The fingerprint is therefore cut into ``max_distance + 2`` blocks of bits: two
fingerprints within the radius agree on two blocks at least. Each pair of
blocks forms shards, every fingerprint lies in one shard of each pair, and
within a shard a tree of vantage points finds the close ones. All pairs within
the radius are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.components import connected_components
from tabforge.llm.documents import read_documents
from tabforge.runtime import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Fingerprints compared by one task; a fuller shard is split into pairs of parts.
SHARD_ROWS = 50_000

# Fingerprints that are compared one by one instead of being split further.
LEAF_POINTS = 16

_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), _CHUNK):
        span = zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK])
        hashes = np.array([xxh64_intdigest(line[i:j], HASH_SEED) for i, j in span], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def fingerprint_column(text: str, shingle_words: int = SHINGLE_WORDS):
    """Column of fingerprints as signed 64-bit integers."""

    @F.pandas_udf(T.LongType())
    def fingerprints(texts: pd.Series) -> pd.Series:
        made = [fingerprint(t, shingle_words) for t in texts]
        return pd.Series(np.array(made, np.uint64).view(np.int64))

    return fingerprints(F.col(text))


def _block_masks(max_distance: int) -> list[int]:
    """Signed masks of the pairs of bit blocks, of which close fingerprints share one."""
    cuts = np.linspace(0, 64, max_distance + 3).round().astype(int)
    blocks = [sum(1 << bit for bit in range(i, j)) for i, j in zip(cuts, cuts[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


class VantageTree:
    """Fingerprints in shells around vantage points, from which searches take what they find.

    A node is split by the distance to its first point. If a sought point lies
    ``d`` bits from there, those within the radius lie ``d`` bits away as well, give or
    take the radius (triangle inequality); all other shells are passed over.
    """

    def __init__(self, points: np.ndarray, index: np.ndarray):
        self.points, self.rest, self.shells = points, index, {}
        if len(index) > LEAF_POINTS:
            self.vantage, self.rest = int(points[index[0]]), index[:0]
            distance = np.bitwise_count(points[index] ^ points[index[0]])
            order = np.argsort(distance, kind="stable")
            shells, starts = np.unique(distance[order], return_index=True)
            parts = np.split(index[order], starts[1:])
            self.shells = {d: VantageTree(points, part) for d, part in zip(shells.tolist(), parts)}

    def take(self, point: int, radius: int) -> np.ndarray:
        """Remove and return the places of all points within ``radius``."""
        found, nodes = [np.zeros(0, np.int64)], [self]
        while nodes:
            node = nodes.pop()
            if node.shells:
                distance = (node.vantage ^ point).bit_count()
                for d in range(distance - radius, distance + radius + 1):
                    if d in node.shells:
                        if node.shells[d].is_empty():
                            del node.shells[d]
                        else:
                            nodes.append(node.shells[d])
            else:
                near = np.bitwise_count(node.points[node.rest] ^ np.uint64(point)) <= radius
                found.append(node.rest[near])
                node.rest = node.rest[~near]
        return np.concatenate(found)

    def is_empty(self) -> bool:
        return not self.shells and not len(self.rest)


def spanning_links(points: np.ndarray, ids: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` that connect whatever such links connect at all.

    Points reached from one another leave the tree, so a dense group of n points
    yields n - 1 links and its points are compared about once.
    """
    tree, links = VantageTree(points, np.arange(len(points))), []
    seen = np.zeros(len(points), bool)
    for first in range(len(points)):
        if seen[first]:
            continue
        reached = [first]
        seen[first] = True
        while reached:
            at = reached.pop()
            near = tree.take(int(points[at]), radius)
            near = near[~seen[near]]
            seen[near] = True
            links += [(ids[at], other) for other in ids[near]]
            reached += near.tolist()
    return links


def _shard_links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links in each run of rows that have equal ``shard`` columns."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows[["mask", "cell", "left", "right"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        sizes = np.diff(np.r_[starts, len(rows)])
        points = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        ids = rows["id"].to_numpy(np.int64)
        found = []
        for at, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            found += spanning_links(points[at:at + size], ids[at:at + size], radius)
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    held = None
    for rows in batches:
        if not len(rows):
            continue
        rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
        last = rows[["mask", "cell", "left", "right"]].iloc[-1]
        ended = ~(rows[["mask", "cell", "left", "right"]] == last).all(axis=1)
        held = rows[~ended]
        if ended.any():
            yield links(rows[ended])
    if held is not None:
        yield links(held)


def close_links(points: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` between ids whose fingerprints differ in few bits.

    ``points`` has one row ``fingerprint, id`` per distinct fingerprint. The
    links connect all that links within the distance connect; pairs that are
    connected anyhow are left out.
    """
    masks = F.array(*(F.lit(m) for m in _block_masks(max_distance)))
    cells = points.select(
        "fingerprint", "id", F.posexplode(masks).alias("mask", "bits")
    ).select("fingerprint", "id", "mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("cell"))
    full = cells.groupBy("mask", "cell").agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / SHARD_ROWS).cast("int")
    shards = (
        cells.join(full, ["mask", "cell"])
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("fingerprint", "id", "mask", "cell",
                F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    )
    key = ["mask", "cell", "left", "right"]
    return (
        shards.repartition(*key)
        .sortWithinPartitions(*key)
        .mapInPandas(lambda rows: _shard_links(rows, max_distance), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row of ``docs``.

    ``fingerprint`` is a signed 64-bit integer; ``component_id`` is the smallest
    id reachable over fingerprints that differ in ``max_distance`` bits or fewer.
    Texts without words (null, empty, blank) share fingerprint 0 and so one
    component. Equal texts always share one. Rows with a null id get the
    component of their fingerprint and never name one. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    made = docs.select(
        F.col(key).cast("long").alias("doc_id"),
        fingerprint_column(text, shingle_words).alias("fingerprint"),
    ).checkpoint()
    points = made.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).checkpoint()
    links = close_links(points.filter("id is not null"), max_distance)
    groups = connected_components(links, "a", "b")
    component = points.join(groups, points["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return made.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_documents(spark, base_dir))
    as_text = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", as_text.alias("fingerprint"), "component_id")
