import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tabforge.llm import simhash
from tabforge.llm.components import connected_components

from .conftest import ODD_TEXTS, prose


def plain_fingerprint(text, n=4):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("text", [*ODD_TEXTS, "Two Words", "one two three four", "ÀB c", prose(3, 400).upper()])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 3, 4])
@pytest.mark.parametrize("shard_rows", [50_000, 7])
def test_links_join_whatever_is_close(spark, monkeypatch, radius, shard_rows):
    """Families of close fingerprints, chains and random ones, against all pairs."""
    monkeypatch.setattr(simhash, "SHARD_ROWS", shard_rows)
    draw = random.Random(radius)
    points = [0, 1, (1 << 64) - 1]
    for _ in range(25):
        at = draw.getrandbits(64)
        for _ in range(8):
            points.append(at)
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                at ^= 1 << bit
    points = sorted(set(points))
    signed = np.array(points, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame(list(zip(signed, range(len(points)))), "fingerprint long, id long").repartition(5)
    links = [tuple(r) for r in simhash.close_links(table, radius).collect()]
    assert all((points[a] ^ points[b]).bit_count() <= radius for a, b in links)
    close = [p for p in combinations(range(len(points)), 2) if (points[p[0]] ^ points[p[1]]).bit_count() <= radius]
    assert plain_components(range(len(points)), links) == plain_components(range(len(points)), close)


def test_a_dense_group_gives_few_links():
    points = np.array([1 << a | 1 << b for a, b in combinations(range(60), 2)], np.uint64)
    links = simhash.spanning_links(points, np.arange(len(points)), 4)
    assert len(links) == len(points) - 1


def test_the_tree_passes_over_most_points():
    """Random points that share two blocks of bits, as those of a shard do."""
    points = np.unique(np.random.default_rng(1).integers(0, 1 << 43, 20_000).astype(np.uint64))
    tree, compared = simhash.VantageTree(points, np.arange(len(points))), []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            compared.append(np.size(at))
            return super().__getitem__(at)

    nodes = [tree]
    while nodes:
        node = nodes.pop()
        node.points = node.points.view(Counted)
        nodes += node.shells.values()
    for point in points[:50].tolist():
        tree.take(point ^ 0b1011, 4)
    assert sum(compared) < 0.4 * 50 * len(points)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    given = odd_docs.select("doc_id", "text").collect()
    assert len(rows) == len(given)
    as_text = lambda v: "" if v is None else str(v)
    mine = sorted((as_text(r.doc_id), r.fingerprint & (1 << 64) - 1) for r in rows)
    assert mine == sorted((as_text(g.doc_id), plain_fingerprint(g.text)) for g in given)
    group = {r.doc_id: r.component_id for r in rows if r.doc_id != 7}
    assert group[0] == group[1] == group[2] == group[3] == 0
    assert group[13] == group[14] == 13
    assert simhash.near_duplicates(no_docs).count() == 0


def test_connected_components(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(400, 450)]
    links += [(draw.randrange(300), draw.randrange(300)) for _ in range(120)] + [(7, 7), (8, 9), (9, 8)]
    table = spark.createDataFrame([*links, (None, 3), (4, None)], "a long, b long")
    links = [(a, b) for a, b in links if a != b]
    found = {r.node: r.component for r in connected_components(table, "a", "b").collect()}
    assert found == plain_components({n for link in links for n in link}, links)
    assert connected_components(table.limit(0), "a", "b").count() == 0
