"""Vector codes against a plain version that compares every part with every entry."""

import hashlib

import numpy as np
import pytest

from tabforge.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, error string, part int"


def made_up(n, seed, width=16):
    """Vectors in a few clusters, with repeats, gaps and components that are no numbers."""
    draw = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        vector = draw.normal(i % 5, 0.2, width).astype(np.float32).tolist() if i % 4 else [0.25] * width
        label = None if i % 7 == 0 else i % 3
        rows.append((1000 - i, vector, label, "x", "x", 0))
    rows.append((2000, None, 1, "x", "x", 0))
    for i, odd in enumerate((None, float("nan"), float("inf"))):
        rows.append((i, [odd] + [0.5] * (width - 1), 1, "x", "x", 0))
    return rows


def plain(rows):
    """Codes, errors and label errors by the definition."""
    kept = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    parts = np.stack([np.floor(np.float64(r[1]) * 1024).astype(int).reshape(4, -1) for r in kept], axis=1)
    books = [part[:256].copy() for part in parts]

    def nearest(part, book):
        apart = ((part[:, None] - book[None]) ** 2).sum(-1)
        return apart.argmin(1), apart.min(1)

    for _ in range(4):
        for part, book in zip(parts, books):
            number, _ = nearest(part, book)
            for entry in set(number.tolist()):
                members = part[number == entry]
                book[entry] = [int(total) // len(members) for total in members.sum(0)]
    found = [nearest(part, book) for part, book in zip(parts, books)]
    error = sum(f[1] for f in found)
    by_label = {}
    for row, e in zip(kept, error):
        by_label[row[2]] = by_label.get(row[2], 0) + int(e)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    digest = hashlib.sha256(text.encode()).hexdigest()
    return {(row[0], "".join(f"{f[0][i]:02x}" for f in found), int(error[i]), by_label[row[2]], digest)
            for i, row in enumerate(kept)}


def stored(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


@pytest.mark.parametrize("n", [0, 1, 40, 700])
def test_codes_equal_the_plain_version(spark, tmp_path, n):
    rows = made_up(n, n)
    found = {tuple(r) for r in vector_codes.embedding_codes(spark, stored(spark, rows, tmp_path)).collect()}
    assert found == (plain(rows) if n else set())


def test_repeated_rows_keep_their_codes(spark, tmp_path):
    rows = made_up(40, 1)
    found = vector_codes.embedding_codes(spark, stored(spark, rows + rows[:5], tmp_path)).collect()
    assert len(found) == 45
    assert len({tuple(r) for r in found}) == 40


def test_nearest_finds_far_points_and_breaks_ties_downwards():
    draw = np.random.default_rng(3)
    entries = draw.integers(-50, 50, (100, 3))
    entries[70:] = entries[:30]
    points = np.concatenate([draw.integers(-60, 60, (3000, 3)), draw.integers(-90_000, 90_000, (50, 3))])
    number, distance = vector_codes.SlicedCodebook(entries).nearest(points)
    apart = ((points[:, None] - entries[None]) ** 2).sum(-1)
    assert (number == apart.argmin(1)).all()
    assert (distance == apart.min(1)).all()


def test_nearest_is_exact_for_wide_parts_with_large_components():
    draw, most = np.random.default_rng(6), vector_codes.MAX_COMPONENT - 1
    for width in (2048, 2049, 12_000):
        entries = draw.choice([-most, most], (5, width))
        points = np.concatenate([-entries, entries])
        points[:, 0] -= np.sign(points[:, 0])
        number, distance = vector_codes.SlicedCodebook(entries).nearest(points)
        apart = ((points[:, None] - entries[None]) ** 2).sum(-1)
        assert (number == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_only_entries_in_boxes_are_compared(monkeypatch):
    draw = np.random.default_rng(7)
    entries = np.arange(0, 64_000, 1000)[:, None] + draw.integers(-20, 20, (64, 8))
    book, compared = vector_codes.SlicedCodebook(entries), []
    apart = book.apart
    monkeypatch.setattr(book, "apart", lambda points, among: compared.append(len(among)) or apart(points, among))
    number, _ = book.nearest(entries[:3].repeat(50, axis=0) + 5)
    assert (number == np.arange(3).repeat(50)).all()
    assert 0 < max(compared) < 10


def test_boxes_leave_few_candidates_in_clusters():
    draw = np.random.default_rng(4)
    centres = draw.integers(-5000, 5000, (64, 8))
    book = vector_codes.SlicedCodebook(centres)
    inside = book.in_box(centres + draw.integers(-40, 40, centres.shape), np.full(64, 120))
    assert np.bitwise_count(inside).sum() < 2 * 64


def test_unequal_lengths_are_refused():
    import pandas as pd

    with pytest.raises(ValueError, match="length"):
        vector_codes.scaled(pd.Series([[1.0], [1.0, 2.0]]), 1)
