import random

import numpy as np
import pytest

from tabforge.llm import decontamination

from .conftest import WORDS, prose


def plain_score(item, passage):
    table = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            table[i][j] = max(0, table[i - 1][j] - 1, table[i][j - 1] - 1, table[i - 1][j - 1] + (1 if a == b else -1))
    return max(map(max, table)) / max(len(item), 1)


def test_alignment_matches_the_full_table():
    draw = random.Random(0)
    for _ in range(200):
        item, passage = (np.array(draw.choices(range(4), k=draw.randint(0, 12)), int) for _ in range(2))
        assert decontamination.alignment_score(item, passage)[0] == plain_score(item.tolist(), passage.tolist())


def question(seed, n=30):
    draw = random.Random(seed)
    return " ".join(f"{draw.choice(WORDS)}{draw.choice('aeiou')}{draw.choice('kmnrt')}" for _ in range(n))


def edited(text, every):
    """The text with one word of ``every`` few changed, dropped or followed by another, in turns."""
    words = text.split()
    for n, i in enumerate(range(len(words) - 1, -1, -every)):
        words[i:i + 1] = (["other"], [], [words[i], "extra"])[n % 3]
    return " ".join(words)


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [(i, question(i), "x", 1.0) for i in range(20)]
    rows += [(20, None, "x", 1.0), (21, "", "x", 1.0), (22, "two words", "x", 1.0), (None, question(50), "x", 1.0), rows[3]]
    return spark.createDataFrame(rows, "item_id long, text string, doc_id string, score double")


@pytest.mark.parametrize("block_words", [500_000, 70])
def test_copies_are_found_and_prose_is_not(spark, benchmark, block_words):
    rows, expected = [(1000 + i, prose(i, 200)) for i in range(40)], set()
    for i in range(20):
        for n, passage in enumerate((question(i).upper(), question(i).replace(" ", ", "), edited(question(i), 6))):
            rows.append((3 * i + n, f"{prose(i, 30 * n)} {passage} {prose(i + 90, 50)}"))
            expected.add((3 * i + n, i))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = decontamination.find_contamination(docs, benchmark, block_words=block_words).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert all(r.score == 1 for r in found if r.doc_id % 3 < 2)


def test_copies_with_few_words_in_a_row_are_found(spark):
    rows, items = [], []
    for i in range(30):
        words = question(100 + i, 15).split()
        items.append((i, " ".join(words)))
        for n in (3, 8, 10, 12):
            words[n] = f"other{n}"
        # Often copied passages are found as well as single ones.
        rows += [(i, f"{prose(i, 40)} {' '.join(words)} {prose(i + 50, 40)}")] * (1 if i else 50)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted((i, i) for i, _ in rows)


def test_every_passage_over_the_limits_is_found():
    """Heavily edited copies among common words, against an alignment with every whole text."""
    draw = random.Random(3)
    common = "the of and to in a is it that for".split()
    item = lambda i: [draw.choice(common) if draw.random() < 0.4 else f"w{draw.randrange(400)}" for _ in range(3 + i % 50)]
    items = [(i, [w.encode() for w in item(i)]) for i in range(80)]
    index = decontamination.SeedIndex(items)
    found, expected = set(), set()
    for n in range(400):
        words = [w.decode() for w in items[n % 80][1]]
        for _ in range(draw.randrange(1 + len(words) // 2)):
            at = draw.randrange(len(words))
            words[at:at + 1] = draw.choice([["other"], [], [words[at], "more"]]) if len(words) > 1 else words
        text = [w for i in (n, n + 7) for w in item(i)]
        text[3:3] = words
        found |= {(n, i) for i, _, _ in index.matches(" ".join(text))}
        ids = np.array([index.words.get(w.encode(), -1) for w in text])
        for i, needed in zip(range(80), index.least):
            score, _, matched = decontamination.alignment_score(index.items[i], ids)
            if score >= decontamination.MIN_SCORE and matched >= needed:
                expected.add((n, i))
    assert found == expected
    assert 200 < len(expected)


def test_a_phrase_that_many_items_share_leads_nowhere():
    items = [(i, f"{question(i, 12)} which of the following {question(i + 10_000, 10)}".encode().split()) for i in range(3000)]
    index = decontamination.SeedIndex(items)
    text = " ".join(f"which of the following {prose(i, 90)}" for i in range(5))
    ids = np.array([index.words.get(w, -1) for w in text.encode().split()])
    assert list(index._candidates(index._pairs(ids))) == []
    assert [i for i, _, _ in index.matches(f"{text} {b' '.join(items[7][1]).decode()}")] == [7]


def test_a_stock_phrase_is_no_copy(spark):
    items = [(1, question(7, 15)), (2, question(8, 5)), (3, question(9, 23))]
    parts = [(i, text.split()) for i, text in items]
    rows = [(10 * i + n, f"{prose(i, 30)} {' '.join(words[1:1 + n])} {prose(i + 50, 30)}") for i, words in parts for n in (4, 6, 8, 9)]
    rows += [(i, text) for i, text in items]
    found = decontamination.find_contamination(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2), (3, 3), (18, 1), (19, 1), (39, 3)}


def test_odd_rows(spark, odd_docs, no_docs, benchmark):
    assert decontamination.find_contamination(odd_docs, benchmark).count() == 0
    assert decontamination.find_contamination(no_docs, benchmark).count() == 0
    assert decontamination.find_contamination(odd_docs, benchmark.limit(0)).count() == 0
    as_items = benchmark.limit(0).union(odd_docs.selectExpr("doc_id", "text", "'x'", "1.0D"))
    found = decontamination.find_contamination(odd_docs, as_items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} >= {(13, 13), (14, 13), (15, 15), (None, 13)} - {(None, 13)}
