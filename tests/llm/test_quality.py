import re

import numpy as np
import pytest

from tabforge.llm import quality
from tabforge.llm.boosted_trees import fit_trees

from .conftest import ODD_TEXTS, prose


def counts_of(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


@pytest.mark.parametrize("text", [
    *(t for t in ODD_TEXTS if len(t or "") < 6000), "a b c a b c", "a a a a", "a b c d a b c", "#1 <b> $5 & 10% | *",
    "one\n two\none\n\n\n two\nONE", "x y z\r\nx y z\r\n",
])
def test_counts_match_plain_counting(text):
    assert tuple(quality.text_statistics(text)[:5]) == counts_of(text)


def test_trees_follow_constraints_and_learn():
    draw = np.random.default_rng(1)
    x = draw.random((3000, 3))
    y = ((x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) + 0.1 * draw.normal(size=3000)) > 0.6).astype(float)
    trees = fit_trees(x[:2000], y[:2000], np.array([1, 0, -1]))
    assert ((trees.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    for feature, sign in ((0, 1), (2, -1)):
        grid = np.repeat(draw.random((50, 1, 3)), 40, axis=1)
        grid[:, :, feature] = np.linspace(0, 1, 40)
        steps = np.diff(trees.probability(grid.reshape(-1, 3)).reshape(50, 40), axis=1)
        assert (sign * steps >= -1e-12).all()


@pytest.mark.parametrize("y", [[], [1.0], [0.0, 0.0]])
def test_trees_without_two_classes_are_constant(y):
    trees = fit_trees(np.zeros((len(y), 2)), np.array(y), np.zeros(2))
    assert np.ptp(trees.probability(np.random.default_rng(0).random((5, 2)))) == 0


def test_odd_rows_are_judged(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(13, 1), (12, 0), (13, None), (None, 1), (99, 0)], "doc_id long, quality int")
    trees = quality.fit_quality(odd_docs, labels)
    found = quality.judge_quality(odd_docs, trees).collect()
    assert len(found) == odd_docs.count()
    assert all(r.base_failed and not r.kept for r in found if r.n_words < 50)
    assert quality.judge_quality(no_docs, quality.fit_quality(no_docs, labels)).count() == 0


def test_repetition_fails_and_labels_are_learnt(spark):
    good = [(i, prose(i, 80), 1) for i in range(60)]
    bad = [(i, prose(i, 80).upper().replace(" ", " ## "), 0) for i in range(60, 120)]
    rows = spark.createDataFrame([*good, *bad, (200, "buy this now " * 30, 1)], "doc_id long, text string, quality int")
    trees = quality.fit_quality(rows.filter("doc_id % 3 > 0"), rows.select("doc_id", "quality"))
    kept = {r.doc_id: r.kept for r in quality.judge_quality(rows, trees).collect()}
    assert all(kept[i] == (i < 60) for i in range(0, 120, 3))
    assert not kept[200]


def test_statistics_on_stored_labels(spark, data_dir):
    """Documents that the model never saw are judged as their labels say."""
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    trees = quality.fit_quality(docs, labels.filter("doc_id % 4 > 0"))
    held = quality.judge_quality(docs.filter("doc_id % 4 = 0"), trees).join(labels, "doc_id").toPandas()
    held = held[~held["base_failed"]]
    assert ((held["score"] >= 0.5) == (held["quality"] == 1)).mean() > 0.75
