"""Phrase fingerprints: a plain parse, exact likeness of short texts and its error for long ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.llm.phrases import HASHES, fingerprint_column, likeness, likeness_column, phrase_hashes

from .conftest import prose


def plain_phrases(words):
    """Each phrase is the shortest run of words that was no phrase before."""
    phrases, run = set(), ()
    for word in words:
        run += (word,)
        if run not in phrases:
            phrases.add(run)
            run = ()
    return phrases


def made(text):
    return phrase_hashes(text)[:HASHES].tobytes()


@pytest.mark.parametrize("text", ["", "one", "a a a a a a", "a b a b a b a c", prose(1, 3000)])
def test_each_phrase_has_a_hash(text):
    assert len(phrase_hashes(text)) == len(plain_phrases(text.split()))


def test_text_without_spaces_is_parsed_by_character():
    text = "山川草木花鳥風月" * 9
    assert len(phrase_hashes(text)) == len(plain_phrases(text))


def test_likeness_of_short_texts_is_exact():
    a, b = "a b c d e f g h", "e f g h i j k l m n o p"
    assert likeness([made(a)], [made(b)])[0] == pytest.approx(4 / 16)
    assert likeness([b"", b"", made(a)], [b"", made(a), made(a)]).tolist() == [1, 0, 1]


def test_likeness_estimates_the_share_of_common_phrases():
    error = []
    for seed in range(60):
        words = prose(seed, 4000).split()
        other = words[:1000 + 50 * seed] + prose(seed + 100, 2000).split()
        a, b = plain_phrases(words), plain_phrases(other)
        found = likeness([made(" ".join(words))], [made(" ".join(other))])[0]
        error.append(found - len(a & b) / len(a | b))
    assert abs(np.mean(error)) < 0.03
    assert np.std(error) < 0.08


def test_edited_copies_are_more_alike_than_other_texts(spark):
    rows = [(i, prose(i, 400), " ".join(prose(i, 400).split()[:300] + prose(i + 50, 100).split()), prose(i + 500, 400))
            for i in range(40)]
    docs = spark.createDataFrame(rows, "id long, text string, edited string, other string")
    prints = docs.select(*(fingerprint_column(c).alias(c) for c in ("text", "edited", "other")))
    found = prints.select(likeness_column("text", "edited").alias("edited"), likeness_column("text", "other").alias("other"))
    assert found.filter("edited < other + 0.2").count() == 0


def test_odd_documents(odd_docs, no_docs):
    found = odd_docs.withColumn("made", fingerprint_column("text"))
    assert found.columns == [*odd_docs.columns, "made"]
    rows = found.select("text", "made", likeness_column("made", "made").alias("same")).collect()
    assert all(r.same == 1 for r in rows)
    by_text = {}
    for r in rows:
        assert by_text.setdefault(r.text, r.made) == r.made
        assert (len(r.made) == 0) == (not (r.text or "").split())
    assert no_docs.select(fingerprint_column("text")).count() == 0
    assert no_docs.sparkSession.range(1).select(likeness_column(F.lit(None).cast("binary"), F.lit(b"")).alias("x")).first().x is None
