"""Small tables of documents that the tests make up, odd rows included."""

import random

import pytest
from pyspark.sql import functions as F

# Columns that documents do not have but the operators use inside.
CLASHING = ("key", "id", "words", "line", "found", "fingerprint", "component_id", "n_words", "score",
            "item_id", "start", "length", "label", "prompt", "spans", "pattern", "node", "a", "b")

WORDS = ("river stone quiet market lantern window copper garden winter letter harbour signal velvet "
         "mountain orchard bridge thunder meadow candle journey silver forest kitchen paper ocean").split()


def prose(seed, n):
    """``n`` words that mean nothing."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", ",", "s", "ed"]) for _ in range(n))


ODD_TEXTS = [
    None, "", " ", "\n\n\t", "a", "word", "Ünïcode wörds, naïve façade", "日本語 の テキスト", "🙂 🙃",
    "a\x00b \x1f c\x85d e", "x " * 5, "x" * 5000, "\n".join(["same line here"] * 4), prose(0, 60),
    prose(0, 60), prose(1, 30_000), "tab\tand  two spaces ", " leading", "<|endoftext|> inside",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts, repeated and null ids, repeated rows and clashing columns."""
    rows = [(i, t, "en" if i % 2 else None, "made", len(t or "")) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[13], rows[13], (None, "no id", None, None, None), (None, None, None, None, None), (7, "again", "en", "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    return docs.select("*", *(F.lit("x").alias(name) for name in CLASHING)).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    return f"{data_dir}/odd"
