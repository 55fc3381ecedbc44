import random

import pytest
from tokenizers import Tokenizer

from tabforge.llm import token_counts
from tabforge.llm.token_ids import tokenizer_path

PATH = tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_counts_equal_the_tokenizer(tokenizer):
    pieces = ["a", "B", "it's", "'ll", " ", "  ", "\n", "\t", "\r\n", "\x85", " ", "　", "é", "é", "12", "3.5",
              "!?", "-", "_", "日本", "🙂", "<|endoftext|>", "<|", "the", "ing", "\x00", "\x1c", "​", " "]
    draw = random.Random(5)
    lengths = token_counts._Lengths(PATH)
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 9)))
        assert lengths.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def test_odd_rows(odd_docs, no_docs, tokenizer):
    counts = odd_docs.select("text", token_counts.count_tokens(odd_docs, "text", PATH).alias("n")).collect()
    assert len(counts) == odd_docs.count()
    for row in counts:
        assert row.n == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)
    assert no_docs.select(token_counts.count_tokens(no_docs, "text", PATH)).count() == 0


def test_frequent_words_come_from_a_bounded_sample(spark, monkeypatch):
    texts = ["common words here"] * 30 + [f"rare{i} common" for i in range(300)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    assert set(token_counts.frequent_words(docs, size=100)) == {"common", "words", "here"}
    assert token_counts.frequent_words(docs, size=1) == ["common"]
    monkeypatch.setattr(token_counts, "SAMPLE_WORDS", 1)
    assert token_counts.frequent_words(docs) == ["common"]
    monkeypatch.setattr(token_counts, "SAMPLE_TEXTS", 1)
    assert token_counts.frequent_words(docs) == []
