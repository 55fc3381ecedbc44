import os
import uuid

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabforge.llm import token_files
from tabforge.llm.perfect_hash import PerfectHash, fingerprints
from tabforge.llm.token_ids import WordTokenizer, tokenizer_path

from .conftest import ODD_TEXTS, prose

PATH = tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


@pytest.mark.parametrize("n", [0, 1, 2, 63, 20_000])
def test_perfect_hash_is_minimal(n):
    keys = np.random.default_rng(n).choice(1 << 40, n, replace=False) - (1 << 39)
    hashed = PerfectHash.of(keys)
    assert sorted(hashed.slots(keys)) == list(range(n))
    others = np.arange(1 << 41, (1 << 41) + 1000)
    slots = hashed.slots(others)
    if n:
        known = fingerprints(keys)[np.argsort(hashed.slots(keys))]
        assert not ((slots >= 0) & (known[slots] == fingerprints(others))).any()


@pytest.mark.parametrize("text", [t for t in ODD_TEXTS if t] + [
    "it's They'LL 'sup don't", "A<|endoftext|>b", "< | >", "x1y22z", "İstanbul ǅ ﬁ", "é a b c　d", "a\x1cb\x85c",
    "ß ÿ × ÷ ¼ ²", "__init__ (a+b)*c!=d", "​zero‍width", "你好world123", "'s't're", "́x",
])
def test_ids_equal_the_tokenizer(tokenizer, text):
    ids = np.frombuffer(WordTokenizer(PATH).encode(text), "<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_files_read_back(spark, odd_docs, no_docs, tokenizer, tmp_path):
    folder = f"{tmp_path}/{uuid.uuid4().hex}"
    token_files.write_token_files(odd_docs, folder, PATH)
    found = sorted(token_files.read_token_ids(odd_docs, folder).collect(), key=lambda r: r.start)
    rows = [r for r in odd_docs.select("doc_id", "text").collect() if r.doc_id is not None]
    rows.sort(key=lambda r: (r.doc_id, r.text is not None, r.text))
    assert [r.doc_id for r in found] == [r.doc_id for r in rows]
    at = 0
    for given, row in zip(rows, found):
        ids = [*tokenizer.encode(given.text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.start == at
        at += len(ids)
    payload = sum(os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder) if f.endswith(".ids"))
    assert payload == 2 * at
    unknown = spark.createDataFrame([(-5,), (10**12,), (None,), (4,), (4,)], "doc_id long")
    assert [r.doc_id for r in token_files.read_token_ids(unknown, folder).collect()] == [4]


def test_empty_table_and_wide_ids(spark, no_docs, tmp_path):
    token_files.write_token_files(no_docs, f"{tmp_path}/none", PATH)
    asked = spark.createDataFrame([(1, prose(1, 9))], "doc_id long, text string")
    assert token_files.read_token_ids(asked, f"{tmp_path}/none").count() == 0
    token_files.write_token_files(asked, f"{tmp_path}/wide", PATH, end_id=70_000, vocabulary=80_000)
    assert np.frombuffer(token_files.read_token_ids(asked, f"{tmp_path}/wide").first().ids, "<u4")[-1] == 70_000
