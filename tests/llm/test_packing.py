import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabforge.llm import packing
from tabforge.llm.token_ids import tokenizer_path

from .conftest import prose

PATH = tokenizer_path("word_bpe_49k.json")


@pytest.mark.parametrize("limits", [(64, 64, 64), (64, 3, 64), (64, 64, 20), (50, 5, 25), (1, 1, 1)])
def test_limits_hold_and_nothing_is_lost(limits):
    draw, packer, sequences = random.Random(9), packing.Packer(*limits), []
    given = {str(i): np.arange(draw.choice([1, 5, 30, 64, 200]) + i % 7, dtype="<u4") for i in range(3000)}
    loss_from = {key: draw.randint(0, len(ids)) for key, ids in given.items()}
    for key, ids in given.items():
        sequences += packer.add(key, ids.tobytes(), loss_from[key])
    sequences += packer.finish()
    pieces = {}
    for sequence in sequences:
        at = 0
        for key, start, ids, total, offset, loss in sequence:
            n = len(ids) // 4
            assert offset == at and n > 0 and total == len(given[key])
            assert loss == max(start + n - max(start, loss_from[key]), 0)
            pieces.setdefault(key, []).append((start, ids))
            at += n
        assert at <= limits[0] and len(sequence) <= limits[1] and sum(p[5] for p in sequence) <= limits[2]
    assert pieces.keys() == given.keys()
    for key, found in pieces.items():
        assert b"".join(ids for _, ids in sorted(found)) == given[key].tobytes()


def test_documents_fill_their_sequences(spark):
    rows = [(i, prose(i, random.Random(i).randint(1, 3000))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    packed = packing.pack_texts(docs, PATH).toPandas()
    used = packed.groupby("sequence_id")["length"].sum()
    padded = [n if n & (n - 1) == 0 else 4096 for n in used]
    assert used.sum() / sum(padded) > 0.995


def test_odd_rows(odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(PATH)
    pieces = packing.pack_texts(odd_docs, PATH).collect()
    rows = odd_docs.select("doc_id", "text").collect()
    lengths = [len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in rows]
    assert sum(p.length for p in pieces) == sum(lengths)
    assert sorted(p.example_tokens for p in pieces if p.start == 0) == sorted(lengths)
    assert packing.pack_texts(no_docs, PATH).count() == 0


def test_prompts_bear_no_loss(spark):
    docs = spark.createDataFrame([("a", "what is it", "a stone"), ("b", None, "x"), ("c", "y", None)], "k string, ask string, tell string")
    packed = packing.pack_texts(docs, PATH, "k", "tell", "ask", max_tokens=16)
    sums = packed.groupBy("k").agg(F.sum("length").alias("n"), F.sum("loss_tokens").alias("loss")).collect()
    assert {tuple(r) for r in sums} == {("a", 6, 3), ("b", 2, 2), ("c", 2, 1)}
