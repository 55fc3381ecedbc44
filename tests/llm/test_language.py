from collections import Counter
from functools import cache
from math import log2

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabforge.llm import language

from .conftest import prose

SAMPLES = {
    "de": "Der alte Mann ging über die Straße und wollte nicht glauben, dass es schon wieder regnet. " * 3,
    "fr": "Le vieil homme traversait la rue et ne voulait pas croire qu'il pleuvait déjà encore une fois. " * 3,
    "ru": "Старик шёл по улице и не хотел верить, что снова идёт дождь. " * 3,
}


def plain_bits(trained, text, order=3):
    """Code length by the definition, one byte at a time, contexts from long to short."""
    known = {b for t in SAMPLES.values() for b in t.encode()} | {10}
    seen = Counter()
    for t in trained:
        data = b"\n" * order + t.encode()
        for i in range(order, len(data)):
            for k in range(order + 1):
                seen[data[i - k:i], data[i], k] += 1

    @cache
    def chance(context, byte, k):
        if k < 0:
            return 1 / 256
        counts = {b: seen[context, b, k] for b in known if seen[context, b, k]}
        shorter = lambda b: chance(context[1:], b, k - 1)
        n, kinds = sum(counts.values()), len(counts)
        if not n:
            return shorter(byte)
        rest = sum(shorter(b) for b in known if b not in counts) + (256 - len(known)) * shorter(-1)
        escape = kinds / (n + kinds) if rest > 0 else 0
        return counts[byte] / n * (1 - escape) if byte in counts else escape * shorter(byte) / rest

    data = b"\n" * order + text.encode()
    return -sum(log2(chance(data[i - order:i], data[i], order)) for i in range(order, len(data)))


def models_of(samples):
    rows = []
    for lang, text in samples.items():
        pattern, n = np.unique(language._patterns(text.encode()), return_counts=True)
        rows.append(pd.DataFrame({"lang": lang, "pattern": pattern.astype(np.int64), "n": n}))
    return language.LanguageModels.from_counts(pd.concat(rows))


def test_code_lengths_match_the_definition():
    models = models_of(SAMPLES)
    for text in ("Der Mann", "öde", "Z@", "ж é"):
        expected = [plain_bits([SAMPLES[name]], text) for name in models.languages]
        assert models.code_lengths(text) == pytest.approx(expected, rel=1e-4)


def test_texts_over_one_chunk_are_read_whole(monkeypatch):
    models, text = models_of(SAMPLES), SAMPLES["fr"] + SAMPLES["ru"]
    whole = models.code_lengths(text)
    monkeypatch.setattr(language, "_CHUNK", 37)
    assert models.code_lengths(text) == pytest.approx(whole)


@pytest.mark.parametrize("text", [None, "", " \n", "123 !?", "🙂"])
def test_texts_without_letters(text):
    assert models_of(SAMPLES).predict(text) == ("und", 0.0)


def test_odd_rows(spark, odd_docs, no_docs):
    found = odd_docs.select("text", language.predict_column(language.fit(odd_docs), F.col("text")).alias("f")).collect()
    assert len(found) == odd_docs.count()
    assert {r.f.lang for r in found} == {"en", "und"}
    nothing = odd_docs.select(language.predict_column(language.fit(no_docs), F.col("text")).alias("f")).collect()
    assert {(r.f.lang, r.f.score) for r in nothing} == {("und", 0.0)}


def test_accuracy_on_documents_it_never_saw(spark, data_dir):
    found = language.document_languages(spark, f"{data_dir}/sf0.01").filter("held_out")
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").filter("lang is not null and length(text) > 100")
    held = found.join(docs, "doc_id").toPandas()
    assert len(held) > 100 and (held["lang"] == held["lang_pred"]).mean() > 0.97


def test_short_prose_is_english_among_others():
    assert models_of(SAMPLES | {"en": prose(1, 300)}).predict(prose(2, 8))[0] == "en"


def test_models_of_many_languages_stay_small():
    """Memory follows the patterns that occur, not every symbol in every context."""
    letters = "abcdefghijklmnopqrstuvwxyzäöüßéèàжщы"
    shifted = {f"{name}{k}": text.translate({ord(x): letters[(i + k) % len(letters)] for i, x in enumerate(letters)})
               for name, text in SAMPLES.items() for k in range(12)}
    models = models_of(shifted)
    patterns = len(np.unique(np.concatenate([language._patterns(t.encode()) for t in shifted.values()])))
    assert models.three.bits.shape == (patterns, 36)
    assert all(models.predict(text)[0] == name for name, text in shifted.items())
