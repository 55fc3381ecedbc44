import random
import re
import textwrap

from pyspark.sql import functions as F

from tabforge.llm import license_scan

from .conftest import ODD_TEXTS, prose

MADE_TEXTS = [
    "CC BY, cc-by cc by4", "All rights reserved. ALL RIGHTS reserved", "the GNU General Public License; general public", "cc  by" * 4,
    "0 cc by all rights reserved general public license", "accc by", "cc by cc by cc by", "ALL\nRIGHTS\tRESERVED", "é all rights reservedé",
]


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def places(words, phrase):
    phrase = phrase.split()
    return [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]


def test_phrase_places(spark):
    docs = spark.createDataFrame([(t,) for t in ODD_TEXTS + MADE_TEXTS], "text string")
    columns = license_scan.phrase_places(F.col("words"), license_scan.PHRASES)
    found = docs.withColumn("words", license_scan.plain_words(F.col("text"))).select(
        "text", *(c.alias(n) for n, c in columns.items()))
    for row in found.collect():
        words = words_of(row.text)
        at = {label: places(words, p) for label, p in license_scan.PHRASES.items()}
        every = sorted(sum(at.values(), []))
        assert (row.n_words, row.n_base) == (len(words), len(every)), row.text
        assert (row.first_word, row.last_word) == ((every[0], every[-1]) if every else (None, None)), row.text
        assert row.base_labels == sorted(label for label, p in at.items() if p)


def test_every_line_over_the_threshold_is_found(spark):
    draw = random.Random(4)
    templates = [(f"t{i}", " ".join(draw.sample("a b c d e f g h i j k l m n o p".split(), draw.randint(1, 9)))) for i in range(12)]
    templates += [("t0", "a b c"), ("none", " ... ")]
    rows = [(i, "\n".join(" ".join(draw.choices("a b c d e f g h i j k l m n o p q r".split(), k=draw.randint(0, 14))) for _ in range(3)))
            for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for least in (0.6, 0.9, 1.0):
        expected = {}
        for key, text in rows:
            for n, line in enumerate(text.split("\n")):
                for label, template in templates:
                    wanted = set(words_of(template))
                    share = len(wanted & set(words_of(line))) / len(wanted) if wanted else 0
                    if share >= least:
                        expected[key, n, label] = max(share, expected.get((key, n, label), 0))
        found = license_scan.find_licenses(docs, templates=templates, min_containment=least).collect()
        assert {tuple(r[:3]): r[3] for r in found} == expected
        assert len(found) == len(expected)


def test_statements_are_found_in_prose(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and documentation files"
    rows = [(1, f"{prose(1, 40)}\n{mit}\n{prose(2, 40)}"), (2, prose(3, 400)), (3, None), (None, mit)]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.label) for r in found} == {(1, 1, "mit"), (None, 0, "mit")}


def test_wrapped_statements_are_found(spark):
    rows, expected = [], set()
    for label, template in license_scan.TEMPLATES:
        for width in (30, 70, 80):
            for mark in ("", "# ", " * "):
                wrapped = textwrap.fill(template, width, initial_indent=mark, subsequent_indent=mark)
                rows.append((len(rows), f"{prose(len(rows), 70)}\n{wrapped}\n{prose(1, 40)}"))
                expected.add((rows[-1][0], label))
    scattered = [f"{word} {prose(i, 12)}" for i, word in enumerate(license_scan.TEMPLATES[7][1].split())]
    rows += [(-1, "\n".join(scattered)), (None, license_scan.TEMPLATES[7][1].replace(" ", "\r\n"))]
    found = license_scan.find_statements(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.label) for r in found} == expected | {(None, "mit")}
    assert len(found) == len(expected) + 1


def test_every_run_over_the_threshold_is_found(spark):
    draw = random.Random(5)
    letters = "a b c d e f g h i j k l m n o p q r s t u v w x y z".split()
    templates = [(f"t{i}", " ".join(draw.choices(letters, k=draw.randint(2, 9)))) for i in range(8)]
    rows = [(i, "\n".join(" ".join(draw.choices(letters, k=draw.randint(1, 5))) for _ in range(draw.randint(1, 20)))) for i in range(150)]
    expected = {}
    for key, text in rows:
        words, lines = words_of(text), [words_of(line) for line in text.split("\n")]
        for label, template in templates:
            wanted = words_of(template)
            span = len(wanted) + len(wanted) // 4 + 1
            passages = lines + [words[i:i + span] for i in range(len(words))]
            share = max(len(set(wanted) & set(p)) for p in passages) / len(set(wanted))
            if share >= 0.7:
                expected[key, label] = share
    found = license_scan.find_statements(
        spark.createDataFrame(rows, "doc_id long, text string"), templates=templates, min_containment=0.7).collect()
    assert {tuple(r[:2]): r[2] for r in found} == expected and len(found) == len(expected)


def test_texts_are_read_once(spark, tmp_path):
    """Null and repeated ids, and texts that hold a statement's words far apart; later steps read what the first one kept."""
    mit = license_scan.TEMPLATES[6][1]
    rows = [(1, mit), (1, prose(1, 30)), (None, f"{prose(2, 30)}\n{mit}"), (None, mit.replace(" ", "\n")),
            (2, mit.replace(" ", prose(3, 30))), (3, mit.upper()), (4, ""), (5, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/texts")
    docs = spark.read.parquet(f"{tmp_path}/texts")
    for found in (license_scan.find_licenses(docs), license_scan.find_statements(docs)):
        assert sorted({str(r.doc_id) for r in found.collect()}) == ["1", "3", "None"]
        assert f"{tmp_path}/texts" not in " ".join(found.inputFiles())


def test_odd_rows(odd_docs, no_docs):
    assert license_scan.find_licenses(odd_docs).count() == 0
    assert license_scan.find_licenses(no_docs).count() == 0
    assert license_scan.find_statements(odd_docs).count() == 0
    assert license_scan.find_statements(no_docs).count() == 0


def test_no_python_on_the_executors(spark, odd_docs, capsys):
    license_scan.find_licenses(odd_docs).explain()
    license_scan.find_statements(odd_docs).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
