"""License statements in texts: fixed phrases, and an exact set-similarity join.

A line of text states a license if it holds nearly all different words of one
of the license's templates. Template words are ordered by their frequency in
the corpus, the rarest first. A line can only qualify if it has one of a
template's few rarest words (prefix filter), enough template words in all
(length filter) and enough of them left after the first shared one (positional
filter); only such pairs are compared word by word. No qualifying pair is lost.
Texts are read once for this: those that lack a template's words altogether are
left out before they are cut into lines.

Statements are often wrapped, so that no single line holds enough of them. Runs
of consecutive words, somewhat longer than a template, are therefore compared in
the same way across line ends.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.documents import read_documents
from tabforge.runtime import stored

# Phrases that name a license by themselves.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# Statements that licenses ask to be put on a work.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it "
            "under the terms of the GNU General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy "
            "of this software and associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)

# Share of a template's different words that a line must hold.
MIN_CONTAINMENT = 0.9

# All ASCII characters but digits and small letters, one by one: ranges take longer to match.
_BETWEEN_WORDS = "[" + "".join(f"\\x{i:02X}" for i in range(128) if not (chr(i).isdigit() or chr(i).islower())) + "]+"


def plain_words(text: Column) -> Column:
    """The words of a text in lower case with one space between them; null has none."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS, " "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _before(padded: Column, phrase: str) -> Column:
    """Words before the first place of `` phrase `` in a padded text, null without any."""
    at = F.locate(phrase, padded)
    return F.when(at > 0, _spaces(F.substring(padded, F.lit(1), at - 1)))


def phrase_places(words: Column, phrases: dict[str, str]) -> dict[str, Column]:
    """Columns on the places where a phrase's words stand one after another.

    ``n_words``, ``n_base`` (all places), ``first_word`` and ``last_word`` (their
    least and greatest start, words from 0, or null) and ``base_labels``.
    ``words`` is as ``plain_words`` gives it.
    """
    n_words = F.when(words == "", 0).otherwise(_spaces(words) + 1).cast("long")
    padded = F.concat(F.lit(" "), words, F.lit(" "))
    reverse = F.reverse(padded)
    has = {label: F.contains(words, F.lit(p)) for label, p in phrases.items()}
    counts = [
        F.when(has[label], F.size(F.split(padded, f"(?<= ){re.escape(p)}(?= )")) - 1).otherwise(0)
        for label, p in phrases.items()
    ]
    first = [F.when(has[label], _before(padded, f" {p} ")) for label, p in phrases.items()]
    last = [
        F.when(has[label], n_words - _before(reverse, f" {p[::-1]} ") - len(p.split()))
        for label, p in phrases.items()
    ]
    nothing = F.lit(None).cast("long")
    labels = [F.when(n > 0, label) for label, n in zip(phrases, counts)]
    return {
        "n_words": n_words,
        "n_base": sum(counts[1:], counts[0]).cast("long"),
        "first_word": F.least(nothing, *first).cast("long"),
        "last_word": F.greatest(nothing, *last).cast("long"),
        "base_labels": F.array_sort(F.array_compact(F.array(*labels))),
    }


def _template_words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


def _rarest_first(held: DataFrame, of: set[str]) -> list[str]:
    """Words in ascending order of the texts that have them; ``held`` has the words of each text."""
    words = held.select(F.explode("held").alias("word"))
    times = {row.word: row.n for row in words.groupBy("word").agg(F.count("*").alias("n")).collect()}
    return sorted(of, key=lambda w: (times.get(w, 0), w))


def _words_needed(words: Sequence[str], min_containment: float) -> int:
    """How many of a template's different words a passage must hold."""
    return math.ceil(min_containment * len(set(words)) - 1e-9)


def _strings(values: Iterable[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


@dataclass
class _TemplateIndex:
    """Templates by their rarest words, and what every fitting passage must have."""

    prefixes: DataFrame  # word, place, need, span, label, template, wanted
    order: list[str]  # all template words, the rarest first
    rare: list[str]  # a fitting passage has one of these
    least: int  # and so many template words
    longest: int  # words of the longest run that is compared

    @classmethod
    def of(
        cls, docs: DataFrame, key: str, text: str, templates: Sequence[tuple[str, str]], min_containment: float
    ) -> tuple[_TemplateIndex, DataFrame]:
        """The index, and ``key, text`` in lower case of the texts that hold enough words of a template."""
        texts = [(label, words) for label, t in templates if (words := _template_words(t))]
        used = set().union(*(words for _, words in texts))
        enough = (F.size(F.array_intersect("held", _strings(set(words)))) >= _words_needed(words, min_containment)
                  for _, words in texts)
        screened = stored(
            docs.select(F.col(key).alias("key"), F.lower(text).alias("text"))
            .select("*", F.array_intersect(F.split("text", _BETWEEN_WORDS), _strings(sorted(used))).alias("held"))
            .select("key", "held", F.when(reduce(or_, enough, F.lit(False)), F.col("text")).alias("text")),
            "license_texts")
        order = _rarest_first(screened, used)
        index = []
        for number, (label, words) in enumerate(texts):
            ranked = [w for w in order if w in words]
            need, span = _words_needed(words, min_containment), len(words) + len(words) // 4 + 1
            index += [(w, i, need, span, label, number, ranked) for i, w in enumerate(ranked[:len(ranked) - need + 1])]
        prefixes = docs.sparkSession.createDataFrame(
            index, "word string, place int, need int, span int, label string, template int, wanted array<string>")
        found = cls(prefixes, order, sorted({row[0] for row in index}),
                    min((row[2] for row in index), default=1), max((row[3] for row in index), default=1))
        return found, screened.select("key", "text").filter("text is not null")

    def has_rare(self, column: str) -> Column:
        return reduce(or_, (F.contains(F.col(column), F.lit(w)) for w in self.rare), F.lit(False))

    def held(self, words: Column) -> Column:
        """Different template words of a passage, the rarest first."""
        return F.array_intersect(_strings(self.order), words)

    def candidates(self, passages: DataFrame) -> DataFrame:
        """Passages, with their ``held`` words, beside each template they may fit."""
        seeds = passages.filter(F.size("held") >= self.least).select("*", F.posexplode("held").alias("at", "word"))
        left = F.least(F.size("wanted") - F.col("place"), F.size("held") - F.col("at"))
        return seeds.join(F.broadcast(self.prefixes), "word").filter(
            (F.size("held") >= F.col("need")) & (left >= F.col("need")))


def _fitting_lines(texts: DataFrame, index: _TemplateIndex, min_containment: float) -> DataFrame:
    lines = (
        texts.select("key", F.posexplode(F.split("text", "\n")).alias("line", "text"))
        .filter(index.has_rare("text"))
        .select("key", "line", index.held(F.split(plain_words(F.col("text")), " ")).alias("held"))
    )
    return (
        index.candidates(lines)
        .withColumn("containment", F.size(F.array_intersect("held", "wanted")) / F.size("wanted"))
        .filter(F.col("containment") >= min_containment - 1e-9)
        .groupBy("key", "line", "label").agg(F.max("containment").alias("containment"))
    )


def _fitting_runs(texts: DataFrame, index: _TemplateIndex, min_containment: float) -> DataFrame:
    """``key, label, containment`` of runs of words that fit, wherever lines end."""
    # Each stretch starts one longest run after the last and is nearly two long, so it holds every run that starts in it.
    stretch = lambda start: F.slice("words", start, F.lit(2 * index.longest - 1))
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(index.longest))
    stretches = (
        texts.filter(F.contains("text", F.lit("\n")))
        .select("key", F.split(plain_words(F.col("text")), " ").alias("words"))
        .select("key", F.explode(F.transform(starts, stretch)).alias("words"))
        .filter(F.arrays_overlap("words", _strings(index.rare)))
        .select("key", "words", index.held(F.col("words")).alias("held"))
    )
    shared = lambda start: F.size(F.array_intersect(F.slice("words", start, F.col("span")), "wanted"))
    runs = F.sequence(F.lit(1), F.greatest(F.size("words") - F.col("span") + 1, F.lit(1)))
    return (
        index.candidates(stretches)
        .filter(F.size(F.array_intersect("held", "wanted")) >= F.col("need"))
        .select("key", "label", (F.array_max(F.transform(runs, shared)) / F.size("wanted")).alias("containment"))
        .filter(F.col("containment") >= min_containment - 1e-9)
    )


def find_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return ``key, line, label, containment`` for each line that fits a template.

    ``line`` counts from 0. A line that fits several templates of a label gives
    one row with the best containment. Null and empty texts fit nothing, and
    rows with one key and equal text fit alike. Templates without words are
    ignored. ``find_statements`` also finds statements that are wrapped.
    """
    index, texts = _TemplateIndex.of(docs, key, text, templates, min_containment)
    return _fitting_lines(texts, index, min_containment).select(
        F.col("key").alias(key), "line", "label", "containment")


def find_statements(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return ``key, label, containment`` for each license that a text states.

    A license is stated by a line that fits one of its templates, or by a run of
    consecutive words that does so across line ends. Such a run is a quarter
    longer than the template and one word more.
    """
    index, texts = _TemplateIndex.of(docs, key, text, templates, min_containment)
    lines = _fitting_lines(texts, index, min_containment).select("key", "label", "containment")
    return (
        lines.union(_fitting_runs(texts, index, min_containment))
        .groupBy("key", "label").agg(F.max("containment").alias("containment"))
        .select(F.col("key").alias(key), "label", "containment")
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and license statements of every document."""
    docs = read_documents(spark, base_dir)
    stated = find_statements(docs).groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_set("label").alias("stated"), F.max("containment").alias("containment"))
    words = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    places = words.select(
        "doc_id", *(c.alias(name) for name, c in phrase_places(F.col("words"), PHRASES).items()))
    found = F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0)))
    labels = F.array_union("base_labels", F.coalesce("stated", F.array().cast("array<string>")))
    return places.join(stated, F.col("doc_id").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        found.alias("score"),
    )
