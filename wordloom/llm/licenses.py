"""Find licence notices with a positional index of the rarest words of their key phrases.

A licence is known by a notice, of which a key phrase is mandatory. The document
frequency of every word of the key phrases is counted over all documents, and each
notice is indexed by the two rarest words of its key phrase and their positions. In
a document, each occurrence of such a word proposes the place where the notice would
start; places that both words agree on are verified by comparing the key phrase and
scored by the share of the notice's words found at their place. So every key phrase
is found, whatever stands around it and however frequent its words are.

Everything is built from Spark column expressions on the words of one row: no
Python, no join and no shuffle of texts.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word: digits, letters and everything beyond ASCII; text is lower-cased first.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Notice(NamedTuple):
    """A licence notice: its label, its words, and the phrase in it that must be there."""

    label: str
    text: str
    key: str


# Phrases that stand for a licence by themselves.
PHRASES = (
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
)

# Short forms of widely used notices.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("mpl-2.0", "mozilla public license version 2 0", "mozilla public license"),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistribution and use in source and binary forms",
    ),
)


def words_of(text: Column) -> Column:
    """The words of a text in order; null has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(plain, SEPARATORS), lambda w: w != "")


def document_frequencies(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of a short list occurs."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    found = docs.select(F.explode(F.array_intersect(words_of(F.col("text")), known)).alias("word"))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def scan_licenses(
    docs: DataFrame,
    phrases: tuple[Notice, ...] = PHRASES,
    notices: tuple[Notice, ...] = NOTICES,
) -> DataFrame:
    """``docs`` with the columns ``n_words``, ``places`` and ``found``.

    ``places`` lists (start, label) of every occurrence of a phrase, ``found``
    lists (start, label, score) of every notice or phrase; words count from 0.
    A notice whose first words are missing can start before the text, below 0.
    Null and empty texts have no words. Columns of these names are replaced.
    """
    every = [*phrases, *notices]
    vocabulary = sorted({w for n in every for w in n.key.split()})
    frequency = document_frequencies(docs, vocabulary)

    def key_start(notice: Notice) -> int:
        own, key = notice.text.split(), notice.key.split()
        return next(i for i in range(len(own)) if own[i : i + len(key)] == key)

    def rarest(notice: Notice) -> list[int]:
        own, first = notice.text.split(), key_start(notice)
        places = range(first, first + len(notice.key.split()))
        return sorted(places, key=lambda i: (frequency.get(own[i], 0), own[i], i))[:2]

    index = {i: rarest(n) for i, n in enumerate(every)}
    rare = sorted({n.text.split()[k] for i, n in enumerate(every) for k in index[i]})

    w, marks = F.col("__words"), F.col("__marks")

    def starts(word: str, offset: int) -> Column:
        at = F.filter(marks, lambda m: F.element_at(w, m + 1) == word)
        return F.transform(at, lambda m: m - offset)

    def matches(notice: Notice, places: list[int]) -> Column:
        own, key, shift = notice.text.split(), notice.key.split(), key_start(notice)
        proposed = reduce(F.array_intersect, [starts(own[k], k) for k in places])

        def word_at(start: Column, i: int) -> Column:
            return F.get(w, start + i) == own[i]

        def holds(start: Column) -> Column:
            return reduce(Column.__and__, [F.coalesce(word_at(start, shift + i), F.lit(False)) for i in range(len(key))])

        def scored(start: Column) -> Column:
            there = [F.when(word_at(start, i), 1).otherwise(0) for i in range(len(own))]
            share = reduce(Column.__add__, there) / F.lit(float(len(own)))
            return F.struct(start.alias("start"), F.lit(notice.label).alias("label"), share.alias("score"))

        return F.transform(F.filter(proposed, holds), scored)

    marked = docs.withColumn("__words", words_of(F.col("text"))).withColumn(
        "__marks", F.array_compact(F.transform(w, lambda x, i: F.when(x.isin(rare), i)))
    )
    base = F.concat(*[matches(n, index[i]) for i, n in enumerate(phrases)])
    more = [matches(n, index[len(phrases) + i]) for i, n in enumerate(notices)]
    return (
        marked.withColumn("n_words", F.size(w).cast("long"))
        .withColumn("places", base)
        .withColumn("found", F.concat("places", *more))
        .drop("__words", "__marks")
    )
