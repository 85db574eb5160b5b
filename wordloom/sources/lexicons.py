"""Sentiment lexicons and stop lists.

Both tables have a fixed size that does not grow with the corpus (about
20,000 lexicon rows and a few hundred stop words), so they are broadcast to
every task that joins tokens against them and the token side never shuffles.
The broadcast is size-checked (``small_side``): a caller's oversized list
falls back to a shuffle join instead of exhausting executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.joins import small_side
from wordloom.sources.tables import STOP_WORDS_SCHEMA

LEXICONS = ("scored", "polarity", "emotion")


def split_lexicon(lexicon_words: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """One named lexicon as clean ``(word, sentiment, score)`` rows, and its rejects.

    ``scored`` rows need an integer score from -5 to 5; the others need a
    sentiment label. Repeated rows count once; multi-word entries are kept.
    """
    if name not in LEXICONS:
        raise ValueError(f"unknown lexicon {name!r}; expected one of {LEXICONS}")
    rows = lexicon_words.filter(F.col("lexicon") == name)
    if name == "scored":
        valid = F.col("score").isNotNull() & F.col("score").between(-5, 5)
        shaped = [F.col("word"), F.lit(None).cast("string").alias("sentiment"), F.col("score").cast("int")]
    else:
        valid = F.col("sentiment").isNotNull()
        shaped = [F.col("word"), F.col("sentiment"), F.lit(None).cast("int").alias("score")]
    valid = valid & F.col("word").isNotNull()
    good = rows.filter(valid).select(*shaped).distinct()
    bad = rows.filter(~F.coalesce(valid, F.lit(False)))
    return good, bad


def polarity_words(lexicon_words: DataFrame) -> DataFrame:
    """Distinct ``(word, sentiment)`` of the polarity lexicon, size-checked for broadcast."""
    return small_side(
        lexicon_words.filter(F.col("lexicon") == "polarity").select("word", "sentiment").distinct()
    )


def scored_words(lexicon_words: DataFrame) -> DataFrame:
    """Distinct ``(word, score)`` of the scored lexicon, size-checked for broadcast."""
    return small_side(
        lexicon_words.filter(F.col("lexicon") == "scored").select("word", "score").distinct()
    )


def emotion_words(lexicon_words: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    """Distinct ``(word, sentiment)`` of the emotion lexicon, optionally some labels only."""
    rows = lexicon_words.filter(F.col("lexicon") == "emotion")
    if labels is not None:
        rows = rows.filter(F.col("sentiment").isin(list(labels)))
    return small_side(rows.select("word", "sentiment").distinct())


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words of all lists, size-checked for broadcast for anti joins."""
    return small_side(stop_words.select("word").filter(F.col("word").isNotNull()).distinct())


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame, column: str = "word") -> DataFrame:
    """Drop tokens found in the stop lists; a list with repeats never duplicates tokens."""
    stops = stop_word_set(stop_words).withColumnRenamed("word", column)
    return tokens.join(stops, column, "left_anti")


def extend_stop_words(
    spark: SparkSession, stop_words: DataFrame, words: Sequence[str], list_name: str = "custom"
) -> DataFrame:
    """The stop lists plus one row per distinct given word under ``list_name``."""
    given = spark.createDataFrame(
        [(w, list_name) for w in dict.fromkeys(words)], schema=STOP_WORDS_SCHEMA
    )
    return stop_words.select("word", "lexicon").unionByName(given)
