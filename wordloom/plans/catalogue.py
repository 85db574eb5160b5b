"""Reports over the catalogue: what each work holds, and which words mark each shelf subject."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import is_heading
from wordloom.operators.joins import small_side
from wordloom.operators.ranking import levels_by_first_seen, levels_explicit
from wordloom.operators.weights import count_by, tf_idf
from wordloom.plans.frequency import work_word_counts
from wordloom.plans.reference_sql import COUNTS_CTE, LINES_CTE, WORDS_CTE, with_ctes
from wordloom.sources import corpus
from wordloom.sources.lexicons import polarity_words

# The shelf order of subjects, as a reader meets them.
SHELVES = ("physics", "history", "essays", "poetry", "fiction")


def subject_tf_idf_levels(spark: SparkSession, root: str, subjects: Sequence[str] = SHELVES) -> DataFrame:
    """Tf-idf of words per subject, with the display order of words and of subjects for a chart.

    Words are ordered by their first appearance in falling tf-idf, the first
    at the highest level; subjects by their place in ``subjects``.
    """
    shelf = corpus.works(spark, root).filter(F.col("subject").isNotNull()).select("work_id", "subject")
    counts = work_word_counts(corpus.distinct_lines(spark, root)).join(shelf, "work_id")
    scored = tf_idf(count_by(counts, ["subject", "word"], weight="n"), "subject", "word")
    ordered = levels_by_first_seen(scored, "word", "tf_idf", level="word_level")
    return levels_explicit(ordered, "subject", subjects, level="subject_level").select(
        "subject", "word", "n", "tf_idf", "word_level", F.col("subject_level").cast("int")
    )


def work_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One row per catalogued work: its size, chapters, vocabulary, polarity and most distinctive word."""
    works = corpus.works(spark, root).select("work_id", "title", "author")
    lines = corpus.distinct_lines(spark, root).join(works.select("work_id"), "work_id", "left_semi")
    sizes = lines.groupBy("work_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(is_heading("text"), 1)).alias("chapters")
    )
    labels = small_side(
        polarity_words(corpus.lexicon_words(spark, root))
        .groupBy("word")
        .agg(
            F.count(F.when(F.col("sentiment") == "negative", 1)).alias("_negative"),
            F.count(F.when(F.col("sentiment") == "positive", 1)).alias("_positive"),
        )
    )
    scored = tf_idf(work_word_counts(lines), "work_id", "word").join(labels, "word", "left")
    vocabulary = scored.groupBy("work_id").agg(
        F.sum("n").alias("words"),
        F.count(F.lit(1)).alias("vocabulary"),
        F.sum(F.col("n") * F.col("_negative")).alias("negative"),
        F.sum(F.col("n") * F.col("_positive")).alias("positive"),
        F.min(F.struct(-F.col("tf_idf"), F.col("word").alias("word"))).alias("_top"),
    )
    counts = ("lines", "chapters", "words", "vocabulary", "negative", "positive")
    return works.join(sizes, "work_id", "left").join(vocabulary, "work_id", "left").select(
        "work_id",
        "title",
        "author",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.col("_top.word").alias("top_word"),
    )


SUBJECT_TF_IDF_LEVELS_SQL = with_ctes(LINES_CTE, WORDS_CTE, COUNTS_CTE) + """,
c AS (
  SELECT subject, word, CAST(sum(n) AS BIGINT) AS n FROM counts JOIN works USING (work_id)
  WHERE subject IS NOT NULL GROUP BY 1, 2
),
s AS (
  SELECT subject, word, n, n / sum(n) OVER (PARTITION BY subject)
         * ln((SELECT count(DISTINCT subject) FROM c) / count(*) OVER (PARTITION BY word)) AS tf_idf
  FROM c
),
seen AS (SELECT word, min(place) AS place FROM (SELECT word, row_number() OVER (ORDER BY tf_idf DESC, word) AS place FROM s) GROUP BY word),
levels AS (SELECT word, row_number() OVER (ORDER BY place DESC) AS word_level FROM seen)
SELECT subject, word, n, tf_idf, word_level,
       CAST(list_position(['physics', 'history', 'essays', 'poetry', 'fiction'], subject) AS INTEGER) AS subject_level
FROM s JOIN levels USING (word)
"""

WORK_PROFILES_SQL = with_ctes(LINES_CTE, WORDS_CTE, COUNTS_CTE) + """,
own AS (SELECT * FROM counts WHERE work_id IN (SELECT work_id FROM works)),
pol AS (SELECT DISTINCT word, sentiment FROM lexicon_words WHERE lexicon = 'polarity'),
l AS (
  SELECT work_id, count(*) AS lines, count(*) FILTER (regexp_matches(text, '^chapter [\\divxlc]', 'i')) AS chapters
  FROM lines GROUP BY work_id
),
s AS (
  SELECT work_id, word, n, n / sum(n) OVER (PARTITION BY work_id)
         * ln((SELECT count(DISTINCT work_id) FROM own) / count(*) OVER (PARTITION BY word)) AS tf_idf
  FROM own
),
v AS (SELECT work_id, sum(n) AS words, count(*) AS vocabulary FROM own GROUP BY work_id),
p AS (
  SELECT work_id, sum(n) FILTER (sentiment = 'negative') AS negative, sum(n) FILTER (sentiment = 'positive') AS positive
  FROM own JOIN pol USING (word) GROUP BY work_id
),
t AS (SELECT work_id, word AS top_word FROM s QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY tf_idf DESC, word) = 1)
SELECT work_id, title, author, coalesce(lines, 0) AS lines, coalesce(chapters, 0) AS chapters,
       CAST(coalesce(words, 0) AS BIGINT) AS words, coalesce(vocabulary, 0) AS vocabulary,
       CAST(coalesce(negative, 0) AS BIGINT) AS negative, CAST(coalesce(positive, 0) AS BIGINT) AS positive, top_word
FROM works LEFT JOIN l USING (work_id) LEFT JOIN v USING (work_id) LEFT JOIN p USING (work_id) LEFT JOIN t USING (work_id)
"""
