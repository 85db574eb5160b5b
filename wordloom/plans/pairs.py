"""Which words appear together: co-occurrence in ten-line sections and phi correlation.

A section is ten consecutive lines of a work, ``floor(linenumber / 10)``;
section 0 (lines 1 to 9) is dropped. Stop words are removed before pairing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import floor_div
from wordloom.operators.graph import graph_edges, graph_vertices
from wordloom.operators.joins import small_side
from wordloom.operators.pairs import correlated_pairs, pairs_with, pairwise_count, pairwise_phi
from wordloom.operators.ranking import first_k, top_n_per_group
from wordloom.operators.tokens import word_tokens
from wordloom.operators.weights import count_by
from wordloom.plans.reference_sql import LINES_CTE, STOPS_CTE, WORDS_CTE, with_ctes
from wordloom.session import stored
from wordloom.sources import corpus
from wordloom.sources.lexicons import remove_stop_words

SECTION = ["work_id", "section"]


def section_words(spark: SparkSession, root: str, lines_per_section: int = 10) -> DataFrame:
    """``(work_id, section, word, n)``: how often each non-stop word occurs in a section; without section 0.

    Words are counted where the lines are numbered, so that the text is exchanged once. Only sections at
    the ends of a block of lines, which may go on in the next one, are added up afterwards. The result is
    stored, since every analysis reads it more than once.
    """
    first, last = (floor_div(end, lines_per_section) for end in ("block_first", "block_last"))
    lines = corpus.book_lines(spark, root, with_blocks=True).withColumn("section", floor_div("linenumber", lines_per_section))
    at_end = lines.filter(F.col("section") > 0).withColumn("at_end", F.col("section").isin(first, last))
    tokens = remove_stop_words(word_tokens(at_end, [*SECTION, "block", "at_end"]), corpus.stop_words(spark, root))
    parts = stored(count_by(tokens, [*SECTION, "block", "at_end", "word"]), "section-words")
    ends = stored(count_by(parts.filter("at_end"), [*SECTION, "word"], weight="n"), "section-words-at-ends")
    return parts.filter(~F.col("at_end")).select(ends.columns).unionAll(ends)


def frequent_section_words(words: DataFrame, min_count: int = 20) -> DataFrame:
    """Section words occurring at least ``min_count`` times (occurrences, not sections)."""
    keep = count_by(words, ["word"], weight="n").filter(F.col("n") >= min_count).select("word")
    return words.join(small_side(keep), "word", "left_semi")


def _most_frequent(words: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent words (ties by word), as a one-column table."""
    return first_k(count_by(words, ["word"], weight="n"), [F.desc("n"), F.asc("word")], k).select("word")


def cooccurring_words(spark: SparkSession, root: str, word: str | None = None) -> DataFrame:
    """Non-stop words sharing sections with ``word``, by number of shared sections.

    Without a word, the corpus's most frequent non-stop word is used.
    """
    tokens = section_words(spark, root)
    target = (
        spark.createDataFrame([(word,)], "word string") if word is not None else _most_frequent(tokens, 1)
    )
    return pairs_with(tokens, "word", SECTION, target, repeated=False)


def pairwise_section_counts(spark: SparkSession, root: str) -> DataFrame:
    """For every pair of non-stop words, the number of sections holding both."""
    return pairwise_count(section_words(spark, root), "word", SECTION, repeated=False)


def pairwise_phi_words(spark: SparkSession, root: str, min_count: int = 20) -> DataFrame:
    """Phi correlation of section presence for every ordered pair of frequent words."""
    kept = frequent_section_words(section_words(spark, root), min_count)
    return pairwise_phi(kept, "word", SECTION, repeated=False)


def correlated_words(
    spark: SparkSession,
    root: str,
    words: Sequence[str] | None = None,
    k: int = 6,
    min_count: int = 20,
) -> DataFrame:
    """The ``k`` words most correlated with each given word, ties kept.

    Without given words, the four most frequent kept words are used.
    """
    kept = frequent_section_words(section_words(spark, root), min_count)
    given = (
        spark.createDataFrame([(w,) for w in words], "word string")
        if words is not None
        else _most_frequent(kept, 4)
    )
    scored = pairwise_phi(kept, "word", SECTION, items1=given, repeated=False)
    return top_n_per_group(scored.filter(F.col("correlation").isNotNull()), ["item1"], "correlation", k)


def correlation_network(
    spark: SparkSession, root: str, threshold: float = 0.15, min_count: int = 20
) -> DataFrame:
    """Edges between frequent words whose section-presence correlation exceeds ``threshold``.

    With a positive threshold, pairs too different in frequency to reach it are never
    counted. Otherwise pairs that share no section matter only below a threshold of 0.
    """
    kept = frequent_section_words(section_words(spark, root), min_count)
    if 0 < threshold < 1:
        return graph_edges(correlated_pairs(kept, "word", SECTION, threshold, repeated=False), "item1", "item2", "correlation")
    met_only = threshold >= 0
    scored = pairwise_phi(kept, "word", SECTION, met_only=met_only, repeated=False)
    return graph_edges(scored.filter(F.col("correlation") > threshold), "item1", "item2", "correlation")


def correlation_network_vertices(
    spark: SparkSession, root: str, threshold: float = 0.15, min_count: int = 20
) -> DataFrame:
    """The distinct endpoint words of ``correlation_network``, as ``name``."""
    return graph_vertices(correlation_network(spark, root, threshold, min_count))


_SECTION_CTE = """
sw AS (
  SELECT work_id, CAST(floor(linenumber / 10) AS BIGINT) AS section, word FROM words
  WHERE floor(linenumber / 10) > 0 AND word NOT IN (SELECT word FROM stops)
),
pres AS (SELECT DISTINCT work_id, section, word FROM sw)"""

_KEPT_CTE = """
kept AS (SELECT word FROM sw GROUP BY word HAVING count(*) >= 20),
kp AS (SELECT * FROM pres WHERE word IN (SELECT word FROM kept)),
nsec AS (SELECT count(*) AS n FROM (SELECT DISTINCT work_id, section FROM kp)),
a AS (SELECT word, count(*) AS a FROM kp GROUP BY word),
met AS (
  SELECT x.word AS item1, y.word AS item2, count(*) AS c
  FROM kp x JOIN kp y ON x.work_id = y.work_id AND x.section = y.section AND x.word <> y.word
  GROUP BY 1, 2
),
allp AS (
  SELECT x.word AS item1, y.word AS item2, x.a AS a1, y.a AS a2, coalesce(m.c, 0) AS c
  FROM a x JOIN a y ON x.word <> y.word
  LEFT JOIN met m ON m.item1 = x.word AND m.item2 = y.word
),
phi AS (
  SELECT item1, item2,
         CASE WHEN a1 * (n - a1) * a2 * (n - a2) > 0
              THEN (n * c - a1 * a2) / sqrt(CAST(a1 AS DOUBLE) * (n - a1) * a2 * (n - a2)) END AS correlation
  FROM allp, nsec
)"""

PAIRWISE_SECTION_COUNTS_SQL = with_ctes(LINES_CTE, WORDS_CTE, STOPS_CTE, _SECTION_CTE) + """
SELECT x.word AS item1, y.word AS item2, CAST(count(*) AS BIGINT) AS n
FROM pres x JOIN pres y ON x.work_id = y.work_id AND x.section = y.section AND x.word <> y.word
GROUP BY 1, 2
"""

COOCCURRING_WORDS_SQL = with_ctes(LINES_CTE, WORDS_CTE, STOPS_CTE, _SECTION_CTE) + """,
target AS (SELECT word FROM sw GROUP BY word ORDER BY count(*) DESC, word LIMIT 1)
SELECT x.word AS item1, y.word AS item2, CAST(count(*) AS BIGINT) AS n
FROM pres x JOIN pres y ON x.work_id = y.work_id AND x.section = y.section AND x.word <> y.word
WHERE x.word IN (SELECT word FROM target)
GROUP BY 1, 2
"""

PAIRWISE_PHI_SQL = with_ctes(LINES_CTE, WORDS_CTE, STOPS_CTE, _SECTION_CTE, _KEPT_CTE) + """
SELECT item1, item2, correlation FROM phi
"""

CORRELATED_WORDS_SQL = with_ctes(LINES_CTE, WORDS_CTE, STOPS_CTE, _SECTION_CTE, _KEPT_CTE) + """,
given AS (
  SELECT word FROM sw WHERE word IN (SELECT word FROM kept)
  GROUP BY word ORDER BY count(*) DESC, word LIMIT 4
)
SELECT item1, item2, correlation FROM phi
WHERE item1 IN (SELECT word FROM given) AND correlation IS NOT NULL
QUALIFY rank() OVER (PARTITION BY item1 ORDER BY correlation DESC) <= 6
"""

CORRELATION_NETWORK_SQL = with_ctes(LINES_CTE, WORDS_CTE, STOPS_CTE, _SECTION_CTE, _KEPT_CTE) + """
SELECT item1 AS src, item2 AS dst, correlation FROM phi WHERE correlation > 0.15
"""

CORRELATION_NETWORK_VERTICES_SQL = f"""
SELECT DISTINCT unnest([src, dst]) AS name FROM ({CORRELATION_NETWORK_SQL})
"""
