"""Bigrams and trigrams: counts, negation, tf-idf and word graphs.

N-grams are formed over each work's whole word sequence (crossing line ends,
never works) before any stop word is removed, so removing stop words never
invents neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import has_digit
from wordloom.operators.graph import connected_components, graph_edges, graph_vertices
from wordloom.operators.ranking import first_k
from wordloom.operators.tokens import text_ngrams
from wordloom.operators.weights import count_by, tf_idf
from wordloom.plans.lines import work_ngrams
from wordloom.plans.reference_sql import (
    BIGRAMS_CTE,
    CLEAN_BIGRAMS_CTE,
    LINES_CTE,
    SEQ_CTE,
    STOPS_CTE,
    WORDS_CTE,
    with_ctes,
)
from wordloom.sources import corpus
from wordloom.sources.lexicons import polarity_words, scored_words, stop_word_set

NEGATORS = ("not", "no", "never", "without")


def _ngrams(spark: SparkSession, root: str, n: int, work_ids: Sequence[int] | None = None) -> DataFrame:
    lines = corpus.book_lines(spark, root, word_offsets=True)
    if work_ids is not None:
        lines = lines.filter(F.col("work_id").isin(list(work_ids)))
    return work_ngrams(lines, n)


def drop_stop_ngrams(ngrams: DataFrame, stop_words: DataFrame, n: int) -> DataFrame:
    """Drop n-grams with a stop word in any position (one broadcast anti join per position)."""
    stops = stop_word_set(stop_words)
    for i in range(1, n + 1):
        ngrams = ngrams.join(stops.withColumnRenamed("word", f"word{i}"), f"word{i}", "left_anti")
    return ngrams


def clean_bigrams(spark: SparkSession, root: str, work_ids: Sequence[int] | None = None) -> DataFrame:
    """``(work_id, position, word1, word2)`` with no stop word in either position."""
    return drop_stop_ngrams(_ngrams(spark, root, 2, work_ids), corpus.stop_words(spark, root), 2)


def count_bigrams(spark: SparkSession, root: str) -> DataFrame:
    """Stop-filtered bigram counts over all works: ``(word1, word2, n)``."""
    return count_by(clean_bigrams(spark, root), ["word1", "word2"])


def count_text_bigrams(texts: DataFrame, stop_words: DataFrame, text: str = "text") -> DataFrame:
    """Stop-filtered bigram counts of any table with a text column, bigrams never crossing rows."""
    return count_by(drop_stop_ngrams(text_ngrams(texts, 2, text=text), stop_words, 2), ["word1", "word2"])


def bigram_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every bigram over all works, stop words included: ``(bigram, n)``."""
    grams = _ngrams(spark, root, 2)
    return count_by(grams.select(F.concat_ws(" ", "word1", "word2").alias("bigram")), ["bigram"])


def trigram_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trigrams with no stop word in any position: ``(word1, word2, word3, n)``."""
    grams = drop_stop_ngrams(_ngrams(spark, root, 3), corpus.stop_words(spark, root), 3)
    return count_by(grams, ["word1", "word2", "word3"])


def words_before(spark: SparkSession, root: str, target: str = "street") -> DataFrame:
    """Per work, the words before ``target`` in stop-filtered bigrams."""
    grams = clean_bigrams(spark, root).filter(F.col("word2") == target)
    return count_by(grams, ["work_id", "word1"])


def bigram_tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """Tf-idf of stop-filtered bigrams with the work as the document."""
    grams = clean_bigrams(spark, root).select(
        "work_id", F.concat_ws(" ", "word1", "word2").alias("bigram")
    )
    return tf_idf(count_by(grams, ["work_id", "bigram"]), "work_id", "bigram")


def words_after(spark: SparkSession, root: str, first: str = "not") -> DataFrame:
    """Words following ``first`` in unfiltered bigrams over all works."""
    grams = _ngrams(spark, root, 2).filter(F.col("word1") == first)
    return count_by(grams, ["word1", "word2"])


def negation_contribution(
    spark: SparkSession, root: str, first: str = "not", k: int = 20
) -> DataFrame:
    """The ``k`` scored words after ``first`` contributing most to sentiment in absolute terms."""
    grams = _ngrams(spark, root, 2).filter(F.col("word1") == first)
    scores = scored_words(corpus.lexicon_words(spark, root)).withColumnRenamed("word", "word2")
    counted = count_by(grams.join(scores, "word2"), ["word2", "score"])
    contrib = counted.withColumn("contribution", (F.col("n") * F.col("score")).cast("bigint"))
    top = first_k(
        contrib, [F.desc(F.abs("contribution")), F.asc("word2"), F.asc("score")], k
    )
    return top.select("rank", "word2", "score", "n", "contribution")


def negated_words(
    spark: SparkSession, root: str, negators: Sequence[str] = NEGATORS
) -> DataFrame:
    """Scored words following any negating word, with counts."""
    grams = _ngrams(spark, root, 2).filter(F.col("word1").isin(list(negators)))
    scores = scored_words(corpus.lexicon_words(spark, root)).withColumnRenamed("word", "word2")
    return count_by(grams.join(scores, "word2"), ["word1", "word2", "score"])


def bigram_sentiment_shift(
    spark: SparkSession, root: str, negators: Sequence[str] = NEGATORS
) -> DataFrame:
    """Per work, polarity words right after a negating word and the net polarity they lend with the sign flipped."""
    grams = _ngrams(spark, root, 2).filter(F.col("word1").isin(list(negators)))
    labels = polarity_words(corpus.lexicon_words(spark, root)).withColumnRenamed("word", "word2")
    return (
        grams.join(labels.filter(F.col("sentiment").isNotNull()), "word2")
        .groupBy("work_id")
        .agg(
            F.count(F.when(F.col("sentiment") == "positive", 1)).alias("positive"),
            F.count(F.when(F.col("sentiment") == "negative", 1)).alias("negative"),
        )
        .withColumn("shift", F.col("negative") - F.col("positive"))
    )


def bigram_graph(
    spark: SparkSession,
    root: str,
    threshold: int = 20,
    work_ids: Sequence[int] | None = None,
    drop_digits: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Edges ``(src, dst, n)`` of stop-filtered bigrams above ``threshold``, and their vertices."""
    counts = count_by(clean_bigrams(spark, root, work_ids), ["word1", "word2"]).filter(
        F.col("n") > threshold
    )
    if drop_digits:
        counts = counts.filter(~has_digit("word1") & ~has_digit("word2"))
    edges = graph_edges(counts, "word1", "word2", "n")
    return edges, graph_vertices(edges)


def bigram_network(spark: SparkSession, root: str, threshold: int = 20) -> DataFrame:
    """Directed word graph of stop-filtered bigrams seen more than ``threshold`` times."""
    edges, _vertices = bigram_graph(spark, root, threshold)
    return edges


def bigram_network_vertices(spark: SparkSession, root: str, threshold: int = 20) -> DataFrame:
    """The vertex table of ``bigram_network``."""
    return bigram_graph(spark, root, threshold)[1]


def clean_bigram_network(
    spark: SparkSession, root: str, threshold: int = 40, work_ids: Sequence[int] | None = None
) -> DataFrame:
    """Bigram graph of chosen works above ``threshold`` with no digit in either word."""
    edges, _vertices = bigram_graph(spark, root, threshold, work_ids, drop_digits=True)
    return edges


def bigram_word_components(spark: SparkSession, root: str, threshold: int = 20) -> DataFrame:
    """Words of the bigram graph grouped into connected clusters: ``(word, component, size)``."""
    edges, _vertices = bigram_graph(spark, root, threshold)
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("vertex").alias("word"), "component", "size"
    )


_BASE = (LINES_CTE, WORDS_CTE, SEQ_CTE, BIGRAMS_CTE, STOPS_CTE, CLEAN_BIGRAMS_CTE)

COUNT_BIGRAMS_SQL = with_ctes(*_BASE) + """
SELECT word1, word2, CAST(count(*) AS BIGINT) AS n FROM clean_bigrams GROUP BY word1, word2
"""

BIGRAM_COUNTS_SQL = with_ctes(*_BASE) + """
SELECT word1 || ' ' || word2 AS bigram, CAST(count(*) AS BIGINT) AS n FROM bigrams GROUP BY 1
"""

TRIGRAM_COUNTS_SQL = with_ctes(LINES_CTE, WORDS_CTE, SEQ_CTE, STOPS_CTE) + """,
tri AS (
  SELECT word AS word1, lead(word, 1) OVER w AS word2, lead(word, 2) OVER w AS word3
  FROM seq WINDOW w AS (PARTITION BY work_id ORDER BY seq)
)
SELECT word1, word2, word3, CAST(count(*) AS BIGINT) AS n FROM tri
WHERE word3 IS NOT NULL AND word1 NOT IN (SELECT word FROM stops)
  AND word2 NOT IN (SELECT word FROM stops) AND word3 NOT IN (SELECT word FROM stops)
GROUP BY word1, word2, word3
"""

WORDS_BEFORE_SQL = with_ctes(*_BASE) + """
SELECT work_id, word1, CAST(count(*) AS BIGINT) AS n FROM clean_bigrams
WHERE word2 = 'street' GROUP BY work_id, word1
"""

BIGRAM_TF_IDF_SQL = with_ctes(*_BASE) + """,
bc AS (
  SELECT work_id, word1 || ' ' || word2 AS bigram, CAST(count(*) AS BIGINT) AS n
  FROM clean_bigrams GROUP BY 1, 2
),
s AS (
  SELECT work_id, bigram, n, n / sum(n) OVER (PARTITION BY work_id) AS tf,
         ln((SELECT count(DISTINCT work_id) FROM bc) / count(*) OVER (PARTITION BY bigram)) AS idf
  FROM bc
)
SELECT work_id, bigram, n, tf, idf, tf * idf AS tf_idf FROM s
"""

WORDS_AFTER_SQL = with_ctes(*_BASE) + """
SELECT word1, word2, CAST(count(*) AS BIGINT) AS n FROM bigrams WHERE word1 = 'not' GROUP BY 1, 2
"""

_SCORED_CTE = """
scored_lex AS (SELECT DISTINCT word, score FROM lexicon_words WHERE lexicon = 'scored')"""

NEGATION_CONTRIBUTION_SQL = with_ctes(*_BASE, _SCORED_CTE) + """,
c AS (
  SELECT word2, score, CAST(count(*) AS BIGINT) AS n, CAST(count(*) * score AS BIGINT) AS contribution
  FROM bigrams JOIN scored_lex ON word2 = word WHERE word1 = 'not' GROUP BY word2, score
)
SELECT CAST(row_number() OVER (ORDER BY abs(contribution) DESC, word2, score) AS BIGINT) AS rank,
       word2, score, n, contribution
FROM c QUALIFY rank <= 20
"""

NEGATED_WORDS_SQL = with_ctes(*_BASE, _SCORED_CTE) + """
SELECT word1, word2, score, CAST(count(*) AS BIGINT) AS n
FROM bigrams JOIN scored_lex ON word2 = word
WHERE word1 IN ('not', 'no', 'never', 'without') GROUP BY word1, word2, score
"""

BIGRAM_NETWORK_SQL = with_ctes(*_BASE) + """
SELECT word1 AS src, word2 AS dst, CAST(count(*) AS BIGINT) AS n FROM clean_bigrams
GROUP BY 1, 2 HAVING count(*) > 20
"""

CLEAN_BIGRAM_NETWORK_SQL = with_ctes(*_BASE) + """
SELECT word1 AS src, word2 AS dst, CAST(count(*) AS BIGINT) AS n FROM clean_bigrams
WHERE NOT regexp_matches(word1, '\\p{Nd}') AND NOT regexp_matches(word2, '\\p{Nd}')
GROUP BY 1, 2 HAVING count(*) > 40
"""

BIGRAM_WORD_COMPONENTS_SQL = with_ctes(*_BASE).replace("WITH ", "WITH RECURSIVE ", 1) + """,
edges AS (
  SELECT word1 AS src, word2 AS dst FROM clean_bigrams GROUP BY 1, 2 HAVING count(*) > 20
),
und AS (SELECT src AS u, dst AS v FROM edges UNION SELECT dst, src FROM edges),
verts AS (SELECT src AS w FROM edges UNION SELECT dst FROM edges),
reach(word, other) AS (
  SELECT w, w FROM verts
  UNION
  SELECT r.word, und.v FROM reach r JOIN und ON r.other = und.u
),
comp AS (SELECT word, min(other) AS component FROM reach GROUP BY word)
SELECT word, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size FROM comp
"""

BIGRAM_NETWORK_VERTICES_SQL = f"""
SELECT DISTINCT unnest([src, dst]) AS name FROM ({BIGRAM_NETWORK_SQL})
"""

BIGRAM_SENTIMENT_SHIFT_SQL = with_ctes(*_BASE) + """,
pol AS (SELECT DISTINCT word, sentiment FROM lexicon_words WHERE lexicon = 'polarity' AND sentiment IS NOT NULL)
SELECT work_id, count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'negative') AS negative,
       count(*) FILTER (sentiment = 'negative') - count(*) FILTER (sentiment = 'positive') AS shift
FROM bigrams JOIN pol ON word2 = word
WHERE word1 IN ('not', 'no', 'never', 'without') GROUP BY work_id
"""
