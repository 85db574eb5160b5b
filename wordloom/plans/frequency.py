"""Word frequency, Zipf's law and tf-idf over works and authors.

The work is the document: which words does each work use, how does frequency
fall with rank, and which words distinguish one work (or author) from the
rest?
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.operators.joins import small_side
from wordloom.operators.ranking import dense_index_within, first_k, top_n, top_n_per_group
from wordloom.operators.similarity import most_similar
from wordloom.operators.sketches import approx_distinct, heavy_hitters
from wordloom.operators.tokens import word_tokens
from wordloom.operators.weights import count_by, tf_idf
from wordloom.plans.reference_sql import COUNTS_CTE, LINES_CTE, STOPS_CTE, WORDS_CTE, with_ctes
from wordloom.session import stored
from wordloom.sources import corpus
from wordloom.sources.lexicons import remove_stop_words

# Words that are layout and formula debris rather than vocabulary, removed from
# author tf-idf after scoring.
NOISE_WORDS = ("eq", "co", "rc", "ac", "ak", "bn", "fig", "file", "cg", "cb", "cm")


def work_word_counts(lines: DataFrame) -> DataFrame:
    """``(work_id, word, n)``: occurrences of every word in every work."""
    return count_by(word_tokens(lines, ["work_id"]), ["work_id", "word"])


def book_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """``work_word_counts`` of ``root``'s books, in as many tasks as their lines need.

    Words are counted within each block of lines first, where the lines are.
    """
    in_block = count_by(word_tokens(corpus.distinct_lines(spark, root), ["work_id", "block"]), ["work_id", "block", "word"])
    dealt = in_block.repartition(corpus.tasks_for_lines(spark, root), "work_id", "word")
    return count_by(dealt, ["work_id", "word"], weight="n")


def with_term_frequency(counts: DataFrame) -> DataFrame:
    """Add the work's ``total`` words and ``term_frequency = n / total``.

    Counts are stored, so that they join their totals where they are and not sorted by work.
    """
    counts = stored(counts, "word-counts")
    totals = stored(counts.groupBy("work_id").agg(F.sum("n").cast("bigint").alias("total")), "work-totals")
    return counts.join(small_side(totals), "work_id").withColumn(
        "term_frequency", F.col("n") / F.col("total")
    )


def with_frequency_rank(tf: DataFrame) -> DataFrame:
    """Add ``rank``: position in the work by ``n`` descending, then word (binary).

    rank = (words of the work with a larger n) + (position among words with the
    same n). The first term comes from a small histogram of n per work; the
    second from a bucketed index inside each (work, n) group, so neither the
    largest work nor the huge group of once-used words lands on one task.
    """
    hist = tf.groupBy("work_id", "n").agg(F.count(F.lit(1)).alias("_words_at_n"))
    higher = Window.partitionBy("work_id").orderBy(F.desc("n")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    above = hist.select(
        "work_id", "n", F.coalesce(F.sum("_words_at_n").over(higher), F.lit(0)).alias("_above")
    )
    idx = dense_index_within(tf, ["work_id", "n"], "word", name="_in_n", base=1)
    return idx.join(above, ["work_id", "n"]).withColumn(
        "rank", (F.col("_above") + F.col("_in_n")).cast("bigint")
    ).drop("_above", "_in_n")


def zipf_coefficients(tf: DataFrame, low: int = 10, high: int = 500) -> DataFrame:
    """One-row ``(intercept, slope)`` of log10(term_frequency) on log10(rank), low < rank < high."""
    w = Window.partitionBy("work_id").orderBy(F.desc("n"), F.asc("word"))
    ranked = tf.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") < high)
    mid = ranked.filter(F.col("rank") > low).select(
        F.log10("rank").alias("x"), F.log10("term_frequency").alias("y")
    )
    return mid.agg(
        F.regr_intercept("y", "x").alias("intercept"), F.regr_slope("y", "x").alias("slope")
    )


def term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Each word's count per work beside the work's total words and the word's share."""
    counts = book_word_counts(spark, root)
    return with_term_frequency(counts).select("work_id", "word", "n", "total", "term_frequency")


def zipf_fit(spark: SparkSession, root: str, low: int = 10, high: int = 500) -> DataFrame:
    """One power law of term frequency against rank, fitted over mid ranks of all works."""
    tf = with_term_frequency(book_word_counts(spark, root))
    return zipf_coefficients(tf, low, high)


def zipf_curve(
    spark: SparkSession,
    root: str,
    intercept: float | None = None,
    slope: float | None = None,
) -> DataFrame:
    """Log-log rank and frequency of every word per work beside the power-law line."""
    tf = with_term_frequency(book_word_counts(spark, root))
    if intercept is None or slope is None:
        coef = zipf_coefficients(tf)
        b0 = coef.select("intercept").scalar() if intercept is None else F.lit(intercept)
        b1 = coef.select("slope").scalar() if slope is None else F.lit(slope)
    else:
        b0, b1 = F.lit(intercept), F.lit(slope)
    ranked = with_frequency_rank(tf)
    return ranked.select(
        "work_id",
        "word",
        "rank",
        "term_frequency",
        F.log10("rank").alias("log_rank"),
        F.log10("term_frequency").alias("log_tf"),
        (b0 + b1 * F.log10("rank")).alias("fitted_log_tf"),
    )


def term_frequency_histogram(
    spark: SparkSession, root: str, cap: float = 0.0009, bins: int = 30
) -> DataFrame:
    """Histogram of term frequencies per work below ``cap``, on bins shared by all works."""
    tf = with_term_frequency(book_word_counts(spark, root)).filter(
        F.col("term_frequency") <= cap
    )
    lo = tf.agg(F.min("term_frequency")).scalar()
    width = (F.lit(cap) - lo) / F.lit(bins)
    raw_bin = F.floor(F.try_divide(F.col("term_frequency") - lo, width)) + 1
    b = F.least(F.coalesce(raw_bin, F.lit(1)), F.lit(bins)).cast("int")
    return (
        tf.select("work_id", b.alias("bin"))
        .groupBy("work_id", "bin")
        .agg(F.count(F.lit(1)).alias("words"))
        .select(
            "work_id",
            "bin",
            (lo + (F.col("bin") - 1) * width).alias("lower"),
            (lo + F.col("bin") * width).alias("upper"),
            "words",
        )
    )


def book_tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """``(work_id, word, n, tf, idf, tf_idf)`` with the work as the document."""
    return tf_idf(book_word_counts(spark, root), "work_id", "word")


def tf_idf_by_book(spark: SparkSession, root: str) -> DataFrame:
    """Tf-idf of every word in every work."""
    return book_tf_idf(spark, root)


def top_tf_idf_per_book(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Each work's ``k`` most distinctive words by tf-idf, ties kept."""
    return top_n_per_group(book_tf_idf(spark, root), ["work_id"], "tf_idf", k)


def similar_works(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every work the ``k`` works most similar in distinctive vocabulary, by cosine of tf-idf; ties kept."""
    scored = book_tf_idf(spark, root)
    return most_similar(scored, "work_id", "word", "tf_idf", k).select(
        F.col("document").alias("work_id"), F.col("other").alias("similar_work_id"), "similarity"
    )


def top_tf_idf_overall(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` highest tf-idf (work, word) rows of the corpus, ties kept."""
    return top_n(book_tf_idf(spark, root), "tf_idf", k)


def author_word_counts(
    lines: DataFrame, works: DataFrame, work_ids: Sequence[int] | None = None
) -> DataFrame:
    """``(author, word, n)`` over the chosen works of catalogued, named authors.

    Words are counted per work first and only then joined to the catalog, so
    the join moves one row per distinct (work, word), not one per token.
    """
    if work_ids is not None:
        lines = lines.filter(F.col("work_id").isin(list(work_ids)))
    counts = work_word_counts(lines)
    authors = works.filter(F.col("author").isNotNull()).select("work_id", "author")
    if work_ids is not None:
        authors = authors.filter(F.col("work_id").isin(list(work_ids)))
    return count_by(counts.join(authors, "work_id"), ["author", "word"], weight="n")


def tf_idf_by_author(
    spark: SparkSession, root: str, k: int = 15, work_ids: Sequence[int] | None = None
) -> DataFrame:
    """Each author's ``k`` most distinctive words, ties kept."""
    counts = author_word_counts(corpus.distinct_lines(spark, root), corpus.works(spark, root), work_ids)
    return top_n_per_group(tf_idf(counts, "author", "word"), ["author"], "tf_idf", k)


def tf_idf_without_noise(
    spark: SparkSession,
    root: str,
    noise: Sequence[str] = NOISE_WORDS,
    k: int = 15,
    work_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Author tf-idf with noise words dropped after scoring, then the top ``k`` per author."""
    counts = author_word_counts(corpus.distinct_lines(spark, root), corpus.works(spark, root), work_ids)
    scored = tf_idf(counts, "author", "word")
    listed = spark.createDataFrame([(w,) for w in dict.fromkeys(noise)], "word string")
    # The noise list is a Python list held by the caller, so its size is known.
    kept = scored.join(F.broadcast(listed), "word", "left_anti")
    return top_n_per_group(kept, ["author"], "tf_idf", k).select(
        "author", "word", "n", "tf", "idf", "tf_idf"
    )


def word_cloud_weights(spark: SparkSession, root: str, k: int = 100, min_n: int = 3) -> DataFrame:
    """The ``k`` commonest non-stop words of all works, sized relative to the commonest."""
    tokens = word_tokens(corpus.distinct_lines(spark, root), [])
    kept = remove_stop_words(tokens, corpus.stop_words(spark, root))
    counts = count_by(kept, ["word"]).filter(F.col("n") >= min_n)
    top = first_k(counts, [F.desc("n"), F.asc("word")], k)
    biggest = Window.partitionBy()
    return top.select(
        "rank", "word", "n", (F.col("n") / F.max("n").over(biggest)).alias("weight")
    )


def book_term_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One map from word to count per work (a row of the work-term matrix)."""
    counts = book_word_counts(spark, root)
    return counts.groupBy("work_id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("terms")
    )


TERM_FREQUENCY_SQL = with_ctes(LINES_CTE, WORDS_CTE, COUNTS_CTE) + """
SELECT work_id, word, n, CAST(sum(n) OVER (PARTITION BY work_id) AS BIGINT) AS total,
       n / sum(n) OVER (PARTITION BY work_id) AS term_frequency
FROM counts
"""

_RANKED_CTE = """
tf AS (
  SELECT work_id, word, n, n / sum(n) OVER (PARTITION BY work_id) AS term_frequency,
         row_number() OVER (PARTITION BY work_id ORDER BY n DESC, word) AS rank
  FROM counts
)"""

ZIPF_FIT_SQL = with_ctes(LINES_CTE, WORDS_CTE, COUNTS_CTE, _RANKED_CTE) + """
SELECT regr_intercept(log10(term_frequency), log10(rank)) AS intercept,
       regr_slope(log10(term_frequency), log10(rank)) AS slope
FROM tf WHERE rank > 10 AND rank < 500
"""

ZIPF_CURVE_SQL = with_ctes(LINES_CTE, WORDS_CTE, COUNTS_CTE, _RANKED_CTE) + """,
coef AS (
  SELECT regr_intercept(log10(term_frequency), log10(rank)) AS b0,
         regr_slope(log10(term_frequency), log10(rank)) AS b1
  FROM tf WHERE rank > 10 AND rank < 500
)
SELECT work_id, word, CAST(rank AS BIGINT) AS rank, term_frequency,
       log10(rank) AS log_rank, log10(term_frequency) AS log_tf,
       b0 + b1 * log10(rank) AS fitted_log_tf
FROM tf, coef
"""

TERM_FREQUENCY_HISTOGRAM_SQL = with_ctes(LINES_CTE, WORDS_CTE, COUNTS_CTE) + """,
tf AS (
  SELECT work_id, n / sum(n) OVER (PARTITION BY work_id) AS term_frequency FROM counts
),
capped AS (SELECT * FROM tf WHERE term_frequency <= 0.0009),
lo AS (SELECT min(term_frequency) AS lo, (0.0009 - min(term_frequency)) / 30 AS width FROM capped),
binned AS (
  SELECT work_id, CAST(least(floor((term_frequency - lo) / width) + 1, 30) AS INTEGER) AS bin, lo, width
  FROM capped, lo
)
SELECT work_id, bin, lo + (bin - 1) * width AS lower, lo + bin * width AS upper,
       CAST(count(*) AS BIGINT) AS words
FROM binned GROUP BY work_id, bin, lo, width
"""

_TF_IDF_CTE = """
scored AS (
  SELECT work_id, word, n, n / sum(n) OVER (PARTITION BY work_id) AS tf,
         ln((SELECT count(DISTINCT work_id) FROM counts) /
            count(*) OVER (PARTITION BY word)) AS idf
  FROM counts
)"""

TF_IDF_BY_BOOK_SQL = with_ctes(LINES_CTE, WORDS_CTE, COUNTS_CTE, _TF_IDF_CTE) + """
SELECT work_id, word, n, tf, idf, tf * idf AS tf_idf FROM scored
"""

SIMILAR_WORKS_SQL = with_ctes(LINES_CTE, WORDS_CTE, COUNTS_CTE, _TF_IDF_CTE) + """
, weights AS (SELECT work_id, word, tf * idf AS w FROM scored WHERE tf * idf > 0),
norms AS (SELECT work_id, sqrt(sum(w * w)) AS norm FROM weights GROUP BY work_id),
dots AS (
  SELECT a.work_id, b.work_id AS similar_work_id, sum(a.w * b.w) AS dot
  FROM weights a JOIN weights b ON a.word = b.word AND a.work_id <> b.work_id
  GROUP BY a.work_id, b.work_id
),
pairs AS (
  SELECT d.work_id, d.similar_work_id, dot / (x.norm * y.norm) AS similarity
  FROM dots d JOIN norms x ON d.work_id = x.work_id JOIN norms y ON d.similar_work_id = y.work_id
)
SELECT work_id, similar_work_id, similarity FROM pairs
QUALIFY rank() OVER (PARTITION BY work_id ORDER BY round(similarity, 9) DESC) <= 5
"""

TOP_TF_IDF_PER_BOOK_SQL = with_ctes(LINES_CTE, WORDS_CTE, COUNTS_CTE, _TF_IDF_CTE) + """
SELECT work_id, word, n, tf, idf, tf_idf FROM (
  SELECT *, tf * idf AS tf_idf, rank() OVER (PARTITION BY work_id ORDER BY tf * idf DESC) AS r
  FROM scored
) WHERE r <= 15
"""

TOP_TF_IDF_OVERALL_SQL = with_ctes(LINES_CTE, WORDS_CTE, COUNTS_CTE, _TF_IDF_CTE) + """
SELECT work_id, word, n, tf, idf, tf_idf FROM (
  SELECT *, tf * idf AS tf_idf, rank() OVER (ORDER BY tf * idf DESC) AS r FROM scored
) WHERE r <= 20
"""

_AUTHOR_TF_IDF_CTE = """
acounts AS (
  SELECT w.author, c.word, CAST(sum(c.n) AS BIGINT) AS n
  FROM counts c JOIN works w ON c.work_id = w.work_id
  WHERE w.author IS NOT NULL GROUP BY w.author, c.word
),
ascored AS (
  SELECT author, word, n, n / sum(n) OVER (PARTITION BY author) AS tf,
         ln((SELECT count(DISTINCT author) FROM acounts) /
            count(*) OVER (PARTITION BY word)) AS idf
  FROM acounts
)"""

TF_IDF_BY_AUTHOR_SQL = with_ctes(LINES_CTE, WORDS_CTE, COUNTS_CTE, _AUTHOR_TF_IDF_CTE) + """
SELECT author, word, n, tf, idf, tf_idf FROM (
  SELECT *, tf * idf AS tf_idf, rank() OVER (PARTITION BY author ORDER BY tf * idf DESC) AS r
  FROM ascored
) WHERE r <= 15
"""

TF_IDF_WITHOUT_NOISE_SQL = with_ctes(LINES_CTE, WORDS_CTE, COUNTS_CTE, _AUTHOR_TF_IDF_CTE) + """
SELECT author, word, n, tf, idf, tf_idf FROM (
  SELECT *, tf * idf AS tf_idf, rank() OVER (PARTITION BY author ORDER BY tf * idf DESC) AS r
  FROM ascored
  WHERE word NOT IN ('eq', 'co', 'rc', 'ac', 'ak', 'bn', 'fig', 'file', 'cg', 'cb', 'cm')
) WHERE r <= 15
"""

WORD_CLOUD_WEIGHTS_SQL = with_ctes(LINES_CTE, WORDS_CTE, STOPS_CTE) + """,
wc AS (
  SELECT word, CAST(count(*) AS BIGINT) AS n FROM words
  WHERE word NOT IN (SELECT word FROM stops) GROUP BY word HAVING count(*) >= 3
),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS BIGINT) AS rank, word, n FROM wc
)
SELECT rank, word, n, n / max(n) OVER () AS weight FROM top WHERE rank <= 100
"""


def approx_vocabulary_size(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Words per work and an estimate of distinct words (HyperLogLog++, exact for small works)."""
    tokens = word_tokens(corpus.distinct_lines(spark, root), ["work_id"])
    est = approx_distinct(tokens, "work_id", "word", rsd=rsd)
    return est.select("work_id", F.col("items").alias("words"), F.col("distinct").alias("vocabulary"))


def approx_top_words(spark: SparkSession, root: str, k: int = 100, epsilon: float = 0.001) -> DataFrame:
    """The ``k`` most frequent words with counts overestimated by at most ``epsilon`` of all words."""
    tokens = word_tokens(corpus.distinct_lines(spark, root), [])
    return heavy_hitters(tokens, k, epsilon)

