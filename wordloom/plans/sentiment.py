"""Lexicon sentiment of works: arcs along the text, word counts and chapter ratios.

Lexicons and stop lists have a fixed size, so every join against them is a
broadcast hash join on the token side: tokens are matched where they are
produced and only partial aggregates cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import floor_div, words
from wordloom.operators.joins import small_side
from wordloom.operators.ranking import first_k, top_n_per_group
from wordloom.operators.reshape import pivot_wide
from wordloom.operators.splines import smooth_curves
from wordloom.operators.tokens import sentences, word_tokens
from wordloom.operators.weights import count_by
from wordloom.plans.lines import ANNOTATED_TOKENS_SQL, SENTENCE_TOKENS_SQL
from wordloom.plans.reference_sql import LINES_CTE, WORD_RE, WORDS_CTE, with_ctes
from wordloom.session import stored
from wordloom.sources import corpus
from wordloom.sources.lexicons import (
    LEXICONS,
    emotion_words,
    extend_stop_words,
    polarity_words,
    scored_words,
    split_lexicon,
)

BUCKET_LINES = 80


def load_sentiment_lexicon(spark: SparkSession, root: str, name: str = "scored") -> DataFrame:
    """One named lexicon as clean ``(word, sentiment, score)`` rows; invalid rows are left out."""
    good, _rejects = split_lexicon(corpus.lexicon_words(spark, root), name)
    return good


def sentiment_lexicons(spark: SparkSession, root: str) -> DataFrame:
    """All three lexicons as clean ``(lexicon, word, sentiment, score)`` rows; invalid rows left out."""
    lex = corpus.lexicon_words(spark, root)
    parts = [
        split_lexicon(lex, name)[0].select(F.lit(name).alias("lexicon"), "word", "sentiment", "score")
        for name in LEXICONS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stop_word_list(spark: SparkSession, root: str) -> DataFrame:
    """The stop lists as distinct ``(word, lexicon)`` rows."""
    return corpus.stop_words(spark, root).filter(F.col("word").isNotNull()).select("word", "lexicon").distinct()


def custom_stop_words(
    spark: SparkSession, root: str, words: Sequence[str] = ("miss",), list_name: str = "custom"
) -> DataFrame:
    """The standard stop lists plus caller-given words under their own list name."""
    return extend_stop_words(spark, corpus.stop_words(spark, root), words, list_name)


def bucket_tokens(spark: SparkSession, root: str, width: int = BUCKET_LINES) -> DataFrame:
    """``(work_id, index, word)``: words tagged with their ``width``-line bucket."""
    lines = corpus.book_lines(spark, root)
    return word_tokens(lines, ["work_id", "linenumber"]).select(
        "work_id", floor_div("linenumber", width).alias("index"), "word"
    )


def polarity_arc(tokens: DataFrame, labels: DataFrame) -> DataFrame:
    """``(work_id, index, negative, positive, sentiment)`` from (word, sentiment) labels."""
    matched = tokens.join(labels, "word")
    return (
        matched.groupBy("work_id", "index")
        .agg(
            F.count(F.when(F.col("sentiment") == "negative", 1)).alias("negative"),
            F.count(F.when(F.col("sentiment") == "positive", 1)).alias("positive"),
        )
        .withColumn("sentiment", F.col("positive") - F.col("negative"))
    )


def score_arc(tokens: DataFrame, scores: DataFrame) -> DataFrame:
    """``(work_id, index, sentiment)``: sum of matched word scores per bucket."""
    return (
        tokens.join(scores, "word")
        .groupBy("work_id", "index")
        .agg(F.sum("score").cast("bigint").alias("sentiment"))
    )


def sentiment_arc(spark: SparkSession, root: str, width: int = BUCKET_LINES) -> DataFrame:
    """Positive minus negative polarity words per ``width``-line bucket of each work."""
    tokens = bucket_tokens(spark, root, width)
    labels = polarity_words(corpus.lexicon_words(spark, root))
    return polarity_arc(tokens, labels)


def line_polarity(spark: SparkSession, root: str) -> DataFrame:
    """``(work_id, linenumber, y)``: positive minus negative words of every line, most often 0."""
    lines = stored(corpus.book_lines(spark, root).select("work_id", "linenumber", words("text").alias("words")), "line-words")
    sign = F.when(F.col("sentiment") == "positive", 1).when(F.col("sentiment") == "negative", -1).otherwise(0)
    hits = word_tokens(lines, ["work_id", "linenumber"]).join(polarity_words(corpus.lexicon_words(spark, root)), "word")
    every = lines.select("work_id", "linenumber", F.lit(0).alias("sign"))
    signs = every.unionAll(hits.select("work_id", "linenumber", sign))
    return signs.groupBy("work_id", "linenumber").agg(F.sum("sign").alias("y"))


def smooth_sentiment_arcs(spark: SparkSession, root: str, min_lines: int = 20) -> DataFrame:
    """Each work's emotional arc as one smooth curve over its length: ``(work_id, percent, fitted)``.

    A point is a line's positive minus negative words. Works of fewer than ``min_lines`` lines are left out.
    """
    points = stored(line_polarity(spark, root), "line-polarity")
    lengths = points.groupBy("work_id").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") >= min_lines)
    x = (F.col("linenumber") - 1) / (F.col("lines") - 1)
    placed = points.join(small_side(lengths), "work_id").select("work_id", x.alias("x"), "y")
    return smooth_curves(placed, "work_id").withColumnRenamed("step", "percent")


def scored_sentiment_arc(spark: SparkSession, root: str, width: int = BUCKET_LINES) -> DataFrame:
    """Sum of word scores per ``width``-line bucket of each work."""
    tokens = bucket_tokens(spark, root, width)
    scores = scored_words(corpus.lexicon_words(spark, root))
    return score_arc(tokens, scores).withColumn("method", F.lit("scored"))


def compare_lexicons(spark: SparkSession, root: str, width: int = BUCKET_LINES) -> DataFrame:
    """Each work's arc under the scored, polarity and emotion lexicons, stacked.

    The three lexicons are tagged and joined in one pass over the tokens, so
    the token table is produced once.
    """
    lex = corpus.lexicon_words(spark, root)
    scored = scored_words(lex).select(
        "word", F.lit("scored").alias("method"), F.lit(None).cast("string").alias("sentiment"), "score"
    )
    polar = polarity_words(lex).select(
        "word", F.lit("polarity").alias("method"), "sentiment", F.lit(None).cast("int").alias("score")
    )
    emo = emotion_words(lex, ["positive", "negative"]).select(
        "word", F.lit("emotion").alias("method"), "sentiment", F.lit(None).cast("int").alias("score")
    )
    entries = small_side(scored.unionByName(polar).unionByName(emo))
    matched = bucket_tokens(spark, root, width).join(entries, "word")
    is_scored = F.col("method") == "scored"
    neg = F.count(F.when(F.col("sentiment") == "negative", 1))
    pos = F.count(F.when(F.col("sentiment") == "positive", 1))
    return (
        matched.groupBy("work_id", "index", "method")
        .agg(neg.alias("_neg"), pos.alias("_pos"), F.sum("score").cast("bigint").alias("_score"))
        .select(
            "work_id",
            "index",
            "method",
            F.when(~is_scored, F.col("_neg")).alias("negative"),
            F.when(~is_scored, F.col("_pos")).alias("positive"),
            F.when(is_scored, F.col("_score"))
            .otherwise(F.col("_pos") - F.col("_neg"))
            .alias("sentiment"),
        )
    )


def emotion_word_counts(spark: SparkSession, root: str, label: str = "joy") -> DataFrame:
    """Occurrences per work of the words carrying one emotion label."""
    words = emotion_words(corpus.lexicon_words(spark, root), [label]).select("word").distinct()
    tokens = word_tokens(corpus.distinct_lines(spark, root), ["work_id"])
    return count_by(tokens.join(small_side(words), "word", "left_semi"), ["work_id", "word"])


def polarity_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(word, sentiment, n)``: corpus-wide occurrences of every polarity word.

    Words are counted first and labelled after, so the join sees one row per
    distinct word.
    """
    tokens = word_tokens(corpus.distinct_lines(spark, root), [])
    labels = polarity_words(corpus.lexicon_words(spark, root))
    counts = count_by(tokens.join(labels.select("word").distinct(), "word", "left_semi"), ["word"])
    return counts.join(labels, "word").select("word", "sentiment", "n")


def sentiment_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each polarity-lexicon word over all works, with its label."""
    return polarity_word_counts(spark, root)


def top_sentiment_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` commonest words of each polarity label, ties kept."""
    return top_n_per_group(polarity_word_counts(spark, root), ["sentiment"], "n", k)


def sentiment_cross_tab(spark: SparkSession, root: str) -> DataFrame:
    """Word-by-label count matrix of polarity words (one row per word)."""
    counts = polarity_word_counts(spark, root)
    wide = pivot_wide(counts, ["word"], "sentiment", "n", ["negative", "positive"], fill=0)
    return wide.select(
        "word", F.col("negative").cast("bigint"), F.col("positive").cast("bigint")
    )


def comparison_cloud_weights(
    spark: SparkSession, root: str, k: int = 100, labels: Sequence[str] = ("negative", "positive")
) -> DataFrame:
    """The ``k`` words most characteristic of one polarity label relative to the others.

    Each label's column is divided by its total; a word's remainder for a label
    is its rate minus the mean of its rates over all labels. The word goes to
    the label with the largest remainder (ties to the first label in order).
    """
    labels = sorted(labels)
    counts = polarity_word_counts(spark, root).filter(F.col("sentiment").isin(labels))
    totals = {lab: counts.filter(F.col("sentiment") == lab).agg(F.sum("n")).scalar() for lab in labels}
    wide = counts.groupBy("word").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("sentiment") == lab, F.col("n"))), F.lit(0)).alias(lab)
            for lab in labels
        ]
    )
    rates = [(F.col(lab) / totals[lab]).alias(f"_r{i}") for i, lab in enumerate(labels)]
    x = wide.select("word", *rates)
    mean = sum(F.col(f"_r{i}") for i in range(len(labels))) / F.lit(len(labels))
    rems = [(F.col(f"_r{i}") - mean) for i in range(len(labels))]
    best = F.greatest(*rems)
    # The first label (in sorted order) whose remainder equals the best one.
    choice = F.lit(None).cast("string")
    for lab, rem in reversed(list(zip(labels, rems))):
        choice = F.when(rem == best, F.lit(lab)).otherwise(choice)
    scored = x.select("word", choice.alias("sentiment"), best.alias("weight"))
    return first_k(scored, [F.desc("weight"), F.asc("word")], k).select(
        "rank", "word", "sentiment", "weight"
    )


def sentence_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Positive minus negative polarity words of every sentence that has any."""
    found = sentences(corpus.book_lines(spark, root, sentence_open=True), "work_id")
    labels = polarity_words(corpus.lexicon_words(spark, root)).filter(F.col("sentiment").isNotNull())
    matched = found.select("*", F.explode(words("sentence")).alias("word")).join(
        labels.withColumnRenamed("sentiment", "label"), "word"
    )
    # The sentences already lie by work and number, so this needs no further exchange.
    return (
        matched.groupBy("work_id", "sentence_no", "sentence")
        .agg(
            F.count(F.when(F.col("label") == "negative", 1)).alias("negative"),
            F.count(F.when(F.col("label") == "positive", 1)).alias("positive"),
        )
        .withColumn("sentiment", F.col("positive") - F.col("negative"))
    )


def chapter_word_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each chapter's words that carry each emotion label, labels without a match included.

    Words are counted per chapter and set of labels in one pass over the text;
    a chapter has at most as many such counts as the lexicon has label sets.
    """
    emotion = emotion_words(corpus.lexicon_words(spark, root)).filter(F.col("sentiment").isNotNull())
    every = emotion.agg(F.collect_set("sentiment")).scalar()
    sets = small_side(emotion.groupBy("word").agg(F.sort_array(F.collect_set("sentiment")).alias("labels")))
    lines = corpus.book_lines(spark, root, chapters=True).filter(F.col("chapter") > 0)
    counts = count_by(word_tokens(lines, ["work_id", "chapter"]).join(sets, "word", "left"), ["work_id", "chapter", "labels"])
    chapters = counts.groupBy("work_id", "chapter").agg(
        F.sum("n").alias("words"), F.collect_list(F.struct("labels", "n")).alias("_sets")
    )
    carried = F.filter("_sets", lambda s: F.array_contains(s.labels, F.col("sentiment")))
    return (
        chapters.withColumn("sentiment", F.explode(every))
        .withColumn("n", F.aggregate(carried, F.lit(0).cast("bigint"), lambda total, s: total + s.n))
        .select("work_id", "chapter", "sentiment", "n", "words", (F.col("n") / F.col("words")).alias("share"))
    )


def most_negative_chapter(spark: SparkSession, root: str) -> DataFrame:
    """Each work's chapter(s) with the highest share of negative words, ties kept."""
    lines = corpus.book_lines(spark, root, chapters=True)
    tokens = word_tokens(lines.filter(F.col("chapter") > 0), ["work_id", "chapter"])
    negatives = small_side(
        polarity_words(corpus.lexicon_words(spark, root))
        .filter(F.col("sentiment") == "negative")
        .select("word")
        .distinct()
        .withColumn("_neg", F.lit(1))
    )
    flagged = tokens.join(negatives, "word", "left")
    per_chapter = (
        flagged.groupBy("work_id", "chapter")
        .agg(F.count("_neg").alias("negativewords"), F.count(F.lit(1)).alias("words"))
        .filter(F.col("negativewords") > 0)
        .withColumn("ratio", F.col("negativewords") / F.col("words"))
    )
    return top_n_per_group(per_chapter, ["work_id"], "ratio", 1)


_POLARITY_CTE = """
polarity AS (SELECT DISTINCT word, sentiment FROM lexicon_words WHERE lexicon = 'polarity'),
scored_lex AS (SELECT DISTINCT word, score FROM lexicon_words WHERE lexicon = 'scored')"""

_BUCKET_CTE = """
bucketed AS (SELECT work_id, CAST(floor(linenumber / 80) AS BIGINT) AS index, word FROM words)"""

SENTIMENT_ARC_SQL = with_ctes(LINES_CTE, WORDS_CTE, _POLARITY_CTE, _BUCKET_CTE) + """
SELECT work_id, index,
       CAST(count(*) FILTER (WHERE sentiment = 'negative') AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE sentiment = 'positive') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE sentiment = 'positive') - count(*) FILTER (WHERE sentiment = 'negative') AS BIGINT) AS sentiment
FROM bucketed JOIN polarity USING (word)
GROUP BY work_id, index
"""

SCORED_SENTIMENT_ARC_SQL = with_ctes(LINES_CTE, WORDS_CTE, _POLARITY_CTE, _BUCKET_CTE) + """
SELECT work_id, index, CAST(sum(score) AS BIGINT) AS sentiment, 'scored' AS method
FROM bucketed JOIN scored_lex USING (word)
GROUP BY work_id, index
"""

COMPARE_LEXICONS_SQL = with_ctes(LINES_CTE, WORDS_CTE, _POLARITY_CTE, _BUCKET_CTE) + """,
emotion AS (
  SELECT DISTINCT word, sentiment FROM lexicon_words
  WHERE lexicon = 'emotion' AND sentiment IN ('positive', 'negative')
),
labelled AS (
  SELECT work_id, index, 'polarity' AS method, sentiment FROM bucketed JOIN polarity USING (word)
  UNION ALL
  SELECT work_id, index, 'emotion' AS method, sentiment FROM bucketed JOIN emotion USING (word)
)
SELECT work_id, index, 'scored' AS method, CAST(NULL AS BIGINT) AS negative,
       CAST(NULL AS BIGINT) AS positive, CAST(sum(score) AS BIGINT) AS sentiment
FROM bucketed JOIN scored_lex USING (word) GROUP BY work_id, index
UNION ALL
SELECT work_id, index, method,
       CAST(count(*) FILTER (WHERE sentiment = 'negative') AS BIGINT),
       CAST(count(*) FILTER (WHERE sentiment = 'positive') AS BIGINT),
       CAST(count(*) FILTER (WHERE sentiment = 'positive') - count(*) FILTER (WHERE sentiment = 'negative') AS BIGINT)
FROM labelled GROUP BY work_id, index, method
"""

EMOTION_WORD_COUNTS_SQL = with_ctes(LINES_CTE, WORDS_CTE) + """
SELECT work_id, word, CAST(count(*) AS BIGINT) AS n FROM words
WHERE word IN (SELECT word FROM lexicon_words WHERE lexicon = 'emotion' AND sentiment = 'joy')
GROUP BY work_id, word
"""

_WORD_COUNTS_CTE = """
wc AS (
  SELECT p.word, p.sentiment, CAST(count(*) AS BIGINT) AS n
  FROM words JOIN polarity p USING (word) GROUP BY p.word, p.sentiment
)"""

SENTIMENT_WORD_COUNTS_SQL = with_ctes(LINES_CTE, WORDS_CTE, _POLARITY_CTE, _WORD_COUNTS_CTE) + """
SELECT word, sentiment, n FROM wc
"""

TOP_SENTIMENT_WORDS_SQL = with_ctes(LINES_CTE, WORDS_CTE, _POLARITY_CTE, _WORD_COUNTS_CTE) + """
SELECT word, sentiment, n FROM wc
QUALIFY rank() OVER (PARTITION BY sentiment ORDER BY n DESC) <= 10
"""

SENTIMENT_CROSS_TAB_SQL = with_ctes(LINES_CTE, WORDS_CTE, _POLARITY_CTE, _WORD_COUNTS_CTE) + """
SELECT word,
       CAST(coalesce(sum(n) FILTER (WHERE sentiment = 'negative'), 0) AS BIGINT) AS negative,
       CAST(coalesce(sum(n) FILTER (WHERE sentiment = 'positive'), 0) AS BIGINT) AS positive
FROM wc GROUP BY word
"""

COMPARISON_CLOUD_WEIGHTS_SQL = with_ctes(LINES_CTE, WORDS_CTE, _POLARITY_CTE, _WORD_COUNTS_CTE) + """,
wide AS (
  SELECT word,
         coalesce(sum(n) FILTER (WHERE sentiment = 'negative'), 0) AS neg,
         coalesce(sum(n) FILTER (WHERE sentiment = 'positive'), 0) AS pos
  FROM wc GROUP BY word
),
rates AS (
  SELECT word, neg / (SELECT sum(neg) FROM wide) AS rn, pos / (SELECT sum(pos) FROM wide) AS rp FROM wide
),
rem AS (
  SELECT word, rn - (rn + rp) / 2 AS en, rp - (rn + rp) / 2 AS ep FROM rates
),
pick AS (
  SELECT word, CASE WHEN en >= ep THEN 'negative' ELSE 'positive' END AS sentiment,
         greatest(en, ep) AS weight FROM rem
)
SELECT CAST(row_number() OVER (ORDER BY weight DESC, word) AS BIGINT) AS rank, word, sentiment, weight
FROM pick QUALIFY rank <= 100
"""

MOST_NEGATIVE_CHAPTER_SQL = with_ctes(LINES_CTE) + """,
chaptered AS (
  SELECT *, CAST(sum(CASE WHEN regexp_matches(text, '^chapter [\\divxlc]', 'i') THEN 1 ELSE 0 END)
           OVER (PARTITION BY work_id ORDER BY linenumber ROWS UNBOUNDED PRECEDING) AS BIGINT) AS chapter
  FROM lines
),
cw AS (
  SELECT work_id, chapter, unnest(regexp_extract_all(lower(text), '""" + WORD_RE + """')) AS word
  FROM chaptered WHERE text IS NOT NULL AND chapter > 0
),
neg AS (SELECT DISTINCT word FROM lexicon_words WHERE lexicon = 'polarity' AND sentiment = 'negative'),
per AS (
  SELECT work_id, chapter,
         CAST(count(*) FILTER (WHERE word IN (SELECT word FROM neg)) AS BIGINT) AS negativewords,
         CAST(count(*) AS BIGINT) AS words
  FROM cw GROUP BY work_id, chapter
)
SELECT work_id, chapter, negativewords, words, negativewords / words AS ratio
FROM per WHERE negativewords > 0
QUALIFY rank() OVER (PARTITION BY work_id ORDER BY negativewords / words DESC) <= 1
"""

LOAD_SENTIMENT_LEXICON_SQL = """
SELECT DISTINCT word, CAST(NULL AS VARCHAR) AS sentiment, score
FROM lexicon_words WHERE lexicon = 'scored' AND score BETWEEN -5 AND 5 AND word IS NOT NULL
"""

CUSTOM_STOP_WORDS_SQL = """
SELECT word, lexicon FROM stop_words UNION ALL SELECT 'miss', 'custom'
"""

SENTIMENT_LEXICONS_SQL = """
SELECT DISTINCT 'scored' AS lexicon, word, CAST(NULL AS VARCHAR) AS sentiment, score
FROM lexicon_words WHERE lexicon = 'scored' AND score BETWEEN -5 AND 5 AND word IS NOT NULL
UNION ALL
SELECT DISTINCT 'polarity', word, sentiment, CAST(NULL AS INTEGER)
FROM lexicon_words WHERE lexicon = 'polarity' AND sentiment IS NOT NULL AND word IS NOT NULL
UNION ALL
SELECT DISTINCT 'emotion', word, sentiment, CAST(NULL AS INTEGER)
FROM lexicon_words WHERE lexicon = 'emotion' AND sentiment IS NOT NULL AND word IS NOT NULL
"""

STOP_WORD_LIST_SQL = """
SELECT DISTINCT word, lexicon FROM stop_words WHERE word IS NOT NULL
"""

SENTENCE_SENTIMENT_SQL = f"""
WITH sentences AS ({SENTENCE_TOKENS_SQL}),
w AS (SELECT work_id, sentence_no, sentence, unnest(regexp_extract_all(sentence, '{WORD_RE}')) AS word FROM sentences),
pol AS (SELECT DISTINCT word, sentiment FROM lexicon_words WHERE lexicon = 'polarity' AND sentiment IS NOT NULL)
SELECT work_id, sentence_no, sentence, count(*) FILTER (sentiment = 'negative') AS negative,
       count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'positive') - count(*) FILTER (sentiment = 'negative') AS sentiment
FROM w JOIN pol USING (word) GROUP BY work_id, sentence_no, sentence
"""

CHAPTER_WORD_SHARE_SQL = f"""
WITH w AS (SELECT work_id, chapter, word FROM ({ANNOTATED_TOKENS_SQL}) WHERE chapter > 0),
emo AS (SELECT DISTINCT word, sentiment FROM lexicon_words WHERE lexicon = 'emotion' AND sentiment IS NOT NULL),
totals AS (SELECT work_id, chapter, count(*) AS words FROM w GROUP BY 1, 2),
found AS (SELECT work_id, chapter, sentiment, count(*) AS n FROM w JOIN emo USING (word) GROUP BY 1, 2, 3)
SELECT work_id, chapter, sentiment, coalesce(n, 0) AS n, words, coalesce(n, 0) / words AS share
FROM totals CROSS JOIN (SELECT DISTINCT sentiment FROM emo) LEFT JOIN found USING (work_id, chapter, sentiment)
"""
