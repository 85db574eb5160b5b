"""Document-term matrices of news and speeches: loading, shape, vocabulary, sentiment, trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import matrix as mx
from wordloom.operators.ranking import levels_by_value, top_n_per_group
from wordloom.operators.trends import loess, loess_band, share_slopes, yearly_shares
from wordloom.operators.weights import tf_idf
from wordloom.session import scratch_path
from wordloom.sources import corpus
from wordloom.sources.lexicons import polarity_words
from wordloom.sources.tables import NEWS_COUNTS_SCHEMA, SPEECH_COUNTS_SCHEMA

TREND_TERMS = ("god", "america", "foreign", "union", "constitution", "freedom")


def load_cells_to(
    spark: SparkSession, source_path: str, schema, cells_path: str, quarantine_path: str
) -> DataFrame:
    """Read count rows with a declared schema, write clean cells and rejects, return the cells.

    Both outputs are replaced as a whole, so a rerun never duplicates a cell.
    """
    raw = spark.read.schema(schema).parquet(source_path)
    good, bad = mx.split_cells(raw)
    bad.write.mode("overwrite").parquet(quarantine_path)
    good.write.mode("overwrite").parquet(cells_path)
    return spark.read.parquet(cells_path)


def news_matrix_rows(spark: SparkSession, root: str) -> DataFrame:
    """Load news count rows into a clean table of non-zero cells (written under the checkpoint root)."""
    out = scratch_path(spark, "news_cells")
    return load_cells_to(
        spark, f"{root}/news_counts.parquet", NEWS_COUNTS_SCHEMA, f"{out}/cells", f"{out}/quarantine"
    ).select("document", "term", "count")


def speech_matrix_rows(spark: SparkSession, root: str) -> DataFrame:
    """Load speech count rows into a clean table of non-zero cells (written under the checkpoint root)."""
    out = scratch_path(spark, "speech_cells")
    return load_cells_to(
        spark, f"{root}/speech_counts.parquet", SPEECH_COUNTS_SCHEMA, f"{out}/cells", f"{out}/quarantine"
    ).select("document", "term", "count")


def matrix_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Terms of the news matrix with their 0-based column index in binary order."""
    return mx.vocabulary(corpus.news_cells(spark, root)).select("term", "term_index")


def vocabulary_tail(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """The last ``k`` terms of the news vocabulary in column order."""
    return mx.vocabulary_tail(corpus.news_cells(spark, root), k)


def sparse_document_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One sparse count vector per news document over the matrix vocabulary."""
    return mx.sparse_rows(corpus.news_cells(spark, root))


def document_term_map(spark: SparkSession, root: str) -> DataFrame:
    """One map from term to count per news document."""
    return mx.term_maps(corpus.news_cells(spark, root))


def matrix_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """The news matrix in both of its stored forms turned back into ``(form, document, term, count)`` rows."""
    cells = corpus.news_cells(spark, root)
    maps = mx.map_cells(mx.term_maps(cells))
    vectors = mx.vector_cells(mx.sparse_rows(cells), mx.vocabulary(cells))
    return maps.select(F.lit("map").alias("form"), "*").unionByName(vectors.select(F.lit("vector").alias("form"), "*"))


def matrix_shape(spark: SparkSession, root: str) -> DataFrame:
    """Documents, terms, non-zero cells and sparsity of the news matrix."""
    return mx.shape(corpus.news_cells(spark, root))


def signed_polarity_totals(spark: SparkSession, root: str, min_n: int = 200) -> DataFrame:
    """``(sentiment, term, n)``: corpus totals of polarity terms, negated for negative ones.

    Cells are summed per term before the (broadcast) lexicon join, so the join
    sees one row per distinct term.
    """
    per_term = corpus.news_cells(spark, root).groupBy("term").agg(F.sum("count").alias("n"))
    labels = polarity_words(corpus.lexicon_words(spark, root)).withColumnRenamed("word", "term")
    kept = per_term.join(labels, "term").filter(F.col("n") >= min_n)
    return kept.select(
        "sentiment",
        "term",
        F.when(F.col("sentiment") == "negative", -F.col("n")).otherwise(F.col("n")).cast("bigint").alias("n"),
    )


def matrix_sentiment(spark: SparkSession, root: str, min_n: int = 200) -> DataFrame:
    """Signed totals of polarity terms counted at least ``min_n`` times in the news matrix."""
    return signed_polarity_totals(spark, root, min_n)


def matrix_sentiment_levels(spark: SparkSession, root: str, min_n: int = 200) -> DataFrame:
    """The signed totals with a display order of terms by their mean signed total."""
    totals = signed_polarity_totals(spark, root, min_n)
    return levels_by_value(totals, "term", "n").select("sentiment", "term", "n", "level")


def matrix_tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """Tf-idf of every term of every news document, straight from the document-term matrix."""
    return tf_idf(corpus.news_cells(spark, root), "document", "term", n="count")


def speech_tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """Tf-idf of every feature of every speech."""
    return tf_idf(corpus.speech_cells(spark, root), "document", "term", n="count")


def speech_top_tf_idf(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Each speech's ``k`` most distinctive features by tf-idf, ties kept."""
    return top_n_per_group(speech_tf_idf(spark, root), ["document"], "tf_idf", k)


def speech_term_slopes(spark: SparkSession, root: str) -> DataFrame:
    """The yearly trend of every term's share in the speeches, to find rising and fading terms."""
    return share_slopes(corpus.speech_cells(spark, root))


def term_trend_by_year(
    spark: SparkSession, root: str, terms: Sequence[str] = TREND_TERMS
) -> DataFrame:
    """Yearly share of chosen terms in the speeches, zero years included."""
    return yearly_shares(corpus.speech_cells(spark, root), terms)


def smooth_term_trend(
    spark: SparkSession, root: str, terms: Sequence[str] = TREND_TERMS, span: float = 0.75
) -> DataFrame:
    """Local quadratic smooth of each chosen term's yearly share, at the observed years."""
    points = yearly_shares(corpus.speech_cells(spark, root), terms)
    return loess(points, span)


def trend_confidence_band(
    spark: SparkSession, root: str, terms: Sequence[str] = TREND_TERMS, span: float = 0.75
) -> DataFrame:
    """The smooth of each chosen term's yearly share with a 95% pointwise band."""
    points = yearly_shares(corpus.speech_cells(spark, root), terms)
    return loess_band(points, span)


_NEWS_CELLS_CTE = """
WITH cells AS (
  SELECT document, term, CAST(sum(count) AS BIGINT) AS count FROM news_counts
  WHERE count IS NOT NULL AND count >= 0 GROUP BY document, term HAVING sum(count) > 0
)"""

_SPEECH_CELLS_CTE = """
WITH cells AS (
  SELECT document, term, CAST(sum(count) AS BIGINT) AS count FROM speech_counts
  WHERE count IS NOT NULL AND count >= 0 GROUP BY document, term HAVING sum(count) > 0
)"""

NEWS_MATRIX_ROWS_SQL = _NEWS_CELLS_CTE + "SELECT document, term, count FROM cells"

SPEECH_MATRIX_ROWS_SQL = _SPEECH_CELLS_CTE + "SELECT document, term, count FROM cells"

MATRIX_VOCABULARY_SQL = _NEWS_CELLS_CTE + """
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS BIGINT) AS term_index
FROM (SELECT DISTINCT term FROM cells)
"""

VOCABULARY_TAIL_SQL = _NEWS_CELLS_CTE + """
SELECT term_index, term FROM (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS BIGINT) AS term_index
  FROM (SELECT DISTINCT term FROM cells)
) QUALIFY row_number() OVER (ORDER BY term_index DESC) <= 6
"""

SPARSE_DOCUMENT_VECTORS_SQL = _NEWS_CELLS_CTE + """,
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS BIGINT) AS term_index
  FROM (SELECT DISTINCT term FROM cells)
)
SELECT document, (SELECT count(*) FROM vocab) AS size,
       list(term_index ORDER BY term_index) AS indices,
       list(count ORDER BY term_index) AS values
FROM cells JOIN vocab USING (term) GROUP BY document
"""

DOCUMENT_TERM_MAP_SQL = _NEWS_CELLS_CTE + """
SELECT document, map_from_entries(list(struct_pack(k := term, v := count))) AS terms
FROM cells GROUP BY document
"""

MATRIX_SHAPE_SQL = _NEWS_CELLS_CTE + """
SELECT count(DISTINCT document) AS documents, count(DISTINCT term) AS terms,
       count(*) AS non_zero,
       1 - count(*) / (CAST(count(DISTINCT document) AS DOUBLE) * count(DISTINCT term)) AS sparsity
FROM cells
"""

_SIGNED_CTE = """,
pol AS (SELECT DISTINCT word, sentiment FROM lexicon_words WHERE lexicon = 'polarity'),
tot AS (
  SELECT p.sentiment, c.term, sum(c.count) AS n FROM cells c JOIN pol p ON c.term = p.word
  GROUP BY p.sentiment, c.term HAVING sum(c.count) >= 200
),
signed AS (
  SELECT sentiment, term, CAST(CASE WHEN sentiment = 'negative' THEN -n ELSE n END AS BIGINT) AS n FROM tot
)"""

MATRIX_SENTIMENT_SQL = _NEWS_CELLS_CTE + _SIGNED_CTE + "SELECT sentiment, term, n FROM signed"

MATRIX_SENTIMENT_LEVELS_SQL = _NEWS_CELLS_CTE + _SIGNED_CTE + """,
lv AS (
  SELECT term, CAST(row_number() OVER (ORDER BY avg(n), term) AS BIGINT) AS level
  FROM signed GROUP BY term
)
SELECT sentiment, term, n, level FROM signed JOIN lv USING (term)
"""

SPEECH_TF_IDF_SQL = _SPEECH_CELLS_CTE + """
SELECT document, term, count, count / sum(count) OVER (PARTITION BY document) AS tf,
       ln((SELECT count(DISTINCT document) FROM cells) / count(*) OVER (PARTITION BY term)) AS idf,
       count / sum(count) OVER (PARTITION BY document)
         * ln((SELECT count(DISTINCT document) FROM cells) / count(*) OVER (PARTITION BY term)) AS tf_idf
FROM cells
"""

TERM_TREND_BY_YEAR_SQL = _SPEECH_CELLS_CTE + """,
dated AS (
  SELECT TRY_CAST(regexp_extract(document, '^(\\d+)', 1) AS INTEGER) AS year, term, count
  FROM cells WHERE regexp_matches(document, '^\\d')
),
totals AS (SELECT year, CAST(sum(count) AS BIGINT) AS year_total FROM dated GROUP BY year),
chosen AS (
  SELECT DISTINCT term FROM dated
  WHERE term IN ('god', 'america', 'foreign', 'union', 'constitution', 'freedom')
),
rows AS (
  SELECT year, term, count FROM dated WHERE term IN (SELECT term FROM chosen)
  UNION ALL
  SELECT t.year, c.term, 0 FROM totals t, chosen c
  WHERE NOT EXISTS (SELECT 1 FROM dated d WHERE d.year = t.year AND d.term = c.term)
)
SELECT year, term, CAST(count AS BIGINT) AS count, year_total, count / year_total AS share
FROM rows JOIN totals USING (year)
"""

MATRIX_TF_IDF_SQL = _NEWS_CELLS_CTE + """
SELECT document, term, count, count / sum(count) OVER (PARTITION BY document) AS tf,
       ln((SELECT count(DISTINCT document) FROM cells) / count(*) OVER (PARTITION BY term)) AS idf,
       count / sum(count) OVER (PARTITION BY document)
         * ln((SELECT count(DISTINCT document) FROM cells) / count(*) OVER (PARTITION BY term)) AS tf_idf
FROM cells
"""

MATRIX_TO_ROWS_SQL = _NEWS_CELLS_CTE + """
SELECT unnest(['map', 'vector']) AS form, document, term, count FROM cells
"""

SPEECH_TOP_TF_IDF_SQL = f"""
SELECT * FROM ({SPEECH_TF_IDF_SQL}) QUALIFY rank() OVER (PARTITION BY document ORDER BY tf_idf DESC) <= 15
"""

SPEECH_TERM_SLOPES_SQL = _SPEECH_CELLS_CTE + """,
dated AS (
  SELECT CAST(regexp_extract(document, '^(\\d+)', 1) AS INTEGER) AS year, term, sum(count) AS count
  FROM cells WHERE regexp_matches(document, '^\\d') GROUP BY 1, 2
),
totals AS (SELECT year, sum(count) AS total FROM dated GROUP BY year),
grid AS (
  SELECT t.year, w.term, coalesce(d.count, 0) AS count, coalesce(d.count, 0) / t.total AS share
  FROM totals t CROSS JOIN (SELECT DISTINCT term FROM dated) w LEFT JOIN dated d ON d.year = t.year AND d.term = w.term
)
SELECT term, CAST(sum(count) AS BIGINT) AS n, count(*) FILTER (count > 0) AS years, regr_slope(share, year) AS slope
FROM grid GROUP BY term
"""
