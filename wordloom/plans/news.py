"""The news article corpus: keeping the current version of each article, and its words.

Articles arrive in batches, re-sent as exact copies or corrected later under
the same ``article_id``. The current table holds, per article, the version
with the latest ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import words, words_and_marks
from wordloom.operators.matrix import sparse_rows
from wordloom.operators.tokens import text_segments, word_tokens
from wordloom.operators.weights import count_by, tf_idf
from wordloom.plans.ngrams import count_text_bigrams
from wordloom.plans.reference_sql import WORD_RE
from wordloom.session import scratch_path, stored
from wordloom.sources import corpus
from wordloom.sources.bucket_store import BucketStore, buckets_for, new_folder
from wordloom.sources.lexicons import remove_stop_words
from wordloom.sources.tables import NEWS_ARTICLES_SCHEMA, read_table

ARTICLE_COLUMNS = [f.name for f in NEWS_ARTICLES_SCHEMA.fields]


def split_articles(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with an id and a text, and the quarantined rest."""
    ok = F.col("article_id").isNotNull() & F.col("text").isNotNull()
    return batch.filter(ok), batch.filter(~ok)


def latest_versions(articles: DataFrame) -> DataFrame:
    """One row per ``article_id``: the version with the latest ``received_at``.

    Versions with equal ``received_at`` should be exact copies; when they are
    not, the one with more filled columns wins, then the greatest by all columns in
    turn, so the table never depends on arrival order. ``max_by`` is combined map-side, so
    copies never cross the network more than once per task.
    """
    filled = sum(F.col(c).isNotNull().cast("int") for c in ARTICLE_COLUMNS)
    ties = ("text", "topics", "heading", "author", "places", "language", "published_at")
    version = F.struct("received_at", filled, *ties)
    latest = articles.groupBy("article_id").agg(
        F.max_by(F.struct(*[c for c in ARTICLE_COLUMNS if c != "article_id"]), version).alias("_v")
    )
    return latest.select("article_id", "_v.*").select(*ARTICLE_COLUMNS)


def article_store(spark: SparkSession, path: str, buckets: int = 64) -> BucketStore:
    """Current articles and quarantined rows below ``path``, in buckets by article."""
    return BucketStore(spark, path, "article_id", {"articles": NEWS_ARTICLES_SCHEMA, "quarantine": NEWS_ARTICLES_SCHEMA}, buckets)


def upsert_articles_into(spark: SparkSession, batch: DataFrame, table_path: str, buckets: int = 64) -> DataFrame:
    """Merge a batch into the current-article table at ``table_path``; return the new table.

    Only the buckets of articles in the batch are rewritten. A merge that was interrupted leaves the
    table as it was and is simply redone, and merging the same batch again
    yields the same rows, because the latest version of every article is already kept. Rows without
    an id or a text go to the store's table ``quarantine``, each once.
    """
    store = article_store(spark, table_path, buckets)
    good, bad = split_articles(batch.select(*ARTICLE_COLUMNS))
    touched = store.touched(batch)
    folder = new_folder()
    store.write(folder, "articles", latest_versions(store.read("articles", touched).unionAll(good)))
    store.write(folder, "quarantine", store.read("quarantine", touched).unionAll(bad).distinct())
    store.commit(folder, touched)
    return store.read("articles")


def upsert_articles(spark: SparkSession, root: str) -> DataFrame:
    """Build the current article table from ``root``'s articles under the checkpoint root."""
    batch = read_table(spark, root, "news_articles")
    return upsert_articles_into(spark, batch, scratch_path(spark, "news_articles_current"), buckets_for(batch.count()))


def current_articles(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every article with an id and a text."""
    good, _bad = split_articles(read_table(spark, root, "news_articles"))
    return latest_versions(good)


def article_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``(article_id, word)`` over the text of the current articles (headings are not text)."""
    return word_tokens(current_articles(spark, root), ["article_id"])


def corpus_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Commonest non-stop words over the current articles."""
    kept = remove_stop_words(article_tokens(spark, root), corpus.stop_words(spark, root))
    return count_by(kept, ["word"])


def corpus_tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """Tf-idf of non-stop words per article, stop words removed before scoring."""
    kept = remove_stop_words(article_tokens(spark, root), corpus.stop_words(spark, root))
    return tf_idf(count_by(kept, ["article_id", "word"]), "article_id", "word")


def article_bigrams(spark: SparkSession, root: str) -> DataFrame:
    """Stop-filtered bigram counts over the current articles, bigrams never crossing articles."""
    return count_text_bigrams(current_articles(spark, root), corpus.stop_words(spark, root))


def article_segments(spark: SparkSession, root: str, pattern: str = "\n") -> DataFrame:
    """Each current article cut at every match of ``pattern``, by default into its lines."""
    return text_segments(current_articles(spark, root), pattern, "article_id")


def article_topic_tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """Tf-idf of non-stop words with the news topic as the document.

    An article counts under each of its topics. Words are first counted per
    set of topics, so a text is cut once however many topics it has.
    """
    topics = F.array_sort(F.array_distinct(F.array_compact("topics"))).alias("topics")
    tagged = current_articles(spark, root).select(topics, "text").filter(F.size("topics") > 0)
    kept = remove_stop_words(word_tokens(tagged, ["topics"]), corpus.stop_words(spark, root))
    per_set = count_by(kept, ["topics", "word"]).select(F.explode("topics").alias("topic"), "word", "n")
    return tf_idf(count_by(per_set, ["topic", "word"], weight="n"), "topic", "word")


def corpus_document(spark: SparkSession, root: str, i: int = 1) -> DataFrame:
    """The ``i``-th current article in ``article_id`` order, with all its columns."""
    if i < 1:
        raise ValueError("i starts at 1")
    return current_articles(spark, root).orderBy("article_id").offset(i - 1).limit(1)


def corpus_to_matrix(spark: SparkSession, root: str, keep_punctuation: bool = False) -> DataFrame:
    """Current article text straight to ``(article_id, term, count)`` rows.

    With ``keep_punctuation`` every mark that is not part of a word is a term as well.
    """
    return article_cells(current_articles(spark, root), keep_punctuation)


def article_cells(articles: DataFrame, keep_punctuation: bool) -> DataFrame:
    cut = words_and_marks("text") if keep_punctuation else words("text")
    terms = articles.select("article_id", F.explode(cut).alias("term"))
    return count_by(terms, ["article_id", "term"], name="count")


def article_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every current article's words and punctuation marks as a sparse count vector.

    ``(article_id, size, indices, values)``; ``matrix.vocabulary`` of ``corpus_to_matrix`` names the
    indices, and ``matrix.with_vector`` adds the vector as a single value.
    """
    articles = stored(current_articles(spark, root), "current-articles")
    cells = stored(article_cells(articles, keep_punctuation=True), "article-features")
    rows = sparse_rows(cells.withColumnRenamed("article_id", "document")).withColumnRenamed("document", "article_id")
    none = F.array().cast("array<bigint>")
    size = cells.select("term").distinct().count()
    return articles.select("article_id").join(rows.drop("size"), "article_id", "left").select(
        "article_id",
        F.lit(size).cast("bigint").alias("size"),
        F.coalesce("indices", none).alias("indices"),
        F.coalesce("values", none).alias("values"),
    )


_CURRENT_CTE = f"""
WITH cur AS (
  SELECT * FROM news_articles WHERE article_id IS NOT NULL AND text IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY article_id
    ORDER BY received_at DESC,
             (heading IS NOT NULL)::INT + (author IS NOT NULL)::INT + (places IS NOT NULL)::INT
               + (topics IS NOT NULL)::INT + (language IS NOT NULL)::INT + (published_at IS NOT NULL)::INT DESC,
             text DESC, topics DESC, heading DESC, author DESC, places DESC, language DESC, published_at DESC
  ) = 1
),
aw AS (
  SELECT article_id, unnest(regexp_extract_all(lower(text), '{WORD_RE}')) AS word FROM cur
),
stops AS (SELECT DISTINCT word FROM stop_words)"""

UPSERT_ARTICLES_SQL = _CURRENT_CTE + """
SELECT article_id, heading, author, published_at, received_at, places, topics, language, text FROM cur
"""

CORPUS_WORD_COUNTS_SQL = _CURRENT_CTE + """
SELECT word, CAST(count(*) AS BIGINT) AS n FROM aw WHERE word NOT IN (SELECT word FROM stops) GROUP BY word
"""

CORPUS_TF_IDF_SQL = _CURRENT_CTE + """,
c AS (
  SELECT article_id, word, CAST(count(*) AS BIGINT) AS n FROM aw
  WHERE word NOT IN (SELECT word FROM stops) GROUP BY 1, 2
)
SELECT article_id, word, n, n / sum(n) OVER (PARTITION BY article_id) AS tf,
       ln((SELECT count(DISTINCT article_id) FROM c) / count(*) OVER (PARTITION BY word)) AS idf,
       n / sum(n) OVER (PARTITION BY article_id)
         * ln((SELECT count(DISTINCT article_id) FROM c) / count(*) OVER (PARTITION BY word)) AS tf_idf
FROM c
"""

CORPUS_DOCUMENT_SQL = _CURRENT_CTE + """
SELECT article_id, heading, author, published_at, received_at, places, topics, language, text
FROM cur ORDER BY article_id LIMIT 1
"""

CORPUS_TO_MATRIX_SQL = _CURRENT_CTE + """
SELECT article_id, word AS term, CAST(count(*) AS BIGINT) AS count FROM aw GROUP BY 1, 2
"""

# Every character that is Unicode white space, for engines without a class for it.
_SPACES = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

ARTICLE_FEATURE_VECTORS_SQL = _CURRENT_CTE + f""",
marks AS (SELECT article_id, unnest(regexp_extract_all(lower(text), '{WORD_RE}|[^{_SPACES}]')) AS term FROM cur),
cells AS (SELECT article_id, term, count(*) AS n FROM marks GROUP BY 1, 2),
vocab AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS i FROM (SELECT DISTINCT term FROM cells)),
vectors AS (
  SELECT article_id, list(i ORDER BY i) AS indices, list(n ORDER BY i) AS values FROM cells JOIN vocab USING (term) GROUP BY 1
)
SELECT article_id, (SELECT count(*) FROM vocab) AS size, coalesce(indices, []) AS indices, coalesce(values, []) AS values
FROM cur LEFT JOIN vectors USING (article_id)
"""

CURRENT_ARTICLES_SQL = UPSERT_ARTICLES_SQL

ARTICLE_BIGRAMS_SQL = _CURRENT_CTE + f""",
ws AS (SELECT regexp_extract_all(lower(text), '{WORD_RE}') AS w FROM cur),
pairs AS (SELECT unnest(w[:-2]) AS word1, unnest(w[2:]) AS word2 FROM ws WHERE len(w) > 1)
SELECT word1, word2, CAST(count(*) AS BIGINT) AS n FROM pairs
WHERE word1 NOT IN (SELECT word FROM stops) AND word2 NOT IN (SELECT word FROM stops) GROUP BY 1, 2
"""

ARTICLE_SEGMENTS_SQL = _CURRENT_CTE + """,
p AS (SELECT article_id, string_split(text, chr(10)) AS p FROM cur),
pieces AS (SELECT article_id, generate_subscripts(p, 1) AS i, lower(unnest(p)) AS segment FROM p)
SELECT article_id, CAST(row_number() OVER (PARTITION BY article_id ORDER BY i) AS BIGINT) AS segment_no, segment
FROM pieces WHERE length(segment) > 0
"""

ARTICLE_TOPIC_TF_IDF_SQL = _CURRENT_CTE + """,
tags AS (SELECT DISTINCT article_id, topic FROM (SELECT article_id, unnest(topics) AS topic FROM cur) WHERE topic IS NOT NULL),
c AS (
  SELECT topic, word, CAST(count(*) AS BIGINT) AS n FROM aw JOIN tags USING (article_id)
  WHERE word NOT IN (SELECT word FROM stops) GROUP BY 1, 2
),
s AS (
  SELECT topic, word, n, n / sum(n) OVER (PARTITION BY topic) AS tf,
         ln((SELECT count(DISTINCT topic) FROM c) / count(*) OVER (PARTITION BY word)) AS idf
  FROM c
)
SELECT topic, word, n, tf, idf, tf * idf AS tf_idf FROM s
"""
