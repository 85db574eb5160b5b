"""Streaming jobs over ingested lines and arriving news articles.

Each job reads its source as a file stream, keeps its state in the query's
checkpoint folder and writes through an idempotent per-batch sink, so a stop
and restart at any point gives the same final table. Sources are folders (or
glob patterns) of Parquet files; new files are picked up by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.tokens import word_tokens
from wordloom.plans.reference_sql import COUNTS_CTE, LINES_CTE, WORD_RE, WORDS_CTE, with_ctes
from wordloom.session import scratch_path
from wordloom.sources.lexicons import polarity_words, remove_stop_words
from wordloom.sources.tables import (
    BOOK_LINES_SCHEMA,
    NEWS_ARTICLES_SCHEMA,
    read_table,
)
from wordloom.streaming.changelog import (
    changelog_sink,
    latest_values,
    prefer_rocksdb_state,
    read_changelog,
    run_to_end,
)

LATE_LIMIT = "31 days"


def utc_day(ts: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def stream_path(root: str, name: str) -> str:
    """A stream source path matching exactly the table ``name`` under ``root``.

    File streams need a folder or a glob; the bracket keeps the pattern
    literal while making it a glob, so a table stored as a single file works.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def distinct_line_stream(
    spark: SparkSession, source: str, max_files: int | None = None, late_limit: str | None = None
) -> DataFrame:
    """Lines as a stream, each ``line_id`` once, however late it arrives.

    Without a limit every ``line_id`` is remembered; only the ids are, on local
    disk with checkpointed changes. With ``late_limit`` an id is forgotten once
    the watermark passes it, and rows that arrive later still are dropped.
    """
    prefer_rocksdb_state(spark)
    reader = spark.readStream.schema(BOOK_LINES_SCHEMA)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.parquet(source)
    if late_limit is None:
        return lines.dropDuplicates(["line_id"])
    return lines.withWatermark("ingested_at", late_limit).dropDuplicatesWithinWatermark(["line_id"])


def word_count_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Run the running word counts per work over everything available in ``source``."""
    lines = distinct_line_stream(spark, source, max_files)
    counts = word_tokens(lines, ["work_id"]).groupBy("work_id", "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(changelog_sink(output))
    run_to_end(writer, checkpoint)


def word_count_table(spark: SparkSession, output: str) -> DataFrame:
    """The current ``(work_id, word, n)`` table from the word count changelog."""
    log = read_changelog(spark, output, "work_id long, word string, n long")
    return latest_values(log, ["work_id", "word"], ["n"])


def streaming_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running word counts per work over ``root``'s ingested lines, drained to the end."""
    base = scratch_path(spark, "stream_word_counts")
    word_count_stream(spark, stream_path(root, "book_lines"), f"{base}/counts", f"{base}/checkpoint")
    return word_count_table(spark, f"{base}/counts")


def sentiment_hour_stream(
    spark: SparkSession,
    source: str,
    lexicon_words: DataFrame,
    output: str,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Run the hourly net polarity of newly ingested text over everything in ``source``.

    Late rows still update their own hour until the watermark passes it; the
    lexicon is a static broadcast table joined to the stream.
    """
    lines = distinct_line_stream(spark, source, max_files, LATE_LIMIT)
    tokens = word_tokens(lines, ["ingested_at"])
    matched = tokens.join(polarity_words(lexicon_words), "word")
    hourly = matched.groupBy(F.window("ingested_at", "1 hour")).agg(
        F.count(F.when(F.col("sentiment") == "negative", 1)).alias("negative"),
        F.count(F.when(F.col("sentiment") == "positive", 1)).alias("positive"),
    )
    out = hourly.select(
        F.col("window.start").alias("window_start"),
        "negative",
        "positive",
        (F.col("positive") - F.col("negative")).alias("sentiment"),
    )
    writer = out.writeStream.outputMode("update").foreachBatch(changelog_sink(output))
    run_to_end(writer, checkpoint)


def sentiment_hour_table(spark: SparkSession, output: str) -> DataFrame:
    log = read_changelog(
        spark, output, "window_start timestamp, negative long, positive long, sentiment long"
    )
    return latest_values(log, ["window_start"], ["negative", "positive", "sentiment"])


def streaming_sentiment_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly net polarity of ``root``'s ingested lines, late rows included."""
    base = scratch_path(spark, "stream_sentiment_hour")
    sentiment_hour_stream(
        spark,
        stream_path(root, "book_lines"),
        read_table(spark, root, "lexicon_words"),
        f"{base}/hours",
        f"{base}/checkpoint",
    )
    return sentiment_hour_table(spark, f"{base}/hours")


def article_version_stream(
    spark: SparkSession,
    source: str,
    stop_words: DataFrame,
    output: str,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Log every arriving article version with its non-stop word counts.

    Nothing is remembered between batches: copies inside a batch are dropped
    here, copies in different batches by the table reader. Each version also
    writes a row without a word, so that a correction that leaves no words still
    replaces the counts of the version it corrects.
    """
    reader = spark.readStream.schema(NEWS_ARTICLES_SCHEMA)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    articles = reader.parquet(source).filter(
        F.col("article_id").isNotNull() & F.col("text").isNotNull()
    )
    arriving = articles.select("article_id", "received_at", utc_day("published_at").alias("day"), "text")

    def write(batch: DataFrame, batch_id: int) -> None:
        version = ["article_id", "received_at", "day"]
        versions = batch.dropDuplicates(["article_id", "received_at"])
        kept = remove_stop_words(word_tokens(versions, version), stop_words)
        counted = kept.groupBy(*version, "word").agg(F.count(F.lit(1)).alias("n"))
        seen = versions.select(*version, F.lit(None).cast("string").alias("word"), F.lit(0).cast("long").alias("n"))
        counted.unionByName(seen).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id:012d}")

    run_to_end(arriving.writeStream.foreachBatch(write), checkpoint)


def article_term_table(spark: SparkSession, output: str) -> DataFrame:
    """``(day, word, n)`` over the latest version of every article in the log.

    A version that arrived in two batches counts once: only its first batch is kept.
    """
    log = read_changelog(
        spark, output, "article_id string, received_at timestamp, day date, word string, n long"
    )
    seen = log.filter(F.col("word").isNull())
    latest = seen.groupBy("article_id").agg(
        F.min_by(
            F.struct("received_at", "batch_id"),
            F.struct(-F.unix_micros("received_at"), F.col("batch_id")),
        ).alias("_v")
    ).select("article_id", "_v.received_at", "_v.batch_id")
    current = log.join(latest, ["article_id", "received_at", "batch_id"], "left_semi")
    words = current.filter(F.col("word").isNotNull())
    return words.groupBy("day", "word").agg(F.sum("n").cast("bigint").alias("n"))


def streaming_article_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily non-stop word counts of ``root``'s news articles, corrections replacing earlier versions."""
    base = scratch_path(spark, "stream_article_terms")
    article_version_stream(
        spark,
        stream_path(root, "news_articles"),
        read_table(spark, root, "stop_words"),
        f"{base}/versions",
        f"{base}/checkpoint",
    )
    return article_term_table(spark, f"{base}/versions")


STREAMING_WORD_COUNTS_SQL = with_ctes(LINES_CTE, WORDS_CTE, COUNTS_CTE) + """
SELECT work_id, word, n FROM counts
"""

STREAMING_SENTIMENT_BY_HOUR_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM book_lines ORDER BY line_id),
w AS (
  SELECT date_trunc('hour', ingested_at) AS window_start,
         unnest(regexp_extract_all(lower(text), '{WORD_RE}')) AS word
  FROM lines WHERE text IS NOT NULL
),
pol AS (SELECT DISTINCT word, sentiment FROM lexicon_words WHERE lexicon = 'polarity')
SELECT window_start,
       CAST(count(*) FILTER (WHERE sentiment = 'negative') AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE sentiment = 'positive') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE sentiment = 'positive') - count(*) FILTER (WHERE sentiment = 'negative') AS BIGINT) AS sentiment
FROM w JOIN pol USING (word) GROUP BY window_start
"""

STREAMING_ARTICLE_TERM_COUNTS_SQL = f"""
WITH cur AS (
  SELECT * FROM news_articles WHERE article_id IS NOT NULL AND text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY received_at DESC) = 1
),
aw AS (
  SELECT CAST(published_at AS DATE) AS day,
         unnest(regexp_extract_all(lower(text), '{WORD_RE}')) AS word FROM cur
)
SELECT day, word, CAST(count(*) AS BIGINT) AS n FROM aw
WHERE word NOT IN (SELECT DISTINCT word FROM stop_words) GROUP BY day, word
"""
