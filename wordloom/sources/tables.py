"""Declared schemas and readers for the corpus tables.

Every reader takes a path and applies a declared schema, so a new file with a
drifting type fails loudly instead of being inferred differently. Paths are
always arguments; nothing here knows where data lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOOK_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("work_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

WORKS_SCHEMA = T.StructType(
    [
        T.StructField("work_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("release_date", T.DateType()),
    ]
)

LEXICON_WORDS_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("lexicon", T.StringType()),
        T.StructField("score", T.IntegerType()),
    ]
)

STOP_WORDS_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("lexicon", T.StringType())]
)

NEWS_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("document", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

SPEECH_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("document", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

NEWS_ARTICLES_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.StringType()),
        T.StructField("heading", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("places", T.ArrayType(T.StringType())),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("language", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

SCHEMAS = {
    "book_lines": BOOK_LINES_SCHEMA,
    "works": WORKS_SCHEMA,
    "lexicon_words": LEXICON_WORDS_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
    "news_counts": NEWS_COUNTS_SCHEMA,
    "speech_counts": SPEECH_COUNTS_SCHEMA,
    "news_articles": NEWS_ARTICLES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of a named table under a data root (one Parquet file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
