"""Loaders that turn a data root into the clean inputs the analyses share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.scan import block_by
from wordloom.sources.lines import number_lines
from wordloom.sources.tables import read_table

# Most lines whose copies, or words, one task handles, and fewest for which another task is worth it.
LINES_PER_TASK = 100_000
FEWEST_LINES = 10_000


def book_lines(
    spark: SparkSession,
    root: str,
    *,
    chapters: bool = False,
    word_offsets: bool = False,
    sentence_open: bool = False,
    with_blocks: bool = False,
) -> DataFrame:
    """Distinct, numbered lines of ``root``'s ``book_lines``, in more tasks than usual if they need them."""
    tasks = tasks_for_lines(spark, root)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return number_lines(
        read_table(spark, root, "book_lines"),
        chapters=chapters,
        word_offsets=word_offsets,
        sentence_open=sentence_open,
        tasks=tasks if tasks > usual else None,
        with_blocks=with_blocks,
    )


def tasks_for_lines(spark: SparkSession, root: str) -> int:
    """Tasks among which to deal the lines of ``root``'s ``book_lines``, or their words."""
    rows = read_table(spark, root, "book_lines").count()
    return max(-(-rows // LINES_PER_TASK), min(spark.sparkContext.defaultParallelism, -(-rows // FEWEST_LINES)), 1)


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per ``line_id`` of ``root``'s ``book_lines``, unordered.

    For analyses that need no line order (counts, tf-idf) this is one shuffle
    of the lines. Rows repeating a ``line_id`` are exact copies, so a distinct
    over the columns the counts need is the same de-duplication. Copies are
    rare, so looking for them before the shuffle would only hold every text in memory. The number of
    tasks follows the number of lines, so that a task's memory does not, and neighbouring
    lines of a work stay together in a ``block``, so that their words are counted together.
    """
    raw = read_table(spark, root, "book_lines").select("line_id", "work_id", "text", block_by("line_id").alias("block"))
    return raw.repartition(tasks_for_lines(spark, root), "work_id", "block").distinct()


def works(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "works")


def lexicon_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lexicon_words")


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words")


def count_cells(counts: DataFrame) -> DataFrame:
    """Sum count rows per ``(document, term)`` and keep cells above zero."""
    return (
        counts.filter(F.col("count").isNotNull() & (F.col("count") >= 0))
        .groupBy("document", "term")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > 0)
    )


def news_cells(spark: SparkSession, root: str) -> DataFrame:
    return count_cells(read_table(spark, root, "news_counts"))


def speech_cells(spark: SparkSession, root: str) -> DataFrame:
    return count_cells(read_table(spark, root, "speech_counts"))
