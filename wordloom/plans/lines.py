"""Line-level jobs: ingesting raw lines and cutting works into tokens, sentences and segments."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import SEGMENT_PATTERN, floor_div
from wordloom.operators.line_index import search_index, write_line_index
from wordloom.operators.tokens import (
    chapter_segments as cut_segments,
)
from wordloom.operators.tokens import (
    ngram_text,
    segment_counts,
    sentences,
    sequence_ngrams,
    word_tokens,
)
from wordloom.plans.reference_sql import LINES_CTE, SEQ_CTE, WORD_RE, WORDS_CTE, with_ctes
from wordloom.session import scratch_path
from wordloom.sources import corpus
from wordloom.sources.lines import number_lines, with_known_works
from wordloom.sources.tables import BOOK_LINES_SCHEMA, WORKS_SCHEMA

CLEAN_LINE_COLUMNS = ("line_id", "work_id", "line_no", "linenumber", "chapter", "text", "ingested_at")


def clean_line_table(raw_lines: DataFrame, works: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean, numbered lines of catalogued works, and the quarantined lines of unknown works."""
    known, unknown = with_known_works(raw_lines, works)
    clean = number_lines(known, chapters=True).select(*CLEAN_LINE_COLUMNS)
    return clean, unknown


def ingest_book_lines_to(
    spark: SparkSession,
    lines_path: str,
    works_path: str,
    clean_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Write the clean line table and the quarantine; return the written clean table.

    Both outputs are replaced as a whole, so a rerun after a failure leaves
    exactly one copy of every line. The clean table is clustered by work and
    line number, which keeps later per-work scans sequential.
    """
    raw = spark.read.schema(BOOK_LINES_SCHEMA).parquet(lines_path)
    works = spark.read.schema(WORKS_SCHEMA).parquet(works_path)
    clean, unknown = clean_line_table(raw, works)
    unknown.write.mode("overwrite").parquet(quarantine_path)
    (
        clean.repartitionByRange("work_id", "linenumber")
        .sortWithinPartitions("work_id", "linenumber")
        .write.mode("overwrite")
        .parquet(clean_path)
    )
    return spark.read.parquet(clean_path)


def ingest_book_lines(spark: SparkSession, root: str) -> DataFrame:
    """Ingest ``root``'s raw lines into a fresh folder under the checkpoint root."""
    out = scratch_path(spark, "book_lines_clean")
    return ingest_book_lines_to(
        spark,
        f"{root}/book_lines.parquet",
        f"{root}/works.parquet",
        f"{out}/clean",
        f"{out}/quarantine",
    ).select(*CLEAN_LINE_COLUMNS)


def corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every work's distinct lines in order: ``(work_id, linenumber, text)``, blank and null lines kept."""
    return corpus.book_lines(spark, root, chapters=False).select("work_id", "linenumber", "text")


def line_words(spark: SparkSession, root: str) -> DataFrame:
    """One row per word occurrence: ``(work_id, linenumber, position, word)``, stop words kept."""
    lines = corpus.book_lines(spark, root, chapters=False)
    return word_tokens(lines, ["work_id", "linenumber"], position="position")


def line_sections(spark: SparkSession, root: str, lines_per_section: int = 10) -> DataFrame:
    """Lines tagged with their section, ``floor(linenumber / lines_per_section)``; section 0 left out."""
    lines = corpus.book_lines(spark, root, chapters=False)
    return lines.select(
        "work_id", "linenumber", floor_div("linenumber", lines_per_section).alias("section"), "text"
    ).filter(F.col("section") > 0)


def corpus_by_ids(
    spark: SparkSession, root: str, work_ids: Sequence[int] | None = None
) -> DataFrame:
    """Chosen works' lines, numbered, with the catalog's title and author attached."""
    lines = corpus.book_lines(spark, root)
    works = corpus.works(spark, root).select("work_id", "title", "author")
    if work_ids is not None:
        ids = list(work_ids)
        lines = lines.filter(F.col("work_id").isin(ids))
        works = works.filter(F.col("work_id").isin(ids))
    return lines.join(works, "work_id", "left").select(
        "line_id", "work_id", "linenumber", "text", "title", "author"
    )


def search_lines(spark: SparkSession, root: str, pattern: str = r"eq\.") -> DataFrame:
    """Raw lines matching a case-sensitive, unanchored pattern, to trace odd tokens."""
    lines = corpus.book_lines(spark, root)
    return lines.filter(F.coalesce(F.col("text").rlike(pattern), F.lit(False))).select(
        "line_id", "work_id", "linenumber", "text"
    )


def search_indexed_lines(
    spark: SparkSession, root: str, patterns: Sequence[str] = (r"Chapter \d", r"eq\.", r"3\.5|1,000")
) -> DataFrame:
    """Lines matching each of several patterns: ``(pattern, line_id, work_id, linenumber, text)``.

    The lines are indexed once, below the checkpoint root; every search then reads only the
    blocks of lines that can match.
    """
    path = scratch_path(spark, "line-index")
    write_line_index(corpus.book_lines(spark, root).select("line_id", "work_id", "linenumber", "text"), path)
    found = [search_index(spark, path, p).select(F.lit(p).alias("pattern"), "*") for p in patterns]
    return reduce(DataFrame.unionByName, found)


def annotated_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per word occurrence with its work, line number, chapter and place in the line."""
    lines = corpus.book_lines(spark, root, chapters=True)
    return word_tokens(lines, ["work_id", "linenumber", "chapter"], position="position")


def sentence_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each work's running text cut into lower-cased sentences, numbered in order."""
    lines = corpus.book_lines(spark, root, sentence_open=True)
    return sentences(lines, "work_id")


def chapter_segments(spark: SparkSession, root: str, pattern: str = SEGMENT_PATTERN) -> DataFrame:
    """Each work's text cut at chapter markers (matches of ``pattern``), front matter included."""
    return cut_segments(corpus.book_lines(spark, root), "work_id", pattern)


def chapters_per_book(spark: SparkSession, root: str) -> DataFrame:
    """Number of chapter-marker segments per work, front matter counting as one."""
    return segment_counts(corpus.book_lines(spark, root), "work_id")


def work_ngrams(lines: DataFrame, n: int) -> DataFrame:
    """``(work_id, position, word1..wordN)`` over each work's word sequence."""
    return sequence_ngrams(lines, n, "work_id")


def ngram_tokens(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Every run of ``n`` consecutive words within each work, crossing line ends."""
    lines = corpus.book_lines(spark, root, word_offsets=True)
    return work_ngrams(lines, n).select("work_id", "position", ngram_text(n).alias("ngram"))


_CHAPTER_CTE = """
chaptered AS (
  SELECT *, CAST(sum(CASE WHEN regexp_matches(text, '^chapter [\\divxlc]', 'i') THEN 1 ELSE 0 END)
           OVER (PARTITION BY work_id ORDER BY linenumber ROWS UNBOUNDED PRECEDING) AS BIGINT) AS chapter
  FROM lines
)"""

INGEST_BOOK_LINES_SQL = with_ctes(LINES_CTE, _CHAPTER_CTE) + """
SELECT line_id, work_id, line_no, CAST(linenumber AS BIGINT) AS linenumber, chapter, text, ingested_at
FROM chaptered WHERE work_id IN (SELECT work_id FROM works)
"""

ANNOTATED_TOKENS_SQL = with_ctes(LINES_CTE, _CHAPTER_CTE) + f"""
, lw AS (
  SELECT work_id, linenumber, chapter,
         regexp_extract_all(lower(text), '{WORD_RE}') AS ws
  FROM chaptered WHERE text IS NOT NULL
)
SELECT work_id, CAST(linenumber AS BIGINT) AS linenumber, chapter,
       CAST(generate_subscripts(ws, 1) AS BIGINT) AS position, unnest(ws) AS word
FROM lw
"""

CORPUS_BY_IDS_SQL = with_ctes(LINES_CTE) + """
SELECT l.line_id, l.work_id, CAST(l.linenumber AS BIGINT) AS linenumber, l.text, w.title, w.author
FROM lines l LEFT JOIN works w ON l.work_id = w.work_id
"""

SEARCH_LINES_SQL = with_ctes(LINES_CTE) + """
SELECT line_id, work_id, CAST(linenumber AS BIGINT) AS linenumber, text
FROM lines WHERE regexp_matches(text, 'eq\\.')
"""

SEARCH_INDEXED_LINES_SQL = with_ctes(LINES_CTE) + """
SELECT pattern, line_id, work_id, CAST(linenumber AS BIGINT) AS linenumber, text
FROM lines, (VALUES ('Chapter \\d'), ('eq\\.'), ('3\\.5|1,000')) AS p(pattern) WHERE regexp_matches(text, pattern)
"""

_WHITE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

SENTENCE_TOKENS_SQL = with_ctes(LINES_CTE) + f"""
, joined AS (
  SELECT work_id, lower(string_agg(text, ' ' ORDER BY linenumber)) AS t
  FROM lines WHERE text IS NOT NULL GROUP BY work_id
),
ms AS (
  SELECT work_id, regexp_extract_all(t, '[^.!?\\s][^.!?]*[.!?]*') AS m FROM joined
)
SELECT work_id, CAST(generate_subscripts(m, 1) AS BIGINT) AS sentence_no,
       trim(unnest(m), {_WHITE}) AS sentence
FROM ms
"""

CHAPTER_SEGMENTS_SQL = with_ctes(LINES_CTE) + """
, joined AS (
  SELECT work_id, string_agg(text, chr(10) ORDER BY linenumber) AS t
  FROM lines WHERE text IS NOT NULL GROUP BY work_id
),
parts AS (
  SELECT work_id, string_split_regex(t, 'Chapter|CHAPTER [\\dIVXLC]') AS p FROM joined
),
pieces AS (
  SELECT work_id, generate_subscripts(p, 1) AS i, lower(unnest(p)) AS segment FROM parts
)
SELECT work_id, CAST(row_number() OVER (PARTITION BY work_id ORDER BY i) AS BIGINT) AS segment_no, segment
FROM pieces WHERE length(segment) > 0
"""

CHAPTERS_PER_BOOK_SQL = with_ctes(LINES_CTE) + """
, joined AS (
  SELECT work_id, string_agg(text, chr(10) ORDER BY linenumber) AS t
  FROM lines WHERE text IS NOT NULL GROUP BY work_id
),
parts AS (
  SELECT work_id, unnest(string_split_regex(t, 'Chapter|CHAPTER [\\dIVXLC]')) AS piece FROM joined
)
SELECT work_id, CAST(count(*) FILTER (WHERE length(piece) > 0) AS BIGINT) AS chapters
FROM parts GROUP BY work_id
"""

NGRAM_TOKENS_SQL = with_ctes(LINES_CTE, WORDS_CTE, SEQ_CTE) + """
SELECT work_id, CAST(seq AS BIGINT) AS position, word || ' ' || nxt AS ngram FROM (
  SELECT work_id, seq, word, lead(word) OVER (PARTITION BY work_id ORDER BY seq) AS nxt FROM seq
) WHERE nxt IS NOT NULL
"""

CORPUS_LINES_SQL = with_ctes(LINES_CTE) + """
SELECT work_id, CAST(linenumber AS BIGINT) AS linenumber, text FROM lines
"""

LINE_WORDS_SQL = with_ctes(LINES_CTE, WORDS_CTE) + """
SELECT work_id, CAST(linenumber AS BIGINT) AS linenumber, position, word FROM words
"""

LINE_SECTIONS_SQL = with_ctes(LINES_CTE) + """
SELECT work_id, CAST(linenumber AS BIGINT) AS linenumber,
       CAST(floor(linenumber / 10) AS BIGINT) AS section, text
FROM lines WHERE floor(linenumber / 10) > 0
"""
