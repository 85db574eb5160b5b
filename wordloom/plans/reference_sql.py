"""Building blocks of the DuckDB SQL that states what the book queries return.

Each query module composes its reference SQL from these common table
expressions; tests run that SQL with DuckDB over the same Parquet tables and
compare it with the Spark result.
"""

from __future__ import annotations

from wordloom.functions.text import WORD_PATTERN_RE2

WORD_RE = WORD_PATTERN_RE2.replace("'", "''")

# Distinct lines numbered per work, blank and null lines included.
LINES_CTE = """
lines AS (
  SELECT line_id, work_id, line_no, text, ingested_at,
         row_number() OVER (PARTITION BY work_id ORDER BY line_no, line_id) AS linenumber
  FROM (SELECT DISTINCT ON (line_id) * FROM book_lines ORDER BY line_id)
)"""

# One row per word occurrence with its place in the line.
WORDS_CTE = f"""
line_words AS (
  SELECT work_id, linenumber, regexp_extract_all(lower(text), '{WORD_RE}') AS ws
  FROM lines WHERE text IS NOT NULL
),
words AS (
  SELECT work_id, linenumber, CAST(generate_subscripts(ws, 1) AS BIGINT) AS position,
         unnest(ws) AS word
  FROM line_words
)"""

# Per (work, word) counts.
COUNTS_CTE = """
counts AS (
  SELECT work_id, word, CAST(count(*) AS BIGINT) AS n FROM words GROUP BY work_id, word
)"""

# Words in one sequence per work, for n-grams across line ends.
SEQ_CTE = """
seq AS (
  SELECT work_id, word,
         row_number() OVER (PARTITION BY work_id ORDER BY linenumber, position) AS seq
  FROM words
)"""

BIGRAMS_CTE = """
bigrams AS (
  SELECT work_id, seq AS position, word AS word1,
         lead(word) OVER (PARTITION BY work_id ORDER BY seq) AS word2
  FROM seq
  QUALIFY word2 IS NOT NULL
)"""

STOPS_CTE = """
stops AS (SELECT DISTINCT word FROM stop_words)"""

CLEAN_BIGRAMS_CTE = """
clean_bigrams AS (
  SELECT * FROM bigrams
  WHERE word1 NOT IN (SELECT word FROM stops) AND word2 NOT IN (SELECT word FROM stops)
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"
