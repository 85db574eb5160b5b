"""Column expressions for cutting text into words, headings, sentences and segments.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: letters and combining marks with inner apostrophes or dots ("don't",
# "u.s"), or digits with inner dots or commas ("3.5", "1,000"), or underscores,
# glued together when adjacent ("k1", "_very_"). The quantifiers are possessive
# so that a single 100,000-character token does not overflow the JVM stack.
WORD_PATTERN = r"(?:[\p{L}\p{M}]+(?:['’.][\p{L}\p{M}]+)*+|\p{N}+(?:[.,]\p{N}+)*+|_+)++"

# The same language in RE2 syntax (no possessive quantifiers), for SQL engines
# such as DuckDB that are used to cross-check results.
WORD_PATTERN_RE2 = r"(?:[\p{L}\p{M}]+(?:['’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+"

# A chapter heading line: "Chapter 12", "CHAPTER XIV", "chapter 3. ..." count;
# "Chapter Two" and indented headings do not.
HEADING_PATTERN = r"(?i)^chapter [\divxlc]"

# A chapter marker inside running text, case-sensitive. The numeral belongs to
# the second alternative only, so "CHAPTER II" leaves an "I" behind.
SEGMENT_PATTERN = r"Chapter|CHAPTER [\dIVXLC]"

# A sentence: starts at a character that is neither white space nor a
# terminator, runs to the next terminator and takes the whole run of them.
SENTENCE_PATTERN = r"[^.!?\s][^.!?]*[.!?]*"

# Any decimal digit, in any script.
DIGIT_PATTERN = r"\p{Nd}"


def words(text: Column | str) -> Column:
    """Array of the lower-cased words of ``text``; empty for null or empty text."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.regexp_extract_all(F.lower(col), F.lit(WORD_PATTERN), F.lit(0)),
        F.array().cast("array<string>"),
    )


def words_and_marks(text: Column | str) -> Column:
    """Like ``words``, with every other character but white space as an entry of its own."""
    col = F.col(text) if isinstance(text, str) else text
    pattern = WORD_PATTERN + r"|[^\p{IsWhite_Space}]"
    return F.coalesce(F.regexp_extract_all(F.lower(col), F.lit(pattern), F.lit(0)), F.array().cast("array<string>"))


def is_heading(text: Column | str) -> Column:
    """True where a line opens a chapter; null text is never a heading."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(col.rlike(HEADING_PATTERN), F.lit(False))


def has_digit(col: Column | str) -> Column:
    """True where the value holds a decimal digit of any script."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(DIGIT_PATTERN)


def floor_div(col: Column | str, k: int) -> Column:
    """Integer division rounding towards minus infinity, as used for buckets."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(k)).cast("bigint")
