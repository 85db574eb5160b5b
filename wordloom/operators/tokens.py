"""Tokenizers: one row in, many rows out.

Words come from one regular expression per line. Units larger than a line
(n-grams that cross line ends, sentences, chapter segments) are built without
ever concatenating a whole work into one value: each line is cut into pieces
locally, and running counts along the work (see ``operators.scan``) tell every
piece which n-gram, sentence or segment it belongs to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.text import SEGMENT_PATTERN, SENTENCE_PATTERN, words
from wordloom.operators.scan import block_by, ordered_scan

NGRAM_BLOCK_BITS = 12


def word_tokens(
    lines: DataFrame,
    keep: Sequence[str] = ("work_id",),
    *,
    text: str = "text",
    position: str | None = None,
) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, optional 1-based position, ``word``.

    The text column is dropped. Null, empty and punctuation-only text gives no
    row. If the lines already hold a ``words`` array it is reused.
    """
    arr = F.col("words") if "words" in lines.columns else words(text)
    if position is None:
        return lines.select(*keep, F.explode(arr).alias("word"))
    return lines.select(*keep, F.posexplode(arr).alias("_pos", "word")).select(
        *keep, (F.col("_pos") + 1).cast("bigint").alias(position), "word"
    )


def sequence_ngrams(
    lines: DataFrame, n: int, unit: str = "work_id", *, block_bits: int = NGRAM_BLOCK_BITS
) -> DataFrame:
    """Every run of ``n`` consecutive words of a unit: ``(unit, position, word1..wordN)``.

    ``lines`` must hold ``words``, ``word_offset`` and ``filled_before`` (see
    ``number_lines``). Runs are cut from each line's own word array, extended
    by the next ``n - 1`` words of the unit, so lines are exchanged, never
    single words. Lines with words are cut into blocks of consecutive ones; the
    first words of each block's first lines are copied into the previous block,
    so one huge unit does not become one task.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    more = n - 1
    rows = lines.filter(F.size("words") > 0).select(unit, "filled_before", "word_offset", "words")
    if more == 0:
        return _runs(rows.withColumn("_run_words", F.col("words")), n, [unit])
    bits = max(block_bits, more.bit_length())
    block = F.shiftright("filled_before", bits)
    needed_before = (F.col("filled_before").bitwiseAND((1 << bits) - 1) < more) & (block > 0)
    spread = rows.withColumn("_own", block).withColumn(
        "_block", F.explode(F.when(needed_before, F.array(block, block - 1)).otherwise(F.array(block)))
    )
    head = F.slice("words", 1, more)
    in_block = Window.partitionBy(unit, "_block").orderBy("filled_before")
    none = F.array().cast("array<string>")
    following = F.flatten(
        F.array(*[F.coalesce(F.lead("_head", k).over(in_block), none) for k in range(1, n)])
    )
    extended = (
        spread.withColumn("_head", head)
        .withColumn("words", F.when(F.col("_own") == F.col("_block"), F.col("words")))
        .withColumn("_following", following)
        .filter(F.col("words").isNotNull())
        .withColumn("_run_words", F.concat("words", F.slice("_following", 1, more)))
    )
    return _runs(extended, n, [unit])


def _runs(rows: DataFrame, n: int, keep: Sequence[str]) -> DataFrame:
    """Runs of ``n`` words of ``_run_words``, with their 1-based position after ``word_offset``."""
    count = F.greatest(F.size("_run_words") - (n - 1), F.lit(0))
    names = [f"word{i + 1}" for i in range(n)]
    shifted = [F.slice("_run_words", i + 1, count).alias(name) for i, name in enumerate(names)]
    return rows.select(*keep, "word_offset", F.posexplode(F.arrays_zip(*shifted)).alias("_at", "_run")).select(
        *keep,
        (F.col("word_offset") + F.col("_at") + 1).alias("position"),
        *[F.col("_run")[name].alias(name) for name in names],
    )


def text_ngrams(texts: DataFrame, n: int, keep: Sequence[str] = (), *, text: str = "text") -> DataFrame:
    """Every run of ``n`` consecutive words inside each row's text: ``keep`` columns, ``word1..wordN``.

    Works on any table with a text column. The runs are cut from the row's own
    word array, so no word is shuffled.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    rows = texts.select(*keep, words(text).alias("_run_words"), F.lit(0).alias("word_offset"))
    return _runs(rows, n, keep).drop("position")


def text_segments(texts: DataFrame, pattern: str, key: str, *, text: str = "text") -> DataFrame:
    """Each row's text cut at every match of ``pattern``: ``(key, segment_no, segment)``.

    The matches are removed, pieces lower-cased, empty pieces dropped and the
    rest numbered from 1. ``pattern`` is case-sensitive and must not match
    empty text.
    """
    pieces = F.transform(F.split(F.col(text), pattern, -1), F.lower)
    return texts.select(key, F.posexplode(F.filter(pieces, lambda p: F.length(p) > 0)).alias("_at", "segment")).select(
        key, (F.col("_at") + 1).cast("bigint").alias("segment_no"), "segment"
    )


def ngram_text(n: int) -> Column:
    """The words of an n-gram row joined by single spaces."""
    return F.concat_ws(" ", *[F.col(f"word{i + 1}") for i in range(n)])


def _trim_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def sentences(lines: DataFrame, unit: str = "work_id") -> DataFrame:
    """Sentences of each unit's running text: ``(unit, sentence_no, sentence)``.

    The running text is the unit's non-null lines in ``linenumber`` order
    joined by one space, lower-cased. Sentences are the successive matches of
    ``SENTENCE_PATTERN``, trimmed. ``lines`` must hold ``sentence_open``: true
    where the running text before the line ends inside a sentence (see
    ``sentence_state``).
    """
    low = F.lower(F.col("text"))
    cont = F.regexp_extract(low, r"^[^.!?]*[.!?]*", 0)
    rest = F.when(F.col("sentence_open"), F.substring(low, F.length(cont) + 1, 1 << 30)).otherwise(
        low
    )
    x = lines.filter(F.col("text").isNotNull()).select(
        unit,
        "linenumber",
        "sentence_open",
        F.when(F.col("sentence_open"), F.array(cont)).otherwise(F.array().cast("array<string>")).alias("_cont"),
        F.regexp_extract_all(rest, F.lit(SENTENCE_PATTERN), F.lit(0)).alias("_starts"),
    )
    numbered = ordered_scan(
        x,
        [unit],
        ["linenumber"],
        block_of=block_by("linenumber"),
        exclusive_sums={"_before": F.size("_starts")},
    )
    pieces = numbered.select(
        unit,
        "linenumber",
        "_before",
        F.posexplode(F.concat("_cont", "_starts")).alias("_idx", "_piece"),
        F.size("_cont").alias("_ncont"),
    ).select(
        unit,
        "linenumber",
        "_idx",
        "_piece",
        # A continuation piece belongs to the sentence left open before the line.
        (F.col("_before") + F.col("_idx") - F.col("_ncont") + 1).alias("sentence_no"),
    )
    return (
        pieces.groupBy(unit, "sentence_no")
        .agg(F.array_sort(F.collect_list(F.struct("linenumber", "_idx", "_piece"))).alias("_p"))
        .select(
            unit,
            F.col("sentence_no").cast("bigint").alias("sentence_no"),
            _trim_space(F.array_join(F.col("_p._piece"), " ")).alias("sentence"),
        )
        .filter(F.col("sentence_no") >= 1)
    )


def sentence_state(text: Column) -> Column:
    """Per line: true if the line leaves a sentence open, false if it closes one, null if neither.

    A line ends inside a sentence when a non-space character follows its last
    terminator; it ends outside one when it has a terminator with nothing but
    space after it; otherwise the state is whatever came before it.
    """
    low = F.lower(text)
    tail = F.regexp_extract(low, r"[^.!?]*$", 0)
    return (
        F.when(text.isNull(), F.lit(None).cast("boolean"))
        .when(tail.rlike(r"[^\s]"), F.lit(True))
        .when(low.rlike(r"[.!?]"), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def segment_parts(lines: DataFrame, unit: str = "work_id", pattern: str = SEGMENT_PATTERN) -> DataFrame:
    """Pieces of non-null lines between markers (matches of ``pattern``), with their segment number.

    Returns ``(unit, linenumber, part_index, part, parts_in_line, segment_no)``;
    ``segment_no`` is 1 for the front matter and grows by one at every marker.
    """
    x = lines.filter(F.col("text").isNotNull()).select(
        unit, "linenumber", F.split(F.col("text"), pattern, -1).alias("_parts")
    )
    numbered = ordered_scan(
        x,
        [unit],
        ["linenumber"],
        block_of=block_by("linenumber"),
        exclusive_sums={"_markers_before": F.size("_parts") - 1},
    )
    return numbered.select(
        unit,
        "linenumber",
        F.size("_parts").alias("parts_in_line"),
        "_markers_before",
        F.posexplode("_parts").alias("part_index", "part"),
    ).select(
        unit,
        "linenumber",
        "part_index",
        "part",
        "parts_in_line",
        (F.col("_markers_before") + F.col("part_index") + 1).alias("segment_no"),
    )


def chapter_segments(lines: DataFrame, unit: str = "work_id", pattern: str = SEGMENT_PATTERN) -> DataFrame:
    """Segments of each unit's text cut at chapter markers: ``(unit, segment_no, segment)``.

    The text is the unit's non-null lines joined by newlines; markers (matches
    of ``pattern``, which lie within one line) are removed, pieces lower-cased, empty pieces dropped and the rest renumbered.
    """
    parts = segment_parts(lines, unit, pattern)
    segs = (
        parts.groupBy(unit, "segment_no")
        .agg(F.array_sort(F.collect_list(F.struct("linenumber", "part_index", "part"))).alias("_p"))
        .select(unit, "segment_no", F.lower(F.array_join(F.col("_p.part"), "\n")).alias("segment"))
        .filter(F.length("segment") > 0)
    )
    kept = segs.select(unit, "segment_no", "segment")
    renum = ordered_scan(
        kept,
        [unit],
        ["segment_no"],
        block_of=block_by("segment_no"),
        row_number="_kept_no",
    )
    return renum.select(unit, F.col("_kept_no").alias("segment_no"), "segment")


def segment_counts(lines: DataFrame, unit: str = "work_id") -> DataFrame:
    """Number of non-empty chapter-marker segments per unit, without building them.

    A segment is empty only when it lies within one line and its piece is
    empty: it starts at a marker of that line (or the text start) and ends at
    the next marker of that line (or the text end).
    """
    parts = segment_parts(lines, unit)
    ends = lines.filter(F.col("text").isNotNull()).groupBy(unit).agg(
        F.min("linenumber").alias("_first"), F.max("linenumber").alias("_last")
    )
    p = parts.join(ends, unit)
    starts_here = (F.col("part_index") > 0) | (F.col("linenumber") == F.col("_first"))
    ends_here = (F.col("part_index") < F.col("parts_in_line") - 1) | (
        F.col("linenumber") == F.col("_last")
    )
    counted = F.when(starts_here, F.lit(1)).otherwise(F.lit(0))
    empty = F.when(starts_here & ends_here & (F.length("part") == 0), F.lit(1)).otherwise(F.lit(0))
    return p.groupBy(unit).agg((F.sum(counted) - F.sum(empty)).cast("bigint").alias("chapters"))
