"""The clean line table every book analysis starts from.

Raw ``book_lines`` arrive unordered, with repeated rows and late rows. A clean
line carries its 1-based ``linenumber`` in its work (ordered by ``line_no``,
blank and null lines included) and its ``chapter``: the running count of
heading lines up to and including it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import is_heading, words
from wordloom.operators.scan import block_by, ordered_scan
from wordloom.operators.tokens import sentence_state


def number_lines(
    raw: DataFrame,
    *,
    chapters: bool = True,
    word_offsets: bool = False,
    sentence_open: bool = False,
    tasks: int | None = None,
    with_blocks: bool = False,
) -> DataFrame:
    """One row per distinct ``line_id`` with ``linenumber`` (and ``chapter``).

    Repeated ``line_id`` rows are exact copies; they are dropped inside the
    same exchange that numbers the lines. With ``word_offsets`` the result also
    holds ``words`` (the line's word array), ``word_offset`` (the number of
    words of the work before this line) and ``filled_before`` (the number of
    earlier lines with words), which place every word of a work in one
    sequence for n-grams. With ``sentence_open`` it holds whether the
    running text before the line ends inside a sentence. ``tasks`` and ``with_blocks``
    are those of ``ordered_scan``.
    """
    sums = {}
    exclusive = {}
    if chapters:
        sums["chapter"] = is_heading("text")
    if word_offsets:
        raw = raw.withColumn("words", words("text"))
        exclusive["word_offset"] = F.size("words")
        exclusive["filled_before"] = F.size("words") > 0
    carry = {"sentence_open": sentence_state(F.col("text"))} if sentence_open else {}
    out = ordered_scan(
        raw,
        ["work_id"],
        ["line_no", "line_id"],
        block_of=block_by("line_no"),
        row_number="linenumber",
        sums=sums,
        exclusive_sums=exclusive,
        carry_last=carry,
        drop_repeats_of="line_id",
        tasks=tasks,
        with_blocks=with_blocks,
    )
    if sentence_open:
        out = out.withColumn("sentence_open", F.coalesce("sentence_open", F.lit(False)))
    return out


def with_known_works(lines: DataFrame, works: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into those of catalogued works and the quarantined rest."""
    ids = works.select("work_id").distinct()
    return (
        lines.join(ids, "work_id", "left_semi"),
        lines.join(ids, "work_id", "left_anti"),
    )
