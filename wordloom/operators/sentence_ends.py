"""Sentences that do not break at abbreviations, which are learnt from the text itself.

An abbreviation is a word that has a period far more often than words in general. How sure that
is follows from a likelihood ratio, so a rare word that ended two sentences is not taken for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.operators.joins import small_side
from wordloom.operators.scan import block_by, ordered_scan
from wordloom.session import stored

# Log-likelihood by which a word's own share of periods must explain its periods better than the general share.
LEAST_EVIDENCE = 8.0

# The last word of a token, with what follows it; inner apostrophes, dots and commas belong to it.
_LAST_WORD = r"([\p{L}\p{M}\p{N}_]++(?:['’.,][\p{L}\p{M}\p{N}_]++)*+)[^\p{L}\p{M}\p{N}_]*+$"
_WORD_AND_PERIOD = r"[\p{L}\p{M}\p{N}_]\.$"


def clean_text(text: Column) -> Column:
    """White-space runs as one space, none at the ends."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def last_word(token: Column) -> Column:
    return F.lower(F.regexp_extract(token, _LAST_WORD, 1))


def learn_abbreviations(texts: DataFrame, text: str = "text") -> DataFrame:
    """``(word)``: the words whose periods mark an abbreviation, from one row per piece of text.

    Equal tokens are counted first, so that each is looked at once, and the texts are read once only.
    """
    tokens = texts.select(F.explode(F.split(clean_text(F.col(text)), " ")).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    period = F.when(F.col("token").rlike(_WORD_AND_PERIOD), F.col("n")).otherwise(0)
    words = tokens.select(last_word(F.col("token")).alias("word"), "n", period.alias("k"))
    counts = stored(words.where("word <> ''").groupBy("word").agg(F.sum("n").alias("n"), F.sum("k").alias("k")), "word-periods")
    # The general share is that of all words together.
    share = counts.agg((F.sum("k") / F.sum("n")).alias("share")).first().share or 0.0
    if not 0 < share < 1:
        return counts.select("word").limit(0)
    own = F.col("k") / F.col("n")
    rest = F.when(F.col("k") < F.col("n"), (F.col("n") - F.col("k")) * F.log((1 - own) / (1 - share))).otherwise(0.0)
    evidence = F.col("k") * F.log(own / share) + rest
    return counts.where((own > 0.5) & (evidence >= LEAST_EVIDENCE)).select("word")


def sentences_by_abbreviations(lines: DataFrame, abbreviations: DataFrame, unit: str = "work_id") -> DataFrame:
    """``(unit, sentence_no, sentence)`` of each unit's running text, its case kept.

    The text is the non-null lines in ``linenumber`` order, joined and with single spaces. A
    sentence ends at ``.``, ``!`` or ``?`` before a space, but not at the period of an abbreviation.
    """
    text = clean_text(F.col("text"))
    cut = lines.where(text != "").select(unit, "linenumber", F.posexplode(F.split(text, r"(?<=[.!?]) ")).alias("at", "piece"))
    word = F.when(F.col("piece").rlike(_WORD_AND_PERIOD), last_word(F.element_at(F.split("piece", " "), -1)))
    known = small_side(abbreviations.select(F.col("word").alias("last_word"), F.lit(True).alias("short")))
    marked = cut.withColumn("last_word", word).join(known, "last_word", "left")
    ends = F.col("piece").rlike(r"[.!?]$") & F.col("short").isNull()
    numbered = ordered_scan(
        marked.select(unit, "linenumber", "at", "piece", ends.alias("ends")),
        [unit],
        ["linenumber", "at"],
        block_of=block_by("linenumber"),
        exclusive_sums={"before": F.col("ends")},
    )
    whole = numbered.groupBy(unit, (F.col("before") + 1).cast("long").alias("sentence_no")).agg(
        F.array_sort(F.collect_list(F.struct("linenumber", "at", "piece"))).alias("pieces")
    )
    return whole.select(unit, "sentence_no", F.array_join("pieces.piece", " ").alias("sentence"))
