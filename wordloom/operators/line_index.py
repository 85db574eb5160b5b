"""Search lines by a pattern without reading them all.

The index lists, for every three-character piece (gram), the blocks of lines that hold it. A
pattern is searched for the grams that any match must contain; only blocks with all of them are
read, and their lines are matched in full. A pattern without such grams reads everything.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.joins import small_side
from wordloom.session import stored

GRAM = 3
# Lines of a block: ids that agree but for their last bits.
BLOCK_BITS = 7
# Matches before every character that starts a gram, which is its group.
_EVERY_GRAM = rf"(?s)(?=(.{{{GRAM}}}))"

# One step through a pattern: class of characters, escape, quantifier or single character.
_STEP = re.compile(r"\\[pP]\{[^}]*\}|\\.|\[\^?\]?(?:\\.|[^\]\\\[])*\]|\{\d+(?:,\d*)?\}|.", re.DOTALL)
# Flags, look-around, quoting and characters given by number: not worth following.
_UNUSUAL = re.compile(r"\(\?(?!:)|\\[QE0cuxk1-9]|\[[^\]]*\[|&&")


def required_grams(pattern: str) -> list[set[str]] | None:
    """Grams that a match must contain, one set for each top-level alternative; null if some have none.

    Only literal runs outside groups count. An optional or repeated character ends its run.
    """
    if _UNUSUAL.search(pattern):
        return None
    alternatives: list[list[str]] = [[""]]
    depth = 0
    for step in _STEP.findall(pattern):
        runs = alternatives[-1]
        literal = step[1:] if step[0] == "\\" and len(step) == 2 and not step[1].isalnum() else step
        if step in "()":
            depth += 1 if step == "(" else -1
            runs.append("")
        elif depth:
            continue
        elif step == "|":
            alternatives.append([""])
        elif step in "*?" or step[0] == "{":
            runs[-1] = runs[-1][:-1]
            runs.append("")
        elif len(literal) == 1 and (step != literal or step not in ".^$+"):
            runs[-1] += literal
        else:
            runs.append("")
    found = [{run[i : i + GRAM] for run in runs for i in range(len(run) - GRAM + 1)} for runs in alternatives]
    return found if all(found) else None


def write_line_index(lines: DataFrame, path: str, folders: int = 64) -> None:
    """Store ``lines`` (unique ``line_id``, ``text``, other columns) and their grams below ``path``.

    ``folders`` is how many parts a search can choose from; use more for more lines.
    """
    block = F.shiftright("line_id", BLOCK_BITS)
    placed = lines.withColumn("block", block).withColumn("folder", F.pmod(F.xxhash64("block"), F.lit(folders)).cast("int"))
    dealt = placed.hint("rebalance", F.col("folder")).sortWithinPartitions("folder", "block")
    dealt.write.partitionBy("folder").parquet(f"{path}/lines")
    # One pass over the text: to look up every place on its own would take the square of a long line's length.
    grams = F.transform("texts", lambda text: F.regexp_extract_all(text, F.lit(_EVERY_GRAM), F.lit(1)))
    written = lines.sparkSession.read.parquet(f"{path}/lines").where(F.length("text") >= GRAM)
    blocks = written.groupBy("folder", "block").agg(F.collect_list("text").alias("texts"))
    postings = blocks.select(F.explode(F.array_distinct(F.flatten(grams))).alias("gram"), "block", "folder")
    # Sorted, so that a search opens only the row groups of its grams.
    postings.repartition("gram").sortWithinPartitions("gram").write.parquet(f"{path}/grams")


def candidate_lines(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """The stored lines that can match a pattern, from the blocks that hold all its grams."""
    lines = spark.read.parquet(f"{path}/lines")
    needed = required_grams(pattern)
    if needed is None:
        return lines.drop("block", "folder")
    wanted = F.col("gram").isin(sorted(set().union(*needed)))
    held = spark.read.parquet(f"{path}/grams").where(wanted).groupBy("folder", "block").agg(F.collect_set("gram").alias("held"))
    complete = [F.forall(F.array(*map(F.lit, sorted(s))), lambda g: F.array_contains("held", g)) for s in needed]
    found = stored(held.where(reduce(Column.__or__, complete)).select("folder", "block"), "line-blocks")
    folders = [r.folder for r in found.select("folder").distinct().collect()]
    return lines.where(F.col("folder").isin(folders)).join(small_side(found), ["folder", "block"], "left_semi").drop("block", "folder")


def search_index(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """The stored lines that match a case-sensitive, unanchored pattern."""
    return candidate_lines(spark, path, pattern).where(F.col("text").rlike(pattern))
