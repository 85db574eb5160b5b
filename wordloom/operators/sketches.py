"""Approximate counting with stated error bounds.

* Distinct words per group: HyperLogLog++ (``approx_count_distinct``) merges
  fixed-size sketches instead of shuffling every (group, word) pair. Groups
  whose estimate is small are recounted exactly, which is cheap because they
  are small.
* Heavy hitters: every task keeps a fixed number of counters (Misra and Gries). When new words
  need room, the same amount is taken off all counters; ``1 / epsilon`` counters lose at most
  ``epsilon * N`` that way. Counters of different tasks add up, and adding all that was taken
  off gives ``f <= n <= f + epsilon * N`` for every word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.ranking import first_k
from wordloom.session import stored


def approx_distinct(
    df: DataFrame,
    group: str,
    item: str,
    *,
    rsd: float = 0.01,
    exact_below: int = 2000,
) -> DataFrame:
    """``(group, items, distinct)``: occurrences and estimated distinct items per group.

    ``rsd`` is the relative standard deviation of the HyperLogLog++ estimate.
    Groups estimated below ``exact_below`` are counted exactly.
    """
    est = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("items"),
        F.approx_count_distinct(item, rsd).alias("_est"),
    )
    small = est.filter(F.col("_est") < exact_below).select(group)
    exact = (
        df.join(small, group, "left_semi")
        .select(group, item)
        .distinct()
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return est.join(exact, group, "left").select(
        group, "items", F.coalesce("_exact", "_est").cast("bigint").alias("distinct")
    )


def _add_counts(counts: pd.Series, more: pd.Series, size: int, keep: int) -> tuple[pd.Series, int]:
    """Add up two sets of counters and cut them back to ``size``; also what was taken off each.

    If there are more, the largest count that has no place is taken off all of them. The ``keep``
    largest stay even if nothing is left of them, so that a short list is never the result.
    """
    counts = counts.add(more, fill_value=0).astype("int64")
    if len(counts) <= size:
        return counts, 0
    largest = counts.nlargest(size + 1)
    off = int(largest.iloc[-1])
    left = (largest.iloc[:-1] - off).clip(lower=0)
    return left[(left > 0) | (np.arange(size) < keep)], off


def _local_heavy(size: int, keep: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, slack = pd.Series(dtype="int64"), 0
        for batch in batches:
            counts, off = _add_counts(counts, batch["word"].value_counts(), size, keep)
            slack += off
        yield pd.DataFrame({"words": [counts.index.tolist()], "counts": [counts.tolist()], "slack": [slack]})

    return run


def heavy_hitters(words: DataFrame, k: int = 100, epsilon: float = 0.001) -> DataFrame:
    """``(word, n)``: the ``k`` words with the largest estimates, ``f <= n <= f + epsilon*N``.

    Every word whose true count exceeds the k-th largest by more than
    ``epsilon * N`` is returned, and every returned word's count is at least
    the k-th largest minus ``epsilon * N``. Null words are not counted.
    """
    size = max(k, math.ceil(1 / epsilon))
    counters = words.select("word").mapInPandas(_local_heavy(size, k), "words array<string>, counts array<long>, slack long")
    # One row per task; stored, so that counters and slack come from the same run.
    local = stored(counters, "heavy-hitters")
    slack = local.agg(F.sum("slack")).first()[0] or 0
    found = local.select(F.explode(F.arrays_zip("words", "counts")).alias("x")).groupBy(F.col("x.words").alias("word"))
    return first_k(found.agg((F.sum("x.counts") + slack).cast("bigint").alias("n")), [F.desc("n"), F.asc("word")], k).select("word", "n")
