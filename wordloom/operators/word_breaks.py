"""Put lost spaces back, by the likeliest way to cut a string into known words.

A word costs the logarithm of how rare it is, so the cheapest way to cut a string is its likeliest
reading if words follow each other at random. Costs are looked up inside the tasks; a
string is only ever compared with the vocabulary, never with other text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The commonest words that a vocabulary keeps: it is held in memory by every worker. Rarer words
# are still recovered where their neighbours are known.
MAX_WORDS = 300_000
# A piece that is no known word costs as much as a word seen this often, and more for every character.
UNKNOWN_COUNT = 0.1
UNKNOWN_CHARACTER = 1.8
LONGEST_UNKNOWN = 30


def cheapest_cuts(text: str, cost: Mapping[str, float], lengths: Sequence[int], unknown: float) -> list[str]:
    """The pieces of ``text`` with the smallest sum of costs; ``lengths`` are those a piece may have, ascending."""
    best, came_from = [0.0], [0]
    for end in range(1, len(text) + 1):
        least, at = math.inf, end - 1
        for length in lengths:
            start = end - length
            if start < 0:
                break
            price = cost.get(text[start:end])
            total = best[start] + (unknown + UNKNOWN_CHARACTER * length if price is None else price)
            if total < least:
                least, at = total, start
        best.append(least)
        came_from.append(at)
    cuts, end = [], len(text)
    while end:
        cuts.append(text[came_from[end] : end])
        end = came_from[end]
    return cuts[::-1]


def restore_spaces(damaged: DataFrame, word_counts: DataFrame, key: str, text: str, max_words: int = MAX_WORDS) -> DataFrame:
    """``(key, position, word)``: every string of ``damaged`` cut into words, in order.

    ``word_counts`` holds ``word`` and its count ``n`` in intact text. Joined, the words of a row give
    its string; null and empty strings have none. The ``max_words`` commonest words are used.
    """
    known = {r.word: r.n for r in word_counts.orderBy(F.desc("n"), "word").limit(max_words).collect()}
    total = sum(known.values()) or 1
    unknown = math.log(total / UNKNOWN_COUNT)
    lengths = sorted({*map(len, known), *range(1, LONGEST_UNKNOWN + 1)})
    cost = damaged.sparkSession.sparkContext.broadcast({w: math.log(total / n) for w, n in known.items()})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = [cheapest_cuts(t or "", cost.value, lengths, unknown) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cuts, pa.list_(pa.string()))], names=["key", "words"])

    kind = damaged.schema[key].dataType.simpleString()
    found = damaged.select(key, text).mapInArrow(cut, f"key {kind}, words array<string>")
    return found.select(F.col("key").alias(key), F.posexplode("words").alias("at", "word")).select(
        key, (F.col("at") + 1).cast("long").alias("position"), "word"
    )
