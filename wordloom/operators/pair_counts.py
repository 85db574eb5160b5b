"""How many features (sections) hold both items of a pair, counted block by block.

Pairs are quadratic in the items of a feature, so they are never written down one by one.
Items are numbered and dealt into blocks. For every two blocks, the features that hold items of
both are sent to one task as packed numbers, and that task counts the pairs in a matrix
of fixed size. What is exchanged grows with the items of the features, not with their pairs.
Counts leave a task as rows of its matrix, so that pairs only come apart where they are used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Blocks that a small vocabulary is cut into as well, so that several tasks share the work.
LEAST_BLOCKS = 8
# Items of features that are packed together.
PACKED_ITEMS = 4_000_000
# Pairs listed, and counts returned, at a time.
STEP = 2_000_000
# Most items of a block, so that two bytes hold an item's place in it and the number of items.
LARGEST_BLOCK = (1 << 16) - 1

# Numbers of items per feature, and the items, of the first and the second block.
SIDES = ("first_sizes", "first_items", "second_sizes", "second_items")
TYPES = [pa.int32()] * 2 + [pa.binary()] * len(SIDES)


def _packed(values: np.ndarray) -> bytes:
    """Numbers of two bytes, compressed; first all low bytes, then the high ones, which are mostly 0."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 2).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(2, -1).T.copy().view(np.uint16).ravel()


def _pack(blocks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For every two blocks, the items of the features that hold items of both, feature by feature."""

    def packed(lists: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        sizes = np.concatenate([x.value_lengths().to_numpy() for x in lists])
        items = np.concatenate([x.flatten().to_numpy() for x in lists])
        order = np.argsort(items % blocks, kind="stable")
        ends = np.cumsum(np.bincount(items % blocks, minlength=blocks))[:-1]
        features = np.split(np.repeat(np.arange(len(sizes)), sizes)[order], ends)
        own = [np.bincount(x, minlength=len(sizes)).astype(np.uint16) for x in features]
        places = np.split((items[order] // blocks).astype(np.uint16), ends)
        for first in range(blocks):
            for second in range(first, blocks):
                both = (own[first] > 0) & (own[second] > 0)
                if both.any():
                    sides = [(own[b][both], places[b][np.repeat(both, own[b])]) for b in (first, second)]
                    values = [[first], [second], *([_packed(part)] for side in sides for part in side)]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, values, TYPES)), ["first", "second", *SIDES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch.column(0))
            held += len(batch.column(0).flatten())
            if held >= PACKED_ITEMS:
                yield from packed(waiting)
                waiting, held = [], 0
        if held:
            yield from packed(waiting)

    return run


def _pairs(row: dict[str, bytes], width: int) -> Iterator[np.ndarray]:
    """Cells of all pairs of a packed row, some at a time."""
    first_sizes, first, second_sizes, second = (_unpacked(row[name]) for name in SIDES)
    partners = np.repeat(second_sizes, first_sizes).astype(np.int64)
    starts = np.repeat(np.cumsum(second_sizes, dtype=np.int64) - second_sizes, first_sizes)
    ends = np.cumsum(partners)
    at = 0
    while at < len(first):
        done = ends[at] - partners[at]
        upto = max(at + 1, int(np.searchsorted(ends, done + STEP, "right")))
        n = partners[at:upto]
        shift = starts[at:upto] - (ends[at:upto] - n - done)
        yield np.repeat(first[at:upto].astype(np.int64) * width, n) + second[np.arange(n.sum()) + np.repeat(shift, n)]
        at = upto


def _count(blocks: int, items: int, unmet: bool, once: bool) -> Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the pairs of two blocks and return the rows of their matrix, and its columns unless ``once``."""
    width = -(-items // blocks)

    def lines(counts: np.ndarray, own: int, other: int) -> Iterator[pa.RecordBatch]:
        counts = counts[: len(range(own, items, blocks)), : len(range(other, items, blocks))]
        step = max(1, STEP // width)
        for start in range(0, len(counts), step):
            part = counts[start : start + step]
            at = np.arange(len(part)) if unmet else np.flatnonzero(part.any(1))
            ends = np.arange(len(at) + 1, dtype=np.int32) * part.shape[1]
            columns = [(at + start) * blocks + own, np.full(len(at), other)]
            shared = pa.ListArray.from_arrays(pa.array(ends), pa.array(part[at].ravel()))
            yield pa.RecordBatch.from_arrays([*(pa.array(x.astype(np.int32)) for x in columns), shared], ["i", "block", "shared"])

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = (part.as_py() for part in key)
        counts = np.zeros(width * width, np.int64)
        waiting, held = [], 0
        for batch in batches:
            for row in batch.select(SIDES).to_pylist():
                if not row[SIDES[0]]:
                    continue
                for cells in _pairs(row, width):
                    waiting.append(cells)
                    held += len(cells)
                    if held >= max(STEP, len(counts) // 2):
                        counts += np.bincount(np.concatenate(waiting), minlength=len(counts))
                        waiting, held = [], 0
        if held:
            counts += np.bincount(np.concatenate(waiting), minlength=len(counts))
        del waiting
        counts = counts.reshape(width, width)
        yield from lines(counts, first, second)
        if first != second and not once:
            yield from lines(counts.T, second, first)

    return run


def blocks_for(items: int, block: int) -> int:
    """How many blocks of at most ``block`` items there are; item ``i`` is in block ``i % blocks``."""
    return max(LEAST_BLOCKS, -(-items // min(block, LARGEST_BLOCK)))


def count_pairs(
    placed: DataFrame, number: str, feature: Sequence[str], items: int, blocks: int, *, unmet: bool = False, once: bool = False
) -> DataFrame:
    """``(i, block, shared)``: how many features an item shares with each item of a block, in their order.

    ``placed`` has one row per feature and item, whose ``number`` is 0 to ``items - 1``. An item's place in its
    own block counts its features. With ``unmet`` there is a row for every item and block, also without a
    shared feature. With ``once`` two different blocks are compared in one direction only.
    """
    lists = placed.groupBy(*feature).agg(F.collect_list(F.col(number).cast("int")).alias("items")).select("items")
    packed = lists.mapInArrow(_pack(blocks), "first int, second int, " + ", ".join(f"{name} binary" for name in SIDES))
    if unmet:
        numbers = placed.sparkSession.range(blocks).select(F.col("id").cast("int").alias("first"))
        every = numbers.join(numbers.withColumnRenamed("first", "second"), F.col("first") <= F.col("second"))
        none = F.lit(b"")
        packed = packed.unionAll(every.select("first", "second", *[none.alias(name) for name in SIDES]))
    # Few bytes are a lot of work here, so small partitions must not be merged.
    dealt = packed.repartition(blocks * (blocks + 1), "first", "second")
    return dealt.groupBy("first", "second").applyInArrow(_count(blocks, items, unmet, once), "i int, block int, shared array<long>")
