"""Shards of equal size whose documents resemble each other, by a k-d tree.

A node of the tree holds the documents of one region of the metadata space. It is
cut along the dimension in which its documents spread widest, at the weighted
median, so that each side gets the bytes of its shards; a node of one shard is a
leaf. All nodes of a level are cut together.

Medians are found without sorting: a pass adds up the bytes of 1,024 intervals
per node, and the next pass looks only into the interval that holds the median.
Where one value alone holds more than can be balanced (a source with a third of
all documents, say), a hash of the documents continues the order, so a cut can go
through any value and through any number of copies. What reaches Spark's driver is one row per node
and pass.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.llm.rows import text_bytes
from wordloom.operators.joins import small_side
from wordloom.session import stored

# Intervals per node and pass, as a power of two.
INTERVAL_BITS = 10
# A cut may miss its share by this part of a shard.
SLACK = 1e-4
# Rows that are numbered in one task.
BLOCK_ROWS = 1 << 18
FARTHEST = 2**61  # places beyond it count as equal
ORDER_END = 2**62


def positions(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """The columns' places on axes of whole numbers; null counts as 0 or empty.

    Numbers, dates and booleans stand for themselves (dates in days, times in
    seconds, fractions cut off), text for the first seven bytes after the beginning that all values share.
    """
    texts = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    ends = df.agg(F.lit(0), *[f(F.col(c).cast("binary")) for c in texts for f in (F.min, F.max)]).first()[1:]
    shared = {c: len(os.path.commonprefix([ends[2 * i] or b"", ends[2 * i + 1] or b""])) for i, c in enumerate(texts)}
    return [_position(df, c, shared.get(c, 0)) for c in columns]


def _position(df: DataFrame, column: str, shared: int) -> Column:
    kind, value = df.schema[column].dataType, F.col(column)
    if isinstance(kind, T.StringType):
        start = F.substring(value.cast("binary"), shared + 1, 7)
        whole = F.conv(F.rpad(F.hex(start), 14, "0"), 16, 10).cast("long")
    elif isinstance(kind, T.DateType):
        whole = F.unix_date(value).cast("long")
    else:
        whole = F.greatest(F.lit(-float(FARTHEST)), F.least(value.cast("double"), F.lit(float(FARTHEST)))).cast("long")
    return F.coalesce(whole, F.lit(0))


class Tree:
    """The cuts made so far: a node's documents up to (cut, order) go left, the others right."""

    def __init__(self, shards: int) -> None:
        self.shards = np.array([shards])  # of each node
        self.first = np.array([0])  # its first shard
        self.left = np.array([-1])  # its left child; the right one follows
        self.axis, self.cut, self.order = (np.zeros(1, dtype=np.int64) for _ in range(3))
        self.whole: list[int] = []  # extent of every dimension over all documents

    def leaves(self) -> np.ndarray:
        """Nodes that are still to be cut."""
        return np.flatnonzero((self.left < 0) & (self.shards > 1))

    def split(self, node: int, axis: int, cut: int, order: int) -> None:
        half = self.shards[node] // 2
        self.axis[node], self.cut[node], self.order[node], self.left[node] = axis, cut, order, len(self.left)
        self.shards = np.append(self.shards, [half, self.shards[node] - half])
        self.first = np.append(self.first, [self.first[node], self.first[node] + half])
        self.left = np.append(self.left, [-1, -1])
        self.axis, self.cut, self.order = (np.append(x, [0, 0]) for x in (self.axis, self.cut, self.order))

    def node_of(self, places: np.ndarray, order: np.ndarray) -> np.ndarray:
        """The lowest node that holds each document; ``places`` has one row per dimension."""
        node, all_rows = np.zeros(len(order), dtype=np.int64), np.arange(len(order))
        while True:
            going = self.left[node] >= 0
            if not going.any():
                return node
            value, cut = places[self.axis[node], all_rows], self.cut[node]
            right = (value > cut) | ((value == cut) & (order > self.order[node]))
            node = np.where(going, self.left[node] + right, node)


def _columns(batch: pa.RecordBatch, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    return np.stack([batch.column(f"place_{i}").to_numpy() for i in range(dimensions)]), batch.column("order").to_numpy()


def _widest(points: DataFrame, tree: Tree, dimensions: int) -> dict[int, tuple]:
    """(axis, smallest, largest, bytes) of every node that is to be cut."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, order = _columns(batch, dimensions)
            node = tree.node_of(places, order)
            own = np.isin(node, leaves)
            arrays = [node[own], batch.column("size").to_numpy()[own], *places[:, own]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names=names)

    leaves = tree.leaves()
    names = ["node", "size", *(f"place_{i}" for i in range(dimensions))]
    found = points.mapInArrow(locate, ", ".join(f"{n} long" for n in names))
    ends = [f(f"place_{i}") for i in range(dimensions) for f in (F.min, F.max)]
    rows = found.groupBy("node").agg(F.sum("size"), *ends).collect()
    # Dimensions are compared by the part of the whole axis that a node still covers.
    if rows and not tree.whole:
        tree.whole = [max(1, rows[0][3 + 2 * i] - rows[0][2 + 2 * i]) for i in range(dimensions)]
    out = {}
    for r in rows:
        width = [(r[3 + 2 * i] - r[2 + 2 * i]) / tree.whole[i] for i in range(dimensions)]
        axis = int(np.argmax(width))
        out[r.node] = (axis, r[2 + 2 * axis], r[3 + 2 * axis], r[1])
    return out


def _cut_level(points: DataFrame, tree: Tree, dimensions: int, slack: float) -> None:
    """Cut every node of more than one shard at its weighted median."""
    spread = _widest(points, tree, dimensions)
    nodes = tree.leaves()
    # Per node: axis, value whose hash order is searched (or none), interval, bytes wanted from it on.
    axis, fixed, low, high, wanted = (np.zeros(len(tree.left), dtype=np.int64) for _ in range(5))
    by_order, open_ = (np.zeros(len(tree.left), dtype=bool) for _ in range(2))
    cuts: dict[int, tuple[int, int]] = {}
    for node in nodes.tolist():
        if node not in spread:  # no documents
            cuts[node] = (0, 0)
            continue
        axis[node], low[node], high[node], size = spread[node]
        wanted[node] = size * int(tree.shards[node] // 2) // int(tree.shards[node])
        open_[node] = True

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.array([max(0, int(h - l).bit_length() - INTERVAL_BITS) for l, h in zip(low.tolist(), high.tolist())])
        for batch in batches:
            places, order = _columns(batch, dimensions)
            node = tree.node_of(places, order)
            value = places[axis[node], np.arange(len(node))]
            at = np.where(by_order[node], order, value)
            own = open_[node] & (~by_order[node] | (value == fixed[node])) & (at >= low[node]) & (at <= high[node])
            node, at = node[own], at[own]
            interval = (at - low[node]) >> shift[node]
            arrays = [node, interval, at, batch.column("size").to_numpy()[own], wanted[node]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names=["node", "interval", "at", "size", "wanted"])

    upto = Window.partitionBy("node").orderBy("interval")
    while open_.any():
        counted = points.mapInArrow(count, "node long, interval long, at long, size long, wanted long")
        sums = counted.groupBy("node", "interval").agg(
            F.sum("size").alias("size"), F.min("at").alias("low"), F.max("at").alias("high"), F.first("wanted").alias("wanted")
        )
        sums = sums.withColumn("upto", F.sum("size").over(upto)).where(F.col("upto") >= F.col("wanted"))
        first = sums.groupBy("node").agg(F.min_by(F.struct("low", "high", "size", "upto"), "interval").alias("x")).select("node", "x.*")
        for r in first.collect():
            n = r.node
            before = r.upto - r.size
            if r.size <= slack or (by_order[n] and r.low == r.high):
                # Small enough: the interval goes to the side where the cut misses its share by less.
                whole = r.upto - wanted[n] <= wanted[n] - before
                end = r.high if whole else r.low - 1
                cuts[n] = (int(fixed[n]), end) if by_order[n] else (end, ORDER_END)
                open_[n] = False
            else:
                wanted[n] -= before
                low[n], high[n] = r.low, r.high
                if not by_order[n] and r.low == r.high:
                    by_order[n], fixed[n], low[n], high[n] = True, r.low, 0, ORDER_END
    for node in nodes.tolist():
        tree.split(node, int(axis[node]), *cuts[node])


def kd_shards(docs: DataFrame, dimensions: Sequence[str], shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document row, in shards of nearly equal bytes.

    ``dimensions`` names the metadata columns by which documents are kept together. A
    row's ``size`` is its text's bytes plus one, null as empty. ``slot`` numbers the rows of a shard
    from 0 without gaps, in hashed order, so a reader of one shard sees its documents mixed.
    A shard deviates from its share by a document or ``SLACK`` per level; only a document larger
    than a shard's share makes a larger one. With fewer rows than shards some stay empty.
    """
    places = [x.alias(f"place_{i}") for i, x in enumerate(positions(docs, dimensions))]
    # The low bits set equal rows apart.
    order = F.shiftleft(F.xxhash64("doc_id", text_bytes()).bitwiseAND(F.lit(2**42 - 1)), 20) + F.monotonically_increasing_id() % 2**20
    columns = [F.col("doc_id"), (F.length(text_bytes()) + 1).cast("long").alias("size"), F.crc32(text_bytes()).alias("text_crc32")]
    points = stored(docs.select(*columns, order.alias("order"), *places), "document-metadata")
    rows, total = points.agg(F.count("*"), F.sum("size")).first()
    tree = Tree(shards)
    while len(tree.leaves()):
        _cut_level(points, tree, len(dimensions), SLACK * (total or 0) / shards)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = tree.first[tree.node_of(*_columns(batch, len(dimensions)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(shard, pa.int32())], names=["doc_id", "size", "text_crc32", "order", "shard"])

    kind = T.StructType(points.schema.fields[:4]).add("shard", T.IntegerType())
    blocks = -(-rows // (shards * BLOCK_ROWS)) or 1
    block = (F.col("order") / (2.0**62 / blocks)).cast("int")
    placed = stored(points.mapInArrow(assign, kind).withColumn("block", block), "placed-documents")
    # Rows are numbered within blocks; a block starts where the ones before it end.
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    slot = F.row_number().over(Window.partitionBy("shard", "block").orderBy("order")) - 1 + F.col("start")
    return placed.join(small_side(starts), ["shard", "block"]).select("doc_id", "size", "text_crc32", "shard", slot.cast("long").alias("slot"))
