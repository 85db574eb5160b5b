"""Find near-duplicate documents: a Jaccard join on word shingles with prefix filtering.

Documents are sets of distinct word shingles. All sets are put in one global
order, rare shingles first, and only the few rarest of each set (its prefix) are
joined: two sets with a similarity of at least the threshold must share a
shingle there. Pairs that meet are thinned out by the sizes of both sets, by the
position of the shared shingle, and by counting how many members of each set fall
into each of ``PARTS`` ranges, which bounds the overlap of the rest (a suffix
filter). What is left is verified once per pair on the full sets.

Large groups of copies never meet pair by pair. Equal sets are one node from the
start. In a first round the sets that share a shingle are lined up by length class
and by the place the shingle has in them; every set is compared only with the one
before it and with the first of its class. The first has the fewest rarer shingles:
it is the least edited copy and the likeliest to be similar to all others, so a
group of near copies nearly always hangs together after this round. After that,
only pairs whose ends are still in different components are looked at. Links inside
a component cannot change it, so the components are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm import words
from wordloom.llm.arrays import releasing, summed
from wordloom.llm.rows import row_key
from wordloom.operators.graph import connected_components
from wordloom.operators.joins import small_side
from wordloom.session import stored

SHINGLE = 5
PERCENT = 80
# Counters for the frequency of shingles; shingles share counters by their key.
COUNTERS = 1 << 19
PARTS = 64
# Comparisons with one set per task; a set with more is sent to several tasks.
FAN = 500
# Orders in which the first round lines up sets with a shingle at the same place.
ORDERS = 4


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle keys of each text; a shorter text is one shingle."""
    for pack in words.packs(words.ascii_bytes(column)):
        found = words.split_words(pack, words.lower_ascii(pack.data))
        shingles = words.window_keys(found.keys, SHINGLE)
        edge = np.searchsorted(found.text, np.arange(len(pack.bounds)))
        for a, b in zip(edge[:-1], edge[1:]):
            if b - a >= SHINGLE:
                yield words.distinct(shingles[a : b - SHINGLE + 1])
            else:
                yield words.window_keys(found.keys[a:b], b - a) if b > a else found.keys[:0]


def node_key(own: np.ndarray) -> int:
    """A key of a whole set; 0 is kept for the empty set."""
    total = np.array([len(own), own.sum(dtype=np.uint64), words.mix(own).sum(dtype=np.uint64)], dtype=np.uint64)
    return int(words.window_keys(total, 3).astype(np.int64)[0]) or 1 if len(own) else 0


def least_overlap(a, b, percent: int):
    """Fewest shared members with which sets of sizes a and b reach the similarity."""
    return -(-percent * (a + b) // (100 + percent))


def profiles(docs: DataFrame, percent: int) -> DataFrame:
    """(doc_id, row key, node, size, prefix, parts) of every document row."""

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for own in shingle_sets(batch.column(0)):
            np.add.at(total, (own % np.uint64(COUNTERS)).astype(np.int64), 1)

    texts = F.col("text").cast("binary")
    frequency = docs.sparkSession.sparkContext.broadcast(summed(docs.select(texts), COUNTERS, count))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequency.value
        for batch in batches:
            nodes, sizes, prefixes, parts = [], [], [], []
            for own in shingle_sets(batch.column(1)):
                n = len(own)
                order = np.argsort(counts[(own % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")
                nodes.append(node_key(own))
                sizes.append(n)
                prefixes.append(own[order[: n - -(-percent * n // 100) + 1]].astype(np.int64) if n else [])
                parts.append(np.bincount((own >> np.uint64(58)).astype(np.int64), minlength=PARTS))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array(nodes, pa.int64()),
                    pa.array(sizes, pa.int32()),
                    pa.array(prefixes, pa.list_(pa.int64())),
                    pa.array(parts, pa.list_(pa.int32())),
                ],
                names=["doc_id", "row", "node", "size", "prefix", "parts"],
            )

    schema = "doc_id long, row long, node long, size int, prefix array<long>, parts array<int>"
    return docs.select(F.col("doc_id").cast("long"), texts, row_key().alias("row")).mapInArrow(releasing(run), schema)


def neighbours(grams: DataFrame) -> DataFrame:
    """Pairs of the first round, from rows sorted by (gram, length class) within each partition.

    Every row is paired with the row before it and with the first row of its
    length class, so a gram with m sets gives at most 2 m pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = head = None  # (gram, node, size, place, length class)
        for batch in batches:
            rows = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                alike = last is not None and row[0] == last[0]
                if alike:
                    rows.append((*row[:4], *last[1:4]))
                if not alike or row[4] != head[4]:
                    head = row
                elif head is not last:
                    rows.append((*row[:4], *head[1:4]))
                last = row
            columns = list(zip(*rows)) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns],
                names=["gram", "node", "size", "place", "node2", "size2", "place2"],
            )

    schema = "gram long, node long, size long, place long, node2 long, size2 long, place2 long"
    return grams.mapInArrow(releasing(run), schema)


def may_link(percent: int) -> Column:
    """Length and positional filter on (size, place) and (size2, place2)."""
    a, b = F.col("size").cast("long"), F.col("size2").cast("long")
    left = F.least(a - F.col("place"), b - F.col("place2"))
    need = F.ceil((a + b) * percent / (100 + percent) - 1e-9)
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (left >= need)


def verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The (src, dst) pairs of nodes whose full sets reach the similarity."""
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    wanted = ends.join(nodes.select("node", "row"), "node").select("row")
    texts = docs.select(row_key().alias("row"), F.col("text").cast("binary"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = list(shingle_sets(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([node_key(s) for s in own], pa.int64()), pa.array([s.tobytes() for s in own], pa.binary())],
                names=["node", "members"],
            )

    members = texts.join(small_side(wanted), "row", "left_semi").mapInArrow(releasing(sets), "node long, members binary")
    members = members.dropDuplicates(["node"])  # repeated rows share their key
    # The end with more partners stays in a task's memory while its partners stream by.
    fans = pairs.groupBy("src").agg(F.ceil(F.count("*") / FAN).cast("int").alias("fans"))
    sent = pairs.join(fans, "src").withColumn("fan", F.pmod(F.xxhash64("dst"), F.col("fans")).cast("int"))
    moving = sent.join(members, F.col("dst") == F.col("node")).select("src", "fan", "dst", "members")
    resting = fans.join(members, F.col("src") == F.col("node")).select(
        "src", F.explode(F.sequence(F.lit(0), F.col("fans") - 1)).alias("fan"), F.lit(None).cast("long").alias("dst"), "members"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            found = []
            for src, dst, own in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                own = np.frombuffer(own.as_buffer(), dtype=np.uint64)
                if dst is None:
                    held = own.copy()
                else:
                    both = len(np.intersect1d(held, own, assume_unique=True))
                    if 100 * both >= percent * (len(held) + len(own) - both):
                        found.append((src, dst))
            columns = list(zip(*found)) if found else [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["src", "dst"])

    dealt = resting.unionAll(moving).repartition("src", "fan")
    return dealt.sortWithinPartitions("src", "fan", F.asc_nulls_first("dst")).mapInArrow(releasing(compare), "src long, dst long")


def similar_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, row key, n_shingles, component_id, component) of every document row.

    Documents link when their shingle sets have at least ``percent`` per cent of
    their union in common; ``component_id`` is the smallest ``doc_id`` reachable
    by links. A document without words links with nothing. Rows without an id
    take part and pass links on, but never name a component that has an id.
    Repeated rows are copies of each other. ``component`` is a key that is never
    null and differs between components, also where they share an id or have none.
    """
    every = stored(profiles(docs, percent), "shingle-profiles")
    # Any row of a node can stand for its set. It is known by its key, as its id may be missing or shared.
    nodes = every.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("row").alias("row"))
    nodes = stored(nodes, "shingle-nodes")
    own = every.join(nodes.select("node", "row"), ["node", "row"])
    order = F.pmod("gram", F.lit(ORDERS))
    # Sets of one class differ in length by no more than similar sets do; the borders move with the order.
    length_class = F.floor(F.log("size") / max(math.log(100 / percent), 1e-6) + order / ORDERS)
    grams = (
        own.select("node", F.col("size").cast("long"), F.posexplode("prefix").alias("place", "gram"))
        .select("gram", "node", "size", F.col("place").cast("long"), length_class.alias("class"))
        .repartition("gram")
        .sortWithinPartitions("gram", "class", "place", F.xxhash64("node", order), "node")
    )
    met = stored(neighbours(grams).where("node != node2"), "shingle-neighbours")

    def as_pairs(rows: DataFrame) -> DataFrame:
        return rows.select(F.least("node", "node2").alias("src"), F.greatest("node", "node2").alias("dst")).distinct()

    tried = stored(as_pairs(met.where(may_link(percent))), "shingle-pairs")
    links = stored(verified(tried, nodes, docs, percent), "shingle-links")
    groups = stored(connected_components(links), "shingle-groups")

    # Sets that share a gram, once each, with the component they are in so far.
    shared = (
        met.select("gram", "node", "size", "place")
        .unionAll(met.select("gram", "node2", "size2", "place2"))
        .distinct()
        .join(groups, F.col("node") == F.col("vertex"), "left")
        .select("gram", "node", "size", "place", F.coalesce("component", "node").alias("group"))
    )
    mixed = shared.groupBy("gram").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a < b")
    shared = stored(shared.join(mixed.select("gram"), "gram", "left_semi"), "shingle-shared")
    other = shared.toDF("gram", "node2", "size2", "place2", "group2")
    across = (
        shared.join(other, "gram")
        .where((F.col("group") < F.col("group2")) & may_link(percent))
        .select(F.least("node", "node2").alias("src"), F.greatest("node", "node2").alias("dst"))
        .distinct()
        .join(tried, ["src", "dst"], "left_anti")
    )
    parts = own.select("node", "size", "parts").dropDuplicates(["node"])
    overlap = F.aggregate(F.zip_with("parts", "parts2", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    need = F.ceil((F.col("size") + F.col("size2")) * percent / (100 + percent) - 1e-9)
    across = (
        across.join(parts.withColumnRenamed("node", "src"), "src")
        .join(parts.toDF("dst", "size2", "parts2"), "dst")
        .where(overlap >= need)
        .select("src", "dst")
    )
    across = stored(across, "shingle-across")
    if not across.isEmpty():
        links = links.unionAll(stored(verified(across, nodes, docs, percent), "shingle-links"))
        groups = connected_components(links)
    named = (
        groups.join(nodes, F.col("vertex") == F.col("node"))
        .select("node", "component", "doc_id")
    )
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = named.join(smallest, "component").select("node", "component", "component_id")
    alone = nodes.join(linked.select("node"), "node", "left_anti").select(
        "node", F.col("node").alias("component"), F.col("doc_id").alias("component_id")
    )
    return every.join(linked.unionAll(alone), "node", "left").select(
        "doc_id",
        "row",
        F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component", "row").alias("component"),
    )
