"""The trie of conversation prefixes, by range minima over sorted common prefixes.

Conversations that begin with the same turns share those turns' nodes, so a
trie shows what a cache of prefixes would save. The trie is never built link by
link. Conversations are sorted by their turns; two neighbours share as many
nodes as their common prefix is long, and the members of a node are a run of
neighbours whose common prefixes reach its depth. A sparse table answers range
minima over the common prefixes, and every candidate prefix searches the two ends
of its run in it on its own. Everything below a node lies inside its run, so
sums over a subtree are differences of running sums.

Spark sorts and splits the conversations, as digests of their turns, into ranges of
bounded size; equal conversations are split by id, so no number of copies makes a
range large. A node whose run goes on in a neighbouring range is reported in
parts and added up afterwards; these are only prefixes of a range's first or
last conversation. A single conversation's digests have to fit in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.operators.joins import small_side
from wordloom.session import stored

# Turns (and conversations) that one task sorts and searches.
RANGE_TURNS = 1 << 19
DIGEST_BYTES = 16
NO_END = hashlib.sha256(b"").hexdigest()

NODES = {
    "conv_id": pa.int64(),
    "depth": pa.int64(),
    "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(),
    "n_children": pa.int64(),
    "n_leaves": pa.int64(),
    "saved_tokens": pa.int64(),
    "ends_sha256": pa.string(),
}
# Nodes that other ranges hold as well have a name; their parts are added up by it.
SHARED = {"name": pa.binary(), "parent": pa.binary(), "part": pa.int64(), "ends": pa.binary()}


def _ddl(types: dict[str, pa.DataType]) -> str:
    names = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return ", ".join(f"{n} {names[t]}" for n, t in types.items())


def gather_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from one row per turn with ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by number, null first; equal numbers by role, then text.
    A null role or text is empty. Rows without a conversation id are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


class RangeMinimum:
    """Minima of any run of an array in constant time, from minima of runs of doubling length."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Smallest value at the positions ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        out = np.empty(len(first), dtype=self.levels[0].dtype)
        for k in np.unique(level).tolist():
            own = np.flatnonzero(level == k)
            out[own] = np.minimum(self.levels[k][first[own]], self.levels[k][last[own] - 2**k + 1])
        return out

    def reach(self, at: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How far each position can move while all values it passes are at least ``least``.

        Value i lies between the positions i - 1 and i; ``step`` is 1 for the
        right and -1 for the left. The search halves its stride at every level.
        """
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            low = at + 1 if step > 0 else at - 2**k + 1
            inside = (low >= 1) & (low < len(self.levels[k]))
            go = inside & (self.levels[k][np.where(inside, low, 0)] >= least)
            at[go] += step * 2**k
        return at


def _common(units: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each sequence and the one before it, from the second on."""
    least = np.minimum(size[1:], size[:-1])
    pair = np.repeat(np.arange(len(least)), least)
    offset = np.arange(len(pair)) - np.repeat(np.cumsum(least) - least, least)
    differ = np.flatnonzero((units[start[1:][pair] + offset] != units[start[:-1][pair] + offset]).any(1))
    np.minimum.at(least, pair[differ], offset[differ])
    return least


def _prefix_names(sequence: bytes, depth: int) -> list[bytes]:
    """A digest of every prefix of up to ``depth`` turns."""
    running = hashlib.sha256()
    names = [running.digest()]
    for at in range(0, depth * DIGEST_BYTES, DIGEST_BYTES):
        running.update(sequence[at : at + DIGEST_BYTES])
        names.append(running.digest())
    return names


def range_nodes(ids: np.ndarray, sequences: list[bytes], lengths: np.ndarray, before: bytes | None, after: bytes | None, part: int) -> pa.Table:
    """The nodes of one sorted range of conversations.

    ``lengths`` holds the text lengths of all turns in a row; ``before`` and
    ``after`` are the neighbouring conversations in other ranges, if any.
    """
    n = len(ids)
    around = [before or b"", *sequences, after or b""]
    sizes = np.array([len(s) // DIGEST_BYTES for s in around])
    units = np.frombuffer(b"".join(around), dtype=np.uint64).reshape(-1, DIGEST_BYTES // 8)
    common = _common(units, np.cumsum(sizes) - sizes, sizes)  # common[i]: conversation i with the one before it
    if before is None:
        common[0] = -1
    if after is None:
        common[n] = -1
    size = sizes[1:-1]
    table = RangeMinimum(common[:n])

    # Conversation i is the first to hold its prefixes longer than common[i]; the
    # first one also stands for those that began in an earlier range.
    least = common[:n] + 1
    least[0] = 0
    count = size - least + 1
    begin = np.cumsum(count) - count
    first = np.repeat(np.arange(n), count)
    depth = np.arange(len(first)) - begin[first] + least[first]
    left, right = table.reach(first, depth, -1), table.reach(first, depth, 1)

    # Running sums of text lengths: within each conversation, and over conversations.
    text = np.concatenate(([0], np.cumsum(lengths)))
    turn = np.cumsum(size) - size
    upto = text[turn[first] + np.maximum(depth - 1, 0)] - text[turn[first]]  # before the node's own turn
    whole = text[turn + size] - text[turn]
    new = text[turn + size] - text[turn + np.maximum(common[:n], 0)]  # in nodes that begin here
    all_text, new_text = (np.concatenate(([0], np.cumsum(x))) for x in (whole, new))
    members = right - left + 1
    saved = all_text[right + 1] - all_text[left] - members * upto
    saved -= new_text[right + 1] - new_text[left + 1] + np.minimum(whole[left] - upto, new[left])

    # A leaf is counted where its last member ends.
    leaf = np.concatenate(([0], np.cumsum(common[1:] < size)))
    # The parent of a conversation's first new node belongs to an earlier conversation.
    holder = np.where(depth - 1 >= least[first], first, table.reach(first, depth - 1, -1))
    parent = np.where(depth > 0, begin[holder] + depth - 1 - least[holder], -1)
    begins = (depth > 0) & ((first > 0) | (depth > common[0]))
    children = np.bincount(parent[begins], minlength=len(first))

    smallest = RangeMinimum(ids).minimum(left, right)
    names: list[bytes | None] = [None] * len(first)
    for shared, sequence, limit in (((left == 0) & (depth <= common[0]), sequences[0], common[0]), ((right == n - 1) & (depth <= common[n]), sequences[-1], common[n])):
        known = _prefix_names(sequence, int(limit)) if limit >= 0 else []
        for i in np.flatnonzero(shared).tolist():
            names[i] = known[depth[i]]

    # Members that end at a node stand first in its run, in the order of their ids.
    same = np.concatenate((common[1:n] == np.minimum(size[1:], size[:-1]), [False])) & np.concatenate((size[1:] == size[:-1], [False]))
    ends: list[bytes] = [b""] * len(first)
    at = 0
    for stop in (np.flatnonzero(~same) + 1).tolist():
        ends[begin[at] + size[at] - least[at]] = ",".join(map(str, ids[at:stop].tolist())).encode()
        at = stop
    shared = np.array([x is not None for x in names])
    up = np.where(parent >= 0, parent, 0)
    away = (parent >= 0) & shared[up]
    columns = {
        "conv_id": smallest,
        "depth": depth,
        "parent_conv_id": pa.array(smallest[up], mask=(parent < 0) | away),
        "n_convs": members,
        "n_children": children,
        "n_leaves": leaf[right + 1] - leaf[left],
        "saved_tokens": saved,
        "ends_sha256": [None if s else hashlib.sha256(e).hexdigest() if e else NO_END for s, e in zip(shared.tolist(), ends)],
        "name": names,
        "parent": [names[p] if a else None for p, a in zip(up.tolist(), away.tolist())],
        "part": np.full(len(first), part),
        "ends": [e if s else None for s, e in zip(shared.tolist(), ends)],
    }
    return pa.table({n: pa.array(columns[n], t) if not isinstance(columns[n], pa.Array) else columns[n] for n, t in (NODES | SHARED).items()})


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from their parts, which arrive node by node in the order of the ranges."""

    def emit(node: dict, digest) -> pa.RecordBatch:
        row = node | {"ends_sha256": digest.hexdigest(), "ends": None}
        return pa.RecordBatch.from_pylist([row], schema=pa.schema(list((NODES | SHARED).items())))

    node, digest, ended = None, None, False
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            if node is None or node["name"] != row["name"]:
                if node is not None:
                    yield emit(node, digest)
                node, digest, ended = row, hashlib.sha256(row["ends"]), bool(row["ends"])
                continue
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
            for n in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[n] += row[n]
            if row["ends"]:
                digest.update(b"," * ended + row["ends"])
                ended = True
    if node is not None:
        yield emit(node, digest)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from one row (conv_id, turns) per conversation.

    ``turns`` is an array of (role, text) in order; null is no turns. Members of a node are the
    conversations that start with its sequence; the root, at depth 0, has all of
    them. Nodes are known by their smallest member ``conv_id`` and their ``depth``.

    * ``parent_conv_id``: the parent's smallest member (root: null)
    * ``n_convs``, ``n_children``: members and child nodes
    * ``n_leaves``: nodes without children in the subtree, itself included
    * ``saved_tokens``: over the subtree, characters of each node's last text times its members but one
    * ``ends_sha256``: digest of the ids of members that end here, ascending and comma-joined

    Conversations without an id are left out; without any conversation there is no root either.
    """

    def digest(turn):
        role, text = F.coalesce(turn.role, F.lit("")), F.coalesce(turn.text, F.lit(""))
        return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))

    turns = F.coalesce("turns", F.array())
    sequences = stored(
        conversations.where(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("long"),
            F.unhex(F.array_join(F.transform(turns, digest), "")).alias("sequence"),
            F.transform(turns, lambda t: F.length(F.coalesce(t.text, F.lit(""))).cast("long")).alias("lengths"),
        ),
        "turn-digests",
    )
    total = sequences.agg(F.sum(F.size("lengths") + 1)).first()[0] or 0
    ranges = sequences.repartitionByRange(-(-total // RANGE_TURNS) or 1, "sequence", "conv_id").sortWithinPartitions("sequence", "conv_id")
    ranges = stored(ranges.select("*", F.monotonically_increasing_id().alias("place")), "sorted-conversations")
    ranges = ranges.withColumn("part", F.shiftright("place", 33))
    order = Window.orderBy("part")
    edges = ranges.groupBy("part").agg(F.min("sequence").alias("first"), F.max("sequence").alias("last"))
    edges = edges.select("part", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))

    def search(rows: pa.Table, edge: pa.Table) -> pa.Table:
        rows = rows.sort_by("place").combine_chunks()
        lengths = rows["lengths"].combine_chunks().flatten().to_numpy()
        before, after = edge["before"][0].as_py(), edge["after"][0].as_py()
        return range_nodes(rows["conv_id"].to_numpy(), rows["sequence"].to_pylist(), lengths, before, after, edge["part"][0].as_py())

    found = ranges.groupBy("part").cogroup(edges.groupBy("part")).applyInArrow(search, _ddl(NODES | SHARED))
    found = stored(found, "trie-nodes")
    parts = found.where("name is not null").repartition("name").sortWithinPartitions("name", "part")
    shared = stored(parts.mapInArrow(_add_parts, _ddl(NODES | SHARED)), "shared-nodes")
    parents = small_side(shared.select(F.col("name").alias("parent"), F.col("conv_id").alias("above")))
    nodes = found.where("name is null").unionAll(shared).join(parents, "parent", "left")
    return nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*NODES)
