"""Exact top-k inner-product search with ball trees.

Candidates are dealt into shards; each task builds a ball tree over its shard
and answers a block of queries by branch and bound. A node with centre c and
radius r cannot hold a score above ``q . c + |q| r``, so nodes are visited in
falling order of that bound and a query stops when the bound falls below its
current k-th score. The k-th score is shared between shards: a first pass looks
only at each shard's most promising leaf and the k-th best score over all shards
becomes every shard's starting point.

Vectors are integer vectors held as doubles, whose products are exact up to
2 ** 53.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 64
# Queries per block; a block is sent to every shard, so it is bounded in size.
QUERY_BLOCK = 8192
SHARD_ROWS = 16384

HIT_SCHEMA = "query_id long, vec_id long, score long"


class BallTree:
    """Balanced ball tree in arrays: node i has children 2i+1 and 2i+2, leaves hold row ranges."""

    def __init__(self, vectors: np.ndarray) -> None:
        n = len(vectors)
        self.depth = max(0, int(np.ceil(np.log2(max(1, n) / LEAF))))
        self.order = np.arange(n)
        ranges = [(0, n)]
        for i in range(2**self.depth - 1):
            a, b = ranges[i]
            own = self.order[a:b]
            middle = (b - a) // 2
            if b - a > 1:
                points = vectors[own]
                far = points[np.argmax(((points - points[0]) ** 2).sum(1))]
                other = points[np.argmax(((points - far) ** 2).sum(1))]
                self.order[a:b] = own[np.argpartition(points @ (other - far), middle)]
            ranges += [(a, a + middle), (a + middle, b)]
        self.ranges = ranges[2**self.depth - 1 :]
        self.vectors = vectors[self.order]
        self.centre = np.zeros((len(self.ranges), vectors.shape[1]))
        self.radius = np.zeros(len(self.ranges))
        for i, (a, b) in enumerate(self.ranges):
            if b > a:
                self.centre[i] = self.vectors[a:b].mean(0)
                self.radius[i] = np.sqrt(((self.vectors[a:b] - self.centre[i]) ** 2).sum(1).max())

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Upper bound of the inner product of each query with each leaf's vectors."""
        norm = np.sqrt((queries**2).sum(1))
        slack = 1 + 1e-9 * norm[:, None] * (np.abs(self.radius) + 1)
        return queries @ self.centre.T + norm[:, None] * self.radius + slack


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        keep = np.flatnonzero(scores >= edge)
    else:
        keep = np.arange(len(scores))
    return keep[np.lexsort((ids[keep], -scores[keep]))][:k]


def search_shard(tree, ids, query_ids, queries, floor, k, leaves=None):
    """Top k of one shard for each query; only scores of at least ``floor`` are of interest."""
    bound = tree.bounds(queries)
    order = np.argsort(-bound, axis=1)[:, :leaves]
    for q, own in enumerate(query_ids):
        scores, found, least = np.zeros(0), np.zeros(0, dtype=np.int64), floor[q]
        for leaf in order[q]:
            if bound[q, leaf] < least:
                break
            a, b = tree.ranges[leaf]
            s = tree.vectors[a:b] @ queries[q]
            keep = (s >= least) & (ids[a:b] != own)
            if keep.any():
                scores = np.concatenate((scores, s[keep]))
                found = np.concatenate((found, ids[a:b][keep]))
                top = best(scores, found, k)
                scores, found = scores[top], found[top]
                if len(scores) == k:
                    least = max(least, scores[-1])
        yield own, found, scores


def usable_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """(vec_id, v) with v = floor(scale * x); rows with null or non-finite parts are left out."""
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (
        vectors.select(F.col("vec_id").cast("long"), x.alias("embedding"))
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad)
        .select("vec_id", F.transform("embedding", lambda v: F.floor(v * scale).cast("double")).alias("v"))
    )


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's k candidates of highest inner product, ties to the smaller ``vec_id``.

    Both tables hold ``vec_id`` and ``v`` (array of doubles with whole values). A
    vector is never its own result; a query with fewer than k candidates gets all
    of them. Vectors meet only vectors of their own length. Repeated candidate
    rows count once per row; repeated query rows count once.
    """
    spark = vectors.sparkSession
    rows = vectors.count()
    shards = max(1, -(-rows // SHARD_ROWS))
    dealt = vectors.repartition(shards, F.xxhash64("vec_id", "v"))

    def scan(block, floors, leaves):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(list(batches))
            if not table.num_rows:
                return
            ids = table.column(0).to_numpy()
            size = np.array([len(v) for v in table.column(1)])
            flat = table.column(1).combine_chunks().flatten().to_numpy(zero_copy_only=False)
            start = np.cumsum(size) - size
            for dim, (query_ids, matrix) in block.value.items():
                own = np.flatnonzero(size == dim)
                if not len(own):
                    continue
                tree = BallTree(flat[start[own][:, None] + np.arange(dim)])
                known = floors.value if floors else {}
                floor = np.array([known.get(q, -np.inf) for q in query_ids.tolist()])
                out = [[], [], []]
                for q, found, scores in search_shard(
                    tree, ids[own][tree.order], query_ids.tolist(), matrix, floor, k, leaves
                ):
                    out[0].append(np.full(len(found), q))
                    out[1].append(found)
                    out[2].append(scores.astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c).astype(np.int64)) for c in out],
                    names=["query_id", "vec_id", "score"],
                )

        return run

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(hits: DataFrame) -> DataFrame:
        return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    parts = []
    for block in _query_blocks(queries):
        sent = spark.sparkContext.broadcast(block)
        first = ranked(dealt.mapInArrow(scan(sent, None, 1), HIT_SCHEMA))
        kth = first.where(F.col("rank") == k).select("query_id", "score").collect()
        floors = spark.sparkContext.broadcast({r.query_id: r.score for r in kth})
        parts.append(ranked(dealt.mapInArrow(scan(sent, floors, None), HIT_SCHEMA)))
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionAll, parts).select("query_id", "rank", "vec_id", "score")


def _query_blocks(queries: DataFrame) -> Iterator[dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Distinct queries in bounded blocks, each as {vector length: (ids, matrix)}."""
    block: dict[int, dict[int, list]] = {}
    rows = 0
    for row in queries.select("vec_id", "v").toLocalIterator():
        if len(row.v):
            block.setdefault(len(row.v), {})[row.vec_id] = row.v
            rows += 1
        if rows == QUERY_BLOCK:
            yield _matrices(block)
            block, rows = {}, 0
    if block:
        yield _matrices(block)


def _matrices(block: dict) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    return {d: (np.array(list(x)), np.array(list(x.values()), dtype=float)) for d, x in block.items()}
