"""Remove passages that an earlier document already holds, by a compacted De Bruijn graph.

Every window of ``WINDOW`` consecutive words is an edge of the collection's
De Bruijn graph; a passage that several documents share is a path they all walk.
Moving single edges would cost one row per word, so paths are compacted:

1. As documents are read, consecutive edges with the same anchor become one path
   with its source coordinates (document, first word, number of edges).
2. Joined by anchor, paths that only one document walks drop out. Where all
   documents that pass an anchor walk the same path, the graph does not branch
   there and the whole path is settled by its smallest document.
3. Only paths at branches are opened again: the source coordinates of one
   occurrence per distinct path fetch its edges from the text, and each edge is
   settled by the smallest document that walks it.

A word is removed when an edge over it is walked by a smaller document. Edges are
told apart by anchor and edge fingerprint together, 128 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm import words
from wordloom.llm.rows import row_key, text_bytes
from wordloom.llm.runs import anchored_runs, window_at
from wordloom.operators.joins import small_side
from wordloom.session import stored

WINDOW = 50
# Words of the grams among which anchors are chosen.
GRAM = 10


def identified(docs: DataFrame, *more: Column) -> DataFrame:
    """(row, rank, doc_id, text, more): a key for the row and the place of its document in the order.

    Rows without an id come after all others; they can lose passages to any
    document with an id and none of them loses to another.
    """
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        row_key().alias("row"),
        F.coalesce(doc_id, F.lit(2**63 - 1)).alias("rank"),
        doc_id.alias("doc_id"),
        text_bytes().alias("text"),
        *more,
    )


def read_paths(texts: DataFrame) -> DataFrame:
    """One row per path: row, rank, start (word), edges, anchor, path."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, rank = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for pack in words.packs(words.ascii_bytes(batch.column(2))):
                found = words.split_words(pack)
                runs = anchored_runs(found.keys, found.text, WINDOW, GRAM)
                first = np.searchsorted(found.text, np.arange(len(pack.bounds)))
                text = found.text[runs.start] if len(runs.start) else runs.start
                columns = [
                    row[pack.first + text],
                    rank[pack.first + text],
                    (runs.start - first[text]).astype(np.int32),
                    runs.count.astype(np.int32),
                    runs.anchor.astype(np.int64),
                    runs.key.astype(np.int64),
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], names=["row", "rank", "start", "edges", "anchor", "path"]
                )

    schema = "row long, rank long, start int, edges int, anchor long, path long"
    return texts.select("row", "rank", "text").mapInArrow(run, schema)


def open_paths(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(anchor, path, place, edge) for each path given by its coordinates (row, start, edges, anchor, path)."""
    requests = wanted.groupBy("row").agg(F.collect_list(F.struct("start", "edges", "anchor", "path")).alias("paths"))
    there = texts.join(small_side(requests.select("row")), "row", "left_semi").dropDuplicates(["row"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, paths in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys = np.concatenate([words.split_words(p).keys for p in words.packs([text])])
                grams = words.window_keys(keys, GRAM)
                start, edges, anchor, path = (
                    paths.values.field(i).to_numpy() for i in range(4)
                )
                own = np.repeat(np.arange(len(start)), edges)
                place = np.arange(len(own)) - np.repeat(np.cumsum(edges) - edges, edges)
                edge = window_at(grams, start[own] + place, WINDOW, GRAM).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[own]), pa.array(path[own]), pa.array(place.astype(np.int32)), pa.array(edge)],
                    names=["anchor", "path", "place", "edge"],
                )

    joined = there.select("row", "text").join(requests, "row").select("text", "paths")
    return joined.mapInArrow(run, "anchor long, path long, place int, edge long")


def _bits(flags: Column) -> Column:
    """An array of booleans as the bits of a long, first entry lowest."""
    powers = F.transform(flags, lambda x, i: F.when(x, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(powers, F.lit(0).cast("long"), lambda a, b: a + b)


def repeated_edges(texts: DataFrame) -> DataFrame:
    """(row, start, hit): paths with the bits of those edges that a smaller document walks."""
    paths = stored(read_paths(texts), "passage-paths")
    at = paths.groupBy("anchor").agg(
        F.min("rank").alias("low"), F.max("rank").alias("high"), F.min("path").alias("a"), F.max("path").alias("b")
    )
    at = at.where("low < high").select("anchor", "low", (F.col("a") != F.col("b")).alias("branches"))
    shared = stored(paths.join(at, "anchor"), "passage-shared")
    straight = shared.where("not branches and rank > low").select(
        "row", "start", F.expr("shiftleft(1L, edges) - 1").alias("hit")
    )

    # One occurrence of every path at a branch, the smallest document's, stands for all.
    branching = shared.where("branches")
    distinct = branching.groupBy("anchor", "path").agg(F.min(F.struct("rank", "row", "start", "edges")).alias("source"))
    distinct = stored(distinct.select("anchor", "path", "source.*"), "passage-branches")
    edges = stored(open_paths(texts, distinct), "passage-edges")
    walked = edges.join(distinct.select("anchor", "path", "rank"), ["anchor", "path"])
    smallest = walked.groupBy("anchor", "edge").agg(F.min("rank").alias("least"))
    settled = (
        edges.join(smallest, ["anchor", "edge"])
        .groupBy("anchor", "path")
        .agg(F.array_sort(F.collect_list(F.struct("place", "least"))).alias("least"))
    )
    branched = branching.join(settled, ["anchor", "path"]).select(
        "row", "start", _bits(F.transform("least", lambda x: x.least < F.col("rank"))).alias("hit")
    )
    return straight.unionAll(branched.where("hit != 0"))


def cut_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every document row; ``kept`` joins the words left by blanks.

    Null and empty texts have no words; texts shorter than a window lose none.
    Repeated rows of one document are the same document and lose nothing to each
    other.
    """
    texts = identified(docs)
    hits = repeated_edges(texts).groupBy("row").agg(F.collect_list(F.struct("start", "hit")).alias("hits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, hits in zip(batch.column(1).to_pylist(), batch.column(2)):
                own = text.split()  # bytes split at exactly the six white-space bytes
                counts.append(len(own))
                if hits.is_valid:
                    start, hit = (hits.values.field(i).to_numpy() for i in range(2))
                    edge = (hit[:, None] >> np.arange(WINDOW - GRAM + 1)) & 1 > 0
                    at = (start[:, None] + np.arange(WINDOW - GRAM + 1))[edge]
                    change = np.zeros(len(own) + 1, dtype=np.int64)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + WINDOW, -1)
                    stays = np.cumsum(change[:-1]) == 0
                    own = [w for w, s in zip(own, stays.tolist()) if s]
                removed.append(counts[-1] - len(own))
                kept.append(b" ".join(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    joined = texts.join(hits, "row", "left").select("doc_id", "text", "hits")
    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept binary")
