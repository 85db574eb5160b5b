"""Shards by their promises and clusters by brute force, on made-up rows."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from wordloom.llm import bisector_clusters, kd_shards


def test_shards_have_equal_bytes_and_gapless_slots(spark, monkeypatch):
    """A third of all rows share every metadata value and another part is one repeated row."""
    monkeypatch.setattr(kd_shards, "BLOCK_ROWS", 50)
    rng = random.Random(3)
    rows = [(i, "é" * rng.randint(0, 400), "hot", 7.0, "x") for i in range(1200)]
    rows += [(i, "b" * rng.randint(0, 400), rng.choice(["a", "b", None, "cé"]), rng.random() * 1e30, "x") for i in range(1200, 3000)]
    rows += [(5000, "same", "hot", None, "x")] * 300 + [(None, None, None, float("nan"), None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double, place_0 string")
    got = kd_shards.kd_shards(docs, ["source", "score"], 7).collect()
    size = lambda t: len((t or "").encode()) + 1
    want = Counter((d, size(t), zlib.crc32((t or "").encode())) for d, t, *_ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == want
    slots, total = defaultdict(list), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        total[r.shard] += r.size
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(total.values()) - min(total.values()) <= 4 * 801  # a document at each of the tree's levels


def test_shards_keep_like_documents_together(spark):
    rows = [(i, "word", f"source {i % 8}") for i in range(800)]
    got = kd_shards.kd_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["source"], 8)
    assert {(r.doc_id % 8, r.shard) for r in got.collect()} == {(i, i) for i in range(8)}


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_documents_than_shards(spark, count):
    docs = spark.createDataFrame([(i, "x", None) for i in range(count)], "doc_id long, text string, source string")
    assert [r.slot for r in kd_shards.kd_shards(docs, ["source"], 16).collect()] == [0] * count


def nearest(v, centroids):
    return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))


def test_clusters_equal_brute_force(spark):
    """Small whole numbers give many ties; one vector makes up a third of all rows."""
    rng = random.Random(8)
    rows = [(i, [rng.randint(-3, 3) / 2 for _ in range(3)]) for i in range(600)] + [(i, [1.0, -1.0, 0.5]) for i in range(600, 900)]
    odd = [(1000, None), (1001, [1.0, None, 0.0]), (1002, [float("nan")] * 3), (1003, [float("-inf")] * 3), (1004, [1.0]), (1005, []), (1006, [1e30] * 3)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = bisector_clusters.whole_vectors(df, 3, 2.0)
    whole = {i: [int(2 * x) for x in v] for i, v in rows} | {1006: [bisector_clusters.GREATEST] * 3}
    centroids = first = [whole[i] for i in range(9)] + [[999] * 3]  # the last one stays empty at first
    for _ in range(4):
        members = defaultdict(list)
        for v in whole.values():
            members[nearest(v, centroids)[1]].append(v)
        centroids = [[sum(x) // len(members[i]) for x in zip(*members[i])] if members[i] else c for i, c in enumerate(centroids)]
    found = {i: nearest(v, centroids) for i, v in whole.items()}
    inertia = Counter()
    for d, c in found.values():
        inertia[c] += d
    want = {(i, c, d, inertia[c], sum(inertia.values()), tuple(centroids[c])) for i, (d, c) in found.items()}
    got = bisector_clusters.clusters(vectors, first, 4).collect()
    assert len(got) == len(want) and {(*r[:5], tuple(r[5])) for r in got} == want


def test_no_vectors_make_no_clusters(spark):
    empty = bisector_clusters.whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), 3)
    assert bisector_clusters.clusters(empty, [], 2).collect() == [] == bisector_clusters.clusters(empty, [[1, 2, 3]], 2).collect()
