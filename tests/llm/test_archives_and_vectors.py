"""Archives by round trip and vector search by brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from wordloom.llm import top_k, warc
from wordloom.llm.elias_fano import EliasFano


def test_archive_round_trip_with_small_chunks(spark, tmp_path):
    rows = [
        (1, "http://a\r\nX: y", b"WARC/1.1\r\n" * 40),
        (6, "é", b"WARC/1.1\r\n" * 40),
        (2, None, b""),
        (3, "u", None),
        (4, "u", bytes(range(256)) * 30),
        (5, "u", b"x" * 50 + b"WARC/1.1"),
        (None, "u", b"short"),
    ]
    df = spark.createDataFrame(rows, "key long, uri string, payload binary")
    warc.write_archive(warc.with_revisits(df), f"{tmp_path}/archive", chunk_bytes=101)
    got = warc.record_table(warc.read_archive(spark, f"{tmp_path}/archive")).collect()
    want = {
        (k, "revisit" if k == 6 else "response", 1 if k == 6 else None, len(p or b""), hashlib.sha256(p or b"").hexdigest())
        for k, _, p in rows
    }
    assert len(got) == len(rows) and {tuple(r) for r in got} == want


def test_top_k_equals_brute_force(spark):
    rng = random.Random(2)
    vectors = [(i, [rng.randint(-3, 3) / 4 for _ in range(4)]) for i in range(700)]
    odd = [(701, None), (702, [1.0, None, 0.0, 0.0]), (703, [float("nan")] * 4), (None, [1.0] * 4), (704, [1.0, 2.0]), (705, [])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    usable = top_k.usable_vectors(df, 4.0)
    got = top_k.top_k(usable, usable.where("vec_id % 50 = 0 or vec_id = 704"), 5).collect()
    matrix = np.floor(np.array([v for _, v in vectors]) * 4)
    want = set()
    for q in range(0, 700, 50):
        scores = matrix @ matrix[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        want |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in got} == want


def test_elias_fano_finds_and_returns_values():
    rng = np.random.default_rng(4)
    for size, top in ((0, 1), (1, 5), (1000, 900), (5000, 2**62)):
        values = np.unique(rng.integers(0, top, size, dtype=np.uint64))
        table = EliasFano(values)
        asked = np.concatenate((values, rng.integers(0, top, 500, dtype=np.uint64)))
        where = {int(v): i for i, v in enumerate(values)}
        assert table.find(asked).tolist() == [where.get(int(v), -1) for v in asked]
        assert (table.get(np.arange(len(values))) == values).all()
