"""Pairs are counted where their sections are; no exchange carries the pairs themselves."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wordloom.operators import pair_counts, pairs
from wordloom.operators.graph import graph_edges, graph_vertices
from wordloom.operators.pairs import correlated_pairs, pairs_with, pairwise_count, pairwise_phi
from wordloom.plans import pairs as section_plans
from wordloom.session import stored
from wordloom.sources import corpus


def _sections(spark, n=300, words=40):
    """Made-up sections in which nearly all words meet."""
    everything = spark.range(n).select(F.col("id").alias("section"), F.explode(F.sequence(F.lit(1), F.lit(words))).alias("w"))
    return everything.where("hash(section, w) % 5 <> 0").select("section", F.concat(F.lit("w"), "w").alias("word"))


def _exchanges(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "\n".join(line for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_correlated_pairs_are_not_exchanged(spark):
    found = correlated_pairs(_sections(spark), "word", ["section"], 0.05)
    assert found.count() > 0
    assert "item1" not in _exchanges(found)


def test_counts_of_pairs_are_not_exchanged(spark):
    counted = pairwise_count(_sections(spark), "word", ["section"])
    assert counted.count() == 40 * 39
    assert "item1" not in _exchanges(counted)


def test_correlations_of_all_pairs_are_not_exchanged(spark):
    """Two words that never meet are a pair as well."""
    apart = spark.createDataFrame([(-1, "alone"), (-2, "lonely")], "section long, word string")
    scored = pairwise_phi(_sections(spark).unionAll(apart), "word", ["section"])
    assert scored.count() == 42 * 41
    assert "hashpartitioning(_i" not in _exchanges(scored)
    assert "item1" not in _exchanges(scored)


def test_ends_of_correlated_pairs_come_from_counts_that_are_not_exchanged(spark):
    edges = graph_edges(correlated_pairs(_sections(spark), "word", ["section"], 0.05), "item1", "item2", "correlation")
    vertices = graph_vertices(edges)
    assert vertices.count() > 0
    assert "item1" not in _exchanges(vertices)


def test_items_take_less_than_two_bytes_each_time_they_are_sent():
    """Made-up sections of 50 words out of 30,000, in 8 blocks that each meet all others."""
    blocks, sections = 8, np.random.default_rng(1).zipf(1.3, (2000, 50)) % 30_000
    batch = pa.RecordBatch.from_arrays([pa.array(list(sections.astype(np.int32)))], ["items"])
    rows = [r for b in pair_counts._pack(blocks)(iter([batch])) for r in b.to_pylist()]
    assert len(rows) == blocks * (blocks + 1) // 2
    assert sum(len(r[name]) for r in rows for name in pair_counts.SIDES) < 2 * sections.size * (blocks + 1)


def test_blocks_are_counted_in_tasks_of_their_own(spark):
    scored = pairwise_phi(_sections(spark), "word", ["section"])
    blocks = pair_counts.blocks_for(40, pairs.PAIR_CHUNK)
    assert "second#" in _exchanges(scored) and f", {blocks * (blocks + 1)})" in _exchanges(scored)


def test_tasks_that_pair_given_words_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(pairs, "ROWS_PER_TASK", 100)
    rows = _sections(spark)
    given = spark.createDataFrame([("w1",)], "word string")
    found = pairs_with(rows, "word", ["section"], given)
    assert f", {-(-rows.count() // 100)})" in _exchanges(found)
    assert found.count() == 39


def test_high_bytes_of_frequent_items_take_little_room():
    """Made-up sections of 50 words out of 30,000, numbered from the most frequent one."""
    blocks, sections = 8, np.random.default_rng(1).zipf(1.3, (2000, 50)) % 30_000
    batch = pa.RecordBatch.from_arrays([pa.array(list(sections.astype(np.int32)))], ["items"])
    rows = [r for b in pair_counts._pack(blocks)(iter([batch])) for r in b.to_pylist()]
    assert sum(len(r[name]) for r in rows for name in pair_counts.SIDES) < 0.77 * sections.size * (blocks + 1)


def test_section_words_exchange_the_text_once(spark, tmp_path, monkeypatch):
    """Made-up lines of one work, whose sections go on from one block of lines to the next."""
    lines = spark.range(9000).selectExpr("id AS line_id", "1L AS work_id", "id AS line_no", "concat('word', id % 7, ' the') AS text", "now() AS ingested_at")
    lines.write.parquet(f"{tmp_path}/book_lines.parquet")
    spark.createDataFrame([("the", "core")], "word string, lexicon string").write.parquet(f"{tmp_path}/stop_words.parquet")
    plans = []
    monkeypatch.setattr(section_plans, "stored", lambda df, name: plans.append(_exchanges(df)) or stored(df, name))
    found = section_plans.section_words(spark, str(tmp_path))
    assert not any("section" in line for line in plans[0].splitlines())
    want = Counter((line // 10, f"word{(line - 1) % 7}") for line in range(10, 9001))
    assert {(r.section, r.word): r.n for r in found.collect()} == want and found.count() == len(want)


def test_lines_are_numbered_in_tasks_that_follow_the_lines(spark, tmp_path, monkeypatch):
    lines = spark.range(9000).selectExpr("id AS line_id", "1L AS work_id", "id AS line_no", "'word' AS text", "now() AS ingested_at")
    lines.write.parquet(f"{tmp_path}/book_lines.parquet")
    monkeypatch.setattr(corpus, "LINES_PER_TASK", 800)
    numbered = corpus.book_lines(spark, str(tmp_path))
    assert ", 12)" in _exchanges(numbered)
    assert numbered.agg({"linenumber": "sum"}).first()[0] == 9000 * 9001 // 2
