"""Jobs that write tables: reruns and restarts give the same result, never double counts."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import regex
from pyspark.sql import functions as F

from tests.conftest import assert_same, data_dir, duck_views, rows_of
from wordloom.functions.text import WORD_PATTERN_RE2
from wordloom.plans import lines, news
from wordloom.sources.tables import BOOK_LINES_SCHEMA, NEWS_ARTICLES_SCHEMA
from wordloom.streaming import jobs


def test_ingest_book_lines_rerun_is_identical(spark, tmp_path):
    root = data_dir("odd")
    args = (f"{root}/book_lines.parquet", f"{root}/works.parquet")
    first = rows_of(lines.ingest_book_lines_to(spark, *args, f"{tmp_path}/clean", f"{tmp_path}/q"))
    again = rows_of(lines.ingest_book_lines_to(spark, *args, f"{tmp_path}/clean", f"{tmp_path}/q"))
    assert first == again
    assert len({r[0] for r in first}) == len(first)


def test_upsert_same_batch_twice_and_in_parts(spark, tmp_path):
    root = data_dir("odd")
    batch = spark.read.schema(NEWS_ARTICLES_SCHEMA).parquet(f"{root}/news_articles.parquet")
    once = rows_of(news.upsert_articles_into(spark, batch, f"{tmp_path}/a"))
    twice = rows_of(news.upsert_articles_into(spark, batch, f"{tmp_path}/a"))
    assert once == twice
    # The same rows delivered in two batches, later arrivals first, give the same table.
    late = batch.filter(F.col("received_at") >= "2025-06-01")
    early = batch.filter(~(F.col("received_at") >= "2025-06-01") | F.col("received_at").isNull())
    news.upsert_articles_into(spark, late, f"{tmp_path}/b")
    split = rows_of(news.upsert_articles_into(spark, early, f"{tmp_path}/b"))
    assert split == once


def _line_rows(start_id, texts, day):
    return [
        (start_id + i, 1 + i % 2, i, t, dt.datetime(2026, 1, day, 10, i % 60))
        for i, t in enumerate(texts)
    ]


def test_streaming_word_counts_restart_without_double_counting(spark, tmp_path):
    # Made-up lines; the third file repeats a line of the first and brings a late row.
    files = [
        _line_rows(1, ["the cat sat", "the dog ran", None], 5),
        _line_rows(10, ["a cat, a dog", "", "Don't stop"], 6),
        _line_rows(1, ["the cat sat"], 5) + _line_rows(20, ["late cat"], 1),
    ]
    source = f"{tmp_path}/source"
    os.makedirs(source)
    out, ck = f"{tmp_path}/out", f"{tmp_path}/ck"
    for i, rows in enumerate(files):
        df = spark.createDataFrame(rows, BOOK_LINES_SCHEMA)
        df.coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/staging{i}")
        name = [f for f in os.listdir(f"{tmp_path}/staging{i}") if f.endswith(".parquet")][0]
        os.rename(f"{tmp_path}/staging{i}/{name}", f"{source}/part{i}.parquet")
        if i >= 1:  # run after the second and after the third file: a restart
            jobs.word_count_stream(spark, source, out, ck, max_files=1)
    got = {(r.work_id, r.word): r.n for r in jobs.word_count_table(spark, out).collect()}
    seen = {}
    for rows in files:
        for line_id, work_id, _no, text, _at in rows:
            seen[line_id] = (work_id, text)
    want = Counter()
    for work_id, text in seen.values():
        for w in regex.findall(WORD_PATTERN_RE2, (text or "").lower()):
            want[(work_id, w)] += 1
    assert got == dict(want)


def _deliver(df, staging, source, name):
    """Put a table into the source folder as one new file."""
    df.coalesce(1).write.parquet(f"{staging}/{name}")
    part = [f for f in os.listdir(f"{staging}/{name}") if f.endswith(".parquet")][0]
    os.makedirs(source, exist_ok=True)
    os.rename(f"{staging}/{name}/{part}", f"{source}/{name}.parquet")


def test_streaming_word_counts_of_lines_delivered_newest_first(spark, tmp_path):
    root = data_dir("sf0.001")
    every = spark.read.schema(BOOK_LINES_SCHEMA).parquet(f"{root}/book_lines.parquet")
    cuts = ["2026-01-01", "2026-02-15", "2026-04-01", "2026-05-15", "2027-01-01"]
    source, out, ck = f"{tmp_path}/source", f"{tmp_path}/out", f"{tmp_path}/ck"
    for i, (a, b) in reversed(list(enumerate(zip(cuts, cuts[1:])))):
        part = every.filter((F.col("ingested_at") >= a) & (F.col("ingested_at") < b))
        assert not part.isEmpty()
        _deliver(part, f"{tmp_path}/staging", source, f"part{i}")
        jobs.word_count_stream(spark, source, out, ck)  # a restart between the files
    assert_same(jobs.word_count_table(spark, out), duck_views(root), jobs.STREAMING_WORD_COUNTS_SQL)


def test_article_corrections_late_articles_and_copies(spark, tmp_path):
    # Made-up articles: (id, received day, text) in three deliveries.
    def row(key, day, text):
        at = dt.datetime(2026, 1, 1) + dt.timedelta(days=day)
        return (key, None, None, dt.datetime(2026, 1, 1), at, None, [], "en", text)

    deliveries = [
        [row("corrected", 100, "wrong harbour"), row("copied", 100, "harbour bridge")],
        [row("corrected", 101, "the the"), row("late", 2, "ancient bridge")],
        [row("copied", 100, "harbour bridge"), row("corrected", 99, "older draft")],
    ]
    stops = spark.createDataFrame([("the", "core")], "word string, lexicon string")
    source, out, ck = f"{tmp_path}/source", f"{tmp_path}/out", f"{tmp_path}/ck"
    for i, rows in enumerate(deliveries):
        _deliver(spark.createDataFrame(rows, NEWS_ARTICLES_SCHEMA), f"{tmp_path}/staging", source, f"part{i}")
        jobs.article_version_stream(spark, source, stops, out, ck)
    got = {r.word: r.n for r in jobs.article_term_table(spark, out).collect()}
    assert got == {"harbour": 1, "bridge": 2, "ancient": 1}
