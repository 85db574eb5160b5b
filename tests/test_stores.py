"""Stored tables: batches touch only their buckets, and analyses read the stored words."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.conftest import data_dir, rows_of
from wordloom.plans import frequency, news, token_store
from wordloom.sources.tables import BOOK_LINES_SCHEMA, NEWS_ARTICLES_SCHEMA, read_table


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    """A store that got the odd tables' lines in two halves."""
    store = token_store.token_store(spark, str(tmp_path_factory.mktemp("store")), buckets=8)
    raw = read_table(spark, data_dir("odd"), "book_lines")
    token_store.add_lines(store, raw.where("line_id % 3 = 0"))
    token_store.add_lines(store, raw)
    return store


def test_analyses_of_stored_words_equal_those_of_raw_lines(spark, filled):
    root = data_dir("odd")
    assert rows_of(token_store.stored_term_frequency(filled)) == rows_of(frequency.term_frequency(spark, root))
    assert rows_of(token_store.stored_tf_idf(filled)) == rows_of(frequency.tf_idf_by_book(spark, root))


def test_stored_analyses_need_no_exchange_by_work(filled):
    for analysis in (token_store.stored_term_frequency, token_store.stored_tf_idf):
        plan = analysis(filled)._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(work_id" not in plan and "regexp_extract_all" not in plan


def test_repeated_and_interrupted_batches_change_nothing(spark, filled, monkeypatch):
    before, log, folders = rows_of(filled.read("words")), rows_of(token_store.batch_log(filled)), filled.folders()
    raw = read_table(spark, data_dir("odd"), "book_lines")
    token_store.add_lines(filled, raw)
    assert filled.folders() == folders
    # Made-up line of a new work; the merge stops before its commit.
    line = spark.createDataFrame([(10**9, 10**9, 1, "new words", dt.datetime(2026, 7, 1))], BOOK_LINES_SCHEMA)
    with monkeypatch.context() as stop:
        stop.setattr(filled, "commit", lambda *_: None)
        token_store.add_lines(filled, line)
    assert rows_of(filled.read("words")) == before and rows_of(token_store.batch_log(filled)) == log
    token_store.add_lines(filled, line)
    changed = {b for b, f in filled.folders().items() if folders.get(b) != f}
    assert changed == set(filled.touched(line)) and len(rows_of(filled.read("words"))) == len(before) + 2


def test_small_article_batch_rewrites_only_its_buckets(spark, tmp_path):
    batch = spark.read.schema(NEWS_ARTICLES_SCHEMA).parquet(f"{data_dir('odd')}/news_articles.parquet")
    table = news.upsert_articles_into(spark, batch, f"{tmp_path}/a", buckets=16)
    store = news.article_store(spark, f"{tmp_path}/a", 16)
    before, rows = store.folders(), rows_of(table)
    one = batch.where("article_id is not null").limit(1)
    assert rows_of(news.upsert_articles_into(spark, one, f"{tmp_path}/a", buckets=16)) == rows
    assert {b for b, f in store.folders().items() if before.get(b) != f} == set(store.touched(one))


def test_article_ties_do_not_depend_on_arrival(spark, tmp_path):
    """Made-up versions that arrived at once and differ in one column each."""
    at = dt.datetime(2026, 1, 1)
    base = {"article_id": "a", "heading": "H", "author": "A", "published_at": at, "received_at": at, "places": ["x"], "topics": ["t"], "language": "en", "text": "same"}
    others = {"heading": "I", "author": "B", "places": ["y"], "language": "fr", "topics": ["u"], "published_at": dt.datetime(2026, 1, 2)}
    for i, (column, value) in enumerate(others.items()):
        versions = [spark.createDataFrame([v], NEWS_ARTICLES_SCHEMA) for v in (base, base | {column: value})]
        for j, order in enumerate((versions, versions[::-1])):
            for batch in order:
                got = news.upsert_articles_into(spark, batch, os.path.join(tmp_path, f"{i}-{j}"), buckets=1)
            assert got.first()[column] == value


def test_stored_words_are_written_where_their_lines_are(spark, tmp_path, monkeypatch):
    """Made-up line; lines are dealt into buckets once, and their words follow without an exchange."""
    store = token_store.token_store(spark, f"{tmp_path}/s", buckets=2)
    dealt, hint = [], DataFrame.hint
    monkeypatch.setattr(DataFrame, "hint", lambda df, name, *by: (name == "rebalance" and dealt.append(df.columns)) or hint(df, name, *by))
    token_store.add_lines(store, spark.createDataFrame([(1, 1, 1, "new words", dt.datetime(2026, 7, 1))], BOOK_LINES_SCHEMA))
    assert dealt and not any("position" in columns for columns in dealt)
    assert store.read("words").count() == 2
