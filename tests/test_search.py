"""Searches that skip what cannot match give the results of those that look at everything."""

from __future__ import annotations

import random
import time

import pytest

from tests.conftest import rows_of
from wordloom.operators.line_index import candidate_lines, required_grams, search_index, write_line_index
from wordloom.operators.pairs import compatible_pairs, correlated_pairs, pairwise_phi, presence


@pytest.mark.parametrize(
    "pattern, grams",
    [
        (r"eq\.", [{"eq."}]),
        ("abcd", [{"abc", "bcd"}]),
        ("abcd?e", [{"abc"}]),
        ("abc+de", [{"abc"}]),
        ("ab{1,3}cde", [{"cde"}]),
        ("abc|xyz1", [{"abc"}, {"xyz", "yz1"}]),
        (r"abc(x|y)*\d[def]ghi", [{"abc", "ghi"}]),
        ("abc|x", None),
        ("(?i)abc", None),
        (r"\Qabc\E", None),
        (r"a.c", None),
        ("", None),
    ],
)
def test_grams_that_a_match_must_hold(pattern, grams):
    assert required_grams(pattern) == grams


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    """Made-up lines; a few hold a rare word."""
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["sun", "moon", "é.x", "Ab c", "1,000"], k=rng.randint(0, 6))) for _ in range(4000)]
    for i in (5, 6, 3999):
        texts[i] += " eq. zebra 12"
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(-1, None), (-2, "ze"), (10**12, "zebra")]
    df = spark.createDataFrame(rows, "line_id long, text string")
    path = str(tmp_path_factory.mktemp("index"))
    write_line_index(df, path)
    return df, path


@pytest.mark.parametrize("pattern", [r"eq\. z", "zebra|moon sun moon", r"z[ae]b?ra \d+", "ze", "nothing here", r"é\.x+ Ab", "(?i)ZEBRA"])
def test_index_finds_the_lines_of_a_full_scan(spark, indexed, pattern):
    df, path = indexed
    assert rows_of(search_index(spark, path, pattern)) == rows_of(df.where(df.text.rlike(pattern)))


def test_index_reads_only_blocks_that_can_match(spark, indexed):
    _, path = indexed
    assert candidate_lines(spark, path, "zebra").count() <= 3 * 128
    assert candidate_lines(spark, path, "nothing here").count() == 0


@pytest.mark.parametrize("threshold", [0.15, 0.5, 0.99])
def test_pruned_correlations_equal_all_correlations(spark, threshold):
    """Made-up sections; one holds every word, one word is in every section, some always go together."""
    rng = random.Random(1)
    rows = [(s, f"w{w}") for s in range(150) for w in range(40) if rng.random() < 0.9 ** (w / 2 + 1) ** 1.3 or s == 7]
    rows += [(s, "everywhere") for s in range(150)] + [(s, w) for s in range(0, 150, 9) for w in ("twin", "pair")]
    df = spark.createDataFrame(rows, "section long, word string")
    every = pairwise_phi(df, "word", ["section"], met_only=True)
    assert rows_of(correlated_pairs(df, "word", ["section"], threshold)) == rows_of(every.where(f"correlation > {threshold}"))
    pres = presence(df, "word", ["section"])
    counts = pres.groupBy("word").agg({"*": "count"}).withColumnRenamed("count(1)", "_a")
    fewer = compatible_pairs(pres, counts, "word", ["section"], 150, threshold).select("item1", "item2").distinct().count()
    assert fewer < every.count() / 2


def test_long_line_is_indexed_in_one_pass(spark, tmp_path):
    """Made-up line of 400,000 characters; looking up each of its places on its own takes many minutes."""
    df = spark.createDataFrame([(1, "ab c" * 100_000 + "zebra")], "line_id long, text string")
    start = time.monotonic()
    write_line_index(df, f"{tmp_path}/long")
    assert time.monotonic() - start < 60
    assert [r.line_id for r in search_index(spark, f"{tmp_path}/long", "zebra").collect()] == [1]
