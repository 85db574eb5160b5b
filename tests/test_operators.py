"""Operators on small hand-built rows, checked against plain-Python versions.

Block sizes and chunk sizes are set tiny so that every row crosses the block
or salt boundaries that only large inputs reach with the defaults.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import regex
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from wordloom.functions.text import SENTENCE_PATTERN, WORD_PATTERN_RE2, words
from wordloom.operators.graph import connected_components
from wordloom.operators.matrix import sparse_rows, with_vector
from wordloom.operators.pairs import pairwise_count, pairwise_phi
from wordloom.operators.ranking import levels_by_value
from wordloom.operators.scan import block_by, ordered_scan
from wordloom.operators.sketches import heavy_hitters
from wordloom.operators.tokens import sentences, sequence_ngrams, text_ngrams, text_segments
from wordloom.sources.lines import number_lines

# Made-up lines for the tests, with the awkward cases the tokenizer must handle.
ODD_TEXTS = [
    "Don't stop — it’s 1,000 miles, not 3.5!",
    "_Very_ well; the U.S. army met at 12:3.",
    "CHAPTER XIV",
    "Café and café differ  ",
    "trailing return\r",
    "",
    None,
    "!!! ... ???",
    "x" * 50_000,
    "mixed k1 and 22nd and __init__",
]


def py_words(text):
    if text is None:
        return []
    return regex.findall(WORD_PATTERN_RE2, text.lower())


def test_words_match_the_pattern_in_python(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "id int, text string")
    got = {r.id: list(r.w) for r in df.select("id", words("text").alias("w")).collect()}
    for i, t in enumerate(ODD_TEXTS):
        assert got[i] == py_words(t), t


def test_ordered_scan_matches_python_across_blocks(spark):
    rng = random.Random(7)
    rows = []
    for g in range(3):
        for k in range(rng.randint(1, 40)):
            rows.append((g, rng.randint(0, 200), k, rng.choice([0, 1, 2, None])))
    df = spark.createDataFrame(rows, "g int, o bigint, k int, v int")
    for levels in (1, 2, 3):
        out = ordered_scan(
            df,
            ["g"],
            ["o", "k"],
            block_of=block_by("o", 2),
            row_number="rn",
            sums={"s": F.coalesce("v", F.lit(0))},
            exclusive_sums={"e": F.coalesce("v", F.lit(0))},
            carry_last={"c": F.col("v")},
            block_levels=levels,
            upper_bits=1,
        ).collect()
        got = {(r.g, r.o, r.k): (r.rn, r.s, r.e, r.c) for r in out}
        assert len(got) == len(rows)
        for g in range(3):
            seq = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
            s = 0
            last = None
            for i, (_, o, k, v) in enumerate(seq):
                before = s
                s += v or 0
                assert got[(g, o, k)] == (i + 1, s, before, last), (levels, g, o, k)
                if v is not None:
                    last = v


def test_ngrams_match_python_across_blocks(spark):
    rng = random.Random(3)
    texts = {1: ["alone"], 2: ["two words"], 3: ["", None], 4: [], 5: ["a b c d e f g h", None, "i", "", "...", "j"]}
    for _ in range(60):
        size = rng.choice([0, 0, 1, 1, 2, 9])
        texts[4].append(" ".join(rng.choice("abcd") for _ in range(size)))
    lines = number_lines(_raw_lines(spark, texts), chapters=False, word_offsets=True)
    for n in (1, 2, 3, 6):
        for bits in (0, 2, 12):
            got = sorted(tuple(r) for r in sequence_ngrams(lines, n, block_bits=bits).collect())
            want = []
            for unit, ts in texts.items():
                ws = [w for t in ts for w in py_words(t)]
                want += [(unit, i + 1, *ws[i : i + n]) for i in range(len(ws) - n + 1)]
            assert got == sorted(want), (n, bits)


def _raw_lines(spark, texts_by_work):
    rows = []
    line_id = 0
    for work_id, texts in texts_by_work.items():
        for i, t in enumerate(texts):
            line_id += 1
            row = (line_id, work_id, 10 + 3 * i, t, dt.datetime(2026, 1, 1))
            rows.append(row)
            if i % 4 == 1:
                rows.append(row)  # an exact repeat, as re-ingestion produces
    return spark.createDataFrame(
        rows, "line_id bigint, work_id bigint, line_no bigint, text string, ingested_at timestamp"
    )


def test_sentences_match_joined_text(spark):
    texts = {
        1: ["It was late. The lamp", "burned on", None, "", "and on! Then?", "  quiet   ", "end"],
        2: ["One.", "Two... three", "four!!", "   "],
        3: [None, ""],
    }
    lines = number_lines(_raw_lines(spark, texts), chapters=False, sentence_open=True)
    got = sorted(tuple(r) for r in sentences(lines).collect())
    want = []
    for work_id, ts in texts.items():
        joined = " ".join(t for t in ts if t is not None).lower()
        for i, s in enumerate(regex.findall(SENTENCE_PATTERN, joined)):
            want.append((work_id, i + 1, s.strip(" \t\n\r\f\v")))
    assert got == sorted(want)


def test_number_lines_drops_repeats_and_counts_headings(spark):
    texts = {7: ["Title", "Chapter 1", "text", "CHAPTER II", "chapter 3. more", "Chapter Two", None]}
    out = number_lines(_raw_lines(spark, texts)).orderBy("linenumber").collect()
    assert [r.linenumber for r in out] == list(range(1, 8))
    assert [r.chapter for r in out] == [0, 1, 1, 2, 3, 3, 3]


def _brute_pairs(rows):
    by_feature = {}
    for f, item in rows:
        by_feature.setdefault(f, set()).add(item)
    counts = {}
    for items in by_feature.values():
        for a in items:
            for b in items:
                if a != b:
                    counts[(a, b)] = counts.get((a, b), 0) + 1
    return counts, by_feature


def _presence_rows():
    rng = random.Random(11)
    rows = [(0, f"w{i}") for i in range(60)]  # one hot feature holding every word
    for f in range(1, 30):
        for _ in range(rng.randint(0, 6)):
            rows.append((f, f"w{rng.randint(0, 15)}"))
    rows += rows[:10]  # repeated rows count once
    return rows


def test_pairwise_count_with_salted_hot_feature(spark):
    rows = _presence_rows()
    df = spark.createDataFrame(rows, "f int, word string")
    got = {(r.item1, r.item2): r.n for r in pairwise_count(df, "word", ["f"], chunk=7).collect()}
    want, _ = _brute_pairs(rows)
    assert got == want


def test_pairwise_phi_matches_brute_force(spark):
    rows = _presence_rows()
    df = spark.createDataFrame(rows, "f int, word string")
    got = {
        (r.item1, r.item2): r.correlation
        for r in pairwise_phi(df, "word", ["f"], chunk=5).collect()
    }
    both, by_feature = _brute_pairs(rows)
    n = len(by_feature)
    items = sorted({w for _, w in rows})
    a = {w: sum(1 for s in by_feature.values() if w in s) for w in items}
    assert len(got) == len(items) * (len(items) - 1)
    for x in items:
        for y in items:
            if x == y:
                continue
            c = both.get((x, y), 0)
            den = (a[x] * (n - a[x]) * a[y] * (n - a[y])) ** 0.5
            want = (n * c - a[x] * a[y]) / den if den > 0 else None
            if want is None:
                assert got[(x, y)] is None
            else:
                assert abs(got[(x, y)] - want) < 1e-9


def test_connected_components_of_a_long_chain(spark):
    edges = [(f"v{i:03d}", f"v{i + 1:03d}") for i in range(40)]
    edges += [("a", "b"), ("c", "b"), ("x", "x")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert {got[f"v{i:03d}"] for i in range(41)} == {"v000"}
    assert got["a"] == got["b"] == got["c"] == "a"
    assert got["x"] == "x"


def test_pivot_wide_fills_missing_cells(spark):
    from wordloom.operators.reshape import pivot_wide

    df = spark.createDataFrame(
        [("a", "x", 1), ("a", "x", 2), ("a", "y", 5), ("b", "y", 3), ("c", "z", 9)],
        "k string, label string, v bigint",
    )
    got = {r.k: (r.x, r.y) for r in pivot_wide(df, ["k"], "label", "v", ["x", "y"]).collect()}
    assert got == {"a": (3, 5), "b": (0, 3), "c": (0, 0)}


def test_level_orders(spark):
    from wordloom.operators.ranking import levels_by_first_seen, levels_explicit

    df = spark.createDataFrame(
        [("w1", 9), ("w2", 7), ("w1", 3), ("w3", 7), ("w4", 1)], "word string, n bigint"
    )
    seen = {r.word: r.level for r in levels_by_first_seen(df, "word", "n").collect()}
    # Sorted by n descending, ties by word, the words first appear as w1, w2, w3, w4; reversed.
    assert seen == {"w4": 1, "w3": 2, "w2": 3, "w1": 4}
    listed = {r.word: r.level for r in levels_explicit(df, "word", ["w3", "w1"]).collect()}
    assert listed == {"w1": 2, "w2": None, "w3": 1, "w4": None}


def test_connected_components_of_a_path_that_ends_at_its_smallest_vertex(spark):
    edges = [(f"b{i:03d}", f"b{i + 1:03d}") for i in range(149)] + [("b149", "a"), ("x", "x"), ("y", "z")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == {f"b{i:03d}": "a" for i in range(150)} | {"a": "a", "x": "x", "y": "y", "z": "y"}


def test_text_segments_and_ngrams_on_a_table_of_notes(spark):
    notes = spark.createDataFrame(
        [(1, "One two; Three;; four"), (2, ""), (3, None), (4, ";"), (5, "alone")], "id int, note string"
    )
    cut = text_segments(notes, ";+", "id", text="note").orderBy("id", "segment_no").collect()
    assert [tuple(r) for r in cut] == [(1, 1, "one two"), (1, 2, " three"), (1, 3, " four"), (5, 1, "alone")]
    grams = text_ngrams(notes, 3, ["id"], text="note").collect()
    assert sorted(tuple(r) for r in grams) == [(1, "one", "two", "three"), (1, "two", "three", "four")]


def test_levels_by_value_number_all_labels_over_many_partitions(spark):
    labels = spark.range(5000).select(F.format_string("w%04d", "id").alias("label"), (F.col("id") % 7).alias("value"))
    got = levels_by_value(labels, "label", "value").orderBy("level").collect()
    assert [r.level for r in got] == list(range(1, 5001))
    assert [(r.value, r.label) for r in got] == sorted((r.value, r.label) for r in got)


def test_heavy_hitters_keep_their_bounds_with_few_counters(spark):
    """Made-up words in batches, most of them rare, so that counters run out again and again."""
    rng = random.Random(2)
    made = [f"w{int(rng.paretovariate(0.6))}" for _ in range(60_000)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    try:
        df = spark.createDataFrame([(w,) for w in [*made, None]], "word string")
        got = {r.word: r.n for r in heavy_hitters(df, 10, 0.02).collect()}
        few = heavy_hitters(spark.createDataFrame([(str(i),) for i in range(5000)], "word string"), 10, 0.1).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    exact, slack = Counter(made), 0.02 * len(made)
    edge = exact.most_common(10)[-1][1]
    assert len(got) == 10 == len(few)
    assert all(exact[w] <= n <= exact[w] + slack and exact[w] >= edge - slack for w, n in got.items())
    assert all(w in got for w, n in exact.items() if n > edge + slack)


def test_sparse_vectors_hold_what_the_arrays_hold(spark):
    cells = spark.createDataFrame([("a", "x", 2), ("a", "z", 5), ("b", "y", 1)], "document string, term string, count long")
    got = {r.document: r.vector for r in with_vector(sparse_rows(cells)).collect()}
    assert got == {"a": SparseVector(3, {0: 2.0, 2: 5.0}), "b": SparseVector(3, {1: 1.0})}
