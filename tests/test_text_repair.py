"""Word breaks and sentence ends learnt from made-up text."""

from __future__ import annotations

import itertools
import math
import random

from wordloom.operators.sentence_ends import learn_abbreviations, sentences_by_abbreviations
from wordloom.operators.word_breaks import UNKNOWN_CHARACTER, cheapest_cuts, restore_spaces


def test_cuts_are_the_cheapest_of_all():
    rng = random.Random(3)
    cost = {"".join(w): rng.uniform(1, 6) for n in (1, 2, 3) for w in itertools.product("abc", repeat=n) if rng.random() < 0.5}

    def price(pieces):
        return sum(cost.get(p, 9 + UNKNOWN_CHARACTER * len(p)) for p in pieces)

    for _ in range(40):
        text = "".join(rng.choices("abcd", k=8))
        ways = [[text[a:b] for a, b in itertools.pairwise([0, *cuts, 8])] for n in range(8) for cuts in itertools.combinations(range(1, 8), n)]
        got = cheapest_cuts(text, cost, range(1, 9), 9)
        assert "".join(got) == text and math.isclose(price(got), min(map(price, ways)))


def test_spaces_come_back(spark):
    counts = spark.createDataFrame([("the", 50), ("cat", 9), ("cats", 2), ("sat", 8), ("at", 20), ("x" * 5000, 1)], "word string, n long")
    rows = [(1, "thecatsat"), (2, ""), (3, None), (4, "atqqqthecat"), (5, "x" * 5000 + "at")]
    got = restore_spaces(spark.createDataFrame(rows, "id long, text string"), counts, "id", "text").collect()
    found = {i: [r.word for r in sorted(got, key=lambda r: r.position) if r.id == i] for i, _ in rows}
    assert found == {1: ["the", "cat", "sat"], 2: [], 3: [], 4: ["at", "qqq", "the", "cat"], 5: ["x" * 5000, "at"]}
    nothing_learnt = restore_spaces(spark.createDataFrame(rows[:1], "id long, text string"), counts.limit(0), "id", "text")
    assert "".join(r.word for r in nothing_learnt.orderBy("position").collect()) == "thecatsat"


def test_sentences_run_on_after_abbreviations_and_numbers(spark):
    names = [f"Then Mr. Smith{i} and Dr. Jones{i} came home with us{i}." for i in range(20)]
    lines = [*names, "Mr. Smith paid", None, "  ", " 3.5   pounds.", 'Who? "Me."', "No! etc"]
    rows = [(1, i + 1, t) for i, t in enumerate(lines)] + [(2, 1, "One. Two"), (2, 2, "three.")]
    df = spark.createDataFrame(rows, "work_id long, linenumber long, text string")
    short = learn_abbreviations(df)
    assert {r.word for r in short.collect()} == {"mr", "dr"}
    got = sentences_by_abbreviations(df, short).orderBy("work_id", "sentence_no").collect()
    assert [tuple(r) for r in got] == [
        *[(1, i + 1, t) for i, t in enumerate([*names, "Mr. Smith paid 3.5 pounds.", "Who?", '"Me." No!', "etc"])],
        (2, 1, "One."),
        (2, 2, "Two three."),
    ]
    assert learn_abbreviations(df.limit(0)).collect() == []


def test_abbreviations_are_learnt_from_one_reading(spark):
    """Whoever uses the learnt words must not cut the text into tokens again."""
    df = spark.createDataFrame([("Mr. Smith saw us. Then he left.",)], "text string")
    assert "split(" not in learn_abbreviations(df)._jdf.queryExecution().optimizedPlan().toString()
