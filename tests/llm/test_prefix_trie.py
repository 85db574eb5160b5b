"""The prefix trie against brute force on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from wordloom.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string, part string"


def brute_force(conversations: dict[int, tuple]) -> set[tuple]:
    members, ends = defaultdict(set), defaultdict(set)
    for c, turns in conversations.items():
        ends[turns].add(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].add(c)
    out = set()
    for node, own in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        out.add((min(own), len(node), parent, len(own), len(children), len(leaves), saved, digest))
    return out


@pytest.mark.parametrize("range_turns", [1 << 19, 40])
def test_trie_equals_brute_force(spark, monkeypatch, range_turns):
    """Also with many small ranges, so that common openings and copies run over several of them."""
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", range_turns)
    rng = random.Random(7)
    turns = [(r, t) for r in ("user", "assistant", "") for t in ("", "hi", "é ü", "x" * 90)]
    made = {i: tuple(rng.choices(turns, k=rng.randint(0, 5), weights=[9] * 3 + [1] * 9)) for i in range(150)}
    made |= {i: (turns[1], turns[2]) for i in range(200, 290)}  # a third are one conversation
    made |= {300: (turns[1],) * 60, 301: (turns[1],) * 59 + (turns[3],), 302: ()}
    rows = [(c, [(r or None, t or None) for r, t in x] or (None if c == 302 else []), "d", "p") for c, x in made.items()]
    got = prefix_trie.prefix_trie(spark.createDataFrame([*rows, (None, [("user", "hi")], "d", "p")], SCHEMA)).collect()
    want = brute_force(made)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_turns_are_ordered_and_nulls_are_empty(spark):
    rows = [(1, 2, "b", None), (1, None, None, "first"), (1, 2, "a", "z"), (1, 2, "a", "y"), (None, 1, "a", "b")]
    got = prefix_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in got] == [(1, [("", "first"), ("a", "y"), ("a", "z"), ("b", "")])]


def test_no_conversation_has_no_root(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
