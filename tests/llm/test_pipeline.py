"""Leaked items by brute force, and the whole pipeline on a made-up table with awkward columns."""

from __future__ import annotations

import random
import re
from pathlib import Path

import corpus_pipeline
from wordloom.llm import decontaminate, stages
from wordloom.llm.arrays import releasing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, size: int) -> set[tuple]:
    found = [w.lower() for w in WORD.findall(text or "")]
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)}


def test_items_of_any_size_are_found_inside_documents(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [rng.choices(vocabulary, k=k) for k in (3000, 900, 60, 12, 4, 2, 1)]
    items = []
    for size in [1, 2, 3, 4, 5, 6, 7, 9, 12, 20, 40, 80, 150, 300, 500]:
        for changed in (0.0, 0.03, 0.06):  # changed words, around the number that still counts as a leak
            start = rng.randrange(3000 - size)
            items.append(" ".join("new" if rng.random() < changed else w for w in texts[0][start : start + size]))
    docs = [*enumerate(map(" ".join, texts)), (90, None), (91, ""), (92, " ")]
    want = set()
    for i, item in enumerate(items):
        own = shingles(item, min(5, len(item.split())))
        for d, text in docs:
            there = len(own & shingles(text, len(next(iter(own)))))
            if there >= 0.8 * len(own) - 1e-9:
                want.add((d, i, len(own), there))
    found = decontaminate.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    )
    assert {tuple(r)[:4] for r in found.collect()} == want and len({i for _, i, *_ in want}) > 20


NAMES = ["row", "component", "kept", "n_removed", "n_bytes", "n_spans", "rest", "others", "rank", "unit", "score", "token", "lang", "__none_"]


def test_cut_passages_keep_every_other_character(spark):
    """A repeated string ends inside a character of two bytes; the texts hold a genuine replacement mark."""
    passage = "".join(random.Random(1).choices("abcdefgh ", k=80))
    rows = [(1, "é" + passage + "é"), (2, "� one è" + passage + "è two �"), (3, "�"), (4, passage)]
    docs = spark.createDataFrame([(*r, len(r[1]), *NAMES) for r in rows], ", ".join(["doc_id long", "text string", "n_chars int", *[f"{n} string" for n in NAMES]]))
    got = stages.cut_repeated_passages(spark, docs, "").collect()
    # é and è share their first byte, so the second è loses it and goes.
    assert {(r.doc_id, r.text) for r in got} == {rows[0], (2, "� one è two �"), rows[2]}
    assert all(r.n_chars == len(r.text) and list(r)[3:] == NAMES for r in got)


def test_pipeline_on_columns_with_internal_names(spark, tmp_path):
    rng = random.Random(12)
    prose = lambda n: " ".join(rng.choices([f"word{i}" for i in range(500)], k=n)) + "."
    good = [prose(90) for _ in range(40)]
    poor = ["#### $$$ 1111 " * 20 + str(i) for i in range(40)]
    item = prose(30)
    texts = [*good, *poor, good[0], good[1] + " end", prose(40) + " " + item, good[2] + " " + prose(90), None, ""]
    docs = [(i, t, *NAMES) for i, t in enumerate(texts)]
    kinds = ", ".join(["doc_id long", "text string", *[f"{n} string" for n in NAMES]])
    spark.createDataFrame(docs, kinds).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40), 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(40)) <= out.keys() and not out.keys() & {*range(40, 83)}  # poor texts, copies and the leak are gone
    assert 83 in out and out[83].n_tokens < out[2].n_tokens * 1.3  # without what it shares with document 2
    assert all([r[n] for n in NAMES] == NAMES for r in out.values())


def test_a_task_returns_the_memory_it_has_freed():
    """Blocks below one that is still in use stay with the process unless they are released."""
    held = lambda: int(Path("/proc/self/statm").read_text().split()[1]) * 4096
    last, sizes = [], []

    def run(batches):
        blocks = [bytes(2000) for _ in range(50_000)]
        last.append(blocks.pop())
        del blocks
        sizes.append(held())
        yield from batches

    assert list(releasing(run)(iter([]))) == []
    assert held() < sizes[0] - 50_000_000
