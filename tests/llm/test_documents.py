"""Document operations against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import base64
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from wordloom.llm import bwt_dedup, byte_bpe, decontaminate, jaccard_join, licenses, ngram_lm, path_dedup, quality, stages

WHITE = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, node string, row string, rank string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: shared passages, copies, edits, nulls, blanks, repeated rows and a long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]

    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    passage, base = prose(70), prose(120)
    edited = [*base]
    edited[60] = "changed"
    texts = [
        prose(30) + passage + prose(20),
        prose(10) + passage + prose(40),
        passage[:55] + prose(9),
        base,
        edited,
        base,
        prose(3000) + passage[5:],
        ["ha"] * 200,
        ["ha"] * 60,
        ["one", "two"],
        ["one", "two"],
    ]
    out = [(i, " ".join(t)) for i, t in enumerate(texts)]
    out += [(20, None), (21, ""), (22, " \n\t "), (23, "  \x0b x"), (5, " ".join(base)), (None, " ".join(base))]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with further columns whose names the operations use themselves."""
    return spark.createDataFrame([(*r, "n", "r", "k") for r in rows], SCHEMA)


def removed(rows, split, window=50):
    """(id, parts, kept parts) by looking up every window."""
    def order(i):
        return 2**63 if i is None else i  # rows without an id come last

    first = {}
    for i, text in rows:
        own = split((text or "").encode())
        for at in range(len(own) - window + 1):
            key = tuple(own[at : at + window])
            first[key] = min(first.get(key, 2**64), order(i))
    for i, text in rows:
        own = split((text or "").encode())
        gone = set()
        for at in range(len(own) - window + 1):
            if first[tuple(own[at : at + window])] < order(i):
                gone.update(range(at, at + window))
        yield i, len(own), [x for k, x in enumerate(own) if k not in gone]


def test_repeated_passages_of_words(docs, rows):
    got = [(r.doc_id, r.n_words, bytes(r.kept)) for r in path_dedup.cut_passages(docs).collect()]
    want = [(i, n, b" ".join(kept)) for i, n, kept in removed(rows, WHITE.findall)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_repeated_strings_of_bytes(docs, rows):
    got = [(r.doc_id, r.n_bytes, bytes(r.kept)) for r in bwt_dedup.cut_strings(docs, ["node"]).collect()]
    want = [(i, n, bytes(kept)) for i, n, kept in removed(rows, list)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def shingles(text):
    own = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    own = WHITE.findall(own)
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_similar_groups(docs, rows):
    groups = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs).collect()}
    sets = [(i, shingles(t)) for i, t in rows]
    label = list(range(len(rows)))
    for _ in rows:
        for a, (_, x) in enumerate(sets):
            for b, (_, y) in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    for a, (i, own) in enumerate(sets):
        ids = [j for b, (j, _) in enumerate(sets) if label[a] == label[b] and j is not None]
        assert groups[i] == (len(own), min(ids, default=None))


def test_similar_groups_link_edited_copies_without_an_id(spark):
    rows = []
    for i in range(8):
        base = [f"w{i}x{k}" for k in range(80 + i)]
        edited = [*base[:40], "changed", *base[41:]]
        rows += [(i, " ".join(base)), (None, " ".join(edited)), (None, " ".join(edited))]
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(j, 76 + i, i) for i in range(8) for j in (i, None, None)]
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=repr) == sorted(want, key=repr)


def test_one_of_similar_documents_stays_whatever_their_ids(spark):
    def similar(name):
        base = [f"{name}{k}" for k in range(80)]
        return " ".join(base), " ".join([*base[:40], "changed", *base[41:]])

    shared, unnamed, mixed, repeated = map(similar, "abcd")
    groups = [
        [(1, shared[0]), (1, shared[1])],
        [(None, unnamed[0]), (None, unnamed[1])],
        [(None, mixed[0]), (3, mixed[1])],
        [(None, repeated[0]), (None, repeated[0])],
        [(1, "other words")],
        [(5, "")],
        [(6, None)],
    ]
    docs = spark.createDataFrame([row for group in groups for row in group], "doc_id long, text string")
    kept = [tuple(row) for row in stages.keep_one_of_similar(spark, docs, "").collect()]
    assert len(kept) == len(groups) and all(len(set(group) & set(kept)) == 1 for group in groups)
    assert (3, mixed[1]) in kept


def test_leaked_items(spark, docs, rows):
    text = rows[6][1].split()
    items = [
        (1, " ".join(text[1000:1040])),
        (2, " ".join(text[1000:1036] + ["other"] * 2)),
        (3, " ".join(text[1000:1015] + ["other"] * 15)),
        (4, "one two"),
        (5, None),
        (5, "ONE two"),
    ]
    found = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(6, 1), (6, 2), (9, 4), (9, 5), (10, 4), (10, 5)]
    kept = decontaminate.drop_leaked(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == docs.columns and kept.count() == len(rows) - 3


def test_byte_pairs_match_the_tokenizer_library(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    pattern = byte_bpe.SPLIT_PATTERN.removeprefix("(?U)")
    table = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    rng = random.Random(3)
    texts = ["", None, "a" * 5000, "Hello, world's  end\n\n 12345 <|endoftext|>", "naïve 漢字 🙂  x", " \t "]
    texts += ["".join(rng.choices("abcdefghijklmnop", k=k)) for k in (63, 64, 65, 300, 1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "token_ids int, text string")
    both = byte_bpe.recode(docs.withColumnRenamed("token_ids", "i"), ranks).collect()
    assert {(r.i, tuple(r.token_ids), bytes(r.decoded)) for r in both} == {
        (i, tuple(known.encode_ordinary(t or "")), (t or "").encode()) for i, t in enumerate(texts)
    }
    coded = byte_bpe.encode(docs, ranks)
    for row in byte_bpe.decode(coded, ranks).collect():
        assert row.token_ids == known.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_license_notices(spark):
    texts = ["Under CC-BY; all rights\nreserved. GENERAL public license", "released under the MIT license", "public general license", None, ""]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "found int, text string")).collect()
    labels = {r.text: sorted(x.label for x in r.found) for r in found}
    assert labels == {texts[0]: ["cc-by", "gpl", "reserved"], texts[1]: ["mit"], texts[2]: [], None: [], "": []}
    assert next(r for r in found if r.text == texts[0]).places[0].start == 1


def test_license_notices_in_other_words(spark):
    """The key phrase decides, also where the rest of the notice differs or its words are frequent."""
    wordings = [
        ("apache-2.0", "Apache License, Version 2.0", 5 / 8),
        ("mit", "Licensed under the MIT License", 4 / 5),
        ("mit", "MIT License", 2 / 5),
        ("cc-by-nc", "shared as CC BY-NC 3.0", 4 / 7),
        ("mpl-2.0", "Mozilla Public License 1.1", 3 / 6),
        ("bsd", "Redistribution and use in source and binary forms is allowed", 8 / 14),
    ]
    common = ["mit license"] * 9 + ["cc by nc"] * 9 + ["mozilla public license"] * 9
    rows = list(enumerate([text for _, text, _ in wordings] + common))
    found = {r.id: r.found for r in licenses.scan_licenses(spark.createDataFrame(rows, "id int, text string")).collect()}
    for i, (label, _, score) in enumerate(wordings):
        assert [x.score for x in found[i] if x.label == label] == [pytest.approx(score)]


def test_quality_separates_labelled_junk(spark):
    rng = random.Random(1)
    words = ["tree", "river", "stone", "walks", "under", "the", "old", "bridge"]
    good = [" ".join(rng.choices(words, k=40)) for _ in range(150)]
    bad = [" ".join([rng.choice(words).upper() + "!!"] * 40) for _ in range(150)]
    docs = spark.createDataFrame([*enumerate(good + bad), (None, None), (900, "")], "doc_id long, text string")
    labels = [(i, int(i < 150)) for i in range(300) if i % 3] + [(1, None), (None, 1)]
    scores = quality.quality_scores(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    held = [(r.doc_id, r.score) for r in scores if r.doc_id is not None and r.doc_id < 300 and r.doc_id % 3 == 0]
    assert len(scores) == 302 and all((score > 0.5) == (i < 150) for i, score in held)
    alone = quality.quality_scores(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert {r.score for r in alone} == {0.5}


def test_text_scores_prefer_known_pairs(spark):
    learn = [(i, "red fox runs home") for i in range(300)]
    docs = spark.createDataFrame([*learn, (900, "Red fox runs home"), (901, "home runs fox red"), (902, None)], "doc_id long, text string")
    scores = {r.doc_id: r for r in ngram_lm.score_texts(docs, docs.doc_id < 900).collect()}
    assert scores[900].train_tokens == 1500 and scores[900].n_known == 5 and scores[902].n_tokens == 1
    assert scores[900].base_score == pytest.approx(scores[901].base_score)
    assert scores[900].score > scores[901].score


def test_text_scores_use_two_words_of_context(spark):
    """All pairs of both new texts are equally frequent; only the triples tell them apart."""
    learn = ["old oak falls"] * 400 + ["new oak grows"] * 400
    texts = [*learn, "old oak falls", "old oak grows"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in ngram_lm.score_texts(docs, docs.doc_id < len(learn)).collect()}

    grams = Counter()
    for text in learn:
        own = (*text.split(), "")
        grams.update(own[i : i + n] for n in (1, 2, 3) for i in range(len(own) - n + 1))

    def probability(gram):
        if len(gram) == 1:
            return (grams[gram] + 1) / (3200 + 6 + 1)
        mass = ngram_lm.MASS[len(gram)]
        return (grams[gram] + mass * probability(gram[1:])) / (grams[gram[:-1]] + mass)

    for i in (len(learn), len(learn) + 1):
        own = (*texts[i].split(), "")
        want = sum(math.log10(probability(own[max(0, k - 2) : k + 1])) for k in range(len(own)))
        assert scores[i] == pytest.approx(want, abs=0.05)
    assert scores[len(learn)] > scores[len(learn) + 1] + 0.1


def test_probabilities_never_exceed_one(spark):
    """A pair that always stands together and is frequent enough for its count to be rounded up."""
    docs = spark.createDataFrame([(1, "alpha beta " * 51_000), (2, "alpha beta"), (3, None)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in ngram_lm.score_texts(docs, docs.doc_id == 1).collect()}
    assert all(score < 0 for score in scores.values())


def test_text_scores_match_counts_of_every_gram(spark, docs, rows):
    """All columns against plain counting; pairs and triples up to 16 are kept exactly, others within an eighth."""
    def learnt(i):
        return i is not None and i % 3 > 0

    def split(text):
        return [*WHITE.findall((text or "").encode().lower()), None]

    grams = Counter()
    for i, text in rows:
        own = split(text) if learnt(i) else []
        grams.update(tuple(own[k : k + n]) for n in (1, 2, 3) for k in range(len(own) - n + 1))
    total, distinct = (f(c for g, c in grams.items() if len(g) == 1) for f in (sum, lambda x: len(list(x))))

    def probability(gram):
        if len(gram) == 1:
            return (grams[gram] + 1) / (total + distinct + 1)
        mass = ngram_lm.MASS[len(gram)]
        return (grams[gram] + mass * probability(gram[1:])) / (grams[gram[:-1]] + mass)

    want = []
    for i, text in rows:
        own = split(text)
        base = sum(math.log10(probability((w,))) for w in own)
        score = sum(math.log10(probability(tuple(own[max(0, k - 2) : k + 1]))) for k in range(len(own)))
        want.append((-1 if i is None else i, len(own), sum(grams[(w,)] > 0 for w in own), total, base, score))
    got = ngram_lm.score_texts(docs, docs.doc_id % 3 > 0).collect()
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got)
    for mine, other in zip(got, sorted(want), strict=True):
        assert mine[:4] == other[:4] and mine[4] == pytest.approx(other[4]) and mine[5] == pytest.approx(other[5], abs=0.02 * mine[1])


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        path_dedup.cut_passages(none),
        bwt_dedup.cut_strings(none),
        jaccard_join.similar_groups(none),
        decontaminate.find_leaks(none, items),
        licenses.scan_licenses(none),
        ngram_lm.score_texts(none, none.doc_id > 0),
    ):
        assert result.count() == 0


def test_strings_are_sent_compressed():
    """Made-up sentences; every document rank but one is the same at both ends."""
    rng = random.Random(2)
    strings = [" ".join(rng.choices(["river", "stone", "garden", "winter", "letter", "morning"], k=12)).encode()[:80] for _ in range(500)]
    low = np.arange(500)
    high = low + (low == 7)
    columns = bwt_dedup.string_columns(strings, low, high)
    assert sum(map(len, columns)) < sum(map(len, strings)) / 2
    table = pa.table(dict(zip(bwt_dedup.COMPRESSED, ([c] for c in columns))))
    assert bwt_dedup._joined(table, "data", np.uint8).tobytes() == b"".join(strings)
    assert bwt_dedup._joined(table, "more", np.int64).sum() == 1
