"""Score texts by a smoothed trigram language model learnt from the corpus itself.

Tokens are the lower-cased words of a text and one end. Counts of words, pairs and
triples are dealt to tasks by key, so no task holds the vocabulary and frequent
words do not pile up: each task keeps its share of the pairs and of the triples in
Elias-Fano tries with counts quantised to one byte. Texts are shuffled once into
units; a unit asks for its distinct words, pairs and triples and puts the scores of
its texts together:

    p(w | u, v) = (triples(u, v, w) + MASS[3] * p(w | v)) / (pairs(u, v) + MASS[3])
    p(w | v) = (pairs(v, w) + MASS[2] * p(w)) / (count(v) + MASS[2])
    p(w) = (count(w) + 1) / (tokens + vocabulary + 1)

No count is taken for more than the count of its context, so no probability exceeds 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm import words
from wordloom.llm.elias_fano import SuccessorTrie
from wordloom.session import stored

# For pairs and triples: weight of the next shorter context's probability beside a context's own counts, in tokens.
MASS = {2: 1000.0, 3: 10.0}
UNIT_BYTES = 8 << 20
END = np.uint64(0x5851F42D4C957F2D)
# Bits of a gram's key that tell its context. Contexts that agree in them only share a
# range to search: the other bits come from the whole gram.
CONTEXT_BITS = 20


def _levels() -> np.ndarray:
    """The 256 counts that a byte can stand for: every one up to 16, then steps of an eighth, up to 10 ** 13."""
    levels = [0]
    while len(levels) < 256:
        levels.append(max(levels[-1] + 1, levels[-1] * 9 // 8))
    return np.array(levels, dtype=np.int64)


LEVELS = _levels()

SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def quantise(counts: np.ndarray) -> np.ndarray:
    """One-byte code of the level nearest to each count; 0 for 0 alone."""
    return np.searchsorted((LEVELS[1:] + LEVELS[:-1]) // 2, counts, side="left").astype(np.uint8)


def successor_bits(vocabulary: int) -> int:
    """Bits that tell a context's successors apart.

    A context has no more successors than there are words, so one that was never
    seen passes for a seen one at most once in some 4,096 times.
    """
    return min(64 - CONTEXT_BITS, vocabulary.bit_length() + 12)


def tokens(column) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, token keys, text of each token) for packs of texts; every text ends with END."""
    for pack in words.packs(words.ascii_bytes(column)):
        found = words.split_words(pack, words.lower_ascii(pack.data))
        ends = np.searchsorted(found.text, np.arange(len(pack.bounds) - 1), side="right")
        yield pack.first, np.insert(found.keys, ends, END), np.insert(found.text, ends, np.arange(len(ends)))


def gram_keys(keys: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Key of every ``size`` adjacent tokens: the context, then the gram in ``bits`` bits."""
    context, gram = words.window_keys(keys[:-1], size - 1), words.window_keys(keys, size)
    return (words.mix(context) >> np.uint64(64 - CONTEXT_BITS) << np.uint64(bits)) | (gram >> np.uint64(64 - bits))


def inside(text: np.ndarray, size: int) -> np.ndarray:
    """Positions from which ``size`` adjacent tokens belong to one text."""
    return np.flatnonzero(text[size - 1 :] == text[: len(text) - size + 1]) if len(text) >= size else np.zeros(0, dtype=np.int64)


def _sum(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def _shares(keys: np.ndarray, parts: int) -> list[np.ndarray]:
    """Positions of the keys that go to each part."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    return np.split(np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=parts))[:-1])


def _read(column, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as compressed differences, bytes of equal places together."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_keys(data: bytes) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(places.T).view(np.uint64).ravel(), dtype=np.uint64)


def pack_counts(counts: np.ndarray) -> bytes:
    """A byte for each count, then those of 255 and more in full; compressed."""
    small, large = np.minimum(counts, 255).astype(np.uint8), counts[counts >= 255].astype(np.int64)
    return zstandard.compress(small.tobytes() + large.tobytes(), 1)


def unpack_counts(data: bytes, size: int) -> np.ndarray:
    data = zstandard.decompress(data)
    counts = np.frombuffer(data, dtype=np.uint8, count=size).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data[size:], dtype=np.int64)
    return counts


def word_counts(texts: DataFrame, parts: int) -> DataFrame:
    """(part, keys, counts) of the tokens in the texts marked ``learn``, each token in one part."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = batch.column(0).to_numpy(zero_copy_only=False)
            found = [_sum(k, learn[first + t].astype(float)) for first, k, t in tokens(batch.column(1))]
            if found:
                keys, counts = _sum(*(np.concatenate(x) for x in zip(*found)))
                keys, counts = keys[counts > 0], counts[counts > 0]
                shares = _shares(keys, parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(parts), pa.int64()), pa.array([pack_keys(keys[s]) for s in shares]), pa.array([pack_counts(counts[s]) for s in shares])],
                    names=["part", "keys", "counts"],
                )

    def add(table: pa.Table) -> pa.Table:
        keys = [unpack_keys(x) for x in table["keys"].to_pylist()]
        counts = [unpack_counts(x, len(own)) for x, own in zip(table["counts"].to_pylist(), keys)]
        keys, counts = _sum(np.concatenate(keys), np.concatenate(counts).astype(float))
        return pa.table({"part": table["part"][:1], "keys": [keys.tobytes()], "counts": [counts.tobytes()]})

    schema = "part long, keys binary, counts binary"
    return texts.select("learn", "text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every document row.

    The model learns from the rows where ``learn`` is true. ``base_score`` is the
    text's log10 probability by single words, ``score`` by triples. Null and empty
    texts have one token, the end. Repeated rows are learnt from and scored as
    often as they occur.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )
    size = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    parts = -(-size // UNIT_BYTES)
    vocabulary = stored(word_counts(texts, parts), "word-counts")
    distinct = (vocabulary.agg(F.sum(F.length("keys"))).first()[0] or 0) // 8
    total = _total_tokens(vocabulary)
    base = float(total + distinct + 1)
    bits = successor_bits(distinct)

    def asked(column) -> tuple[list, np.ndarray, dict[int, np.ndarray]]:
        """Tokens of a unit with the keys of all its words and, by size, of all pairs and triples inside a text."""
        found = list(tokens(column))
        grams = {n: np.concatenate([gram_keys(k, n, bits)[inside(t, n)] for _, k, t in found]) for n in MASS}
        return found, np.concatenate([k for _, k, _ in found]), grams

    def ask(table: pa.Table) -> pa.Table:
        found, every, grams = asked(table["text"])
        learn = table["learn"].to_numpy()
        every = words.distinct(every)
        out = {
            "part": pa.array(range(parts), pa.int64()),
            "unit": pa.array([table["unit"][0].as_py()] * parts, pa.int64()),
            "words": [pack_keys(every[s]) for s in _shares(every, parts)],
        }
        for n, keys in grams.items():
            learnt = np.concatenate([learn[first + t[inside(t, n)]] for first, _, t in found])
            seen, counts = np.unique(keys[learnt], return_counts=True)
            keys = words.distinct(keys)
            count = np.zeros(len(keys), dtype=np.int64)
            count[np.searchsorted(keys, seen)] = counts
            shares = _shares(keys, parts)
            out[f"grams_{n}"] = [pack_keys(keys[s] // np.uint64(parts)) for s in shares]
            out[f"counts_{n}"] = [pack_counts(count[s]) for s in shares]
        return pa.table(out)

    def answer(table: pa.Table, counted: pa.Table) -> pa.Table:
        out: dict[str, list] = {"part": table["part"].to_pylist(), "unit": table["unit"].to_pylist(), "counts": []}
        keys, counts = _read(counted["keys"], np.uint64), _read(counted["counts"], np.int64)
        for own in map(unpack_keys, table["words"].to_pylist()):
            found = np.zeros(len(own), dtype=np.int64)
            if len(keys):
                at = np.searchsorted(keys, own).clip(max=len(keys) - 1)
                found = np.where(keys[at] == own, counts[at], 0)
            out["counts"].append(pack_counts(found))
        for n in MASS:
            grams = [unpack_keys(x) for x in table[f"grams_{n}"].to_pylist()]
            seen = [unpack_counts(x, len(own)) for x, own in zip(table[f"counts_{n}"].to_pylist(), grams)]
            keys, counts = _sum(np.concatenate(grams), np.concatenate(seen).astype(float))
            # Grams of one part leave the same remainder, so what the units sent tells them apart.
            full = np.uint64(parts), np.uint64(out["part"][0])
            trie = SuccessorTrie(keys[counts > 0] * full[0] + full[1], quantise(counts[counts > 0]), bits)
            out[f"codes_{n}"] = [zstandard.compress(trie.get(own * full[0] + full[1]).tobytes(), 1) for own in grams]
        return pa.table(out)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        found, every, grams = asked(table["text"])
        answers = answers.take(pa.array(np.argsort(answers["part"].to_numpy())))
        every, word_at = np.unique(every, return_inverse=True)
        count = np.zeros(len(every), dtype=np.int64)
        for own, packed in zip(_shares(every, parts), answers["counts"].to_pylist()):
            count[own] = unpack_counts(packed, len(own))
        met_by_size = {}
        for size, keys in grams.items():
            keys, at = np.unique(keys, return_inverse=True)
            code = np.zeros(len(keys), dtype=np.uint8)
            code[np.concatenate(_shares(keys, parts))] = np.frombuffer(b"".join(map(zstandard.decompress, answers[f"codes_{size}"].to_pylist())), np.uint8)
            met_by_size[size] = code[at]
        n, k, b, s = (np.zeros(table.num_rows) for _ in range(4))
        words_done, grams_done = 0, dict.fromkeys(MASS, 0)
        for first, keys, text in found:
            c = count[word_at[words_done : words_done + len(keys)]]
            words_done += len(keys)
            alone = (c + 1) / base
            p = alone.copy()
            context = c  # how often the tokens before were followed by any
            for size, mass in MASS.items():
                at = inside(text, size)
                met = np.zeros(len(keys))
                met[at] = LEVELS[met_by_size[size][grams_done[size] : grams_done[size] + len(at)]]
                met[at] = np.minimum(met[at], context[at])
                grams_done[size] += len(at)
                last = at + size - 1
                p[last] = (met[at] + mass * p[last]) / (context[at] + mass)
                context = met
            row = first + text
            n += np.bincount(row, minlength=len(n))
            k += np.bincount(row, c > 0, len(n))
            b += np.bincount(row, np.log10(alone), len(n))
            s += np.bincount(row, np.log10(p), len(n))
        return pa.table({"doc_id": table["doc_id"], "n_tokens": n.astype(np.int64), "n_known": k.astype(np.int64), "base_score": b, "score": s})

    units = texts.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("unit"), "doc_id", "learn", "text").groupBy("unit")
    asks = units.applyInArrow(ask, "part long, unit long, words binary" + "".join(f", grams_{n} binary, counts_{n} binary" for n in MASS))
    answered = "part long, unit long, counts binary" + "".join(f", codes_{n} binary" for n in MASS)
    answers = asks.groupBy("part").cogroup(vocabulary.groupBy("part")).applyInArrow(answer, answered)
    scored = units.cogroup(answers.groupBy("unit")).applyInArrow(score, SCORES)
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def _total_tokens(vocabulary: DataFrame) -> int:
    """All counts of a word table added up."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([int(_read(batch.column(0), np.int64).sum())])], names=["n"])

    return vocabulary.select("counts").mapInArrow(add, "n long").agg(F.sum("n")).first()[0] or 0
