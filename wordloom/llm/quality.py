"""Document quality from random-indexing word vectors and a small neural network.

Every word falls into one of ``WORDS`` buckets and has a form (case, digits,
punctuation, repetition of the word before). Each bucket has a sparse random
index vector; a bucket's word vector is the sum of the index vectors met beside
it in the whole corpus. A document's features are the mean vectors of its words
and of their forms. A two-layer network is fitted to a bounded sample of
labelled documents and its logits are divided by a temperature chosen on
documents kept out of the fit, so that scores can be read as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm import words
from wordloom.llm.arrays import releasing, summed
from wordloom.llm.rows import row_key
from wordloom.session import cut_lineage

WORDS = 1 << 13
FORMS = 1 << 11
WIDTH = 32  # components of a word vector
FEATURES = 2 * WIDTH
# Labelled documents the network is fitted to, chosen by a hash of their id.
SAMPLE = 20_000

_CLASS = np.full(256, 3, dtype=np.int64)  # punctuation
_CLASS[ord("a") : ord("z") + 1] = 0
_CLASS[0x80:] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2

_random = np.random.default_rng(7)
_PLACE = _random.integers(0, WIDTH, (WORDS + FORMS, 2))
_SIGN = _random.choice([-1, 1], (WORDS + FORMS, 2))


class Network(NamedTuple):
    """Weights of the two layers, feature scaling and temperature."""

    shift: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum((x - self.shift) / self.scale @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -40, 40)))


def buckets(pack: words.Pack) -> tuple[words.Words, np.ndarray, np.ndarray]:
    """Words of a pack with the bucket of each word and of its form."""
    found = words.split_words(pack)
    kind = _CLASS[pack.data]
    upper = np.concatenate(([0], np.cumsum(kind == 1)))
    marks = np.concatenate(([0], np.cumsum(kind == 3)))
    a, b = found.starts, found.ends
    again = np.zeros(len(a), dtype=np.int64)
    again[1:] = (found.keys[1:] == found.keys[:-1]) & (found.text[1:] == found.text[:-1])
    form = kind[a] * 4 + kind[b - 1]
    form = form * 3 + np.minimum(upper[b] - upper[a], 2)
    form = form * 4 + np.minimum(marks[b] - marks[a], 3)
    form = (form * 2 + again) * 4 + np.minimum((b - a) // 4, 3)
    return found, (found.keys % np.uint64(WORDS)).astype(np.int64), WORDS + form


def word_vectors(docs: DataFrame) -> np.ndarray:
    """One unit vector per bucket, learnt from every document."""

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for pack in words.packs(words.ascii_bytes(batch.column(0))):
            found, word, form = buckets(pack)
            beside = found.text[1:] == found.text[:-1]
            left, right = np.flatnonzero(beside), np.flatnonzero(beside) + 1
            for own, near in ((left, right), (right, left)):
                for column in (word, form):
                    for side in (word, form):
                        for k in (0, 1):
                            at = column[own] * WIDTH + _PLACE[side[near], k]
                            sign = _SIGN[side[near], k] > 0
                            total += np.bincount(at[sign], minlength=len(total))
                            total -= np.bincount(at[~sign], minlength=len(total))

    total = summed(docs.select(F.col("text").cast("binary")), (WORDS + FORMS) * WIDTH, count)
    table = total.reshape(-1, WIDTH).astype(float)
    table /= np.sqrt((table**2).sum(1, keepdims=True)) + 1e-9
    for k in (0, 1):  # a bucket stays recognisable beside others with the same neighbours
        table[np.arange(len(table)), _PLACE[:, k]] += _SIGN[:, k]
    return table


def document_vectors(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """(doc_id, features, row key) of every row; a document without words has zeros."""
    sent = docs.sparkSession.sparkContext.broadcast(table.astype(np.float32))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = sent.value
        for batch in batches:
            out = np.zeros((batch.num_rows, FEATURES), dtype=np.float32)
            for pack in words.packs(words.ascii_bytes(batch.column(1))):
                found, word, form = buckets(pack)
                if len(word):
                    first = np.flatnonzero(np.diff(found.text, prepend=-1))
                    rows = pack.first + found.text[first]
                    n = np.diff(np.append(first, len(word)))[:, None]
                    out[rows, :WIDTH] = np.add.reduceat(vectors[word], first) / n
                    out[rows, WIDTH:] = np.add.reduceat(vectors[form], first) / n
            features = pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), FEATURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), features.cast(pa.list_(pa.float32())), batch.column(2)],
                names=["doc_id", "features", "row"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), row_key().alias("row"))
    return texts.mapInArrow(releasing(pool), "doc_id long, features array<float>, row long")


def fit(x: np.ndarray, y: np.ndarray, hidden: int = 32, rounds: int = 60) -> Network:
    """Fit the network by Adam on four fifths of the rows and its temperature on the rest."""
    random = np.random.default_rng(11)
    if len(np.unique(y)) < 2:  # nothing to tell apart: the share of label 1, or one half
        share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        flat = np.zeros((FEATURES, 1))
        return Network(np.zeros(FEATURES), np.ones(FEATURES), flat, np.zeros(1), np.zeros(1), np.log(share / (1 - share)), 1.0)
    order = random.permutation(len(y))
    cut = max(1, len(y) // 5)
    held, own = order[:cut], order[cut:]
    shift, scale = x.mean(0), x.std(0) + 1e-3
    z = (x - shift) / scale
    p = [random.normal(0, FEATURES**-0.5, (FEATURES, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    m, v, step = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p], 0
    for _ in range(rounds):
        random.shuffle(own)
        for at in range(0, len(own), 256):
            rows = own[at : at + 256]
            h = np.maximum(z[rows] @ p[0] + p[1], 0)
            e = (1 / (1 + np.exp(-np.clip(h @ p[2] + p[3], -40, 40))) - y[rows]) / len(rows)
            back = np.outer(e, p[2]) * (h > 0)
            step += 1
            for i, g in enumerate((z[rows].T @ back + 1e-4 * p[0], back.sum(0), h.T @ e + 1e-4 * p[2], e.sum(keepdims=True))):
                m[i] += 0.1 * (g - m[i])
                v[i] += 0.001 * (g * g - v[i])
                p[i] -= 0.003 * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.999**step)) + 1e-8)
    net = Network(shift, scale, p[0], p[1], p[2], float(p[3][0]), 1.0)
    logits = net.logits(x[held])

    def loss(t: float) -> float:
        return np.logaddexp(0, np.where(y[held] > 0, -logits, logits) / t).mean()

    return net._replace(temperature=min(np.geomspace(0.25, 20, 60), key=loss))


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, row, score) for every document row: the probability that its quality label is 1.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1) for documents the network
    may learn from; rows with a null are ignored and of several labels of one id
    the lowest counts. Null and empty texts are scored like a document without
    words. Without labels of both kinds every document gets the same score.
    """
    vectors = cut_lineage(document_vectors(docs, word_vectors(docs)))
    known = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("quality").alias("quality"))
    )
    rows = (
        vectors.join(known, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
        .select("features", "quality")
        .toPandas()
    )
    x = np.array(rows.features.tolist(), dtype=float).reshape(-1, FEATURES)
    net = fit(x, rows.quality.to_numpy(dtype=float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(1).flatten().to_numpy().reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(net.probabilities(own.astype(float)))],
                names=["doc_id", "row", "score"],
            )

    return vectors.mapInArrow(releasing(score), "doc_id long, row long, score double")
