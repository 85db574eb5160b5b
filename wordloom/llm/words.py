"""Vectorised words and windows of whole texts, for use inside Spark tasks.

A word is a maximal run of bytes other than the six ASCII white-space bytes.
Texts are handled in packs of about a megabyte, so a task's working memory
follows the pack (or the one longest text), not the partition.

Keys are 64-bit fingerprints that depend on content alone, so equal words and
equal windows get equal keys in every task of a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

PACK_BYTES = 1 << 20

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_K1 = np.uint64(0x9E3779B97F4A7C15)
_K2 = np.uint64(0xD6E8FEB86659FD93)
_SEED = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits; works on a copy."""
    x = x ^ (x >> np.uint64(32))
    x *= _K2
    x ^= x >> np.uint64(29)
    return x


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 2 * len(_powers)), _K1, dtype=np.uint64)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; sorting keys is many times faster than hashing them."""
    values = np.sort(values)
    first = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


class Pack(NamedTuple):
    """Some consecutive texts in one buffer, a blank after each."""

    first: int  # index of the first text
    data: np.ndarray  # uint8
    bounds: np.ndarray  # start of each text in data, then the end


class Words(NamedTuple):
    """The words of a pack in order."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray  # index in the pack of the text each word belongs to
    keys: np.ndarray


def packs(texts: Sequence[bytes], limit: int = PACK_BYTES) -> Iterator[Pack]:
    """Group texts into packs of about ``limit`` bytes; a longer text is a pack of its own."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > limit:
            yield _pack(first, texts[first:i])
            first, size = i, 0
        size += len(t) + 1
    if first < len(texts):
        yield _pack(first, texts[first:])


def _pack(first: int, texts: Sequence[bytes]) -> Pack:
    bounds = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=bounds[1:])
    return Pack(first, np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8), bounds)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z, all other bytes unchanged."""
    return _LOWER[data]


def split_words(pack: Pack, data: np.ndarray | None = None) -> Words:
    """Words of a pack; ``data`` may give changed bytes of equal length (lower-cased, say)."""
    data = pack.data if data is None else data
    white = _WHITE[data]
    edge = np.flatnonzero(white[1:] != white[:-1]) + 1
    if len(data) and not white[0]:
        edge = np.concatenate(([0], edge))
    starts, ends = edge[0::2], edge[1::2]  # the buffer ends with a blank, so edges pair up
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    place = np.arange(starts[0], len(data), dtype=np.int64)
    place -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    value = _SEED[data[starts[0] :]]
    value *= _power_table(int((ends - starts).max()) + 1)[np.minimum(place, (ends - starts).max())]
    value[white[starts[0] :]] = 0
    keys = mix(np.add.reduceat(value, starts - starts[0]))
    text = np.searchsorted(pack.bounds, starts, side="right") - 1
    return Words(starts, ends, text, keys)


def byte_keys(data: np.ndarray) -> np.ndarray:
    """A key for every single byte."""
    return _SEED[data]


def window_keys(keys: np.ndarray, size: int) -> np.ndarray:
    """Key of every run of ``size`` consecutive entries; entry i covers keys[i : i + size].

    Runs are combined from blocks of doubling length, so the cost grows with
    the logarithm of ``size``.
    """
    n = len(keys) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out, done, block, width = None, 0, keys, 1
    while True:
        if size & width:
            part = block[done : done + n]
            out = part if out is None else mix(out[:n] * _K1 + part)
            done += width
        width *= 2
        if width > size:
            return out[:n]
        half = width // 2
        block = mix(block[:-half] * _K1 + block[half:])


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the position of its smallest value (leftmost if tied)."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    best, covered = np.arange(len(values), dtype=np.int64), 1
    low = values
    while covered < width:
        step = min(covered, width - covered)
        left, right = low[:-step], low[step:]
        take = right < left
        best = np.where(take, best[step:], best[:-step])
        low = np.where(take, right, left)
        covered += step
    return best


def ascii_bytes(column) -> list[bytes]:
    """An Arrow binary or string column as bytes, null as empty."""
    return [b"" if v is None else v for v in column.cast("binary").to_pylist()]
