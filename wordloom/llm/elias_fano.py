"""Compact sorted integer tables with vectorised search, and an n-gram trie made of them."""

from __future__ import annotations

import tempfile

import numpy as np


def _integers(rows: np.ndarray) -> np.ndarray:
    """Rows of up to eight bytes, lowest first, as integers."""
    out = np.zeros((len(rows), 8), dtype=np.uint8)
    out[:, : rows.shape[1]] = rows
    return out.view(np.uint64).ravel()


def _find(rows: np.ndarray, begin: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Position of each value in its own sorted range of ``rows``, or -1."""
    if not len(rows):
        return np.full(len(values), -1)
    last = end
    while (begin < end).any():
        middle = (begin + end) // 2
        less = (begin < end) & (_integers(rows[np.minimum(middle, len(rows) - 1)]) < values)
        begin, end = np.where(less, middle + 1, begin), np.where(less, end, np.minimum(end, middle))
    hit = (begin < last) & (_integers(rows[np.minimum(begin, len(rows) - 1)]) == values)
    return np.where(hit, begin, -1)


def _mapped(part: np.ndarray, file) -> np.ndarray:
    """A copy of an array at the end of an open file, mapped from there."""
    at = file.seek(0, 2)
    file.write(part.tobytes())
    file.flush()
    return np.memmap(file, dtype=part.dtype, mode="r", offset=at, shape=part.shape)


class EliasFano:
    """A non-decreasing sequence of integers: high parts in unary, low parts in whole bytes.

    ``save`` moves the parts into an open file and maps them from there, so that
    they count as page cache, not as the task's memory.
    """

    def __init__(self, values: np.ndarray) -> None:
        values = values.astype(np.uint64)
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        bits = max(0, (top // max(1, self.size)).bit_length())
        self.bytes = -(-bits // 8)
        self.high_count = (top >> (8 * self.bytes)) + 1 if self.bytes < 8 else 1
        self.low = values.view(np.uint8).reshape(-1, 8)[:, : self.bytes].copy()
        high = self._high(values)
        flags = np.zeros(self.size + self.high_count + 1, dtype=np.uint8)
        flags[high + np.arange(self.size)] = 1  # a one per value, a zero after each high part
        packed = np.packbits(flags, bitorder="little")
        self.unary = np.concatenate((packed, np.zeros(-len(packed) % 8, np.uint8))).view(np.uint64)
        self.ones = np.concatenate(([0], np.cumsum(np.bitwise_count(self.unary), dtype=np.int64)))

    def _high(self, values: np.ndarray) -> np.ndarray:
        return (values >> np.uint64(8 * self.bytes)).astype(np.int64) if self.bytes < 8 else np.zeros(len(values), np.int64)

    def save(self, file) -> None:
        for name in ("low", "unary"):
            part = getattr(self, name)
            if part.size:
                setattr(self, name, _mapped(part, file))

    def _select(self, rank: np.ndarray, bit: int) -> np.ndarray:
        """Position of the bit with the given number (from 0) among equal bits."""
        before = self.ones if bit else np.arange(len(self.ones)) * 64 - self.ones
        word = np.searchsorted(before, rank, side="right") - 1
        inside = rank - before[word]
        block = np.asarray(self.unary[word])
        if not bit:
            block = ~block
        at = np.zeros(len(rank), dtype=np.int64)
        for width in (32, 16, 8, 4, 2, 1):  # halve the word until one bit is left
            count = np.bitwise_count(block & np.uint64((1 << width) - 1)).astype(np.int64)
            right = inside >= count
            inside = np.where(right, inside - count, inside)
            block = np.where(right, block >> np.uint64(width), block)
            at += right * width
        return word * 64 + at

    def get(self, at: np.ndarray) -> np.ndarray:
        """Values at the given positions."""
        high = (self._select(at, 1) - at).astype(np.uint64)
        return _integers(self.low[at]) + (high << np.uint64(8 * self.bytes) if self.bytes < 8 else np.uint64(0))

    def find(self, values: np.ndarray) -> np.ndarray:
        """Position of each value, or -1."""
        values = values.astype(np.uint64)
        high = self._high(values)
        there = high < self.high_count if self.size else np.zeros(len(values), dtype=bool)
        out = np.full(len(values), -1)
        high, own = high[there], values[there]
        begin = np.where(high > 0, self._select(np.maximum(high - 1, 0), 0) - high + 1, 0)
        end = self._select(high, 0) - high
        out[there] = _find(self.low, begin, end, own & np.uint64((1 << 8 * self.bytes) - 1))
        return out


class SuccessorTrie:
    """Contexts, and the successors of each context with a one-byte value.

    The pointer of a context gives the range of its successors, and a successor is
    searched for in that range alone.
    """

    def __init__(self, keys: np.ndarray, codes: np.ndarray, bits: int) -> None:
        """``keys`` are distinct, sorted, and hold the context above ``bits`` bits of the successor."""
        self.bits = np.uint64(bits)
        contexts, first = np.unique(keys >> self.bits, return_index=True)
        self.contexts = EliasFano(contexts)
        self.pointers = EliasFano(np.append(first, len(keys)))
        self.file = tempfile.TemporaryFile()
        self.contexts.save(self.file)
        self.pointers.save(self.file)
        successors = self._successor(keys).view(np.uint8).reshape(-1, 8)[:, : -(-bits // 8)]
        self.successors = _mapped(successors, self.file) if len(keys) else successors
        self.codes = codes

    def _successor(self, keys: np.ndarray) -> np.ndarray:
        return keys & ((np.uint64(1) << self.bits) - np.uint64(1))

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, 0 if it is not in the trie."""
        out = np.zeros(len(keys), dtype=np.uint8)
        context = self.contexts.find(keys >> self.bits)
        known = np.flatnonzero(context >= 0)
        begin, end = self.pointers.get(context[known]), self.pointers.get(context[known] + 1)
        at = _find(self.successors, begin.astype(np.int64), end.astype(np.int64), self._successor(keys[known]))
        out[known[at >= 0]] = self.codes[at[at >= 0]]
        return out
