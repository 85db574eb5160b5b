"""Find short test items inside long documents.

An item counts as leaked when at least ``threshold`` of its distinct word
shingles occur anywhere in a document. Comparing whole-document MinHash
signatures cannot see this, because a short item hardly moves the signature of
a long document. So the roles are split by size: items are partitioned by their
number of shingles, each partition with its own length of MinHash (bottom-s)
signature, and a document is a candidate for an item when it holds any part of that
signature. Signatures are longer than the number of shingles that a leaked item may
miss, so no leak can be overlooked. Candidates are then verified by counting all
shingles of the item in the document.

The documents are read once and never shuffled. Items are handled in blocks of
bounded size that are sent to the tasks, so any number of items can be searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm import words
from wordloom.llm.arrays import releasing
from wordloom.llm.rows import row_key, without
from wordloom.session import stored

SHINGLE = 5
THRESHOLD = 0.8
# Text bytes of items in one block; a task holds about ten times as much.
BLOCK_BYTES = 16 << 20
# Documents that a task has in hand at a time.
STEP = 500

LEAK_SCHEMA = "doc_id long, item_id long, item_shingles int, found_shingles int, containment double"


class Partition(NamedTuple):
    """Signatures of items of similar size, as sorted keys with their items."""

    words: int  # words per shingle
    owner: np.ndarray
    key: np.ndarray
    seen: np.ndarray  # which low bits occur among the keys


class ItemIndex:
    """Shingles and signatures of one block of items, ready to probe with documents."""

    def __init__(self, ids: list, texts: list[bytes], threshold: float) -> None:
        self.ids, self.threshold = ids, threshold
        self.sets: list[np.ndarray] = []
        self.sizes: list[int] = []  # words per shingle; fewer than SHINGLE for very short items
        for text in texts:
            pack = next(words.packs([text]))
            keys = words.split_words(pack, words.lower_ascii(pack.data)).keys
            size = min(SHINGLE, len(keys))
            self.sizes.append(size)
            self.sets.append(np.unique(words.window_keys(keys, size)) if size else keys)
        members: dict[tuple[int, int], list[int]] = {}
        for i, own in enumerate(self.sets):
            if len(own):  # sizes that differ by less than a factor of two share a partition
                members.setdefault((self.sizes[i], len(own).bit_length()), []).append(i)
        self.partitions = [self._partition(size, items) for (size, _), items in sorted(members.items())]

    def _partition(self, size: int, items: list[int]) -> Partition:
        length = 1 + max(len(self.sets[i]) - self.needed(i) for i in items)
        # Set members come sorted by key, and keys are uniform, so the first ones
        # are the set's bottom-s MinHash sketch.
        parts = [self.sets[i][:length] for i in items]
        key, owner = np.concatenate(parts), np.repeat(items, [len(p) for p in parts])
        order = np.argsort(key, kind="stable")
        seen = np.zeros(1 << 20, dtype=bool)
        seen[(key & np.uint64(0xFFFFF)).astype(np.int64)] = True
        return Partition(size, owner[order], key[order], seen)

    def needed(self, item: int) -> int:
        """Fewest shingles a document must share with the item."""
        return int(np.ceil(len(self.sets[item]) * self.threshold - 1e-9))

    def leaks(self, pack: words.Pack) -> Iterator[tuple[int, int, int]]:
        """(text index, item index, shingles found) of every leak in a pack."""
        found = words.split_words(pack, words.lower_ascii(pack.data))
        known = 0
        for size, owner, key, seen in self.partitions:
            if size != known:
                known, own = size, {}
                shingles = words.window_keys(found.keys, size)
                text = found.text[: len(shingles)]
                whole = text == found.text[size - 1 :] if len(shingles) else text == 0
            maybe = np.flatnonzero(seen[(shingles & np.uint64(0xFFFFF)).astype(np.int64)] & whole)
            low = np.searchsorted(key, shingles[maybe], side="left")
            high = np.searchsorted(key, shingles[maybe], side="right")
            hit = high > low
            pairs = {
                (t, int(i))
                for t, a, b in zip(text[maybe[hit]].tolist(), low[hit], high[hit])
                for i in owner[a:b]
            }
            for t, i in sorted(pairs):
                if t not in own:
                    a, b = np.searchsorted(text, [t, t + 1])
                    own[t] = np.unique(shingles[a:b][whole[a:b]])
                there = len(np.intersect1d(own[t], self.sets[i], assume_unique=True))
                if there >= self.needed(i):
                    yield t, i, there


def item_blocks(items: DataFrame) -> Iterator[tuple[list, list[bytes]]]:
    """Items streamed to the driver partition by partition, grouped into bounded blocks."""
    ids, texts, size = [], [], 0
    rows = items.select("item_id", F.col("text").cast("binary").alias("text"))
    for row in rows.where(F.length("text") > 0).toLocalIterator():
        if size and size + len(row.text) > BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(bytes(row.text))
        size += len(row.text)
    yield ids, texts


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every (document row, item) where the document holds the item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; further columns are ignored. Null or blank texts hold nothing and
    are held by nothing. An item of fewer than five words is one shingle and is found
    wherever these words follow each other. Repeated document or item rows give repeated result rows.
    Letters A-Z are compared in lower case.
    """
    spark = docs.sparkSession

    def search(index_of):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(*index_of.value, threshold)
            for batch in (b.slice(at, STEP) for b in batches for at in range(0, b.num_rows, STEP)):
                ids = batch.column(0).to_pylist()
                out = []
                for pack in words.packs(words.ascii_bytes(batch.column(1))):
                    for t, i, there in index.leaks(pack):
                        n = len(index.sets[i])
                        out.append((ids[pack.first + t], index.ids[i], n, there, there / n))
                columns = list(zip(*out)) if out else [[]] * 5
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    names=["doc_id", "item_id", "item_shingles", "found_shingles", "containment"],
                )

        return run

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    parts = [
        texts.mapInArrow(releasing(search(spark.sparkContext.broadcast(block))), LEAK_SCHEMA)
        for block in item_blocks(items)
    ]
    return reduce(DataFrame.unionAll, parts)


def drop_leaked(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Documents that hold no item, unchanged."""
    keyed = docs.select(row_key().alias("doc_id"), "text")
    # Stored, since the documents would otherwise be searched once more to see how many leaks there are.
    return without(docs, stored(find_leaks(keyed, items, threshold).select(F.col("doc_id").alias("row")), "leaks"))
