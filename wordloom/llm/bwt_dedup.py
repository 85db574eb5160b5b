"""Remove byte strings that an earlier document already holds, by a collection BWT.

The suffixes of many strings are sorted together by column-wise construction: in
each round one more symbol per string, from its end towards its start, is
inserted into the collection's Burrows-Wheeler transform. A round reads the
transform's file once from front to back and writes the next one, so a task's
memory holds the strings and one block of the file. In the finished order, rows
whose suffixes agree on the first ``WINDOW`` bytes are neighbours, and the
smallest document among them is the earliest that holds this string.

The number of rounds is the length of the longest string, so whole documents are
not inserted. They are cut into short overlapping strings, each holding the
windows that share an anchor (see ``runs``); equal windows have equal anchors, so
strings are dealt to tasks by anchor and each task builds a transform of its own.
Anchors of only one document cannot take part in a match and are sorted out
first. Two strings with a window in common also agree on half of what a window holds beside
the anchor, before or after it; a string that agrees with no other one there needs no transform. Strings are made distinct and compressed before they are sent, so
that they take little more room on disk than the texts.

Texts are shuffled once, into units of bounded size, and that shuffle serves all
three steps that read them.
"""

from __future__ import annotations

import tempfile
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordloom.llm import words
from wordloom.llm.arrays import release_memory
from wordloom.llm.path_dedup import identified
from wordloom.llm.runs import Runs, anchored_runs

WINDOW = 50
# Bytes of the grams among which anchors are chosen.
GRAM = 16
# At least this many bytes of a window lie before its anchor, or after it.
HALF = (WINDOW - GRAM) // 2
# Text bytes of a unit; also how much of the anchors and strings a task gets to see.
UNIT_BYTES = 8 << 20
# Rows of the transform that are in memory at a time.
BLOCK = 1 << 19

# Text bytes that are searched for anchors together.
PACK_BYTES = 1 << 18

SYMBOL = np.dtype("<u2")
SUFFIX = np.dtype([("owner", "<i4"), ("length", "u1")])


def _ranks(table, blocks: list[int], at: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """For each (sorted) row number, the rows before it with the same symbol, plus all rows with smaller ones."""
    before = np.zeros(258, dtype=np.int64)
    out = np.empty(len(at), dtype=np.int64)
    start = 0
    for size in blocks:
        symbol = np.fromfile(table, dtype=SYMBOL, count=size)
        a, b = np.searchsorted(at, [start, start + size])
        order = np.argsort(symbol, kind="stable")
        place = np.empty(size, dtype=np.int64)
        place[order] = np.arange(size)
        count = np.bincount(symbol, minlength=258)
        own = symbols[a:b]
        out[a:b] = before[own] + place[at[a:b] - start] - (np.cumsum(count) - count)[own]
        before += count
        start += size
    return out + (np.cumsum(before) - before - before[0])[symbols]


def _grown(table, kind: np.dtype, blocks: list[int], gap: np.ndarray, new: np.ndarray, folder: str | None):
    """A file with the rows of ``table`` and new ones, each before the old row that ``gap`` names."""
    table.seek(0)
    grown, start = tempfile.TemporaryFile(dir=folder), 0
    for i, size in enumerate(blocks):
        a = np.searchsorted(gap, start)
        b = len(gap) if i == len(blocks) - 1 else np.searchsorted(gap, start + size)
        np.insert(np.fromfile(table, dtype=kind, count=size), gap[a:b] - start, new[a:b]).tofile(grown)
        start += size
    table.close()
    return grown


def collection_order(strings: np.ndarray, lengths: np.ndarray, folder: str | None = None) -> np.ndarray:
    """The suffixes of at least ``WINDOW`` bytes in order, as (owner, length) rows.

    ``strings`` is a byte matrix with the strings flush right. The transform itself holds symbols
    only; which suffix a row belongs to is kept from the first suffix of ``WINDOW`` bytes on.
    """
    count, width = strings.shape

    def symbol_before(own: np.ndarray, length: int) -> np.ndarray:
        """The byte before a suffix plus one; 0 at the start of a string."""
        if length >= width:
            return np.zeros(len(own), dtype=np.int64)
        return np.where(lengths[own] > length, strings[own, width - length - 1].astype(np.int64) + 1, 0)

    own = np.arange(count)
    table, suffixes = tempfile.TemporaryFile(dir=folder), tempfile.TemporaryFile(dir=folder)
    symbol_before(own, 0).astype(SYMBOL).tofile(table)
    at, total = own, count
    for length in range(1, int(lengths.max()) + 1):
        going = lengths[own] >= length
        own, at = own[going], at[going]
        blocks = [min(BLOCK, total - s) for s in range(0, total, BLOCK)]
        table.seek(0)
        at = count + _ranks(table, blocks, at, symbol_before(own, length - 1))
        order = np.argsort(at)
        own, at = own[order], at[order]
        # Row k is inserted before the old row at[k] - k.
        gap = at - np.arange(len(at))
        table = _grown(table, SYMBOL, blocks, gap, symbol_before(own, length).astype(SYMBOL), folder)
        if length == WINDOW:
            for size in blocks:  # shorter suffixes have no row of their own to tell
                np.zeros(size, dtype=SUFFIX).tofile(suffixes)
        if length >= WINDOW:
            new = np.zeros(len(own), dtype=SUFFIX)
            new["owner"], new["length"] = own, length
            suffixes = _grown(suffixes, SUFFIX, blocks, gap, new, folder)
        total += len(own)
    suffixes.seek(0)
    parts = []
    for start in range(0, total, BLOCK):
        part = np.fromfile(suffixes, dtype=SUFFIX, count=min(BLOCK, total - start))
        parts.append(part[part["length"] >= WINDOW])
    table.close()
    suffixes.close()
    return np.concatenate(parts)


def earliest_holders(strings: np.ndarray, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of each string, the smallest rank of a string with that window.

    Returns the ranks string after string, and where each string's windows end.
    """
    rows = collection_order(strings, lengths)
    width = strings.shape[1]
    new = np.ones(len(rows), dtype=bool)
    for start in range(1, len(rows), BLOCK // 8):
        part = rows[start - 1 : start + BLOCK // 8]
        at = width - part["length"].astype(np.int64)
        text = strings[part["owner"][:, None], at[:, None] + np.arange(WINDOW)]
        new[start : start + len(part) - 1] = (text[1:] != text[:-1]).any(1)
    group = np.cumsum(new) - 1
    least = np.minimum.reduceat(ranks[rows["owner"]], np.flatnonzero(new))[group]
    ends = np.cumsum(lengths - WINDOW + 1)
    out = np.empty(ends[-1], dtype=np.int64)
    out[ends[rows["owner"]] - 1 - (rows["length"] - WINDOW)] = least
    return out, ends


def _unit_runs(texts: pa.Table):
    """(pack, runs, text of each run) for the packs of a unit."""
    for pack in words.packs(words.ascii_bytes(texts["text"]), PACK_BYTES):
        text = np.repeat(np.arange(len(pack.bounds) - 1), np.diff(pack.bounds))
        text[pack.bounds[1:] - 1] = -1  # the blank between texts
        runs = anchored_runs(words.byte_keys(pack.data), text, WINDOW, GRAM)
        yield pack, runs, text[runs.start] + pack.first


def _sides(runs: Runs, own: np.ndarray) -> list[np.ndarray]:
    """Fingerprints of each string's anchor with the ``HALF`` bytes before it, and after it; 0 where it has fewer.

    They are short: strings that agree by chance are only compared in vain.
    """
    place, start = runs.place[own], runs.start[own]
    end = start + runs.count[own] + WINDOW - 1
    out = []
    for low, enough in ((place - HALF, place - HALF >= start), (place, place + GRAM + HALF <= end)):
        at = np.where(enough, low, 0)
        # Grams at both ends and between them cover all bytes.
        key = runs.grams[at]
        for step in (GRAM, HALF):
            key = words.mix(key * np.uint64(0x9E3779B97F4A7C15) + runs.grams[np.where(enough, at + step, 0)])
        out.append(np.where(enough, (key >> np.uint64(32)) | np.uint64(1), np.uint64(0)).astype(np.uint32))
    return out


def _blobs(columns: dict[str, list], types: dict[str, pa.DataType]) -> pa.Table:
    return pa.table({n: pa.array(columns[n], t) for n, t in types.items()})


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    parts = table[name].to_pylist()
    return np.frombuffer(b"".join(map(zstandard.decompress, parts) if name in COMPRESSED else parts), dtype=kind)


def string_columns(strings: list[bytes], low: np.ndarray, high: np.ndarray) -> tuple[bytes, ...]:
    """The columns ``COMPRESSED`` for strings and the smallest and largest rank of a document that holds each."""
    lengths = np.array([len(s) for s in strings], dtype=np.uint8)
    # Most strings are in one document, so their ranks seldom differ.
    return tuple(zstandard.compress(x, 1) for x in (low.tobytes(), (high - low).tobytes(), lengths.tobytes(), b"".join(strings)))


ANCHORS = {"bucket": pa.int64(), "unit": pa.int64(), "keys": pa.binary(), "several": pa.binary()}
REPEATED = {"unit": pa.int64(), "keys": pa.binary()}
STRINGS = {"bucket": pa.int64(), "unit": pa.int64(), "keys": pa.binary(), "before": pa.binary(), "after": pa.binary(), "low": pa.binary(), "more": pa.binary(), "lengths": pa.binary(), "data": pa.binary()}
COMPRESSED = ("low", "more", "lengths", "data")
HOLDERS = {"unit": pa.int64(), "keys": pa.binary(), "windows": pa.binary(), "least": pa.binary()}
KEPT = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}


def _schema(types: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{n} {'long' if t == pa.int64() else 'binary'}" for n, t in types.items())


def _split(keys: np.ndarray, buckets: int):
    """(bucket, positions) of keys that are dealt to the same task."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    return [(int(bucket[part[0]]), part) for part in np.split(order, cuts) if len(part)]


def cut_strings(docs: DataFrame, others: Sequence[str] = (), whole_characters: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) and the ``others`` columns of every document row.

    A byte goes when a string of ``WINDOW`` bytes over it also starts in a document
    with a smaller id; ``n_spans`` counts maximal removed runs. Matches never
    cross documents. Null texts are empty; shorter texts lose nothing. Repeated
    rows of one document lose nothing to each other, and rows without an id come
    after all others. With ``whole_characters``, a character that would lose some of its bytes goes.
    """
    rest = F.struct(F.lit(0).alias("_"), *others).alias("rest")
    texts = identified(docs, rest)
    size = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    units = -(-size // UNIT_BYTES)
    texts = texts.select(F.pmod("row", F.lit(units)).alias("unit"), "rank", "doc_id", "text", "rest")

    def send_anchors(table: pa.Table) -> pa.Table:
        unit, rank = table["unit"][0].as_py(), table["rank"].to_numpy()
        found = [(runs.anchor, rank[text]) for _, runs, text in _unit_runs(table)]
        keys, ranks = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((ranks, keys))
        keys, ranks = keys[order], ranks[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        last = np.append(first[1:], len(keys))[: len(first)] - 1
        keys, several = keys[first], ranks[first] != ranks[last]
        out = {n: [] for n in ANCHORS}
        for bucket, part in _split(keys, units):
            for n, x in zip(ANCHORS, (bucket, unit, keys[part].tobytes(), several[part].tobytes())):
                out[n].append(x)
        return _blobs(out, ANCHORS)

    def find_repeated(table: pa.Table) -> pa.Table:
        keys, several = _joined(table, "keys", np.uint64), _joined(table, "several", bool)
        distinct, place, count = np.unique(keys, return_inverse=True, return_counts=True)
        repeated = count > 1
        repeated[place[several]] = True
        own = np.split(keys[:], np.cumsum([len(k) // 8 for k in table["keys"].to_pylist()])[:-1])
        flags = np.split(repeated[place], np.cumsum([len(k) for k in own])[:-1])
        return _blobs({"unit": table["unit"].to_pylist(), "keys": [k[f].tobytes() for k, f in zip(own, flags)]}, REPEATED)

    def send_strings(table: pa.Table, replies: pa.Table) -> pa.Table:
        out = {n: [] for n in STRINGS}
        repeated = np.sort(_joined(replies, "keys", np.uint64))
        if table.num_rows and len(repeated):
            unit, rank = table["unit"][0].as_py(), table["rank"].to_numpy()
            found = []
            for pack, runs, text in _unit_runs(table):
                at = np.searchsorted(repeated, runs.anchor).clip(max=len(repeated) - 1)
                own = np.flatnonzero(repeated[at] == runs.anchor)
                data = pack.data.tobytes()
                found.append((runs.key[own], runs.anchor[own], rank[text[own]], *_sides(runs, own), [data[s : s + c + WINDOW - 1] for s, c in zip(runs.start[own].tolist(), runs.count[own].tolist())]))
            keys, anchors, ranks, before, after = (np.concatenate(x) for x in list(zip(*found))[:5])
            strings = [s for x in found for s in x[5]]
            order = np.lexsort((ranks, keys))
            first = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]][: len(keys)])
            last = order[np.append(first[1:], len(keys))[: len(first)] - 1]
            first = order[first]
            for bucket, part in _split(anchors[first], units):
                a, b = first[part], last[part]
                own = [strings[i] for i in a.tolist()]
                row = (bucket, unit, keys[a].tobytes(), before[a].tobytes(), after[a].tobytes(), *string_columns(own, ranks[a], ranks[b]))
                for n, x in zip(STRINGS, row):
                    out[n].append(x)
        return _blobs(out, STRINGS)

    def find_holders(table: pa.Table) -> pa.Table:
        keys, low, more = (_joined(table, n, k) for n, k in (("keys", np.uint64), ("low", np.int64), ("more", np.int64)))
        high = low + more
        lengths, data = _joined(table, "lengths", np.uint8).astype(np.int64), _joined(table, "data", np.uint8)
        distinct, first, place = np.unique(keys, return_index=True, return_inverse=True)
        ranks = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(ranks, place, low)
        start, own = (np.cumsum(lengths) - lengths)[first], lengths[first]
        windows = own - WINDOW + 1
        ends = np.cumsum(windows)
        # A string that shares no window with another one: the first document that holds it holds them first.
        least = np.repeat(ranks, windows)
        shared = np.zeros(len(distinct), dtype=bool)
        for side in ("before", "after"):
            values = _joined(table, side, np.uint32)[first]
            _, group, count = np.unique(values, return_inverse=True, return_counts=True)
            shared |= (values > 0) & (count[group] > 1)
        mixed = np.flatnonzero(shared)
        if len(mixed):
            width, size = int(own[mixed].max()), own[mixed]
            strings = np.zeros((len(mixed), width), dtype=np.uint8)
            row = np.repeat(np.arange(len(mixed)), size)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            strings[row, width - size[row] + offset] = data[start[mixed][row] + offset]
            least[np.repeat(shared, windows)] = earliest_holders(strings, size, ranks[mixed])[0]
        smallest = np.minimum.reduceat(least, ends - windows)
        out = {n: [] for n in HOLDERS}
        at = 0
        for unit, sent in zip(table["unit"].to_pylist(), table["keys"].to_pylist()):
            n = len(sent) // 8
            part = place[at : at + n][smallest[place[at : at + n]] < high[at : at + n]]
            at += n
            if len(part):
                size = windows[part]
                index = np.repeat(ends[part] - np.cumsum(size), size) + np.arange(size.sum())
                for name, x in zip(HOLDERS, (unit, distinct[part].tobytes(), size.astype(np.uint8).tobytes(), least[index].tobytes())):
                    out[name].append(x)
        return _blobs(out, HOLDERS)

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        release_memory()
        keys, size, least = (_joined(replies, n, k) for n, k in (("keys", np.uint64), ("windows", np.uint8), ("least", np.int64)))
        order = np.argsort(keys)
        keys, begin, size = keys[order], (np.cumsum(size, dtype=np.int64) - size)[order], size[order].astype(np.int64)
        rank = table["rank"].to_numpy()
        out = {n: [] for n in KEPT} | {"doc_id": table["doc_id"].to_pylist()}
        for pack, runs, text in _unit_runs(table):
            change = np.zeros(len(pack.data) + 1, dtype=np.int64)
            if len(keys):
                at = np.searchsorted(keys, runs.key).clip(max=len(keys) - 1)
                own = np.flatnonzero(keys[at] == runs.key)
                at = at[own]
                row = np.repeat(np.arange(len(own)), size[at])
                offset = np.arange(len(row)) - np.repeat(np.cumsum(size[at]) - size[at], size[at])
                hit = least[begin[at][row] + offset] < rank[text[own]][row]
                window = (runs.start[own][row] + offset)[hit]
                change[: len(pack.data)] += np.bincount(window, minlength=len(pack.data))
                change -= np.bincount(window + WINDOW, minlength=len(change))
            gone = np.cumsum(change[:-1]) > 0
            if whole_characters:
                start = np.flatnonzero((pack.data & 0xC0) != 0x80)  # all bytes but those that continue a character
                start = start if len(start) and start[0] == 0 else np.append(0, start)
                gone = np.repeat(np.logical_or.reduceat(gone, start), np.diff(np.append(start, len(gone))))
            begins = gone & ~np.concatenate(([False], gone[:-1]))
            for a, b in zip(pack.bounds[:-1].tolist(), (pack.bounds[1:] - 1).tolist()):
                out["n_bytes"].append(b - a)
                out["n_removed"].append(int(gone[a:b].sum()))
                out["n_spans"].append(int(begins[a:b].sum()))
                out["kept"].append(pack.data[a:b][~gone[a:b]].tobytes())
        return _blobs(out, KEPT).append_column("rest", table["rest"])

    by_unit = texts.groupBy("unit")
    repeated = by_unit.applyInArrow(send_anchors, _schema(ANCHORS)).groupBy("bucket").applyInArrow(find_repeated, _schema(REPEATED))
    strings = by_unit.cogroup(repeated.groupBy("unit")).applyInArrow(send_strings, _schema(STRINGS))
    holders = strings.groupBy("bucket").applyInArrow(find_holders, _schema(HOLDERS))
    whole = StructType.fromDDL(_schema(KEPT)).add(texts.schema["rest"])
    cut = by_unit.cogroup(holders.groupBy("unit")).applyInArrow(remove, whole)
    return cut.select(*KEPT, *[F.col("rest").getField(c).alias(c) for c in others])
