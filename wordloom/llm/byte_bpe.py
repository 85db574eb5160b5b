"""Byte-level BPE encoding and decoding with recursive SQL inside each task.

A rank file gives every token its bytes and its rank, which is also its id. A
text is cut into pieces by a split pattern; a piece that is a token is encoded
as that token, any other piece starts as single bytes, and the adjacent pair of
lowest rank (the leftmost, if several) is contracted until no pair is a token.

Spark cuts the texts. Each worker process keeps the distinct pieces it has met,
across the tasks it runs, and lets an in-process DuckDB contract the new ones: one recursive query joins the pairs of
all words with the merge table at once, so the number of steps is the longest
word's, not the sum over words. Decoding joins token positions with the rank
table and aggregates the bytes in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

from wordloom.llm.arrays import releasing

# The split pattern that belongs to the rank file; (?U) gives \s its Unicode meaning.
SPLIT_PATTERN = (
    r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Distinct pieces a worker remembers before it starts afresh; it only saves work.
REMEMBERED = 200_000
# Pieces above this many bytes contract every occurrence of a pair per step where that is safe.
LONG_PIECE = 64
# Pieces or tokens that are encoded and decoded together.
STEP_TOKENS = 200_000

CONTRACT_SQL = """
with recursive step(w, ids, live) as (
  select w, ids, true from words
  union all
  select s.w,
         case when m.k is null then s.ids
              else s.ids[:(m.k & 1048575) - 1] || [(m.k >> 20)::int] || s.ids[(m.k & 1048575) + 2:] end,
         m.k is not null
  from step s left join (
    select w, min((r::bigint << 20) | i) k
    from (select w, unnest(range(1, len(ids))) i, unnest(ids[:-2]) a, unnest(ids[2:]) b
          from step where live)
    join merges using (a, b)
    group by w) m using (w)
  where s.live)
select w, ids from step where not live
"""

# The same contraction on one row per token position. A pair's further occurrences may be contracted
# in the same step when no token built from the new one has a lower rank (merges.calm).
CONTRACT_LONG_SQL = """
with recursive step(w, p, id, live) as (
  select w, p, id, true from (select w, unnest(range(len(ids))) p, unnest(ids) id from words)
  union all
  select w, p, case when joined then best else id end, best is not null
  from (
    select *, coalesce(lag(joined) over (partition by w order by p), false) gone
    from (
      select w, p, id, best,
             coalesce(r = best and (p = first_p or (calm and run_place % 2 = 1)), false) joined
      from (
        select *, row_number() over (partition by w, r, n - same order by p) run_place
        from (
          select *, row_number() over (partition by w, r order by p) same,
                 min(r) over (partition by w) best, arg_min(p, (r, p)) over (partition by w) first_p
          from (select w, p, id, lead(id) over (partition by w order by p) nxt,
                       row_number() over (partition by w order by p) n
                from step where live)
          left join merges on a = id and b = nxt)))
  ) where not gone)
select w, list(id order by p) ids from step where not live group by w
"""

DECODE_SQL = """
select d, list(tokens[id + 1] order by p) bytes
from (select d, unnest(range(len(ids))) p, unnest(ids) id from texts),
     (select list(token order by id) tokens from ranks)
group by d
"""


class Ranks:
    """Tokens and merges of a rank file, in the form that is sent to the tasks."""

    def __init__(self, content: bytes) -> None:
        pairs = [line.split() for line in content.splitlines() if line]
        self.tokens = {base64.b64decode(t): int(r) for t, r in pairs}
        merges = []
        for token, rank in self.tokens.items():
            for cut in range(1, len(token)):
                a, b = self.tokens.get(token[:cut]), self.tokens.get(token[cut:])
                if a is not None and b is not None:
                    merges.append((a, b, rank))
        a, b, r = (np.array(x, dtype=np.int32) for x in zip(*merges))
        lowest = np.full(max(self.tokens.values()) + 1, np.iinfo(np.int32).max)
        np.minimum.at(lowest, a, r)
        np.minimum.at(lowest, b, r)
        self.merges = {"a": a, "b": b, "r": r, "calm": lowest[r] > r}


@cache
def rank_table(content: bytes) -> Ranks:
    return Ranks(content)


class Coder:
    """A worker's own DuckDB with the merge and rank tables."""

    def __init__(self, ranks: Ranks) -> None:
        self.ranks = ranks
        self.con = duckdb.connect(config={"threads": 1, "memory_limit": "150MB"})
        self.load("merges", ranks.merges)
        size = max(ranks.tokens.values()) + 1
        by_id = dict.fromkeys(range(size), b"") | {i: t for t, i in ranks.tokens.items()}
        self.load("ranks", {"token": list(by_id.values()), "id": list(by_id)})
        self.byte = np.array([ranks.tokens[bytes([i])] for i in range(256)], dtype=np.int32)
        self.forget()

    def forget(self) -> None:
        """Start with no known pieces; piece n has the tokens flat[starts[n] : starts[n + 1]]."""
        self.known: dict[str, int] = {}
        self.flat = np.zeros(0, dtype=np.int32)
        self.starts = np.zeros(1, dtype=np.int64)

    def load(self, name: str, columns: dict) -> None:
        self.con.register("loading", pa.table(columns))
        self.con.execute(f"create or replace table {name} as select * from loading")
        self.con.unregister("loading")

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces that have not been met before."""
        if len(self.known) > REMEMBERED:
            self.forget()
        parts: tuple[list, list, list] = ([], [], [])
        for piece in pieces:
            if piece not in self.known:
                raw = piece.encode()
                kind = 0 if raw in self.ranks.tokens else 1 if len(raw) <= LONG_PIECE else 2
                parts[kind].append((piece, raw))
        self._add([p for p, _ in parts[0]], [1] * len(parts[0]), [self.ranks.tokens[raw] for _, raw in parts[0]])
        for part, sql in zip(parts[1:], (CONTRACT_SQL, CONTRACT_LONG_SQL)):
            for at in range(0, len(part), 20_000):
                self._contract(part[at : at + 20_000], sql)

    def _add(self, pieces: list[str], sizes, tokens) -> None:
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.flat = np.concatenate((self.flat, np.asarray(tokens, dtype=np.int32)))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(sizes, dtype=np.int64)))

    def _contract(self, part: list[tuple[str, bytes]], sql: str) -> None:
        ends = np.zeros(len(part) + 1, dtype=np.int32)
        np.cumsum([len(raw) for _, raw in part], out=ends[1:])
        ids = self.byte[np.frombuffer(b"".join(raw for _, raw in part), dtype=np.uint8)]
        numbers = np.arange(len(part), dtype=np.int32)
        self.load("words", {"w": numbers, "ids": pa.ListArray.from_arrays(ends, ids)})
        done = self.con.sql(sql).to_arrow_table().combine_chunks()
        tokens = done.column(1).chunk(0)
        pieces = [part[w][0] for w in done.column(0).to_numpy()]
        self._add(pieces, pc.list_value_length(tokens).to_numpy(), tokens.flatten().to_numpy())

    def encode(self, pieces: pa.ListArray) -> pa.ListArray:
        """Token ids of each text, given as its list of pieces."""
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self.learn(distinct)
        number = np.fromiter(map(self.known.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        number = number[coded.indices.to_numpy()]
        first, each = self.starts[number], self.starts[number + 1] - self.starts[number]
        ends = np.concatenate(([0], np.cumsum(each)))
        ids = self.flat[np.arange(ends[-1]) + np.repeat(first - ends[:-1], each)]
        bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(pieces).to_numpy())))
        return pa.ListArray.from_arrays(ends[bounds].astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Bytes of each token list; an empty list gives no bytes."""
        out = [b""] * len(ids)
        self.load("texts", {"d": np.arange(len(ids)), "ids": ids})
        done = self.con.sql(DECODE_SQL).to_arrow_table()
        whole = pc.binary_join(done.column(1), b"")
        for d, raw in zip(done.column(0).to_pylist(), whole.to_pylist()):
            out[d] = raw
        return out


@cache
def worker_coder(content: bytes) -> Coder:
    """The coder of this worker process, which runs one task at a time."""
    return Coder(rank_table(content))


def pieces_of(text: Column) -> Column:
    """A text's pieces in order; null gives none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))


def _with_columns(
    docs: DataFrame, source: Column, made: dict[str, DataType], make, ranks: bytes, kept: list[str] | None = None
) -> DataFrame:
    """The ``kept`` (or all) columns of ``docs`` plus columns that a worker's ``Coder`` computes from ``source``.

    All of them are made in one step, so that a task needs one Python worker only.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    given = docs.select(*[c for c in (docs.columns if kept is None else kept) if c not in made], source.alias("__coded"))
    names = [*given.columns[:-1], *made]
    schema = StructType([*given.schema.fields[:-1], *[StructField(n, t) for n, t in made.items()]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = worker_coder(sent.value)
        for batch in batches:
            for part in _slices(batch):
                columns = part.columns[:-1] + make(coder, part.column(part.num_columns - 1))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return given.mapInArrow(releasing(run), schema)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``STEP_TOKENS`` list entries, at least one row each."""
    sizes = np.cumsum(pc.list_value_length(batch.column(batch.num_columns - 1)).to_numpy())
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + STEP_TOKENS, side="right")))
        yield batch.slice(start, end - start)
        start = end


def encode(docs: DataFrame, ranks: bytes, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with a column ``token_ids`` (array of int); null and empty texts have no tokens.

    With ``keep_text=False`` the ids take the text's place and it never reaches Python as a whole.
    """

    def make(coder: Coder, pieces: pa.Array) -> list[pa.Array]:
        return [coder.encode(pieces)]

    return _coded(docs, text, keep_text, {"token_ids": ArrayType(IntegerType())}, make, ranks)


def recode(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and, decoded from these, ``decoded`` in place of the text."""

    def make(coder: Coder, pieces: pa.Array) -> list[pa.Array]:
        ids = coder.encode(pieces)
        return [ids, pa.array(coder.decode(ids), pa.binary())]

    made = {"token_ids": ArrayType(IntegerType()), "decoded": BinaryType()}
    return _coded(docs, text, False, made, make, ranks)


def _coded(docs: DataFrame, text: str, keep_text: bool, made: dict[str, DataType], make, ranks: bytes) -> DataFrame:
    kept = [c for c in docs.columns if keep_text or c != text]
    return _with_columns(docs, pieces_of(F.col(text)), made, make, ranks, kept)


def decode(docs: DataFrame, ranks: bytes, token_ids: str = "token_ids") -> DataFrame:
    """``docs`` with a column ``decoded`` (binary); null and empty id lists give no bytes."""

    def make(coder: Coder, ids: pa.Array) -> list[pa.Array]:
        return [pa.array(coder.decode(ids), pa.binary())]

    ids = F.coalesce(F.col(token_ids), F.array().cast("array<int>"))
    return _with_columns(docs, ids, {"decoded": BinaryType()}, make, ranks)
