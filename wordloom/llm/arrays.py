"""Sums of large fixed-size arrays over all tasks of a job, and the memory that arrays leave behind."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import cache, wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = 16
PART_SCHEMA = "branch long, segment int, part binary"

Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@cache
def _trim() -> Callable[[int], int]:
    """The C library's function that returns freed memory to the system, where it has one."""
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda keep: 0)


def release_memory() -> None:
    """Return what this process has freed to the system.

    A Python worker lives on between tasks, and what it holds counts against its executor all that time.
    """
    pa.default_memory_pool().release_unused()
    _trim()(0)


def releasing(run: Batches) -> Batches:
    """``run``, a function for ``mapInArrow``, that releases its memory at the end of every task."""

    @wraps(run)
    def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    return released


def summed(df: DataFrame, size: int, count: Callable[[pa.RecordBatch, np.ndarray], None]) -> np.ndarray:
    """The sum over all tasks of an int64 array that ``count`` fills batch by batch.

    ``size`` is a fixed multiple of ``SEGMENTS``, so what reaches the driver
    does not grow with the data. Tasks send their arrays in segments; two rounds
    of streaming sums keep one array of a segment in memory at a time and the
    number of parts per task small.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        branch = 0
        for batch in batches:
            count(batch, total)
            branch += batch.num_rows
        yield _parts(branch % 64, dict(enumerate(np.split(total, SEGMENTS))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, part in zip(batch.column(1).to_pylist(), batch.column(2)):
                own = np.frombuffer(part.as_buffer(), dtype=np.int64)
                total[segment] = total[segment] + own if segment in total else own
        yield _parts(0, total)

    first = df.mapInArrow(releasing(fill), PART_SCHEMA).repartition(4 * SEGMENTS, "branch", "segment")
    second = first.mapInArrow(add, PART_SCHEMA).repartition(SEGMENTS, "segment")
    out = np.zeros((SEGMENTS, size // SEGMENTS), dtype=np.int64)
    for row in second.mapInArrow(add, PART_SCHEMA).where(F.length("part") > 0).collect():
        out[row.segment] += np.frombuffer(row.part, dtype=np.int64)
    return out.ravel()


def _parts(branch: int, segments: dict[int, np.ndarray]) -> pa.RecordBatch:
    columns = [
        pa.array([branch] * len(segments), pa.int64()),
        pa.array(list(segments), pa.int32()),
        pa.array([x.tobytes() for x in segments.values()], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["branch", "segment", "part"])
