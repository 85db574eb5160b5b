"""WARC archives written and read as a table of record chunks.

A payload is cut into chunks of bounded size, one row (record, chunk number,
bytes, digest so far) each, and every chunk becomes one archive record: the
first as the record itself, the others as ``continuation`` records, which is how
the WARC format splits a record into segments. No step after the source row holds
a whole payload, neither when writing nor when reading: digests are carried from
chunk to chunk.

Archives are written and read by Spark's text source with its own record
separator, so they can lie in any store that Spark reaches. Chunks are cut so
that no chunk contains the version mark that separates the records.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
# Bytes of chunks handed on at a time.
BATCH_BYTES = 8 << 20
VERSION = "WARC/1.1"
LINE = "\r\n"

CHUNK_SCHEMA = "record string, key long, uri string, refers_to long, chunk int, last boolean, total long, digest string, data binary"


def chunks_of(payload: bytes, size: int) -> Iterator[memoryview]:
    """Parts of at most ``size`` bytes, none holding the version mark; one empty part if empty."""
    view, start, mark = memoryview(payload), 0, VERSION.encode()
    while True:
        end = min(len(payload), start + size)
        cut = payload.find(mark, start, end)
        if cut >= 0:
            end = cut + len(mark) // 2
        yield view[start:end]
        start = end
        if start >= len(payload):
            return


def chunk_table(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Cut (key, uri, refers_to, payload) rows into chunk rows with a running SHA-256 digest.

    The digest of a record's last chunk is that of the whole payload. A row with
    ``refers_to`` (a revisit) keeps its digest and length but carries no data.
    """
    schema = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]
    names = ["record", "key", "uri", "refers_to", "chunk", "last", "total", "digest", "data"]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema)], names=names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for key, uri, refers_to, payload in zip(*(c.to_pylist() for c in batch.columns)):
                payload = payload or b""
                record, digest = str(uuid.uuid4()), hashlib.sha256()
                sent = 0
                for number, part in enumerate(chunks_of(payload, chunk_bytes)):
                    digest.update(part)
                    sent += len(part)
                    last = sent == len(payload)
                    if refers_to is None or last:
                        number, part = (number, part) if refers_to is None else (0, b"")
                        rows.append((record, key, uri, refers_to, number, last, len(payload), digest.hexdigest(), bytes(part)))
                        held += len(part) + 200
                    if held > BATCH_BYTES:
                        yield pack(rows)
                        rows, held = [], 0
        yield pack(rows)

    return records.select(
        F.col("key").cast("long"), "uri", F.col("refers_to").cast("long"), F.col("payload").cast("binary")
    ).mapInArrow(cut, CHUNK_SCHEMA)


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(LINE)), F.lit(""))


def write_archive(records: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write (key, uri, refers_to, payload) rows as gzipped WARC files into a new folder.

    Null payloads are empty records, null keys and addresses are left out of the
    header, and control characters in an address are dropped. Repeated rows are
    separate records.
    """
    chunks = chunk_table(records, chunk_bytes)
    first = F.col("chunk") == 0
    kind = F.when(~first, "continuation").when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")
    split = ~first | ~F.col("last")
    record = F.format_string("<urn:uuid:%s>", "record")
    header = F.concat(
        F.lit(VERSION + LINE),
        _header("WARC-Type", kind),
        _header("WARC-Record-ID", F.when(first, record).otherwise(F.format_string("<urn:uuid:%s-%s>", "record", "chunk"))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.regexp_replace("uri", r"[\x00-\x20\x7F]", "")),
        _header("WARC-Segment-Number", F.when(split, F.col("chunk") + 1)),
        _header("WARC-Segment-Origin-ID", F.when(~first, record)),
        _header("WARC-Segment-Total-Length", F.when(split & F.col("last"), F.col("total"))),
        _header("WARC-Payload-Digest", F.when(F.col("last"), F.concat(F.lit("sha256:"), "digest"))),
        _header("Source-Key", F.col("key")),
        _header("Source-Refers-To", F.col("refers_to")),
        _header("Source-Length", F.when(F.col("last"), F.col("total"))),
        _header("Content-Length", F.length("data")),
        F.lit(LINE),
    )
    block = F.concat(header.cast("binary"), F.col("data"), F.lit(LINE).cast("binary"))
    chunks.select(block.cast("string").alias("value")).write.text(path, compression="gzip", lineSep=LINE)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Chunk rows of an archive: type, record, chunk, key, refers_to, length, digest, data.

    A record whose stated length differs from its block is an error.
    """
    blocks = spark.read.text(path, lineSep=VERSION + LINE).where(F.length("value") > 0)
    head = F.substring_index("value", LINE + LINE, 1)
    split = blocks.select(
        F.concat(head, F.lit(LINE)).alias("header"),
        F.substring(
            F.col("value").cast("binary"), F.octet_length(head) + 2 * len(LINE) + 1, F.octet_length("value")
        ).alias("block"),
    )

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("header", rf"(?:^|\n){name}: ([^\r]*)\r\n", 1), F.lit(""))

    size = field("Content-Length").cast("int")
    whole = F.length("block") == size + 2 * len(LINE)
    return split.select(
        field("WARC-Type").alias("type"),
        F.regexp_extract(F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")), "uuid:(.*)>", 1).alias("record"),
        (F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)) - 1).alias("chunk"),
        field("WARC-Segment-Number").isNotNull().alias("split"),
        field("Source-Key").cast("long").alias("key"),
        field("Source-Refers-To").cast("long").alias("refers_to"),
        field("Source-Length").cast("long").alias("length"),
        F.regexp_extract(field("WARC-Payload-Digest"), "sha256:(.*)", 1).alias("digest"),
        F.when(whole, F.substring(F.col("block"), F.lit(1), size))
        .otherwise(F.raise_error(F.lit("archive record of another length than its header states")).cast("binary"))
        .alias("data"),
    )


def record_table(chunks: DataFrame) -> DataFrame:
    """One row per record: key, type, refers_to, length and digest, computed anew from the chunks.

    Records of one chunk are digested in place. Chunks of split records are
    brought together in order and digested one after the other. For a revisit,
    which has no data, length and digest are the stated ones.
    """
    revisit = F.col("type") == "revisit"
    single = chunks.where(~F.col("split")).select(
        "key",
        "type",
        "refers_to",
        F.when(revisit, F.col("length")).otherwise(F.length("data")).cast("long").alias("length"),
        F.when(revisit, F.col("digest")).otherwise(F.sha2("data", 256)).alias("digest"),
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record, key, size, running = None, None, 0, hashlib.sha256()

        def done(rows: list[tuple]) -> pa.RecordBatch:
            keys, sizes, digests = list(zip(*rows)) if rows else ([], [], [])
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                names=["key", "length", "digest"],
            )

        for batch in batches:
            rows = []
            for own, own_key, data in zip(*(c.to_pylist() for c in batch.columns)):
                if own != record:
                    if record is not None:
                        rows.append((key, size, running.hexdigest()))
                    record, key, size, running = own, own_key, 0, hashlib.sha256()
                running.update(data)
                size += len(data)
            yield done(rows)
        yield done([(key, size, running.hexdigest())] if record is not None else [])

    parts = chunks.where("split").select("record", "chunk", "key", "data").repartition("record")
    joined = (
        parts.sortWithinPartitions("record", "chunk")
        .select("record", "key", "data")
        .mapInArrow(digest, "key long, length long, digest string")
        .select("key", F.lit("response").alias("type"), F.lit(None).cast("long").alias("refers_to"), "length", "digest")
    )
    return single.unionAll(joined)


def with_revisits(records: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Add ``refers_to`` to (key, uri, payload) rows: the smallest key with an equal payload, if another row's.

    Payloads below ``least_bytes`` never refer to another. Rows that repeat the
    smallest key are responses as well.
    """
    marked = records.withColumn("payload", F.coalesce(F.col("payload").cast("binary"), F.lit(b""))).withColumn(
        "__digest", F.sha2("payload", 256)
    )
    repeated = (
        marked.where(F.length("payload") >= least_bytes)
        .groupBy("__digest")
        .agg(F.min("key").alias("__first"), F.count("*").alias("__copies"))
        .where(F.col("__copies") > 1)
        .drop("__copies")
    )
    other = F.when(~F.col("__first").eqNullSafe(F.col("key")), F.col("__first"))
    return marked.join(repeated, "__digest", "left").withColumn("refers_to", other).drop("__digest", "__first")
