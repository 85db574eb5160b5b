"""The training-data operations applied to the tables of a data folder.

Each function takes ``(spark, root)``, reads ``<root>/<table>.parquet`` and
returns one row per input row or per found pair, with digests in place of long
texts so that results stay small enough to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import (
    bisector_clusters,
    bwt_dedup,
    byte_bpe,
    decontaminate,
    jaccard_join,
    kd_shards,
    licenses,
    ngram_lm,
    path_dedup,
    quality,
    top_k,
    warc,
)
from wordloom.session import scratch_path
from wordloom.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def sha256(data) -> F.Column:
    return F.sha2(data, 256)


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Every (document, benchmark item) where the document holds the item."""
    return decontaminate.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth vector."""
    vectors = top_k.usable_vectors(read(spark, root, "embeddings"), 256.0)
    return top_k.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's token ids and of their decoded bytes.

    ``tokenizer_dir`` holds the rank file; by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    docs = read(spark, root, "documents").select("doc_id", "text")
    return byte_bpe.recode(docs, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def held_out(doc_id, parts: int, part: int) -> F.Column:
    """Whether a document belongs to the fold that a model must not learn from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts == part


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality probability of every document, learnt from the labels of four fifths of them."""
    labels = read(spark, root, "labels").where(~held_out(F.col("doc_id"), 5, 0))
    scores = quality.quality_scores(read(spark, root, "documents"), labels)
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id"), 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    start = F.transform("places", lambda x: x.start)

    def labels(column: str) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(column, lambda x: x.label))), ",")

    return licenses.scan_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(start).cast("long").alias("first_word"),
        F.array_max(start).cast("long").alias("last_word"),
        labels("places").alias("base_labels"),
        labels("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x.score)), F.lit(0.0)).alias("score"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, later copies as revisits, and report what the archive holds."""
    pages = read(spark, root, "pages").select(
        F.col("page_id").alias("key"), F.col("url").alias("uri"), F.col("html").alias("payload")
    )
    path = scratch_path(spark, "page-archive")
    warc.write_archive(warc.with_revisits(pages), path)
    return warc.record_table(warc.read_archive(spark, path)).select(
        F.col("key").alias("page_id"),
        F.col("length").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        "refers_to",
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return jaccard_join.similar_groups(read(spark, root, "documents")).drop("row", "component")


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier document holds."""
    return path_dedup.cut_passages(read(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", sha256(F.col("kept")).alias("kept_sha256")
    )


def strings_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 50-byte strings that an earlier document holds."""
    return bwt_dedup.cut_strings(read(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", sha256(F.col("kept")).alias("kept_sha256")
    )


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model learnt from six sevenths of them."""
    held = held_out(F.col("doc_id"), 7, 2)
    return ngram_lm.score_texts(read(spark, root, "documents"), ~held).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of 16 shards of equal bytes, kept together by source, language and length."""
    placed = kd_shards.kd_shards(read(spark, root, "documents"), ["source", "lang", "n_chars"], 16)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every 64-part vector's cluster among 40, after five rounds, with the sums of squared distances."""
    vectors = bisector_clusters.whole_vectors(read(spark, root, "embeddings"), 64, 256.0)
    start = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    first = [r.v for r in vectors.orderBy(start, "v").limit(40).select("v").collect()]
    return bisector_clusters.clusters(vectors, first, rounds=5).select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        sha256(F.array_join(F.col("centroid").cast("array<string>"), ",")).alias("centroid_sha256"),
    )
