"""Stages that turn a table of documents into training data.

Each takes ``(spark, docs, root)`` and judges all of ``docs`` on its own; ``root``
holds the other tables a stage needs. Rows without an id are kept and judged like
all others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import bwt_dedup, byte_bpe, decontaminate, jaccard_join, quality
from wordloom.llm.rows import row_key, without
from wordloom.operators.joins import small_side
from wordloom.session import stored
from wordloom.sources.tables import table_path

# Documents scored lower are rejected.
LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose quality probability is high enough."""
    labels = spark.read.parquet(table_path(root, "labels"))
    scores = quality.quality_scores(docs, labels)
    return without(docs, scores.where(F.col("score") < LEAST_QUALITY))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of every group of near duplicates the document with the smallest id; repeated rows once.

    Among different texts with that id, or where no document of a group has one,
    the row key decides.
    """
    groups = jaccard_join.similar_groups(docs).groupBy("component", "doc_id", "row").count()
    groups = stored(groups, "similar-rows")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = groups.groupBy("component").agg(F.min(order).alias("first")).select("first.row")
    kept = without(docs, groups.join(first, "row", "left_anti"))
    repeated = groups.where("count > 1")
    once = without(kept, repeated)
    listed = small_side(repeated.select(F.col("row").alias("__repeated")))
    more = kept.join(listed, row_key() == F.col("__repeated"), "left_semi")
    return once.unionAll(more.dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages of an earlier one; those with nothing left go."""
    # The other columns travel as one, so that none can have the name of a result.
    others = F.struct(F.lit(0).alias("__none"), *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others")
    cut = bwt_dedup.cut_strings(docs.select("doc_id", "text", others), ["others"], whole_characters=True)
    left = cut.where((F.col("n_removed") < F.col("n_bytes")) | (F.col("n_bytes") == 0))
    text = F.col("kept").cast("string")
    changed = {"doc_id": F.col("doc_id"), "text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return left.select(*[changed.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns])


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(table_path(root, "benchmark"))
    return decontaminate.drop_leaked(docs, items)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document in place of its text.

    The rank file lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    coded = byte_bpe.encode(docs, ranks, keep_text=False)
    return coded.withColumn("n_tokens", F.size("token_ids"))
