"""Counting and term weights over long ``(document, term)`` tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.joins import small_side
from wordloom.session import stored


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n", weight: str | None = None) -> DataFrame:
    """Rows per key as ``name`` (or the sum of ``weight``); partial aggregation before the shuffle."""
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(*keys).agg(agg.cast("bigint").alias(name))


def tf_idf(
    counts: DataFrame,
    document: str | Sequence[str],
    term: str,
    n: str = "n",
) -> DataFrame:
    """Append ``tf``, ``idf`` and ``tf_idf`` to a count table unique on (document, term).

    ``tf = n / sum(n)`` within the document, ``idf = ln(D / df)`` with ``D`` the
    number of documents present and ``df`` the documents holding the term; no
    smoothing, so a term in every document scores 0.

    Totals and document counts are joined back, never taken from windows: a window on the
    term would put every document's row for a common word in one task. They are
    small enough to broadcast unless there are millions of documents or terms; then
    both sides of the join come straight from stored tables, so that adaptive
    execution can split the rows of a hot term.

    Rows with a null document or term belong to none and are dropped.
    """
    docs = [document] if isinstance(document, str) else list(document)
    counts = stored(counts.dropna(subset=[*docs, term]), "term-counts")
    totals = stored(counts.groupBy(*docs).agg(F.sum(n).alias("_doc_total")), "document-totals")
    doc_freq = stored(counts.groupBy(term).agg(F.count(n).alias("_doc_freq")), "document-counts")
    weighed = counts.join(small_side(totals), docs).withColumn("tf", F.col(n) / F.col("_doc_total"))
    return with_idf(weighed, doc_freq, term, totals.count()).select(*counts.columns, "tf", "idf", "tf_idf")


def with_idf(weighed: DataFrame, doc_freq: DataFrame, term: str, documents: int) -> DataFrame:
    """Append ``idf`` and ``tf_idf`` to rows with ``tf``; ``doc_freq`` is a stored table (term, ``_doc_freq``)."""
    idf = F.log(F.lit(float(documents)) / F.col("_doc_freq"))
    return weighed.join(small_side(doc_freq), term).withColumn("idf", idf).withColumn("tf_idf", F.col("tf") * F.col("idf"))
