"""Sparse document-term matrices kept as long cell tables.

A matrix is never pivoted on its vocabulary. Cells stay ``(document, term,
count)`` rows; a row of the matrix is materialised only on request, as a map
or as ``(size, indices, values)`` arrays, one document per row.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordloom.operators.ranking import dense_index, first_k


def split_cells(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean non-zero cells (counts summed per document and term) and the rejected rows.

    Rows with a null or negative count are rejected; repeated pairs are
    summed; cells whose sum is 0 are dropped.
    """
    ok = F.col("count").isNotNull() & (F.col("count") >= 0)
    good = (
        counts.filter(ok)
        .groupBy("document", "term")
        .agg(F.sum("count").cast("bigint").alias("count"))
        .filter(F.col("count") > 0)
    )
    return good, counts.filter(~F.coalesce(ok, F.lit(False)))


def vocabulary(cells: DataFrame) -> DataFrame:
    """``(term, term_index)``: distinct terms numbered 0.. in binary order, without a global window."""
    return dense_index(cells.select("term").distinct(), [F.col("term")], "term", name="term_index")


def vocabulary_tail(cells: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` highest-indexed terms with their index.

    The index of the i-th largest term is ``V - i``, so only a distributed
    top-k of the terms and the vocabulary size are needed.
    """
    terms = cells.select("term").distinct()
    size = terms.agg(F.count(F.lit(1))).scalar()
    top = first_k(terms, [F.desc("term")], k, rank="_from_end")
    return top.select((size - F.col("_from_end")).cast("bigint").alias("term_index"), "term")


def sparse_rows(cells: DataFrame) -> DataFrame:
    """``(document, size, indices, values)``: one sparse count vector per document."""
    vocab = vocabulary(cells)
    size = vocab.agg(F.count(F.lit(1))).scalar()
    indexed = cells.join(vocab, "term")
    rows = indexed.groupBy("document").agg(
        F.array_sort(F.collect_list(F.struct("term_index", "count"))).alias("_cells")
    )
    return rows.select(
        "document",
        size.cast("bigint").alias("size"),
        F.col("_cells.term_index").alias("indices"),
        F.col("_cells.count").alias("values"),
    )


def with_vector(rows: DataFrame, name: str = "vector") -> DataFrame:
    """Add each row of ``sparse_rows`` as one value of Spark ML's sparse vector type.

    Spark ML builds such values in Python only; reading them from JSON keeps the work in the JVM.
    """
    parts = F.struct(F.lit(0).alias("type"), "size", "indices", F.col("values").cast("array<double>").alias("values"))
    kind = StructType().add("v", VectorUDT())
    return rows.withColumn(name, F.from_json(F.to_json(F.struct(parts.alias("v"))), kind)["v"])


def term_maps(cells: DataFrame) -> DataFrame:
    """``(document, terms)``: each document's map from term to count."""
    return cells.groupBy("document").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "count"))).alias("terms")
    )


def map_cells(maps: DataFrame) -> DataFrame:
    """The inverse of ``term_maps``: ``(document, term, count)`` rows of the non-zero cells."""
    return maps.select("document", F.explode("terms").alias("term", "count")).filter(F.col("count") != 0)


def vector_cells(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """The inverse of ``sparse_rows`` by its vocabulary: ``(document, term, count)`` rows of the non-zero cells."""
    cells = rows.select("document", F.explode(F.arrays_zip("indices", "values")).alias("_cell"))
    return (
        cells.select("document", F.col("_cell.indices").alias("term_index"), F.col("_cell.values").alias("count"))
        .filter(F.col("count") != 0)
        .join(vocab, "term_index")
        .select("document", "term", "count")
    )


def shape(cells: DataFrame) -> DataFrame:
    """One row: documents, terms, non-zero cells and sparsity."""
    return cells.agg(
        F.countDistinct("document").alias("documents"),
        F.countDistinct("term").alias("terms"),
        F.count(F.lit(1)).alias("non_zero"),
    ).withColumn(
        "sparsity",
        F.lit(1.0)
        - F.try_divide(
            F.col("non_zero").cast("double"),
            F.col("documents").cast("double") * F.col("terms").cast("double"),
        ),
    )
