"""Keys for document rows, which need not have a unique id or any."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.operators.joins import small_side


def text_bytes() -> Column:
    """The text as bytes, null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def row_key() -> Column:
    """A key of a document row by id and text; only rows equal in both share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_bytes())


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is listed in the column ``row``."""
    listed = small_side(keys.select(F.col("row").alias("__listed")).distinct())
    return docs.join(listed, row_key() == F.col("__listed"), "left_anti")
