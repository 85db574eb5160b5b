"""Stored tables that a batch updates in place of being written anew.

Rows are dealt into buckets by a hash of their key. A merge reads and rewrites only
the buckets that its batch touches, into a folder of their own, and then commits a
list that names every bucket's current folder. Readers see the last complete list, so a merge that was
interrupted changes nothing and is simply repeated, and all tables of a store change together.
Folders of earlier states stay behind for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.session import complete_subfolders


class BucketStore:
    """Tables below ``path``, all bucketed by the column ``key``.

    ``schemas`` maps table names to their columns. The number of ``buckets`` is fixed when the store
    is first written; choose it so that one bucket of the largest table is a few gigabytes.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schemas: Mapping[str, T.StructType], buckets: int = 64) -> None:
        self.spark, self.path, self.key, self.schemas, self.buckets = spark, path.rstrip("/"), key, schemas, buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _commits(self) -> list[str]:
        return complete_subfolders(self.spark, f"{self.path}/commits", "commit=")

    def folders(self) -> dict[int, str]:
        """The current folder of every bucket that was ever written."""
        done = self._commits()
        if not done:
            return {}
        rows = self.spark.read.schema("bucket int, folder string").json(f"{self.path}/commits/{done[-1]}")
        return {r.bucket: r.folder for r in rows.collect()}

    def read(self, table: str, buckets: list[int] | None = None) -> DataFrame:
        """The current rows of a table, or of some of its buckets only."""
        schema = self.schemas[table]
        current = [f"{f}/{b}" for b, f in self.folders().items() if buckets is None or b in buckets]
        if not current:
            return self.spark.createDataFrame([], schema)
        stored = T.StructType([*schema.fields, T.StructField("folder", T.StringType()), T.StructField("bucket", T.IntegerType())])
        rows = self.spark.read.schema(stored).parquet(f"{self.path}/{table}")
        # The condition names partition columns only, so other folders are never opened.
        return rows.where(F.concat_ws("/", "folder", "bucket").isin(current)).select(*schema.fieldNames())

    def touched(self, rows: DataFrame) -> list[int]:
        """Buckets that hold the keys of the given rows."""
        return sorted(r.bucket for r in rows.select(self.bucket().alias("bucket")).distinct().collect())

    def write(self, folder: str, table: str, rows: DataFrame, *, together: bool = False) -> DataFrame:
        """Write new content of some buckets; it counts only once ``commit`` names its folder.

        ``together`` says that the rows come straight from a table of the store, bucket by bucket.
        """
        schema, path = self.schemas[table], f"{self.path}/{table}/folder={folder}"
        # Large buckets are split over several tasks, small ones are one file each.
        dealt = rows.select(*schema.fieldNames(), self.bucket().alias("bucket"))
        if not together:
            dealt = dealt.hint("rebalance", F.col("bucket"))
        dealt.write.partitionBy("bucket").parquet(path)
        return self.spark.read.schema(T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])).parquet(path)

    def commit(self, folder: str, buckets: list[int]) -> None:
        """Make ``folder`` the whole content of the given buckets, in all tables at once."""
        done = self._commits()
        number = int(done[-1].split("=")[1]) + 1 if done else 1
        listed = self.spark.createDataFrame(list((self.folders() | dict.fromkeys(buckets, folder)).items()), "bucket int, folder string")
        listed.coalesce(1).write.mode("overwrite").json(f"{self.path}/commits/commit={number:08d}")


def buckets_for(rows: int) -> int:
    """Buckets for a new store that will first hold about ``rows`` rows."""
    return 8 + rows // 1_000_000


def new_folder() -> str:
    return uuid.uuid4().hex
