"""An idempotent micro-batch sink and the reader that folds it into a table.

Each micro-batch writes its rows to its own folder, ``batch_id=N``, replacing
whatever a failed earlier attempt left there. The checkpoint of the streaming
query records which batches committed, so after a restart a batch is either
skipped or rewritten whole: the sink never holds a batch twice.

An update-mode aggregation emits, for every key it touched, the key's new
value; the current table is the value from the highest batch per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changelog_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id:012d}")

    return write


def read_changelog(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows of a changelog with their ``batch_id``."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema + ", batch_id long")
    return reader.parquet(f"{path}/batch_id=*")


def latest_values(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values written by the highest ``batch_id``."""
    keys = list(keys)
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a store.

    De-duplication state holds every key inside the watermark; RocksDB keeps it
    on local disk with its changes checkpointed, instead of in executor memory.
    """
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)


def run_to_end(writer, checkpoint: str) -> None:
    """Run a streaming write over everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
