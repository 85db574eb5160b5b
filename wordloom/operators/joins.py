"""Size-checked broadcast for the small side of a join.

Word lists (stop lists, lexicons, caller-given words) are small in practice,
but nothing stops a caller from passing a large one. ``small_side`` counts the
rows first and marks the table for broadcast only below a bound; above it the
table is returned unmarked and Spark plans a shuffle join, which adaptive
execution may still turn into a broadcast once it has seen real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a table is never forced into a broadcast. Word-list rows are
# a few tens of bytes, so this keeps a broadcast well under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast if it has at most ``max_rows`` rows, else unchanged."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
