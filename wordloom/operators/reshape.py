"""Long-to-wide reshaping with a fixed, caller-given set of new columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_wide(
    df: DataFrame,
    rows: Sequence[str],
    key: str,
    value: str,
    values: Sequence[str],
    *,
    fill: int | float | None = 0,
) -> DataFrame:
    """One row per ``rows`` key and one column per entry of ``values``, summing ``value``.

    The new columns are named by the caller, so Spark plans one aggregation
    (no extra job to discover the keys) and the width never depends on the
    data. Missing combinations get ``fill``.
    """
    wide = df.groupBy(*rows).pivot(key, list(values)).agg(F.sum(value))
    if fill is not None:
        wide = wide.fillna(fill, subset=list(values))
    return wide
