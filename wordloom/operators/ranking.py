"""Top-k selections, display orders and dense indexes.

Top-k with ties uses ``rank()`` filtered by ``<= k``; Spark turns that into a
partial group limit before the shuffle, so a huge group sends at most k rows
per map task. Dense 0-based indexes over a sorted key avoid a global
``row_number`` (one task) by numbering inside deterministic key-range buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.session import stored

# The largest rank for which Spark limits a window's groups before the shuffle.
WINDOW_LIMIT = 1000

def _order(by: str | Column, descending: bool) -> Column:
    c = F.col(by) if isinstance(by, str) else by
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def top_n_per_group(
    df: DataFrame, group: Sequence[str], by: str, k: int, *, descending: bool = True
) -> DataFrame:
    """Rows whose ``by`` is beaten by fewer than ``k`` rows of their group; ties kept."""
    w = Window.partitionBy(*group).orderBy(_order(by, descending))
    return df.filter(F.col(by).isNotNull()).withColumn("_rank", F.rank().over(w)).filter(
        F.col("_rank") <= k
    ).drop("_rank")


def top_n(df: DataFrame, by: str, k: int, *, descending: bool = True) -> DataFrame:
    """Rows whose ``by`` is beaten by fewer than ``k`` rows overall; ties kept.

    Above ``WINDOW_LIMIT`` Spark no longer cuts such a window off early. Then the k-th value is
    found first, from the first ``k`` values of every task, and compared with all rows.
    """
    if k > WINDOW_LIMIT:
        known = df.filter(F.col(by).isNotNull())
        edge = known.select(by).orderBy(_order(by, descending)).limit(k).agg((F.min if descending else F.max)(by)).scalar()
        return known.filter(F.col(by) >= edge if descending else F.col(by) <= edge)
    w = Window.orderBy(_order(by, descending))
    return df.filter(F.col(by).isNotNull()).withColumn("_rank", F.rank().over(w)).filter(
        F.col("_rank") <= k
    ).drop("_rank")


def first_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """Exactly ``k`` rows by a total order, numbered 1..k in ``rank``.

    Every task keeps its own first ``k`` rows, for any ``k``; only those are
    merged and numbered in one task.
    """
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(k).withColumn(rank, F.row_number().over(w).cast("bigint"))


def levels_by_value(df: DataFrame, label: str, value: str, level: str = "level") -> DataFrame:
    """Attach a 1-based display order of labels by the mean of ``value``, ties by label."""
    means = df.groupBy(label).agg(F.avg(value).alias("_mean"))
    lv = dense_index(means, [F.col("_mean"), F.col(label)], label, name=level, base=1, by_value=True)
    return df.join(lv.select(label, level), label)


def levels_by_first_seen(df: DataFrame, label: str, sort_key: str, level: str = "level") -> DataFrame:
    """Labels ordered as they first appear when ``df`` is sorted by ``sort_key`` descending, reversed.

    The sort breaks ties by label ascending, so a label first appears at its
    largest ``sort_key``; reversing gives level 1 to the smallest such key,
    and among equal keys to the label that appeared later (label descending).
    """
    tops = df.groupBy(label).agg(F.max(sort_key).alias("_top"))
    lv = dense_index(
        tops, [F.col("_top"), F.col(label).desc()], label, name=level, base=1, by_value=True
    )
    return df.join(lv.select(label, level), label)


def levels_explicit(df: DataFrame, label: str, levels: Sequence[str], level: str = "level") -> DataFrame:
    """Attach the 1-based position of ``label`` in the given ``levels``; null for unlisted labels."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(label))
    return df.withColumn(level, F.nullif(pos, F.lit(0)).cast("bigint"))


def dense_index(
    df: DataFrame,
    order: Sequence[Column],
    key: str,
    *,
    name: str = "index",
    base: int = 0,
    by_value: bool = False,
    prefix_bytes: int = 3,
) -> DataFrame:
    """Number distinct rows of ``df`` (unique on ``key``) by ``order`` without a global window.

    For a string ``key`` ordered by itself (binary order), rows are bucketed by
    the first ``prefix_bytes`` bytes of the key, which is monotone in that
    order; each bucket is numbered by its own task and offset by the counts of
    all earlier buckets (a small table). With ``by_value`` the order is an
    arbitrary expression list without ties; rows are dealt out by ranges of it
    and stored, so that every task numbers one range.
    """
    if by_value:
        ranges = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
        w = Window.partitionBy("_range").orderBy(*order)
        # One row per range.
        before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
        offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
        place = F.col("_before") + F.row_number().over(w) + (base - 1)
        return ranges.join(offsets, "_range").withColumn(name, place.cast("bigint")).drop("_range", "_before")
    return dense_index_within(df, [], key, name=name, base=base, prefix_bytes=prefix_bytes)


def dense_index_within(
    df: DataFrame,
    group: Sequence[str],
    key: str,
    *,
    name: str = "index",
    base: int = 0,
    prefix_bytes: int = 3,
) -> DataFrame:
    """Number rows by the binary order of string ``key`` within each ``group``.

    Rows are bucketed by ``group`` plus the first bytes of the key (monotone in
    binary order), each bucket is numbered by its own task, and bucket offsets
    come from a window over the small table of bucket sizes.
    """
    group = list(group)
    bucket = F.hex(F.substring(F.col(key).cast("binary"), 1, prefix_bytes))
    x = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*group, "_bucket").orderBy(key)
    x = x.withColumn("_rn", F.row_number().over(in_bucket))
    sizes = x.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offs = sizes.select(
        *group, "_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_off")
    )
    return (
        x.join(offs, [*group, "_bucket"])
        .withColumn(name, (F.col("_off") + F.col("_rn") + (base - 1)).cast("bigint"))
        .drop("_bucket", "_rn", "_off")
    )
