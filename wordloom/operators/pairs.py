"""Co-occurrence of words within features (sections), and their phi correlation.

Both operators use presence, not frequency: a word counts once per feature.
Pair tables hold both orders of every pair and no self-pairs.

Pairs of all items are counted by blocks of items (see ``operators.pair_counts``), so
neither a feature with thousands of items nor a vocabulary whose items nearly all
meet makes the pairs themselves travel. Items get their names back at the end.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.joins import MAX_BROADCAST_ROWS, small_side
from wordloom.operators.pair_counts import blocks_for, count_pairs
from wordloom.operators.ranking import dense_index
from wordloom.session import stored

# Items per block. A task counts the pairs of two blocks in a matrix of this width.
PAIR_CHUNK = 4096
# Rows of features and their items that one task joins.
ROWS_PER_TASK = 2_000_000


def presence(df: DataFrame, item: str, feature: Sequence[str]) -> DataFrame:
    """Distinct ``(feature..., item)`` rows."""
    return df.select(*feature, item).distinct()


def _stored_presence(df: DataFrame, item: str, feature: Sequence[str], repeated: bool) -> DataFrame:
    """The presence table, which every operator reads more than once; ``df`` itself if nothing is ``repeated`` in it."""
    return stored(presence(df, item, feature), "presence") if repeated else df.select(*feature, item)


def numbered_pairs(
    pres: DataFrame, per_item: DataFrame, item: str, feature: Sequence[str], chunk: int, *, unmet: bool = False, once: bool = False
) -> DataFrame:
    """``(item1, item2, _a1, _a2, _c)`` of all pairs that share a feature, or of all pairs at all.

    Both orders of a pair are returned, or one of them if ``once``.
    ``per_item`` holds each item's number of features ``_a``; ``_c`` counts those of both items.
    """
    # The most frequent items get the smallest numbers, which take least room when they are exchanged.
    index = dense_index(per_item.dropna(subset=[item]), [F.desc("_a"), F.col(item)], item, name="_i", by_value=True)
    numbered = stored(index.select(item, F.col("_i").cast("int"), "_a"), "items")
    items = numbered.count()
    blocks = blocks_for(items, chunk)
    names = small_side(numbered)
    placed = pres.dropna(subset=list(feature)).join(names, item).select(*feature, "_i")
    counted = count_pairs(placed, "_i", feature, items, blocks, unmet=unmet, once=once)
    first = names.select(F.col("_i").alias("i"), F.col(item).alias("item1"), F.col("_a").alias("_a1"))
    # A block's items in the order of their counts, so that no pair has to look up its names.
    in_order = F.array_sort(F.collect_list(F.struct("_i", F.col(item).alias("name"), "_a")))
    lists = numbered.groupBy((F.col("_i") % blocks).alias("block")).agg(in_order.alias("own"))
    others = lists.select("block", F.col("own.name").alias("names"), F.col("own._a").alias("sizes"))
    if items <= MAX_BROADCAST_ROWS:
        others = F.broadcast(others)
    pairs = counted.join(first, "i").join(others, "block").select("*", F.posexplode("shared").alias("at", "_c"))
    j = F.col("at") * blocks + F.col("block")
    apart = (F.col("i") < j) | (F.col("block") != F.col("i") % blocks) if once else F.col("i") != j
    wanted = pairs.where(apart if unmet else apart & (F.col("_c") > 0))
    return wanted.select("item1", F.col("names")[F.col("at")].alias("item2"), "_a1", F.col("sizes")[F.col("at")].alias("_a2"), "_c")


def mirror(pairs: DataFrame, *values: str) -> DataFrame:
    """Both orders of every pair in a table holding one order, which is read only once."""
    orders = F.array(*[F.struct(F.col(a).alias("item1"), F.col(b).alias("item2"), *values) for a, b in (("item1", "item2"), ("item2", "item1"))])
    return pairs.select(F.inline(orders))


def pairwise_count(
    df: DataFrame, item: str, feature: Sequence[str], *, chunk: int = PAIR_CHUNK, repeated: bool = True
) -> DataFrame:
    """``(item1, item2, n)``: features holding both items, both orders, no self-pairs.

    Here and below, ``repeated=False`` says that ``df`` is stored and has no item twice in a feature.
    """
    pres = _stored_presence(df, item, feature, repeated)
    per_item = pres.groupBy(item).agg(F.count(F.lit(1)).alias("_a"))
    return numbered_pairs(pres, per_item, item, feature, chunk).select("item1", "item2", F.col("_c").alias("n"))


def pairs_with(
    df: DataFrame, item: str, feature: Sequence[str], targets: DataFrame, *, repeated: bool = True
) -> DataFrame:
    """``(item1, item2, n)`` for item1 in ``targets`` (column ``item``): features shared with others.

    Only the features holding a target are paired, so the cost follows the
    targets' features, not the whole vocabulary. The number of tasks follows the rows,
    so that a task's memory does not.
    """
    feature = list(feature)
    pres = _stored_presence(df, item, feature, repeated)
    tasks = max(pres.sparkSession.sparkContext.defaultParallelism, -(-pres.count() // ROWS_PER_TASK))
    # ``targets`` is a caller's word list or a top-k result: bounded by construction.
    hits = pres.join(F.broadcast(targets.select(item).distinct()), item, "left_semi").select(
        *feature, F.col(item).alias("item1")
    )
    return (
        hits.repartition(tasks, *feature)
        .join(pres.withColumnRenamed(item, "item2").repartition(tasks, *feature), feature)
        .filter(F.col("item1") != F.col("item2"))
        .groupBy("item1", "item2")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def phi(n_features, a, b, c):
    """Phi coefficient of two presence vectors from their counts; null when undefined."""
    n = n_features.cast("double")
    a = a.cast("double")
    b = b.cast("double")
    c = c.cast("double")
    den = F.sqrt(a * (n - a) * b * (n - b))
    return F.when(den > 0, (n * c - a * b) / den)


def pairwise_phi(
    df: DataFrame,
    item: str,
    feature: Sequence[str],
    *,
    items1: DataFrame | None = None,
    met_only: bool = False,
    chunk: int = PAIR_CHUNK,
    repeated: bool = True,
) -> DataFrame:
    """``(item1, item2, correlation)``: phi of feature presence for item pairs.

    ``N`` counts the features present in ``df``; ``a`` and ``b`` the features
    of each item; ``c`` those of both. By default every ordered pair of
    distinct items is returned, including pairs that never meet. With
    ``items1`` only pairs whose first item is listed are returned; with
    ``met_only`` only pairs sharing a feature (enough for a positive
    threshold, and far fewer).
    """
    feature = list(feature)
    pres = _stored_presence(df, item, feature, repeated)
    n_features = pres.select(*feature).distinct().count()
    per_item = pres.groupBy(item).agg(F.count(F.lit(1)).alias("_a"))
    if items1 is None:
        pairs = numbered_pairs(pres, per_item, item, feature, chunk, unmet=not met_only)
    else:
        per_item = stored(per_item, "item-counts")
        # A caller's word list or a top-k result: bounded by construction.
        given = F.broadcast(per_item.join(F.broadcast(items1.select(item).distinct()), item, "left_semi"))
        met = pairs_with(pres, item, feature, items1, repeated=False).withColumnRenamed("n", "_c")
        first = given.select(F.col(item).alias("item1"), F.col("_a").alias("_a1"))
        every = per_item.select(F.col(item).alias("item2"), F.col("_a").alias("_a2")).join(first, F.col("item1") != F.col("item2"))
        pairs = every.join(met, ["item1", "item2"], "inner" if met_only else "left")
    correlation = phi(F.lit(n_features), F.col("_a1"), F.col("_a2"), F.coalesce(F.col("_c"), F.lit(0)))
    return pairs.select("item1", "item2", correlation.alias("correlation"))


def compatible_pairs(
    pres: DataFrame, per_item: DataFrame, item: str, feature: Sequence[str], n_features: int, threshold: float, chunk: int = PAIR_CHUNK
) -> DataFrame:
    """The pairs of ``numbered_pairs``, once each, whose items are frequent enough alike to reach ``threshold``.

    Phi is highest when the rarer item only occurs beside the other one; even then it stays below
    the threshold if the items' odds of presence differ by more than ``1 / threshold ** 2``.
    """
    reach = -2 * math.log(threshold) + 1e-9
    pairs = numbered_pairs(pres, per_item.where(F.col("_a") < n_features), item, feature, chunk, once=True)
    odds = [F.log(F.col(a) / (n_features - F.col(a))) for a in ("_a1", "_a2")]
    return pairs.where(F.abs(odds[0] - odds[1]) <= reach)


def correlated_pairs(df: DataFrame, item: str, feature: Sequence[str], threshold: float, *, repeated: bool = True) -> DataFrame:
    """``(item1, item2, correlation)``: both orders of all pairs whose phi exceeds a threshold above 0."""
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    pres = _stored_presence(df, item, feature, repeated)
    n_features = pres.select(*feature).distinct().count()
    per_item = pres.groupBy(item).agg(F.count(F.lit(1)).alias("_a"))
    pairs = compatible_pairs(pres, per_item, item, feature, n_features, threshold)
    correlation = phi(F.lit(n_features), F.col("_a1"), F.col("_a2"), F.col("_c"))
    return mirror(pairs.withColumn("correlation", correlation).where(F.col("correlation") > threshold), "correlation")
