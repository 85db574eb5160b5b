"""Word graphs held as edge and vertex DataFrames, and their connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import stored


def graph_edges(pairs: DataFrame, src: str, dst: str, *attrs: str) -> DataFrame:
    """Directed edges ``(src, dst, attrs...)`` from a pair table; self-loops stay."""
    return pairs.select(F.col(src).alias("src"), F.col(dst).alias("dst"), *attrs)


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Each distinct endpoint of an edge table once, as ``name``."""
    return (
        edges.select(F.explode(F.array("src", "dst")).alias("name"))
        .filter(F.col("name").isNotNull())
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` with component the smallest vertex reachable along undirected edges.

    Alternates two steps until every vertex hangs on the smallest of its
    component: first each vertex hands its larger neighbours to its smallest
    one, then its smaller neighbours. Long chains halve in every round, and no
    round limit can return an unfinished result. The edges are stored once
    before the loop and after every round, so a lost executor never reaches back
    further than one round.
    """
    given = stored(edges.select("src", "dst").distinct(), "graph-edges")
    low, high = F.least("src", "dst"), F.greatest("src", "dst")
    links = given.filter(F.col("src") != F.col("dst")).select(high.alias("u"), low.alias("v")).distinct()
    before = None
    while True:
        both = links.unionAll(links.select("v", "u"))
        links = stored(_to_smallest(_to_smallest(both, larger=True), larger=False), "graph-links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    vertices = graph_vertices(given).withColumnRenamed("name", "vertex")
    return vertices.join(links, F.col("vertex") == F.col("u"), "left").select(
        "vertex", F.coalesce("v", "vertex").alias("component")
    )


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Rewire each vertex's larger (or smaller) neighbours to its smallest neighbour or itself."""
    least = links.groupBy("u").agg(F.min("v").alias("_least")).withColumn("_least", F.least("u", "_least"))
    joined = links.join(least, "u")
    if larger:
        moved = joined.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("_least").alias("v"))
    else:
        moved = joined.select("v", "_least").unionAll(least.select("u", "_least")).toDF("u", "v")
    return moved.filter(F.col("u") != F.col("v")).distinct()
