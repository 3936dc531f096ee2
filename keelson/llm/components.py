"""Connected components of a graph that lies in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.store import written


def stars(edges: DataFrame) -> bool:
    """Whether every edge leads straight to the smallest vertex of its component: no vertex
    has two edges down, or edges both up and down."""
    lower = edges.select(F.col("b").alias("a")).distinct()
    return edges.select("a").unionByName(lower).groupBy("a").count().filter("count > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """The smallest vertex that each vertex is connected with: (node, component).

    ``edges`` has two long columns, a and b.  Each round hangs all neighbours of a vertex
    on the smallest of them (first the larger neighbours, then the smaller ones), until
    every component is a star around its smallest vertex.  The number of rounds grows with
    the logarithm of the size of a component; only minima are gathered for a vertex,
    never its neighbours.  Vertices without an edge to another one have no row."""
    a, b = F.col("a"), F.col("b")
    edges = written(
        edges.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
        "components")
    while not stars(edges):
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.filter(b > a).join(least, "a").select(b.alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b")))
                 .filter(a != b).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").select(b.alias("a"), F.col("m").alias("b"))
                 .unionByName(lowest.select("a", F.col("m").alias("b")))
                 .filter(a != b).distinct())
        edges = written(small, "components")
    # the smallest vertex of a component belongs to it, too
    return edges.select(a.alias("node"), b.alias("component"))
