"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import materialize


#: A node with more than this share of all edges, and at least so many, is joined by broadcast.
#: Each edge has two ends, so there are at most 2 / HOT_SHARE such nodes.
HOT_SHARE, HOT_EDGES = 0.001, 100


def _star(edges: DataFrame, large: bool, count: int = 0) -> DataFrame:
    """Link neighbours to the least node around each node `a`, instead of to `a`.

    A large star moves the neighbours above `a`; a small star `a` itself and those below.
    `count` is the number of edges, which a large star needs: there a node can have very many, and these
    are not brought together in one task.
    """
    if large:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges
    least = both.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
    least = least.select(F.col("a").alias("at"), F.least("a", "least").alias("least"), "n")
    at = F.col("a") == F.col("at")
    hot = least.where(F.col("n") > max(HOT_EDGES, HOT_SHARE * count)).collect() if large else []
    if hot:
        near = F.broadcast(edges.sparkSession.createDataFrame(hot, least.schema))
        others = both.join(near, at, "left_anti")
        met = both.join(near, at).unionByName(others.join(least, at))
    else:
        met = both.join(least, at)
    if large:
        out = met.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = met.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("at").alias("a"), F.col("least").alias("b"))
        )
    return out.where(F.col("a") != F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Table (node, root): the least node of each component, for every node with an edge.

    `edges` has columns a and b of one orderable type.  Alternating large and small
    stars (Kiveris et al. 2014) shrink every component to a star in a number of
    steps that grows with the logarithm of its size; no step gathers a component
    in one task.
    """
    edges = materialize(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") != F.col("b")).distinct()
    )
    state = None
    count = edges.count()
    while True:
        edges = materialize(_star(_star(edges, large=True, count=count), large=False))
        sums = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        count = sums[0]
        if sums == state:
            break
        state = sums
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
