"""Connected components by alternating large-star and small-star passes.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of passes
grows with the logarithm of a component's size rather than its diameter, and the number of edges
never increases. Every edge points from a ``child`` to a smaller ``parent``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from storelake.operators.joins import join_on
from storelake.runtime import ScratchDir


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest node in its component.

    That smallest node is the ``root``. Root nodes have no output row of their own.
    """
    src, dst = edge_list.columns
    scratch = ScratchDir(edge_list.sparkSession)
    edges = scratch.advance(
        edge_list.filter(col(src) != col(dst))
        .select(greatest(src, dst).alias("child"), least(src, dst).alias("parent"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = scratch.advance(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if one exists."""
    grandparents = _min_parents(edges).withColumnRenamed("child", "parent")
    joined = join_on(edges, grandparents, ["parent"], "left")
    return joined.select(
        "child", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each child and its other parents to the child's smallest parent."""
    new_child = when(col("parent") == col("lowest"), col("child")).otherwise(
        col("parent")
    )
    joined = join_on(edges, _min_parents(edges), ["child"])
    return joined.select(
        new_child.alias("child"), col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one edge, meaning its parent is a root."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").isEmpty()
