"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.frames import aggregate_by_key
from cupel.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its component's root (minimum node) as ``parent``.

    ``edges`` has the same two columns, and ``parent`` must be less than ``node``. Large-star and
    small-star steps (Kiveris et al., 2014) alternate until the graph is a forest of stars. This
    takes a polylogarithmic number of iterations and never increases the edge count. Each step is an
    aggregation and a join, so no task has to collect a node's adjacency list.
    """
    while not _is_forest_of_stars(edges := materialize(edges.distinct())):
        edges = _small_star(_large_star(edges))
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, "node", F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    joined = edges.join(
        _min_parents(edges).withColumnRenamed("node", "parent"), "parent", "left"
    )
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = edges.join(_min_parents(edges), "node")
    return joined.select(child.alias("node"), F.col("least").alias("parent"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("n") > 1)).count() == 0
