"""Distributed connected components for graphs that are too large for one machine.

Large-star and small-star operations alternate until every component is a star centred on its
smallest node. Neither increases the edge count, and a path of n nodes converges in about log n
iterations (Kiveris et al., "Connected components in MapReduce and beyond"). Minima are aggregated
and joined back to avoid collecting all of a node's edges in one task.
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

from tripmart.session import scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two node columns. Direction, duplicate edges and self-loops are ignored.
    """
    stars = scratch_table(_orient_edges(edges), "stars")
    while not _has_converged(stars):
        stars = scratch_table(_small_star(_large_star(stars)), "stars")
    return stars


def _orient_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("one", "other").filter("one != other")
    return non_loop_edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Find the minimum of each node's smaller neighbours.

    The result is materialised because Spark only splits skewed join keys when neither side is an
    aggregate.
    """
    min_neighbours = edges.groupBy(col("node").alias("centre")).agg(
        F.min("root").alias("lowest")
    )
    return scratch_table(min_neighbours, "lowest_neighbours")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _find_min_neighbours(edges), col("root") == col("centre"), "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_find_min_neighbours(edges), col("node") == col("centre"))
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return _orient_edges(joined.select(source, "lowest"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_larger", "end")
    )
    unconverged = (F.max("is_larger") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(unconverged.alias("unsettled"))
        .filter("unsettled")
        .count()
        == 0
    )
