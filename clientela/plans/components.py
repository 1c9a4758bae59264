"""Connected components using alternating large-star and small-star operations.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
is logarithmic in the length of the longest path, and the edge count never grows. Each step is a
per-node minimum and a lookup join, so no single task collects all neighbours of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.plans.joins import lookup_join, union_by_name
from clientela.plans.staging import stage_as_table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node of its connected component.

    ``input_edges`` is a two-column undirected edge list. Roots have no output row of their own.
    """
    node_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    edges = stage_as_table(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = stage_as_table(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("lowest")
    )
    joined = lookup_join(
        edges.withColumnRenamed("root", "via"), min_neighbours, ["via"], "left"
    )
    return joined.select("node", F.coalesce("lowest", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup_join(edges, min_neighbours, ["node"])
        .select(source_node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = union_by_name(
        edges.select("node", F.lit(True).alias("is_upper")),
        edges.select(F.col("root").alias("node"), F.lit(False).alias("is_upper")),
    )
    not_converged = F.bool_or("is_upper") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
