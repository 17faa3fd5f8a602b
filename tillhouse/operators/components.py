"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, greatest, least

from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import (
    write_scratch_table,
    write_scratch_table_with_metrics,
)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with `component`, its smallest connected node."""
    edges = _canonicalize_edges(input_edges.select("a", "b"))
    while True:
        # Use a table: a checkpoint would keep the planner's size estimate, squared each iteration.
        edges = write_scratch_table(edges, "edges")
        symmetric_edges = edges.unionByName(edges.toDF("neighbour", "node"))
        nodes, metrics = write_scratch_table_with_metrics(
            symmetric_edges.groupBy("node").agg(
                least("node", F.min("neighbour")).alias("lowest"),
                count("*").alias("degree"),
            ),
            "nodes",
            unsettled=count_if((col("lowest") < col("node")) & (col("degree") > 1)),
        )
        # Converged when each component is a star: every node except the smallest has degree 1.
        if not metrics["unsettled"]:
            return nodes.select("node", col("lowest").alias("component"))
        edges = _apply_small_star(
            write_scratch_table(_apply_large_star(edges, nodes), "edges")
        )


def _apply_large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node in its smaller endpoint's neighbourhood."""
    min_neighbours = nodes.select(col("node").alias("neighbour"), "lowest")
    joined = join_lookup(edges, min_neighbours, ["neighbour"], spread_by=["node"])
    return _canonicalize_edges(joined.select("node", "lowest"))


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    joined = join_lookup(edges, min_neighbours, ["node"], spread_by=["neighbour"])
    return _canonicalize_edges(
        joined.select(explode(array("node", "neighbour")), "lowest")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that `node` > `neighbour`, and deduplicate."""
    return (
        edges.toDF("a", "b")
        .filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("neighbour"))
        .distinct()
    )
