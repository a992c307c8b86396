"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.sources.tables import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has the non-null columns ``node`` and ``other``, of the same orderable type.
    Paths shrink geometrically with each iteration, and every iteration is materialized to shared
    storage. A high-degree node's edges are never collected in one place: its smallest neighbour
    comes from a partial aggregate and is joined back to its edges. Both sides of that join are
    materialized, so adaptive query execution can split skewed partitions.
    """
    edges = input_edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    while True:
        edges = materialize(edges.filter(F.col("node") != F.col("other")).distinct())
        symmetric_edges = edges.union(edges.select("other", "node"))
        neighbour_bounds = materialize(
            symmetric_edges.groupBy("node").agg(
                F.min("other").alias("low"), F.max("other").alias("high")
            )
        )
        has_parent = F.col("low") < F.col("node")
        if neighbour_bounds.filter(
            has_parent & (F.col("high") != F.col("low"))
        ).isEmpty():
            return edges.withColumnRenamed("other", "root")
        edges = _small_star_step(materialize(_large_star_step(edges, neighbour_bounds)))


def _large_star_step(edges: DataFrame, neighbour_bounds: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = neighbour_bounds.select(
        F.col("node").alias("other"), F.least("node", "low").alias("low")
    )
    return edges.join(min_neighbours, "other").select(
        "node", F.col("low").alias("other")
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("low"))
    neighbour_edges = edges.join(min_neighbours, "node").select("other", "low")
    return min_neighbours.union(neighbour_edges).toDF("node", "other")
