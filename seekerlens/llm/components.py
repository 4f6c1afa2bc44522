"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekerlens.llm.frames import checkpoint_and_cleanup
from seekerlens.plans.joins import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for an edge list with two id columns.

    Each component is labeled with its minimum node id, and that node has no output row. Each step
    reconnects edges to smaller nodes without adding edges, converging to star graphs in a
    logarithmic number of steps. Joins on high-degree nodes are salted to reduce skew.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    edges = checkpoint_and_cleanup(
        oriented_edges.filter(F.col("high") > F.col("low")).distinct()
    )
    while True:
        node_stats = checkpoint_and_cleanup(_compute_node_stats(edges))
        if node_stats.filter(
            (F.col("least") < F.col("node")) & (F.col("degree") > 1)
        ).isEmpty():
            return edges.toDF("node", "component")
        edges = checkpoint_and_cleanup(
            _small_star_step(
                checkpoint_and_cleanup(_large_star_step(edges, node_stats))
            )
        )


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's degree and the minimum id among itself and its neighbors."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"), F.count("*").alias("degree")
    )


def _large_star_step(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = salted_join(
        edges.withColumnRenamed("low", "node"), node_stats, "node", "degree"
    )
    return joined.select("high", F.col("least").alias("low"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbors to its minimum neighbor."""
    joined = salted_join(
        edges.withColumnRenamed("high", "node"),
        _compute_node_stats(edges),
        "node",
        "degree",
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("node")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()
