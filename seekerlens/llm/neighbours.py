"""Approximate nearest neighbour search by cosine similarity: beam search on an NN-descent graph.

Input DataFrames have the columns ``vec_id`` (an integer) and ``embedding``; others are ignored.
A row is dropped if its id is null, or if its vector is null, empty, zero, or contains a null or
non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest vector.
Shorter vectors are treated as zero-padded.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seekerlens.llm.frames import checkpoint_and_cleanup
from seekerlens.llm.nn_descent import NNDescentConfig, build_neighbour_graph
from seekerlens.plans.joins import salted_join

ENTRY_POINTS = 64

# A search step broadcasts its candidates if they hold at most this many numeric values (8 MB).
# The graph is only shuffled above this threshold.
BROADCAST_NUMBERS = 1 << 20


class GraphIndex(NamedTuple):
    """`nodes`: ``node, unit, neighbours``, one per distinct unit vector, keyed by its smallest id.

    `members`: ``vec_id, node`` for every indexed row. `entries`: the search entry points.
    """

    nodes: DataFrame
    members: DataFrame
    entries: list[int]

    def save(self, path: str) -> None:
        """Write the index as Parquet to a new directory `path`, so later jobs can reuse it."""
        self.nodes.write.parquet(f"{path}/nodes")
        self.members.write.parquet(f"{path}/members")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "GraphIndex":
        """Load an index written by `save`. It returns the same search results as the original."""
        nodes_df = spark.read.parquet(f"{path}/nodes")
        return GraphIndex(
            nodes_df,
            spark.read.parquet(f"{path}/members"),
            _sample_entry_points(nodes_df),
        )


def build_index(
    vectors_df: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> GraphIndex:
    """Index every valid row. Duplicate vectors share a node so they cannot fill neighbour lists."""
    normalized_df = checkpoint_and_cleanup(_normalize_vectors(vectors_df))
    dimension = normalized_df.agg(F.max(F.size("unit"))).first()[0] or 0
    normalized_df = normalized_df.withColumn(
        "unit", F.concat("unit", F.array_repeat(F.lit(0.0), dimension - F.size("unit")))
    )
    distinct_df = checkpoint_and_cleanup(
        normalized_df.groupBy("unit").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )
    members_df = salted_join(normalized_df, distinct_df, "unit", "copies").select(
        "vec_id", "node"
    )
    nodes_df = distinct_df.select("node", "unit").join(
        build_neighbour_graph(distinct_df, config), "node"
    )
    return GraphIndex(
        checkpoint_and_cleanup(nodes_df),
        checkpoint_and_cleanup(members_df),
        _sample_entry_points(distinct_df),
    )


def search(
    index: GraphIndex, queries_df: DataFrame, k: int = 5, beam: int = 48
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours: ``query_id, rank, vec_id, score``.

    Each query keeps the `beam` best nodes seen so far and expands their neighbours until the beam
    stops improving; a wider beam increases recall. Each step advances all queries with one join to
    the graph. A query whose id is indexed also starts from its own node and that node's neighbours,
    and never returns its own row.

    Scores are double-precision cosine similarities, with ties broken by the smaller id. An index of
    up to `ENTRY_POINTS` nodes is searched exhaustively. The result is empty if the index is empty
    or no query is valid.
    """
    normalized_df = checkpoint_and_cleanup(_normalize_vectors(queries_df))
    seed_nodes_df = (
        index.members.join(normalized_df, "vec_id", "left_semi")
        .join(index.nodes, "node")
        .select("vec_id", F.array_append("neighbours", F.col("node")).alias("near"))
    )
    entry_points = F.lit(index.entries).cast("array<long>")
    state_df = checkpoint_and_cleanup(
        normalized_df.join(seed_nodes_df, "vec_id", "left").select(
            F.col("vec_id").alias("query_id"),
            F.col("unit").alias("query"),
            F.array().cast("array<struct<cost:double,node:long>>").alias("beam"),
            F.array_union(entry_points, F.coalesce("near", entry_points)).alias(
                "pending"
            ),
        )
    )
    payload_size_expr = F.sum(F.size("pending").cast("long") * (F.size("query") + 4))
    while payload_size := state_df.agg(payload_size_expr).first()[0]:
        state_df = checkpoint_and_cleanup(
            _beam_search_step(
                state_df,
                index.nodes,
                max(beam, k + 1),
                payload_size <= BROADCAST_NUMBERS,
            )
        )
    return _select_top_k_rows(state_df, index.members, k)


def _sample_entry_points(nodes_df: DataFrame) -> list[int]:
    sampled_rows = (
        nodes_df.select("node").orderBy(F.xxhash64("node")).take(ENTRY_POINTS)
    )
    return [row.node for row in sampled_rows]


def _normalize_vectors(vectors_df: DataFrame) -> DataFrame:
    """L2-normalize valid vectors into ``vec_id, unit``. Scaling by the largest absolute component
    first prevents overflow and underflow when squaring."""
    vector = F.col("vector")
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    typed_df = vectors_df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    return (
        typed_df.filter(
            F.col("vec_id").isNotNull()
            & has_no_nulls
            & (max_abs > 0)
            & (max_abs < float("inf"))
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("vector", _divide_vector(vector, max_abs))
        .select(
            "vec_id", _divide_vector(vector, F.sqrt(_dot(vector, vector))).alias("unit")
        )
    )


def _divide_vector(vector: Column, divisor: Column) -> Column:
    # Keep the divisor outside the lambda, where it would be recomputed for every component.
    return F.zip_with(
        vector, F.array_repeat(divisor, F.size(vector)), lambda x, y: x / y
    )


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: F.coalesce(x * y, F.lit(0.0)))
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def _beam_search_step(
    state_df: DataFrame, nodes_df: DataFrame, beam_width: int, use_broadcast: bool
) -> DataFrame:
    """Score the pending nodes, update the beam and queue the neighbours of newly added nodes."""
    candidates_df = state_df.select(
        "query_id",
        "query",
        F.get("beam", beam_width - 1).alias("last"),
        F.explode("pending").alias("node"),
    )
    if use_broadcast:
        joined_df = nodes_df.join(F.broadcast(candidates_df), "node")
    else:
        joined_df = nodes_df.hint("shuffle_hash").join(candidates_df, "node")
    beam_entry = F.struct((-_dot(F.col("query"), F.col("unit"))).alias("cost"), "node")
    # The explode blocks predicate pushdown, which would recompute each dot product in the filter.
    scored_df = joined_df.select(
        "query_id", "last", "neighbours", F.explode(F.array(beam_entry)).alias("step")
    )
    improvements_df = (
        scored_df.filter(F.col("last").isNull() | (F.col("step") < F.col("last")))
        .groupBy("query_id")
        .agg(F.collect_list(F.struct("step", "neighbours")).alias("found"))
    )
    updated_beam = F.slice(F.sort_array(F.concat("beam", "found.step")), 1, beam_width)
    accepted = F.filter(
        "found", lambda candidate: candidate.step <= F.element_at("beam", -1)
    )
    pending = F.array_except(F.flatten(accepted.neighbours), "beam.node")
    return (
        state_df.join(improvements_df, "query_id", "left")
        .withColumn("beam", F.coalesce(updated_beam, "beam"))
        .select("query_id", "query", "beam", pending.alias("pending"))
    )


def _select_top_k_rows(state_df: DataFrame, members_df: DataFrame, k: int) -> DataFrame:
    """Expand beam nodes to their member rows and keep the top `k` per query. Only a node's k + 1
    smallest ids can appear in the result."""
    member_rank = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    top_members_df = members_df.withColumn("place", member_rank).filter(
        F.col("place") <= k + 1
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("cost", "vec_id"))
    return (
        state_df.select("query_id", F.inline(F.slice("beam", 1, k + 1)))
        .join(top_members_df, "node")
        .filter(F.col("vec_id") != F.col("query_id"))
        .select(
            "query_id", rank.alias("rank"), "vec_id", (0 - F.col("cost")).alias("score")
        )
        .filter(F.col("rank") <= k)
    )
