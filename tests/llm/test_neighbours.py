"""Test the k-NN graph index and its search against brute force on synthetic vectors."""

import numpy as np
import pyarrow as pa
import pytest

from seekerlens.llm.neighbours import GraphIndex, build_index, search
from seekerlens.llm.nn_descent import NNDescentConfig
from tests.llm.support import with_conflicting_columns
from tests.support import rows

INFINITY = float("inf")


def create_vectors_df(spark, pairs):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in pairs]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def compute_cosine_similarities(queries, points):
    normalized = (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        for matrix in (queries, points)
    )
    return np.inner(*normalized)


def compute_recall(results, exact_scores):
    expected = {
        (query_id, neighbour_id)
        for query_id, row in exact_scores.items()
        for neighbour_id in np.argsort(-row)[:5]
    }
    for query_id, _, neighbour_id, score in results:
        assert score == pytest.approx(exact_scores[query_id][neighbour_id], abs=1e-12)
    assert len(results) == len(expected)
    return len(
        expected
        & {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in results}
    ) / len(expected)


@pytest.fixture(scope="module")
def points():
    """Return random points, a third of which are near-duplicates of one point, making it a hub."""
    rng = np.random.default_rng(0)
    random_points = rng.normal(size=(2000, 24))
    return np.concatenate(
        [random_points, random_points[0] + 0.02 * rng.normal(size=(1000, 24))]
    )


@pytest.fixture(scope="module")
def index(spark, points):
    config = NNDescentConfig(degree=24, nodes_per_block=800)
    return build_index(create_vectors_df(spark, enumerate(points)), config)


def test_graph_contains_all_nodes_and_most_true_neighbours(index, points):
    exact_scores = compute_cosine_similarities(points, points) - 9 * np.eye(len(points))
    graph = dict(rows(index.nodes, "node", "neighbours"))
    assert sorted(graph) == list(range(len(points)))
    hits = [
        len(set(np.argsort(-exact_scores[node])[:5]) & set(neighbours))
        for node, neighbours in graph.items()
    ]
    assert np.mean(hits) / 5 >= 0.85


def test_recall_for_indexed_and_unseen_queries(spark, index, points):
    exact_scores = dict(
        enumerate(compute_cosine_similarities(points, points) - 9 * np.eye(len(points)))
    )
    unseen = np.random.default_rng(1).normal(size=(40, 24))
    queries = [
        *((n, points[n]) for n in range(0, len(points), 50)),
        *enumerate(unseen, 5000),
    ]
    results = rows(search(index, create_vectors_df(spark, queries)))
    indexed_scores = {n: exact_scores[n] for n in range(0, len(points), 50)}
    unseen_scores = dict(enumerate(compute_cosine_similarities(unseen, points), 5000))
    assert (
        compute_recall(
            [row for row in results if row[0] in indexed_scores], indexed_scores
        )
        >= 0.95
    )
    assert (
        compute_recall(
            [row for row in results if row[0] in unseen_scores], unseen_scores
        )
        >= 0.9
    )


def test_reloaded_index_returns_same_results(spark, index, points, tmp_path):
    index.save(str(tmp_path / "index"))
    loaded_index = GraphIndex.load(spark, str(tmp_path / "index"))
    queries_df = create_vectors_df(spark, [(7, points[7])])
    assert loaded_index.entries == index.entries
    assert rows(search(loaded_index, queries_df, beam=6)) == rows(
        search(index, queries_df, beam=6)
    )


def test_search_handles_invalid_vectors_duplicates_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [INFINITY, 1],
        [-INFINITY, 1],
    ]
    valid_pairs = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [0, 1e200]),
        (3, [0, -1e-200]),
        (4, [-1]),
    ]
    scaled_duplicates = [(n, [n, 0]) for n in (9, 8, 7)]
    pairs = [
        *valid_pairs,
        *scaled_duplicates,
        *enumerate(invalid_vectors, 20),
        (None, [1, 1]),
    ]
    vectors_df = with_conflicting_columns(
        create_vectors_df(spark, pairs), "node", "unit", "vector", "score"
    )
    small_index = build_index(vectors_df)
    assert rows(
        search(small_index, vectors_df.filter("vec_id = 8 OR vec_id >= 20"), k=9)
    ) == [
        (8, rank, vec_id, score)
        for rank, (vec_id, score) in enumerate(
            [(1, 1), (7, 1), (9, 1), (2, 0), (3, 0), (4, -1)], 1
        )
    ]
    assert rows(search(small_index, vectors_df.filter("vec_id = 2"), k=2)) == [
        (2, 1, 1, 0),
        (2, 2, 4, 0),
    ]


@pytest.mark.parametrize("listed", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, listed):
    assert (
        rows(
            search(
                build_index(create_vectors_df(spark, listed)),
                create_vectors_df(spark, [(0, [1])]),
            )
        )
        == []
    )
