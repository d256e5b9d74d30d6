import numpy as np
import pytest

from starmill.llm import queries
from starmill.llm.neighbours import build_index, search
from starmill.llm.vamana import GraphSettings, ProximityGraph
from starmill.sources.tables import create_local_dataframe
from starmill.storage.scratch import materialize
from tests.llm.corpus import read_sample_rows
from tests.support import rows


def brute_force_neighbours(values, stride, k=10) -> list[tuple]:
    ids, vectors = (np.array(column) for column in zip(*values))
    neighbours = []
    for query in np.flatnonzero(ids % stride == 0):
        distances = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        top_k = [i for i in np.lexsort([ids, distances]) if i != query][:k]
        neighbours += [
            (ids[query], rank, ids[i], distances[i]) for rank, i in enumerate(top_k, 1)
        ]
    return sorted(neighbours)


def run_index_search(spark, values, stride, shard_size) -> list[tuple]:
    embeddings = create_local_dataframe(
        spark, values, "vec_id bigint, embedding array<double>"
    )
    embeddings = embeddings.selectExpr("*", "'extra' AS shard", "NULL AS vector")
    index = materialize(build_index(embeddings, shard_size), "index")
    return sorted(rows(search(index, embeddings.filter(f"vec_id % {stride} = 0"))))


def assert_recall(actual, expected):
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    ground_truth = {
        (query, neighbour): distance for query, _, neighbour, distance in expected
    }
    hits = [
        (score, ground_truth[q, neighbour])
        for q, _, neighbour, score in actual
        if (q, neighbour) in ground_truth
    ]
    assert len(hits) >= 0.95 * len(expected)
    np.testing.assert_allclose(*zip(*hits), rtol=1e-12)


@pytest.mark.parametrize(
    "shape", ["uniform", "clustered", "a third copies", "far from zero"]
)
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4000, 32))
    if shape == "clustered":
        vectors += 30 * rng.normal(size=(25, 32))[rng.integers(25, size=4000)]
    if shape == "a third copies":
        vectors[::3] = vectors[0]
    if shape == "far from zero":
        vectors = 1e30 * (vectors + 1e9)
    values = list(enumerate(vectors.tolist()))
    assert_recall(
        run_index_search(spark, values, 50, 2000), brute_force_neighbours(values, 50)
    )


def test_recall_on_sample_embeddings(spark, tiny_dir):
    expected = brute_force_neighbours(
        read_sample_rows(tiny_dir, "embeddings", "vec_id", "embedding"), 100
    )
    assert_recall(sorted(rows(queries.nearest_embeddings(spark, tiny_dir))), expected)


def test_small_index_breaks_ties_and_ignores_invalid_vectors(spark):
    valid = [
        (0, [1.0, 1.0]),
        (7, [1.0, 2.0]),
        (-3, [2.0, 1.0]),
        (5, [1.0, 1.0]),
        (10, [0.0, 1.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0],
    ]
    values = [*valid, valid[0], (None, [1.0, 1.0]), *zip(range(20, 90, 10), invalid)]
    assert run_index_search(spark, values, 10, 4) == brute_force_neighbours(valid, 10)
    assert run_index_search(spark, [], 10, 4) == []


def test_degrees_are_bounded_and_every_node_is_reachable():
    vectors = np.random.default_rng(4).normal(size=(600, 3))
    graph = ProximityGraph.build(vectors, GraphSettings(degree=8))
    assert (
        graph.edges.shape == (600, 12)
        and (graph.edges != np.arange(600)[:, None]).all()
    )
    assert sorted(graph.search(vectors[:1], 600)[0]) == list(range(600))
    assert np.mean(graph.search(vectors, 8)[:, 0] == np.arange(600)) > 0.99
