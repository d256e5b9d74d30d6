"""Tests that compare k-core, connected components and singular values with brute-force results."""

import random
from collections import Counter

import numpy as np
import pytest

from starmill.operators.graph import connected_components, compute_k_core
from starmill.operators.spectrum import compute_top_singular_values
from starmill.plans import structure
from starmill.sources.tables import create_local_dataframe
from tests.support import (
    NO_BROADCAST_CONF,
    RATINGS_SCHEMA,
    configured,
    rows,
    read_usable_ratings,
)


def random_ratings(seed, n_customers, n_movies, n_ratings):
    randrange = random.Random(seed).randrange
    return [
        (randrange(n_customers), randrange(n_movies) - 3, randrange(1, 6))
        for _ in range(n_ratings)
    ]


def build_edges(ratings):
    return {
        (("customer", customer), ("movie", movie)) for customer, movie, _ in ratings
    }


def peeled(ratings, k):
    edges = build_edges(ratings)
    while True:
        degrees = Counter(node for edge in edges for node in edge)
        remaining_edges = {
            edge for edge in edges if all(degrees[node] >= k for node in edge)
        }
        if remaining_edges == edges:
            return sorted((*node, degree) for node, degree in degrees.items())
        edges = remaining_edges


def compute_connected_components(ratings):
    component_by_node = {node: {node} for edge in build_edges(ratings) for node in edge}
    for edge in build_edges(ratings):
        small, large = sorted((component_by_node[node] for node in edge), key=len)
        if small is not large:
            large |= small
            component_by_node.update(dict.fromkeys(small, large))
    records = []
    for component in {
        id(component): component for component in component_by_node.values()
    }.values():
        movies = [node_id for node_type, node_id in component if node_type == "movie"]
        records += [
            (*n, min(movies), len(component) - len(movies), len(movies))
            for n in component
        ]
    return sorted(records)


def assert_spectrum_close(actual, ratings):
    cells = {(customer, movie): rating for customer, movie, rating in sorted(ratings)}
    row_idx, col_idx = (np.unique(ids, return_inverse=True)[1] for ids in zip(*cells))
    matrix = np.zeros((row_idx.max() + 1, col_idx.max() + 1))
    matrix[row_idx, col_idx] = np.array([*cells.values()]) - np.mean([*cells.values()])
    expected = np.linalg.svd(matrix, compute_uv=False)[:10]
    ranks, singular_values, variance_ratios = zip(*rows(actual))
    assert ranks == tuple(range(1, len(expected) + 1))
    np.testing.assert_allclose(singular_values, expected, rtol=1e-8, atol=1e-8)
    np.testing.assert_allclose(
        variance_ratios, expected**2 / (matrix**2).sum(), rtol=1e-8, atol=1e-8
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir", "empty_dir"])
def test_k_core_and_components_match_brute_force_on_full_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ratings = read_usable_ratings(data_dir)
    assert sorted(rows(structure.dense_rating_core(spark, data_dir))) == peeled(
        ratings, 20
    )
    assert sorted(
        rows(structure.rating_graph_components(spark, data_dir))
    ) == compute_connected_components(ratings)


def test_k_core_iteratively_prunes_dangling_path(spark):
    cycle = [(customer, movie, 3) for customer in (-1, -2) for movie in (-1, 0)] * 2
    path_edges = [(i, i + step, 3) for i in range(8) for step in (0, 1)]
    with configured(spark, NO_BROADCAST_CONF):
        core = rows(
            compute_k_core(
                create_local_dataframe(spark, cycle + path_edges, RATINGS_SCHEMA),
                min_links=2,
            )
        )
    assert sorted(core) == peeled(cycle, 2) != []


def test_connected_components_on_long_path_and_random_subgraphs(spark):
    movies = random.Random(4).sample(range(1000, 1200), 200)
    path_edges = [
        (1000 + i, movies[i + step], 3) for i in range(199) for step in (0, 1)
    ]
    ratings = path_edges + random_ratings(5, 150, 150, 170)
    actual = rows(
        connected_components(create_local_dataframe(spark, ratings, RATINGS_SCHEMA))
    )
    assert sorted(actual) == compute_connected_components(ratings)


@pytest.mark.parametrize("folder", ["tiny_dir", "small_dir", "awkward_dir"])
def test_spectrum_matches_numpy_svd_on_full_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_spectrum_close(
        structure.rating_matrix_spectrum(spark, data_dir), read_usable_ratings(data_dir)
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
@pytest.mark.parametrize(
    "ratings",
    [
        random_ratings(6, 60, 36, 500),
        random_ratings(7, 3, 50, 90),
        [
            (customer, movie, 1 + movie % 5)
            for customer in range(12)
            for movie in range(40)
        ],
    ],
    ids=["random", "three customers", "rank one"],
)
def test_spectrum_with_and_without_broadcast(spark, ratings, settings):
    df = create_local_dataframe(spark, ratings, RATINGS_SCHEMA)
    with configured(spark, settings):
        assert_spectrum_close(compute_top_singular_values(df), ratings)


def test_spectrum_when_catalogue_exceeds_block_and_step_limits(spark, monkeypatch):
    monkeypatch.setattr("starmill.operators.customer_blocks.MAX_MOVIES_PER_BLOCK", 30)
    monkeypatch.setattr("starmill.operators.customer_blocks.SUMS_PER_STEP", 5)
    ratings = random_ratings(8, 20, 90, 200)
    assert_spectrum_close(
        compute_top_singular_values(
            create_local_dataframe(spark, ratings, RATINGS_SCHEMA)
        ),
        ratings,
    )


def test_spectrum_handles_constant_and_empty_ratings(spark, empty_dir):
    constant_ratings = create_local_dataframe(
        spark, [(1, 1, 4), (2, 2, 4), (3, 2, 4)], RATINGS_SCHEMA
    )
    assert rows(compute_top_singular_values(constant_ratings)) == [
        (1, 0.0, None),
        (2, 0.0, None),
    ]
    assert rows(structure.rating_matrix_spectrum(spark, empty_dir)) == []
