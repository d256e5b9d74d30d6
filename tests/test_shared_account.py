"""Tests that peak task memory stays near the output size when one customer rates every movie."""

import numpy as np
import pyarrow as pa

from starmill.functions.arrow import to_list_array, to_matrix
from starmill.model import training
from tests.tasks import build_packed_block, measure_peak_memory


def test_partial_movie_sums_use_bounded_memory_for_full_catalogue():
    n_movies, rng = 105_000, np.random.default_rng(1)
    histories = [np.arange(0, n_movies, 7), rng.permutation(n_movies)]
    customer_ids = np.repeat([0, 1], [*map(len, histories)])
    movie_ids = np.concatenate(histories)
    ratings = rng.integers(1, 6, len(movie_ids)) * 1.0
    vectors = rng.normal(size=(n_movies, 10))
    block = build_packed_block(
        customer_id=customer_ids,
        movie_id=movie_ids,
        n=np.ones(len(movie_ids)),
        stars=ratings,
    )
    ids = np.arange(n_movies)
    movie_factors = pa.table(
        {"block": ids * 0, "movie_id": ids, "factors": to_list_array(vectors)}
    )

    partial_sums, peak_bytes = measure_peak_memory(
        training._partial_movie_sums, block, movie_factors, 0.1
    )

    gram = np.zeros((n_movies, 55))
    moment = np.zeros((n_movies, 10))
    for customer_id, rated_ids in enumerate(histories):
        factors = vectors[rated_ids]
        customer_ratings = ratings[customer_ids == customer_id]
        customer_vector = np.linalg.solve(
            factors.T @ factors + 0.1 * len(factors) * np.eye(10),
            customer_ratings @ factors,
        )
        gram[rated_ids] += np.outer(customer_vector, customer_vector)[
            np.triu_indices(10)
        ]
        moment[rated_ids] += np.outer(customer_ratings, customer_vector)
    np.testing.assert_array_equal(partial_sums["n_train"], np.bincount(movie_ids))
    np.testing.assert_allclose(
        to_matrix(partial_sums["gram"]), gram, rtol=1e-9, atol=1e-14
    )
    np.testing.assert_allclose(
        to_matrix(partial_sums["moment"]), moment, rtol=1e-9, atol=1e-14
    )
    assert peak_bytes < 2 * partial_sums.nbytes
