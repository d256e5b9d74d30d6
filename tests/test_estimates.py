"""Tests that compare approximate results with exact brute-force results."""

import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from starmill.operators.co_ratings import compute_co_rating_sums
from starmill.operators.selection import matrix_rows
from starmill.operators.similar_customers import find_near_duplicate_customers
from starmill.operators.similar_movies import estimate_similar_pairs
from starmill.plans import model_free, profiles, scorers
from starmill.sources.tables import create_local_dataframe
from tests.support import (
    NO_BROADCAST_CONF,
    RATINGS_SCHEMA,
    configured,
    rows,
    query_rows,
    read_usable_ratings,
)


def exact_cosines(ratings) -> dict[tuple, float]:
    customers, movies, rating_values = (np.array(column) for column in zip(*ratings))
    movies, col_indices = np.unique(movies, return_inverse=True)
    row_indices = np.unique(customers, return_inverse=True)[1]
    matrix = np.zeros((row_indices.max() + 1, len(movies)))
    np.maximum.at(matrix, (row_indices, col_indices), rating_values)
    is_popular = np.count_nonzero(matrix, axis=0) >= 20
    normalized = matrix[:, is_popular] / np.linalg.norm(matrix[:, is_popular], axis=0)
    cosines = normalized.T @ normalized
    ids = movies[is_popular].tolist()
    return {
        (ids[a], ids[b]): cosines[a, b] for a, b in combinations(range(len(ids)), 2)
    }


def exact_duplicates(ratings) -> set[tuple]:
    histories = defaultdict(set)
    for customer, movie, _ in ratings:
        histories[customer].add(movie)
    active_customers = sorted(
        (customer, movies)
        for customer, movies in histories.items()
        if len(movies) >= 20
    )
    return {
        (a, b, n_common, jaccard)
        for (a, movies_a), (b, movies_b) in combinations(active_customers, 2)
        if (
            jaccard := (n_common := len(movies_a & movies_b))
            / (len(movies_a) + len(movies_b) - n_common)
        )
        >= 0.7
    }


def assert_cosines_close(estimates, expected):
    similar_pairs = {pair for pair, cosine in expected.items() if cosine >= 0.3}
    errors = np.array([abs(estimate - expected[a, b]) for a, b, estimate in estimates])
    assert similar_pairs and len(
        similar_pairs & {(a, b) for a, b, _ in estimates}
    ) >= 0.95 * len(similar_pairs)
    assert min(estimate for _, _, estimate in estimates) >= 0.25
    assert np.mean(errors <= 0.05) >= 0.95 and errors.max() <= 0.15


@pytest.mark.parametrize("sizes", [(30, 20), (30, 10**6), (10**6, 10**6)])
def test_co_rating_sums_are_independent_of_customer_sharding(spark, sizes):
    rng = random.Random(2)
    movies = [-(2**63), 2**40, *range(25)]
    ratings = []
    expected = defaultdict(lambda: np.zeros(3))
    for customer, length in enumerate([27, 1, *(rng.randrange(9) for _ in range(80))]):
        history = sorted((m, rng.randint(1, 5)) for m in rng.sample(movies, length))
        ratings += [(customer, *entry) for entry in history]
        for (a, x), (b, y) in combinations(history, 2):
            expected[a, b] += (1, x, x * y * y)
    histories_df = matrix_rows(create_local_dataframe(spark, ratings, RATINGS_SCHEMA))
    sums = compute_co_rating_sums(histories_df, {"x": (1, 0), "xyy": (1, 2)}, 3, *sizes)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        assert sorted(rows(sums)) == sorted(
            (*p, *s) for p, s in expected.items() if s[0] >= 3
        )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_similar_movies(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    estimates = rows(model_free.approx_similar_movies(spark, data_dir))
    assert_cosines_close(estimates, exact_cosines(read_usable_ratings(data_dir)))


def test_similar_movies_when_rater_count_far_exceeds_sample_size(spark):
    rng = np.random.default_rng(3)
    rating_probs = np.geomspace(0.02, 0.9, 12)
    customers, movies = np.nonzero(
        rng.random((60_000, len(rating_probs))) < rating_probs
    )
    rating_values = rng.integers(1, 6, len(movies))
    ratings = list(zip(customers.tolist(), movies.tolist(), rating_values.tolist()))
    estimates = rows(
        estimate_similar_pairs(create_local_dataframe(spark, ratings, RATINGS_SCHEMA))
    )
    assert_cosines_close(estimates, exact_cosines(ratings))


def test_sampling_yields_no_false_positives_under_popularity_skew(spark):
    ratings = [
        (customer, movie, 5)
        for customer in range(8000)
        for movie in (-1, customer // 20)
    ]
    ratings_df = create_local_dataframe(spark, ratings, RATINGS_SCHEMA)
    assert rows(estimate_similar_pairs(ratings_df, margin=0.2)) == []


def test_sampling_retains_high_ratings_of_polarized_movie(spark):
    ratings = [
        (customer, 0, 5 if customer < 8000 else 1) for customer in range(400_000)
    ]
    ratings += [
        (1800 * movie + offset, movie + 1, 5)
        for movie in range(4)
        for offset in range(2400)
    ]
    estimates = rows(
        estimate_similar_pairs(create_local_dataframe(spark, ratings, RATINGS_SCHEMA))
    )
    similarity_to_polarized = {
        b: similarity for a, b, similarity in estimates if a == 0
    }
    assert similarity_to_polarized == pytest.approx(
        dict.fromkeys([1, 2, 3, 4], 0.318), abs=1e-3
    )


def test_similar_customers_on_sample_data(spark, small_dir):
    actual = rows(model_free.approx_similar_customers(spark, small_dir))
    expected = exact_duplicates(read_usable_ratings(small_dir))
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(expected) - len(actual) <= math.ceil(0.1 * len(expected)) < len(expected)


def test_finds_all_pairs_in_large_groups_of_exact_and_near_duplicates(spark):
    base = list(range(40))
    histories = [base] * 12 + [base[1:]] * 7 + [[*base, 100 + i] for i in range(15)]
    histories += [base[:19]] * 2 + [list(range(200, 230)), base[:20] * 2]
    ratings = [
        (2**40 - c, movie, 3)
        for c, history in enumerate(histories)
        for movie in history
    ]
    with configured(spark, NO_BROADCAST_CONF):
        ratings_df = create_local_dataframe(spark, ratings, RATINGS_SCHEMA)
        actual = rows(find_near_duplicate_customers(ratings_df, members_per_tile=4))
    assert sorted(actual) == sorted(exact_duplicates(ratings))


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_distinct_raters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = query_rows(
        data_dir,
        """SELECT movie_id, year(rated_on) AS y, count(*), count(DISTINCT customer_id) FROM ratings
        WHERE movie_id IS NOT NULL AND customer_id IS NOT NULL AND rated_on IS NOT NULL
        GROUP BY CUBE (movie_id, y)""",
    )
    expected = {(m, y): (n, d) for m, y, n, d in exact_counts}
    estimates = rows(profiles.approx_distinct_raters(spark, data_dir))
    assert len(estimates) == len(expected)
    for movie, year, n, raters in estimates:
        expected_n, expected_raters = expected[movie, year]
        assert n == expected_n and abs(raters - expected_raters) <= max(
            2, 0.05 * expected_raters
        )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_approximate_quartiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = query_rows(
        data_dir,
        """SELECT scorer, rating, list(least(5, greatest(1, prediction))) FROM score_log
        WHERE rating BETWEEN 1 AND 5 AND isfinite(prediction) GROUP BY ALL""",
    )
    predictions = {(s, r): np.array(v) for s, r, v in groups}
    summaries = rows(scorers.approx_prediction_quartiles(spark, data_dir))
    assert len(summaries) == len(predictions)
    for scorer, rating, n, minimum, *quartiles, maximum in summaries:
        group = predictions[scorer, rating]
        assert (n, minimum, maximum) == (len(group), group.min(), group.max())
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (group < estimate).sum() <= (quantile + 0.001) * n + 1
            assert (group <= estimate).sum() >= (quantile - 0.001) * n - 1


@pytest.mark.parametrize(
    "query",
    [
        model_free.approx_similar_movies,
        model_free.approx_similar_customers,
        profiles.approx_distinct_raters,
        scorers.approx_prediction_quartiles,
    ],
)
def test_approximate_queries_return_no_rows_for_empty_tables(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []
