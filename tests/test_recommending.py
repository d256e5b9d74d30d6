"""Tests that compare model recommendations with brute-force scoring of every pair."""

import numpy as np
import pytest

from starmill.model import recommending
from starmill.model.factors import AlsSettings, FactorModel
from starmill.operators.vector_search import find_top_matches
from starmill.sources.tables import create_local_dataframe, read_table
from tests.brute_force import compute_top_n, vectors_of
from tests.support import RATINGS_SCHEMA, get_physical_plan, rows, query_rows


@pytest.fixture
def ratings(spark, fitted):
    return read_table(spark, fitted.data_dir, "ratings")


@pytest.fixture
def seen(fitted) -> set:
    return set(query_rows(fitted.data_dir, "SELECT customer_id, movie_id FROM ratings"))


@pytest.mark.parametrize("scores_per_tile", [13**2, 1000**2])
def test_find_top_matches_handles_ties_for_any_tile_size(spark, scores_per_tile):
    rng = np.random.default_rng(1)
    queries = {2**40 + i: rng.integers(-2, 3, 3).astype(float) for i in range(30)}
    targets = {i - 20: rng.integers(-2, 3, 3).astype(float) for i in range(45)}
    limits = {query_id: [0, 1, 5, 2**31 - 1][query_id % 4] for query_id in queries}
    excluded = [
        (q, t) for q in queries for t in targets if (q * t) % 3 == 1 or q == 2**40 + 2
    ]
    matches = find_top_matches(
        create_local_dataframe(
            spark,
            [(i, vector.tolist(), limits[i]) for i, vector in queries.items()],
            "seeker bigint, vector array<float>, wanted int",
        ),
        create_local_dataframe(
            spark,
            [(i, vector.tolist()) for i, vector in targets.items()],
            "target bigint, vector array<float>",
        ),
        create_local_dataframe(
            spark,
            [*excluded * 2, (None, 1), (2**40 + 1, None), (5, 5), (2**40 + 1, 999)],
            "seeker bigint, target bigint",
        ),
        scores_per_tile,
    )
    all_matches = compute_top_n(queries, targets, set(excluded), len(targets))
    assert sorted(rows(matches)) == [
        row for row in all_matches if row[1] <= limits[row[0]]
    ]


def test_recommend_to_all_matches_brute_force_without_cross_join(fitted, ratings, seen):
    recs = recommending.recommend_to_all(fitted.model, ratings)
    assert sorted(rows(recs)) == compute_top_n(*vectors_of(fitted.model), seen)
    assert "NestedLoop" not in get_physical_plan(
        recs
    ) and "Cartesian" not in get_physical_plan(recs)


@pytest.mark.parametrize("customer, n", [(2442, 10), (1000, 3), (2442, 0), (2**60, 10)])
def test_recommend_to_customer_matches_brute_force(fitted, ratings, seen, customer, n):
    customers, movies = vectors_of(fitted.model)
    expected = compute_top_n(
        {c: v for c, v in customers.items() if c == customer}, movies, seen, n
    )
    recs = recommending.recommend_to_customer(fitted.model, ratings, customer, n)
    assert rows(recs) == [row[1:] for row in expected]


def test_answer_requests_applies_per_request_limit(spark, fitted, ratings, seen):
    customers, movies = vectors_of(fitted.model)
    requests = read_table(spark, fitted.data_dir, "recommendation_requests")
    expected = [
        (request, *row)
        for request, customer, n, _ in rows(requests.fillna(10, "n_wanted"))
        if customer in customers
        for row in compute_top_n({customer: customers[customer]}, movies, seen, n)
    ]
    responses = recommending.answer_requests(fitted.model, ratings, requests)
    assert sorted(rows(responses)) == sorted(expected) != []


def test_top_customers_per_movie_matches_brute_force(fitted, ratings, seen):
    customers, movies = vectors_of(fitted.model)
    expected = compute_top_n(
        movies, customers, {(movie, customer) for customer, movie in seen}
    )
    assert (
        sorted(rows(recommending.top_customers_per_movie(fitted.model, ratings)))
        == expected
    )


def test_find_similar_movies_ranks_by_cosine_similarity(fitted):
    normalized = {
        movie: v / np.linalg.norm(v) for movie, v in vectors_of(fitted.model)[1].items()
    }
    expected = compute_top_n(
        normalized, normalized, {(movie, movie) for movie in normalized}
    )
    actual = sorted(rows(recommending.find_similar_movies(fitted.model)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for (movie, _, neighbor, similarity), (*_, expected_similarity) in zip(
        actual, expected
    ):
        assert movie != neighbor
        assert similarity == pytest.approx(
            normalized[movie] @ normalized[neighbor], abs=1e-6
        )
        assert similarity == pytest.approx(expected_similarity, abs=1e-6)


@pytest.mark.parametrize(
    "reach, share", [(recommending.DEFAULT_PROBE_FACTOR, 0.9), (1.0, 1.0)]
)
def test_approximate_top_n_is_full_length_with_high_recall(
    fitted, ratings, seen, reach, share
):
    customers, movies = vectors_of(fitted.model)
    exact = compute_top_n(customers, movies, seen)
    approximate = recommending.recommend_approximately(
        fitted.model, ratings, reach=reach
    )
    actual = sorted(rows(approximate))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for customer, _, movie, prediction in actual:
        assert (customer, movie) not in seen
        assert prediction == pytest.approx(
            customers[customer] @ movies[movie], abs=1e-5
        )
    cutoffs = {customer: score for customer, _, _, score in exact}
    assert (
        np.mean([score >= cutoffs[customer] for customer, _, _, score in actual])
        >= share
    )


def test_approximate_top_n_is_exact_for_niche_customers(spark):
    rng = np.random.default_rng(5)
    common, niche = np.eye(10)[:2] * 2

    def make_factors(entity, n, n_niche):
        vectors = rng.normal(0, 0.2, (n, 10)).astype(np.float32)
        vectors += np.where(np.arange(n)[:, None] < n_niche, niche, common).astype(
            np.float32
        )
        records = [(i, 1, vector.tolist()) for i, vector in enumerate(vectors)]
        return create_local_dataframe(
            spark, records, f"{entity}_id bigint, n_train bigint, factors array<float>"
        )

    model = FactorModel(
        make_factors("customer", 20_000, 3),
        make_factors("movie", 3000, 12),
        AlsSettings(),
    )
    seen = create_local_dataframe(spark, [(0, 1, 5)], RATINGS_SCHEMA)
    recs = recommending.recommend_approximately(model, seen).filter("customer_id < 3")
    customers, movies = vectors_of(model)
    assert sorted(rows(recs)) == compute_top_n(
        {c: customers[c] for c in range(3)}, movies, {(0, 1)}
    )
