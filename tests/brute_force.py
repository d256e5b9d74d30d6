"""Brute-force NumPy reference implementations for verifying the recommender's results."""

from collections import defaultdict

import numpy as np

from tests.support import rows, is_in_train_split

Vectors = dict[int, np.ndarray]


def vectors_of(model) -> tuple[Vectors, Vectors]:
    """Return the customer and movie factor vectors, each keyed by id."""
    vectors_by_side = {"customer": {}, "movie": {}}
    for side, entity_id, _, factors in rows(model.vectors()):
        assert entity_id not in vectors_by_side[side]
        vectors_by_side[side][entity_id] = np.array(factors)
    return vectors_by_side["customer"], vectors_by_side["movie"]


def split(ratings: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    return (
        [row for row in ratings if is_in_train_split(*row[:2])],
        [row for row in ratings if not is_in_train_split(*row[:2])],
    )


def scorable(train: list[tuple], test: list[tuple]) -> list[tuple]:
    customer_ids = {row[0] for row in train}
    movie_ids = {row[1] for row in train}
    return [row for row in test if row[0] in customer_ids and row[1] in movie_ids]


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(list(errors)))))


def mean_baseline_rmse(train: list[tuple], test: list[tuple]) -> float:
    mean = np.mean([rating for _, _, rating in train])
    return root_mean_square(rating - mean for _, _, rating in scorable(train, test))


def solve_ridge(
    ratings: list[tuple], fixed_factors: Vectors, regularisation: float = 0.1
) -> Vectors:
    """Solve a ridge regression per id in (id, other id, rating), with the other side fixed."""
    observations_by_id = defaultdict(list)
    for entity_id, other_id, rating in ratings:
        observations_by_id[entity_id].append((fixed_factors[other_id], rating))
    solved_factors = {}
    for entity_id, observations in observations_by_id.items():
        x, y = (np.array(column) for column in zip(*observations))
        penalty = regularisation * len(y) * np.eye(x.shape[1])
        solved_factors[entity_id] = np.linalg.solve(x.T @ x + penalty, x.T @ y)
    return solved_factors


def assert_close(actual: Vectors, expected: Vectors, tolerance: float = 1e-4) -> None:
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[k] for k in expected], [*expected.values()], atol=tolerance
    )


def compute_top_n(
    queries: Vectors, candidates: Vectors, excluded_pairs: set, n: int = 10
) -> list[tuple]:
    """Score all non-excluded pairs and return sorted top-`n` (query, rank, candidate, score) rows."""
    ids = sorted(candidates)
    matrix = np.array([candidates[candidate_id] for candidate_id in ids])
    results = []
    for query_id in sorted(queries):
        scores = (matrix @ queries[query_id]).astype(np.float32)
        eligible = (
            i
            for i in np.argsort(-scores, kind="stable")
            if (query_id, ids[i]) not in excluded_pairs
        )
        results += [
            (query_id, r + 1, ids[i], float(scores[i]))
            for r, i in zip(range(n), eligible)
        ]
    return results
