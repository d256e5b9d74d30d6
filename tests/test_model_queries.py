"""Tests that compare built-in model queries with reference models fitted to the expected rows."""

from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pytest

from starmill.model.training import fit_model
from starmill.plans import scorers
from starmill.sources.tables import create_local_dataframe
from tests import brute_force
from tests.brute_force import assert_close, compute_top_n, root_mean_square, vectors_of
from tests.support import (
    RATINGS_SCHEMA,
    rows,
    query_rows,
    is_in_train_split,
    read_usable_ratings,
)

USABLE_EVENTS_SQL = """SELECT customer_id, movie_id, rating
FROM (SELECT DISTINCT * FROM rating_feed) JOIN movies USING (movie_id)
WHERE customer_id IS NOT NULL AND rating BETWEEN 1 AND 5"""


def fit(spark, ratings):
    return vectors_of(fit_model(create_local_dataframe(spark, ratings, RATINGS_SCHEMA)))


def compute_prediction_errors(model, ratings) -> list[float]:
    u, v = model
    return [u[c] @ v[m] - rating for c, m, rating in ratings if c in u and m in v]


@pytest.fixture(scope="module")
def known(spark, tiny_dir):
    usable_ratings = read_usable_ratings(tiny_dir)
    train, test = brute_force.split(usable_ratings)
    rated_pairs = set(query_rows(tiny_dir, "SELECT customer_id, movie_id FROM ratings"))
    tables = {
        "usable": usable_ratings,
        "train": train,
        "test": test,
        "seen": rated_pairs,
    }
    models = {"holdout": fit(spark, train), "full": fit(spark, usable_ratings)}
    return SimpleNamespace(
        events=query_rows(tiny_dir, USABLE_EVENTS_SQL), **tables, **models
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir", "empty_dir"])
def test_blend_scorers_matches_ridge_regression(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores_by_pair = defaultdict(dict)
    labels = defaultdict(int)
    for c, m, scorer, score, label in query_rows(
        data_dir,
        """SELECT customer_id, movie_id, scorer, max(least(5, greatest(1, prediction))),
            max(if(rating BETWEEN 1 AND 5, rating, 0))
        FROM score_log WHERE isfinite(prediction) AND customer_id IS NOT NULL
            AND movie_id IS NOT NULL GROUP BY ALL""",
    ):
        scores_by_pair[c, m][scorer], labels[c, m] = score, max(labels[c, m], label)
    scorer_names = sorted(
        {name for scores in scores_by_pair.values() for name in scores}
    )
    splits = {True: [], False: []}
    for pair, scores in scores_by_pair.items():
        imputed_scores = [
            scores.get(name, np.mean([*scores.values()])) for name in scorer_names
        ]
        splits[is_in_train_split(*pair)] += [[1, *imputed_scores, labels[pair]]] * bool(
            labels[pair]
        )
    train, test = (
        np.reshape(split, (-1, len(scorer_names) + 2)) for split in splits.values()
    )
    cross_products = train[:, :-1].T @ train
    weights = np.linalg.solve(
        cross_products[:, :-1] + np.eye(len(cross_products)), cross_products[:, -1]
    )
    actual = sorted(rows(scorers.blend_scorers(spark, data_dir)))
    assert [row[0] for row in actual] == scorer_names
    for i, (_, *stats) in enumerate(actual, 1):
        predictions = (test[:, i], test[:, :-1] @ weights)
        scorer_rmse, blend_rmse = (
            root_mean_square(predicted - test[:, -1]) for predicted in predictions
        )
        assert stats == pytest.approx(
            [weights[i], scorer_rmse, weights[0], len(train), len(test), blend_rmse]
        )
