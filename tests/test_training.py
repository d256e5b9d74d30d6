"""Tests for fitting, saving, validating and updating the recommender."""

from collections import Counter

import numpy as np
import pytest

from starmill.model.factors import AlsSettings, FactorModel
from starmill.model.least_squares import sums_of_runs
from starmill.model.segments import cluster_customers
from starmill.model.training import fit_model, training_set
from starmill.operators.customer_blocks import customer_blocks
from starmill.plans import recommender
from starmill.plans.inputs import read_split
from starmill.sources.tables import create_local_dataframe
from tests import brute_force
from tests.support import (
    RATINGS_SCHEMA,
    collect_multiset,
    get_physical_plan,
    rows,
    is_in_train_split,
    read_usable_ratings,
)


@pytest.mark.parametrize("rank", [1, 4])
def test_batched_sums_match_per_group_sums(rank):
    rng = np.random.default_rng(5)
    offsets = np.cumsum([0, 1, 900, 1, *rng.integers(1, 40, 200)])
    factors = rng.normal(size=(offsets[-1], rank))
    counts = rng.integers(1, 4, offsets[-1]).astype(float)
    rating_sums = counts * rng.integers(1, 6, len(counts))
    actual = zip(*sums_of_runs(offsets[:-1], factors, counts, rating_sums))
    for group, (n_train, gram, moment) in zip(
        map(slice, offsets, offsets[1:]), actual, strict=True
    ):
        expected_gram = factors[group].T * counts[group] @ factors[group]
        assert n_train == counts[group].sum()
        assert gram == pytest.approx(expected_gram[np.triu_indices(rank)])
        assert moment == pytest.approx(rating_sums[group] @ factors[group])


def test_customer_factors_and_rating_counts_match_brute_force(fitted):
    train, _ = brute_force.split(read_usable_ratings(fitted.data_dir))
    customer_factors, movie_factors = brute_force.vectors_of(fitted.model)
    brute_force.assert_close(
        customer_factors, brute_force.solve_ridge(train, movie_factors)
    )
    rating_counts = Counter(
        key for c, m, _ in train for key in (("customer", c), ("movie", m))
    )
    assert {
        (side, i): n for side, i, n, _ in rows(fitted.model.vectors())
    } == rating_counts


def test_predict_returns_dot_products_and_drops_cold_start_pairs(spark, fitted):
    train, test = brute_force.split(read_usable_ratings(fitted.data_dir))
    customer_factors, movie_factors = brute_force.vectors_of(fitted.model)
    pairs_df = create_local_dataframe(
        spark, [*test, (None, 1, 3), (10**15, 1, 3)], RATINGS_SCHEMA
    )
    predictions = rows(fitted.model.predict(pairs_df))
    assert Counter(row[:3] for row in predictions) == Counter(
        brute_force.scorable(train, test)
    )
    for customer, movie, _, prediction in predictions:
        assert prediction == pytest.approx(
            customer_factors[customer] @ movie_factors[movie], abs=1e-5
        )
    assert fitted.model.predict(pairs_df, keep_cold=True).count() == len(test) + 2


def test_same_seed_gives_same_model_after_repartitioning(spark, fitted):
    train_df, _ = read_split(spark, fitted.data_dir)
    refit_factors = brute_force.vectors_of(fit_model(train_df.repartition(5)))
    for expected, actual in zip(brute_force.vectors_of(fitted.model), refit_factors):
        brute_force.assert_close(actual, expected)


def test_model_save_load_round_trip(spark, fitted, tmp_path):
    fitted.model.save(str(tmp_path))
    loaded = FactorModel.load(spark, str(tmp_path))
    assert loaded.settings == fitted.model.settings
    assert sorted(rows(loaded.vectors())) == sorted(rows(fitted.model.vectors()))


def test_iteration_solves_movie_factors_using_all_ratings(spark, fitted):
    with training_set(
        read_split(spark, fitted.data_dir)[0], rows_per_block=1500
    ) as dataset:
        before, after = map(
            brute_force.vectors_of, dataset.fit_in_steps(AlsSettings(), [1, 2])
        )
    train, _ = brute_force.split(read_usable_ratings(fitted.data_dir))
    by_movie = [(movie, customer, rating) for customer, movie, rating in train]
    brute_force.assert_close(after[1], brute_force.solve_ridge(by_movie, before[0]))


def test_block_scan_does_not_shuffle_ratings(spark, tiny_dir):
    pairs_df = (
        read_split(spark, tiny_dir)[0].select("customer_id", "movie_id").distinct()
    )
    with customer_blocks(pairs_df, rows_per_block=2000) as blocks:
        vectors_df = create_local_dataframe(
            spark, [(0, 1)], "block int, movie_id bigint"
        )
        result_df = blocks.meet(
            vectors_df, lambda _, vectors: vectors, "block int, movie_id bigint"
        )
        plan = get_physical_plan(result_df)
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


def test_holdout_predictions_beat_mean_baseline(spark, small_dir):
    predictions = rows(recommender.predict_holdout_ratings(spark, small_dir))
    rmse = brute_force.root_mean_square(
        rating - pred for _, _, rating, pred in predictions
    )
    assert rmse < 0.85 * brute_force.mean_baseline_rmse(
        *brute_force.split(read_usable_ratings(small_dir))
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_shards_are_trained_and_scored_independently(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    report = {
        row[0]: row[1:]
        for row in rows(recommender.compare_shard_models(spark, data_dir))
    }
    for scope, (*counts, baseline_rmse, _) in report.items():
        scope_filter = "true" if scope == "all" else f"shard = {scope}"
        train, test = brute_force.split(read_usable_ratings(data_dir, scope_filter))
        assert counts == [len(train), len(test), len(brute_force.scorable(train, test))]
        assert baseline_rmse == pytest.approx(
            brute_force.mean_baseline_rmse(train, test)
        )
    assert sum(row[0] for row in report.values()) == 2 * report["all"][0]
    if folder == "small_dir":
        assert min(report, key=lambda scope: report[scope][-1]) == "all"
        assert report["all"][-1] < 0.85 * report["all"][-2]


def test_tuning_picks_the_lowest_validation_error(spark, tiny_dir):
    report = recommender.tune_als_model(spark, tiny_dir).collect()
    train_val, _ = brute_force.split(read_usable_ratings(tiny_dir))
    train = [row for row in train_val if is_in_train_split(*row[:2], 64)]
    validation = [row for row in train_val if not is_in_train_split(*row[:2], 64)]
    assert {row[:2] for row in report} == {
        (k, r) for k in (5, 10) for r in (0.05, 0.1, 0.2)
    }
    n_scored = len(brute_force.scorable(train, validation))
    assert {(row.n_train, row.n_scored) for row in report} == {(len(train), n_scored)}
    (best,) = [row for row in report if row.is_best]
    assert best.rmse == min(row.rmse for row in report)
    assert best.rmse < 0.85 * brute_force.mean_baseline_rmse(train, validation)


def test_loss_decreases_with_more_iterations(spark, fitted):
    report = sorted(recommender.als_convergence(spark, fitted.data_dir).collect())
    assert [row.iterations for row in report] == [1, 2, 5, 10, 20]
    assert np.diff([row.loss for row in report]).max() <= 1e-4
    train, test = brute_force.split(read_usable_ratings(fitted.data_dir))
    u, v = brute_force.vectors_of(fitted.model)
    losses = [
        (u[c] @ v[m] - r) ** 2 + 0.1 * (u[c] @ u[c] + v[m] @ v[m]) for c, m, r in train
    ]
    errors = [u[c] @ v[m] - r for c, m, r in brute_force.scorable(train, test)]
    assert report[3].loss == pytest.approx(np.mean(losses), abs=1e-5)
    assert report[3].test_rmse == pytest.approx(
        brute_force.root_mean_square(errors), abs=1e-5
    )


def test_segments_match_nearest_centroid_and_are_numbered_by_size(fitted):
    ids, _, factors, segments = (
        np.array(c) for c in zip(*rows(cluster_customers(fitted.model)))
    )
    assert sorted(ids) == sorted(brute_force.vectors_of(fitted.model)[0])
    segment_masks = [segments == segment_id for segment_id in range(1, 9)]
    sort_keys = [(-mask.sum(), ids[mask].min()) for mask in segment_masks]
    assert sort_keys == sorted(sort_keys)
    centroids = np.array([factors[mask].mean(axis=0) for mask in segment_masks])
    nearest = ((factors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert np.mean(nearest == segments) >= 0.95


def test_clustering_with_fewer_distinct_vectors_than_segments(spark):
    model = fit_model(
        create_local_dataframe(spark, [(1, 1, 2), (2, 1, 5), (3, 1, 5)], RATINGS_SCHEMA)
    )
    segments_df = cluster_customers(model).select("customer_id", "segment")
    assert dict(rows(segments_df)) == {1: 2, 2: 1, 3: 1}


@pytest.mark.parametrize(
    "query, expected",
    [
        (recommender.train_als_model, []),
        (recommender.predict_holdout_ratings, []),
        (recommender.recommend_for_customer, []),
        (recommender.recommend_for_requests, []),
        (recommender.recommend_for_all_customers, []),
        (recommender.approx_recommendations, []),
        (recommender.audience_for_movies, []),
        (recommender.similar_movies_by_factors, []),
        (recommender.customer_taste_segments, []),
        (recommender.fold_in_new_customers, []),
        (recommender.random_holdout_experiment, []),
        (recommender.compare_shard_models, [("all", 0, 0, 0, None, None)]),
        (
            recommender.evaluate_als_model,
            [(s, *[0] * 7, None, None) for s in range(1, 6)],
        ),
        (
            recommender.evaluate_als_recommendations,
            [(m, *[0] * 5) for m in ("als", "popular")],
        ),
        (
            recommender.als_convergence,
            [(i, 0, 0, None, None, None) for i in (1, 2, 5, 10, 20)],
        ),
        (
            recommender.tune_als_model,
            [
                (k, r, 0, 0, None, (k, r) == (5, 0.2))
                for k in (5, 10)
                for r in (0.05, 0.1, 0.2)
            ],
        ),
        (
            recommender.retrain_and_publish_model,
            [("current", 0, 0, None, True), ("retrained", 0, 0, None, False)],
        ),
    ],
)
def test_empty_tables(spark, empty_dir, query, expected):
    assert collect_multiset(query(spark, empty_dir)) == Counter(expected)
