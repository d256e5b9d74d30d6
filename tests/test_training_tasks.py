"""Tests for per-task memory usage and data shuffled between tasks during training."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from starmill.functions.arrow import to_list_array
from starmill.model import training
from starmill.model.factors import AlsSettings
from starmill.model.least_squares import solve_runs
from starmill.operators.customer_blocks import CELLS_PER_CHUNK, _packed_slabs
from tests import brute_force
from tests.support import rows


def test_peak_memory_is_bounded_for_single_rating_customers():
    ids = np.arange(CELLS_PER_CHUNK)
    ones = np.ones(CELLS_PER_CHUNK)
    cells = {
        "block": ids * 0,
        "customer_id": ids,
        "movie_id": ids % 10,
        "n": ones,
        "stars": ones,
    }
    packed = pa.Table.from_batches(_packed_slabs(iter([pa.record_batch(cells)])))
    movie_factors = pa.table(
        {"movie_id": ids[:10], "factors": to_list_array(np.eye(10))}
    )
    training._customer_vectors(packed, movie_factors, 0.1)
    tracemalloc.start()
    customer_factors = training._customer_vectors(packed, movie_factors, 0.1)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(customer_factors) == CELLS_PER_CHUNK
    assert peak_bytes < 500 * CELLS_PER_CHUNK


@pytest.mark.parametrize("rank, longest", [(1, 9), (5, 9), (10, 3), (10, 30)])
def test_least_squares_matches_numpy_for_small_and_large_groups(rank, longest):
    rng = np.random.default_rng(rank)
    offsets = np.cumsum([0, *rng.integers(1, longest + 1, 200)])
    factors = rng.normal(size=(12, rank))
    factor_indices = rng.integers(0, 12, offsets[-1])
    counts = rng.integers(1, 4, offsets[-1]).astype(float)
    rating_sums = counts * rng.integers(1, 6, len(counts))
    actual = zip(
        *solve_runs(offsets[:-1], factors, counts, rating_sums, factor_indices, 0.1)
    )
    for group, (n_train, vector) in zip(
        map(slice, offsets, offsets[1:]), actual, strict=True
    ):
        group_factors = factors[factor_indices[group]]
        gram = group_factors.T * counts[group] @ group_factors + 0.1 * counts[
            group
        ].sum() * np.eye(rank)
        assert n_train == counts[group].sum()
        assert vector == pytest.approx(
            np.linalg.solve(gram, rating_sums[group] @ group_factors), abs=1e-10
        )


def test_scoped_model_keeps_integer_ids_and_matches_prefixed_id_model(spark):
    ratings_df = spark.range(900).selectExpr(
        "string(least(id div 40, 3)) AS scope",
        "id % 53 AS customer_id",
        "id % 7 AS movie_id",
        "id * id % 5 + 1 AS rating",
    )
    prefixed_ids = (
        f"concat(scope, '/', {key}) AS {key}" for key in ("customer_id", "movie_id")
    )
    settings = AlsSettings(iterations=2)
    prefixed_model = training.fit_model(
        ratings_df.selectExpr(*prefixed_ids, "rating"), settings
    )
    scoped_model = training.fit_model(ratings_df, settings, ["scope"])
    for side in ("customer", "movie"):
        expected = {
            key: [n, *vector] for key, n, vector in rows(prefixed_model.side(side))
        }
        for scope, key, n, vector in rows(scoped_model.side(side)):
            assert [n, *vector] == pytest.approx(
                expected.pop(f"{scope}/{key:d}"), abs=1e-6
            )
        assert not expected
    assert scoped_model.predict(ratings_df).count() == 900


def test_duplicate_pairs_are_aggregated_only_for_high_volume_customers(spark):
    n_rows = 4 * CELLS_PER_CHUNK
    ratings_df = spark.range(n_rows).selectExpr(
        "least(id div 6, 50) AS customer_id",
        "id % 3 AS movie_id",
        "id % 5 + 1 AS rating",
    )
    with training.training_set(ratings_df) as dataset:
        assert dataset._blocks.n_cells == 50 * 6 + 3
        model = dataset.fit(AlsSettings(iterations=1))
    customer_factors, movie_factors = brute_force.vectors_of(model)
    brute_force.assert_close(
        customer_factors, brute_force.solve_ridge(rows(ratings_df), movie_factors)
    )
    assert rows(model.training_rows()) == [(n_rows,)]
