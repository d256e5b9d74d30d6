"""Tests that aggregation memory stays bounded regardless of history length or catalogue size."""

import numpy as np
import pytest

from starmill.model.least_squares import sums_of_runs
from tests.tasks import measure_peak_memory


@pytest.mark.parametrize(
    "lengths", [[5, 400_000, 1, 9], [2**16, 2**16 - 1, 2, 2**16 - 1], [4, 30]], ids=str
)
def test_histories_are_aggregated_in_bounded_memory(lengths):
    rng = np.random.default_rng(3)
    offsets = np.cumsum([0, *lengths])
    movie_factors = rng.normal(size=(400_000, 10))
    movie_indices = rng.integers(0, 400_000, offsets[-1])
    counts = rng.integers(1, 4, offsets[-1]).astype(float)
    rating_sums = counts * rng.integers(1, 6, len(counts))

    sums, peak_bytes = measure_peak_memory(
        sums_of_runs, offsets[:-1], movie_factors, counts, rating_sums, movie_indices
    )

    for segment, n_train, gram, moment in zip(
        map(slice, offsets, offsets[1:]), *sums, strict=True
    ):
        factors = movie_factors[movie_indices[segment]]
        assert n_train == counts[segment].sum()
        assert gram == pytest.approx(
            (factors.T * counts[segment] @ factors)[np.triu_indices(10)], rel=1e-9
        )
        assert moment == pytest.approx(rating_sums[segment] @ factors, rel=1e-9)
    assert peak_bytes < 30_000_000
