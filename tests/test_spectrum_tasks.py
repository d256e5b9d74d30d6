"""Tests for per-task memory usage during one iteration of the singular value solver."""

import numpy as np
import pyarrow as pa

from starmill.functions.arrow import to_list_array, to_matrix
from starmill.operators.spectrum import _apply_gram
from tests.tasks import build_packed_block, measure_peak_memory


def test_apply_gram_holds_one_copy_each_of_input_and_output_vectors(spark):
    ids = np.arange(64_000)
    rng = np.random.default_rng(2)
    ratings = rng.integers(1, 6, (2, len(ids)))
    vectors = rng.normal(size=(len(ids), 32))
    block = build_packed_block(
        customer_id=np.repeat([0, 1], len(ids)),
        movie_id=np.tile(ids, 2),
        rating=ratings.ravel(),
    )
    batches = pa.table({"movie_id": ids, "fresh": to_list_array(vectors)}).to_batches(
        10_000
    )

    class SingleBlockStub:
        def meet(self, movie_vectors, func, schema):
            return measure_peak_memory(func, block, pa.Table.from_batches(batches))

        def by_movie(self, partial_sums, func, schema):
            return partial_sums

    movies = spark.sql("SELECT 0L AS movie_id, array(0) AS blocks, array(0d) AS fresh")
    products, peak_bytes = _apply_gram(SingleBlockStub(), 3.0, movies)

    expected = (ratings - 3.0).T @ ((ratings - 3.0) @ vectors)
    np.testing.assert_allclose(
        to_matrix(products["vector"]), expected, rtol=1e-9, atol=1e-9
    )
    assert peak_bytes < 2.5 * vectors.nbytes
