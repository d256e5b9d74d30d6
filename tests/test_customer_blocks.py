"""Tests that customer blocks are packed compactly and unpack to their original cells."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from starmill.model.least_squares import solve_normal_equations
from starmill.operators.customer_blocks import (
    CELLS_PER_CHUNK,
    _packed_slabs,
    customer_blocks,
    iter_customer_chunks,
)
from tests.support import rows


def test_packed_block_uses_under_eight_bytes_per_cell(spark):
    cells = spark.range(150_000).selectExpr(
        "id div 30 AS customer_id",
        "id % 97 AS movie_id",
        "1d AS n",
        "double(id % 5) AS stars",
    )

    def summarize_block(block, links):
        rating_sum = sum(
            chunk.cells["stars"].to_numpy().sum()
            for chunk in iter_customer_chunks(block, links)
        )
        return pa.table({"held": [block.nbytes], "stars": [rating_sum]})

    with customer_blocks(cells) as blocks:
        block_stats = rows(
            blocks.meet(
                blocks.movie_links(), summarize_block, "held bigint, stars double"
            )
        )
    total_bytes, rating_sum = np.sum(block_stats, axis=0)
    assert rating_sum == 2 * 150_000
    assert total_bytes < 8 * 150_000


@pytest.mark.parametrize("kind", [int, str])
def test_chunks_preserve_all_cells_and_never_split_a_customer(kind):
    lengths = [CELLS_PER_CHUNK, 3, CELLS_PER_CHUNK + 15_000, 1, 2]
    cells = [(kind(c), kind(m), m % 5) for c, n in enumerate(lengths) for m in range(n)]
    block = pa.table(
        [*zip(*cells), [0] * len(cells)], ["customer_id", "movie_id", "n", "block"]
    )
    packed = pa.Table.from_batches(_packed_slabs(iter(block.to_batches(10_000))))
    movies = [kind(movie) for movie in reversed(range(max(lengths)))]
    chunks = list(iter_customer_chunks(packed, pa.table({"movie_id": movies})))
    assert [chunk.starts.tolist() for chunk in chunks] == [[0], [0, 3], [0, 1]]
    assert cells == [
        (customer, movies[movie_idx], n)
        for chunk in chunks
        for customer, movie_idx, n in zip(
            chunk.customers.take(chunk.customer).to_pylist(),
            chunk.movie,
            chunk.cells["n"].to_pylist(),
        )
    ]


@pytest.mark.parametrize("rank", [1, 2, 10])
def test_batched_solver_matches_numpy(rank):
    rng = np.random.default_rng(rank)
    factors = rng.normal(size=(3100, 3, rank))
    moment = rng.normal(size=(3100, rank))
    gram = factors.transpose(0, 2, 1) @ factors
    expected = np.linalg.solve(gram + 0.3 * np.eye(rank), moment[:, :, None])[:, :, 0]
    i, j = np.triu_indices(rank)
    actual = solve_normal_equations(np.full(3100, 3), gram[:, i, j], moment, 0.1)
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-12)


def test_arrow_batch_byte_limit_is_disabled_only_during_packing(spark, monkeypatch):
    max_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def pack_with_conf_check(batches):
        if TaskContext.get().getLocalProperty(max_bytes_key) != str(2**31 - 1):
            raise RuntimeError("The batch is weighed after every cell")
        return _packed_slabs(batches)

    monkeypatch.setattr(
        "starmill.operators.customer_blocks._packed_slabs", pack_with_conf_check
    )
    cells = spark.range(9).selectExpr("id AS customer_id", "1L AS movie_id")
    with customer_blocks(cells) as blocks:
        assert spark.conf.get(max_bytes_key, None) is None
        assert {movie for _, movie in rows(blocks.movie_links())} == {1}
