"""Tests that batch and block sizes stay bounded as the movie catalogue grows."""

import pyarrow as pa
from pyspark.sql.functions import col

from starmill.operators.customer_blocks import customer_blocks
from tests.support import rows


def test_by_movie_batches_are_bounded_and_never_split_a_movie(spark):
    cells = spark.range(9).selectExpr("id AS customer_id", "id AS movie_id")
    sums = spark.range(7 * 9000).selectExpr("id % 9000 AS movie_id")

    def count_by_movie(batch):
        counts = batch.group_by("movie_id").aggregate([([], "count_all")])
        return counts.append_column("held", pa.repeat(len(batch), len(counts)))

    with customer_blocks(cells) as blocks:
        actual = rows(
            blocks.by_movie(
                sums, count_by_movie, "movie_id bigint, count_all bigint, held bigint"
            )
        )
    assert sorted((movie, n) for movie, n, _ in actual) == [
        (movie, 7) for movie in range(9000)
    ]
    assert max(batch_size for *_, batch_size in actual) < 11_000


def test_block_count_scales_with_movie_count(spark, monkeypatch):
    n_cells = 600_000
    monkeypatch.setattr(
        "starmill.operators.customer_blocks.MIN_ROWS_PER_BLOCK", n_cells
    )
    cells = spark.range(n_cells).selectExpr("id div 3 AS customer_id", "id AS movie_id")
    with customer_blocks(cells) as blocks:
        movies_per_block = [
            n for _, n in rows(blocks.movie_links().groupBy("block").count())
        ]
    assert sum(movies_per_block) == n_cells
    assert max(movies_per_block) < 200_000
    with customer_blocks(
        cells.withColumn("movie_id", col("movie_id") % 5000)
    ) as blocks:
        assert blocks.n_blocks == 2
