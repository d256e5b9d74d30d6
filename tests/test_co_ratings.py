"""Tests for shuffle size and per-task data volume when aggregating co-rating products."""

from collections import Counter

import pyarrow as pa
import pytest

from starmill.functions.arrow import flatten_lists
from starmill.operators import co_ratings
from starmill.operators.co_ratings import _rebatch_by_cell_count, compute_co_rating_sums
from starmill.operators.selection import matrix_rows
from starmill.sources.tables import create_local_dataframe
from tests.support import (
    RATINGS_SCHEMA,
    collect_operator_metrics,
    get_physical_plan,
    rows,
)


@pytest.fixture
def eight_tasks(spark, monkeypatch):
    """Partition the work for eight cores, even when there are only a few pairs."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    monkeypatch.setattr(co_ratings, "MIN_PRODUCTS_PER_TASK", 1)


@pytest.fixture
def full_histories(spark):
    """Return 20 customers who rated the same 200 movies, with 8-byte IDs and 4-byte ratings."""
    return spark.range(20).selectExpr(
        "id AS customer_id",
        "sequence(5000000001, 5000000200) AS movies",
        "array_repeat(100000, 200) AS ratings",
    )


def test_rebatch_groups_long_histories_into_small_batches():
    histories = [list(range(start, start + 40)) for start in range(0, 2000, 40)]
    batches = pa.table({"movies": histories}).to_batches(23)
    rebatched = list(_rebatch_by_cell_count(iter(batches), 100))
    assert [len(batch) for batch in rebatched] == [3] * 16 + [2]
    assert [
        movie for batch in rebatched for movie in flatten_lists(batch["movies"])
    ] == list(range(2000))


def test_counting_common_raters_prunes_ratings_column(spark):
    histories = spark.range(3).selectExpr(
        "id AS customer_id",
        "sequence(id, 299) AS movies",
        "sequence(id, 299) AS ratings",
    )
    counts = compute_co_rating_sums(histories, {}, cells_per_step=100)
    assert "ratings" not in get_physical_plan(counts)
    expected = [(a, b, min(a + 1, 3)) for a in range(300) for b in range(a + 1, 300)]
    assert sorted(rows(counts)) == expected


def test_ratings_are_shuffled_only_to_tasks_that_use_them(eight_tasks, full_histories):
    operators = collect_operator_metrics(
        compute_co_rating_sums(full_histories, {"ab": (1, 1)})
    )
    shuffle_bytes = sum(
        metrics["dataSize"] for op, metrics in operators if op.startswith("Exchange")
    )
    input_bytes = 20 * 200 * (8 + 4)
    assert input_bytes < shuffle_bytes < 5 * input_bytes


def test_pairs_from_long_histories_are_balanced_across_partitions(
    eight_tasks, full_histories
):
    pairs = compute_co_rating_sums(full_histories, {})
    partition_sizes = Counter(rows(pairs.selectExpr("spark_partition_id()")))
    assert partition_sizes.total() == 200 * 199 / 2
    assert max(partition_sizes.values()) < partition_sizes.total() / 6


def test_handles_duplicates_nulls_and_single_ratings_across_tiles(spark, eight_tasks):
    low, high = -(2**63), 2**63 - 1
    movie_ratings = {low: 1, 0: 2, 1: 3, 2: 4, 3: 2, high: 5}
    ratings = [
        (customer, *entry)
        for customer in (7, 7, None)
        for entry in movie_ratings.items()
    ]
    ratings += [(7, high, 1), (7, low, None), (8, 0, 5)]
    histories = matrix_rows(create_local_dataframe(spark, ratings, RATINGS_SCHEMA))
    exponents = {"a": (1, 0), "abb": (1, 2)}
    assert sorted(rows(compute_co_rating_sums(histories, exponents))) == [
        (a, b, 2, 2 * x, 2 * x * y * y)
        for a, x in movie_ratings.items()
        for b, y in movie_ratings.items()
        if a < b
    ]
    for no_pairs_df in (histories.filter("customer_id = 8"), histories.limit(0)):
        assert rows(compute_co_rating_sums(no_pairs_df, exponents)) == []


def test_small_ids_and_ratings_are_downcast_before_shuffle(spark):
    histories = spark.range(20).selectExpr(
        "id AS customer_id",
        "sequence(1L, 200L) AS movies",
        "array_repeat(3, 200) AS ratings",
    )
    operators = collect_operator_metrics(
        compute_co_rating_sums(histories, {"ab": (1, 1)})
    )
    shuffle_bytes = sum(
        metrics["dataSize"] for op, metrics in operators if op.startswith("Exchange")
    )
    assert 0 < shuffle_bytes < 20 * 200 * 4


@pytest.mark.parametrize(
    "low, high",
    [(-128, 127), (0, 128), (-129, 0), (0, 2**15), (-(2**31) - 1, 0), (0, 2**31)],
)
def test_values_at_integer_type_boundaries_stay_exact(spark, low, high):
    schema = "customer_id bigint, movies array<bigint>, ratings array<bigint>"
    history = create_local_dataframe(spark, [(1, [low, high], [low, high])], schema)
    sums = compute_co_rating_sums(history, {"a": (1, 0), "bb": (0, 2)})
    assert rows(sums) == [(low, high, 1, low, high * high)]
