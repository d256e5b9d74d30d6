"""Tests that sort and hash stages size partitions by row count, ignoring the session default."""

import re

import pytest

from starmill.operators import sizing
from starmill.operators.candidates import get_top_unseen_scores
from starmill.operators.ordering import with_row_index, zip_by_position
from starmill.operators.similar_customers import _collect_customer_histories
from tests.support import NO_BROADCAST_CONF, configured, get_physical_plan, rows, table


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 100)


@pytest.fixture
def ratings(spark):
    """Return 1,200 ratings in which 100 customers rate each of 6 movies twice."""
    id_exprs = "id % 100 AS customer_id", "id div 200 AS movie_id"
    return spark.range(1200).selectExpr(
        *id_exprs, "3 AS rating", "date'2005-01-01' AS rated_on"
    )


@pytest.fixture
def movies(spark):
    return table(
        spark, "movies", [(movie, 2000, f"Part {movie}") for movie in range(6)]
    )


def test_history_aggregation_sizes_partitions_by_row_count(ratings):
    histories = _collect_customer_histories(ratings, 6).selectExpr(
        "movies", "spark_partition_id()"
    )
    movie_lists, partition_ids = zip(*rows(histories))
    assert list(movie_lists) == [list(range(6))] * 100
    assert len(set(partition_ids)) == 12


def test_sort_and_zip_size_partitions_by_row_count(spark):
    left, right = (spark.range(1200).toDF(name) for name in "ab")
    assert len(with_row_index(left, ["a"]).inputFiles()) == 12
    with configured(spark, NO_BROADCAST_CONF):
        zipped = rows(zip_by_position(left, right, ["a"], ["b"]))
    assert sorted(zipped) == [(n + 1, n, n) for n in range(1200)]


def test_rated_pair_exclusion_sizes_partitions_by_row_count(spark, ratings, movies):
    scores = spark.range(99, 101).selectExpr(
        "'alder' AS scorer", "id AS customer_id", "2L AS movie_id", "4d AS prediction"
    )
    recs = get_top_unseen_scores(scores, ratings, movies)
    assert re.search(
        r"hashpartitioning\(customer_id\S+ movie_id\S+ 12\)", get_physical_plan(recs)
    )
    assert rows(recs) == [("alder", 100, 1, 2, "Part 2", 4.0)]
