"""Tests that recommendations exclude rated movies without shuffling unneeded rating history."""

import pytest

from starmill.model.factors import AlsSettings, FactorModel
from starmill.model.recommending import recommend_to_subset
from starmill.operators import candidates
from starmill.sources.tables import create_local_dataframe
from tests.support import NO_BROADCAST_CONF, configured, get_physical_plan, rows


@pytest.mark.parametrize(
    "n, beyond", [(10, [54, 63, 95, 100]), (63, [1, 53, 54, 63, 95, 100])]
)
def test_reads_full_history_only_when_top_candidates_are_exhausted(
    spark, monkeypatch, n, beyond
):
    ids = [0, 1, 53, 54, 63, 95, 100]
    pairs = [(customer, movie) for customer in ids for movie in range(customer)]
    ratings = create_local_dataframe(
        spark, [*pairs * 2, (None, 0)], "customer_id bigint, movie_id bigint"
    )
    customers = create_local_dataframe(
        spark, [(i,) for i in [*ids, None]], "customer_id bigint"
    )
    requested_ids = []
    original_histories = candidates.histories

    def histories_spy(ratings, customers):
        requested_ids.extend(customer for (customer,) in rows(customers))
        return original_histories(ratings, customers)

    monkeypatch.setattr(candidates, "histories", histories_spy)
    ranked_movies = spark.range(100).toDF("movie_id")
    recs = rows(
        candidates.get_top_unseen_movies(
            ranked_movies, ["movie_id"], ratings, customers, n
        )
    )
    expected = [
        (i, *row) for i in [*ids, None] for row in enumerate(range(i or 0, 100)[:n], 1)
    ]
    assert sorted(recs, key=str) == sorted(expected, key=str)
    assert sorted(requested_ids) == beyond


def test_recommend_to_subset_skips_history_join_for_large_subset(spark):
    customers, movies = (
        spark.range(6).selectExpr(
            f"id AS {key}", "1L AS n_train", "array(id + 1f) AS factors"
        )
        for key in ("customer_id", "movie_id")
    )
    model = FactorModel(customers, movies, AlsSettings(rank=1))
    seen = spark.range(6).selectExpr("id AS customer_id", "5 - id % 2 AS movie_id")
    requests = spark.range(4).selectExpr("id AS customer_id", "1 AS wanted")
    with configured(spark, NO_BROADCAST_CONF):
        recs = recommend_to_subset(model, seen, requests)
        assert "Join [customer_id" not in get_physical_plan(recs)
        assert sorted(row[:3] for row in rows(recs)) == [
            (c, 1, 4 + c % 2) for c in range(4)
        ]
