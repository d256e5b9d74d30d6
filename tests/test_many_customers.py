"""Tests that the number of customer vectors written per task stays bounded as blocks grow."""

from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starmill.model import training
from starmill.model.factors import AlsSettings
from tests.support import rows


def test_customer_vectors_per_task_are_bounded_for_every_model(spark, monkeypatch):
    n_customers = 600_000
    solve_customers = training._customer_vectors

    def solve_with_size_check(cells, movies, penalty):
        vectors = solve_customers(cells, movies, penalty)
        if len(vectors) > 250_000:
            raise RuntimeError(f"A task holds the vectors of {len(vectors)} customers")
        return vectors

    monkeypatch.setattr(training, "_customer_vectors", solve_with_size_check)
    monkeypatch.setattr(
        "starmill.operators.customer_blocks.MIN_ROWS_PER_BLOCK", n_customers
    )
    ratings = spark.range(n_customers).selectExpr(
        "id AS customer_id", "id % 7 AS movie_id", "id % 5 + 1 AS rating"
    )
    with training.training_set(ratings) as training_data:
        models = training_data.fit_in_steps(AlsSettings(), [1, 2])
    for model in models:
        # With one rating and movie vector v, the ridge solution is v * rating / (||v||^2 + 0.1).
        error = expr(
            "array_max(zip_with(customer_factors, movie_factors, (found, movie) -> "
            "abs(found - movie * rating / aggregate(movie_factors, 0.1d, (s, x) -> s + x * x))))"
        )
        groups = model.with_vectors(ratings).groupBy(
            "customer_factors", "movie_factors", "rating"
        )
        assert rows(groups.count().agg(F.sum("count"), F.max(error) < 1e-5)) == [
            (n_customers, True)
        ]
        assert model.customers.select("customer_id").distinct().count() == n_customers
