"""Mean and bias baseline predictors for benchmarking the recommender."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from starmill.functions.stars import rmse
from starmill.operators.joins import look_up, materialize_for_broadcast
from starmill.operators.selection import PAIR_KEY, union_customers_and_movies
from starmill.storage.scratch import IterationState, cached, materialize


def compute_baseline_rmse(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute the holdout RMSE of four mean-based predictors, excluding cold-start test rows."""
    by_customer = train.groupBy("customer_id").agg(avg("rating").alias("customer_mean"))
    by_movie = materialize_for_broadcast(
        train.groupBy("movie_id").agg(
            avg("rating").alias("movie_mean"), count("*").alias("n")
        )
    )
    global_mean = by_movie.agg(expr("sum(n * movie_mean) / sum(n)")).scalar()
    scored = (
        look_up(
            look_up(test, materialize_for_broadcast(by_customer), "customer_id"),
            by_movie,
            "movie_id",
        )
        .withColumn("global_mean", global_mean)
        .withColumn("both_means", expr("movie_mean + customer_mean - global_mean"))
    )
    baselines = ["global_mean", "movie_mean", "customer_mean", "both_means"]
    errors = scored.agg(
        count("*").alias("n"), *(rmse(name).alias(name) for name in baselines)
    )
    return errors.unpivot("n", baselines, "baseline", "rmse").select(
        "baseline", "n", "rmse"
    )


def fit_biases(
    ratings: DataFrame,
    iterations: int = 10,
    movie_damping: float = 25,
    customer_damping: float = 10,
) -> DataFrame:
    """Fit the baseline model `rating = global_mean + movie bias + customer bias`.

    Biases start at zero. Each iteration sets every movie's bias to its damped mean residual, then
    does the same for customers. Pairs stay partitioned by customer, so an iteration shuffles only
    per-movie sums, and movie biases are the only state carried between iterations.
    """
    if iterations < 1:
        raise ValueError("At least one sweep is needed")
    global_mean = lit(ratings.agg(avg("rating")).first()[0]).cast("double")
    per_pair = ratings.groupBy(*PAIR_KEY).agg(
        count("*").alias("n"), F.sum(col("rating") - global_mean).alias("excess")
    )
    customer_window = Window.partitionBy("customer_id")
    customer_bias = _residual_sum("movie_bias").over(customer_window) / (
        F.sum("n").over(customer_window) + customer_damping
    )
    state = IterationState(ratings.sparkSession, "biases")
    with cached(
        per_pair.repartition("customer_id").sortWithinPartitions("customer_id")
    ) as pairs:
        with_customer_bias = pairs.withColumn("customer_bias", lit(0.0))
        for _ in range(iterations):
            movies = state.advance(
                _compute_biases(
                    with_customer_bias, "movie_id", "customer_bias", movie_damping
                )
            )
            movie_biases = movies.select("movie_id", col("bias").alias("movie_bias"))
            with_movie_bias = look_up(pairs, movie_biases, "movie_id")
            with_customer_bias = with_movie_bias.withColumn(
                "customer_bias", customer_bias
            )
        customers = _compute_biases(
            with_movie_bias, "customer_id", "movie_bias", customer_damping
        )
        biases = union_customers_and_movies(materialize(customers, "biases"), movies)
    return biases.select("side", "id", "n", global_mean.alias("global_mean"), "bias")


def _compute_biases(
    pairs: DataFrame, key: str, other_bias: str, damping: float
) -> DataFrame:
    bias = _residual_sum(other_bias) / (F.sum("n") + damping)
    return pairs.groupBy(key).agg(F.sum("n").alias("n"), bias.alias("bias"))


def _residual_sum(other_bias: str) -> Column:
    return F.sum(col("excess") - col("n") * col(other_bias))
