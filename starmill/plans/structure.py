"""Rating matrix structure: baselines, biases, k-core, connected components and singular values."""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators import baselines, graph, spectrum
from starmill.plans.inputs import SPLIT_CTE, USABLE_CTE, read_split, read_usable_ratings


def baseline_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE of four mean-based baseline predictors."""
    return baselines.compute_baseline_rmse(*read_split(spark, data_dir))


BASELINE_RMSE_SQL = f"""
WITH {SPLIT_CTE},
scored AS (
    SELECT rating, of_movie, of_customer, (SELECT avg(rating) FROM train) AS overall
    FROM test
    JOIN (SELECT movie_id, avg(rating) AS of_movie FROM train GROUP BY ALL) USING (movie_id)
    JOIN (SELECT customer_id, avg(rating) AS of_customer FROM train GROUP BY ALL)
        USING (customer_id))
SELECT unnest(['global_mean', 'movie_mean', 'customer_mean', 'both_means']) AS baseline,
    count(*) AS n,
    sqrt(unnest([avg((overall - rating) ** 2), avg((of_movie - rating) ** 2),
        avg((of_customer - rating) ** 2),
        avg((of_movie + of_customer - overall - rating) ** 2)])) AS rmse
FROM scored"""


def fit_rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie and customer biases with 10 iterations of alternating updates."""
    return baselines.fit_biases(read_usable_ratings(spark, data_dir))


_BIAS_ITERATION_CTES = ",".join(
    f"""
movie_{iteration} AS MATERIALIZED (
    SELECT movie_id, count(*) AS n, sum(rating - global_mean - bias) / (count(*) + 25) AS bias
    FROM centred JOIN customer_{iteration - 1} USING (customer_id) GROUP BY movie_id),
customer_{iteration} AS MATERIALIZED (
    SELECT customer_id, count(*) AS n, sum(rating - global_mean - bias) / (count(*) + 10) AS bias
    FROM centred JOIN movie_{iteration} USING (movie_id) GROUP BY customer_id)"""
    for iteration in range(1, 11)
)

RATING_BIASES_SQL = f"""
WITH {USABLE_CTE},
centred AS MATERIALIZED (
    SELECT customer_id, movie_id, rating, avg(rating) OVER () AS global_mean FROM usable),
customer_0 AS (SELECT DISTINCT customer_id, 0::DOUBLE AS bias FROM usable),{_BIAS_ITERATION_CTES}
SELECT side, id, n, (SELECT avg(rating) FROM usable) AS global_mean, bias
FROM (SELECT 'movie' AS side, movie_id AS id, n, bias FROM movie_10
    UNION ALL SELECT 'customer', * FROM customer_10)"""


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core: the subgraph where every customer and movie has at least 20 ratings."""
    return graph.compute_k_core(read_usable_ratings(spark, data_dir))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer and movie with its connected component.

    Predictions across components are not meaningful.
    """
    return graph.connected_components(read_usable_ratings(spark, data_dir))


def rating_matrix_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating matrix's top 10 singular values to help choose a model rank."""
    return spectrum.compute_top_singular_values(read_usable_ratings(spark, data_dir))
