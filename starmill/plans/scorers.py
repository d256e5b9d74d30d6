"""Evaluation of the external recommenders whose predictions are in `score_log`."""

from pyspark.sql import DataFrame, SparkSession

from starmill.functions.stars import clamped, discretise_prediction
from starmill.model.blending import Blend
from starmill.operators import metrics, spread
from starmill.sources.tables import read_table
from starmill.storage.published import PublishedTable
from starmill.storage.scratch import new_scratch_path

BY_SCORER = ["scorer"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


_RATED_SCORES_CTE = """rated AS (
    SELECT *, least(5, greatest(1, prediction)) AS clamped, (prediction - rating) ** 2 AS miss
    FROM score_log WHERE rating BETWEEN 1 AND 5 AND isfinite(prediction))"""


def clamp_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each prediction to the rating scale and truncate it to an integer star rating."""
    return _scores(spark, data_dir).select(
        "scorer",
        "customer_id",
        "movie_id",
        "rating",
        clamped().alias("clamped"),
        discretise_prediction().alias("star"),
    )


CLAMPED_PREDICTIONS_SQL = """
SELECT scorer, customer_id, movie_id, rating,
    CASE WHEN isfinite(prediction) THEN least(5, greatest(1, prediction)) END AS clamped,
    floor(clamped)::INT AS star
FROM score_log"""


def score_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's root mean squared error."""
    return metrics.compute_rmse(_scores(spark, data_dir), BY_SCORER)


SCORER_RMSE_SQL = """
SELECT scorer, count(miss) AS n, count(*) - count(miss) AS n_skipped, sqrt(avg(miss)) AS rmse
FROM (SELECT scorer, CASE WHEN rating BETWEEN 1 AND 5 AND isfinite(prediction)
        THEN (prediction - rating) ** 2 END AS miss
    FROM score_log)
GROUP BY scorer"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scorer's predictions by actual and predicted star rating."""
    return metrics.confusion(_scores(spark, data_dir), BY_SCORER)


CONFUSION_MATRIX_SQL = f"""
WITH {_RATED_SCORES_CTE},
cells AS (
    SELECT scorer, (cell // 5 + 1)::INT AS actual, (cell % 5 + 1)::INT AS predicted
    FROM (SELECT scorer, unnest(range(25)) AS cell FROM (SELECT DISTINCT scorer FROM score_log)))
SELECT c.*, count(rating) AS n
FROM cells c
LEFT JOIN rated r ON r.scorer = c.scorer AND rating = actual AND floor(clamped) = predicted
GROUP BY ALL"""


def star_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's exact-match accuracy for truncated and rounded predictions."""
    return metrics.accuracy(_scores(spark, data_dir), BY_SCORER)


STAR_ACCURACY_SQL = f"""
WITH {_RATED_SCORES_CTE}
SELECT scorer, star_rule, count(rating) AS n,
    count(*) FILTER (rating = if(star_rule = 'round', round(clamped), floor(clamped))) AS n_correct,
    n_correct / nullif(n, 0) AS accuracy
FROM (SELECT DISTINCT scorer, unnest(['truncate', 'round']) AS star_rule FROM score_log)
LEFT JOIN rated USING (scorer)
GROUP BY scorer, star_rule"""


def prediction_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact five-number summaries of clamped predictions per scorer and actual rating."""
    return spread.five_number_summary(_scores(spark, data_dir), BY_SCORER)


PREDICTION_QUARTILES_SQL = f"""
WITH {_RATED_SCORES_CTE}
SELECT scorer, rating, count(*) AS n, min(clamped) AS min_value,
    quantile_cont(clamped, 0.25) AS q1, quantile_cont(clamped, 0.5) AS median,
    quantile_cont(clamped, 0.75) AS q3, max(clamped) AS max_value
FROM rated GROUP BY ALL"""


def approx_prediction_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `prediction_quartiles` in a single pass using a quantile sketch."""
    return spread.approximate_five_number_summary(_scores(spark, data_dir), BY_SCORER)


def prediction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 16-bin density histogram of clamped predictions per scorer and actual rating."""
    return spread.compute_binned_density(_scores(spark, data_dir), BY_SCORER)


BINNED_DENSITY_SQL = f"""
WITH {_RATED_SCORES_CTE}
SELECT scorer, rating, bin::INT AS bin,
    count(*) FILTER (clamped >= 0.75 + bin / 4 AND (clamped < 1 + bin / 4 OR bin = 16)) AS n,
    4 * n / count(*) AS density
FROM (SELECT *, unnest(range(1, 17)) AS bin FROM rated) GROUP BY scorer, rating, bin"""


def prediction_violin_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the KDE of clamped predictions at 100 points per scorer and actual rating."""
    return spread.estimate_kernel_density(_scores(spark, data_dir), BY_SCORER)


KERNEL_DENSITY_SQL = f"""
WITH {_RATED_SCORES_CTE},
ranges AS (
    SELECT scorer, rating, min(clamped) AS low, max(clamped) AS high,
        stddev_samp(clamped) * pow(count(*), -0.2) AS bandwidth
    FROM rated GROUP BY ALL HAVING high > low),
points AS (
    SELECT *, low - 2 * bandwidth + (point_no - 1) * (high - low + 4 * bandwidth) / 99 AS x
    FROM (SELECT *, unnest(range(1, 101))::INT AS point_no FROM ranges))
SELECT scorer, rating, point_no, x, bandwidth,
    avg(exp(-pow((x - clamped) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
FROM points JOIN rated USING (scorer, rating) GROUP BY ALL"""


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's RMSE, bucketed by customer and movie rating counts."""
    ratings = read_table(spark, data_dir, "ratings")
    return metrics.compute_rmse_by_support(_scores(spark, data_dir), ratings, BY_SCORER)


ERROR_BY_SUPPORT_SQL = f"""
WITH {_RATED_SCORES_CTE},
supported AS (
    SELECT *, (SELECT count(*) FROM ratings WHERE customer_id = r.customer_id) AS of_customer,
        (SELECT count(*) FROM ratings WHERE movie_id = r.movie_id) AS of_movie
    FROM rated r)
SELECT scorer, customer_band, movie_band, count(*) AS n, sqrt(avg(miss)) AS rmse
FROM (SELECT *, list_max([b FOR b IN [0, 1, 10, 100, 1000] IF b <= of_customer]) AS customer_band,
        list_max([b FOR b IN [0, 1, 10, 100, 1000] IF b <= of_movie]) AS movie_band
    FROM supported)
GROUP BY ALL"""


def compare_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of scorers on the ratings that both predicted."""
    return metrics.compare_scorers_pairwise(_scores(spark, data_dir))


SCORER_COMPARISON_SQL = f"""
WITH {_RATED_SCORES_CTE},
cases AS (
    SELECT scorer, customer_id, movie_id, rating, abs(max(prediction) - rating) AS error
    FROM rated GROUP BY scorer, customer_id, movie_id, rating)
SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, count(*) AS n,
    sqrt(avg(a.error ** 2)) AS rmse_a, sqrt(avg(b.error ** 2)) AS rmse_b,
    count(*) FILTER (b.error - a.error > 1e-9) AS wins_a,
    count(*) FILTER (a.error - b.error > 1e-9) AS wins_b,
    count(*) FILTER (abs(a.error - b.error) <= 1e-9) AS ties
FROM cases a JOIN cases b USING (customer_id, movie_id, rating)
WHERE a.scorer < b.scorer GROUP BY ALL"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's precision@10, recall@10 and NDCG@10, averaged over customers."""
    return metrics.compute_ranking_metrics(_scores(spark, data_dir), BY_SCORER)


RANKING_QUALITY_SQL = f"""
WITH {_RATED_SCORES_CTE},
ranked AS (
    SELECT scorer, customer_id, max(rating) >= 4 AS liked,
        row_number() OVER (own ORDER BY max(prediction) DESC, movie_id) AS place,
        row_number() OVER (own ORDER BY max(rating) DESC) AS ideal_place
    FROM rated WHERE customer_id IS NOT NULL AND movie_id IS NOT NULL
    GROUP BY scorer, customer_id, movie_id WINDOW own AS (PARTITION BY scorer, customer_id)),
customers AS (
    SELECT scorer, count(*) AS n_liked, count(*) FILTER (place <= 10) AS hits,
        sum(if(place <= 10, 1 / log2(place + 1), 0)) AS gain,
        sum(if(ideal_place <= 10, 1 / log2(ideal_place + 1), 0)) AS ideal_gain
    FROM ranked WHERE liked GROUP BY scorer, customer_id)
SELECT scorer, count(*) AS n_customers, avg(hits / 10) AS precision_at_10,
    avg(hits / n_liked) AS recall_at_10, avg(gain / ideal_gain) AS ndcg_at_10
FROM customers GROUP BY scorer"""


def blend_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scorer weights, publish the blended scores and report the test errors."""
    blend = Blend.fit(_scores(spark, data_dir))
    PublishedTable(spark, new_scratch_path(spark, "blended-scores")).replace(
        blend.scores()
    )
    return blend.report()
