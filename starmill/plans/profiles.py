"""Data quality checks and rating statistics per movie, per customer and over time."""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators import behaviour, quality, rater_sketches
from starmill.operators.selection import is_complete, with_titles
from starmill.operators.splitting import with_holdout_flag
from starmill.plans.inputs import SPLIT_CTE, USABLE_CTE, read_usable_ratings
from starmill.sources.tables import read_table, read_tables
from starmill.storage.published import PublishedTable
from starmill.storage.scratch import new_scratch_path


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings that fail each null, range, catalogue and duplicate check."""
    return quality.audit(*read_tables(spark, data_dir, "ratings", "movies"))


RATING_AUDIT_SQL = """
WITH complete AS (
    SELECT customer_id, movie_id FROM ratings
    WHERE customer_id IS NOT NULL AND movie_id IS NOT NULL),
failures AS (
    SELECT count(*) AS n_rows,
        count(*) FILTER (r.movie_id IS NULL) AS null_movie,
        count(*) FILTER (customer_id IS NULL) AS null_customer,
        count(*) FILTER (rating IS NULL) AS null_rating,
        count(*) FILTER (rated_on IS NULL) AS null_date,
        count(r.movie_id) - count(m.movie_id) AS unlisted_movie,
        count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS rating_out_of_range,
        count(*) FILTER (year(rated_on) < release_year) AS before_release,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_row,
        (SELECT count(*) - count(DISTINCT (customer_id, movie_id)) FROM complete) AS repeated_pair
    FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id)
SELECT check_name, n_rows, n_failed
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE n_rows) INTO NAME check_name VALUE n_failed)"""


def shard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise row counts, ID range, join coverage and density per shard and overall."""
    return quality.summarise_shards(*read_tables(spark, data_dir, "ratings", "movies"))


SHARD_SUMMARY_SQL = """
SELECT coalesce(shard::VARCHAR, 'all') AS scope, count(*) AS n_rows, count(movie) AS n_titled,
    count(DISTINCT customer) AS n_customers, count(DISTINCT movie) AS n_movies,
    min(movie) AS min_movie_id, max(movie) AS max_movie_id,
    count(DISTINCT (customer, movie)) FILTER (customer IS NOT NULL)
        / nullif(n_customers * n_movies, 0) AS density
FROM (SELECT shard, m.movie_id AS movie, if(m.movie_id IS NULL, NULL, customer_id) AS customer
    FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id)
GROUP BY ROLLUP (shard)"""


def profile_split_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the training and test sets to compare their distributions."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    enriched = with_titles(ratings.filter(is_complete()).drop("shard"), movies)
    return quality.profile_split(with_holdout_flag(enriched))


def _profile_sql(subset: str, column: str) -> str:
    numeric_expr = "NULL::DOUBLE" if column == "movie_title" else column
    return f"""
    SELECT '{subset}' AS subset, '{column}' AS column_name, count({column}) AS n,
        avg({numeric_expr}) AS mean, stddev_samp({numeric_expr}) AS stddev,
        min({column})::VARCHAR AS min_value, max({column})::VARCHAR AS max_value
    FROM {subset}"""


SPLIT_PROFILES_SQL = f"WITH {SPLIT_CTE} " + " UNION ALL ".join(
    _profile_sql(subset, column)
    for subset in ("train", "test")
    for column in ("movie_id", "customer_id", "rating", "release_year", "movie_title")
)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count, mean rating and popularity rank of every catalogue movie."""
    movies = read_table(spark, data_dir, "movies")
    return behaviour.compute_movie_statistics(
        read_usable_ratings(spark, data_dir), movies
    )


MOVIE_STATISTICS_SQL = f"""
WITH {USABLE_CTE}
SELECT movie_id, m.movie_title, count(rating) AS n, count(DISTINCT customer_id) AS n_customers,
    avg(rating) AS mean, stddev_samp(rating) AS stddev,
    min(rated_on) AS first_rated_on, max(rated_on) AS last_rated_on,
    row_number() OVER (ORDER BY count(rating) DESC, movie_id) AS popularity_rank
FROM movies m LEFT JOIN usable USING (movie_id) GROUP BY movie_id, m.movie_title"""


def customer_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's rating count, mean, standard deviation and activity dates."""
    return behaviour.build_customer_profiles(read_usable_ratings(spark, data_dir))


CUSTOMER_PROFILES_SQL = f"""
WITH {USABLE_CTE}
SELECT customer_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean,
    stddev_samp(rating) AS stddev, avg(movie_mean) AS movies_mean,
    count(DISTINCT rated_on) AS n_days,
    min(rated_on) AS first_rated_on, max(rated_on) AS last_rated_on
FROM (SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS movie_mean FROM usable)
GROUP BY customer_id"""


def calendar_rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of rating count, distinct customers and mean by year, month and weekday."""
    return behaviour.build_calendar_cube(read_usable_ratings(spark, data_dir))


CALENDAR_CUBE_SQL = f"""
WITH {USABLE_CTE}
SELECT year(rated_on)::INT AS rated_year, month(rated_on)::INT AS month_no,
    isodow(rated_on)::INT AS weekday_no,
    count(*) AS n, count(DISTINCT customer_id) AS n_customers, avg(rating) AS mean
FROM usable WHERE rated_on IS NOT NULL
GROUP BY CUBE (rated_year, month_no, weekday_no) HAVING n > 0"""


def movie_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's monthly rating count, popularity rank and cumulative mean."""
    return behaviour.compute_monthly_trend(read_usable_ratings(spark, data_dir))


MONTHLY_TREND_SQL = f"""
WITH {USABLE_CTE},
monthly AS (
    SELECT movie_id, date_trunc('month', rated_on)::DATE AS month_start, count(*) AS n,
        avg(rating) AS mean
    FROM usable WHERE rated_on IS NOT NULL GROUP BY ALL)
SELECT *, (sum(n) OVER so_far)::BIGINT AS n_to_date,
    sum(n * mean) OVER so_far / sum(n) OVER so_far AS mean_to_date,
    row_number() OVER (PARTITION BY month_start ORDER BY n DESC, movie_id)::INT AS month_rank
FROM monthly WINDOW so_far AS (PARTITION BY movie_id ORDER BY month_start)"""


def ratings_by_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean by release decade and movie age at rating time."""
    movies = read_table(spark, data_dir, "movies")
    return behaviour.aggregate_by_movie_age(
        read_usable_ratings(spark, data_dir), movies
    )


RATINGS_BY_MOVIE_AGE_SQL = f"""
WITH {USABLE_CTE}
SELECT (floor(release_year / 10) * 10)::INT AS release_decade,
    (year(rated_on) - release_year)::INT AS age_years,
    count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean
FROM usable WHERE rated_on IS NOT NULL AND release_year IS NOT NULL GROUP BY ALL"""


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per movie and year, then estimate distinct raters at each grouping level."""
    sketches = rater_sketches.build_rater_sketches(
        read_table(spark, data_dir, "ratings")
    )
    stored = PublishedTable(spark, new_scratch_path(spark, "rater-sketches")).replace(
        sketches
    )
    return rater_sketches.estimate_distinct_raters(stored)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first rating."""
    return behaviour.compute_cohort_retention(read_usable_ratings(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH {USABLE_CTE},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS n_cohort
    FROM (SELECT customer_id, date_trunc('month', min(rated_on))::DATE AS cohort_month
        FROM usable GROUP BY customer_id))
SELECT cohort_month, date_diff('month', cohort_month, rated_on)::INT AS months_since, n_cohort,
    count(DISTINCT customer_id) AS n_active, n_active / n_cohort AS retention, count(*) AS n,
    avg(rating) AS mean
FROM usable JOIN cohorts USING (customer_id) WHERE rated_on IS NOT NULL
GROUP BY cohort_month, months_since, n_cohort"""
