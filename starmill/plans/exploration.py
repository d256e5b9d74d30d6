"""Individual and combined exploratory reports over all ratings of catalogue movies."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from starmill.functions.stars import RATING_COUNT_COLUMNS, is_valid_rating
from starmill.jobs.explore import to_long_format, explore
from starmill.jobs.sql_script import run_script
from starmill.operators import reports
from starmill.plans.inputs import STAR_COUNTS_SQL, TITLED_CTE
from starmill.sources.tables import read_tables
from starmill.storage.scratch import new_scratch_path


def _read_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_by_title(*read_tables(spark, data_dir, "ratings", "movies"))


def _read_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_by_day(*read_tables(spark, data_dir, "ratings", "movies"))


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of the ratings."""
    return reports.summarise_ratings(_read_title_counts(spark, data_dir))


RATING_SUMMARY_SQL = f"""
WITH {TITLED_CTE}
SELECT count(rating) AS n, avg(rating) AS mean, stddev_samp(rating) AS stddev,
    min(rating) AS min_rating, max(rating) AS max_rating
FROM titled"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per rating value, in ascending rating order."""
    return reports.compute_rating_histogram(_read_title_counts(spark, data_dir))


RATING_HISTOGRAM_SQL = f"""
WITH {TITLED_CTE} SELECT rating, count(*) AS n FROM titled GROUP BY rating ORDER BY rating"""


def rating_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and percentage per rating value, in ascending rating order."""
    return reports.compute_rating_percentages(_read_title_counts(spark, data_dir))


RATING_SHARES_SQL = f"""
SELECT *, 100 * n / sum(n) OVER () AS pct FROM ({RATING_HISTOGRAM_SQL}) ORDER BY rating"""


def ratings_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per day of the week, ordered Monday to Sunday."""
    return reports.sum_counts_by_weekday(_read_daily_counts(spark, data_dir))


RATINGS_BY_WEEKDAY_SQL = f"""
WITH {TITLED_CTE}
SELECT isodow(rated_on)::INT AS weekday_no, strftime(rated_on, '%a') AS weekday, count(*) AS n
FROM titled GROUP BY ALL ORDER BY weekday_no"""


def ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per month of the year, ordered January to December."""
    return reports.sum_counts_by_month(_read_daily_counts(spark, data_dir))


RATINGS_BY_MONTH_SQL = f"""
WITH {TITLED_CTE}
SELECT month(rated_on)::INT AS month_no, strftime(rated_on, '%B') AS month, count(*) AS n
FROM titled GROUP BY ALL ORDER BY month_no"""


def title_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid ratings by title and rating value."""
    return _read_title_counts(spark, data_dir).filter(is_valid_rating())


TITLE_RATING_COUNTS_SQL = f"""
WITH {TITLED_CTE}
SELECT rating, movie_title, count(*) AS n FROM titled WHERE rating BETWEEN 1 AND 5 GROUP BY ALL"""


def top_titles_per_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 titles by count for each rating value."""
    return reports.get_top_titles_per_rating(_read_title_counts(spark, data_dir))


TOP_TITLES_PER_RATING_SQL = f"""
SELECT rating, row_number() OVER (PARTITION BY rating ORDER BY n DESC, movie_title)::INT AS rank,
    movie_title, n
FROM ({TITLE_RATING_COUNTS_SQL}) QUALIFY rank <= 50"""


def top_title_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-rated titles with their rating distributions."""
    return reports.top_title_stars(_read_title_counts(spark, data_dir))


TOP_TITLE_BREAKDOWN_SQL = f"""
WITH {TITLED_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, movie_title)::INT AS rank, movie_title,
    count(*) AS total, {STAR_COUNTS_SQL}
FROM titled GROUP BY movie_title QUALIFY rank <= 10"""


def most_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten titles with the most ratings."""
    return top_title_breakdown(spark, data_dir).drop(*RATING_COUNT_COLUMNS)


MOST_RATED_TITLES_SQL = (
    f"SELECT rank, movie_title, total FROM ({TOP_TITLE_BREAKDOWN_SQL})"
)


def explore_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every report as a table and return all their metrics in one long-format table."""
    return to_long_format(explore(spark, data_dir, new_scratch_path(spark, "reports")))


EXPLORATION_FIGURES_SQL = f"""
SELECT 'summary' AS report, unnest(['count', 'mean', 'stddev', 'min', 'max']) AS label,
    NULL::INT AS rating, unnest([n, mean, stddev, min_rating, max_rating]) AS value
FROM ({RATING_SUMMARY_SQL})
UNION ALL SELECT 'weekday', weekday, NULL, n FROM ({RATINGS_BY_WEEKDAY_SQL})
UNION ALL SELECT 'month', month, NULL, n FROM ({RATINGS_BY_MONTH_SQL})
UNION ALL SELECT 'spread', NULL, rating, n FROM ({RATING_HISTOGRAM_SQL})
UNION ALL SELECT 'star_titles', movie_title, rating, n FROM ({TOP_TITLES_PER_RATING_SQL})
UNION ALL SELECT 'top_titles', movie_title, NULL, total FROM ({MOST_RATED_TITLES_SQL})
UNION ALL SELECT 'top_title_stars', movie_title, unnest([1, 2, 3, 4, 5]),
    unnest([rating_1, rating_2, rating_3, rating_4, rating_5])
FROM ({TOP_TITLE_BREAKDOWN_SQL})"""


def run_sql_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a three-statement SQL script that reports on the ten most-rated titles.

    Return their rating counts by month and weekday.
    """
    script = (
        resources.files(__package__)
        .joinpath("top_title_calendar.sql")
        .read_text("utf-8")
    )
    output_dir = new_scratch_path(spark, "script")
    params = {"n_titles": reports.TOP_TITLES}
    return run_script(spark, data_dir, script, output_dir, params)["top_title_calendar"]


TOP_TITLE_CALENDAR_SQL = f"""
WITH {TITLED_CTE},
best AS (
    SELECT movie_title AS title, count(*) AS total
    FROM titled GROUP BY ALL ORDER BY total DESC, title NULLS LAST LIMIT 10)
SELECT movie_title, strftime(rated_on, '%B') AS month, strftime(rated_on, '%a') AS weekday,
    count(*) AS n, total
FROM titled JOIN best ON movie_title IS NOT DISTINCT FROM title GROUP BY ALL"""
