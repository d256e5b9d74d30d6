"""Row-level queries that enrich, filter, label, index or split ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, lit

from starmill.operators import ordering, selection, splitting
from starmill.operators.selection import RATING_COLUMNS, TITLE_COLUMNS
from starmill.plans.inputs import SPLIT_CTE, TITLED_CTE, read_split, read_usable_ratings
from starmill.sources.tables import read_table, read_tables, run_sql

# Titles that would break a SQL statement if they were interpolated into it.
QUOTED_TITLE = 'The "Zinc" Ferry, Ulmozzock\'s Cut'
SQL_INJECTION_TITLE = 'x" OR "1"="1'

_PARAMETERIZED_COUNTS_SQL = """
WITH asked AS (
    SELECT movie_title, explode(:stars) AS rating FROM (SELECT explode(:titles) AS movie_title)),
per_movie AS (
    SELECT movie_id, rating, count(*) AS n
    FROM ratings WHERE array_contains(:stars, rating) GROUP BY movie_id, rating),
counted AS (
    SELECT movie_title, rating, sum(n) AS n
    FROM per_movie JOIN movies USING (movie_id)
    WHERE array_contains(:titles, movie_title) GROUP BY movie_title, rating)
SELECT movie_title, rating, coalesce(n, 0) AS n
FROM asked LEFT JOIN counted USING (movie_title, rating)"""


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join ratings to the movie catalogue to add the release year and title."""
    enriched = selection.with_titles(*read_tables(spark, data_dir, "ratings", "movies"))
    return enriched.select(*RATING_COLUMNS, *TITLE_COLUMNS)


TITLED_RATINGS_SQL = f"WITH {TITLED_CTE} SELECT * EXCLUDE (shard) FROM titled"


def filter_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all one-star ratings with one title's five-star ratings, including movie details."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    selections = {
        "by_rating": selection.filter_ratings(ratings, movies, rating=1),
        "by_title_and_rating": selection.filter_ratings(
            ratings, movies, 5, QUOTED_TITLE
        ),
    }
    return selection.union_all(
        *(
            df.select(lit(name).alias("selection"), *RATING_COLUMNS, *TITLE_COLUMNS)
            for name, df in selections.items()
        )
    )


SELECTED_RATINGS_SQL = f"""
WITH {TITLED_CTE}
SELECT 'by_rating' AS selection, * EXCLUDE (shard) FROM titled WHERE rating = 1
UNION ALL
SELECT 'by_title_and_rating', * EXCLUDE (shard) FROM titled
WHERE rating = 5 AND movie_title = 'The "Zinc" Ferry, Ulmozzock''s Cut'"""


def count_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with one title's five-star rating count, or 0 if there are none."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return selection.filter_ratings(ratings, movies, 5, QUOTED_TITLE).agg(
        count("*").alias("n")
    )


TITLE_STAR_COUNT_SQL = (
    f"SELECT count(*) AS n FROM ({SELECTED_RATINGS_SQL}) WHERE rating = 5"
)


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count one- and five-star ratings of two titles containing quotes, via parameterised SQL."""
    tables = {name: read_table(spark, data_dir, name) for name in ("ratings", "movies")}
    params = {"titles": [QUOTED_TITLE, SQL_INJECTION_TITLE], "stars": [1, 5]}
    return run_sql(spark, _PARAMETERIZED_COUNTS_SQL, tables, params)


REQUESTED_TITLE_COUNTS_SQL = f"""
WITH {TITLED_CTE}
SELECT title AS movie_title, star AS rating,
    (SELECT count(*) FROM titled t WHERE t.movie_title = title AND t.rating = star) AS n
FROM (SELECT title, unnest([1, 5]) AS star
    FROM (VALUES ('The "Zinc" Ferry, Ulmozzock''s Cut'), ('x" OR "1"="1')) asked(title))"""


def with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add weekday and month columns derived from the rating date."""
    return selection.with_calendar(
        read_table(spark, data_dir, "ratings").select(RATING_COLUMNS)
    )


RATINGS_WITH_CALENDAR_SQL = """
SELECT * EXCLUDE (shard), isodow(rated_on)::INT AS weekday_no, strftime(rated_on, '%a') AS weekday,
    month(rated_on)::INT AS month_no, strftime(rated_on, '%B') AS month
FROM ratings"""


def with_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a global row index ordered by movie, customer, date, rating and shard."""
    sort_order = _ascending("movie_id", "customer_id", "rated_on", "rating", "shard")
    return ordering.with_row_index(read_table(spark, data_dir, "ratings"), sort_order)


NUMBERED_RATINGS_SQL = """
SELECT row_number() OVER (ORDER BY movie_id, customer_id, rated_on, rating, shard) AS row_idx, *
FROM ratings"""


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings to calendar labels by row index, with both sides sorted by date."""
    ratings = read_table(spark, data_dir, "ratings").select(RATING_COLUMNS)
    dates = ratings.select(col("rated_on").alias("day")).dropna()
    labels = selection.with_calendar(dates, "day").select("day", "weekday", "month")
    sort_order = _ascending("rated_on", "movie_id", "customer_id", "rating")
    return ordering.zip_by_position(ratings, labels, sort_order, ["day"]).drop("day")


RATINGS_ZIPPED_WITH_LABELS_SQL = """
SELECT *
FROM (SELECT row_number() OVER (ORDER BY rated_on, movie_id, customer_id, rating) AS row_idx,
        * EXCLUDE (shard)
    FROM ratings)
JOIN (SELECT row_number() OVER (ORDER BY rated_on) AS row_idx,
        strftime(rated_on, '%a') AS weekday, strftime(rated_on, '%B') AS month
    FROM ratings WHERE rated_on IS NOT NULL) USING (row_idx)"""


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the usable ratings 80/20 using a hash that is deterministic across clusters."""
    return splitting.with_holdout_flag(
        read_usable_ratings(spark, data_dir).select(RATING_COLUMNS)
    )


SPLIT_RATINGS_SQL = f"""
WITH {SPLIT_CTE} SELECT movie_id, customer_id, rating, rated_on, is_train FROM flagged"""


def split_ratings_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings of catalogue movies 80/20 using a seeded random number per row."""
    listed_ratings = selection.filter_listed_ratings(
        *read_tables(spark, data_dir, "ratings", "movies")
    )
    return splitting.with_random_flag(listed_ratings.select(RATING_COLUMNS))


def scorable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each holdout pair as scorable or as a cold start for the customer, movie or both."""
    return splitting.get_cold_start_status(*read_split(spark, data_dir))


COLD_START_STATUS_SQL = f"""
WITH {SPLIT_CTE}
SELECT customer_id, movie_id, count(*) AS n,
    CASE WHEN known_customer AND known_movie THEN 'scorable' WHEN known_movie THEN 'cold_customer'
        WHEN known_customer THEN 'cold_movie' ELSE 'cold_both' END AS status
FROM (SELECT *, customer_id IN (SELECT customer_id FROM train) AS known_customer,
        movie_id IN (SELECT movie_id FROM train) AS known_movie
    FROM test)
GROUP BY ALL"""


def _ascending(*columns: str) -> ordering.Order:
    return [asc_nulls_last(name) for name in columns]
