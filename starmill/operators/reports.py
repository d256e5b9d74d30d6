"""Exploratory reports on the distribution of ratings by value, date and title.

Ratings are pre-aggregated into two small count tables that the reports share:
`count_by_title` for the rating and title reports, and `count_by_day` for the calendar reports.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    lit,
    sqrt,
    try_divide,
)

from starmill.functions.stars import RATING_COUNT_COLUMNS, is_valid_rating, star_counts
from starmill.operators.ordering import top_n_per_group, top_n_rows
from starmill.operators.selection import filter_listed_ratings, with_calendar

TOP_TITLES = 10
TITLES_PER_RATING = 50


def count_by_title(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings of listed movies as `n` by `rating` and `movie_title`, merging equal titles.

    Aggregating before the join avoids shuffling titles or a popular movie's raw rating rows.
    """
    return sum_counts_by_title(count_by_movie(ratings), movies)


def count_by_movie(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id", "rating").agg(count("*").alias("n"))


def sum_counts_by_title(movie_counts: DataFrame, movies: DataFrame) -> DataFrame:
    return sum_counts_by(movie_counts.join(movies, "movie_id"), "rating", "movie_title")


def count_by_day(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings of listed movies as `n` by `rated_on`."""
    return (
        filter_listed_ratings(ratings, movies)
        .groupBy("rated_on")
        .agg(count("*").alias("n"))
    )


def sum_counts_by(counts: DataFrame, *key_cols: str) -> DataFrame:
    """Sum the `n` column, grouped by `key_cols`."""
    return counts.groupBy(*key_cols).agg(F.sum("n").alias("n"))


def summarise_ratings(title_counts: DataFrame) -> DataFrame:
    """Return one row with the count, mean, sample stddev, min and max of the non-null ratings."""
    non_null_counts = title_counts.filter(isnotnull("rating"))
    rating = col("rating").cast("double")
    n = F.sum("n")
    total = F.sum(rating * col("n"))
    sum_squares = F.sum(rating * rating * col("n"))
    sum_squared_deviations = greatest(sum_squares - total * total / n, lit(0.0))
    return non_null_counts.agg(
        coalesce(n, lit(0)).alias("n"),
        (total / n).alias("mean"),
        sqrt(try_divide(sum_squared_deviations, n - 1)).alias("stddev"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def compute_rating_histogram(title_counts: DataFrame) -> DataFrame:
    """Return row counts by ascending rating value, including null and out-of-range values."""
    return sum_counts_by(title_counts, "rating").orderBy(asc_nulls_last("rating"))


def compute_rating_percentages(title_counts: DataFrame) -> DataFrame:
    """Return the rating histogram with each value's percentage of all rows."""
    total_count = title_counts.agg(F.sum("n")).scalar()
    return compute_rating_histogram(title_counts).withColumn(
        "pct", col("n") * 100.0 / total_count
    )


def sum_counts_by_weekday(day_counts: DataFrame) -> DataFrame:
    """Sum counts by day of the week, with Monday first and null dates last."""
    totals = sum_counts_by(with_calendar(day_counts), "weekday_no", "weekday")
    return totals.orderBy(asc_nulls_last("weekday_no"))


def sum_counts_by_month(day_counts: DataFrame) -> DataFrame:
    """Sum counts by calendar month across all years, with January first and null dates last."""
    totals = sum_counts_by(with_calendar(day_counts), "month_no", "month")
    return totals.orderBy(asc_nulls_last("month_no"))


def get_top_titles_per_rating(
    title_counts: DataFrame, n: int = TITLES_PER_RATING
) -> DataFrame:
    """Return the `n` titles that most often received each valid rating value."""
    ranked = top_n_per_group(
        title_counts.filter(is_valid_rating()), ["rating"], _order_by_count_desc("n"), n
    )
    return ranked.select("rating", "rank", "movie_title", "n")


def top_title_stars(title_counts: DataFrame, n: int = TOP_TITLES) -> DataFrame:
    """Return per-star counts for the `n` most-rated titles. `total` includes invalid ratings."""
    title_totals = title_counts.groupBy("movie_title").agg(
        F.sum("n").alias("total"), *star_counts(weight="n")
    )
    ranked = top_n_rows(title_totals, _order_by_count_desc("total"), n)
    return ranked.select("rank", "movie_title", "total", *RATING_COUNT_COLUMNS)


def _order_by_count_desc(count_col: str) -> list[Column]:
    return [desc(count_col), asc_nulls_last("movie_title")]
