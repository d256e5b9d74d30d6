"""Transformations that filter and enrich ratings."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, month, sort_array, struct

from starmill.functions.calendar import month_name, weekday_name, weekday_number
from starmill.functions.stars import is_valid_rating
from starmill.operators.joins import look_up

RATING_COLUMNS = ["movie_id", "customer_id", "rating", "rated_on"]
TITLE_COLUMNS = ["release_year", "movie_title"]
PAIR_KEY = ["customer_id", "movie_id"]


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def sum_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Group by `key_cols` and sum all other columns, preserving their names."""
    return df.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in df.drop(*key_cols).columns)
    )


def union_customers_and_movies(customers: DataFrame, movies: DataFrame) -> DataFrame:
    """Union per-customer and per-movie DataFrames into `side`, `id` and their other columns."""
    return union_all(
        *(
            df.select(lit(side).alias("side"), "*").withColumnRenamed(
                f"{side}_id", "id"
            )
            for side, df in (("customer", customers), ("movie", movies))
        )
    )


def filter_listed_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep ratings whose movie is in the catalogue."""
    return look_up(ratings, movies.select("movie_id"), "movie_id", "semi")


def is_complete() -> Column:
    """Return a predicate for rows with a non-null customer ID and a rating from 1 to 5."""
    return col("customer_id").isNotNull() & is_valid_rating()


def filter_usable_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep rows usable for training: those with a customer ID, a listed movie and a 1-5 rating."""
    return filter_listed_ratings(ratings.filter(is_complete()), movies)


def with_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add release year and title, dropping rows whose movie is not in the catalogue."""
    return look_up(ratings, movies.select("movie_id", *TITLE_COLUMNS), "movie_id")


def with_catalogue_info(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add release year, title and `is_listed`, keeping unmatched rows."""
    catalogue = movies.select("movie_id", *TITLE_COLUMNS, lit(True).alias("is_listed"))
    joined = look_up(ratings, catalogue, "movie_id", "left")
    return joined.withColumn("is_listed", col("is_listed").isNotNull())


def with_calendar(ratings: DataFrame, date_col: str = "rated_on") -> DataFrame:
    """Add the weekday and the month, each as a number and an English name."""
    return ratings.withColumns(
        {
            "weekday_no": weekday_number(date_col),
            "weekday": weekday_name(date_col),
            "month_no": month(date_col),
            "month": month_name(date_col),
        }
    )


def filter_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    rating: int | None = None,
    title: str | None = None,
) -> DataFrame:
    """Return ratings with titles, optionally filtered by rating value, exact title or both."""
    if rating is not None:
        ratings = ratings.filter(col("rating") == rating)
    if title is not None:
        movies = movies.filter(col("movie_title") == title)
    return with_titles(ratings, movies)


def matrix_rows(ratings: DataFrame) -> DataFrame:
    """Return one row per customer with sorted distinct `movies` and their highest `ratings`.

    Duplicates are removed before the shuffle, so for usable ratings the row size is bounded by
    the catalogue size.
    """
    entries = sort_array(collect_set(struct("movie_id", "rating")))
    highest_per_movie_sql = (
        "filter(cells, (c, i) -> NOT c.movie_id <=> get(cells, i + 1).movie_id)"
    )
    return (
        ratings.groupBy("customer_id")
        .agg(entries.alias("cells"))
        .withColumn("cells", expr(highest_per_movie_sql))
        .selectExpr(
            "customer_id", "cells.movie_id AS movies", "cells.rating AS ratings"
        )
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once event feed by `event_id`.

    On a stream this keeps every event ID in the state store: a redelivery can arrive arbitrarily
    late, so no watermark can safely evict an ID.
    """
    return events.dropDuplicates(["event_id"])
