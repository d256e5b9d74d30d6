"""Expressions for the five-star rating scale and for mapping raw predictions onto it."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, greatest, least, lit, sqrt, when

MIN_RATING = 1
MAX_RATING = 5
RATING_VALUES = range(MIN_RATING, MAX_RATING + 1)
MIN_LIKED_RATING = 4
ROUNDING_MODES = ("truncate", "round")
RATING_COUNT_COLUMNS = [f"rating_{rating}" for rating in RATING_VALUES]


def is_valid_rating(column: str = "rating") -> Column:
    """Return whether a rating is in the valid range, or null for a null rating."""
    return col(column).between(MIN_RATING, MAX_RATING)


def is_finite(column: str = "prediction") -> Column:
    """Return whether a score is finite. Spark orders NaN above infinity, so NaN gives false."""
    return (col(column) > float("-inf")) & (col(column) < float("inf"))


def clamped(column: str = "prediction") -> Column:
    """Clamp a prediction to the rating range. Non-finite values become null."""
    bounded = greatest(least(col(column), lit(MAX_RATING)), lit(MIN_RATING))
    return when(is_finite(column), bounded.cast("double"))


def discretise_prediction(column: str = "prediction", rule: str = "truncate") -> Column:
    """Convert a prediction to an integer rating: 'truncate' maps 3.9 to 3, 'round' 3.5 to 4."""
    if rule not in ROUNDING_MODES:
        raise ValueError(f"rule must be one of {ROUNDING_MODES}, not {rule!r}")
    return floor(clamped(column) + (0.5 if rule == "round" else 0.0)).cast("int")


def squared_error(
    prediction_col: str = "prediction", rating_col: str = "rating"
) -> Column:
    error = col(prediction_col).cast("double") - col(rating_col)
    return error * error


def rmse(prediction_col: str = "prediction", rating_col: str = "rating") -> Column:
    """Return an aggregate for the root mean squared error over rows that have a prediction."""
    return sqrt(avg(squared_error(prediction_col, rating_col)))


def star_counts(
    column: str = "rating", weight: str | None = None, prefix: str = "rating"
) -> list[Column]:
    """Return aggregates `<prefix>_1` to `<prefix>_5` that count rows or sum `weight` per rating."""
    row_weight = col(weight) if weight else lit(1)
    return [
        F.sum(when(col(column) == rating, row_weight).otherwise(0)).alias(
            f"{prefix}_{rating}"
        )
        for rating in RATING_VALUES
    ]
