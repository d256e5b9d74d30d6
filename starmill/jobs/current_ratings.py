"""Maintain a table of the latest rating per customer and movie by upserting feed events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, when

from starmill.functions.stars import is_valid_rating
from starmill.operators.ordering import deduplicate_by_key
from starmill.operators.selection import PAIR_KEY
from starmill.storage.keyed import MergedTable

# Deduplication keeps the row that sorts highest on these columns, compared in this order.
_PRECEDENCE_COLUMNS = ["rated_on", "from_feed", "rated_at", "event_id", "rating"]


class CurrentRatings:
    """Table of the latest rating per customer and movie.

    All precedence columns are stored, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(
            spark,
            path,
            PAIR_KEY,
            lambda df: deduplicate_by_key(df, PAIR_KEY, _PRECEDENCE_COLUMNS),
        )

    def exists(self) -> bool:
        return self._table.exists()

    def merge_history(self, ratings: DataFrame) -> None:
        """Upsert historical ratings, keeping the latest date. Ties go to the higher rating."""
        source_columns = {
            "from_feed": lit(False),
            "rated_at": lit(None).cast("timestamp_ntz"),
            "event_id": lit(None).cast("bigint"),
        }
        self._merge(ratings.withColumns(source_columns))

    def merge_feed(self, feed: DataFrame) -> None:
        """Upsert feed events, keeping the latest. Events override same-day historical ratings."""
        self._merge(
            feed.withColumns({"from_feed": lit(True), "rated_on": to_date("rated_at")})
        )

    def read(self) -> DataFrame:
        origin = when(col("from_feed"), "feed").otherwise("ratings").alias("origin")
        return self._table.read().select(*PAIR_KEY, "rating", "rated_on", origin)

    def _merge(self, df: DataFrame) -> None:
        valid_ratings = df.filter(is_valid_rating()).dropna(
            subset=[*PAIR_KEY, "rated_on"]
        )
        self._table.merge(valid_ratings.select(*PAIR_KEY, *_PRECEDENCE_COLUMNS))


def update_current_ratings(ratings: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Initialise the table from `ratings` if it is missing, upsert `feed` and return the result."""
    table = CurrentRatings(feed.sparkSession, path)
    if not table.exists():
        table.merge_history(ratings)
    table.merge_feed(feed)
    return table.read()
