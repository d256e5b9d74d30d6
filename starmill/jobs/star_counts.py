"""Incrementally update per-movie star counts by month, without reprocessing historical ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, year

from starmill.functions.stars import is_valid_rating, star_counts
from starmill.operators.ordering import deduplicate_by_key
from starmill.operators.selection import sum_by_key, deduplicate_events
from starmill.storage.keyed import MergedTable
from starmill.storage.published import PublishedTable
from starmill.storage.scratch import materialize

_HISTORY_MONTH = 0
_KEY_COLUMNS = ["month", "movie_id"]


def update_rating_counts(ratings: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Upsert new or changed monthly counts from `feed` and return the updated table at `path`.

    `ratings` is read only for the initial load. Counts are stored per month and replaced when a
    higher total arrives, so an incomplete month can be applied safely. `feed` may omit completed
    months, but must contain all events to date for any other month.
    """
    spark = feed.sparkSession
    monthly_table = MergedTable(
        spark,
        f"{path}/months",
        _KEY_COLUMNS,
        lambda df: deduplicate_by_key(df, _KEY_COLUMNS, ["total"]),
    )
    if not monthly_table.exists():
        monthly_table.merge(
            _aggregate_rating_counts(ratings.withColumn("month", lit(_HISTORY_MONTH)))
        )

    events = feed.withColumn(
        "month", year("received_at") * 100 + F.month("received_at")
    )
    feed_counts = _aggregate_rating_counts(deduplicate_events(events))
    updates = materialize(
        feed_counts.join(monthly_table.read(), [*_KEY_COLUMNS, "total"], "anti"),
        "monthly-counts",
    )
    for (month,) in sorted(updates.select("month").distinct().collect()):
        monthly_table.merge(updates.filter(col("month") == month))
    return PublishedTable(spark, path).replace(
        sum_by_key(monthly_table.read().drop("month"), "movie_id")
    )


def _aggregate_rating_counts(ratings: DataFrame) -> DataFrame:
    valid_ratings = ratings.filter(is_valid_rating() & isnotnull("movie_id"))
    return valid_ratings.groupBy(*_KEY_COLUMNS).agg(
        count("*").alias("total"), *star_counts()
    )
