"""Streaming aggregations over the rating feed. Each event is counted once, however late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    to_date,
    window,
)

from starmill.functions.calendar import weekday_name
from starmill.functions.stars import is_valid_rating, star_counts
from starmill.operators import reports
from starmill.operators.ordering import deduplicate_by_key, top_n_per_group
from starmill.operators.selection import deduplicate_events
from starmill.storage.keyed import MergedTable
from starmill.storage.published import PublishedTable
from starmill.streaming.job import StreamJob


class TopTitles(StreamJob):
    """Maintains the most-rated titles and their star counts, refreshed after each batch."""

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        movies: DataFrame,
        n: int = reports.TOP_TITLES,
    ):
        super().__init__(output, PublishedTable(spark, f"{output}/chart"))
        self._movies = movies
        self._n = n

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return reports.count_by_movie(deduplicate_events(stream_df))

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        title_counts_df = reports.sum_counts_by_title(batch_df, self._movies)
        self.table.replace(reports.top_title_stars(title_counts_df, self._n), batch_id)


class DailyRatings(StreamJob):
    """Aggregates volume, star distribution and late events (over 24 hours) by rating date."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(output, PublishedTable(spark, f"{output}/days"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        rating_date = to_date("rated_at")
        is_late = expr("received_at > rated_at + INTERVAL 24 HOURS")
        return (
            deduplicate_events(
                stream_df.filter(is_valid_rating() & isnotnull("rated_at"))
            )
            .groupBy(
                rating_date.alias("rated_on"),
                weekday_name(rating_date).alias("weekday"),
            )
            .agg(
                count("*").alias("n"), *star_counts(), count_if(is_late).alias("n_late")
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        self.table.replace(batch_df, batch_id)


class TrendingMovies(StreamJob):
    """Ranks the most-rated movies in sliding windows of `window_days` days, starting each midnight.

    Counts never decrease, so a movie can enter the top N only in a batch that changed its count.
    Each batch therefore ranks only the stored top-N rows and the updated counts.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output: str, window_days: int = 7, n: int = 10
    ):
        rankings_table = MergedTable(
            spark, f"{output}/charts", ["window_start"], self._charts
        )
        super().__init__(output, rankings_table)
        self._days = window_days
        self._n = n

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events_df = deduplicate_events(
            stream_df.filter(is_valid_rating()).dropna(subset=["movie_id", "rated_at"])
        )
        return (
            events_df.groupBy(
                window("rated_at", f"{self._days} days", "1 day"), "movie_id"
            )
            .agg(count("*").alias("n"), avg("rating").alias("mean"))
            .select(
                to_date("window.start").alias("window_start"), "movie_id", "n", "mean"
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        self.table.merge(batch_df.withColumn("rank", lit(None)), batch_id)

    def _charts(self, counts_df: DataFrame) -> DataFrame:
        latest_df = deduplicate_by_key(counts_df, ["window_start", "movie_id"], ["n"])
        ranked_df = top_n_per_group(
            latest_df, ["window_start"], [desc("n"), "movie_id"], self._n
        )
        return ranked_df.select("window_start", "rank", "movie_id", "n", "mean")
