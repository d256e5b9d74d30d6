"""Streaming jobs that ingest files and events into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from starmill.functions.stars import is_valid_rating
from starmill.jobs.ingest import with_rejection_reason
from starmill.operators.ordering import deduplicate_by_key
from starmill.operators.selection import (
    PAIR_KEY,
    RATING_COLUMNS,
    TITLE_COLUMNS,
    deduplicate_events,
)
from starmill.sources.rating_blocks import parse_blocks
from starmill.storage.keyed import MergedTable
from starmill.storage.published import PublishedTable
from starmill.streaming.job import StreamJob


class BlockFileLoader(StreamJob):
    """Parses block files from a `text_files.stream_lines` stream and appends the typed rows.

    Files must appear atomically, so write them elsewhere and move them into the watched directory.
    """

    needs_full_read = False

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(output, PublishedTable(spark, f"{output}/ratings"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        self.table.append(parse_blocks(batch_df).drop("line"), batch_id)


class EventIngest(StreamJob):
    """Deduplicates feed events, stores valid ones with their titles and quarantines the rest."""

    def __init__(self, spark: SparkSession, output: str, movies: DataFrame):
        super().__init__(output, PublishedTable(spark, f"{output}/ratings"))
        self.quarantine = PublishedTable(spark, f"{output}/quarantine")
        self._movies = movies

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_events(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        events_df = batch_df.withColumn("rated_on", to_date("rated_at"))
        validated_df = with_rejection_reason(events_df, self._movies)
        valid_df = validated_df.filter("reason IS NULL")
        rejected_df = validated_df.filter("reason IS NOT NULL")
        self.quarantine.append(
            rejected_df.select(*batch_df.columns, "reason"), batch_id
        )
        self.table.append(
            valid_df.select("event_id", *RATING_COLUMNS, *TITLE_COLUMNS), batch_id
        )


class LatestRatings(StreamJob):
    """Upserts each customer's most recent rating of each movie.

    A redelivered event can at most tie with the original, so no deduplication state is needed.
    """

    needs_full_read = False

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(
            output, MergedTable(spark, f"{output}/latest", PAIR_KEY, self._newest)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(is_valid_rating()).dropna(
            subset=[*PAIR_KEY, "rated_at"]
        )
        return valid_df.select(*PAIR_KEY, "event_id", "rating", "rated_at")

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        self.table.merge(batch_df, batch_id)

    @staticmethod
    def _newest(events_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(events_df, PAIR_KEY, ["rated_at", "event_id"])
