"""Sessionize each customer's ratings using an inactivity gap.

Spark's `session_window` either needs a watermark, which would drop late events, or re-emits every
session in every batch. Instead, sessions are stored as time intervals, and each batch's intervals
are merged into them.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor, lit, timestamp_diff

from starmill.functions.stars import is_valid_rating
from starmill.operators.selection import deduplicate_events
from starmill.storage.keyed import MergedTable
from starmill.streaming.job import StreamJob

SESSION_GAP = timedelta(minutes=30)


class RatingSessions(StreamJob):
    """Maintains one row per session, including open ones. A late event can merge two sessions."""

    def __init__(self, spark: SparkSession, output: str, gap: timedelta = SESSION_GAP):
        sessions_table = MergedTable(
            spark,
            f"{output}/sessions",
            ["customer_id"],
            lambda df: merge_spans(df, gap),
        )
        super().__init__(output, sessions_table)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events_df = deduplicate_events(
            stream_df.filter(is_valid_rating()).dropna(
                subset=["customer_id", "rated_at"]
            )
        )
        return events_df.selectExpr(
            "customer_id",
            "rated_at AS started_at",
            "rated_at AS ended_at",
            "1L AS n",
            "bigint(rating) AS stars",
        )

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        self.table.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return (
            self.table.read().withColumn("mean", col("stars") / col("n")).drop("stars")
        )


def merge_spans(intervals_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each customer's intervals that overlap or are at most `gap` apart.

    Intervals that start in the same `gap`-sized time bucket always merge, so they are
    pre-aggregated before the shuffle. This limits skew: however many events a customer has, the
    window function sees only one row per bucket.
    """
    start_seconds = timestamp_diff(
        "SECOND", expr("TIMESTAMP_NTZ '0001-01-01 00:00'"), "started_at"
    )
    buckets_df = _merge_by(
        intervals_df.withColumn(
            "group", floor(start_seconds / int(gap.total_seconds()))
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = buckets_df.withColumn(
        "after_pause", col("started_at") > prev_max_end + lit(gap)
    )
    return _merge_by(
        flagged_df.withColumn("group", count_if("after_pause").over(customer_window))
    )


def _merge_by(intervals_df: DataFrame) -> DataFrame:
    merged_df = intervals_df.groupBy("customer_id", "group").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n").alias("n"),
        F.sum("stars").alias("stars"),
    )
    return merged_df.drop("group")
