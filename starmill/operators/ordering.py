"""Ranking and row numbering that avoid sorting a large DataFrame in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from starmill.operators.joins import look_up, materialize_for_broadcast
from starmill.operators.sizing import choose_num_partitions
from starmill.session import map_concurrently
from starmill.sources.tables import create_local_dataframe
from starmill.storage.footers import PARQUET_STATISTICS_OPTIONS, read_row_group_stats
from starmill.storage.scratch import materialize

Order = Sequence[Column | str]

SCORE_DECIMALS = 9


def order_by_score(score_col: str, tiebreak_col: str) -> Order:
    """Return a descending sort order on the score, rounded so floating-point noise is ignored."""
    return [F.round(score_col, SCORE_DECIMALS).desc(), tiebreak_col]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top `n` rows of each group with a 1-based `rank`.

    Spark applies the limit both before and after the shuffle (for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so even a very large group shuffles only
    `n` rows from each input partition.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest `order_cols` values for each key. Nulls rank lowest."""
    return top_n_per_group(df, key_cols, [desc(name) for name in order_cols], 1).drop(
        "rank"
    )


def top_n_rows(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top `n` rows with a 1-based `rank`. Only those rows go to a single partition."""
    top_rows = (
        df.orderBy(*order_by)
        .limit(max(n, 0))
        .coalesce(1)
        .sortWithinPartitions(*order_by)
    )
    return top_rows.withColumn("rank", (monotonically_increasing_id() + 1).cast("int"))


def with_row_index(
    df: DataFrame,
    order_by: Order,
    index_col: str = "row_idx",
    n_rows: int | None = None,
) -> DataFrame:
    """Add a contiguous 1-based row index. Tied rows get consecutive indices.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row
    counts of the preceding partitions. Spark resamples the range bounds on every execution of a
    plan, so the sorted rows are materialized once and the counts come from the Parquet footers.
    The input partition ID is the last range key, so a heavily skewed sort value can span several
    partitions.

    Pass an approximate row count as `n_rows`, if known, to avoid an extra scan.
    """
    n_partitions = choose_num_partitions(
        df.sparkSession, df.count() if n_rows is None else n_rows
    )
    range_partitioned = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(n_partitions, *order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_serial"),
            *df.columns,
        )
    )
    materialized = materialize(
        range_partitioned, "sorted", **PARQUET_STATISTICS_OPTIONS
    )
    row_groups = sorted(read_row_group_stats(materialized, n_columns=2))
    starts = accumulate((size for _, _, size in row_groups), initial=1)
    # IDs are contiguous within a partition, so all of its row groups yield the same offset.
    offset_by_partition = {
        partition: start - first_id
        for (partition, first_id, _), start in zip(row_groups, starts)
    }
    offsets = create_local_dataframe(
        df.sparkSession, offset_by_partition.items(), "_range int, _shift bigint"
    )
    row_index = (col("_serial") + col("_shift")).alias(index_col)
    return look_up(materialized, offsets, "_range").select(row_index, *df.columns)


def with_group_rank(
    df: DataFrame, group_col: str, order_by: Order, rank_col: str = "rank"
) -> DataFrame:
    """Add a 1-based rank within each non-null group. Large groups span several partitions."""
    indexed = with_row_index(df, [group_col, *order_by], rank_col)
    group_starts = indexed.groupBy(group_col).agg(F.min(rank_col).alias("_first"))
    rank = (col(rank_col) - col("_first") + 1).alias(rank_col)
    return look_up(indexed, materialize_for_broadcast(group_starts), group_col).select(
        *df.columns, rank
    )


def zip_by_position(
    left: DataFrame, right: DataFrame, left_order: Order, right_order: Order
) -> DataFrame:
    """Join two DataFrames by sorted row position, dropping extra rows from the longer one."""
    common_cols = set(left.columns) & set(right.columns)
    if common_cols:
        raise ValueError(
            f"Both tables have the columns {sorted(common_cols)}; rename them on one side"
        )
    n_left, n_right = map_concurrently(
        left.sparkSession, lambda df: df.count(), [left, right]
    )
    index_args = [
        (left, left_order, "row_idx", n_left),
        (right, right_order, "row_idx", n_right),
    ]
    left, right = map_concurrently(
        left.sparkSession, lambda args: with_row_index(*args), index_args
    )
    n_partitions = choose_num_partitions(left.sparkSession, max(n_left, n_right))
    left, right = (df.repartition(n_partitions, "row_idx") for df in (left, right))
    return left.join(right, "row_idx")
