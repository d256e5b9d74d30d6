"""Exact quantiles for groups that are too large for a single task.

Spark's `percentile` collects all distinct values of a group in one task. This module instead uses
a histogram to locate the bin containing each target position, then refines only that bin until
the value at the position is known. Each pass is a scan that shuffles only bin counts and narrows
the search range by a factor of 16,384, so most datasets need two or three passes.

Each search is tracked as one row: the value at `position` in the group's sorted values lies
between `low` and `high`, and `start` is the position of `low`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    when,
)

from starmill.operators.joins import look_up
from starmill.storage.scratch import IterationState

BINS = 2**14


def compute_exact_quantiles(
    df: DataFrame,
    group_cols: list[str],
    probabilities: Mapping[str, float],
    bounds: tuple[float, float],
    n_bins: int = BINS,
) -> DataFrame:
    """Return each group's count `n` and one linearly interpolated quantile per named probability.

    The `value` column must lie within `bounds`. Neither it nor the group columns may be null.
    """
    ranks = {
        name: (col("n") - 1) * probability
        for name, probability in probabilities.items()
    }
    positions = array(
        *(round_fn(rank) for rank in ranks.values() for round_fn in (floor, ceil))
    )
    lower_bound, upper_bound = (lit(float(bound)) for bound in bounds)
    full_range = df.withColumns(
        {"low": lower_bound, "high": upper_bound, "start": lit(0)}
    )
    initial_histogram = (
        _build_histogram(full_range, group_cols, n_bins)
        .withColumn("n", F.sum("size").over(Window.partitionBy(*group_cols)))
        .withColumn("position", explode(array_distinct(positions)))
    )
    state = IterationState(df.sparkSession, "quantiles")
    searches = state.advance(_select_target_bin(initial_histogram, group_cols))
    while not (unresolved := searches.filter(isnull("found"))).isEmpty():
        resolved = searches.filter(isnotnull("found"))
        searches = state.advance(
            resolved.unionByName(_refine_bins(df, unresolved, group_cols, n_bins))
        )

    value_by_position = map_from_entries(collect_list(struct("position", "found")))
    order_stats = searches.groupBy(*group_cols, "n").agg(value_by_position.alias("at"))
    quantiles = []
    for name, rank in ranks.items():
        lower = col("at")[floor(rank)]
        upper = col("at")[ceil(rank)]
        quantiles.append((lower + (upper - lower) * (rank - floor(rank))).alias(name))
    return order_stats.select(*group_cols, "n", *quantiles)


def _refine_bins(
    df: DataFrame, searches: DataFrame, group_cols: list[str], n_bins: int
) -> DataFrame:
    """Narrow each search to the sub-bin that contains its target position."""
    in_range = look_up(df, searches, group_cols).filter(
        expr("value BETWEEN low AND high")
    )
    return _select_target_bin(
        _build_histogram(in_range, [*group_cols, "n", "position"], n_bins), group_cols
    )


def _build_histogram(df: DataFrame, key_cols: list[str], n_bins: int) -> DataFrame:
    """Return the non-empty bins between `low` and `high`, with positions counted from `start`."""
    bin_index = floor((col("value") - col("low")) / (col("high") - col("low")) * n_bins)
    bin_counts = df.groupBy(*key_cols, "start", bin_index.alias("bin")).agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*key_cols).orderBy("bin")
    ) - col("size")
    return bin_counts.withColumn("start", col("start") + preceding_count)


def _select_target_bin(histogram: DataFrame, group_cols: list[str]) -> DataFrame:
    """Keep the bin containing `position`, and set `found` if its bounds determine the value."""
    position, start, low, high = (
        col(name) for name in ("position", "start", "low", "high")
    )
    end = start + col("size") - 1
    resolved_value = when((low == high) | (position == start), low).when(
        position == end, high
    )
    return histogram.filter(position.between(start, end)).select(
        *group_cols,
        "n",
        "position",
        "start",
        "low",
        "high",
        resolved_value.alias("found"),
    )
