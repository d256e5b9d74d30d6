"""Distribution of clamped predictions per actual rating, used for violin plots.

There are only a few, very large groups, so no operator here processes a whole group in one task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    stddev_samp,
    struct,
    try_element_at,
)

from starmill.functions.buckets import explode_range
from starmill.functions.stars import MAX_RATING, MIN_RATING, clamped
from starmill.operators.joins import look_up, materialize_for_broadcast
from starmill.operators.metrics import is_evaluable
from starmill.operators.quantiles import compute_exact_quantiles

SUMMARY_QUANTILES = {
    "min_value": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "max_value": 1.0,
}
QUARTILES = ["q1", "median", "q3"]

# The KDE grid extends this many bandwidths beyond the data range.
KDE_GRID_MARGIN = 2
# Beyond this many bandwidths the Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39


def five_number_summary(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact minimum, quartiles and maximum for each group."""
    values = _select_clamped_predictions(scored, by)
    return compute_exact_quantiles(
        values, [*by, "rating"], SUMMARY_QUANTILES, (MIN_RATING, MAX_RATING)
    )


def approximate_five_number_summary(
    scored: DataFrame, by: Sequence[str] = (), rank_error: float = 0.0005
) -> DataFrame:
    """Approximate the five-number summary in a single pass with bounded memory.

    A quartile's rank may be off by up to `rank_error` times the group's row count.
    """
    probabilities = [SUMMARY_QUANTILES[name] for name in QUARTILES]
    quartiles = percentile_approx("value", probabilities, math.ceil(1 / rank_error))
    return (
        _select_clamped_predictions(scored, by)
        .groupBy(*by, "rating")
        .agg(
            count("*").alias("n"),
            F.min("value").alias("min_value"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("value").alias("max_value"),
        )
    )


def compute_binned_density(
    scored: DataFrame, by: Sequence[str] = (), bins: int = 16
) -> DataFrame:
    """Compute row count and density per equal-width bin of the rating scale, keeping empty bins."""
    group_cols = [*by, "rating"]
    bin_width = (MAX_RATING - MIN_RATING) / bins
    bin_number = least(floor((col("value") - MIN_RATING) / bin_width) + 1, lit(bins))
    counts = (
        _select_clamped_predictions(scored, by)
        .groupBy(*group_cols, bin_number.alias("bin"))
        .count()
    )
    histograms = counts.groupBy(*group_cols).agg(
        map_from_entries(collect_list(struct("bin", "count"))).alias("counts"),
        F.sum("count").alias("total"),
    )
    n = coalesce(try_element_at("counts", col("bin")), lit(0))
    return histograms.withColumn("bin", explode_range(1, bins)).select(
        *group_cols,
        "bin",
        n.alias("n"),
        (n / bin_width / col("total")).alias("density"),
    )


def estimate_kernel_density(
    scored: DataFrame, by: Sequence[str] = (), n_points: int = 100
) -> DataFrame:
    """Compute a Gaussian KDE from all rows on an evenly spaced grid, using Scott's bandwidth.

    Duplicate values are pre-aggregated, and each distinct value contributes only to grid points
    within the kernel cutoff. Groups with zero variance are omitted.
    """
    group_cols = [*by, "rating"]
    values = _select_clamped_predictions(scored, by)
    grids = materialize_for_broadcast(_build_kde_grids(values, group_cols, n_points))
    start = col("start")
    step = col("step")
    bandwidth = col("bandwidth")
    x = start + (col("point_no") - 1) * step
    grid_position = (col("value") - start) / step + 1
    radius = KERNEL_CUTOFF * bandwidth / step
    points_in_radius = explode_range(
        greatest(floor(grid_position - radius), lit(1)).cast("int"),
        least(ceil(grid_position + radius), lit(n_points)).cast("int"),
    )
    distance = (x - col("value")) / bandwidth
    kernel_sums = (
        look_up(values.groupBy(*group_cols, "value").count(), grids, group_cols)
        .withColumn("point_no", points_in_radius)
        .groupBy(*group_cols, "point_no")
        .agg(F.sum(col("count") * exp(-0.5 * distance * distance)).alias("mass"))
    )
    density = coalesce("mass", lit(0.0)) / (
        col("n") * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        grids.withColumn("point_no", explode_range(1, n_points))
        .join(kernel_sums, [*group_cols, "point_no"], "left")
        .select(
            *group_cols, "point_no", x.alias("x"), "bandwidth", density.alias("density")
        )
    )


def _build_kde_grids(
    values: DataFrame, group_cols: list[str], n_points: int
) -> DataFrame:
    bandwidth = stddev_samp("value") * F.pow(count("*"), -0.2)
    value_range = F.max("value") - F.min("value")
    grids = values.groupBy(*group_cols).agg(
        count("*").alias("n"),
        bandwidth.alias("bandwidth"),
        (F.min("value") - KDE_GRID_MARGIN * bandwidth).alias("start"),
        ((value_range + 2 * KDE_GRID_MARGIN * bandwidth) / (n_points - 1)).alias(
            "step"
        ),
        (value_range > 0).alias("varies"),
    )
    return grids.filter(col("varies") & (col("bandwidth") > 0)).drop("varies")


def _select_clamped_predictions(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    return scored.filter(is_evaluable()).select(*by, "rating", clamped().alias("value"))
