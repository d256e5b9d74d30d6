"""Evaluation metrics that compare predictions with actual ratings.

The input is any DataFrame with `rating` and `prediction` columns. `by` lists the grouping columns
that identify a scorer; without it, metrics are computed over the whole DataFrame.
"""

import math
from collections.abc import Sequence
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    element_at,
    greatest,
    inline,
    least,
    lit,
    log2,
    sqrt,
    struct,
    try_divide,
    when,
)

from starmill.functions.stars import (
    MIN_LIKED_RATING,
    ROUNDING_MODES,
    RATING_VALUES,
    is_finite,
    is_valid_rating,
    discretise_prediction,
    rmse,
    squared_error,
)
from starmill.operators.joins import look_up, materialize_for_broadcast
from starmill.operators.ordering import top_n_per_group
from starmill.operators.selection import PAIR_KEY

SUPPORT_BUCKETS = (1, 10, 100, 1000)
TIE_TOLERANCE = 1e-9


def is_evaluable() -> Column:
    """Return whether a row has a valid rating and a finite prediction. Never null."""
    return (is_valid_rating() & is_finite()).eqNullSafe(True)


def compute_rmse(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the RMSE of the unclamped predictions, with counts of evaluated and skipped rows."""
    evaluable = is_evaluable()
    return scored.groupBy(*by).agg(
        count_if(evaluable).alias("n"),
        count_if(~evaluable).alias("n_skipped"),
        sqrt(avg(when(evaluable, squared_error()))).alias("rmse"),
    )


def confusion(
    scored: DataFrame, by: Sequence[str] = (), rounding_mode: str = "truncate"
) -> DataFrame:
    """Compute the `actual` by `predicted` confusion matrix: all 25 cells, including empty ones."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            count_if((col("rating") == actual) & (col("star") == predicted)).alias("n"),
        )
        for actual, predicted in product(RATING_VALUES, RATING_VALUES)
    ]
    return _aggregate_and_unpivot(
        scored.withColumn("star", discretise_prediction(rule=rounding_mode)), by, cells
    )


def accuracy(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the fraction of predictions that match the actual rating under each rounding mode."""
    n = count_if(is_evaluable())
    correct_counts = {
        mode: count_if(discretise_prediction(rule=mode) == col("rating"))
        for mode in ROUNDING_MODES
    }
    results = [
        struct(
            lit(mode).alias("star_rule"),
            n.alias("n"),
            n_correct.alias("n_correct"),
            try_divide(n_correct, n).alias("accuracy"),
        )
        for mode, n_correct in correct_counts.items()
    ]
    return _aggregate_and_unpivot(scored, by, results)


def compute_rmse_by_support(
    scored: DataFrame, ratings: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute RMSE by customer and movie rating count, bucketed by powers of ten."""
    bucket = greatest(
        *(
            when(count("*") >= lower_bound, lower_bound)
            for lower_bound in SUPPORT_BUCKETS
        )
    )
    bucket_columns = {"customer_id": "customer_band", "movie_id": "movie_band"}
    rows = scored.filter(is_evaluable())
    for key, name in bucket_columns.items():
        rows = look_up(
            rows,
            materialize_for_broadcast(ratings.groupBy(key).agg(bucket.alias(name))),
            key,
            "left",
        )
    return (
        rows.fillna(0, list(bucket_columns.values()))
        .groupBy(*by, *bucket_columns.values())
        .agg(count("*").alias("n"), rmse().alias("rmse"))
    )


def compare_scorers_pairwise(scored: DataFrame) -> DataFrame:
    """Compare each pair of scorers on the ratings that both predicted.

    Predictions are deduplicated first, so each join key has at most one row per scorer.
    """
    join_keys = [*PAIR_KEY, "rating"]
    deduplicated = (
        scored.filter(is_evaluable())
        .dropna(subset=PAIR_KEY)
        .groupBy(*join_keys, "scorer")
        .agg(F.max("prediction").alias("prediction"))
    )
    scores_a, scores_b = (
        deduplicated.withColumnsRenamed(
            {"scorer": f"scorer_{side}", "prediction": f"prediction_{side}"}
        )
        for side in "ab"
    )
    error_a, error_b = (
        F.abs(col(f"prediction_{side}") - col("rating")) for side in "ab"
    )
    return (
        scores_a.join(scores_b, join_keys)
        .filter(col("scorer_a") < col("scorer_b"))
        .groupBy("scorer_a", "scorer_b")
        .agg(
            count("*").alias("n"),
            rmse("prediction_a").alias("rmse_a"),
            rmse("prediction_b").alias("rmse_b"),
            count_if(error_b - error_a > TIE_TOLERANCE).alias("wins_a"),
            count_if(error_a - error_b > TIE_TOLERANCE).alias("wins_b"),
        )
        .withColumn("ties", col("n") - col("wins_a") - col("wins_b"))
    )


def compute_ranking_metrics(
    scored: DataFrame, by: Sequence[str] = (), k: int = 10
) -> DataFrame:
    """Compute mean precision, recall and NDCG at `k` over customers who liked a scored movie."""
    customer_keys = [*by, "customer_id"]
    movie_scores = (
        scored.filter(is_evaluable())
        .filter(" AND ".join(f"`{name}` IS NOT NULL" for name in [*by, *PAIR_KEY]))
        .groupBy(*customer_keys, "movie_id")
        .agg(
            F.max("prediction").alias("prediction"),
            (F.max("rating") >= MIN_LIKED_RATING).alias("is_liked"),
        )
    )
    # Both uses of `movie_scores` need the same columns, so they share one scan and one shuffle.
    liked_counts = (
        movie_scores.filter("is_liked")
        .groupBy(*customer_keys)
        .agg(count("prediction").alias("n_liked"))
    )
    hits = (
        top_n_per_group(
            movie_scores, customer_keys, [desc("prediction"), "movie_id"], k
        )
        .filter("is_liked")
        .groupBy(*customer_keys)
        .agg(count("*").alias("n_hits"), F.sum(1 / log2(col("rank") + 1)).alias("gain"))
    )
    ideal_dcg_by_rank = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = element_at(ideal_dcg_by_rank, least("n_liked", lit(k)).cast("int"))
    return (
        liked_counts.join(hits, customer_keys, "left")
        .fillna(0, ["n_hits", "gain"])
        .groupBy(*by)
        .agg(
            count("*").alias("n_customers"),
            avg(col("n_hits") / k).alias(f"precision_at_{k}"),
            avg(col("n_hits") / col("n_liked")).alias(f"recall_at_{k}"),
            avg(col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
        )
    )


def _aggregate_and_unpivot(
    scored: DataFrame, by: Sequence[str], aggregates: list[Column]
) -> DataFrame:
    """Compute struct-valued aggregates in one pass and unpivot them into one row each."""
    results = scored.groupBy(*by).agg(array(*aggregates).alias("results"))
    return results.select(*by, inline("results"))
