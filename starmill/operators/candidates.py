"""Customer rating histories, unseen candidates, and top-N lists that need no fitted model."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    bit_count,
    bit_get,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
    zeroifnull,
)

from starmill.functions.buckets import explode_range, hash_bucket
from starmill.functions.stars import is_finite
from starmill.operators.joins import (
    repartition_for_fan_out,
    fits_broadcast,
    look_up,
    materialize_for_broadcast,
)
from starmill.operators.ordering import (
    Order,
    order_by_score,
    top_n_per_group,
    with_row_index,
)
from starmill.operators.selection import PAIR_KEY, filter_usable_ratings, with_titles
from starmill.operators.sizing import deduplicate_and_repartition
from starmill.storage.scratch import materialize

DEFAULT_TOP_N = 10
MOVIES_PER_BLOCK = 1024
MAX_BITMASK_RANK = 63


def get_requesting_customers(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null customer IDs in `requests`."""
    return requests.select("customer_id").dropna().distinct()


def histories(ratings: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the rating rows per customer and movie for the given customers."""
    customer_ratings = look_up(
        ratings,
        materialize_for_broadcast(customers.select("customer_id")),
        "customer_id",
        "semi",
    )
    return customer_ratings.groupBy(*PAIR_KEY).agg(count("*").alias("n"))


def get_rated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the catalogue rows of the movies that appear in `ratings`."""
    return movies.join(ratings.select("movie_id").distinct(), "movie_id", "semi")


def generate_unseen_pairs(
    candidates: DataFrame, ratings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Pair each customer with every candidate movie that is not in their rating history.

    The output is far larger than the inputs, so it is generated last and never shuffled: movies
    are grouped into blocks, and a customer's history is removed from a block before exploding it.
    """
    candidates = materialize(candidates.select("movie_id"), "offered")
    n_blocks = max(1, math.ceil(candidates.count() / MOVIES_PER_BLOCK))
    block = hash_bucket(n_blocks, "movie_id").alias("block")
    movie_blocks = candidates.groupBy(block).agg(
        collect_list("movie_id").alias("offered")
    )
    seen = (
        look_up(histories(ratings, customers), candidates, "movie_id", "semi")
        .groupBy("customer_id", block)
        .agg(collect_list("movie_id").alias("seen"))
    )
    customer_blocks = customers.select(
        "customer_id", explode_range(0, n_blocks - 1).alias("block")
    )
    customer_blocks = repartition_for_fan_out(
        customer_blocks, *customer_blocks.columns
    ).join(seen, customer_blocks.columns, "left")
    unseen = array_except("offered", coalesce("seen", array()))
    return look_up(customer_blocks, movie_blocks, "block").select(
        "customer_id", explode(unseen).alias("movie_id")
    )


def get_top_unseen_movies(
    candidates: DataFrame,
    order: Order,
    ratings: DataFrame,
    customers: DataFrame,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return each customer's top `n` unseen movies from a global ranking of `candidates`.

    If a customer has seen `s` of the candidates, their results lie within the top `n + s`, so
    the cost scales with the length of the histories rather than the number of candidates.
    """
    ranked = with_row_index(candidates, order, "place")
    seen_ranks = coalesce("seen", array())
    unseen_ranks = F.slice(
        array_except(sequence(lit(1), size(seen_ranks) + n), seen_ranks), 1, n
    )
    recommendations = _collect_seen_ranks(
        ranked.select("movie_id", "place"), ratings, customers, n
    ).select("customer_id", posexplode(unseen_ranks).alias("index", "place"))
    return look_up(recommendations, ranked, "place").select(
        "customer_id", (col("index") + 1).alias("rank"), *candidates.columns
    )


def get_best_rated_unseen(
    ratings: DataFrame,
    movies: DataFrame,
    customers: DataFrame,
    n: int = DEFAULT_TOP_N,
    min_ratings: int = 20,
) -> DataFrame:
    """Return each customer's best-rated unseen movies. Also works for cold-start customers."""
    mean_ratings = (
        filter_usable_ratings(ratings, movies)
        .groupBy("movie_id")
        .agg(avg("rating").alias("mean"), count("*").alias("n"))
        .filter(col("n") >= min_ratings)
    )
    candidates = materialize(mean_ratings.join(movies, "movie_id"), "chart")
    candidates = candidates.select("movie_id", "movie_title", "mean")
    return get_top_unseen_movies(
        candidates, order_by_score("mean", "movie_id"), ratings, customers, n
    )


def get_top_scores(scores: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the `n` movies with the highest finite prediction per scorer and customer."""
    return _rank_scores(_deduplicate_scores(scores), n)


def get_top_unseen_scores(
    scores: DataFrame, ratings: DataFrame, movies: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Like `get_top_scores`, with titles, limited to rated movies the customer has not seen."""
    rated_movies = materialize_for_broadcast(
        get_rated_movies(ratings, movies).select("movie_id")
    )
    candidates = _deduplicate_scores(look_up(scores, rated_movies, "movie_id", "semi"))
    unseen = candidates.join(
        deduplicate_and_repartition(ratings.select(*PAIR_KEY).dropna(), *PAIR_KEY),
        PAIR_KEY,
        "anti",
    )
    return with_titles(_rank_scores(unseen, n), movies).select(
        "scorer", "customer_id", "rank", "movie_id", "movie_title", "prediction"
    )


def _collect_seen_ranks(
    movie_ranks: DataFrame, ratings: DataFrame, customers: DataFrame, n: int
) -> DataFrame:
    """Collect the ranks each customer has `seen`, at least up to their `n`-th unseen rank.

    The top ranks are aggregated into a bitmask. Full histories are collected only for customers
    with fewer than `n` unseen ranks in that bitmask.
    """
    customers = materialize_for_broadcast(customers.select("customer_id"))
    if fits_broadcast(customers):
        ratings = look_up(ratings, customers, "customer_id", "semi")
    top_movie_ratings = look_up(
        ratings, movie_ranks.filter(col("place") <= MAX_BITMASK_RANK), "movie_id"
    )
    bitmasks = top_movie_ratings.groupBy("customer_id").agg(
        expr("bit_or(shiftleft(1L, int(place))) AS bits")
    )
    customer_masks = customers.join(bitmasks, "customer_id", "left").withColumn(
        "bits", zeroifnull("bits")
    )
    customer_masks = materialize(customer_masks, "top-places")
    n_needed = bit_count("bits").cast("bigint") + n
    seen_ranks = F.filter(
        sequence(lit(1), n_needed), lambda rank: bit_get("bits", rank) == 1
    )
    bitmask_ranks = customer_masks.filter(n_needed <= MAX_BITMASK_RANK).select(
        "customer_id", seen_ranks.alias("seen")
    )
    fallback_customers = customer_masks.filter(n_needed > MAX_BITMASK_RANK).select(
        "customer_id"
    )
    seen = look_up(histories(ratings, fallback_customers), movie_ranks, "movie_id")
    history_ranks = seen.groupBy("customer_id").agg(collect_list("place").alias("seen"))
    return bitmask_ranks.unionByName(
        fallback_customers.join(history_ranks, "customer_id", "left")
    )


def _deduplicate_scores(scores: DataFrame) -> DataFrame:
    finite_scores = scores.filter(is_finite()).dropna(subset=PAIR_KEY)
    return finite_scores.groupBy("scorer", *PAIR_KEY).agg(
        F.max("prediction").alias("prediction")
    )


def _rank_scores(scores: DataFrame, n: int) -> DataFrame:
    ranked = top_n_per_group(
        scores, ["scorer", "customer_id"], [desc("prediction"), "movie_id"], n
    )
    return ranked.select("scorer", "customer_id", "rank", "movie_id", "prediction")
