"""Item-item movie similarity and the recommendations derived from it."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from starmill.functions.buckets import DEFAULT_SEED
from starmill.functions.stars import MIN_LIKED_RATING, is_finite
from starmill.operators.candidates import DEFAULT_TOP_N, histories
from starmill.operators.co_ratings import compute_co_rating_sums
from starmill.operators.joins import look_up, materialize_for_broadcast
from starmill.operators.ordering import SCORE_DECIMALS, order_by_score, top_n_per_group
from starmill.operators.selection import (
    PAIR_KEY,
    filter_listed_ratings,
    matrix_rows,
    filter_usable_ratings,
)
from starmill.operators.sizing import deduplicate_and_repartition
from starmill.storage.scratch import materialize

# A candidate is missed only if its estimate is this many standard deviations too low.
MARGIN_STDDEVS = 4
# Most explanations come from a movie's nearest neighbours, so search those before the full list.
NEIGHBOUR_SHORTLIST_SIZE = 128

_PEARSON_SUMS = {"a": (1, 0), "b": (0, 1), "aa": (2, 0), "bb": (0, 2), "ab": (1, 1)}


def find_correlated_movies(
    ratings: DataFrame, n: int = DEFAULT_TOP_N, min_common: int = 20
) -> DataFrame:
    """Find each movie's top `n` neighbours by positive Pearson correlation over common raters."""
    rating_matrix = _materialize_matrix_rows(
        _filter_by_min_support(ratings, min_common)
    )
    sums = compute_co_rating_sums(rating_matrix, _PEARSON_SUMS, min_common)
    correlation = try_divide(
        expr("n_common * ab - a * b"),
        expr("sqrt((n_common * aa - a * a) * (n_common * bb - b * b))"),
    )
    above_tolerance = col("similarity") >= 0.5 / 10**SCORE_DECIMALS
    pairs = sums.select(
        "movie_a", "movie_b", "n_common", correlation.alias("similarity")
    )
    return _get_top_neighbours(pairs.filter(above_tolerance), n)


def find_co_liked_movies(
    ratings: DataFrame, n: int = 20, min_common: int = 5
) -> DataFrame:
    """Find each movie's top `n` neighbours by cosine similarity of customer likes."""
    return _get_top_neighbours(
        compute_co_liked_pairs(ratings, min_common).drop("n_common"), n
    )


def compute_co_liked_pairs(ratings: DataFrame, min_common: int = 5) -> DataFrame:
    """Compute `n_common` and cosine `similarity` of likes for pairs with `movie_a < movie_b`."""
    like_matrix = _materialize_matrix_rows(
        _filter_by_min_support(
            ratings.filter(col("rating") >= MIN_LIKED_RATING), min_common
        )
    )
    liked_movies = like_matrix.select(explode("movies").alias("movie_id"))
    like_counts = materialize_for_broadcast(
        liked_movies.groupBy("movie_id").agg(count("*").cast("double").alias("likers"))
    )
    pairs = _join_movie_columns(
        compute_co_rating_sums(like_matrix, {}, min_common), like_counts
    )
    similarity = expr("n_common / sqrt(likers_a * likers_b)").alias("similarity")
    return pairs.select("movie_a", "movie_b", "n_common", similarity)


def recommend_from_neighbours(
    ratings: DataFrame, movies: DataFrame, customers: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend unrated movies, scored by summed similarity to each customer's liked movies."""
    usable_ratings = filter_usable_ratings(ratings, movies)
    neighbours = materialize(find_co_liked_movies(usable_ratings), "neighbours")
    liked_movies = histories(
        usable_ratings.filter(col("rating") >= MIN_LIKED_RATING), customers
    )
    scores = (
        look_up(liked_movies, neighbours, "movie_id")
        .groupBy("customer_id", col("similar_movie_id").alias("movie_id"))
        .agg(F.sum("similarity").alias("score"))
        .join(histories(ratings, customers), PAIR_KEY, "anti")
    )
    ranked = top_n_per_group(
        scores, ["customer_id"], order_by_score("score", "movie_id"), n
    )
    return ranked.select("customer_id", "rank", "movie_id", "score")


def explain_scores(
    scores: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Explain each scored, unrated movie with the most similar movie that the customer liked.

    The explanation is the first liked movie in the neighbour list, sorted by descending
    similarity. Likes and neighbours are joined as arrays bounded by the catalogue size, so each
    scored pair stays one row regardless of history length. The explanation is null if no liked
    movie has enough likers in common with the scored movie.
    """
    usable_ratings = filter_usable_ratings(ratings, movies)
    scored = filter_listed_ratings(
        scores.filter(is_finite()).select(*PAIR_KEY).dropna(), movies
    ).distinct()
    rated = deduplicate_and_repartition(ratings.select(*PAIR_KEY).dropna(), *PAIR_KEY)
    unrated = materialize(scored.join(rated, PAIR_KEY, "anti"), "unseen")
    likes = usable_ratings.filter(col("rating") >= MIN_LIKED_RATING).groupBy(
        "customer_id"
    )
    likes = materialize_for_broadcast(likes.agg(collect_set("movie_id").alias("liked")))
    movie_pairs = materialize(compute_co_liked_pairs(usable_ratings), "pairs")
    neighbours = materialize(_collect_neighbours(movie_pairs), "matches")
    key_counts = unrated.groupBy("movie_id").count()
    candidates = look_up(
        look_up(unrated, likes, "customer_id"), neighbours, "movie_id", sizes=key_counts
    )
    search_lists = F.slice("matches", 1, NEIGHBOUR_SHORTLIST_SIZE), col("matches")
    first_liked = coalesce(
        *(get(array_intersect(movie_ids, "liked"), 0) for movie_ids in search_lists)
    )
    best_matches = materialize(
        candidates.select(*PAIR_KEY, first_liked.alias("because_movie_id")), "chosen"
    )
    movie_cols = ("movie_id", "because_movie_id")
    join_keys = {"movie_a": least(*movie_cols), "movie_b": greatest(*movie_cols)}
    explanations = look_up(
        best_matches.dropna().withColumns(join_keys), movie_pairs, list(join_keys)
    )
    titles = movies.selectExpr(
        "movie_id AS because_movie_id", "movie_title AS because_title"
    )
    titled_explanations = look_up(
        materialize(explanations, "reasons"), titles, "because_movie_id"
    )
    explained = unrated.join(titled_explanations, PAIR_KEY, "left")
    return explained.select(*PAIR_KEY, *titles.columns, "n_common", "similarity")


def estimate_similar_pairs(
    ratings: DataFrame,
    threshold: float = 0.25,
    min_raters: int = 20,
    margin: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return movie pairs whose rating vectors have a cosine `similarity` of at least `threshold`.

    Sampling only selects candidate movies; their similarities are then computed from all their
    ratings. Each entry of a unit vector is sampled with probability `min(1, oversampling * value)`
    and weighted by the inverse of that probability (based on Zadeh and Carlsson, "Dimension
    Independent Matrix Square using MapReduce", 2013). The estimate of a cosine c then has a
    variance below (c + 1/2) / oversampling ** 2, regardless of the ratings. `oversampling` is
    chosen so that a pair `margin` above the threshold is found with very high probability.
    """
    oversampling = MARGIN_STDDEVS * math.sqrt(threshold + margin + 0.5) / (2 * margin)
    entries = (
        _filter_by_min_support(ratings, min_raters)
        .groupBy(*PAIR_KEY)
        .agg(F.max("rating").alias("rating"))
    )
    entries = materialize(entries, "cells")
    norms = entries.groupBy("movie_id").agg(
        count("*").alias("raters"), expr("sqrt(sum(rating * rating))").alias("norm")
    )
    norms = materialize(norms.filter(col("raters") >= min_raters), "movie-norms")
    normalized = look_up(entries, norms, "movie_id").withColumn(
        "rating", col("rating") / col("norm")
    )

    def compute_cosines(vectors: DataFrame, min_similarity: float) -> DataFrame:
        sums = compute_co_rating_sums(
            _materialize_matrix_rows(vectors), {"cosine": (1, 1)}
        )
        similarity = least("cosine", lit(1.0)).alias("similarity")
        return sums.filter(col("cosine") >= min_similarity).select(
            "movie_a", "movie_b", similarity
        )

    uniform_draw = xxhash64(*PAIR_KEY, lit(seed)) / 2.0**64 + 0.5
    sample = normalized.filter(uniform_draw < oversampling * col("rating"))
    weighted_sample = sample.withColumn(
        "rating", greatest("rating", lit(1 / oversampling))
    )
    movie_id = explode(array("movie_a", "movie_b")).alias("movie_id")
    candidates = (
        compute_cosines(weighted_sample, threshold - margin).select(movie_id).distinct()
    )
    return compute_cosines(
        filter_listed_ratings(normalized, materialize(candidates, "nominated")),
        threshold,
    )


def _filter_by_min_support(ratings: DataFrame, min_support: int) -> DataFrame:
    """Drop movies with fewer than `min_support` rows, which cannot have that many common raters."""
    counts = ratings.groupBy("movie_id").count()
    return filter_listed_ratings(
        ratings, materialize_for_broadcast(counts.filter(col("count") >= min_support))
    )


def _materialize_matrix_rows(ratings: DataFrame) -> DataFrame:
    return materialize(matrix_rows(ratings), "matrix-rows")


def _join_movie_columns(pairs: DataFrame, movie_stats: DataFrame) -> DataFrame:
    """Add the columns of `movie_stats` for both movies of a pair, suffixed `_a` and `_b`."""
    for side in "ab":
        renames = {name: f"{name}_{side}" for name in movie_stats.columns}
        renames["movie_id"] = f"movie_{side}"
        pairs = look_up(pairs, movie_stats.withColumnsRenamed(renames), f"movie_{side}")
    return pairs


def _symmetrize_pairs(pairs: DataFrame, *metric_cols: str) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, movie_a, movie_b, movie_b, movie_a) AS (movie_id, similar_movie_id)",
        *metric_cols,
    )


def _collect_neighbours(pairs: DataFrame) -> DataFrame:
    """Collect unordered pairs into a `matches` array per movie, sorted as in `order_by_score`."""
    distances = pairs.withColumn("distance", -F.round("similarity", SCORE_DECIMALS))
    sorted_neighbours = sort_array(collect_list(struct("distance", "similar_movie_id")))
    by_movie = _symmetrize_pairs(distances, "distance").groupBy("movie_id")
    return by_movie.agg(sorted_neighbours["similar_movie_id"].alias("matches"))


def _get_top_neighbours(pairs: DataFrame, n: int) -> DataFrame:
    """Return each movie's `n` most similar movies from unordered pairs."""
    metric_cols = pairs.drop("movie_a", "movie_b").columns
    directed_pairs = _symmetrize_pairs(pairs, *metric_cols)
    ranked = top_n_per_group(
        directed_pairs,
        ["movie_id"],
        order_by_score("similarity", "similar_movie_id"),
        n,
    )
    return ranked.select("movie_id", "rank", "similar_movie_id", *metric_cols)
