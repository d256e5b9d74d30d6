"""Top-N recommendations from a fitted model. Scores are unclamped, and ties go to the lower id.

`seen` is any DataFrame of `customer_id` and `movie_id` pairs to exclude from recommendations.
Cold-start customers and movies (those unknown to the model) never appear in the output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from starmill.functions.vectors import dot, unit_vector
from starmill.model.factors import FactorModel
from starmill.operators.candidates import DEFAULT_TOP_N
from starmill.operators.joins import fits_broadcast, look_up
from starmill.operators.ordering import top_n_rows
from starmill.operators.selection import filter_listed_ratings, with_titles
from starmill.operators.vector_search import find_top_matches
from starmill.storage.scratch import materialize

DEFAULT_PROBE_FACTOR = 0.6
SMALL_SUBSET_FRACTION = 0.2


def recommend_to_customer(
    model: FactorModel, seen: DataFrame, customer_id: int, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top `n` unseen movies for one customer."""
    is_customer = col("customer_id") == customer_id
    history = seen.filter(is_customer).select("movie_id").distinct()
    unseen = model.movies.join(history, "movie_id", "anti")
    customer = model.customers.filter(is_customer).select("factors").first()
    if customer is None:
        scored = unseen.limit(0).withColumn("prediction", lit(None).cast("float"))
    else:
        score = dot("taste", "factors", model.settings.rank).cast("float")
        scored = unseen.withColumn("taste", lit(customer.factors)).withColumn(
            "prediction", score
        )
    top_movies = top_n_rows(scored, [desc("prediction"), "movie_id"], n)
    return top_movies.select("rank", "movie_id", "prediction")


def recommend_to_all(
    model: FactorModel, seen: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top `n` unseen movies for every customer."""
    return _rank_recommendations(
        model.customers.withColumn("wanted", lit(n)), model.movies, seen
    )


def recommend_to_subset(
    model: FactorModel, seen: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the top `wanted` movies per customer. `requests` must be unique on `customer_id`."""
    customers = materialize(
        model.customers.join(requests, "customer_id"), "chosen-customers"
    )
    ids = customers.select("customer_id")
    # The search ignores other customers' pairs, so filtering is only worth a shuffle if it removes
    # most rows.
    if (
        fits_broadcast(ids)
        or ids.count() < SMALL_SUBSET_FRACTION * model.customers.count()
    ):
        seen = look_up(seen, ids, "customer_id", "semi")
    return _rank_recommendations(customers, model.movies, seen)


def answer_requests(
    model: FactorModel, seen: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the top `n_wanted` movies for each request, defaulting to ten when it is null.

    Recommendations are computed once per customer and reused across their requests.
    """
    limit = coalesce("n_wanted", lit(DEFAULT_TOP_N)).alias("wanted")
    valid_requests = requests.select("request_id", "customer_id", limit).filter(
        "wanted > 0"
    )
    max_limits = valid_requests.groupBy("customer_id").agg(
        F.max("wanted").alias("wanted")
    )
    # One array per customer avoids join fan-out, and its length is bounded by the catalogue size.
    entries = sort_array(collect_list(struct("rank", "movie_id", "prediction")))
    by_customer = recommend_to_subset(model, seen, max_limits).groupBy("customer_id")
    recommendations = materialize(by_customer.agg(entries.alias("list")), "lists")
    return look_up(valid_requests, recommendations, "customer_id").select(
        "request_id",
        "customer_id",
        inline(F.slice("list", 1, least("wanted", size("list")))),
    )


def top_customers_per_movie(
    model: FactorModel, seen: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """For each movie, return the `n` highest-scoring customers who have not seen it."""
    seen_pairs = filter_listed_ratings(seen, model.movies)
    matches = find_top_matches(
        model.movies.selectExpr(
            "movie_id AS seeker", "factors AS vector", f"{n:d} AS wanted"
        ),
        model.customers.selectExpr("customer_id AS target", "factors AS vector"),
        seen_pairs.selectExpr("movie_id AS seeker", "customer_id AS target"),
    )
    return matches.toDF("movie_id", "rank", "customer_id", "prediction")


def find_similar_movies(model: FactorModel, n: int = DEFAULT_TOP_N) -> DataFrame:
    """For each movie, return the top `n` other movies by cosine similarity of their factors."""
    normalised = model.movies.withColumn(
        "vector", unit_vector("factors", model.settings.rank)
    )
    matches = find_top_matches(
        normalised.selectExpr("movie_id AS seeker", "vector", f"{n:d} AS wanted"),
        normalised.selectExpr("movie_id AS target", "vector"),
        normalised.selectExpr("movie_id AS seeker", "movie_id AS target"),
    )
    cosine = greatest(least(col("score").cast("double"), lit(1.0)), lit(-1.0))
    return matches.withColumn("score", cosine).toDF(
        "movie_id", "rank", "similar_movie_id", "similarity"
    )


def recommend_approximately(
    model: FactorModel,
    seen: DataFrame,
    n: int = DEFAULT_TOP_N,
    reach: float = DEFAULT_PROBE_FACTOR,
) -> DataFrame:
    """Return each customer's approximate top `n` by probing their best-matching movie clusters.

    Every movie remains eligible, and the result has as many rows as an exact search. `reach` is
    the probe factor; a value of 1 gives full recall.
    """
    return _rank_recommendations(
        model.customers.withColumn("wanted", lit(n)), model.movies, seen, reach
    )


def titled(recommendations: DataFrame, movies: DataFrame) -> DataFrame:
    """Add a `movie_title` column before `prediction`."""
    leading_columns = recommendations.drop("prediction").columns
    return with_titles(recommendations, movies).select(
        *leading_columns, "movie_title", "prediction"
    )


def _rank_recommendations(
    customers: DataFrame, movies: DataFrame, seen: DataFrame, reach: float | None = None
) -> DataFrame:
    matches = find_top_matches(
        customers.selectExpr("customer_id AS seeker", "factors AS vector", "wanted"),
        movies.selectExpr("movie_id AS target", "factors AS vector"),
        filter_listed_ratings(seen, movies).selectExpr(
            "customer_id AS seeker", "movie_id AS target"
        ),
        reach=reach,
    )
    return matches.toDF("customer_id", "rank", "movie_id", "prediction")
