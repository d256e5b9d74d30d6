"""Rating history, candidate, similarity and recommendation queries that need no trained model."""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators import candidates, similar_movies
from starmill.operators.selection import filter_listed_ratings
from starmill.operators.similar_customers import find_near_duplicate_customers
from starmill.plans.inputs import (
    REQUESTERS_CTE,
    TITLED_CTE,
    USABLE_CTE,
    read_requesters,
    read_usable_ratings,
)
from starmill.sources.tables import read_table, read_tables


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue movies already rated by each customer requesting recommendations."""
    catalogue_ratings = filter_listed_ratings(
        *read_tables(spark, data_dir, "ratings", "movies")
    )
    return candidates.histories(catalogue_ratings, read_requesters(spark, data_dir))


CUSTOMER_HISTORY_SQL = f"""
WITH {TITLED_CTE}, {REQUESTERS_CTE}
SELECT customer_id, movie_id, count(*) AS n
FROM titled JOIN requesters USING (customer_id) GROUP BY ALL"""


def rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all recommendation candidates: catalogue movies with at least one rating."""
    return candidates.get_rated_movies(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


RATED_MOVIES_SQL = "SELECT * FROM movies SEMI JOIN ratings USING (movie_id)"


def unseen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate movies that each requesting customer has not rated."""
    ratings = read_table(spark, data_dir, "ratings")
    customers = read_requesters(spark, data_dir)
    return candidates.generate_unseen_pairs(
        rated_movies(spark, data_dir), ratings, customers
    )


UNSEEN_MOVIES_SQL = f"""
WITH {REQUESTERS_CTE}
SELECT customer_id, unnest((SELECT list(movie_id) FROM ({RATED_MOVIES_SQL}))) AS movie_id
FROM requesters
EXCEPT SELECT customer_id, movie_id FROM ratings"""


def top_n_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring movies per scorer and customer."""
    return candidates.get_top_scores(read_table(spark, data_dir, "score_log"))


TOP_SCORES_SQL = """
SELECT scorer, customer_id,
    row_number() OVER (PARTITION BY scorer, customer_id
        ORDER BY max(prediction) DESC, movie_id)::INT AS rank,
    movie_id, max(prediction) AS prediction
FROM score_log WHERE customer_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(prediction)
GROUP BY scorer, customer_id, movie_id QUALIFY rank <= 10"""


def recommend_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten unseen movies by stored score per scorer and customer, with titles."""
    tables = read_tables(spark, data_dir, "score_log", "ratings", "movies")
    return candidates.get_top_unseen_scores(*tables)


TOP_UNSEEN_SCORES_SQL = f"""
SELECT scorer, customer_id,
    row_number() OVER (PARTITION BY scorer, customer_id
        ORDER BY max(prediction) DESC, movie_id)::INT AS rank,
    movie_id, movie_title, max(prediction) AS prediction
FROM score_log JOIN ({RATED_MOVIES_SQL}) USING (movie_id)
ANTI JOIN ratings USING (customer_id, movie_id)
WHERE customer_id IS NOT NULL AND isfinite(prediction)
GROUP BY scorer, customer_id, movie_id, movie_title QUALIFY rank <= 10"""


def recommend_best_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top-rated unseen movies to each requester, including cold-start customers."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return candidates.get_best_rated_unseen(
        ratings, movies, read_requesters(spark, data_dir)
    )


BEST_RATED_UNSEEN_SQL = f"""
WITH {USABLE_CTE},
means AS (
    SELECT movie_id, movie_title, avg(rating) AS mean
    FROM usable GROUP BY ALL HAVING count(*) >= 20)
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id
        ORDER BY round(mean, 9) DESC, movie_id)::INT AS rank,
    movie_id, movie_title, mean
FROM ({UNSEEN_MOVIES_SQL}) JOIN means USING (movie_id) QUALIFY rank <= 10"""


def similar_movies_by_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten most similar movies by Pearson correlation of ratings."""
    return similar_movies.find_correlated_movies(read_usable_ratings(spark, data_dir))


CORRELATED_MOVIES_SQL = f"""
WITH {USABLE_CTE},
cells AS (SELECT customer_id, movie_id, max(rating) AS rating FROM usable GROUP BY ALL),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS n_common,
        corr(a.rating, b.rating) AS similarity
    FROM cells a JOIN cells b ON a.customer_id = b.customer_id AND a.movie_id <> b.movie_id
    GROUP BY ALL)
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id
        ORDER BY round(similarity, 9) DESC, similar_movie_id)::INT AS rank,
    similar_movie_id, n_common, similarity
FROM pairs WHERE n_common >= 20 AND isfinite(similarity) AND round(similarity, 9) > 0
QUALIFY rank <= 10"""


def recommend_from_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies to each requesting customer using item-based collaborative filtering."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    customers = read_requesters(spark, data_dir)
    return similar_movies.recommend_from_neighbours(ratings, movies, customers)


NEIGHBOUR_RECOMMENDATIONS_SQL = f"""
WITH {USABLE_CTE}, {REQUESTERS_CTE},
likes AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS likers
    FROM (SELECT DISTINCT customer_id, movie_id FROM usable WHERE rating >= 4)),
neighbours AS (
    SELECT a.movie_id AS liked, b.movie_id, count(*) / sqrt(a.likers * b.likers) AS similarity
    FROM likes a JOIN likes b ON a.customer_id = b.customer_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.likers, b.likers HAVING count(*) >= 5
    QUALIFY row_number() OVER (PARTITION BY liked
        ORDER BY round(similarity, 9) DESC, b.movie_id) <= 20),
scores AS (
    SELECT customer_id, n.movie_id, sum(similarity) AS score
    FROM likes l JOIN requesters USING (customer_id) JOIN neighbours n ON n.liked = l.movie_id
    GROUP BY ALL)
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id
        ORDER BY round(score, 9) DESC, movie_id)::INT AS rank,
    movie_id, score
FROM scores ANTI JOIN ratings USING (customer_id, movie_id) QUALIFY rank <= 10"""


def approx_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs with estimated cosine similarity >= 0.25 and at least 20 raters each."""
    return similar_movies.estimate_similar_pairs(read_usable_ratings(spark, data_dir))


def approx_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer pairs with Jaccard similarity >= 0.7 and at least 20 rated movies each."""
    return find_near_duplicate_customers(read_usable_ratings(spark, data_dir))


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unseen movie scored for a customer, return the most similar movie they liked."""
    tables = read_tables(spark, data_dir, "score_log", "ratings", "movies")
    return similar_movies.explain_scores(*tables)


RECOMMENDATION_REASONS_SQL = f"""
WITH {USABLE_CTE},
likes AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS likers
    FROM (SELECT DISTINCT customer_id, movie_id, movie_title FROM usable WHERE rating >= 4)),
pairs AS (
    SELECT a.movie_id, b.movie_id AS liked, count(*) AS n_common,
        count(*) / sqrt(a.likers * b.likers) AS similarity
    FROM likes a JOIN likes b ON a.customer_id = b.customer_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.likers, b.likers HAVING count(*) >= 5),
unseen AS (
    SELECT DISTINCT customer_id, movie_id
    FROM score_log SEMI JOIN movies USING (movie_id) ANTI JOIN ratings USING (customer_id, movie_id)
    WHERE customer_id IS NOT NULL AND isfinite(prediction)),
reasons AS (
    SELECT u.*, liked AS because_movie_id, movie_title AS because_title, n_common, similarity
    FROM unseen u JOIN likes l USING (customer_id)
        JOIN pairs p ON p.movie_id = u.movie_id AND liked = l.movie_id
    QUALIFY row_number() OVER (PARTITION BY u.customer_id, u.movie_id
        ORDER BY round(similarity, 9) DESC, liked) = 1)
SELECT * FROM unseen LEFT JOIN reasons USING (customer_id, movie_id)"""
