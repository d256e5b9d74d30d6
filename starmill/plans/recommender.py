"""Training, evaluation and inference for the matrix-factorisation recommender."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmill.jobs import publishing
from starmill.jobs.evaluate import evaluate, build_evaluation_summary
from starmill.jobs.experiment import Split, run_experiment
from starmill.model import recommending, validation
from starmill.model.factors import FactorModel
from starmill.model.segments import cluster_customers
from starmill.model.training import fit_model
from starmill.model.updating import fold_in_customers
from starmill.operators.selection import (
    PAIR_KEY,
    deduplicate_events,
    filter_usable_ratings,
)
from starmill.operators.splitting import train_validation_split
from starmill.plans.inputs import EXAMPLE_CUSTOMER_ID, read_split, read_usable_ratings
from starmill.sources.tables import read_table, read_tables
from starmill.storage.scratch import new_scratch_path

RETRAINING_CUTOFF = date(2006, 3, 1)


def _fit_holdout_model(spark: SparkSession, data_dir: str) -> FactorModel:
    train, _ = read_split(spark, data_dir)
    return fit_model(train)


def train_als_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training rows of all shards, save the model and return its reloaded factors."""
    return (
        _fit_holdout_model(spark, data_dir)
        .save(new_scratch_path(spark, "model"))
        .vectors()
    )


def predict_holdout_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout ratings with their predictions, excluding cold-start rows."""
    train, test = read_split(spark, data_dir)
    return fit_model(train).predict(test.select(*PAIR_KEY, "rating"))


def evaluate_als_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the holdout evaluation, and return its confusion matrix, RMSE and accuracy."""
    train, test = read_split(spark, data_dir)
    return build_evaluation_summary(
        evaluate(fit_model(train), test, new_scratch_path(spark, "evaluation")), test
    )


def compare_shard_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout errors of per-shard models and a model trained on all shards."""
    return validation.compare_shards(*read_split(spark, data_dir))


def tune_als_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune rank and regularisation on a validation set, and save the best model."""
    best_model, report = validation.tune(
        *train_validation_split(read_usable_ratings(spark, data_dir))
    )
    best_model.save(new_scratch_path(spark, "model"))
    return report


def als_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training loss and holdout error after 1, 2, 5, 10 and 20 iterations."""
    return validation.convergence(*read_split(spark, data_dir))


def evaluate_als_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with a popularity baseline on holdout hits and catalogue coverage."""
    train, test = read_split(spark, data_dir)
    return validation.compare_with_popularity(fit_model(train), train, test)


def recommend_for_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unrated movies for the example customer."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    model = _fit_holdout_model(spark, data_dir)
    recommendations = recommending.recommend_to_customer(
        model, ratings, EXAMPLE_CUSTOMER_ID
    )
    return recommending.titled(recommendations, movies).orderBy("rank")


def recommend_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested number of recommendations for each request's customer."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    requests = read_table(spark, data_dir, "recommendation_requests")
    recommendations = recommending.answer_requests(
        _fit_holdout_model(spark, data_dir), ratings, requests
    )
    return recommending.titled(recommendations, movies)


def recommend_for_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top 10 unrated movies for every customer, along with the model."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    model = _fit_holdout_model(spark, data_dir)
    return publishing.publish_recommendations(
        model, ratings, movies, new_scratch_path(spark, "lists")
    )


def approx_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each customer's top movies from a saved model, scoring only a candidate set."""
    model = fit_model(read_usable_ratings(spark, data_dir)).save(
        new_scratch_path(spark, "model")
    )
    return recommending.recommend_approximately(
        model, read_table(spark, data_dir, "ratings")
    )


def audience_for_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, return the 10 highest-scoring customers who have not rated it."""
    ratings = read_table(spark, data_dir, "ratings")
    return recommending.top_customers_per_movie(
        _fit_holdout_model(spark, data_dir), ratings
    )


def similar_movies_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's 10 nearest neighbours in the latent factor space."""
    return recommending.find_similar_movies(_fit_holdout_model(spark, data_dir))


def customer_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into eight segments and return each customer's factors and segment."""
    return cluster_customers(_fit_holdout_model(spark, data_dir))


def fold_in_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors for the feed's new customers without retraining, and save the model."""
    events = deduplicate_events(
        filter_usable_ratings(*read_tables(spark, data_dir, "rating_feed", "movies"))
    )
    updated_model, new_customers = fold_in_customers(
        fit_model(read_usable_ratings(spark, data_dir)), events
    )
    updated_model.save(new_scratch_path(spark, "model"))
    return new_customers


def retrain_and_publish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with the feed's first two months, test on the rest and publish the better model."""
    tables = read_tables(spark, data_dir, "ratings", "movies", "rating_feed")
    output_path = new_scratch_path(spark, "models")
    return publishing.retrain_and_publish(*tables, RETRAINING_CUTOFF, output_path)


def random_holdout_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split at random, train, publish the evaluation, and return every row with its prediction."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    output_path = new_scratch_path(spark, "experiment")
    flagged, model = run_experiment(ratings, movies, output_path, Split("random"))
    return model.predict(flagged, keep_cold=True)
