"""Publish models and their recommendations for downstream jobs."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_date

from starmill.model.factors import AlsSettings, FactorModel
from starmill.model.recommending import recommend_to_all, titled
from starmill.model.training import DEFAULT_SETTINGS, fit_model
from starmill.model.validation import score_model
from starmill.operators.candidates import DEFAULT_TOP_N
from starmill.operators.selection import (
    PAIR_KEY,
    deduplicate_events,
    filter_usable_ratings,
)
from starmill.session import map_concurrently
from starmill.sources.tables import create_local_dataframe
from starmill.storage.published import PublishedTable
from starmill.storage.scratch import materialize


def publish_recommendations(
    model: FactorModel,
    seen: DataFrame,
    movies: DataFrame,
    output: str,
    n: int = DEFAULT_TOP_N,
    recommend_fn: Callable[[FactorModel, DataFrame, int], DataFrame] = recommend_to_all,
) -> DataFrame:
    """Save the model to `<output>/model` and publish its recommendations.

    The recommendations include movie titles and overwrite `<output>/lists`.
    """
    top_movies = recommend_fn(model.save(f"{output}/model"), seen, n)
    return PublishedTable(seen.sparkSession, f"{output}/lists").replace(
        titled(top_movies, movies)
    )


def retrain_and_publish(
    ratings: DataFrame,
    movies: DataFrame,
    feed: DataFrame,
    cutoff: date,
    output: str,
    settings: AlsSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrain with events received before `cutoff` and publish the model with the lower RMSE.

    The baseline is trained on `ratings` only. Both models are saved under `<output>/candidates`
    and evaluated on the same later events. The better one is published atomically as the next
    version of `<output>/serving`, so readers never see a partial model. Returns the comparison.
    """
    spark = ratings.sparkSession
    columns = [*PAIR_KEY, "rating"]
    events = deduplicate_events(filter_usable_ratings(feed, movies))
    is_train = to_date("received_at") < lit(cutoff.isoformat()).cast("date")
    history = filter_usable_ratings(ratings, movies).select(columns)
    train_events = materialize(events.filter(is_train).select(columns), "early-events")
    training_sets = {"current": history, "retrained": history.union(train_events)}

    def train_candidate(name: str) -> FactorModel:
        return fit_model(training_sets[name], settings).save(
            f"{output}/candidates/{name}"
        )

    models = map_concurrently(spark, train_candidate, training_sets)
    test = materialize(
        models[0].predict(events.filter(~is_train)).select(columns), "later-events"
    )
    baseline, retrained = map_concurrently(
        spark, lambda model: score_model(model, test), models
    )
    best = (
        retrained if baseline.n_scored and retrained.rmse < baseline.rmse else baseline
    )
    best.model.save(f"{output}/serving")
    return create_local_dataframe(
        spark,
        [
            (name, score.n_train, score.n_scored, score.rmse, score is best)
            for name, score in zip(training_sets, (baseline, retrained))
        ],
        "model string, n_train bigint, n_scored bigint, rmse double, published boolean",
    )
