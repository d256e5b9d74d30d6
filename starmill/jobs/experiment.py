"""Holdout experiment: persist a train/test split, then train and evaluate a model on it.

Writes `split`, `profiles`, `model` and `evaluation/*` under the output folder.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmill.functions.buckets import DEFAULT_SEED
from starmill.jobs.evaluate import evaluate
from starmill.model.factors import AlsSettings, FactorModel
from starmill.model.training import DEFAULT_SETTINGS, fit_model
from starmill.operators.quality import profile_split
from starmill.operators.selection import (
    RATING_COLUMNS,
    filter_usable_ratings,
    with_titles,
)
from starmill.operators.splitting import (
    TRAIN_FRACTION,
    split_by_holdout_flag,
    with_holdout_flag,
    with_random_flag,
)
from starmill.storage.published import PublishedTable

SPLIT_STRATEGIES = {"hash": with_holdout_flag, "random": with_random_flag}


@dataclass(frozen=True)
class Split:
    """Train/test split settings. 'hash' splits by (customer, movie) pair, 'random' by row."""

    kind: str = "hash"
    train_share: float = TRAIN_FRACTION
    seed: int = DEFAULT_SEED

    def flagged(self, ratings: DataFrame) -> DataFrame:
        """Add `is_train`. A random split depends on partitioning, so materialize it before use."""
        return SPLIT_STRATEGIES[self.kind](ratings, self.train_share, self.seed)


def run_experiment(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    split: Split,
    settings: AlsSettings = DEFAULT_SETTINGS,
) -> tuple[DataFrame, FactorModel]:
    """Publish all outputs, and return the usable ratings with `is_train` and the saved model."""
    spark = ratings.sparkSession
    usable_ratings = filter_usable_ratings(ratings, movies).select(*RATING_COLUMNS)
    flagged = PublishedTable(spark, f"{output}/split").replace(
        split.flagged(usable_ratings)
    )
    train, test = split_by_holdout_flag(flagged)
    PublishedTable(spark, f"{output}/profiles").replace(
        profile_split(with_titles(flagged, movies))
    )
    model = fit_model(train, settings).save(f"{output}/model")
    evaluate(model, test, f"{output}/evaluation")
    return flagged, model
