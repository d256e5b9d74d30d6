"""Blend predictions from multiple scorers using ridge regression on a training split."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_prepend,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from starmill.functions.stars import clamped, is_finite, is_valid_rating, rmse
from starmill.operators.selection import PAIR_KEY
from starmill.operators.splitting import train_test_split
from starmill.sources.tables import create_local_dataframe
from starmill.storage.scratch import materialize


@dataclass(frozen=True)
class Blend:
    """A fitted linear blend of scorers.

    `pairs` holds each customer-movie pair's actual `rating`, if known, and its feature vector
    `inputs`: a constant 1 for the intercept, followed by one feature per scorer.
    """

    scorers: list[str]
    weights: list[float]
    pairs: DataFrame

    @classmethod
    def fit(cls, scores: DataFrame, penalty: float = 1.0) -> "Blend":
        """Fit the weights, collecting only scorer names and normal equations to the driver."""
        valid_scores = scores.filter(is_finite()).dropna(subset=PAIR_KEY)
        scorers = sorted(
            name for (name,) in valid_scores.select("scorer").distinct().collect()
        )
        pairs = materialize(
            _build_blend_features(valid_scores, scorers), "blend-inputs"
        )
        train, _ = train_test_split(pairs.dropna(subset="rating"))
        features_with_label = array_append("inputs", col("rating").cast("double"))
        sums = (
            train.select(features_with_label.alias("row"), posexplode("inputs"))
            .groupBy("pos")
            .agg(*(F.sum(col("col") * col("row")[j]) for j in range(len(scorers) + 2)))
        )
        equations = np.zeros((len(scorers) + 1, len(scorers) + 2))
        for position, *row in sums.collect():
            equations[position] = row
        regularised_gram = equations[:, :-1] + penalty * np.eye(len(equations))
        return cls(
            scorers, np.linalg.solve(regularised_gram, equations[:, -1]).tolist(), pairs
        )

    def scores(self, name: str = "blend") -> DataFrame:
        """Return the unclamped blended prediction for each pair, in the score log schema."""
        columns = ("movie_id", "customer_id", "rating", "prediction")
        return self._blended().select(*columns, lit(name).alias("scorer"))

    def report(self) -> DataFrame:
        """Return each scorer's weight and test RMSE, plus the blend's intercept and test RMSE."""
        train, test = train_test_split(self._blended().dropna(subset="rating"))
        errors = (
            test.select(
                "rating", "prediction", posexplode("inputs").alias("position", "input")
            )
            .groupBy("position")
            .agg(rmse("input"), count("*"), rmse())
        )
        test_metrics = {position: metrics for position, *metrics in errors.collect()}
        _, n_test, blend_rmse = test_metrics.get(0, (None, 0, None))
        summary = (self.weights[0], train.count(), n_test, blend_rmse)
        return create_local_dataframe(
            self.pairs.sparkSession,
            [
                (
                    scorer,
                    self.weights[i],
                    test_metrics[i][0] if test_metrics else None,
                    *summary,
                )
                for i, scorer in enumerate(self.scorers, 1)
            ],
            "scorer string, weight double, scorer_rmse double, intercept double, "
            "n_train bigint, n_test bigint, blend_rmse double",
        )

    def _blended(self) -> DataFrame:
        terms = (col("inputs")[i] * weight for i, weight in enumerate(self.weights))
        return self.pairs.withColumn("prediction", sum(terms))


def _build_blend_features(scores: DataFrame, scorers: list[str]) -> DataFrame:
    """Build each pair's feature vector from the maximum clamped score per scorer.

    Missing scores are imputed with the mean of the pair's other scorer features.
    """
    label = F.max(when(is_valid_rating(), col("rating"))).alias("rating")
    max_scores = scores.groupBy(*PAIR_KEY).agg(
        label,
        array(*(F.max(when(col("scorer") == name, clamped())) for name in scorers))
        .cast("array<double>")
        .alias("given"),
    )
    non_null_scores = array_compact("given")
    mean = aggregate(non_null_scores, lit(0.0), lambda acc, x: acc + x) / size(
        non_null_scores
    )
    imputed = transform("given", lambda score: coalesce(score, mean))
    return max_scores.select(
        *PAIR_KEY, "rating", array_prepend(imputed, 1.0).alias("inputs")
    )
