"""Resumable pipeline from raw files to recommendations for one customer.

Writes `delivery`, `reports/*`, `profiles`, `model`, `evaluation/*` and `recommendations` under the
output folder. A rerun skips stages that have already completed with the same inputs.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from starmill.jobs.evaluate import evaluate
from starmill.jobs.explore import publish_reports
from starmill.jobs.ingest import Delivery, ingest_delivery
from starmill.model.factors import AlsSettings, FactorModel
from starmill.model.recommending import recommend_to_customer, titled
from starmill.model.training import DEFAULT_SETTINGS, fit_model
from starmill.operators.candidates import DEFAULT_TOP_N
from starmill.operators.quality import profile_split
from starmill.operators.splitting import split_by_holdout_flag, with_holdout_flag
from starmill.session import map_concurrently
from starmill.sources.text_files import Paths
from starmill.sources.titles import DEFAULT_ENCODING
from starmill.storage.published import PublishedFolder, PublishedTable


def run_end_to_end(
    spark: SparkSession,
    block_files: Paths,
    titles_file: Paths,
    output: str,
    customer_id: int,
    n: int = DEFAULT_TOP_N,
    settings: AlsSettings = DEFAULT_SETTINGS,
    encoding: str = DEFAULT_ENCODING,
) -> DataFrame:
    """Run the pipeline and return the customer's recommendations.

    Each row includes the model's `n_train`, `n_scored` and `rmse`.
    """
    run_stage = partial(_run_stage, spark, output)
    ingest_run_id = run_stage(
        "ingest",
        (
            _fingerprint_files(spark, block_files),
            _fingerprint_files(spark, titles_file),
            encoding,
        ),
        lambda: ingest_delivery(
            spark, block_files, titles_file, f"{output}/delivery", encoding
        ),
    )
    delivery = Delivery.load(spark, f"{output}/delivery")
    ratings = delivery.ratings
    movies = delivery.movies

    flagged = with_holdout_flag(ratings)
    train, test = split_by_holdout_flag(flagged)
    profiles = PublishedTable(spark, f"{output}/profiles")
    independent_stages = [
        (
            "train",
            (ingest_run_id, settings),
            lambda: fit_model(train, settings).save(f"{output}/model"),
        ),
        (
            "explore",
            (ingest_run_id,),
            lambda: publish_reports(ratings, movies, f"{output}/reports"),
        ),
        ("profile", (ingest_run_id,), lambda: profiles.replace(profile_split(flagged))),
    ]
    train_run_id, *_ = map_concurrently(
        spark, lambda args: run_stage(*args), independent_stages
    )

    model = FactorModel.load(spark, f"{output}/model")
    run_stage(
        "evaluate",
        (train_run_id,),
        lambda: evaluate(model, test, f"{output}/evaluation"),
    )

    error_metrics = PublishedTable(spark, f"{output}/evaluation/error").read()
    result = titled(
        recommend_to_customer(model, ratings, customer_id, n), movies
    ).withColumns(
        {
            "n_train": model.training_rows().scalar(),
            "n_scored": error_metrics.select("n").scalar(),
            "rmse": error_metrics.select("rmse").scalar(),
        }
    )
    recommendations = PublishedTable(spark, f"{output}/recommendations")
    run_stage(
        "recommend",
        (train_run_id, customer_id, n),
        lambda: recommendations.replace(result),
    )
    return recommendations.read().orderBy("rank")


def _run_stage(
    spark: SparkSession,
    output: str,
    name: str,
    inputs: tuple,
    work: Callable[[], object],
) -> str:
    """Call `work` unless it already completed for these inputs. Return the completed run's id."""
    marker = PublishedFolder(spark, f"{output}/_stages/{name}")
    if marker.fact("finished_for") != repr(inputs):
        marker.record(finished_for=None)
        work()
        marker.record(finished_for=repr(inputs), run=uuid.uuid4().hex)
    return marker.fact("run")


def _fingerprint_files(spark: SparkSession, paths: Paths) -> int | None:
    """Hash file metadata to detect added, removed or modified files without reading contents."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
