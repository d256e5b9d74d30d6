"""Command-line interface for the jobs. Run `python -m starmill --help`."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmill import plans
from starmill.functions.buckets import DEFAULT_SEED
from starmill.jobs import publishing
from starmill.jobs.append import append_delivery
from starmill.jobs.current_ratings import update_current_ratings
from starmill.jobs.end_to_end import run_end_to_end
from starmill.jobs.evaluate import evaluate, build_evaluation_summary
from starmill.jobs.experiment import SPLIT_STRATEGIES, Split, run_experiment
from starmill.jobs.explore import explore
from starmill.jobs.ingest import ingest_delivery
from starmill.jobs.sql_script import run_script
from starmill.jobs.star_counts import update_rating_counts
from starmill.model.factors import AlsSettings, FactorModel
from starmill.model.recommending import recommend_to_customer, titled
from starmill.model.training import DEFAULT_SETTINGS, fit_model
from starmill.operators.candidates import DEFAULT_TOP_N
from starmill.operators.splitting import TRAIN_FRACTION, split_by_holdout_flag
from starmill.plans.inputs import read_usable_ratings
from starmill.session import build_session
from starmill.sources.flat_ratings import flatten_block_files, read_flat_ratings
from starmill.sources.tables import read_table, read_tables, stream_table
from starmill.sources.text_files import stream_lines
from starmill.sources.titles import DEFAULT_ENCODING
from starmill.storage.published import PublishedTable
from starmill.storage.scratch import scratch_scope
from starmill.streaming import charts, loading, serving, sessions
from starmill.streaming.job import StreamJob

Query = Callable[[SparkSession, str], DataFrame]

STREAMS = "ingest latest titles daily trending sessions error answers model".split()

# Each command's options are derived from the parameter names of its handler.
OPTIONS = {
    "data": {"help": "folder with the input tables"},
    "output": {"help": "folder in which the job publishes its results"},
    "blocks": {"help": "block-format rating files or folders of them", "nargs": "+"},
    "titles": {"help": "the titles file"},
    "encoding": {"help": "encoding of the titles file"},
    "folder": {"help": "folder into which block files are moved"},
    "model": {"help": "folder of a saved model"},
    "customer": {"help": "the customer to advise", "type": int},
    "n": {"help": "movies per list", "type": int},
    "rank": {"help": "numbers per vector", "type": int},
    "iterations": {"help": "ALS iterations", "type": int},
    "regularisation": {"help": "ALS regularisation", "type": float},
    "split": {"help": "how rows are held out", "choices": list(SPLIT_STRATEGIES)},
    "share": {"help": "share of the rows that train", "type": float},
    "seed": {"help": "seed of the split", "type": int},
    "script": {
        "help": "SQL file with '-- name: <table>' above each statement",
        "type": Path,
    },
    "values": {
        "help": "JSON object with the values of the :name markers",
        "type": json.loads,
    },
    "cutoff": {
        "help": "events from this day on are test data",
        "type": date.fromisoformat,
    },
    "job": {"help": "the streaming job", "choices": STREAMS},
    "every": {"help": "keep running with this batch interval, such as '1 minute'"},
    "name": {"help": "a name from the `queries` command"},
}


def get_named_queries() -> dict[str, Query]:
    """Return the built-in queries in `starmill.plans`, keyed by name."""
    modules = (
        importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.name != "inputs"
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _query(spark, name, data, output=None):
    """Run a built-in query and publish the result if --output is set."""
    result = get_named_queries()[name](spark, data)
    return PublishedTable(spark, output).replace(result) if output else result


def _flatten(spark, blocks, output):
    """Convert block files to flat CSV files."""
    return read_flat_ratings(spark, flatten_block_files(spark, blocks, output))


def _ingest(spark, blocks, titles, output, encoding=DEFAULT_ENCODING):
    """Validate and store a raw delivery, and count rejected lines by reason."""
    delivery = ingest_delivery(spark, blocks, titles, output, encoding)
    return delivery.quarantine.groupBy("reason").count()


def _append(spark, blocks, titles, output, data=None, encoding=DEFAULT_ENCODING):
    """Append a raw delivery to the tables in --output, which can then be used as --data."""
    append_delivery(spark, blocks, titles, output, data, encoding)
    return (
        read_table(spark, output, "ratings").groupBy("shard").count().orderBy("shard")
    )


def _sql(spark, data, script, output, values=None):
    """Run a SQL script, publish each statement's result and show the last one."""
    *_, last_result = run_script(
        spark, data, script.read_text("utf-8"), output, values
    ).values()
    return last_result


def _explore(spark, data, output):
    """Publish the exploration reports."""
    return explore(spark, data, output)["summary"]


def _train(
    spark,
    data,
    output,
    rank=DEFAULT_SETTINGS.rank,
    iterations=DEFAULT_SETTINGS.iterations,
    regularisation=DEFAULT_SETTINGS.regularisation,
    split="hash",
    share=TRAIN_FRACTION,
    seed=DEFAULT_SEED,
):
    """Fit a model on the training set and save it."""
    train, _ = _get_train_test_split(
        spark, data, output, Split(split, share, seed), draw_anew=True
    )
    model = fit_model(train, AlsSettings(rank, iterations, regularisation))
    return model.save(output).training_rows()


def _get_train_test_split(
    spark, data, model, split: Split, draw_anew: bool
) -> tuple[DataFrame, DataFrame]:
    """Return `(train, test)`. A random split is not reproducible, so it is saved with the model."""
    flagged = split.flagged(read_usable_ratings(spark, data))
    if split.kind == "random":
        split_table = PublishedTable(
            spark, f"{model}/split-{split.train_share}-{split.seed}"
        )
        flagged = split_table.replace(flagged) if draw_anew else split_table.read()
    return split_by_holdout_flag(flagged)


def _experiment(
    spark, data, output, split="random", share=TRAIN_FRACTION, seed=DEFAULT_SEED
):
    """Run a holdout experiment and publish the split, profiles, model and metrics."""
    ratings, movies = read_tables(spark, data, "ratings", "movies")
    run_experiment(ratings, movies, output, Split(split, share, seed))
    return PublishedTable(spark, f"{output}/evaluation/error").read()


def _evaluate(
    spark, data, model, output, split="hash", share=TRAIN_FRACTION, seed=DEFAULT_SEED
):
    """Evaluate a saved model on the test set of its original split and publish the metrics."""
    _, test = _get_train_test_split(
        spark, data, model, Split(split, share, seed), draw_anew=False
    )
    return build_evaluation_summary(
        evaluate(FactorModel.load(spark, model), test, output), test
    ).orderBy("rating")


def _recommend(spark, data, model, customer, n=DEFAULT_TOP_N):
    """Show the top N unseen movies for one customer."""
    ratings, movies = read_tables(spark, data, "ratings", "movies")
    recommendations = recommend_to_customer(
        FactorModel.load(spark, model), ratings, customer, n
    )
    return titled(recommendations, movies).orderBy("rank")


def _recommend_all(spark, data, model, output, n=DEFAULT_TOP_N):
    """Publish the top N unseen movies for every customer."""
    ratings, movies = read_tables(spark, data, "ratings", "movies")
    return publishing.publish_recommendations(
        FactorModel.load(spark, model), ratings, movies, output, n
    )


def _end_to_end(
    spark, blocks, titles, output, customer, n=DEFAULT_TOP_N, encoding=DEFAULT_ENCODING
):
    """Run the pipeline from raw files to recommendations, skipping completed stages."""
    return run_end_to_end(spark, blocks, titles, output, customer, n, encoding=encoding)


def _merge_feed(spark, data, output):
    """Upsert the feed into the current ratings table."""
    return update_current_ratings(
        *read_tables(spark, data, "ratings", "rating_feed"), output
    )


def _count_stars(spark, data, output):
    """Incrementally update the stored rating counts with new feed events."""
    return update_rating_counts(
        *read_tables(spark, data, "ratings", "rating_feed"), output
    )


def _retrain(spark, data, cutoff, output):
    """Retrain with the feed and publish the model with the lower RMSE."""
    tables = read_tables(spark, data, "ratings", "movies", "rating_feed")
    return publishing.retrain_and_publish(*tables, cutoff, output)


def _watch(spark, folder, output, every=None):
    """Load block files as they arrive."""
    return _run_stream(
        loading.BlockFileLoader(spark, output), stream_lines(spark, folder), every
    )


def _stream(spark, job, data, output, model=None, every=None):
    """Start or resume a streaming job. Jobs that need a model train one unless --model is set."""
    ratings, movies = read_tables(spark, data, "ratings", "movies")
    history = read_usable_ratings(spark, data)

    def get_initial_model() -> FactorModel:
        return FactorModel.load(spark, model) if model else fit_model(history)

    job_class, *job_args = {
        "ingest": (loading.EventIngest, movies),
        "latest": (loading.LatestRatings,),
        "titles": (charts.TopTitles, movies),
        "daily": (charts.DailyRatings,),
        "trending": (charts.TrendingMovies,),
        "sessions": (sessions.RatingSessions,),
        "error": (serving.ModelError, get_initial_model),
        "answers": (serving.RequestAnswers, get_initial_model, ratings, movies),
        "model": (serving.LiveModel, get_initial_model, history, movies),
    }[job]
    source = "recommendation_requests" if job == "answers" else "rating_feed"
    stream = stream_table(spark, data, source)
    return _run_stream(job_class(spark, output, *job_args), stream, every)


def _run_stream(job: StreamJob, stream: DataFrame, every: str | None) -> DataFrame:
    if every is None:
        return job.catch_up(stream)
    job.start(stream, every).awaitTermination()
    return job.result()


COMMANDS = {
    "query": _query,
    "flatten": _flatten,
    "ingest": _ingest,
    "append": _append,
    "explore": _explore,
    "sql": _sql,
    "train": _train,
    "evaluate": _evaluate,
    "experiment": _experiment,
    "recommend": _recommend,
    "recommend-all": _recommend_all,
    "end-to-end": _end_to_end,
    "merge-feed": _merge_feed,
    "count-stars": _count_stars,
    "retrain": _retrain,
    "watch": _watch,
    "stream": _stream,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "starmill", description="Rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        _, *parameters = inspect.signature(handler).parameters.values()
        for parameter in parameters:
            has_default = parameter.default is not parameter.empty
            kwargs = (
                {"default": parameter.default} if has_default else {"required": True}
            )
            subparser.add_argument(
                f"--{parameter.name}", **OPTIONS[parameter.name], **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command == "queries":
        for name, query in get_named_queries().items():
            print(f"{name:31}{query.__doc__}")
        return
    if command == "query" and options["name"] not in get_named_queries():
        parser.error(f"no query is named {options['name']!r}; see `starmill queries`")
    spark = build_session()
    with scratch_scope(spark):
        COMMANDS[command](spark, **options).show(options.get("n", 20), truncate=60)
