"""Train the recommender with explicit-feedback alternating least squares (ALS).

In each iteration, every customer block solves its customer factors and computes partial sums of
each movie's normal equations. These are merged per movie and solved, and the new movie factors
are sent back to the blocks. Ratings and customer factors are never shuffled between iterations.
Sums are exact under any partitioning, and initialisation depends only on the ids and seed, so
the model is reproducible across storage layouts and clusters.

MLlib's ALS is not used because it requires 32-bit ids, solves each movie in a single task and
has partition-dependent initialisation.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, xxhash64

from starmill.functions.arrow import to_list_array, to_matrix
from starmill.model.factors import AlsSettings, FactorModel
from starmill.model.least_squares import (
    solve_runs,
    solve_normal_equations,
    sums_of_runs,
)
from starmill.operators.customer_blocks import (
    CELLS_PER_CHUNK,
    MAX_ROWS_PER_BLOCK,
    SUMS_PER_STEP,
    CustomerBlocks,
    CustomerChunk,
    customer_blocks,
    iter_customer_chunks,
)
from starmill.operators.joins import frequent_keys, look_up
from starmill.operators.selection import PAIR_KEY, sum_by_key
from starmill.session import map_concurrently
from starmill.sources.tables import create_local_dataframe
from starmill.storage.scratch import IterationState, materialize

DEFAULT_SETTINGS = AlsSettings()
ITERATIONS_PER_CHECKPOINT = 5


def fit_model(
    ratings: DataFrame,
    settings: AlsSettings = DEFAULT_SETTINGS,
    scope: Sequence[str] = (),
) -> FactorModel:
    """Fit an ALS model to rows with non-null `customer_id`, `movie_id` and `rating`.

    Duplicate ratings count as separate observations. Each value of the `scope` columns, which must
    be non-null, gets independent factors, all trained in a single run.
    """
    with training_set(ratings, scope=scope) as dataset:
        return dataset.fit(settings)


@contextmanager
def training_set(
    ratings: DataFrame,
    rows_per_block: int = MAX_ROWS_PER_BLOCK,
    scope: Sequence[str] = (),
) -> Iterator["TrainingSet"]:
    """Partition ratings into blocks for reuse across fits. Ids may be integers or strings."""
    with customer_blocks(
        _build_rating_cells(ratings, scope), rows_per_block, scope
    ) as blocks:
        yield TrainingSet(blocks)


class TrainingSet:
    def __init__(self, blocks: CustomerBlocks):
        self._blocks = blocks
        self._id = {
            name: f"{name} {dtype}"
            for name, dtype in blocks.cells.select(*PAIR_KEY).dtypes
        }

    def fit(self, settings: AlsSettings) -> FactorModel:
        return self.fit_in_steps(settings, [settings.iterations])[0]

    def fit_in_steps(
        self, settings: AlsSettings, iterations: Sequence[int]
    ) -> list[FactorModel]:
        """Train once and return a model snapshot at each iteration count in `iterations`."""
        if not self._blocks.n_cells:
            return [
                self._empty_model(settings.after(iteration)) for iteration in iterations
            ]
        seed = lit(settings.seed)
        scope = self._blocks.scope
        movie_key = concat_ws("/", *scope, "movie_id") if scope else "movie_id"
        hashes = (xxhash64(movie_key, seed, lit(i)) for i in range(settings.rank))
        initial_factors = F.array(
            *(value / 2.0**64 + int(i == 0) for i, value in enumerate(hashes))
        )
        links = self._blocks.with_scope(self._blocks.movie_links())
        movie_factors = links.select(
            "block", "movie_id", initial_factors.alias("factors")
        )
        models = {}
        state = IterationState(movie_factors.sparkSession, "factors")
        for iteration in range(1, max(iterations) + 1):
            movie_factors = self._iterate(movie_factors, settings)
            if iteration in iterations or iteration % ITERATIONS_PER_CHECKPOINT == 0:
                movie_factors = state.advance(movie_factors)
            if iteration in iterations:
                models[iteration] = self._model(
                    movie_factors, settings.after(iteration)
                )
        state.discard()
        return [models[iteration] for iteration in iterations]

    def _iterate(self, movie_factors: DataFrame, settings: AlsSettings) -> DataFrame:
        penalty = settings.regularisation
        link_schema = f"block int, {self._id['movie_id']}, n_train bigint"
        partial_sums = self._blocks.meet(
            movie_factors,
            lambda cells, movies: _partial_movie_sums(cells, movies, penalty),
            f"{link_schema}, gram array<double>, moment array<double>",
        )
        return self._blocks.by_movie(
            partial_sums,
            lambda table: _solve_movie_factors(table, penalty),
            f"{link_schema}, factors array<double>, is_first boolean",
        )

    def _model(self, movie_factors: DataFrame, settings: AlsSettings) -> FactorModel:
        penalty = settings.regularisation
        movie_factors = movie_factors.withColumn(
            "factors", col("factors").cast("array<float>")
        )
        customer_factors = self._blocks.meet_in_parts(
            movie_factors,
            lambda cells, movies: _customer_vectors(cells, movies, penalty),
            self._schema("customer_id"),
        )
        sides = map(
            self._side, [customer_factors, movie_factors.filter("is_first")], PAIR_KEY
        )
        materialized = map_concurrently(
            movie_factors.sparkSession, lambda side: materialize(side, "factors"), sides
        )
        return FactorModel(*materialized, settings, self._blocks.scope)

    def _empty_model(self, settings: AlsSettings) -> FactorModel:
        spark = self._blocks.cells.sparkSession
        sides = (
            self._side(create_local_dataframe(spark, [], self._schema(key)), key)
            for key in PAIR_KEY
        )
        return FactorModel(*sides, settings, self._blocks.scope)

    def _side(self, df: DataFrame, key: str) -> DataFrame:
        return self._blocks.with_scope(df).select(
            *self._blocks.scope, key, "n_train", "factors"
        )

    def _schema(self, key: str) -> str:
        return f"block int, {self._id[key]}, n_train bigint, factors array<float>"


def _build_rating_cells(ratings: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Convert ratings to cells with a rating count `n` and a rating sum `stars`.

    Splitting a pair across cells does not change the sums, so each row becomes one cell. Duplicate
    pairs are pre-aggregated only for customers whose rows would exceed the chunk size.
    """
    rating_sum = col("rating").cast("double").alias("stars")
    cells = ratings.select(*PAIR_KEY, *scope, lit(1.0).alias("n"), rating_sum)
    hot_keys = frequent_keys(cells, ["customer_id"], CELLS_PER_CHUNK)
    if hot_keys.isEmpty():
        return cells
    hot_cells, other_cells = (
        look_up(cells, hot_keys, "customer_id", how) for how in ("semi", "anti")
    )
    return other_cells.unionByName(sum_by_key(hot_cells, *PAIR_KEY, *scope))


def _solve_customer_factors(
    cells: pa.Table, movies: pa.Table, penalty: float
) -> Iterator[tuple[CustomerChunk, np.ndarray, np.ndarray]]:
    """Yield each chunk of a block with its customers' rating counts and fitted factors."""
    movie_factors = to_matrix(movies["factors"])
    for chunk in iter_customer_chunks(cells, movies):
        yield chunk, *solve_runs(
            chunk.starts,
            movie_factors,
            *_get_counts_and_rating_sums(chunk.cells),
            chunk.movie,
            penalty,
        )


def _customer_vectors(cells: pa.Table, movies: pa.Table, penalty: float) -> pa.Table:
    vectors = pa.concat_tables(
        pa.table(
            [
                chunk.customers,
                n_train.astype(np.int64),
                to_list_array(factors.astype(np.float32)),
            ],
            ["customer_id", "n_train", "factors"],
        )
        for chunk, n_train, factors in _solve_customer_factors(cells, movies, penalty)
    )
    return vectors.add_column(0, "block", pa.repeat(cells["block"][0], len(vectors)))


def _partial_movie_sums(cells: pa.Table, movies: pa.Table, penalty: float) -> pa.Table:
    totals = None
    for chunk, _, factors in _solve_customer_factors(cells, movies, penalty):
        for indices, starts in _batch_cells_by_movie(chunk.movie, len(movies)):
            weights = (
                weight[indices] for weight in _get_counts_and_rating_sums(chunk.cells)
            )
            batch_sums = sums_of_runs(
                starts, factors, *weights, chunk.customer[indices]
            )
            totals = totals or [
                np.zeros((len(movies), *partial.shape[1:])) for partial in batch_sums
            ]
            for total, partial in zip(totals, batch_sums):
                total[chunk.movie[indices[starts]]] += partial
    n_train, gram, moment = totals
    sums = {
        "n_train": n_train.astype(np.int64),
        "gram": to_list_array(gram),
        "moment": to_list_array(moment),
    }
    return pa.table({"block": movies["block"], "movie_id": movies["movie_id"], **sums})


def _batch_cells_by_movie(
    movie: np.ndarray, n_movies: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield cell indices and per-movie start offsets in batches of `SUMS_PER_STEP` movies.

    A customer is never split across chunks, so a shared account's chunk can span the whole
    catalogue.
    """
    # NumPy sorts narrow integers in linear time.
    order = np.argsort(movie.astype(np.min_scalar_type(n_movies)), kind="stable")
    bounds = np.flatnonzero(np.diff(movie[order], prepend=-1, append=-1))
    for offset in range(0, len(bounds) - 1, SUMS_PER_STEP):
        batch_bounds = bounds[offset : offset + SUMS_PER_STEP + 1]
        yield order[batch_bounds[0] : batch_bounds[-1]], batch_bounds[
            :-1
        ] - batch_bounds[0]


def _solve_movie_factors(partials: pa.Table, penalty: float) -> pa.Table:
    """Merge each movie's partial sums and return its new factors for every contributing block."""
    partials = partials.sort_by([("movie_id", "ascending"), ("block", "ascending")])
    movie_index = (
        partials["movie_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    is_first = np.diff(movie_index, prepend=-1) > 0
    arrays = (
        partials["n_train"].to_numpy(),
        to_matrix(partials["gram"]),
        to_matrix(partials["moment"]),
    )
    n_train, gram, moment = (
        np.add.reduceat(array, np.flatnonzero(is_first)) for array in arrays
    )
    factors = to_list_array(
        solve_normal_equations(n_train, gram, moment, penalty)[movie_index]
    )
    columns = {
        "n_train": n_train[movie_index],
        "factors": factors,
        "is_first": is_first,
    }
    return pa.table(
        {"block": partials["block"], "movie_id": partials["movie_id"], **columns}
    )


def _get_counts_and_rating_sums(cells: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return cells["n"].to_numpy(), cells["stars"].to_numpy()
