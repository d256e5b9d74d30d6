"""Sums over the common raters of each movie pair: a sparse self-product of the rating matrix.

A self-join would produce a row for every pair of ratings by the same customer. Instead, each
customer's ratings are shuffled as a compact array and products are aggregated within tasks, which
emit only one total per movie pair. To mitigate skew, customers are hashed into shards, which
spreads a popular movie, and movies into stripes, which spreads a very active customer. Each task
processes one tile of one shard: the pairs between two stripes, or within one, so it needs no
ratings from other stripes. Totals are accumulated one batch and one movie at a time, so memory
limits only the tile size, and shards are large enough that a task emits far fewer pairs than it
multiplies.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import IntegralType, StructField

from starmill.functions.arrow import coalesce_batches, list_lengths, flatten_lists
from starmill.functions.buckets import hash_bucket

CELLS_PER_BATCH = 1_000_000
PAIRS_PER_TILE = 2_000_000
PRODUCTS_PER_TASK = 2_000_000_000
MIN_PRODUCTS_PER_TASK = 1_000_000
MIN_TILES = 8

_INTEGER_LIMITS = {"tinyint": 2**7, "smallint": 2**15, "int": 2**31}

Powers = Mapping[str, tuple[int, int]]


def compute_co_rating_sums(
    rows: DataFrame,
    sums: Powers,
    min_common: int = 1,
    cells_per_step: int = CELLS_PER_BATCH,
    products_per_task: int = PRODUCTS_PER_TASK,
) -> DataFrame:
    """Return one row per pair `movie_a` < `movie_b` with at least `min_common` common raters.

    `rows` is the materialized output of `selection.matrix_rows`. The result has `n_common` and, for
    each entry `name: (i, j)` of `sums`, the sum of `rating_a ** i * rating_b ** j`.
    """
    row_length = size("movies").cast("double")
    rows = rows.filter(row_length > 1)
    movie_count = rows.select(explode("movies").alias("movie")).agg(
        approx_count_distinct("movie")
    )
    array_columns = ["movies", "ratings"] if sums else ["movies"]
    narrowest_types = (
        _narrowest_type(rows.schema[name]).alias(name) for name in array_columns
    )
    stats = rows.agg(F.sum(row_length * row_length / 2), *narrowest_types).fillna(1)
    n_products, *dtypes, n_movies = stats.select("*", movie_count.scalar()).first()
    rows = rows.withColumns(
        {name: col(name).cast(dtype) for name, dtype in zip(array_columns, dtypes)}
    )
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        n_products / products_per_task, min(n_cores, n_products / MIN_PRODUCTS_PER_TASK)
    )
    n_pairs = min(n_movies**2 / 2, n_products)
    tiles_needed = math.ceil(max(n_pairs / PAIRS_PER_TILE, min(n_tasks, MIN_TILES)))
    # With n stripes, a tile spanning two of them holds 2 / n ** 2 of all pairs.
    n_stripes = min(tiles_needed, math.ceil(math.sqrt(2 * tiles_needed)))
    n_tiles = n_stripes * (n_stripes + 1) // 2
    n_shards = math.ceil(n_tasks / tiles_needed)
    # With a single shard a task's totals are final, so it can apply the threshold itself.
    task_min_common = min_common if n_shards == 1 else 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = _rebatch_by_cell_count(batches, cells_per_step)
        yield from coalesce_batches(
            _accumulate_tile_sums(tables, sums, task_min_common)
        )

    schema = "movie_a bigint, movie_b bigint, n_common bigint"
    totals = (
        _build_tile_rows(rows, n_stripes, array_columns)
        .withColumn(
            "task", hash_bucket(n_shards, "customer_id") * n_tiles + col("tile")
        )
        .drop("customer_id", "tile")
        .repartitionById(n_shards * n_tiles, "task")
        .mapInArrow(
            aggregate_partition, schema + "".join(f", {name} double" for name in sums)
        )
    )
    if n_shards > 1:
        totals = totals.groupBy("movie_a", "movie_b").agg(
            *(F.sum(name).alias(name) for name in ["n_common", *sums])
        )
    return totals.filter(col("n_common") >= min_common)


def _narrowest_type(field: StructField) -> Column:
    """Build an aggregate that finds the narrowest lossless type for an array column."""
    current_type = lit(field.dataType.simpleString())
    if not isinstance(field.dataType.elementType, IntegralType):
        return current_type
    min_value = F.min(array_min(field.name))
    max_value = F.max(array_max(field.name))
    candidate_types = (
        when((min_value >= -limit) & (max_value < limit), f"array<{dtype}>")
        for dtype, limit in _INTEGER_LIMITS.items()
    )
    return coalesce(*candidate_types, current_type)


def _build_tile_rows(
    rows: DataFrame, n_stripes: int, array_columns: list[str]
) -> DataFrame:
    """Build one row for each customer and `tile` in which they rated a pair of movies.

    The `array_columns` hold the `n_first` cells of the tile's first stripe, then those of its
    second. A diagonal (single-stripe) tile holds its cells once and has an `n_first` of 0.
    """
    stripes = transform("movies", lambda movie: hash_bucket(n_stripes, movie))
    cells_by_stripe = transform(
        array_distinct("cells.stripe"),
        lambda stripe: F.filter("cells", lambda cell: cell["stripe"] == stripe),
    )
    # Use explode_outer: explode would recompute `parts` just to check that it is non-empty.
    stripe_pairs = (
        rows.withColumn("cells", arrays_zip(stripes.alias("stripe"), *array_columns))
        .select("customer_id", cells_by_stripe.alias("parts"))
        .withColumn("first", explode_outer("parts"))
        .withColumn("second", explode_outer("parts"))
    )
    first, second = col("first"), col("second")
    low_stripe = first[0]["stripe"]
    high_stripe = second[0]["stripe"]
    has_cross_pairs = low_stripe < high_stripe
    has_diagonal_pairs = (low_stripe == high_stripe) & (size(first) > 1)
    cells = (
        when(has_cross_pairs, concat(first[name], second[name]))
        .otherwise(first[name])
        .alias(name)
        for name in array_columns
    )
    return stripe_pairs.filter(has_cross_pairs | has_diagonal_pairs).select(
        "customer_id",
        (high_stripe * (high_stripe + 1) / 2 + low_stripe).cast("int").alias("tile"),
        when(has_cross_pairs, size(first)).otherwise(0).alias("n_first"),
        *cells,
    )


def _rebatch_by_cell_count(
    batches: Iterator[pa.RecordBatch], n_cells: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables of about `n_cells` cells, regardless of row length."""
    buffer, buffered_cells = [], 0
    for batch in batches:
        while len(batch):
            cumulative_cells = buffered_cells + np.cumsum(list_lengths(batch["movies"]))
            n_rows = min(len(batch), np.searchsorted(cumulative_cells, n_cells) + 1)
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            buffered_cells = cumulative_cells[n_rows - 1]
            if buffered_cells >= n_cells:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_cells = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _accumulate_tile_sums(
    tables: Iterator[pa.Table], sums: Powers, min_common: int
) -> Iterator[pa.RecordBatch]:
    """Sum a tile across `tables`, keeping the pairs with at least `min_common` common raters."""
    # Either stripe may hold the lower movie ID of a pair, so both exponent orders are needed.
    powers = sorted(
        {exponents for i, j in sums.values() for exponents in [(i, j), (j, i)]}
    )
    movie_ids, totals = np.empty(0, np.int64), {}
    for rows in tables:
        # Put known movies first so that their dictionary codes stay stable.
        encoded = pa.array(
            np.append(movie_ids, flatten_lists(rows["movies"]))
        ).dictionary_encode()
        movie_codes = encoded.indices.to_numpy()[len(movie_ids) :]
        movie_ids = encoded.dictionary.to_numpy()
        for movie_code, batch_sums in _compute_tile_sums(
            rows, movie_codes, len(movie_ids), powers
        ):
            if movie_code in totals:
                paired_codes, previous_sums = totals[movie_code]
                for total, previous in zip(batch_sums, previous_sums):
                    total[paired_codes] += previous
            paired_codes = np.flatnonzero(batch_sums[0] > 0)
            compact_codes = paired_codes.astype(np.min_scalar_type(len(movie_ids)))
            totals[movie_code] = compact_codes, batch_sums.take(paired_codes, axis=1)
    while totals:
        movie_code, (paired_codes, total) = totals.popitem()
        eligible_idx = np.flatnonzero(total[0] >= min_common)
        if len(eligible_idx):
            movie_id, paired_ids = (
                movie_ids[movie_code],
                movie_ids[paired_codes[eligible_idx]],
            )
            power_sums = dict(zip(powers, total[1:].take(eligible_idx, axis=1)))
            columns = [
                np.minimum(movie_id, paired_ids),
                np.maximum(movie_id, paired_ids),
                total[0, eligible_idx].astype(np.int64),
                *(
                    np.where(movie_id < paired_ids, power_sums[i, j], power_sums[j, i])
                    for i, j in sums.values()
                ),
            ]
            yield pa.record_batch(columns, ["movie_a", "movie_b", "n_common", *sums])


def _compute_tile_sums(
    rows: pa.Table,
    movie_codes: np.ndarray,
    n_movies: int,
    powers: list[tuple[int, int]],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each movie code in a tile's first stripe with counts and sums against the second."""
    ratings = flatten_lists(rows["ratings"]) if powers else None
    lengths = list_lengths(rows["movies"])
    n_first = rows["n_first"].to_numpy()
    row_ends = np.cumsum(lengths)
    second_starts = row_ends - lengths + n_first
    first_ends = np.where(n_first > 0, second_starts, row_ends)
    in_first_stripe = np.arange(len(movie_codes)) < np.repeat(first_ends, lengths)
    for cell_idx in _group_cells_by_movie(movie_codes, in_first_stripe):
        # Pair each cell with the second-stripe cells that follow it in the same row.
        row_idx = np.searchsorted(row_ends, cell_idx, side="right")
        ends = row_ends[row_idx]
        pair_counts = ends - np.maximum(cell_idx + 1, second_starts[row_idx])
        paired_idx = np.arange(pair_counts.sum()) + np.repeat(
            ends - np.cumsum(pair_counts), pair_counts
        )
        paired_codes = movie_codes[paired_idx].astype(np.intp)
        totals = np.empty((1 + len(powers), n_movies))
        totals[0] = np.bincount(paired_codes, minlength=n_movies)
        if powers:
            rating_a = ratings[cell_idx].astype(float)
            rating_b = ratings[paired_idx].astype(float)
            for total, (i, j) in zip(totals[1:], powers):
                products = np.repeat(rating_a**i, pair_counts)
                for _ in range(j):
                    products *= rating_b
                total[:] = np.bincount(paired_codes, products, n_movies)
        yield int(movie_codes[cell_idx[0]]), totals


def _group_cells_by_movie(
    movie_codes: np.ndarray, mask: np.ndarray
) -> list[np.ndarray]:
    cell_idx = np.flatnonzero(mask)
    cell_idx = cell_idx[np.argsort(movie_codes[cell_idx], kind="stable")]
    return np.split(cell_idx, np.flatnonzero(np.diff(movie_codes[cell_idx])) + 1)
