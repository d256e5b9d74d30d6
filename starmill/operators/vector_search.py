"""Exact top-k dot product search between two vector tables, excluding specified pairs.

Both tables are hash-partitioned into blocks of bounded size, and each task scores one tile: a
block of queries against a block of targets. A tile emits only the top k matches per query, so the
full cross join is never materialized, nothing is broadcast, and either table can be the large one.

MLlib's `recommendForAllUsers` cannot exclude seen pairs, so it would have to over-fetch by the
length of the longest rating history.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, greatest, least, lit, sequence

from starmill.functions.arrow import coalesce_batches, to_matrix
from starmill.functions.buckets import hash_bucket
from starmill.operators.cluster_search import QUERIES_PER_BATCH, ClusterIndex
from starmill.operators.ordering import top_n_per_group

MAX_VECTORS_PER_TILE = 100_000
MAX_MATCHES_PER_TILE = 400_000
MAX_SCORES_PER_TILE = 200_000_000
MIN_SCORES_PER_TILE = 2_000_000
SCORES_PER_BATCH = 250_000

_MATCHES_SCHEMA = pa.schema(
    {
        "seeker": pa.int64(),
        "wanted": pa.int32(),
        "rank": pa.int32(),
        "target": pa.int64(),
        "score": pa.float32(),
    }
)


def find_top_matches(
    queries: DataFrame,
    targets: DataFrame,
    excluded: DataFrame,
    scores_per_tile: int = MAX_SCORES_PER_TILE,
    reach: float | None = None,
) -> DataFrame:
    """Return each query's top targets as `seeker`, `rank`, `target`, `score`.

    `queries` has one row per query ID (`seeker`) with a `vector` and a match limit (`wanted`).
    `targets` has one row per `target` with a `vector`, and `excluded` lists the `seeker`, `target`
    pairs to omit. Ties are broken by lowest target ID. If `reach` is set, each tile prunes its
    targets using `cluster_search.ClusterIndex`.
    """
    n_targets = targets.count()
    effective_k = greatest(least("wanted", lit(n_targets)), lit(0))
    n_queries, max_k, n_matches = queries.agg(
        F.count("*"), F.max(effective_k), F.sum(effective_k)
    ).first()
    cores = queries.sparkSession.sparkContext.defaultParallelism
    height, width = _choose_grid_shape(n_queries, n_targets, scores_per_tile, cores)
    # A task holds all of its tile's matches in memory, so a large k needs more query blocks.
    height = max(
        height, min(n_queries, math.ceil((n_matches or 0) / MAX_MATCHES_PER_TILE))
    )
    row_start = hash_bucket(height, "seeker") * width
    column = hash_bucket(width, "target")
    vector = col("vector").cast("array<float>")
    vectors = queries.select(
        _explode_tile_ids(row_start, width, step=1),
        col("seeker").alias("id"),
        vector,
        "wanted",
    ).unionByName(
        targets.select(
            _explode_tile_ids(column, height, step=width),
            col("target").alias("id"),
            vector,
        ),
        allowMissingColumns=True,
    )
    pairs = excluded.select("seeker", "target").dropna()
    schema = "tile int" + "".join(
        f", {name} array<{dtype}>" for name, dtype in pairs.dtypes
    )
    exclusions = pairs.withColumn("tile", row_start + column).mapInArrow(
        _pack_pairs_by_tile, schema
    )
    vectors_by_tile, exclusions_by_tile = (
        df.repartitionById(height * width, "tile").groupBy("tile")
        for df in (vectors, exclusions)
    )
    matches = vectors_by_tile.cogroup(exclusions_by_tile).applyInArrow(
        lambda vectors, exclusions: _find_top_matches_in_tile(
            vectors, exclusions, reach
        ),
        "seeker bigint, wanted int, rank int, target bigint, score float",
    )
    if width > 1:
        merged = top_n_per_group(
            matches, ["seeker"], [desc("score"), "target"], max_k or 0
        )
        matches = merged.filter(col("rank") <= col("wanted"))
    return matches.drop("wanted")


def _choose_grid_shape(
    n_queries: int, n_targets: int, scores_per_tile: int, cores: int
) -> tuple[int, int]:
    """Return the query and target block counts. Near-square tiles minimize vector replication."""
    n_scores = n_queries * n_targets
    if not n_scores:
        return 1, 1
    tiles_for_memory = max(
        n_scores / scores_per_tile, (n_queries + n_targets) / MAX_VECTORS_PER_TILE
    )
    tiles_for_parallelism = min(cores, n_scores / MIN_SCORES_PER_TILE)
    n_tiles = math.ceil(max(tiles_for_memory, tiles_for_parallelism))
    width = min(n_tiles, max(1, math.isqrt(n_tiles * n_targets // n_queries)))
    return math.ceil(n_tiles / width), width


def _explode_tile_ids(start: Column, count: int, step: int) -> Column:
    return explode(sequence(start, start + (count - 1) * step, lit(step))).alias("tile")


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate pairs within each batch so a heavily duplicated pair cannot overload a tile."""
    for batch in batches:
        pairs = pa.table(batch)
        distinct = pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
        yield from distinct.combine_chunks().to_batches()


def _pack_pairs_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack pairs into two arrays per tile, which are much cheaper to shuffle and sort than rows."""
    for pairs in _without_repeats(coalesce_batches(batches)):
        pairs = pairs.take(pc.sort_indices(pairs["tile"]))
        offsets = np.flatnonzero(
            np.diff(pairs["tile"].to_numpy(), prepend=-1, append=-1)
        )
        ids = {
            name: pa.ListArray.from_arrays(offsets, pairs[name])
            for name in ("seeker", "target")
        }
        yield pa.record_batch({"tile": pairs["tile"].take(offsets[:-1]), **ids})


def _find_top_matches_in_tile(
    vectors: pa.Table, exclusions: pa.Table, reach: float | None
) -> pa.Table:
    """Return a tile's top matches. `vectors` holds both queries and targets (null `wanted`)."""
    queries = vectors.filter(pc.greater(vectors["wanted"], 0)).sort_by("wanted")
    targets = vectors.filter(vectors["wanted"].is_null()).sort_by("id")
    if not len(queries) or not len(targets):
        return _MATCHES_SCHEMA.empty_table()
    query_ids, target_ids = (
        table["id"].combine_chunks() for table in (queries, targets)
    )
    excluded_rows = pc.index_in(pc.list_flatten(exclusions["seeker"]), query_ids).cast(
        pa.int64()
    )
    excluded_columns = pc.index_in(pc.list_flatten(exclusions["target"]), target_ids)
    excluded_cells = pc.add(
        pc.multiply(excluded_rows, len(targets)), excluded_columns
    ).drop_null()
    excluded_cells = np.sort(excluded_cells.to_numpy())

    query_matrix = to_matrix(queries["vector"])
    target_matrix = to_matrix(targets["vector"]).T.copy()
    k_per_query = queries["wanted"].to_numpy()
    cluster_index = None if reach is None else ClusterIndex(target_matrix.T, reach)
    batch_size = (
        QUERIES_PER_BATCH if cluster_index else max(1, SCORES_PER_BATCH // len(targets))
    )
    batch_results = []
    for start in range(0, len(queries), batch_size):
        batch = query_matrix[start : start + batch_size]
        k = int(k_per_query[start : start + batch_size].max())
        low, high = np.searchsorted(
            excluded_cells, np.array([start, start + batch_size]) * len(targets)
        )
        batch_exclusions = np.divmod(
            excluded_cells[low:high] - start * len(targets), len(targets)
        )
        if cluster_index:
            rows, columns, scores = cluster_index.candidates(
                batch, k, *batch_exclusions
            )
        else:
            rows, columns, scores = _select_candidates(
                batch @ target_matrix, k, batch_exclusions
            )
        batch_results.append(
            _rank_candidates(rows + start, columns, scores, k_per_query)
        )
    rows, ranks, columns, scores = (
        np.concatenate(arrays) for arrays in zip(*batch_results)
    )
    return pa.table(
        [
            query_ids.take(rows),
            k_per_query[rows],
            ranks,
            target_ids.take(columns),
            scores,
        ],
        schema=_MATCHES_SCHEMA,
    )


def _select_candidates(
    dot_products: np.ndarray, k: int, exclusions: tuple
) -> tuple[np.ndarray, ...]:
    """Return rows, columns and scores for a superset of each row's top `k` non-excluded entries."""
    # Rounding the float64 products to float32 makes scores independent of the tile's shape.
    scores = dot_products.astype(np.float32)
    scores[exclusions] = -np.inf
    height, width = scores.shape
    k = min(k, width)
    # The k-th highest group maximum is a cheap lower bound on the k-th highest score.
    n_groups = min(16 * k, width)
    maxima = (
        scores[:, : width - width % n_groups].reshape(height, -1, n_groups).max(axis=1)
    )
    thresholds = np.maximum(
        np.partition(maxima, -k, axis=1)[:, -k], np.finfo(scores.dtype).min
    )
    rows, columns = np.divmod(np.flatnonzero(scores >= thresholds[:, None]), width)
    return rows, columns, scores[rows, columns]


def _rank_candidates(
    rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, k_per_query: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return row, rank, column and score of each query's top k, breaking ties by lowest column."""
    order = np.lexsort((columns, -scores, rows))
    ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows[order], rows[order])
    in_top_k = ranks <= k_per_query[rows[order]]
    return (
        rows[order[in_top_k]],
        ranks[in_top_k],
        columns[order[in_top_k]],
        scores[order[in_top_k]],
    )
