"""Find customers who rated nearly the same movies, using MinHash LSH and exact verification.

Identical rating histories are deduplicated first, so duplicates add no cost to the search.
Groups are split into tiles of bounded size before their members are paired.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    least,
    md5,
    size,
    sort_array,
    unhex,
)

from starmill.functions.arrow import list_lengths, flatten_lists, to_list_array
from starmill.functions.buckets import DEFAULT_SEED, explode_range, hash_bucket
from starmill.operators.joins import repartition_for_fan_out, look_up
from starmill.operators.selection import PAIR_KEY
from starmill.operators.sizing import deduplicate_and_repartition, choose_num_partitions
from starmill.storage.scratch import materialize

# Approximate similarity of two unrelated customers due to popular movies alone.
BACKGROUND_SIMILARITY = 0.2
MEMBERS_PER_TILE = 500


def find_near_duplicate_customers(
    ratings: DataFrame,
    threshold: float = 0.7,
    min_movies: int = 20,
    false_negative_rate: float = 0.02,
    members_per_tile: int = MEMBERS_PER_TILE,
) -> DataFrame:
    """Find customer pairs whose movie sets have a Jaccard similarity of at least `threshold`.

    The reported metrics are exact. A pair exactly at the threshold is missed with probability
    `false_negative_rate`; more similar pairs are missed far less often.
    """
    if not 0 < threshold < 1:
        raise ValueError(
            f"threshold must lie strictly between 0 and 1, not {threshold}"
        )
    customers = materialize(
        _collect_customer_histories(ratings, min_movies), "histories"
    )
    distinct_histories = customers.groupBy("history").agg(
        first("movies").alias("movies"), _tile_count(count("*"), members_per_tile)
    )
    histories = materialize(distinct_histories, "distinct-histories")
    n_bands, hashes_per_band = _choose_lsh_params(
        histories.count(), threshold, false_negative_rate
    )
    candidates = _find_lsh_candidates(
        histories, n_bands, hashes_per_band, members_per_tile
    )
    scored_pairs = _verified(materialize(candidates, "candidates"), histories)
    identical_pairs = histories.selectExpr(
        *(f"{name} AS {name}_{side}" for name in ("history", "tiles") for side in "ab"),
        "bigint(size(movies)) AS n_common",
        "1d AS jaccard",
    )
    similar_pairs = scored_pairs.filter(col("jaccard") >= threshold).unionByName(
        identical_pairs
    )
    return _expand_to_customer_pairs(similar_pairs, customers, histories)


def _collect_customer_histories(ratings: DataFrame, min_movies: int) -> DataFrame:
    """Collect and hash each customer's movie set, whose size is bounded by the catalogue size."""
    movies = sort_array(collect_set("movie_id")).alias("movies")
    return (
        deduplicate_and_repartition(ratings.select(*PAIR_KEY), "customer_id")
        .groupBy("customer_id")
        .agg(movies)
        .filter(size("movies") >= min_movies)
        .withColumn("history", unhex(md5(col("movies").cast("string"))))
    )


def _choose_lsh_params(
    n_histories: int, threshold: float, false_negative_rate: float
) -> tuple[int, int]:
    """Return the band count and band size. Bands grow with the data to limit false positives."""
    hashes_per_band = max(
        4, math.ceil(math.log(n_histories + 1, 1 / BACKGROUND_SIMILARITY))
    )
    n_bands = math.ceil(
        math.log(false_negative_rate) / math.log1p(-(threshold**hashes_per_band))
    )
    return n_bands, hashes_per_band


def _find_lsh_candidates(
    histories: DataFrame, n_bands: int, hashes_per_band: int, members_per_tile: int
) -> DataFrame:
    """Return distinct pairs of histories whose MinHash signatures match in at least one band."""

    def add_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            band_keys = _compute_band_keys(batch["movies"], n_bands, hashes_per_band)
            yield pa.record_batch(
                {"history": batch["history"], "bands": to_list_array(band_keys)}
            )

    signatures = histories.mapInArrow(
        add_band_keys, "history binary, bands array<bigint>"
    )
    n_partitions = choose_num_partitions(
        histories.sparkSession, histories.count() * n_bands
    )
    band_collisions = (
        signatures.select("history", explode("bands").alias("band"))
        .repartition(n_partitions, "band")
        .withColumn("size", count("*").over(Window.partitionBy("band")))
        .filter("size > 1")
        .select("history", "band", _tile_count(col("size"), members_per_tile))
    )
    bucket_members = materialize(band_collisions, "shared-bands")
    assigned_tile = hash_bucket(col("tiles"), "history")
    all_tiles = explode_range(0, col("tiles") - 1)
    left, right = (
        bucket_members.select(
            "band",
            col("history").alias(f"history_{side}"),
            assigned_tile.alias(f"tile_{side}"),
            all_tiles.alias(f"tile_{other_side}"),
        )
        for side, other_side in ("ab", "ba")
    )
    join_keys = ["band", "tile_a", "tile_b"]
    pairs = repartition_for_fan_out(left, *join_keys).join(right, join_keys)
    return (
        pairs.filter("history_a < history_b")
        .select("history_a", "history_b")
        .distinct()
    )


def _verified(candidates: DataFrame, histories: DataFrame) -> DataFrame:
    for side in "ab":
        renamed = histories.toDF(*(f"{name}_{side}" for name in histories.columns))
        candidates = look_up(candidates, renamed, f"history_{side}")
    n_common = size(array_intersect("movies_a", "movies_b")).cast("bigint")
    jaccard = n_common / (size("movies_a") + size("movies_b") - n_common)
    metrics = {"n_common": n_common, "jaccard": jaccard}
    return candidates.withColumns(metrics).drop("movies_a", "movies_b")


def _expand_to_customer_pairs(
    history_pairs: DataFrame, customers: DataFrame, histories: DataFrame
) -> DataFrame:
    """Expand history pairs into customer pairs by joining on history and tile."""
    members = look_up(customers.drop("movies"), histories.drop("movies"), "history")
    tile_cols = {
        f"tile_{side}": explode_range(0, col(f"tiles_{side}") - 1) for side in "ab"
    }
    pairs = history_pairs.withColumns(tile_cols)
    for side in "ab":
        tiled_customers = members.select(
            col("history").alias(f"history_{side}"),
            hash_bucket(col("tiles"), "customer_id").alias(f"tile_{side}"),
            col("customer_id").alias(f"owner_{side}"),
        )
        join_keys = [f"history_{side}", f"tile_{side}"]
        pairs = repartition_for_fan_out(pairs, *join_keys).join(
            tiled_customers, join_keys
        )
    return pairs.filter("history_a != history_b OR owner_a < owner_b").select(
        least("owner_a", "owner_b").alias("customer_a"),
        greatest("owner_a", "owner_b").alias("customer_b"),
        "n_common",
        "jaccard",
    )


def _tile_count(group_size: Column, members_per_tile: int) -> Column:
    return ceil(group_size / members_per_tile).cast("int").alias("tiles")


def _compute_band_keys(
    histories: pa.Array, n_bands: int, hashes_per_band: int
) -> np.ndarray:
    """Return a (histories, bands) array of keys, each a hash of the band's MinHash values."""
    movie_ids, movie_indices = np.unique(flatten_lists(histories), return_inverse=True)
    lengths = list_lengths(histories)
    offsets = np.cumsum(lengths) - lengths
    hashes = movie_ids.astype(np.uint64) + np.uint64(DEFAULT_SEED)
    keys = np.empty((len(lengths), n_bands), np.uint64)
    for band in range(n_bands):
        key = np.full(len(lengths), band, np.uint64)
        for _ in range(hashes_per_band):
            hashes = _splitmix64(hashes)
            key = _splitmix64(key) ^ np.minimum.reduceat(hashes[movie_indices], offsets)
        keys[:, band] = key
    return keys.view(np.int64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each value with one step of the SplitMix64 generator."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
