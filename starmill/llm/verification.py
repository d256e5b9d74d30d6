"""Verify groups of near-duplicate candidates and emit confirmed edges, without shuffling pairs.

Each group is split into tiles of bounded size. Within a tile, pairs are first compared by
signature, one batch of hashes at a time, and pruned once the posterior rules them out. Text is
joined only to documents with a remaining pair, and exact Jaccard similarity is checked only for
pairs that are not yet connected. A tile of n documents therefore yields fewer than n edges.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, least, lit, when

from starmill.functions.buckets import explode_range, hash_bucket
from starmill.llm.batches import to_python
from starmill.llm.minhash import HASHES_PER_BATCH, SimilaritySettings, shingles
from starmill.operators.joins import (
    repartition_for_fan_out,
    look_up,
    materialize_for_broadcast,
)

DOCUMENTS_PER_BLOCK = 256
SHINGLES_PER_BLOCK = 300_000

_ROWS_PER_BATCH = 4096
_TILE_COLUMNS = ("group", "left", "right")


class _TileMember(NamedTuple):
    """A document in the tile that pairs the blocks `left` and `right` of a group."""

    group: int
    left: int
    right: int
    block: int
    band: int
    doc_id: int
    component: int
    n_shingles: int
    signature: bytes
    text: bytes = b""


def verify_candidate_pairs(
    groups: DataFrame,
    docs: DataFrame,
    similarity: SimilaritySettings,
    documents_per_block: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return edges (`high`, `low`) connecting the components of each similar pair that has a probe.

    `groups` has columns `group`, `doc_id`, `n_shingles`, `component`, `is_probe` and `band`. A pair
    is checked only if `band` is its first matching band, or is -1. `docs` provides the `signature`
    and `text` for every `doc_id`.
    """
    verifier = _TileVerifier(similarity)
    screening_cols = _TileMember._fields[:-1]
    tiles = (
        _assign_tiles(groups, documents_per_block)
        .join(docs, "doc_id")
        .select(*screening_cols)
    )
    candidates = _partition_by_tile(tiles).mapInArrow(verifier.screen, tiles.schema)
    with_text = candidates.join(
        docs.select("doc_id", col("text").cast("binary")), "doc_id"
    )
    return _partition_by_tile(with_text.select(*_TileMember._fields)).mapInArrow(
        verifier.confirm, "high bigint, low bigint"
    )


def _assign_tiles(groups: DataFrame, documents_per_block: int) -> DataFrame:
    """Hash probes and non-probes into separate blocks; pair each probe block with every block."""
    is_probe = col("is_probe")
    block_fraction = greatest(
        lit(1 / documents_per_block),
        least(col("n_shingles") / SHINGLES_PER_BLOCK, lit(1)),
    )

    def count_blocks(condition: Column) -> Column:
        return greatest(ceil(F.sum(when(condition, block_fraction))), lit(1)).cast(
            "int"
        )

    block_counts = groups.groupBy("group").agg(
        count_blocks(is_probe).alias("p"), count_blocks(~is_probe).alias("q")
    )
    large_groups = materialize_for_broadcast(block_counts.filter("p + q > 2"))
    with_block_counts = look_up(groups, large_groups, "group", "left").fillna(
        1, ["p", "q"]
    )
    p, q = col("p"), col("q")
    block = when(is_probe, hash_bucket(p, "doc_id")).otherwise(
        p + hash_bucket(q, "doc_id")
    )
    return (
        with_block_counts.withColumn("block", block)
        .withColumn("other", explode_range(0, when(is_probe, p + q).otherwise(p) - 1))
        .withColumns(
            {"left": least("block", "other"), "right": greatest("block", "other")}
        )
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return repartition_for_fan_out(members, *_TILE_COLUMNS).sortWithinPartitions(
        *_TILE_COLUMNS
    )


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[list[_TileMember]]:
    members = (
        _TileMember(*row)
        for batch in batches
        for row in zip(*map(to_python, batch.columns))
    )
    tiles = (list(tile) for _, tile in groupby(members, attrgetter(*_TILE_COLUMNS)))
    return (tile for tile in tiles if len(tile) > 1)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for _, indexed_rows in groupby(
        enumerate(rows), lambda entry: entry[0] // _ROWS_PER_BATCH
    ):
        columns = zip(*(row for _, row in indexed_rows))
        yield pa.record_batch(
            [pa.array(*pair) for pair in zip(columns, schema.types)], schema
        )


class _TileVerifier:
    """Screens and confirms candidate pairs in the tiles of one partition."""

    def __init__(self, similarity: SimilaritySettings):
        self._shingle_words = similarity.shingle_words
        self._least, self._whole = similarity.ratio.as_integer_ratio()
        self._bands, self._width = similarity.banding()
        self._least_matches = similarity.least_matches()

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Return the tile members in at least one pair that passes signature screening."""
        types = [pa.int64(), *[pa.int32()] * 4, *[pa.int64()] * 3, pa.binary()]
        candidates = (
            tile[i]
            for tile in _iter_tiles(batches)
            for i in np.unique(self._plausible_pairs(tile))
        )
        return _to_record_batches(
            candidates, pa.schema(zip(_TileMember._fields, types))
        )

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (edge for tile in _iter_tiles(batches) for edge in self._links(tile))
        return _to_record_batches(
            edges, pa.schema({"high": pa.int64(), "low": pa.int64()})
        )

    def _plausible_pairs(self, tile: list[_TileMember]) -> np.ndarray:
        """Return index pairs that meet every hash batch's threshold, by descending match count."""
        columns = _TileMember(*zip(*tile))
        block, component, size = map(
            np.array, (columns.block, columns.component, columns.n_shingles)
        )
        left = np.flatnonzero(block == tile[0].left)
        right = np.flatnonzero(block == tile[0].right)
        a = np.repeat(left, len(right))
        b = np.tile(right, len(left))
        smaller = np.minimum(size[a], size[b])
        larger = np.maximum(size[a], size[b])
        is_eligible = (component[a] != component[b]) & (
            smaller * self._whole >= larger * self._least
        )
        pairs = np.column_stack([a, b])[
            is_eligible & ((a < b) | (tile[0].left != tile[0].right))
        ]
        signatures = np.frombuffer(b"".join(columns.signature), np.uint8).reshape(
            len(tile), -1
        )
        matches = np.zeros(len(pairs), np.int64)
        for batch_idx, min_matches in enumerate(self._least_matches):
            if not len(pairs):
                return pairs
            batch = signatures[
                :, batch_idx * HASHES_PER_BATCH : (batch_idx + 1) * HASHES_PER_BATCH
            ]
            matches += (batch[pairs[:, 0]] == batch[pairs[:, 1]]).sum(1)
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
        pairs = pairs[np.argsort(-matches)]
        if tile[0].band < 0:
            return pairs
        bands = (
            signatures[:, : self._bands * self._width].copy().view(f"S{self._width}")
        )
        first_matching_band = np.argmax(
            bands[pairs[:, 0]] == bands[pairs[:, 1]], axis=1
        )
        return pairs[first_matching_band == np.array(columns.band)[pairs[:, 0]]]

    def _links(self, tile: list[_TileMember]) -> list[tuple[int, int]]:
        """Merge verified pairs with union-find; return (component, lowest connected id) edges."""
        shingle_ids: dict[tuple, int] = {}
        shingle_sets = [
            np.array(
                [shingle_ids.setdefault(s, len(shingle_ids)) for s in doc_shingles],
                np.int64,
            )
            for doc_shingles in (
                shingles(member.text, self._shingle_words) for member in tile
            )
        ]
        last_seen_in = np.full(len(shingle_ids), -1)
        parent: dict[int, int] = {}

        def find_root(component: int) -> int:
            while component in parent:
                parent[component] = component = parent.get(
                    parent[component], parent[component]
                )
            return component

        for a, b in self._plausible_pairs(tile).tolist():
            roots = find_root(tile[a].component), find_root(tile[b].component)
            if roots[0] == roots[1]:
                continue
            last_seen_in[shingle_sets[a]] = a
            intersection_size = np.count_nonzero(last_seen_in[shingle_sets[b]] == a)
            union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
            if (
                intersection_size
                and intersection_size * self._whole >= union_size * self._least
            ):
                parent[max(roots)] = min(roots)
        return [(component, find_root(component)) for component in list(parent)]
