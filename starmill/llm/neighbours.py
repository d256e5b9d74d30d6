"""Approximate nearest neighbour search by Euclidean distance, with a proximity graph per shard.

Vectors are hash-partitioned by id into shards of a fixed target size, so task memory and per-shard
recall are independent of corpus size, and even heavily duplicated vectors cause no skew. Each query
block is searched against every shard, and tasks emit only the top results per query.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, size

from starmill.functions.arrow import (
    list_lengths,
    flatten_lists,
    to_list_array,
    to_matrix,
)
from starmill.functions.buckets import explode_range, hash_bucket
from starmill.llm.batches import lengths_to_offsets
from starmill.llm.vamana import GraphSettings, ProximityGraph
from starmill.operators.joins import get_shuffle_partitions
from starmill.operators.ordering import top_n_per_group

SHARD_SIZE = 8192
QUERIES_PER_BLOCK = 16384
SEARCH_BEAM = 96
DEFAULT_SETTINGS = GraphSettings()

_TASKS_PER_GROUP = 4
_INDEX_SCHEMA = (
    "dimension int, shard int, node int, ids array<bigint>, vector array<double>, "
    "edges array<int>, is_entry boolean"
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    embeddings: DataFrame,
    shard_size: int = SHARD_SIZE,
    settings: GraphSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build an index from `vec_id` and `embedding`, one row per graph node. Store it for reuse.

    Identical vectors within a shard share a node. Larger shards make queries cheaper but tasks
    longer. Rows are skipped if the id is null or the vector is null, empty, all zeros or has a null
    or non-finite component. Other columns are ignored.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        ids = rows["vec_id"].to_numpy()
        vectors, row_to_node = np.unique(
            to_matrix(rows["vector"]), axis=0, return_inverse=True
        )
        graph = ProximityGraph.build(vectors, settings)
        node_ids = np.arange(graph.n, dtype=np.int32)
        offsets = lengths_to_offsets(np.bincount(row_to_node)).astype(np.int32)
        return pa.table(
            {
                "dimension": pa.repeat(rows["dimension"][0], graph.n),
                "shard": pa.repeat(rows["shard"][0], graph.n),
                "node": node_ids,
                "ids": pa.ListArray.from_arrays(
                    offsets, ids[np.lexsort([ids, row_to_node])]
                ),
                "vector": to_list_array(vectors),
                "edges": to_list_array(graph.edges),
                "is_entry": np.isin(node_ids, graph.entries),
            }
        )

    valid_embeddings = _filter_valid_embeddings(embeddings)
    n_shards = max(ceil(embeddings.count() / shard_size), 1)
    sharded = valid_embeddings.withColumn("shard", hash_bucket(n_shards, "vec_id"))
    return _repartition_and_group(sharded, n_shards, "dimension", "shard").applyInArrow(
        build_shard, _INDEX_SCHEMA
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, beam_width: int = SEARCH_BEAM
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns `query_id`, `rank` (starting at 1), `vec_id` and `score` (the distance).

    Queries follow the same schema and validation rules as `build_index`. Each query is searched
    against all vectors of the same dimension, excluding its own id, and returns all of them if
    there are at most `k`. Scores use double precision, and ties are broken by the smaller id.
    Duplicate ids count once, at their minimum distance. An empty index or query set gives no rows.
    """

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(query_block):
            return _SEARCH_RESULT_SCHEMA.empty_table()
        shard = _ShardIndex(nodes)
        batches = query_block.combine_chunks().to_batches(shard.graph.batch_size)
        return pa.concat_tables(
            shard.nearest(batch, k + 1, max(beam_width, k + 1)) for batch in batches
        )

    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    n_blocks = max(ceil(queries.count() / QUERIES_PER_BLOCK), 1)
    shards = index.withColumn("block", explode_range(0, n_blocks - 1))
    query_blocks = (
        _filter_valid_embeddings(queries)
        .withColumn("block", hash_bucket(n_blocks, "vec_id"))
        .withColumn("shard", explode_range(0, n_shards - 1))
    )
    group_args = (n_shards * n_blocks, "dimension", "shard", "block")
    cogrouped = _repartition_and_group(shards, *group_args).cogroup(
        _repartition_and_group(query_blocks, *group_args)
    )
    pairs = (
        cogrouped.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        .filter("vec_id != query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    top_k = top_n_per_group(pairs, ["query_id"], ["score", "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


class _ShardIndex:
    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by("node")
        self._ids = nodes["ids"].combine_chunks()
        self._vectors = to_matrix(nodes["vector"])
        self._lowest_id = pc.list_element(self._ids, 0).to_numpy()
        edges = flatten_lists(nodes["edges"]).reshape(len(nodes), -1)
        self.graph = ProximityGraph(
            self._vectors, edges, np.flatnonzero(nodes["is_entry"])
        )

    def nearest(self, queries: pa.RecordBatch, n: int, beam_width: int) -> pa.Table:
        """Rerank each query's beam search results by exact distance and keep the top `n` nodes.

        Returns the `n` smallest ids of each of those nodes.
        """
        query_vectors = to_matrix(queries["vector"])
        candidates = self.graph.search(query_vectors, beam_width)
        query_rows = np.nonzero(candidates < self.graph.n)[0]
        node_ids = candidates[candidates < self.graph.n]
        distances = np.linalg.norm(
            self._vectors[node_ids] - query_vectors[query_rows], axis=1
        )
        order = np.lexsort([self._lowest_id[node_ids], distances, query_rows])
        top_indices = order[
            np.arange(len(query_rows)) - np.searchsorted(query_rows, query_rows) < n
        ]
        ids = pc.list_slice(self._ids, 0, n).take(node_ids[top_indices])
        top_indices = np.repeat(top_indices, list_lengths(ids))
        columns = [
            queries["vec_id"].take(query_rows[top_indices]),
            flatten_lists(ids),
            distances[top_indices],
        ]
        return pa.table(columns, schema=_SEARCH_RESULT_SCHEMA)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("vector")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return (
        embeddings.select(
            col("vec_id").cast("bigint"),
            col("embedding").cast("array<double>").alias("vector"),
        )
        .filter(
            col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
        )
        .withColumn("dimension", size(vector))
    )


def _repartition_and_group(df: DataFrame, n_groups: int, *keys: str):
    """Repartition and group by `keys`. Groups are small but CPU-heavy, so aim for one per task."""
    n_partitions = min(
        _TASKS_PER_GROUP * n_groups, max(get_shuffle_partitions(df), n_groups)
    )
    return df.repartition(n_partitions, *keys).groupBy(*keys)
