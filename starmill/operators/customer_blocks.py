"""The rating matrix partitioned into customer blocks for repeated matrix multiplication.

Cells are shuffled once, serialized into compressed chunks and cached on the executors. Each pass
sends a block the vectors of its movies, deserializes one chunk at a time and returns one sum per
movie. A popular movie is spread across all blocks, and a customer who exceeds the chunk size has at
most one cell per movie, so neither can overload a task. Large catalogues use more blocks.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, least, lit

from starmill.functions.buckets import hash_bucket
from starmill.operators.selection import PAIR_KEY, union_all
from starmill.session import default_settings
from starmill.sources.tables import create_local_dataframe
from starmill.storage.scratch import IterationState, cached

MIN_ROWS_PER_BLOCK = 40_000
MAX_ROWS_PER_BLOCK = 4_000_000
MAX_MOVIES_PER_BLOCK = 200_000
CUSTOMERS_PER_PART = 200_000
CELLS_PER_CHUNK = 50_000
SUMS_PER_STEP = 10_000

# With any lower limit, Spark recomputes the batch size after every row, which costs several times
# as much as sending the row. Cells are narrow enough that the row limit keeps their batches small.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}


class CustomerChunk(NamedTuple):
    """All cells for a subset of customers.

    `starts` holds each customer's start offset, and `movie` indexes into the movie vectors.
    """

    customers: pa.Array
    starts: np.ndarray
    customer: np.ndarray
    movie: np.ndarray
    cells: pa.Table


@dataclass(frozen=True)
class CustomerBlocks:
    cells: DataFrame
    packed: DataFrame
    n_cells: int
    n_blocks: int
    scope: tuple[str, ...] = ()
    owners: DataFrame | None = None
    n_parts: int = 1

    def with_scope(self, df: DataFrame) -> DataFrame:
        """Add the scope of each row's `block` and the block range allocated to that scope."""
        return df.join(broadcast(self.owners), "block") if self.scope else df

    def movie_links(self) -> DataFrame:
        """Return the distinct (`block`, `movie_id`) pairs."""
        return self.packed.select(
            "block", explode("movies").alias("movie_id")
        ).distinct()

    def meet(
        self,
        vectors: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the serialized chunks with `vectors` by block and apply `func` to each group.

        `vectors` has one row per (`block`, `movie_id`) pair. Use `iter_customer_chunks` to read
        the chunks.
        """
        grouped_vectors = vectors.repartitionById(self.n_blocks, "block").groupBy(
            "block"
        )
        # Re-alias the columns to avoid ambiguity when `vectors` derives from the same cells.
        grouped_chunks = (
            self.packed.select("block", "slab").toDF("block", "slab").groupBy("block")
        )
        return grouped_chunks.cogroup(grouped_vectors).applyInArrow(func, schema)

    def meet_in_parts(
        self,
        vectors: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run `meet` on about `CUSTOMERS_PER_PART` customers at a time, for per-customer output."""
        parts = (
            self.packed.filter(col("part") == part) for part in range(self.n_parts)
        )
        return union_all(
            *(
                replace(self, packed=chunks).meet(vectors, func, schema)
                for chunks in parts
            )
        )

    def by_movie(
        self, sums: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to batches of about `SUMS_PER_STEP` rows of `sums`.

        Each batch holds all rows for a subset of the movies in one scope.
        """

        def apply_in_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _rebatch_on_key_boundaries(batches, "movie_id", SUMS_PER_STEP):
                yield from func(pa.Table.from_batches([batch])).to_batches()

        partition_id = _place("movie_id", self.n_blocks, self.scope)
        partitioned = (
            self.with_scope(sums)
            .repartitionById(self.n_blocks, partition_id)
            .select(*sums.columns)
        )
        return partitioned.sortWithinPartitions("movie_id").mapInArrow(
            apply_in_batches, schema
        )


@contextmanager
def customer_blocks(
    cells: DataFrame,
    rows_per_block: int = MAX_ROWS_PER_BLOCK,
    scope: Sequence[str] = (),
) -> Iterator[CustomerBlocks]:
    """Partition `cells` into customer blocks and cache them for the duration of the context.

    Customers with many cells must not have duplicate movies. The cells are materialized first,
    which keeps each pass's query plan short and makes a lost block cheap to recompute.
    Each value of the non-null `scope` columns is a separate matrix with its own blocks.
    """
    state = IterationState(cells.sparkSession, "cells")
    cells = state.advance(cells)
    n_rows = cells.count()
    n_cores = cells.sparkSession.sparkContext.defaultParallelism
    # Use at least two blocks: with one, Spark would not treat the data as already partitioned.
    n_blocks = math.ceil(
        max(n_rows / rows_per_block, min(n_cores, n_rows / MIN_ROWS_PER_BLOCK), 2)
    )
    if n_blocks > n_cores:
        n_blocks += -n_blocks % n_cores
    n_blocks = _scale_blocks_to_movie_limit(
        cells.select("movie_id", *scope), n_rows, n_blocks
    )
    assigned_cells, allocations = cells, None
    if scope:
        allocations, n_blocks = _allocate_blocks(
            cells.select(*scope), n_blocks, rows_per_block
        )
        assigned_cells = cells.join(
            broadcast(allocations.filter("block = first_block")), list(scope)
        )
    block = _place("customer_id", n_blocks, scope).alias("block")
    assigned_cells = assigned_cells.select(*cells.drop(*scope).columns, block)
    sorted_cells = assigned_cells.repartitionById(
        n_blocks, "block"
    ).sortWithinPartitions("customer_id")
    schema = f"block int, part int, movies array<{dict(cells.dtypes)['movie_id']}>, slab binary"
    packed = sorted_cells.mapInArrow(_packed_slabs, schema).repartitionById(
        n_blocks, "block"
    )
    with ExitStack() as stack:
        with default_settings(cells.sparkSession, _ARROW_BATCH_CONF):
            cached_chunks = stack.enter_context(
                cached(packed.sortWithinPartitions("block"))
            )
            # The planner only sees the existing partitioning once the cache is populated.
            n_parts = cached_chunks.agg(F.max("part") + 1).first()[0] or 1
        yield CustomerBlocks(
            cells, cached_chunks, n_rows, n_blocks, tuple(scope), allocations, n_parts
        )
    state.discard()


def iter_customer_chunks(
    packed: pa.Table, vectors: pa.Table
) -> Iterator[CustomerChunk]:
    """Deserialize a block into chunks small enough to allocate one matrix per customer."""
    movie_ids = vectors["movie_id"].combine_chunks()
    for serialized_chunk in packed["slab"]:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        cells = pa.ipc.open_stream(
            serialized_chunk.as_buffer(), options=options
        ).read_all()
        customers, movies = (cells[name].chunk(0) for name in PAIR_KEY)
        customer_codes = customers.indices.to_numpy().astype(np.intp)
        vector_idx = (
            pc.index_in(movies.dictionary, movie_ids).to_numpy().astype(np.intp)
        )
        yield CustomerChunk(
            customers.dictionary,
            np.flatnonzero(np.diff(customer_codes, prepend=-1)),
            customer_codes,
            vector_idx.take(movies.indices.to_numpy()),
            cells.drop_columns(PAIR_KEY),
        )


def _scale_blocks_to_movie_limit(movies: DataFrame, n_rows: int, n_blocks: int) -> int:
    """Double `n_blocks` until the average block has at most `MAX_MOVIES_PER_BLOCK` movies.

    `movies` has a row per cell. A movie is in no more blocks than it has cells.
    """
    candidates = []
    while n_rows > n_blocks * MAX_MOVIES_PER_BLOCK:
        candidates.append(n_blocks)
        n_blocks *= 2
    if not candidates:
        return n_blocks
    cell_counts = movies.groupBy(*movies.columns).count()
    link_counts = cell_counts.agg(
        *(F.sum(least("count", lit(n))) for n in candidates)
    ).first()
    valid_candidates = (
        n
        for n, n_links in zip(candidates, link_counts)
        if n_links <= n * MAX_MOVIES_PER_BLOCK
    )
    return next(valid_candidates, n_blocks)


def _allocate_blocks(
    scopes: DataFrame, n_blocks: int, rows_per_block: int
) -> tuple[DataFrame, int]:
    """Allocate about `n_blocks` blocks to the scopes in proportion to their row counts.

    Return a DataFrame with one row per block, and the number of blocks.
    """
    scope_counts = scopes.groupBy(*scopes.columns).count().collect()
    n_rows = sum(count for *_, count in scope_counts)
    allocations = []
    for *scope, count in scope_counts:
        first_block = len(allocations)
        n = max(math.ceil(count / rows_per_block), round(n_blocks * count / n_rows))
        allocations += [
            (block, first_block, n, *scope)
            for block in range(first_block, first_block + n)
        ]
    schema = f"block int, first_block int, n_blocks int, {scopes.schema.toNullable().toDDL()}"
    return (
        create_local_dataframe(scopes.sparkSession, allocations, schema),
        len(allocations) or n_blocks,
    )


def _place(key: str, n_blocks: int, scope: Sequence[str]) -> Column:
    """Hash `key` evenly to a block, within the block range of the row's scope if it has one."""
    if scope:
        return col("first_block") + hash_bucket(col("n_blocks"), key)
    return hash_bucket(n_blocks, key)


def _packed_slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a block into one row per chunk. IDs are dictionary-encoded once, not per pass."""
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    n_customers = 0
    for cells in _rebatch_on_key_boundaries(batches, "customer_id", CELLS_PER_CHUNK):
        ids = {name: cells[name].dictionary_encode() for name in PAIR_KEY}
        values = cells.drop_columns(["block", *PAIR_KEY])
        encoded = pa.record_batch(ids | dict(zip(values.column_names, values.columns)))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, encoded.schema, options=options) as writer:
            writer.write_batch(encoded)
        movies = ids["movie_id"].dictionary
        yield pa.record_batch(
            {
                "block": cells["block"][:1],
                "part": pa.array([n_customers // CUSTOMERS_PER_PART], pa.int32()),
                "movies": pa.ListArray.from_arrays([0, len(movies)], movies),
                "slab": [sink.getvalue().to_pybytes()],
            }
        )
        n_customers += len(ids["customer_id"].dictionary)


def _rebatch_on_key_boundaries(
    batches: Iterator[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key`, splitting at the first key change after `batch_size` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) > batch_size:
            rows = pa.concat_batches(buffer)
            tail_keys = rows[key][batch_size - 1 :]
            end = batch_size - 1 + pc.equal(tail_keys, tail_keys[0]).true_count
            if end == len(rows):
                break
            yield rows[:end]
            buffer = [rows[end:]]
    if buffer:
        yield pa.concat_batches(buffer)
