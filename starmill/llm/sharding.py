"""Shuffle a corpus into shards with a two-pass external shuffle, using only DataFrame functions.

The first pass hash-partitions records, using a seed, into buckets that fit in memory. The second
shuffles each bucket with Fisher-Yates. Concatenating the buckets gives a uniformly random
permutation of all records, which is split into shards whose row counts differ by at most one.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    get,
    lit,
    octet_length,
    posexplode,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starmill.functions.buckets import DEFAULT_SEED, hash_bucket
from starmill.llm.columns import evaluate_once
from starmill.operators.joins import look_up
from starmill.operators.ordering import with_row_index
from starmill.storage.scratch import materialize

BUCKET_BYTES = 16 * 2**20
RECORD_OVERHEAD = 16

_BUCKETS_PER_RUN = 4096
# A bucket above twice the mean record count plus this margin indicates skew, not random variation.
_SPARE_RECORDS = 64
# A record moves at most about ln(bucket size) times; the probability of 64 moves is below 1e-20.
_MAX_MOVES = 64


def record_size(text_col: str = "text") -> Column:
    """Return the text's size in UTF-8 bytes (0 for null) plus a fixed per-record overhead."""
    return coalesce(octet_length(text_col), lit(0)).cast("bigint") + RECORD_OVERHEAD


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = DEFAULT_SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle the rows and assign each a `shard` and a consecutive `slot` in it, both zero-based.

    The order depends only on the rows, `seed` and `bucket_bytes`, not on the cluster or the
    storage layout. `docs` is scanned three times, once for `doc_id` only, and shuffled once.

    Null, empty and duplicate texts are kept and distributed by id like any other record. Rows with
    a duplicate or null `doc_id` get separate slots, and are redistributed if they skew a bucket.
    Existing `shard` and `slot` columns are replaced. With fewer rows than shards, some shards
    stay empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    n_rows, n_bytes = docs.agg(count("*"), F.sum(record_size())).first()
    n_buckets = max(n_shards, ceil((n_bytes or 0) / bucket_bytes))
    n_partitions = max(n_shards, ceil((n_bytes or 0) / max(bucket_bytes, BUCKET_BYTES)))
    sort_key = struct("doc_id", xxhash64("text"))
    bucketed = docs.drop("shard", "slot").select(
        hash_bucket(n_buckets, lit(seed), "doc_id").alias("bucket"),
        struct(sort_key.alias("key"), struct("*").alias("row")).alias("record"),
    )
    sizes = _bucket_sizes(bucketed)
    skewed_buckets = sizes.filter(
        col("n") > 2 * n_rows / n_buckets + _SPARE_RECORDS
    ).select("bucket")
    if not skewed_buckets.isEmpty():
        bucketed = _rebalance_skewed_buckets(bucketed, skewed_buckets, n_buckets, seed)
        sizes = _bucket_sizes(bucketed)
    offsets = _bucket_offsets(sizes).repartitionById(n_partitions, "bucket")
    buckets = (
        bucketed.repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .agg(array_sort(collect_list("record"), _compare_by_key).alias("records"))
        .join(offsets.hint("shuffle_hash"), "bucket")
    )
    permutation = fisher_yates(size("records"), xxhash64(lit(seed), "bucket"))
    shuffled = transform(permutation, lambda index: col("records")[index]["row"])
    indexed = buckets.select(
        "before", posexplode(shuffled).alias("index", "row")
    ).select("row", (col("before") + col("index")).alias("position"))
    shard_expr = f"(position * {n_shards} div {max(n_rows, 1)})"
    shard_start_expr = f"({shard_expr} * {n_rows} + {n_shards - 1}) div {n_shards}"
    return indexed.selectExpr(
        "row.*", f"int({shard_expr}) AS shard", f"position - {shard_start_expr} AS slot"
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by `shard`, with each file sorted by `slot`, and read it back.

    `path` must not exist yet.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def swap_index(step: Column, seed: Column) -> Column:
    """Return the index, from 0 to `step` inclusive, to swap with at that Fisher-Yates step."""
    return hash_bucket(step + 1, seed, step)


def fisher_yates(n: Column, seed: Column) -> Column:
    """Return the array 0 to n - 1 permuted by `for i in range(n): swap(a[i], a[swap_index(i)])`.

    SQL arrays are immutable, so replaying the swaps would take quadratic time. This computes the
    result with two sorts instead. Step i moves item i to its target, so a position's final value is
    the last step that targeted it. If there is none, it is the value its own step displaced: the
    previous step with the same target or, failing that, the value the target's own step displaced.
    """

    def resolve_swaps(targets: Column, previous: Column) -> Column:
        def trace_back(step: Column, _: Column) -> Column:
            return when(previous[step].isNull(), targets[step]).otherwise(step)

        def get_final_value(position: Column) -> Column:
            step = aggregate(
                sequence(lit(0), lit(_MAX_MOVES)), n + position, trace_back
            )
            return coalesce(
                previous[step], raise_error("Shuffle again with another seed")
            )

        return transform(positions, get_final_value)

    # Steps n to 2n - 1 are read-only: step n + p looks up the final value at position p.
    positions = sequence(lit(0), n - 1)
    step_targets = concat(
        transform(positions, lambda step: swap_index(step, seed)), positions
    )
    return evaluate_once(
        step_targets,
        lambda targets: evaluate_once(
            _previous_occurrence_indices(targets),
            lambda previous: resolve_swaps(targets, previous),
        ),
    )


def _compare_by_key(left: Column, right: Column) -> Column:
    """Compare by key only: records arrive in any order, and other columns may not be orderable."""
    return (left["key"] > right["key"]).cast("int") - (left["key"] < right["key"]).cast(
        "int"
    )


def _previous_occurrence_indices(values: Column) -> Column:
    """Return the index of each element's previous occurrence, or null if there is none."""

    def find_previous_indices(sorted_entries: Column) -> Column:
        def with_previous(entry: Column, rank: Column) -> Column:
            preceding = get(sorted_entries, rank - 1)
            previous = when(preceding["value"] == entry["value"], preceding["index"])
            return struct(entry["index"].alias("index"), previous.alias("previous"))

        return sort_array(transform(sorted_entries, with_previous))["previous"]

    entries = transform(values, lambda v, i: struct(v.alias("value"), i.alias("index")))
    return evaluate_once(sort_array(entries), find_previous_indices)


def _bucket_sizes(bucketed: DataFrame) -> DataFrame:
    return materialize(bucketed.groupBy("bucket").agg(count("*").alias("n")), "buckets")


def _rebalance_skewed_buckets(
    bucketed: DataFrame, skewed_buckets: DataFrame, n_buckets: int, seed: int
) -> DataFrame:
    """Rehash duplicate ids in `skewed_buckets`, salting by rank to spread even identical rows.

    Other records stay in place; otherwise those buckets would end up holding mostly duplicates.
    """
    keyed = bucketed.withColumn("id_hash", xxhash64("record.key.doc_id"))
    id_counts = (
        look_up(keyed, skewed_buckets, "bucket", "semi").groupBy("id_hash").count()
    )
    duplicate_ids = materialize(id_counts.filter("count > 1"), "repeated")
    duplicates, others = (
        look_up(keyed, duplicate_ids, "id_hash", how) for how in ("semi", "anti")
    )
    ranked = with_row_index(duplicates, ["record.key"], "rank")
    salted_bucket = hash_bucket(n_buckets, lit(seed), "id_hash", "rank")
    return others.select("bucket", "record").union(
        ranked.select(salted_bucket, "record")
    )


def _bucket_offsets(sizes: DataFrame) -> DataFrame:
    """Compute each bucket's offset (`before`) by prefix sums within and across runs of buckets."""
    sizes = sizes.withColumn("run", floor(col("bucket") / _BUCKETS_PER_RUN))
    run_sizes = sizes.groupBy("run").agg(F.sum("n").alias("n"))
    run_offset = F.sum("n").over(Window.orderBy("run")) - col("n")
    offset_in_run = F.sum("n").over(Window.partitionBy("run").orderBy("bucket")) - col(
        "n"
    )
    return sizes.join(
        run_sizes.select("run", run_offset.alias("before_run")), "run"
    ).select("bucket", (col("before_run") + offset_in_run).alias("before"))
