"""Joins between a large, skewed fact table and a lookup table with one row per key."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from starmill.functions.buckets import DEFAULT_SEED, explode_range, hash_bucket
from starmill.storage.scratch import materialize

MIN_ROWS_PER_SALT = 20_000
SALTS_PER_PARTITION = 4
SAMPLES_PER_SALT = 50


def look_up(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join `lookup` to `facts`, handling skewed join keys.

    A lookup within the session's broadcast threshold is broadcast, so `facts` is not shuffled.
    A larger one uses `salted_join`. `how` is 'inner', 'left', 'semi' or 'anti'.
    If the approximate row `count` per key is known, pass it as `sizes` to save a scan of `facts`.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), on, how)
    return salted_join(facts, lookup, on, how, sizes)


def materialize_for_broadcast(lookup: DataFrame) -> DataFrame:
    """Materialize `lookup` if its estimated size would otherwise prevent a broadcast.

    Spark estimates an aggregate's size from its input, so even one row per movie can look huge.
    """
    return lookup if fits_broadcast(lookup) else materialize(lookup, "lookup")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's planned size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    min_rows_per_salt: int = MIN_ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join that salts each skewed key, including null, across several tasks.

    The salt is derived from the input partition ID, so it separates even identical rows and is
    deterministic across task retries.
    """
    keys = [on] if isinstance(on, str) else on
    sizes = (
        _estimate_key_counts(facts, keys, min_rows_per_salt) if sizes is None else sizes
    )
    skewed_keys = _find_skewed_keys(sizes, keys, min_rows_per_salt)
    if not len(skewed_keys):
        return facts.join(lookup, keys, how)
    skewed_keys = broadcast(facts.sparkSession.createDataFrame(skewed_keys))
    join_condition = [col(key).eqNullSafe(col("_heavy")[key]) for key in keys]
    n_salts = coalesce("_salts", lit(1)).cast("int")
    salted_facts = facts.join(skewed_keys, join_condition, "left").select(
        *facts.columns, hash_bucket(n_salts, spark_partition_id()).alias("_salt")
    )
    replicated_lookup = lookup.join(skewed_keys, join_condition, "left").select(
        *lookup.columns, explode_range(0, n_salts - 1).alias("_salt")
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, as Spark would coalesce partitions by their current size."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def frequent_keys(facts: DataFrame, keys: list[str], threshold: int) -> DataFrame:
    """Materialize the keys whose row count, estimated from a sample, exceeds `threshold`."""
    key_counts = _estimate_key_counts(facts, keys, threshold)
    return materialize(
        key_counts.filter(col("count") > threshold).select(*keys), "frequent-keys"
    )


def _estimate_key_counts(
    facts: DataFrame, keys: list[str], min_rows_per_salt: int
) -> DataFrame:
    fraction = min(1.0, SAMPLES_PER_SALT / min_rows_per_salt)
    sampled_keys = facts.select(*keys).sample(fraction, DEFAULT_SEED)
    return sampled_keys.groupBy(*keys).agg((count("*") / fraction).alias("count"))


def _find_skewed_keys(
    sizes: DataFrame, keys: list[str], min_rows_per_salt: int
) -> pa.Table:
    """Return the keys that fill more than a quarter of a partition, with their salt counts.

    There can be at most four such keys per partition. Their row counts are estimates, which
    affects only the partitioning and never the join result.
    """
    rows_per_salt = sizes.agg(
        F.sum("count") / (SALTS_PER_PARTITION * get_shuffle_partitions(sizes))
    )
    n_salts = ceil(
        col("count") / greatest(rows_per_salt.scalar(), lit(min_rows_per_salt))
    )
    salt_counts = sizes.select(struct(*keys).alias("_heavy"), n_salts.alias("_salts"))
    return salt_counts.filter(col("_salts") > 1).toArrow()


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
