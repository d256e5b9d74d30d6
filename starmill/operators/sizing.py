"""Shuffle partition sizing based on row counts.

Spark sizes partitions by compressed bytes. A rating takes a few bytes compressed but about a
hundred in a sort or a hash table, so a partition that looks small can need gigabytes of memory.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

MIN_ROWS_PER_TASK = 1_000
MAX_ROWS_PER_TASK = 1_000_000

_AQE_COALESCE_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the session's shuffle partition count, increased if needed to keep partitions small.

    Small inputs get fewer partitions, unless AQE partition coalescing is disabled.
    """
    base_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if all(spark.conf.get(key).lower() == "true" for key in _AQE_COALESCE_KEYS):
        base_partitions = min(base_partitions, n_rows / MIN_ROWS_PER_TASK)
    return math.ceil(max(n_rows / MAX_ROWS_PER_TASK, base_partitions, 2))


def deduplicate_and_repartition(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Drop duplicate rows and repartition by `partition_cols` into partitions of bounded size.

    Rows are first deduplicated per input partition, so a heavily duplicated row cannot cause skew.
    """
    n_partitions = choose_num_partitions(df.sparkSession, df.count())
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    partially_deduplicated = (
        with_partition_id.repartition(n_partitions, *with_partition_id.columns)
        .distinct()
        .drop("_origin")
    )
    return partially_deduplicated.repartition(n_partitions, *partition_cols).distinct()
