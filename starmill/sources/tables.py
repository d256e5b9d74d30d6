"""Readers for the input tables, each stored as a `<name>.parquet` file or directory."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.schemas import TABLE_SCHEMAS
from starmill.storage.published import current_paths

BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a plain Parquet table, or the current version of a published table."""
    paths = current_paths(spark, f"{data_dir}/{name}.parquet")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(*paths)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the table's existing files, oldest first, and any files added later."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file stream source requires a plain path to be a directory; a glob can also match a file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register `tables` as temporary views and run a SQL statement against them.

    `params` are bound to the statement's `:name` markers, so quotes in them are not parsed as SQL.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(params or {}))
