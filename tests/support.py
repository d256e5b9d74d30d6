"""Helpers for building small tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from starmill.schemas import TABLE_SCHEMAS
from starmill.sources.tables import create_local_dataframe

RATINGS_SCHEMA = "customer_id bigint, movie_id bigint, rating int"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def table(spark, name: str, values) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return create_local_dataframe(spark, values, TABLE_SCHEMAS[name])


def write_table(path: Path, name: str, values) -> None:
    columns = dict(field.split() for field in TABLE_SCHEMAS[name].split(","))
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in values], schema), path
    )


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(rows(df))


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_duckdb(data_dir, sql).to_pylist()]


def read_usable_ratings(data_dir: str, condition: str = "true") -> list[tuple]:
    """Return the (customer_id, movie_id, rating) tuples that are valid for training."""
    return query_rows(
        data_dir,
        f"""SELECT customer_id, movie_id, rating FROM ratings JOIN movies USING (movie_id)
        WHERE customer_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND {condition}""",
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point noise."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_cols = [f.name for f in actual.schema if pa.types.is_floating(f.type)]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.drop_columns(float_cols).to_pylist()
        == expected.drop_columns(float_cols).to_pylist()
    )
    for name in float_cols:
        assert (
            actual[name].is_null().to_pylist() == expected[name].is_null().to_pylist()
        )
        np.testing.assert_allclose(actual[name], expected[name], rtol=1e-9, atol=1e-12)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_operator_metrics(df: DataFrame) -> list[tuple[str, dict[str, int]]]:
    """Execute the query and return the description and metrics of each physical operator."""
    df.collect()
    as_java = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    operators = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            metrics = {
                name: metric.value() for name, metric in as_java(node.metrics()).items()
            }
            operators.append((node.simpleString(100), metrics))
            stack.extend(as_java(node.children()))
    return operators


def is_in_train_split(
    customer_id: int, movie_id: int, train_percent: int = 80, seed: int = 12345
) -> bool:
    """Apply the train/test split rule using Python's arbitrary-precision integers."""
    hash_input = 1000003 * customer_id + 7919 * movie_id + seed
    return 48271 * hash_input * hash_input % 2147483647 % 100 < train_percent


@contextmanager
def configured(spark, settings: dict):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
