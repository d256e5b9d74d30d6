"""Run a user-supplied SQL script in which statements can reference earlier results.

Each statement starts with a `-- name: <table>` line. Parsing the SQL itself is left to Spark.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starmill.schemas import TABLE_SCHEMAS
from starmill.sources.tables import read_table, run_sql
from starmill.storage.filesystem import Folder
from starmill.storage.published import PublishedTable

_NAME_LINE = re.compile(r"^--\s*name:\s*(\w+)\s*$", re.MULTILINE)


def run_script(
    spark: SparkSession,
    data_dir: str,
    script: str,
    output: str,
    params: Mapping[str, object] | None = None,
) -> dict[str, DataFrame]:
    """Publish each statement's result to `<output>/<name>` and return the published tables.

    Statements can reference the tables in `data_dir` and all earlier results by name. `params`
    are bound to the `:name` parameter markers.
    """
    files = Folder(spark, data_dir).names("*.parquet")
    tables = {
        n: read_table(spark, data_dir, n)
        for n in TABLE_SCHEMAS
        if f"{n}.parquet" in files
    }
    results = {}
    for name, statement in parse_named_statements(script).items():
        df = run_sql(spark, statement, tables | results, params)
        results[name] = PublishedTable(spark, f"{output}/{name}").replace(df)
    return results


def parse_named_statements(script: str) -> dict[str, str]:
    preamble, *parts = _NAME_LINE.split(script)
    names, statements = parts[::2], parts[1::2]
    if (
        not names
        or re.sub("--.*", "", preamble).strip()
        or len(set(names)) < len(names)
    ):
        raise ValueError(
            "Each statement needs a name of its own on a line '-- name: <table>'"
        )
    return dict(zip(names, statements))
