"""Small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starmill.sources.tables import create_local_dataframe

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "bucket component_id digest file high ids kept licences n_words part pii position row shard "
    "slot start toxic toxicity _chunk _mask _metadata _row"
).split()

LONG_TEXT = " ".join(f"word{i % 9973} and {i}" for i in range(30_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Same text twice.",
    "Same text twice.",
    "SAME TEXT TWICE.",
    "Élan, ÉLAN and élan \U0001f600 梦 <|endoftext|> it's\x00 é ́ x y\x0b",
    "x" * 20_000,
    LONG_TEXT,
]
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (-(2**62), "far below"), (2**62, None)]
ROWS_WITH_INVALID_IDS = [*EDGE_CASE_ROWS, (3, "one"), (None, "no id"), (None, "no id")]


def documents(spark, rows, n_partitions: int = 3):
    """Build a DataFrame from (id, text) rows, adding a null column and conflicting column names."""
    df = create_local_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )
    extra_columns = [
        f"'extra' AS {name}" for name in [*CONFLICTING_COLUMN_NAMES, "`with.dot`"]
    ]
    return df.selectExpr("*", "string(NULL) AS lang", *extra_columns)


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 3000
) -> list[str]:
    """Generate random words with a long-tailed frequency distribution."""
    ranks = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return [
        "".join("bcdfghjklm"[int(digit)] + "a" for digit in str(rank)) for rank in ranks
    ]


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def query_documents(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()
