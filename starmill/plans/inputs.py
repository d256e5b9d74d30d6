"""Shared query inputs and their SQL equivalents."""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.candidates import get_requesting_customers
from starmill.operators.selection import filter_usable_ratings
from starmill.operators.splitting import train_test_split
from starmill.sources.tables import read_table, read_tables

# Customer ID used by the single-customer recommendation queries.
EXAMPLE_CUSTOMER_ID = 2442


def read_usable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_ratings(*read_tables(spark, data_dir, "ratings", "movies"))


def read_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return train_test_split(read_usable_ratings(spark, data_dir))


def read_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_requesting_customers(
        read_table(spark, data_dir, "recommendation_requests")
    )


TITLED_CTE = "titled AS (SELECT * FROM ratings JOIN movies USING (movie_id))"

USABLE_CTE = f"""{TITLED_CTE},
usable AS (SELECT * FROM titled WHERE customer_id IS NOT NULL AND rating BETWEEN 1 AND 5)"""

SPLIT_CTE = f"""{USABLE_CTE},
hashed AS (
    SELECT *, (1000003 * customer_id::HUGEINT + 7919 * movie_id::HUGEINT + 12345) % 2147483647 AS h
    FROM usable),
flagged AS (SELECT * EXCLUDE (h), 48271 * h * h % 2147483647 % 100 < 80 AS is_train FROM hashed),
train AS (SELECT * FROM flagged WHERE is_train),
test AS (SELECT * FROM flagged WHERE NOT is_train)"""

REQUESTERS_CTE = """requesters AS (
    SELECT DISTINCT customer_id FROM recommendation_requests WHERE customer_id IS NOT NULL)"""

FEED_CTE = "feed AS (SELECT DISTINCT * FROM rating_feed)"

STAR_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (rating = {s}) AS rating_{s}" for s in range(1, 6)
)
