"""Ingest a raw delivery (block files and a titles file) as validated ratings joined to titles."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from starmill.functions.parsing import first_failed_check
from starmill.functions.stars import is_valid_rating
from starmill.operators.selection import (
    RATING_COLUMNS,
    TITLE_COLUMNS,
    with_catalogue_info,
)
from starmill.schemas import FLAT_RATINGS_SCHEMA, TABLE_SCHEMAS
from starmill.sources.rating_blocks import read_rating_blocks
from starmill.sources.text_files import Paths, stable_splits
from starmill.sources.titles import DEFAULT_ENCODING, read_catalogue
from starmill.storage.published import PublishedFolder

_VALIDATED_LINES_SCHEMA = (
    f"{FLAT_RATINGS_SCHEMA}, release_year int, movie_title string, "
    "file_name string, line string, reason string, verdict string"
)


@dataclass(frozen=True)
class Delivery:
    """An ingested delivery. `lines` holds all data lines, split into `ratings` and `quarantine`."""

    lines: DataFrame
    ratings: DataFrame
    quarantine: DataFrame
    movies: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Delivery":
        (folder,) = PublishedFolder(spark, path).paths()
        lines = spark.read.schema(_VALIDATED_LINES_SCHEMA).parquet(f"{folder}/lines")
        return cls(
            lines=lines.drop("verdict"),
            ratings=lines.filter("verdict = 'stored'").select(
                *RATING_COLUMNS, *TITLE_COLUMNS
            ),
            quarantine=lines.filter("verdict = 'quarantined'").select(
                "file_name", "line", "reason"
            ),
            movies=_read_movies(spark, folder),
        )


def ingest_delivery(
    spark: SparkSession,
    block_files: Paths,
    titles_file: Paths,
    output: str,
    encoding: str = DEFAULT_ENCODING,
) -> Delivery:
    """Validate every data line and publish the result to `output`, replacing any previous version.

    Valid and rejected lines share a single write, so they reconcile even after an interruption.
    """

    def write_delivery(folder: str) -> None:
        read_catalogue(spark, titles_file, encoding).write.parquet(f"{folder}/movies")
        lines = with_rejection_reason(
            read_rating_blocks(spark, block_files), _read_movies(spark, folder)
        )
        is_rejected = isnotnull("reason")
        validated_lines = lines.select(
            *RATING_COLUMNS,
            *TITLE_COLUMNS,
            "file_name",
            when(is_rejected, col("line")).alias("line"),
            "reason",
            when(is_rejected, "quarantined").otherwise("stored").alias("verdict"),
        )
        validated_lines.write.partitionBy("verdict").parquet(f"{folder}/lines")

    with stable_splits(spark):
        PublishedFolder(spark, output).publish(write_delivery)
    return Delivery.load(spark, output)


def with_rejection_reason(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add release year, title and `reason`: the first failed check, or null for valid rows."""
    reason = first_failed_check(
        {
            "no_movie": isnotnull("movie_id"),
            "no_customer": isnotnull("customer_id"),
            "no_rating": isnotnull("rating"),
            "rating_out_of_range": is_valid_rating(),
            "no_date": isnotnull("rated_on"),
            "unlisted_movie": col("is_listed"),
        }
    )
    return (
        with_catalogue_info(ratings, movies)
        .withColumn("reason", reason)
        .drop("is_listed")
    )


def _read_movies(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["movies"]).parquet(f"{folder}/movies")
