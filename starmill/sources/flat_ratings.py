"""Flat rating files: headerless `movie,customer,rating,date` lines, or the Parquet equivalent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, lit, split

from starmill.functions.parsing import parse_fields, strip_padding
from starmill.schemas import TABLE_SCHEMAS
from starmill.sources import text_files
from starmill.sources.rating_blocks import DATA_FIELDS, attach_headers
from starmill.storage.published import PublishedFolder

FLAT_FIELDS = {"movie_id": "bigint", **DATA_FIELDS}
EXPORT_FORMATS = ("csv", "parquet")


def read_flat_ratings(spark: SparkSession, paths: text_files.Paths) -> DataFrame:
    """Parse each non-blank line of the flat files at `paths` into a typed row with `file_name`.

    A malformed field becomes null and the row keeps its other fields. Lines are split manually
    because Spark's CSV reader interprets quotes and parses dates leniently.
    """
    lines = text_files.read_lines(spark, paths).filter(strip_padding("text") != "")
    fields = text_files.with_file_metadata(lines).withColumn(
        "fields", split("text", ",")
    )
    return fields.select("file_name", *parse_fields("fields", FLAT_FIELDS))


def flatten_block_files(
    spark: SparkSession, paths: text_files.Paths, output_path: str
) -> str:
    """Publish one flat file per block file, replacing earlier output, and return their directory.

    Each data line is prefixed with its block's movie ID and is not otherwise validated or changed.
    """
    with text_files.stable_splits(spark):
        lines = attach_headers(text_files.read_lines(spark, paths))
        flat_line = concat_ws(",", coalesce("header", lit("")), "line")
        writer = lines.select("file_name", flat_line).write.partitionBy("file_name")
        return PublishedFolder(spark, output_path).publish(writer.text)


def export_ratings(
    ratings: DataFrame, output_path: str, file_format: str = "parquet"
) -> None:
    """Publish the ratings partitioned by shard, replacing any previous export."""
    if file_format not in EXPORT_FORMATS:
        raise ValueError(
            f"file_format must be one of {EXPORT_FORMATS}, not {file_format!r}"
        )
    writer = (
        ratings.select(*FLAT_FIELDS, "shard")
        .write.partitionBy("shard")
        .format(file_format)
    )
    PublishedFolder(ratings.sparkSession, output_path).publish(
        writer.save, file_format=file_format
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read all shards that `export_ratings` published at `path`."""
    export = PublishedFolder(spark, path)
    version = export.current()
    reader = spark.read.format(version.facts["file_format"]).schema(
        TABLE_SCHEMAS["ratings"]
    )
    return reader.load(export.paths(version))
