"""Readers for the titles file, which has headerless, unquoted `id,year,title` lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    decode,
    get,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    split,
    struct,
)

from starmill.functions.parsing import parse_fields
from starmill.sources import text_files

DEFAULT_ENCODING = "ISO-8859-1"


def read_titles(
    spark: SparkSession, path: text_files.Paths, encoding: str = DEFAULT_ENCODING
) -> DataFrame:
    """Read one row per non-blank line. The title is everything after the second comma, verbatim.

    `encoding` may be any Spark-supported charset that encodes LF as the single byte 10.
    """
    return _read_title_lines(spark, path, encoding).drop("position")


def read_catalogue(
    spark: SparkSession, path: text_files.Paths, encoding: str = DEFAULT_ENCODING
) -> DataFrame:
    """Read one row per parseable movie id, keeping the first occurrence of duplicate ids."""
    return (
        _read_title_lines(spark, path, encoding)
        .filter(isnotnull("movie_id"))
        .groupBy("movie_id")
        .agg(min_by(struct("release_year", "movie_title"), "position").alias("first"))
        .select("movie_id", "first.*")
    )


def _read_title_lines(
    spark: SparkSession, path: text_files.Paths, encoding: str
) -> DataFrame:
    line = regexp_replace(decode(col("text").cast("binary"), encoding), r"\r\z", "")
    position = struct(*text_files.split_order(), monotonically_increasing_id())
    return (
        text_files.read_lines(spark, path)
        .select(line.alias("line"), position.alias("position"))
        .filter(btrim("line", lit(" \t")) != "")
        .withColumn("fields", split("line", ",", 3))
        .select(
            *parse_fields("fields", {"movie_id": "bigint", "release_year": "int"}),
            get("fields", 2).alias("movie_title"),
            "position",
        )
    )
