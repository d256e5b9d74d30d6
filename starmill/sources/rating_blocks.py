"""Block-format rating files: each `<movie>:` header is followed by `customer,rating,date` lines.

Each data line depends on the preceding header, and one block can span many file splits. The
files are still read in parallel without shuffling lines: headers are forward-filled within each
split, and a lookup table with one row per split supplies the last header from earlier splits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    assert_true,
    coalesce,
    col,
    isnotnull,
    isnull,
    last,
    max_by,
    monotonically_increasing_id,
    split,
    substring_index,
    when,
    xxhash64,
)

from starmill.functions.parsing import parse_fields, strip_padding
from starmill.operators.joins import look_up, materialize_for_broadcast
from starmill.sources import text_files

DATA_FIELDS = {"customer_id": "bigint", "rating": "int", "rated_on": "date"}

_FILES_CHANGED_MESSAGE = (
    "The files or their splits changed between two scans; read inside stable_splits()"
)


def read_rating_blocks(spark: SparkSession, paths: text_files.Paths) -> DataFrame:
    """Read the block files at `paths` into typed rows; see `parse_blocks`."""
    return parse_blocks(text_files.read_lines(spark, paths))


def parse_blocks(lines: DataFrame) -> DataFrame:
    """Parse each data line into `file_name`, the four rating columns and the trimmed `line`.

    Malformed fields are null, as is `movie_id` for a line with no preceding header.
    """
    with_fields = attach_headers(lines).withColumn("fields", split("line", ","))
    movie_id = col("header").try_cast("bigint").alias("movie_id")
    return with_fields.select(
        "file_name", movie_id, *parse_fields("fields", DATA_FIELDS), "line"
    )


def attach_headers(lines: DataFrame) -> DataFrame:
    """Tag each data `line` with the digits of the nearest preceding `header` in the same file.

    `lines` must come directly from `text_files`, so that file order is preserved.
    """
    line = col("line")
    is_header = line.endswith(":") & line.rlike(r"\A[0-9]+:\z")
    tagged_lines = lines.select(
        "path", "offset", strip_padding("text").alias("line")
    ).withColumn("header", when(is_header, substring_index(line, ":", 1)))
    # The UDF depends on neighbouring rows, so mark it nondeterministic to prevent filter pushdown.
    forward_fill = arrow_udf(_forward_fill_headers, "string").asNondeterministic()
    filled = tagged_lines.select(
        _split_key(), "line", forward_fill(_split_key(), "header").alias("header")
    )
    data_lines = filled.filter((line != "") & ~is_header)
    return (
        look_up(
            data_lines,
            materialize_for_broadcast(_get_preceding_headers(tagged_lines)),
            "split",
            "left",
        )
        .filter(isnull(assert_true(isnotnull("file_name"), _FILES_CHANGED_MESSAGE)))
        .select("file_name", coalesce("header", "inherited").alias("header"), "line")
    )


def _split_key() -> Column:
    return xxhash64("path", "offset").alias("split")


def _get_preceding_headers(tagged_lines: DataFrame) -> DataFrame:
    """Return one row per split, with its file name and the last header from earlier splits."""
    position = when(isnotnull("header"), monotonically_increasing_id()).alias(
        "position"
    )
    splits = (
        tagged_lines.select("path", "offset", "header", position)
        .distinct()
        .groupBy("path", "offset")
        .agg(max_by("header", "position").alias("last_header"))
    )
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy(*text_files.split_order())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return text_files.with_file_metadata(splits).select(
        _split_key(),
        "file_name",
        last("last_header", ignorenulls=True).over(preceding_window).alias("inherited"),
    )


def _forward_fill_headers(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Forward-fill null headers within each split, carrying state across Arrow batches."""
    last_split, last_header = 0, pa.nulls(1)
    for splits, headers in batches:
        splits = np.append(last_split, splits)
        headers = pa.concat_arrays([last_header.cast(headers.type), headers])
        is_run_start = np.asarray(headers.is_valid()) | (splits != np.roll(splits, 1))
        run_start_idx = np.maximum.accumulate(
            np.where(is_run_start, np.arange(len(splits)), 0)
        )
        filled = headers.take(run_start_idx)
        last_split, last_header = splits[-1], filled[-1:]
        yield filled[1:]
