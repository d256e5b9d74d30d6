"""Read text files as rows with file split metadata, and restore archived lines to text files.

A source file is either a single plain file, or a `file_name=<name>` directory of numbered,
consecutive part files. The second layout lets many tasks write one large file in parallel.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)

from starmill.session import default_settings
from starmill.sources.tables import create_local_dataframe
from starmill.storage.published import current_paths

Paths = str | list[str]

_SCAN_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `paths` recursively, returning each line as `text` with its split's `path` and `offset`.

    Lines are delimited by LF only, and bytes are not decoded. For a job's published output
    directory, only the current version is read.
    """
    input_paths = [paths] if isinstance(paths, str) else paths
    resolved_paths = [
        data_path for path in input_paths for data_path in current_paths(spark, path)
    ]
    return _select_with_split_metadata(spark.read.text(resolved_paths, **_SCAN_OPTIONS))


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream lines from files moved into `input_dir`, in the same format as `read_lines`."""
    return _select_with_split_metadata(
        spark.readStream.text(input_dir, **_SCAN_OPTIONS)
    )


def stable_splits(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that keeps file split boundaries fixed if the cluster resizes."""
    parallelism = spark.sparkContext.defaultParallelism
    return default_settings(
        spark, {"spark.sql.files.minPartitionNum": str(parallelism)}
    )


def with_file_metadata(lines_df: DataFrame) -> DataFrame:
    """Add the source `file_name` for each `path`, which may be a plain file or a part file.

    Also adds `file_id`, which distinguishes files with the same name in different directories.
    """
    # This may run on every line, so inspect only the end of the path and avoid regexes.
    basename = substring_index("path", "/", -1)
    parent_dir = substring_index(substring_index("path", "/", -2), "/", 1)
    is_part_file = parent_dir.startswith("file_name=") & basename.startswith("part-")
    # Directory names are escaped twice: as a partition value, and again as part of a URI.
    escaped_name = when(
        is_part_file, _url_decode(substring_index(parent_dir, "=", -1))
    ).otherwise(basename)
    part_dir_path = when(is_part_file, left("path", length("path") - length(basename)))
    enriched_df = lines_df.withColumns(
        {"file_name": escaped_name, "file_id": part_dir_path.otherwise(col("path"))}
    )
    return enriched_df.withColumn("file_name", _url_decode(col("file_name")))


def list_file_names(lines_df: DataFrame) -> list[str]:
    """Return the sorted source file names of a `read_lines` result, using Spark's file listing."""
    paths_df = create_local_dataframe(
        lines_df.sparkSession,
        [(path,) for path in lines_df.inputFiles()],
        "path string",
    )
    return sorted(
        name
        for (name,) in with_file_metadata(paths_df)
        .select("file_name")
        .distinct()
        .collect()
    )


def split_order() -> list[Column]:
    """Return sort keys for a file's splits. Path length is first so part 100000 follows 99999."""
    return [length("path"), col("path"), col("offset")]


def restore_files(
    archive_df: DataFrame, output_dir: str, content: str = "line_text"
) -> str:
    """Restore files to a new directory from an archive keyed by `file_name` and `line_no`.

    The `content` column may be string or binary; bytes are written unchanged.
    """
    sort_keys = ["file_name", "line_no"]
    sorted_df = archive_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    lines_df = sorted_df.select("file_name", col(content).cast("string"))
    lines_df.write.partitionBy("file_name").text(output_dir)
    return output_dir


def _select_with_split_metadata(raw_df: DataFrame) -> DataFrame:
    return raw_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("offset"),
        col("value").alias("text"),
    )


def _url_decode(name: Column) -> Column:
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name.contains("%"), decoded).otherwise(name)
