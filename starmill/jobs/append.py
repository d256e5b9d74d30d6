"""Append raw deliveries to the `ratings` and `movies` tables used by all downstream stages."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from starmill.jobs.ingest import ingest_delivery
from starmill.operators.joins import look_up
from starmill.operators.selection import RATING_COLUMNS
from starmill.schemas import TABLE_SCHEMAS
from starmill.sources.tables import create_local_dataframe, read_table
from starmill.sources.text_files import Paths, list_file_names, read_lines
from starmill.sources.titles import DEFAULT_ENCODING
from starmill.storage.published import PublishedTable
from starmill.storage.scratch import new_scratch_path, scratch_scope


def append_delivery(
    spark: SparkSession,
    block_files: Paths,
    titles_file: Paths,
    output: str,
    loaded_dir: str | None = None,
    encoding: str = DEFAULT_ENCODING,
) -> None:
    """Append a delivery to the tables in `output`, and its rejected lines to `<output>/quarantine`.

    Missing tables are initialised from `loaded_dir` if given, or created empty. Each input file is
    assigned the lowest unused shard number, and existing movies keep their titles. The append is
    idempotent: tables record the checksums of loaded deliveries, so a rerun after an interruption
    writes only the missing data.
    """
    ratings, movies = (
        _get_or_create_table(spark, output, name, loaded_dir)
        for name in ("ratings", "movies")
    )
    with scratch_scope(spark):
        staging_path = new_scratch_path(spark, "delivery")
        delivery = ingest_delivery(
            spark, block_files, titles_file, staging_path, encoding
        )
        new_movies = delivery.movies.join(movies.read(), "movie_id", "anti")
        if not new_movies.isEmpty():
            movies.append(new_movies)

        used_shards = {
            shard for (shard,) in ratings.read().select("shard").distinct().collect()
        }
        unused_shards = (shard for shard in count(1) if shard not in used_shards)
        file_shards = zip(
            list_file_names(read_lines(spark, block_files)), unused_shards
        )
        shard_lookup = create_local_dataframe(
            spark, file_shards, "file_name string, shard int"
        )
        valid_ratings = look_up(
            delivery.lines.filter("reason IS NULL"), shard_lookup, "file_name"
        )

        checksum = _checksum(delivery.lines.select("file_name", *RATING_COLUMNS))
        _append_once(
            PublishedTable(spark, f"{output}/quarantine"), delivery.quarantine, checksum
        )
        _append_once(ratings, valid_ratings.select(*RATING_COLUMNS, "shard"), checksum)


def _get_or_create_table(
    spark: SparkSession, output: str, name: str, loaded_dir: str | None
) -> PublishedTable:
    table = PublishedTable(spark, f"{output}/{name}.parquet")
    if not table.exists():
        if table.folder.names("*.parquet"):
            raise FileExistsError(
                f"{table.folder.path} is a plain table; choose another output"
            )
        empty_df = create_local_dataframe(spark, [], TABLE_SCHEMAS[name])
        table.replace(read_table(spark, loaded_dir, name) if loaded_dir else empty_df)
    return table


def _checksum(rows: DataFrame) -> str:
    """Compute an order-independent checksum of the rows."""
    return str(
        rows.agg(F.sum(xxhash64(*rows.columns).cast("decimal(38, 0)"))).first()[0]
    )


def _append_once(table: PublishedTable, rows: DataFrame, checksum: str) -> None:
    loaded_checksums = table.fact("deliveries") or []
    if checksum not in loaded_checksums:
        table.append(rows, deliveries=[*loaded_checksums, checksum])
