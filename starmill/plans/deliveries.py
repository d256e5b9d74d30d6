"""Queries that ingest, convert and export rating files and update stored tables.

Deliveries are archived as tables with one row per line. These queries first restore the files
and then run the same ingestion jobs used for a live delivery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from starmill.jobs.append import append_delivery
from starmill.jobs.current_ratings import update_current_ratings
from starmill.jobs.end_to_end import run_end_to_end
from starmill.jobs.ingest import Delivery, ingest_delivery
from starmill.jobs.star_counts import update_rating_counts
from starmill.operators.selection import (
    RATING_COLUMNS,
    TITLE_COLUMNS,
    union_all,
    with_catalogue_info,
)
from starmill.plans.inputs import EXAMPLE_CUSTOMER_ID, FEED_CTE, STAR_COUNTS_SQL
from starmill.session import map_concurrently
from starmill.sources import flat_ratings, rating_blocks, text_files
from starmill.sources.tables import read_table, read_tables
from starmill.sources.titles import read_titles
from starmill.storage.scratch import materialize, new_scratch_path
from starmill.streaming.loading import BlockFileLoader


def _restore_archive(spark: SparkSession, data_dir: str, archive: str) -> str:
    lines = read_table(spark, data_dir, archive)
    output_dir = new_scratch_path(spark, archive)
    if archive == "title_lines":
        title_lines = lines.withColumn("file_name", lit("titles.csv"))
        return text_files.restore_files(title_lines, output_dir, content="line_bytes")
    return text_files.restore_files(lines, output_dir)


def _restore_delivery(spark: SparkSession, data_dir: str) -> list[str]:
    archives = ["rating_lines", "title_lines"]
    return map_concurrently(
        spark, lambda archive: _restore_archive(spark, data_dir, archive), archives
    )


def _ingest(spark: SparkSession, data_dir: str) -> Delivery:
    blocks_path, titles_path = _restore_delivery(spark, data_dir)
    return ingest_delivery(
        spark, blocks_path, titles_path, new_scratch_path(spark, "delivery")
    )


_TRIM_CHARS_SQL = "' ' || chr(9) || chr(13)"


def _field_sql(position: int, data_type: str) -> str:
    field = f"trim(fields[{position}], {_TRIM_CHARS_SQL})"
    format_check = f"regexp_full_match({field}, '[+-]?[0-9]+')"
    if data_type == "DATE":
        format_check = (
            rf"regexp_full_match({field}, '\d\d\d\d-\d\d-\d\d') AND {field} >= '0001'"
        )
    return f"CASE WHEN {format_check} THEN try_cast({field} AS {data_type}) END"


_BLOCK_LINES_CTE = f"""trimmed AS (
    SELECT file_name, line_no, trim(line_text, {_TRIM_CHARS_SQL}) AS line,
        regexp_full_match(line, '[0-9]+:') AS is_header
    FROM rating_lines),
headers AS (
    SELECT file_name, line_no, rtrim(line, ':') AS header FROM trimmed WHERE is_header),
data_lines AS (
    SELECT t.file_name, header, line, string_split(line, ',') AS fields
    FROM trimmed t ASOF LEFT JOIN headers h ON t.file_name = h.file_name AND t.line_no >= h.line_no
    WHERE line <> '' AND NOT is_header),
typed_lines AS (
    SELECT file_name, try_cast(header AS BIGINT) AS movie_id,
        {_field_sql(1, "BIGINT")} AS customer_id, {_field_sql(2, "INT")} AS rating,
        {_field_sql(3, "DATE")} AS rated_on
    FROM data_lines)"""

_TITLE_LINES_CTE = rf"""decoded AS (
    SELECT line_no, regexp_replace(array_to_string(
        [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(line_bytes), '..')], ''),
        '\r$', '') AS line
    FROM title_lines),
typed_titles AS (
    SELECT line_no, {_field_sql(1, "BIGINT")} AS movie_id, {_field_sql(2, "INT")} AS release_year,
        CASE WHEN len(fields) > 2 THEN regexp_replace(line, '^[^,]*,[^,]*,', '') END AS movie_title
    FROM (SELECT *, string_split(line, ',') AS fields FROM decoded)
    WHERE trim(line, ' ' || chr(9)) <> ''),
catalogue AS (
    SELECT * FROM typed_titles
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no) = 1)"""


def flatten_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert block files to flat `movie,customer,rating,date` files and return their lines."""
    blocks_path = _restore_archive(spark, data_dir, "rating_lines")
    flat_path = flat_ratings.flatten_block_files(
        spark, blocks_path, new_scratch_path(spark, "flat")
    )
    lines = text_files.with_file_metadata(text_files.read_lines(spark, flat_path))
    return lines.select("file_name", col("text").alias("flat_line"))


FLAT_LINES_SQL = f"""
WITH {_BLOCK_LINES_CTE}
SELECT file_name, coalesce(header, '') || ',' || line AS flat_line FROM data_lines"""


def read_rating_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each block file data line into a typed row with the movie ID from its block header."""
    blocks_path = _restore_archive(spark, data_dir, "rating_lines")
    with text_files.stable_splits(spark):
        return materialize(
            rating_blocks.read_rating_blocks(spark, blocks_path).drop("line"), "ratings"
        )


def stream_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream block files from a directory into a typed table, processing each file once."""
    line_stream = text_files.stream_lines(
        spark, _restore_archive(spark, data_dir, "rating_lines")
    )
    return BlockFileLoader(spark, new_scratch_path(spark, "block-files")).catch_up(
        line_stream
    )


TYPED_BLOCK_LINES_SQL = f"WITH {_BLOCK_LINES_CTE} SELECT * FROM typed_lines"


def load_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all flat rating files into one typed table. Malformed fields become null."""
    return flat_ratings.read_flat_ratings(
        spark, _restore_archive(spark, data_dir, "rating_csv_lines")
    )


TYPED_FLAT_LINES_SQL = f"""
SELECT file_name, {_field_sql(1, "BIGINT")} AS movie_id, {_field_sql(2, "BIGINT")} AS customer_id,
    {_field_sql(3, "INT")} AS rating, {_field_sql(4, "DATE")} AS rated_on
FROM (SELECT *, string_split(line_text, ',') AS fields FROM rating_csv_lines)
WHERE trim(line_text, {_TRIM_CHARS_SQL}) <> ''"""


def load_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the titles file as a typed table, preserving commas, quotes and accents in titles."""
    return read_titles(
        spark, _restore_archive(spark, data_dir, "title_lines"), encoding="ISO-8859-1"
    )


TYPED_TITLES_SQL = (
    f"WITH {_TITLE_LINES_CTE} SELECT * EXCLUDE (line_no) FROM typed_titles"
)


def ingest_rating_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a raw delivery, quarantine invalid lines and return stored ratings with titles."""
    return _ingest(spark, data_dir).ratings


VALID_DELIVERED_RATINGS_SQL = f"""
WITH {_BLOCK_LINES_CTE}, {_TITLE_LINES_CTE}
SELECT movie_id, customer_id, rating, rated_on, release_year, movie_title
FROM typed_lines JOIN catalogue USING (movie_id)
WHERE customer_id IS NOT NULL AND rated_on IS NOT NULL AND rating BETWEEN 1 AND 5"""


def delivery_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined lines by source file and rejection reason."""
    quarantine = _ingest(spark, data_dir).quarantine
    return quarantine.groupBy("file_name", "reason").agg(count("*").alias("n"))


DELIVERY_REJECTIONS_SQL = f"""
WITH {_BLOCK_LINES_CTE}, {_TITLE_LINES_CTE},
checked AS (
    SELECT file_name,
        CASE WHEN t.movie_id IS NULL THEN 'no_movie' WHEN customer_id IS NULL THEN 'no_customer'
            WHEN rating IS NULL THEN 'no_rating'
            WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
            WHEN rated_on IS NULL THEN 'no_date' WHEN c.movie_id IS NULL THEN 'unlisted_movie'
        END AS reason
    FROM typed_lines t LEFT JOIN catalogue c ON t.movie_id = c.movie_id)
SELECT file_name, reason, count(*) AS n FROM checked WHERE reason IS NOT NULL GROUP BY ALL"""


def raw_files_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a raw delivery, explore, split, train, evaluate and recommend for one customer."""
    blocks_path, titles_path = _restore_delivery(spark, data_dir)
    output_dir = new_scratch_path(spark, "end-to-end")
    return run_end_to_end(
        spark, blocks_path, titles_path, output_dir, EXAMPLE_CUSTOMER_ID
    )


def write_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ratings by shard to CSV and Parquet, then read both back and return their union."""
    ratings = read_table(spark, data_dir, "ratings")

    def export_and_reload(file_format: str) -> DataFrame:
        output_dir = new_scratch_path(spark, f"{file_format}-export")
        flat_ratings.export_ratings(ratings, output_dir, file_format)
        reloaded = flat_ratings.read_export(spark, output_dir)
        return reloaded.select(
            lit(file_format).alias("file_format"), "shard", *RATING_COLUMNS
        )

    return union_all(
        *map_concurrently(spark, export_and_reload, flat_ratings.EXPORT_FORMATS)
    )


EXPORTED_RATINGS_SQL = """
SELECT unnest(['csv', 'parquet']) AS file_format, shard, movie_id, customer_id, rating, rated_on
FROM ratings"""


def merge_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest rating per customer and movie, then upsert the feed into that table."""
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    return update_current_ratings(
        ratings, feed, new_scratch_path(spark, "current-ratings")
    )


CURRENT_RATINGS_SQL = """
SELECT customer_id, movie_id, rating, rated_on, origin
FROM (SELECT *, 'ratings' AS origin FROM ratings
    UNION ALL BY NAME SELECT *, rated_at::DATE AS rated_on, 'feed' AS origin FROM rating_feed)
WHERE customer_id IS NOT NULL AND movie_id IS NOT NULL AND rated_on IS NOT NULL
    AND rating BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY customer_id, movie_id
    ORDER BY rated_on DESC, origin, rated_at DESC, event_id DESC, rating DESC) = 1"""


def refresh_star_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rating counts per movie, then update them from the feed in monthly increments."""
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    return update_rating_counts(ratings, feed, new_scratch_path(spark, "star-counts"))


MOVIE_STAR_COUNTS_SQL = f"""
WITH {FEED_CTE}
SELECT movie_id, count(*) AS total, {STAR_COUNTS_SQL}
FROM (SELECT movie_id, rating FROM ratings UNION ALL SELECT movie_id, rating FROM feed)
WHERE movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
GROUP BY movie_id"""


def append_rating_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a raw delivery to the existing tables and return all stored ratings and movies."""
    output_dir = new_scratch_path(spark, "tables")
    append_delivery(spark, *_restore_delivery(spark, data_dir), output_dir, data_dir)
    ratings, movies = read_tables(spark, output_dir, "ratings", "movies")
    unrated_movies = movies.join(
        ratings.select("movie_id").distinct(), "movie_id", "anti"
    )
    combined = with_catalogue_info(ratings, movies).unionByName(
        unrated_movies, allowMissingColumns=True
    )
    return combined.select("shard", *RATING_COLUMNS, *TITLE_COLUMNS)


RATINGS_AFTER_DELIVERY_SQL = f"""
WITH {_BLOCK_LINES_CTE}, {_TITLE_LINES_CTE},
files AS (
    SELECT file_name, row_number() OVER (ORDER BY file_name) AS place
    FROM (SELECT DISTINCT file_name FROM rating_lines)),
free AS (
    SELECT shard::INT AS shard, row_number() OVER (ORDER BY shard) AS place
    FROM (SELECT unnest(generate_series(
        1, (SELECT count(*) FROM files) + (SELECT count(DISTINCT shard) FROM ratings))) AS shard)
    ANTI JOIN ratings USING (shard)),
all_ratings AS (
    SELECT * FROM ratings UNION ALL
    SELECT movie_id, customer_id, rating, rated_on, shard
    FROM typed_lines JOIN catalogue USING (movie_id)
        JOIN files USING (file_name) JOIN free USING (place)
    WHERE customer_id IS NOT NULL AND rated_on IS NOT NULL AND rating BETWEEN 1 AND 5),
all_movies AS (
    SELECT * FROM movies UNION ALL
    SELECT movie_id, release_year, movie_title
    FROM catalogue ANTI JOIN movies USING (movie_id) WHERE movie_id IS NOT NULL)
SELECT shard, movie_id, customer_id, rating, rated_on, release_year, movie_title
FROM all_ratings FULL JOIN all_movies USING (movie_id)"""
