"""Explicit schemas for the input tables. No schema is inferred, and any value may be invalid."""

FLAT_RATINGS_SCHEMA = "movie_id bigint, customer_id bigint, rating int, rated_on date"
ARCHIVED_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

TABLE_SCHEMAS = {
    "ratings": f"{FLAT_RATINGS_SCHEMA}, shard int",
    "movies": "movie_id bigint, release_year int, movie_title string",
    "rating_lines": ARCHIVED_LINES_SCHEMA,
    "rating_csv_lines": ARCHIVED_LINES_SCHEMA,
    "title_lines": "line_no bigint, line_bytes binary",
    "rating_feed": (
        "event_id bigint, movie_id bigint, customer_id bigint, rating int, "
        "rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "score_log": (
        "movie_id bigint, customer_id bigint, rating int, prediction double, scorer string"
    ),
    "recommendation_requests": (
        "request_id bigint, customer_id bigint, n_wanted int, requested_at timestamp_ntz"
    ),
}
