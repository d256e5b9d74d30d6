"""The exploration stage: build all reports from two scans of the ratings table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmill.functions.stars import RATING_COUNT_COLUMNS, RATING_VALUES
from starmill.operators import reports
from starmill.operators.selection import union_all
from starmill.session import map_concurrently
from starmill.sources.tables import read_tables
from starmill.storage.published import publish_tables
from starmill.storage.scratch import materialize


def explore(spark: SparkSession, data_dir: str, output: str) -> dict[str, DataFrame]:
    """Publish the reports for the `ratings` and `movies` tables in `data_dir`."""
    return publish_reports(*read_tables(spark, data_dir, "ratings", "movies"), output)


def publish_reports(
    ratings: DataFrame, movies: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Publish each report as a separate table under `output`, replacing any previous version."""
    spark = ratings.sparkSession
    title_counts, daily_counts = map_concurrently(
        spark,
        lambda count_fn: materialize(count_fn(ratings, movies), "counts"),
        [reports.count_by_title, reports.count_by_day],
    )
    top_titles = reports.top_title_stars(title_counts)
    tables = {
        "summary": reports.summarise_ratings(title_counts),
        "weekday": reports.sum_counts_by_weekday(daily_counts),
        "month": reports.sum_counts_by_month(daily_counts),
        "spread": reports.compute_rating_percentages(title_counts),
        "star_titles": reports.get_top_titles_per_rating(title_counts),
        "top_titles": top_titles.drop(*RATING_COUNT_COLUMNS),
        "top_title_stars": top_titles,
    }
    return publish_tables(spark, output, tables)


def to_long_format(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports into a long-format table of `report`, `label`, `rating` and `value`."""
    summary_stack_expr = (
        "stack(5, 'count', double(n), 'mean', mean, 'stddev', stddev, "
        "'min', double(min_rating), 'max', double(max_rating)) AS (label, value)"
    )
    stack_args = ", ".join(f"{rating}, rating_{rating}" for rating in RATING_VALUES)
    projections = {
        "summary": [summary_stack_expr, "NULL AS rating"],
        "weekday": ["weekday AS label", "NULL AS rating", "n AS value"],
        "month": ["month AS label", "NULL AS rating", "n AS value"],
        "spread": ["NULL AS label", "rating", "n AS value"],
        "star_titles": ["movie_title AS label", "rating", "n AS value"],
        "top_titles": ["movie_title AS label", "NULL AS rating", "total AS value"],
        "top_title_stars": [
            "movie_title AS label",
            f"stack(5, {stack_args}) AS (rating, value)",
        ],
    }
    casts = [
        col("label").cast("string"),
        col("rating").cast("int"),
        col("value").cast("double"),
    ]
    return union_all(
        *(
            tables[report]
            .selectExpr(*exprs)
            .select(lit(report).alias("report"), *casts)
            for report, exprs in projections.items()
        )
    )
