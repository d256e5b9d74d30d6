"""Rating statistics by movie, customer and time period. Input ratings must already be validated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_get,
    bit_or,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    month,
    nullifzero,
    pmod,
    posexplode,
    size,
    stddev_samp,
    trunc,
    when,
    year,
)

from starmill.functions.calendar import MONTHS, WEEKDAYS, weekday_number
from starmill.operators.joins import look_up, materialize_for_broadcast
from starmill.operators.ordering import with_group_rank, with_row_index
from starmill.storage.scratch import materialize

CUBE_DIMENSIONS = ["rated_year", "month_no", "weekday_no"]


def compute_movie_statistics(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating statistics, distinct customers, date range and popularity rank per movie.

    Movies with no ratings are included.
    """
    rating_stats = ratings.groupBy("movie_id").agg(
        count("*").alias("n"), *_mean_and_stddev_aggs(), *_date_range_aggs()
    )
    # Run the distinct count separately so it shuffles only id pairs, not every partial aggregate.
    customer_counts = ratings.groupBy("movie_id").agg(
        count_distinct("customer_id").alias("n_customers")
    )
    statistics = (
        movies.select("movie_id", "movie_title")
        .join(rating_stats.join(customer_counts, "movie_id"), "movie_id", "left")
        .fillna(0, ["n", "n_customers"])
        .select(
            "movie_id", "movie_title", "n", "n_customers", *rating_stats.columns[2:]
        )
    )
    order = [desc("n"), "movie_id"]
    ranked = with_row_index(materialize(statistics, "movies"), order, "popularity_rank")
    return ranked.select(*statistics.columns, "popularity_rank")


def build_customer_profiles(ratings: DataFrame) -> DataFrame:
    """Compute activity counts, rating statistics and date range per customer.

    `movies_mean` is the average rating of the same movies across all customers, so its difference
    from `mean` measures the customer's rating bias.
    """
    movie_means = materialize_for_broadcast(
        ratings.groupBy("movie_id").agg(avg("rating").alias("movie_mean"))
    )
    # The sets are bounded by the catalogue size and date range, and are combined map-side.
    n_movies, n_days = (
        size(collect_set(c)).cast("bigint") for c in ("movie_id", "rated_on")
    )
    return (
        look_up(ratings, movie_means, "movie_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("n"),
            n_movies.alias("n_movies"),
            *_mean_and_stddev_aggs(),
            avg("movie_mean").alias("movies_mean"),
            n_days.alias("n_days"),
            *_date_range_aggs(),
        )
    )


def compute_monthly_trend(ratings: DataFrame) -> DataFrame:
    """Compute each movie's rating count, mean, running mean and popularity rank per rated month."""
    monthly = (
        _drop_null_dates(ratings)
        .groupBy("movie_id", trunc("rated_on", "month").alias("month_start"))
        .agg(*_count_and_sum_aggs())
    )
    # Each window partition has one row per month, so popular movies do not cause skew.
    running_window = Window.partitionBy("movie_id").orderBy("month_start")
    trend = monthly.select(
        "movie_id",
        "month_start",
        "n",
        (col("stars") / col("n")).alias("mean"),
        F.sum("n").over(running_window).alias("n_to_date"),
        (F.sum("stars").over(running_window) / F.sum("n").over(running_window)).alias(
            "mean_to_date"
        ),
    )
    order = [desc("n"), "movie_id"]
    ranked = with_group_rank(
        materialize(trend, "trend"), "month_start", order, "month_rank"
    )
    return ranked.withColumn("month_rank", col("month_rank").cast("int"))


def compute_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention, rating count and mean by cohort (month of first rating)."""
    monthly = (
        _drop_null_dates(ratings)
        .groupBy("customer_id", trunc("rated_on", "month").alias("month_start"))
        .agg(*_count_and_sum_aggs())
    )
    # Both windows have at most one row per month in each partition, regardless of rating volume.
    cohort_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    months_since = (
        12 * (year("month_start") - year(cohort_month))
        + month("month_start")
        - month(cohort_month)
    )
    cohorts = (
        monthly.withColumns(
            {"cohort_month": cohort_month, "months_since": months_since}
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            count("*").alias("n_active"),
            F.sum("n").alias("n"),
            F.sum("stars").alias("stars"),
        )
    )
    n_cohort = F.max("n_active").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        n_cohort.alias("n_cohort"),
        "n_active",
        (col("n_active") / n_cohort).alias("retention"),
        "n",
        (col("stars") / col("n")).alias("mean"),
    )


def aggregate_by_movie_age(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating count and mean by release decade and movie age at the time of rating."""
    yearly = (
        _drop_null_dates(ratings)
        .groupBy("movie_id", year("rated_on").alias("rated_year"))
        .agg(*_count_and_sum_aggs())
    )
    release_year = col("release_year")
    return (
        yearly.join(movies.filter(release_year.isNotNull()), "movie_id")
        .groupBy(
            (release_year - pmod(release_year, lit(10))).alias("release_decade"),
            (col("rated_year") - release_year).alias("age_years"),
        )
        .agg(F.sum("n").alias("n"), count("*").alias("n_movies"), _pooled_mean())
    )


def build_calendar_cube(ratings: DataFrame) -> DataFrame:
    """Build a cube of rating count, distinct customers and mean by year, month and weekday.

    A null dimension marks a subtotal over all of its values.
    """
    dated_ratings = _drop_null_dates(ratings).select(
        "customer_id",
        "rating",
        year("rated_on").alias("rated_year"),
        month("rated_on").alias("month_no"),
        weekday_number("rated_on").alias("weekday_no"),
    )
    cells = dated_ratings.groupBy(*CUBE_DIMENSIONS).agg(*_count_and_sum_aggs())
    rating_cube = cells.cube(*CUBE_DIMENSIONS).agg(
        F.sum("n").alias("n"), _pooled_mean()
    )
    return (
        rating_cube.unionByName(
            _count_distinct_customers_per_cell(dated_ratings), allowMissingColumns=True
        )
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*(F.max(name).alias(name) for name in ("n", "n_customers", "mean")))
    )


def _count_distinct_customers_per_cell(dated_ratings: DataFrame) -> DataFrame:
    """Compute the exact distinct customer count for each cell of the calendar cube.

    A plain cube would shuffle every rating eight times. Instead, each customer-year is reduced to
    seven bitmasks of active months, one per weekday, and subtotals are computed by bitwise OR.
    """
    month_bit = expr("shiftleft(1, month_no)")
    by_year = dated_ratings.groupBy("customer_id", "rated_year").agg(
        *(
            bit_or(when(col("weekday_no") == weekday_no, month_bit)).alias(name)
            for weekday_no, name in enumerate(WEEKDAYS, start=1)
        ),
        bit_or(month_bit).alias("any_day"),
    )
    masks = array(*(bit_or(name) for name in ["any_day", *WEEKDAYS]))
    with_all_years = by_year.groupingSets(
        [["customer_id", "rated_year"], ["customer_id"]], "customer_id", "rated_year"
    ).agg(masks.alias("masks"))
    return (
        with_all_years.select("rated_year", posexplode("masks").alias("day", "months"))
        .filter(isnotnull("months"))
        .groupBy("rated_year", nullifzero("day").alias("weekday_no"), "months")
        .count()
        .withColumn("month_no", explode(lit([None, *range(1, len(MONTHS) + 1)])))
        .filter(isnull("month_no") | (bit_get("months", "month_no") == 1))
        .groupBy(*CUBE_DIMENSIONS)
        .agg(F.sum("count").alias("n_customers"))
    )


def _drop_null_dates(ratings: DataFrame) -> DataFrame:
    return ratings.filter(isnotnull("rated_on"))


def _count_and_sum_aggs() -> list[Column]:
    return [count("*").alias("n"), F.sum("rating").alias("stars")]


def _pooled_mean() -> Column:
    return (F.sum("stars") / F.sum("n")).alias("mean")


def _mean_and_stddev_aggs() -> list[Column]:
    return [avg("rating").alias("mean"), stddev_samp("rating").alias("stddev")]


def _date_range_aggs() -> list[Column]:
    return [
        F.min("rated_on").alias("first_rated_on"),
        F.max("rated_on").alias("last_rated_on"),
    ]
