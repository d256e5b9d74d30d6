"""Train/test splits of ratings and detection of cold-start pairs that a model cannot score."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnull, lit, rand, when

from starmill.functions.buckets import DEFAULT_SEED, HOLDOUT_BUCKETS, holdout_bucket
from starmill.operators.joins import look_up, materialize_for_broadcast
from starmill.operators.selection import PAIR_KEY

TRAIN_FRACTION = 0.8


def with_holdout_flag(
    ratings: DataFrame, train_share: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add an `is_train` flag based on a hash of customer, movie and seed.

    All rows of a customer-movie pair go to the same split, and the assignment is unaffected by
    storage layout or new rows. `train_share` is rounded to the nearest percent.
    """
    _validate_train_fraction(train_share)
    n_train_buckets = round(train_share * HOLDOUT_BUCKETS)
    return ratings.withColumn("is_train", holdout_bucket(seed) < n_train_buckets)


def with_random_flag(
    ratings: DataFrame, train_share: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add an `is_train` flag, sampled independently for each row.

    The split is reproducible only with the same partitioning. Sorting within partitions first
    ensures that a retried task assigns each row the same random value as the first attempt.
    """
    _validate_train_fraction(train_share)
    sorted_ratings = ratings.sortWithinPartitions(*ratings.columns)
    return sorted_ratings.withColumn("is_train", rand(seed) < train_share)


def train_test_split(
    ratings: DataFrame, train_share: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Split ratings into training and test sets using `with_holdout_flag`."""
    return split_by_holdout_flag(with_holdout_flag(ratings, train_share, seed))


def split_by_holdout_flag(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into training and test sets on its `is_train` column."""
    train = df.filter("is_train")
    test = df.filter("NOT is_train")
    return train.drop("is_train"), test.drop("is_train")


def train_validation_split(
    ratings: DataFrame, train_share: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Split the training set again in the same proportion. Both results exclude the test set."""
    train, _ = train_test_split(ratings, train_share, seed)
    return train_test_split(train, train_share * train_share, seed)


def get_cold_start_status(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return each test pair's row count and whether its customer and movie appear in `train`."""
    pairs = test.groupBy(*PAIR_KEY).agg(count("*").alias("n"))
    for side in ("customer", "movie"):
        train_ids = materialize_for_broadcast(train.select(f"{side}_id").distinct())
        pairs = look_up(
            pairs,
            train_ids.withColumn(f"{side}_known", lit(True)),
            f"{side}_id",
            "left",
        )
    is_cold_customer = isnull("customer_known")
    is_cold_movie = isnull("movie_known")
    status = (
        when(is_cold_customer & is_cold_movie, "cold_both")
        .when(is_cold_customer, "cold_customer")
        .when(is_cold_movie, "cold_movie")
        .otherwise("scorable")
    )
    return pairs.select(*PAIR_KEY, "n", status.alias("status"))


def _validate_train_fraction(train_share: float) -> None:
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
