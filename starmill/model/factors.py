"""Matrix factorisation model with customer and movie latent factors, keyed by their original ids."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from starmill.functions.buckets import DEFAULT_SEED
from starmill.functions.vectors import dot
from starmill.operators.joins import look_up
from starmill.operators.selection import union_customers_and_movies
from starmill.session import map_concurrently
from starmill.storage.published import PublishedFolder

SIDES = ("customer", "movie")


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. Regularisation is scaled by each factor vector's rating count."""

    rank: int = 10
    iterations: int = 10
    regularisation: float = 0.1
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if min(self.rank, self.iterations, self.regularisation) <= 0:
            raise ValueError(
                f"Rank, iterations and regularisation must be positive: {self}"
            )

    def after(self, iterations: int) -> "AlsSettings":
        return replace(self, iterations=iterations)


@dataclass(frozen=True)
class FactorModel:
    """A fitted ALS model. `customers` and `movies` each hold an id column, `n_train` and `factors`.

    If `scope` columns are set, each id has one vector per scope, and each pair is scored using the
    vectors from its own scope.
    """

    customers: DataFrame
    movies: DataFrame
    settings: AlsSettings
    scope: tuple[str, ...] = ()

    def side(self, name: str) -> DataFrame:
        return {"customer": self.customers, "movie": self.movies}[name]

    def vectors(self) -> DataFrame:
        """Return the union of customer and movie factors: `side`, `id`, `n_train` and `factors`."""
        return union_customers_and_movies(self.customers, self.movies)

    def training_rows(self) -> DataFrame:
        """Return a single row with `n_train`, the number of training ratings."""
        return self.movies.agg(coalesce(F.sum("n_train"), lit(0)).alias("n_train"))

    def with_vectors(self, pairs: DataFrame, keep_cold: bool = False) -> DataFrame:
        """Join `customer_factors` and `movie_factors` onto customer-movie pairs."""
        for side in SIDES:
            join_keys = [f"{side}_id", *self.scope]
            vectors = self.side(side).selectExpr(
                *join_keys, f"factors AS {side}_factors"
            )
            key_counts = self.side(side).selectExpr(*join_keys, "n_train AS count")
            pairs = look_up(
                pairs, vectors, join_keys, "left" if keep_cold else "inner", key_counts
            )
        return pairs

    def predict(self, pairs: DataFrame, keep_cold: bool = False) -> DataFrame:
        """Add an unclamped `prediction` column.

        Cold-start rows (unknown customer or movie) are dropped unless `keep_cold` is set, in which
        case their prediction is null.
        """
        score = dot("customer_factors", "movie_factors", self.settings.rank).cast(
            "float"
        )
        return self.with_vectors(pairs, keep_cold).select(
            *pairs.columns, score.alias("prediction")
        )

    def save(self, path: str) -> "FactorModel":
        """Publish factors and settings as a new version at `path` and return the reloaded model."""
        if self.scope:
            raise ValueError(
                f"A saved model has one vector per id, not one per {self.scope}"
            )
        spark = self.customers.sparkSession

        def write_factors(folder: str) -> None:
            map_concurrently(
                spark,
                lambda side: self.side(side).write.parquet(f"{folder}/{side}s"),
                SIDES,
            )

        PublishedFolder(spark, path).publish(
            write_factors, settings=asdict(self.settings)
        )
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load the current version. Later saves do not affect the returned model."""
        store = PublishedFolder(spark, path)
        version = store.current()
        (folder,) = store.paths(version)
        customers, movies = (
            spark.read.schema(
                f"{side}_id bigint, n_train bigint, factors array<float>"
            ).parquet(f"{folder}/{side}s")
            for side in SIDES
        )
        return cls(customers, movies, AlsSettings(**version.facts["settings"]))
