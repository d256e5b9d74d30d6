"""Deterministic bucketing expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

DEFAULT_SEED = 12345
HOLDOUT_BUCKETS = 100

# Holdout hash constants: the two id weights, then the Lehmer generator's multiplier and modulus.
_CUSTOMER_WEIGHT = 1000003
_MOVIE_WEIGHT = 7919
_MULTIPLIER = 48271
_MODULUS = 2147483647


def holdout_bucket(seed: int = DEFAULT_SEED) -> Column:
    """Return a bucket from 0 to 99 determined only by the customer id, movie id and seed.

    The hash uses plain arithmetic so that other systems can reproduce a split. Operands are
    reduced modulo `_MODULUS` before multiplication to prevent overflow on large ids.
    """
    customer, movie = (
        pmod(col(name).cast("bigint"), lit(_MODULUS))
        for name in ("customer_id", "movie_id")
    )
    key_hash = (
        customer * _CUSTOMER_WEIGHT + movie * _MOVIE_WEIGHT + seed % _MODULUS
    ) % _MODULUS
    return key_hash * key_hash % _MODULUS * _MULTIPLIER % _MODULUS % HOLDOUT_BUCKETS


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash rows uniformly into buckets 0 to `n_buckets - 1`, independently of the shuffle hash."""
    return pmod(xxhash64(*columns), lit(n_buckets)).cast("int")


def explode_range(start: Column | int, end: Column | int) -> Column:
    """Generate one row for each integer from `start` to `end`, inclusive."""
    return explode(sequence(lit(start), lit(end), lit(1)))
