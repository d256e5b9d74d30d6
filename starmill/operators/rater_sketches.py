"""Distinct rater estimates from HyperLogLog sketches, which merge without rescanning ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    year,
)

# 2^13 registers give a standard error of about 1.2% in at most 8 KiB per sketch.
LOG_REGISTERS = 13


def build_rater_sketches(
    ratings: DataFrame, log_registers: int = LOG_REGISTERS
) -> DataFrame:
    """Return the exact row count and an HLL sketch of customer IDs per movie and year."""
    return (
        ratings.dropna(subset=["movie_id", "customer_id", "rated_on"])
        .groupBy("movie_id", year("rated_on").alias("rated_year"))
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("customer_id", log_registers).alias("raters"),
        )
    )


def estimate_distinct_raters(sketches: DataFrame) -> DataFrame:
    """Cube row counts and distinct rater estimates by movie and year. Null keys mark subtotals."""
    return sketches.cube("movie_id", "rated_year").agg(
        F.sum("n").alias("n"),
        hll_sketch_estimate(hll_union_agg("raters")).alias("n_customers"),
    )
