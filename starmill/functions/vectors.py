"""Arithmetic on short fixed-length vectors, unrolled to enable Spark code generation."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, sqrt, transform, try_divide


def dot(left: str, right: str, dim: int) -> Column:
    """Return the double-precision dot product of two array columns, or null if either is null."""
    return expr(" + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(dim)))


def unit_vector(vector: str, dim: int) -> Column:
    """Scale a vector to unit L2 norm. A zero vector is left unchanged."""
    norm = sqrt(dot(vector, vector, dim))
    return transform(vector, lambda value: coalesce(try_divide(value, norm), lit(0.0)))


def vector_sum(vector: str, dim: int, weight: str = "1") -> Column:
    """Return an aggregate for the element-wise sum of an array column, weighted by `weight`."""
    return expr(
        f"array({', '.join(f'sum({weight} * {vector}[{i}])' for i in range(dim))})"
    )
