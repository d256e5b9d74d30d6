"""Compute the top singular values of the mean-centred rating matrix.

These are the square roots of the top eigenvalues of the Gram matrix A'A, which is never formed
explicitly. Each pass over the ratings applies it to a block of residuals (block Davidson with
thick restarts), so convergence takes about ten passes, versus a hundred for MLlib's single-vector
solver. The trial vectors are stored in a DataFrame with one row per movie. Only their inner
products, whose count depends on `k`, are collected to the driver.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    var_pop,
    xxhash64,
)

from starmill.functions.arrow import flatten_lists, to_list_array, to_matrix
from starmill.operators.customer_blocks import (
    CustomerBlocks,
    customer_blocks,
    iter_customer_chunks,
)
from starmill.operators.selection import PAIR_KEY
from starmill.sources.tables import create_local_dataframe
from starmill.storage.scratch import IterationState

OVERSAMPLING_VECTORS = 22
RETAINED_BASIS_BLOCKS = 3
TOLERANCE = 1e-10
ZERO_TOLERANCE = 1e-12
LINEAR_DEPENDENCE_TOLERANCE = 1e-8


def compute_top_singular_values(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` largest singular values, each with its share of the squared Frobenius norm.

    Each rated entry is the customer-movie pair's highest rating minus the mean over all rated
    entries. Unrated entries are 0.
    """
    spark = ratings.sparkSession
    schema = "rank int, singular_value double, share double"
    entries = ratings.groupBy(*PAIR_KEY).agg(F.max("rating").alias("rating"))
    with customer_blocks(entries) as blocks:
        *shape, mean, sum_squares = blocks.cells.agg(
            *map(count_distinct, PAIR_KEY),
            avg("rating"),
            var_pop("rating") * count("*"),
        ).first()
        k = min(k, *shape)
        if not sum_squares:
            return create_local_dataframe(
                spark, [(rank + 1, 0.0, None) for rank in range(k)], schema
            )
        state = IterationState(spark, "spectrum")
        eigenvalues = _iterate_until_converged(
            _iter_eigenvalue_estimates(blocks, mean, k + OVERSAMPLING_VECTORS, state), k
        ).tolist()
        state.discard()
    return create_local_dataframe(
        spark,
        [
            (rank, math.sqrt(eigenvalue), eigenvalue / sum_squares)
            for rank, eigenvalue in enumerate(eigenvalues, 1)
        ],
        schema,
    )


def _iterate_until_converged(estimates: Iterator[np.ndarray], k: int) -> np.ndarray:
    """Consume increasing eigenvalue estimates until the top `k` converge within tolerance."""
    current = np.zeros(k)
    for eigenvalues in estimates:
        previous = current
        current = np.append(eigenvalues, np.zeros(k))[:k]
        current[current < ZERO_TOLERANCE * current[0]] = 0.0
        if all(current - previous <= TOLERANCE * current + ZERO_TOLERANCE * current[0]):
            break
    return current


def _iter_eigenvalue_estimates(
    blocks: CustomerBlocks, mean: float, n_vectors: int, state: IterationState
) -> Iterator[np.ndarray]:
    """Yield the Ritz values of A'A in the span of `basis`, storing A'A times `basis` as `image`."""
    random_vectors = array(
        *(xxhash64("movie_id", lit(i)) / 2.0**63 for i in range(n_vectors))
    )
    empty_array = array().cast("array<double>")
    movies = (
        blocks.movie_links()
        .groupBy("movie_id")
        .agg(collect_list("block").alias("blocks"))
    )
    basis = empty_array
    image = empty_array
    trial_vectors = random_vectors
    while True:
        products = _apply_gram(blocks, mean, movies.withColumn("fresh", trial_vectors))
        extended_cols = {
            "basis": concat(basis, trial_vectors),
            "image": concat(image, "vector"),
        }
        movies = state.advance(
            movies.join(products, "movie_id").withColumns(extended_cols).drop("vector")
        )
        ritz_values, coeffs = _compute_ritz_pairs(*_compute_inner_products(movies))
        yield ritz_values
        restart_coeffs = coeffs[:, : RETAINED_BASIS_BLOCKS * n_vectors]
        top_coeffs = coeffs[:, :n_vectors]
        basis = _multiply_by_matrix(col("basis"), restart_coeffs)
        image = _multiply_by_matrix(col("image"), restart_coeffs)
        trial_vectors = _multiply_by_matrix(
            concat("image", "basis"),
            np.vstack([top_coeffs, -top_coeffs * ritz_values[:n_vectors]]),
        )


def _compute_ritz_pairs(
    overlap_matrix: np.ndarray, projected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order and the basis coefficients of their vectors."""
    norms = np.sqrt(np.diag(overlap_matrix))
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)[:, None]
    eigenvalues, eigenvectors = np.linalg.eigh(scale * overlap_matrix * scale.T)
    orthonormal = (
        scale
        * eigenvectors[:, eigenvalues > LINEAR_DEPENDENCE_TOLERANCE]
        / np.sqrt(eigenvalues[eigenvalues > LINEAR_DEPENDENCE_TOLERANCE])
    )
    ritz_values, coeffs = np.linalg.eigh(
        orthonormal.T @ (projected + projected.T) / 2 @ orthonormal
    )
    return ritz_values[::-1], orthonormal @ coeffs[:, ::-1]


def _apply_gram(blocks: CustomerBlocks, mean: float, movies: DataFrame) -> DataFrame:
    """Multiply A'A by the `fresh` vectors, summing the partial products of each customer block."""

    def multiply_block(entries: pa.Table, movie_vectors: pa.Table) -> pa.Table:
        products = _compute_block_gram_product(entries, movie_vectors, mean)
        return pa.table(
            {"movie_id": movie_vectors["movie_id"], "vector": to_list_array(products.T)}
        )

    def sum_partials(partials: pa.Table) -> pa.Table:
        partials = partials.sort_by("movie_id")
        movie_ids, offsets = np.unique(partials["movie_id"], return_index=True)
        totals = np.add.reduceat(to_matrix(partials["vector"]), offsets)
        return pa.table({"movie_id": movie_ids, "vector": to_list_array(totals)})

    schema = f"movie_id {dict(movies.dtypes)['movie_id']}, vector array<double>"
    vectors_by_block = movies.select(
        explode("blocks").alias("block"), "movie_id", "fresh"
    )
    return blocks.by_movie(
        blocks.meet(vectors_by_block, multiply_block, schema), sum_partials, schema
    )


def _compute_block_gram_product(
    entries: pa.Table, movie_vectors: pa.Table, mean: float
) -> np.ndarray:
    """Compute one block's partial product of A'A and `fresh`, with one row per vector.

    The vectors are copied once, directly from their Arrow batches, and are freed on return.
    """
    n_vectors = len(movie_vectors["fresh"][0])
    batches = [
        flatten_lists(batch).reshape(-1, n_vectors).T
        for batch in movie_vectors["fresh"].chunks
    ]
    vectors = np.concatenate(
        batches, axis=1, out=np.empty((n_vectors, len(movie_vectors)))
    )
    products = np.zeros_like(vectors)
    for chunk in iter_customer_chunks(entries, movie_vectors):
        centred_ratings = chunk.cells["rating"].to_numpy() - mean
        for vector, product in zip(vectors, products):
            customer_sums = np.add.reduceat(
                vector[chunk.movie] * centred_ratings, chunk.starts
            )
            product += np.bincount(
                chunk.movie,
                customer_sums[chunk.customer] * centred_ratings,
                len(movie_vectors),
            )
    return products


def _multiply_by_matrix(vectors: Column, matrix: np.ndarray) -> Column:
    def multiply(rows: pa.Array) -> pa.Array:
        return to_list_array(to_matrix(rows) @ matrix)

    return arrow_udf(multiply, "array<double>")(vectors)


def _compute_inner_products(movies: DataFrame) -> list[np.ndarray]:
    """Compute the inner products of the basis with itself and with its image under A'A."""

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            basis = to_matrix(batch["basis"])
            products = (np.hstack([basis, to_matrix(batch["image"])]).T @ basis).ravel()
            yield pa.record_batch(
                {"cell": np.arange(len(products)), "product": products}
            )

    partials = movies.mapInArrow(
        compute_partial_products, "cell bigint, product double"
    )
    totals = partials.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    basis_size = math.isqrt(len(totals) // 2)
    return list(
        totals.sort_by("cell")["product"].to_numpy().reshape(2, basis_size, basis_size)
    )
