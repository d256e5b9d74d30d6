"""Least-squares solvers for customer or movie factors, with the other side's factors held fixed.

Ratings are reduced to normal equations by a standard aggregation. The aggregates have a fixed
size and are additive across tasks and batches, so skew in the number of ratings per id is not a
problem.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count, expr

from starmill.functions.arrow import to_list_array, to_matrix
from starmill.functions.vectors import vector_sum
from starmill.model.factors import AlsSettings
from starmill.operators.joins import look_up

OTHER_ID = {"customer_id": "movie_id", "movie_id": "customer_id"}

_MAX_PADDING = 1.25
_CELLS_PER_STEP = 65_536
_SYSTEMS_PER_STEP = 1500


def normal_equations(ratings_with_factors: DataFrame, key: str, rank: int) -> DataFrame:
    """Build normal equations per `key` from rows with a `rating` and the other side's `factors`.

    `n_train` counts the rows, `gram` is the upper triangle of the summed outer products of the
    factors, and `moment` is the sum of the factors weighted by the ratings.
    """
    products = (
        f"sum(double(factors[{i}]) * factors[{j}])"
        for i, j in zip(*np.triu_indices(rank))
    )
    return ratings_with_factors.groupBy(key).agg(
        count("*").alias("n_train"),
        expr(f"array({', '.join(products)})").alias("gram"),
        vector_sum("factors", rank, weight="double(rating)").alias("moment"),
    )


def sums_of_runs(
    starts: np.ndarray,
    partners: np.ndarray,
    n: np.ndarray,
    stars: np.ndarray,
    partner_of: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the `normal_equations` aggregates for groups of rating cells within a task.

    Groups are contiguous and begin at the offsets in `starts`. Each cell has a rating count `n`, a
    rating sum `stars` and a row of fixed factors in `partners`, indexed by `partner_of` if given
    and by position otherwise. Cells are processed in batches to bound memory for large groups.
    """
    rank = partners.shape[1]
    partner_of = np.arange(len(n)) if partner_of is None else partner_of
    sums = np.zeros((len(starts), rank * (rank + 3) // 2))
    for offset in range(0, len(n), _CELLS_PER_STEP):
        batch = slice(offset, offset + _CELLS_PER_STEP)
        groups = slice(
            starts.searchsorted(offset, "right") - 1, starts.searchsorted(batch.stop)
        )
        local_starts = np.maximum(starts[groups] - offset, 0)
        sums[groups] += _stacked_sums(
            local_starts, partners, n[batch], stars[batch], partner_of[batch]
        )
    return np.add.reduceat(n, starts), sums[:, :-rank], sums[:, -rank:]


def _stacked_sums(
    starts: np.ndarray,
    partners: np.ndarray,
    n: np.ndarray,
    stars: np.ndarray,
    partner_of: np.ndarray,
) -> np.ndarray:
    """Return the concatenated `gram` and `moment` for each group.

    Groups are bucketed by length, zero-padded and stacked, so each bucket needs only one batched
    matrix multiplication.
    """
    if len(partners) > len(n):
        partners = partners.take(partner_of, axis=0)
        partner_of = np.arange(len(n))
    rank, scale = partners.shape[1], np.sqrt(n)
    padded_factors = np.zeros((len(partners) + 1, rank + 1))
    padded_factors[:-1, :rank] = partners
    factor_indices = np.append(partner_of, len(partners))
    targets = np.append(stars / scale, 0)
    scale = np.append(scale, 1)
    lengths = np.diff(starts, append=len(n))
    buckets = np.ceil(np.log(lengths) / np.log(_MAX_PADDING))
    i, j = np.triu_indices(rank)
    output_indices = np.append(i * (rank + 1) + j, np.arange(rank) * (rank + 1) + rank)
    sums = np.empty((len(starts), len(output_indices)))
    for bucket in np.unique(buckets):
        groups = np.flatnonzero(buckets == bucket)
        # NumPy's matmul has no fast path for single-cell groups, so pad them to length two.
        offsets = np.arange(max(2, lengths[groups].max()))
        cells = np.where(
            offsets < lengths[groups, None], starts[groups, None] + offsets, -1
        ).ravel()
        stack = padded_factors.take(factor_indices[cells], axis=0)
        repeated = np.flatnonzero(scale[cells] != 1)
        stack[repeated] *= scale[cells[repeated], None]
        stack[:, rank] = targets[cells]
        stack = stack.reshape(len(groups), len(offsets), -1)
        products = stack[:, :, :rank].transpose(0, 2, 1) @ stack
        sums[groups] = products.reshape(len(groups), -1).take(output_indices, axis=1)
    return sums


def solve_runs(
    starts: np.ndarray,
    partners: np.ndarray,
    n: np.ndarray,
    stars: np.ndarray,
    partner_of: np.ndarray,
    regularisation: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's rating count and fitted factors. See `sums_of_runs` for the inputs.

    The solution is a linear combination of the group's fixed factors. Small groups solve the dual
    problem for those few weights, which avoids building a rank-by-rank matrix.
    """
    lengths = np.diff(starts, append=len(n))
    n_train = np.add.reduceat(n, starts)
    factors = np.empty((len(starts), partners.shape[1]))
    is_large = lengths > partners.shape[1] // 3
    for length in np.flatnonzero(np.bincount(lengths[~is_large])):
        groups = np.flatnonzero(lengths == length)
        cells = starts[groups] + np.arange(length)[:, None]
        scale = np.sqrt(n[cells])
        stack = partners.take(partner_of[cells], axis=0) * scale[:, :, None]
        dual_gram = np.vstack(
            [np.einsum("rk,crk->cr", stack[i], stack[i:]) for i in range(length)]
        )
        weights = _gaussian_eliminate(
            dual_gram, stars[cells] / scale, regularisation * n_train[groups]
        )
        factors[groups] = np.einsum("cr,crk->rk", weights, stack)
    if is_large.any():
        cells = np.flatnonzero(np.repeat(is_large, lengths))
        starts = np.cumsum(lengths[is_large]) - lengths[is_large]
        sums = sums_of_runs(starts, partners, n[cells], stars[cells], partner_of[cells])
        factors[is_large] = solve_normal_equations(*sums, regularisation)
    return n_train, factors


def solve_normal_equations(
    n_train: np.ndarray, gram: np.ndarray, moment: np.ndarray, regularisation: float
) -> np.ndarray:
    """Solve the regularised normal equations in each row and return the factor vectors."""
    factors = np.empty(moment.shape)
    for start in range(0, len(factors), _SYSTEMS_PER_STEP):
        batch = slice(start, start + _SYSTEMS_PER_STEP)
        systems = gram[batch].T.copy(), moment[batch].T.copy()
        factors[batch] = _gaussian_eliminate(
            *systems, regularisation * n_train[batch]
        ).T
    return factors


def _gaussian_eliminate(
    gram: np.ndarray, rhs: np.ndarray, ridge: np.ndarray
) -> np.ndarray:
    """Solve one linear system per column, in place.

    The systems are positive definite, so no pivoting is needed. At this size, vectorising each
    elimination step across all systems is much faster than calling a solver for each one.
    """
    rank = len(rhs)
    rows = np.split(gram, np.cumsum(np.arange(rank, 1, -1)))
    for i, row in enumerate(rows):
        pivot = row[0] + ridge
        multipliers = row[1:] / pivot
        for offset, lower_row in enumerate(rows[i + 1 :]):
            lower_row -= multipliers[offset] * row[offset + 1 :]
        rhs[i + 1 :] -= multipliers * rhs[i]
        rhs[i] /= pivot
        row[1:] = multipliers
    for i in reversed(range(rank - 1)):
        rhs[i] -= (rows[i][1:] * rhs[i + 1 :]).sum(axis=0)
    return rhs


def solve_factors(settings: AlsSettings) -> Column:
    """Return a `factors` column that solves each row of `normal_equations`."""
    regularisation = settings.regularisation

    def solve_batch(n_train: pa.Array, gram: pa.Array, moment: pa.Array) -> pa.Array:
        factors = solve_normal_equations(
            n_train.to_numpy(), to_matrix(gram), to_matrix(moment), regularisation
        )
        return to_list_array(factors.astype(np.float32))

    return arrow_udf(solve_batch, "array<float>")("n_train", "gram", "moment").alias(
        "factors"
    )


def fit_factors(
    ratings: DataFrame, key: str, fixed_factors: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Compute `n_train` and `factors` per `key` from ratings with a match in `fixed_factors`."""
    joined = look_up(
        ratings, fixed_factors.select(OTHER_ID[key], "factors"), OTHER_ID[key]
    )
    return normal_equations(joined, key, settings.rank).select(
        key, "n_train", solve_factors(settings)
    )
