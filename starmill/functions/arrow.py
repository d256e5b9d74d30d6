"""Conversions between Arrow list columns and NumPy, for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROWS_PER_BATCH = 100_000

ListColumn = pa.Array | pa.ChunkedArray


def flatten_lists(column: ListColumn) -> np.ndarray:
    """Flatten a list column into a 1-D NumPy array, preserving order."""
    return pc.list_flatten(column).to_numpy()


def list_lengths(column: ListColumn) -> np.ndarray:
    return pc.list_value_length(column).to_numpy().astype(np.int64)


def to_matrix(column: ListColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix, one row per list."""
    return flatten_lists(column).astype(np.float64).reshape(len(column), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column, one list per row."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small record batches into batches of about `ROWS_PER_BATCH` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
