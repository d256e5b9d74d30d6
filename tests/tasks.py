"""Helpers for running task code outside Spark so its memory usage can be traced."""

import tracemalloc

import numpy as np
import pyarrow as pa

from starmill.operators.customer_blocks import _packed_slabs


def build_packed_block(**columns: np.ndarray) -> pa.Table:
    """Build one packed block from columns that are already sorted by `customer_id`."""
    batch = pa.record_batch({"block": np.zeros_like(columns["customer_id"]), **columns})
    return pa.Table.from_batches(_packed_slabs(iter([batch])))


def measure_peak_memory(func, *args):
    """Return the result and peak memory of `func`, after a warm-up call to exclude imports."""
    func(*args)
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
