"""Column expressions and row filters shared by the corpus operators. All run in the JVM."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    shiftright,
    struct,
    transform,
    translate,
    xxhash64,
)

from starmill.operators.joins import look_up, materialize_for_broadcast


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with the empty string."""
    column = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row.

    The optimiser would otherwise inline the column into a lambda and evaluate it once per element.
    """
    return transform(array(value), func)[0]


def bounded_sample(rows: DataFrame, n: int) -> DataFrame:
    """Return up to `n` rows with the lowest `doc_id` hashes.

    A pre-filter keeps about `2 * n` rows, which bounds data transfer regardless of the task count.
    """
    unit_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = rows.filter(unit_hash <= (2 * n + 100) / max(rows.count(), 1))
    return candidates.orderBy(unit_hash, "doc_id").limit(n)


def keep_listed(rows: DataFrame, listed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose `key` is in `listed` (semi join). The last key column must be an integer."""
    return _filter_by_bitmap(rows, listed, key, True)


def drop_listed(rows: DataFrame, listed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose `key` is null or not in `listed` (anti join)."""
    return _filter_by_bitmap(rows, listed, key, False)


def _filter_by_bitmap(
    rows: DataFrame, listed: DataFrame, key: Sequence[str], keep_matches: bool
) -> DataFrame:
    """Filter `rows` against `listed`, packed into bitmaps of 64 consecutive key values each.

    Up to 64 times more keys then fit within the broadcast limit, which avoids shuffling the texts.
    """
    *prefix_cols, index_col = key
    bucket = struct(
        *prefix_cols, shiftright(col(index_col).cast("bigint"), 6).alias("_high")
    )
    bit = expr(f"shiftleft(1L, int(`{index_col}` & 63))")
    bitmaps = listed.groupBy(bucket.alias("_chunk")).agg(bit_or(bit).alias("_mask"))
    keyed_rows = rows.select(
        struct("*").alias("_row"), bucket.alias("_chunk"), bit.alias("_bit")
    )
    is_match = coalesce(col("_mask").bitwiseAND(col("_bit")) != 0, lit(False))
    joined = look_up(keyed_rows, materialize_for_broadcast(bitmaps), "_chunk", "left")
    return joined.filter(is_match == keep_matches).select("_row.*")
