"""Utilities for passing text to Python in size-bounded slices and for vectorised word splitting."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from starmill.llm.columns import text_or_empty

BATCH_BYTES = 900_000
SLICE_BYTES = 2**20
CACHE_SLOTS = 800_000
# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)

Value = TypeVar("Value")

_ROW_OVERHEAD = 64
_KEY_BYTES, _IDS_PER_SLOT = 24, 9
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_IS_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_IS_ASCII_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_IS_ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte >= 128 for byte in range(256))

# UTF-8 lead bytes and lengths of Latin-1 signs, general punctuation and symbols, and emoji.
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3, 0xF0: 4}


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already sets a batch size.

    Spark's default 64 MiB batch would be held in memory several times in both the JVM and Python.
    The setting is not restored, because DataFrames are evaluated lazily after the operator returns.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply `func` to slices of a text column as an Arrow UDF, passing nulls as empty strings."""

    @arrow_udf(return_type)
    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in _slice_bounds(texts):
                yield func(texts[start:end])

    # The UDF is deterministic; the flag only stops Spark from re-evaluating it for a filter.
    return process_slices.asNondeterministic()(text_or_empty(text))


def broadcast_to_workers(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a value of bounded size and return a getter for the Python worker's local copy.

    Workers cache broadcasts between tasks, so anything the value has memoised is reused too.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_worker_copy() -> Value:
        if "copy" not in broadcast.value:
            broadcast.value["copy"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["copy"]

    return get_worker_copy


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `SLICE_BYTES` of `text` each."""
    for batch in batches:
        for start, end in _slice_bounds(batch["text"]):
            yield batch[start:end]


def _slice_bounds(texts: pa.Array) -> Iterable[tuple[int, int]]:
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD)[
        :-1
    ]
    starts = np.flatnonzero(np.diff(offsets // SLICE_BYTES, prepend=-1))
    return pairwise([*starts.tolist(), len(texts)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets. Inverse of `to_raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a slice of texts, so each distinct word is processed once.

    Word i is `vocabulary[codes[i]]` and spans `data[starts[i]:ends[i]]`. Text t contains the words
    from `bounds[t]` up to `bounds[t + 1]`, and its bytes start at `text_starts[t]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array, punctuation: bytes = b"") -> "Words":
        """Split on ASCII whitespace, and before any `punctuation` byte that follows a letter."""
        data, text_starts = to_raw_bytes(texts)
        split_points = None
        if punctuation:
            split_points = np.flatnonzero(
                _classify_bytes(data, bytes(byte in punctuation for byte in range(256)))
            )
            split_points = split_points[
                _classify_bytes(data[split_points - 1], _IS_ASCII_LETTER)
            ]
        return cls.from_mask(
            data, text_starts, _classify_bytes(data, _IS_NOT_SPACE), split_points
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Split into runs of letters and digits in any script."""
        data, text_starts = to_raw_bytes(texts)
        word_mask = _classify_bytes(data, _IS_ALPHANUMERIC).copy()
        for lead_byte, length in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
            word_mask[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
            ] = False
        return cls.from_mask(data, text_starts, word_mask)

    @classmethod
    def from_mask(
        cls,
        data: np.ndarray,
        text_starts: np.ndarray,
        word_mask: np.ndarray,
        split_points: np.ndarray | None = None,
    ) -> "Words":
        """Build words from runs in `word_mask`, also splitting at text starts and `split_points`."""
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[text_starts] = False
        if split_points is not None:
            continues_word[split_points] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        words = from_raw_bytes(
            data[word_mask], lengths_to_offsets(ends - starts), pa.string()
        )
        encoded = words.dictionary_encode()
        bounds = np.searchsorted(starts, text_starts)
        codes = encoded.indices.to_numpy()
        return cls(encoded.dictionary, codes, bounds, data, starts, ends, text_starts)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def code_points(self, text_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets into `data` to code point offsets within each text."""
        if not len(offsets):
            return offsets
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_starts[text_indices]
        n_continuation = np.searchsorted(
            continuation_offsets, offsets
        ) - np.searchsorted(continuation_offsets, text_starts)
        return offsets - text_starts - n_continuation

    def lists_per_text(
        self, text: np.ndarray, **fields: pa.Array | np.ndarray
    ) -> pa.Array:
        """Group records into one list of structs per text. They must be sorted by `text` index."""
        offsets = np.searchsorted(text, np.arange(len(self.bounds))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, to_struct_array(**fields))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _classify_bytes(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def to_python(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


class WordTokenCache:
    """Direct-mapped cache of token ids for short words, with a fixed number of 61-byte slots.

    Each word hashes to one slot and evicts its entry. Keys are whole words, preventing false hits.
    """

    def __init__(self, n_slots: int = CACHE_SLOTS):
        self._n_slots = n_slots
        self._keys = self._ids = self._counts = None

    def encode(
        self, words: Words, encode_misses: Callable[[list[str]], list[bytes] | pa.Array]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets. `encode_misses` maps words to packed uint32 ids."""
        if self._keys is None:
            self._keys = np.zeros((self._n_slots, _KEY_BYTES // 8), np.uint64)
            self._ids = np.zeros((self._n_slots, _IDS_PER_SLOT), np.uint32)
            self._counts = np.zeros(self._n_slots, np.uint8)
        keys, slots, is_short = self._keys_and_slots(words.vocabulary)
        is_hit = is_short & (self._keys[slots] == keys).all(1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        encoded = pa.array(
            encode_misses(to_python(words.vocabulary.take(misses))), pa.large_binary()
        )
        all_encoded = pa.concat_arrays([self._recall(slots[hits]), encoded])
        is_cacheable = is_short[misses] & (
            pc.binary_length(encoded).to_numpy() <= 4 * _IDS_PER_SLOT
        )
        to_cache = np.flatnonzero(is_cacheable)[
            np.unique(slots[misses[is_cacheable]], return_index=True)[1]
        ]
        self._remember(
            slots[misses[to_cache]], keys[misses[to_cache]], encoded.take(to_cache)
        )
        data, word_offsets = to_raw_bytes(
            all_encoded.take(np.argsort(np.append(hits, misses))[words.codes])
        )
        return data.view(np.uint32), word_offsets[words.bounds] // 4

    def _keys_and_slots(self, vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
        """Build cache keys and hash them to slots. Keys are padded with 0xFF, unused in UTF-8."""
        data, offsets = to_raw_bytes(vocabulary)
        positions = offsets[:-1, None] + np.arange(_KEY_BYTES)
        keys = np.where(
            positions < offsets[1:, None], data.take(positions, mode="clip"), 0xFF
        ).view(np.uint64)
        hashes = np.zeros(len(keys), np.uint64)
        for key_part in keys.T:
            hashes = (hashes ^ hashes >> 32 ^ key_part) * GOLDEN_64
        return (
            keys,
            (hashes >> 32).astype(np.intp) % self._n_slots,
            np.diff(offsets) < _KEY_BYTES,
        )

    def _recall(self, slots: np.ndarray) -> pa.Array:
        counts = self._counts[slots]
        ids = self._ids[slots][np.arange(_IDS_PER_SLOT) < counts[:, None]]
        return from_raw_bytes(ids, 4 * lengths_to_offsets(counts), pa.binary()).cast(
            pa.large_binary()
        )

    def _remember(self, slots: np.ndarray, keys: np.ndarray, encoded: pa.Array) -> None:
        data, offsets = to_raw_bytes(encoded)
        counts = np.diff(offsets) // 4
        ids = np.zeros((len(slots), _IDS_PER_SLOT), np.uint32)
        ids[np.arange(_IDS_PER_SLOT) < counts[:, None]] = data.view(np.uint32)
        self._keys[slots], self._ids[slots], self._counts[slots] = keys, ids, counts
