"""MinHash signatures of word shingles, with LSH banding parameters and pruning thresholds.

A signature stores one byte of each minimum, so two texts with similarity s match on a given byte
with probability s + (1 - s) / 256 (Li and Koenig, "b-Bit Minwise Hashing", 2010).
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, substring, xxhash64

from starmill.functions.buckets import DEFAULT_SEED
from starmill.llm.batches import (
    GOLDEN_64,
    Words,
    lengths_to_offsets,
    from_raw_bytes,
    to_struct_array,
    apply_text_udf,
    to_python,
)

HASHES_PER_BATCH = 32

# Bands narrower than four bytes would cause random bucket collisions between unrelated texts.
_BAND_WIDTHS = (8, 7, 6, 5, 4)
_MIN_BATCHES = 4
_MAX_BANDS = 48
_GOLDEN_32 = np.uint32(GOLDEN_64 >> 32)


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for near-duplicate detection.

    Two texts are near duplicates if their shingle sets have a Jaccard similarity of at least
    `threshold`. `miss_probability` bounds both the probability that banding misses a pair at the
    threshold and the posterior probability that a pruned pair is a near duplicate.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_probability < 1 <= self.shingle_words
        ):
            raise ValueError(f"Impossible settings: {self}")

    @property
    def ratio(self) -> Fraction:
        """The threshold's decimal value as an exact fraction."""
        return Fraction(str(self.threshold)).limit_denominator(10**6)

    def banding(self) -> tuple[int, int]:
        """Return the band count and hashes per band.

        Uses the widest bands whose count stays within `_MAX_BANDS`, falling back to the narrowest.
        """
        for band_width in _BAND_WIDTHS:
            band_miss_prob = max(1 - self.threshold**band_width, self.miss_probability)
            n_bands = math.ceil(
                math.log(self.miss_probability) / math.log(band_miss_prob)
            )
            if n_bands <= _MAX_BANDS:
                break
        return n_bands, band_width

    def n_hashes(self) -> int:
        n_batches = math.ceil(math.prod(self.banding()) / HASHES_PER_BATCH)
        return max(n_batches, _MIN_BATCHES) * HASHES_PER_BATCH

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative matches a pair needs after each batch to avoid pruning.

        With fewer matches, the posterior mass at or above the threshold, under a uniform prior, is
        below the batch's share of the miss probability (Satuluri and Parthasarathy, "Bayesian
        Locality Sensitive Hashing for Fast Similarity Search", 2012).
        """
        hash_counts = range(HASHES_PER_BATCH, self.n_hashes() + 1, HASHES_PER_BATCH)
        similarity = np.linspace(0, 1, 1001)
        match_prob = np.minimum(similarity + (1 - similarity) / 256, 1 - 1e-12)
        min_matches = []
        for n in hash_counts:
            matches = np.arange(n + 1)[:, None]
            log_posterior = matches * np.log(match_prob) + (n - matches) * np.log1p(
                -match_prob
            )
            posterior = np.exp(log_posterior - log_posterior.max(1, keepdims=True))
            duplicate_prob = posterior[:, similarity >= self.threshold].sum(
                1
            ) / posterior.sum(1)
            min_matches.append(
                int(
                    np.argmax(
                        duplicate_prob >= self.miss_probability / len(hash_counts)
                    )
                )
            )
        return min_matches


def sketch(shingle_words: int, n_hashes: int) -> Column:
    """Compute `n_shingles`, the shingle set `digest` and MinHash `signature` of the full `text`."""
    multipliers = (
        np.random.default_rng(DEFAULT_SEED).integers(2**32, size=n_hashes, dtype="u4")
        | 1
    )

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = _hash_shingles(texts, shingle_words)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        signatures = np.zeros((len(shingle_sets), n_hashes), np.uint8)
        signatures[sizes > 0] = _compute_signatures(
            np.concatenate(shingle_sets), sizes[sizes > 0], multipliers
        )
        return to_struct_array(
            n_shingles=sizes,
            digest=pa.array(
                [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets]
            ),
            signature=from_raw_bytes(
                signatures, np.arange(len(shingle_sets) + 1) * n_hashes, pa.binary()
            ),
        )

    return apply_text_udf(
        compute_sketches, "n_shingles bigint, digest binary, signature binary"
    )


def band_keys(signature: Column | str, n_bands: int, band_width: int) -> Column:
    """Return an array with the LSH bucket key of each band."""
    slices = (
        substring(signature, band * band_width + 1, band_width)
        for band in range(n_bands)
    )
    return array(
        *(xxhash64(lit(band), band_bytes) for band, band_bytes in enumerate(slices))
    )


def shingles(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return the exact shingle set. The words of a text shorter than a shingle form one shingle."""
    words = text.lower().split()
    return set(zip(*(words[i:] for i in range(min(shingle_words, len(words))))))


def _hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `shingles`."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    vocabulary = to_python(words.vocabulary.cast(pa.binary()))
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    # Zero-pad each text so that shingles never span two texts and short texts fill one shingle.
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.bounds[1:], shingle_words), 0
    )
    hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for i in range(shingle_words):
        hashes = hashes * GOLDEN_64 + padded[i : i + len(hashes)]
    n_words = np.diff(words.bounds)
    starts = words.bounds[:-1] + shingle_words * np.arange(len(texts))
    ends = starts + np.maximum(n_words - shingle_words + 1, n_words > 0)
    return [
        _distinct(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _compute_signatures(
    hashes: np.ndarray, sizes: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Permute the 32-bit hashes with each odd multiplier and keep one byte of each set's minimum."""
    values = (hashes >> np.uint64(32)).astype(np.uint32) | 1
    starts = lengths_to_offsets(sizes)[:-1]
    permuted = np.empty_like(values)
    minima = np.empty((len(multipliers), len(sizes)), np.uint32)
    for multiplier, row in zip(multipliers, minima):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    return (minima.T * _GOLDEN_32 >> 24).astype(np.uint8)
