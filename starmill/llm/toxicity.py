"""Detect toxic passages as maximal scoring segments of token log-odds.

A token's score is the log ratio of its probabilities in toxic and clean text. A segment with score
S is expected K * n * exp(-S) times in n tokens of clean text (Karlin and Altschul, 1990), and is
reported as a passage if that E-value is small. A document's passages are combined into a joint
surprisal, which a Gumbel CDF maps to the probability that the document is toxic.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, struct, when

from starmill.llm.batches import (
    Words,
    to_struct_array,
    apply_text_udf,
    configure_arrow_batch_size,
)
from starmill.llm.segments import joint_surprisal, find_maximal_segments

THRESHOLD = 0.7
MAX_E_VALUE = 0.05
STEM_LENGTH = 5
STEM_MARK = "*"

# Words scoring below this contribute to a passage's score but do not extend its span.
_EDGE_SCORE = math.log(2)
_SCAN_SCHEMA = "surprise double, passages array<struct<start:int, end:int, score:double, e_value:double>>"


@dataclass(frozen=True)
class Lexicon:
    """Scores for lower-case words and marked stems, a background score for other tokens, and K."""

    entries: pa.Array
    scores: np.ndarray
    background: float
    k: float

    @classmethod
    def from_rates(cls, rates: dict[str, tuple[float, float]]) -> "Lexicon":
        """Build a lexicon from each entry's per-token probability in toxic and clean text."""
        toxic, clean = np.array([*rates.values()]).reshape(-1, 2).T
        toxic, clean = (np.append(p, max(1 - p.sum(), 1e-6)) for p in (toxic, clean))
        scores = np.log(toxic / clean)
        # For a random walk with slow negative drift and upward jumps, K follows from the mean step per class.
        k = (clean @ scores) ** 2 / (toxic @ scores) if rates else 1.0
        return cls(pa.array(list(rates), pa.string()), scores[:-1], scores[-1], k)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's significant passages, as code point spans, and joint surprisal."""
        words = Words.alphanumeric(texts)
        entry_ids = self._entries_of(words.vocabulary)[words.codes]
        hits = np.flatnonzero(entry_ids >= 0)
        surprisal = np.zeros(len(texts))
        passage_rows = []
        for text_idx, (start, end) in enumerate(
            pairwise(np.searchsorted(hits, words.bounds).tolist())
        ):
            if start < end:
                n_tokens = words.bounds[text_idx + 1] - words.bounds[text_idx]
                passages = self._passages(
                    hits[start:end], entry_ids[hits[start:end]], n_tokens
                )
                surprisal[text_idx] = joint_surprisal(
                    [passage[-1] for passage in passages]
                )
                passage_rows += [(text_idx, *passage) for passage in passages]
        columns = np.array(passage_rows).reshape(-1, 5).T
        text_idx, first, last = columns[:3].astype(np.int64)
        passages = words.lists_per_text(
            text_idx,
            start=words.code_points(text_idx, words.starts[first]).astype(np.int32),
            end=words.code_points(text_idx, words.ends[last]).astype(np.int32),
            score=columns[3],
            e_value=np.exp(-columns[4]),
        )
        return to_struct_array(surprise=surprisal, passages=passages)

    def _entries_of(self, vocabulary: pa.Array) -> np.ndarray:
        """Look up each word's entry index, falling back to its stem and then to -1."""
        lower = pc.utf8_lower(vocabulary)
        stems = pc.utf8_slice_codeunits(lower, 0, STEM_LENGTH)
        marked = pc.binary_join_element_wise(stems, STEM_MARK, "")
        entry_ids = pc.coalesce(
            pc.index_in(lower, self.entries), pc.index_in(marked, self.entries)
        )
        return entry_ids.fill_null(-1).to_numpy()

    def _passages(
        self, positions: np.ndarray, entry_ids: np.ndarray, n_tokens: int
    ) -> list[tuple]:
        """Return (first token, last token, score, surprisal) per significant segment of a text."""
        scores = self.scores[entry_ids]
        background_counts = positions - positions[0] - np.arange(len(positions))
        prefix_sums = np.cumsum(scores) + self.background * background_counts
        log_kn = math.log(self.k * n_tokens)
        segments = find_maximal_segments(
            (prefix_sums - scores).tolist(), prefix_sums.tolist()
        )

        def trim_span(first: int, last: int) -> np.ndarray:
            strong_hits = first + np.flatnonzero(
                scores[first : last + 1] >= _EDGE_SCORE
            )
            return positions[
                strong_hits[[0, -1]] if len(strong_hits) else [first, last]
            ]

        return [
            (*trim_span(first, last), high - low, high - low - log_kn)
            for first, last, low, high in segments
            if log_kn - (high - low) <= math.log(MAX_E_VALUE)
        ]


@dataclass(frozen=True)
class Calibration:
    """A Gumbel CDF over surprisal, starting at `floor`, the toxic rate of texts with no passage."""

    floor: float
    location: float
    scale: float

    def probability(self, surprisal: Column) -> Column:
        gumbel_cdf = exp(-exp((self.location - surprisal) / self.scale))
        return self.floor + (1 - self.floor) * when(
            surprisal > 0, gumbel_cdf
        ).otherwise(0.0)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    calibration: Calibration


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 and all `toxic_passages` found in the full `text`.

    The score depends only on the text. Null or empty texts have no passages and score the
    calibration floor. Rows are scored independently, so duplicates are kept and empty input gives
    empty output. Existing columns with either name are replaced.
    """
    configure_arrow_batch_size(docs.sparkSession)
    scan_result = col("toxicity")
    return docs.withColumn(
        "toxicity", apply_text_udf(model.lexicon.scan, _SCAN_SCHEMA)
    ).withColumns(
        {
            "toxicity": model.calibration.probability(scan_result["surprise"]),
            "toxic_passages": scan_result["passages"],
        }
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with their original columns unchanged."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("toxicity") < threshold).select("row.*")
