"""Maximal scoring segments of a score sequence and their statistical significance."""

import math
from collections.abc import Sequence
from typing import NamedTuple


class Segment(NamedTuple):
    """A segment spanning the positive scores at indices `first` to `last`, inclusive.

    `low` and `high` are the cumulative sums immediately before and after the segment.
    """

    first: int
    last: int
    low: float
    high: float


def find_maximal_segments(
    sums_before: Sequence[float], sums_after: Sequence[float]
) -> list[Segment]:
    """Find all maximal scoring segments from the cumulative sums around each positive score.

    Uses the linear-time algorithm of Ruzzo and Tompa (1999). Each segment has a back pointer to the
    nearest earlier one with a lower starting sum, which avoids rescanning segments.
    """
    segments: list[Segment] = []
    nearest_lower: list[int] = []
    for last, (low, high) in enumerate(zip(sums_before, sums_after)):
        first, prev_idx = last, len(segments) - 1
        while prev_idx >= 0:
            if segments[prev_idx].low >= low:
                prev_idx = nearest_lower[prev_idx]
            elif segments[prev_idx].high < high:
                first, _, low, _ = segments[prev_idx]
                merge_start = prev_idx
                prev_idx = nearest_lower[prev_idx]
                del segments[merge_start:], nearest_lower[merge_start:]
            else:
                break
        segments.append(Segment(first, last, low, high))
        nearest_lower.append(prev_idx)
    return segments


def joint_surprisal(surprisals: Sequence[float]) -> float:
    """Return the joint negative log probability of segments, given their negative log E-values.

    Uses the tail of the sum statistic of Karlin and Altschul (1993).
    """
    n, total = len(surprisals), sum(surprisals)
    if not n:
        return 0.0
    return total - (n - 1) * math.log(total) + math.lgamma(n + 1) + math.lgamma(n)
