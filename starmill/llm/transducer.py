"""Compile a SentencePiece model to a cascade of finite-state transducers.

The normaliser is deterministic, so composing it with a text is equivalent to running it. The
lexicon is a trie of pieces with an arc from every piece back to the root, and a fallback arc for
any other character. Composing it with a text gives a lattice, whose shortest path in the tropical
semiring (min, +) is the encoding.

In a unigram model, a piece's weight is its negative log probability. BPE scores are merge ranks,
and minimising their sum does not reproduce BPE. However, a sequence is a valid BPE tokenization if
and only if every adjacent pair is (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). BPE therefore uses an extra transducer, whose state is the previous piece and whose arcs for
invalid pairs have infinite weight.
"""

import re
from array import array
from itertools import groupby
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmill.llm.batches import Words, from_raw_bytes, to_raw_bytes, to_python
from starmill.llm.piece_model import SPACE_MARK, Kind, PieceModel

# Matches SentencePiece's penalty for an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 300_000


class LatticeSplitPoints:
    """Adjacent byte pairs that no arc spans, so every lattice path has a boundary between them."""

    def __init__(self, arc_labels: list[str]):
        self.is_junction = np.ones((256, 256), bool)
        self.is_junction[:, 0x80:0xC0] = False
        data, offsets = to_raw_bytes(pa.array(arc_labels, pa.string()))
        interior = np.setdiff1d(np.arange(len(data)), offsets)
        self.is_junction[data[interior - 1], data[interior]] = False

    def split(self, texts: pa.Array) -> Words:
        """Split texts into segments that can be transduced independently."""
        data, text_starts = to_raw_bytes(texts)
        splits = np.flatnonzero(
            self.is_junction.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        )
        return Words.from_mask(data, text_starts, np.ones(len(data), bool), splits + 1)


class Normaliser:
    """Applies longest-match rewrite rules from left to right, then normalises spaces."""

    def __init__(self, model: PieceModel):
        self._states = _build_trie(model.rewrites, None)
        self._junctions = LatticeSplitPoints(list(model.rewrites))
        self._adds_prefix = model.adds_prefix
        self._squeezes_spaces = model.squeezes_spaces

    def apply(self, texts: pa.Array) -> pa.Array:
        prefix = pc.if_else(pc.equal(texts, ""), "", " " * self._adds_prefix)
        if self._states:
            segments = self._junctions.split(texts)
            rewritten = pa.array(
                map(self._rewrite, to_python(segments.vocabulary)), pa.string()
            )
            data, offsets = to_raw_bytes(rewritten.take(segments.codes))
            texts = from_raw_bytes(data, offsets[segments.bounds], pa.string())
        if self._squeezes_spaces:
            texts = pc.ascii_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.binary_join_element_wise(prefix, texts, "")
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        return pc.ascii_rtrim(texts, " ") if self._squeezes_spaces else texts

    def _rewrite(self, text: str) -> str:
        output, start = [], 0
        while start < len(text):
            replacement = text[start]
            next_start = start + 1
            end = start + 1
            while end <= len(text) and (state := text[start:end]) in self._states:
                if self._states[state] is not None:
                    replacement, next_start = self._states[state], end
                end += 1
            output.append(replacement)
            start = next_start
        return "".join(output)


class Lexicon:
    """A weighted transducer from normalised text to token ids."""

    def __init__(self, model: PieceModel):
        ids = {kind: {} for kind in Kind}
        for piece_id, piece in enumerate(model.pieces):
            ids[piece.kind][piece.text] = piece_id
        scores = {
            text: model.pieces[piece_id].score
            for text, piece_id in ids[Kind.NORMAL].items()
        }
        self._ids = ids[Kind.NORMAL] | ids[Kind.USER_DEFINED]
        self._byte_ids = [piece_id for _, piece_id in sorted(ids[Kind.BYTE].items())]
        (self._unknown_id,) = ids[Kind.UNKNOWN].values()
        self._pairs = _BpePairAcceptor(scores) if model.is_bpe else None
        self._states = _build_trie(
            {text: 0.0 if model.is_bpe else -s for text, s in scores.items()}, inf
        )
        self._fallback_weight = (
            0.0 if model.is_bpe else _UNKNOWN_PENALTY - min(scores.values())
        )
        user_pieces = sorted(ids[Kind.USER_DEFINED], key=len, reverse=True)
        self._whole_pieces = (
            re.compile(f"({'|'.join(map(re.escape, user_pieces))})")
            if user_pieces
            else None
        )
        self.junctions = LatticeSplitPoints(list(self._ids))
        if not self._byte_ids:
            # Without byte fallback, consecutive unknown characters form a single arc.
            self.junctions.is_junction &= [
                i < 128 and chr(i) in self._ids for i in range(256)
            ]

    def encode(self, text: str) -> bytes:
        """Return the token ids on the shortest path, packed as unsigned 32-bit integers."""
        pieces = []
        for i, part in enumerate(
            self._whole_pieces.split(text) if self._whole_pieces else [text]
        ):
            pieces += [part] if i % 2 else self._shortest_path(part)
        ids = list(map(self._ids.get, pieces))
        return array("I", self._with_fallback(pieces) if None in ids else ids).tobytes()

    def _shortest_path(self, text: str) -> list[str]:
        """Find the Viterbi path, generating arcs lazily and relaxing them in position order.

        Each prefix has a unique BPE encoding, so one state per position also suffices for BPE.
        """
        states = self._states
        pairs = self._pairs
        n = len(text)
        distance = [0.0] + [inf] * n
        last_piece = [""] * (n + 1)
        for start in range(n):
            path_cost = distance[start]
            previous = last_piece[start]
            for end in range(start + 1, n + 1):
                piece = text[start:end]
                weight = states.get(piece)
                if weight is None or weight == inf:
                    if end == start + 1:
                        weight = self._fallback_weight
                    elif weight is None:
                        break
                if path_cost + weight < distance[end] and (
                    pairs is None or pairs[previous, piece]
                ):
                    distance[end], last_piece[end] = path_cost + weight, piece
        pieces = []
        while n:
            pieces.append(last_piece[n])
            n -= len(last_piece[n])
        return pieces[::-1]

    def _with_fallback(self, pieces: list[str]) -> list[int]:
        """Map pieces to ids. Unknown runs use byte fallback if available, else one unknown id."""
        ids = []
        for is_known, run in groupby(pieces, self._ids.__contains__):
            if is_known:
                ids += map(self._ids.get, run)
            elif self._byte_ids:
                ids += (self._byte_ids[byte] for byte in "".join(run).encode())
            else:
                ids.append(self._unknown_id)
        return ids


class _BpePairAcceptor(dict):
    """A lazily populated cache of whether two pieces can be adjacent in a BPE tokenization."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self._scores = scores
        self._histories: dict[str, list[tuple[float, str, str]]] = {}

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= _PAIR_CACHE_SIZE:
            self.clear()
            self._histories.clear()
        first, second = pair
        is_fully_merged = self._history(second)[-1][1] == second
        self[pair] = is_fully_merged and (not first or self._stay_apart(first, second))
        return self[pair]

    def _stay_apart(self, first: str, second: str) -> bool:
        """Check that no merge spans the pieces, replaying merges by best score, then leftmost."""
        left = self._history(first)
        right = self._history(second)
        i = 0
        j = 0
        while True:
            (left_score, _, tail), (right_score, head, _) = left[i], right[j]
            if left_score < self._scores.get(tail + head, -inf) >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next score, first symbol, last symbol) per merge stage of an isolated piece."""
        if piece not in self._histories:
            symbols, stages = list(piece), []
            while not stages or stages[-1][0] > -inf:
                scores = [
                    self._scores.get(a + b, -inf) for a, b in zip(symbols, symbols[1:])
                ]
                stages.append((max(scores, default=-inf), symbols[0], symbols[-1]))
                if scores:
                    best_idx = scores.index(stages[-1][0])
                    symbols[best_idx : best_idx + 2] = [
                        symbols[best_idx] + symbols[best_idx + 1]
                    ]
            self._histories[piece] = stages
        return self._histories[piece]


def _build_trie(final_states: dict, default) -> dict:
    """Build a trie with one state per prefix, using `default` as the value of non-final states."""
    return {
        text[:end]: default for text in final_states for end in range(1, len(text))
    } | final_states
