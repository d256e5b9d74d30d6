"""Skip-chain CRF graph construction for a batch of texts.

A token of any case or script is a PII candidate if any of its occurrences in the text has evidence:
it follows a cue, lies in a pattern match, or is in a run of tokens with capitals or digits that has
such evidence. All other tokens are clamped to `other` and need no node. Chain edges connect adjacent
nodes of the same case class. Skip edges connect a token's occurrences in one text (its family) as a
binary tree, which keeps the edge count linear and any two occurrences a few hops apart. Repeated
phrases create cycles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmill.llm.batches import Words, lengths_to_offsets
from starmill.llm.crf import EdgeGroup, Field, Graph
from starmill.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans

LABELS = ("other", *PATTERN_KINDS, "name", "secret")

# Types of separator between adjacent tokens.
_GAPS = _BREAK, _SPACE, _JOINER, _FULL_STOP, _COMMA, _COLON, _QUOTE, _OTHER_GAP = range(
    8
)
# Chain edges use the potential of their gap type. Skip edges link identical tokens, or ones that
# differ in case or share their last four digits; the direction marks the end with the simpler shape.
_EQUAL, _TO_PLAINER, _FROM_PLAINER = range(len(_GAPS), len(_GAPS) + 3)
# There are three sets of potentials: for two salient tokens (with a capital, digit or pattern
# match), for two plain words of the same shape, and for any other pair.
_N_POTENTIALS, _N_SETS = _FROM_PLAINER + 1, 3

_LOWER, _CASELESS, _CAPITALISED, _UPPER, _MIXED_CASE, _NUMBER = range(6)
# A cue has a separate weight per case class: lower-case word, caseless word, salient token, and
# plain word separated from the cue by a token of another shape.
_STANDS_OUT, _PARTED, _N_CASES = range(_CASELESS + 1, _CASELESS + 4)
_LENGTH_BIN_EDGES = (2, 3, 4, 5, 9, 13, 20)
_ALPHANUMERIC = _NUMBER + len(_LENGTH_BIN_EDGES) + 1
_N_SHAPES = _ALPHANUMERIC + len(_LENGTH_BIN_EDGES) + 1


@dataclass(frozen=True)
class TokenGraph:
    """A CRF graph and its token metadata.

    `nodes` holds indices into `words`. `matches` rows are (text index, label, start byte, end byte).
    """

    words: Words
    nodes: np.ndarray
    text: np.ndarray
    matches: np.ndarray
    matched_label: np.ndarray
    continues: np.ndarray
    graph: Graph


def init_crf(vocabulary: pa.Array) -> Field:
    unary = np.zeros((len(LABELS), sum(_template_sizes(vocabulary))))
    return Field(unary, np.zeros((_N_SETS * _N_POTENTIALS, len(LABELS), len(LABELS))))


def build_graph(texts: pa.Array, vocabulary: pa.Array) -> TokenGraph:
    """Build the skip-chain graph. `vocabulary` lists lower-case cue words with their own features."""
    words = Words.alphanumeric(texts)
    matches = _pattern_matches(texts, words)
    match_labels = label_tokens(words.starts, words.ends, matches[:, 1:])
    shapes = _shapes(words.vocabulary)
    lower = pc.utf8_lower(words.vocabulary)
    cue_ids = (
        pc.index_in(lower, vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()[words.codes]
    )
    normalised = pc.if_else(
        pc.ascii_is_decimal(lower), pc.utf8_slice_codeunits(lower, -4), lower
    )
    text_of_word = words.text_of_word()
    family_ids = (
        text_of_word * len(lower)
        + normalised.dictionary_encode().indices.to_numpy()[words.codes]
    )

    def get_context_cues(tokens: np.ndarray) -> np.ndarray:
        positions = tokens - np.array([[1], [0], [2], [3]])
        in_bounds = positions >= words.bounds[text_of_word[tokens]]
        return np.where(
            in_bounds, cue_ids.take(positions, mode="clip"), len(vocabulary)
        )

    is_salient = (shapes[words.codes] > _CASELESS) | (match_labels > 0)
    salient_idx = np.flatnonzero(is_salient)
    has_evidence = (get_context_cues(salient_idx) < len(vocabulary)).any(0) | (
        match_labels[salient_idx] > 0
    )
    run_ids = np.cumsum(np.diff(salient_idx, prepend=-2) > 1)
    cue_positions = np.flatnonzero(cue_ids < len(vocabulary))
    lookahead = cue_positions + np.array([[1], [2], [3]])
    after_cue_idx = lookahead[lookahead < words.bounds[text_of_word[cue_positions] + 1]]
    candidate_families = family_ids[
        np.append(salient_idx[np.isin(run_ids, run_ids[has_evidence])], after_cue_idx)
    ]
    is_candidate = pc.is_in(family_ids, pa.array(candidate_families)).to_numpy(
        zero_copy_only=False
    )
    nodes = np.flatnonzero(is_candidate)

    text_idx = text_of_word[nodes]
    shape = shapes[words.codes[nodes]]
    cues = get_context_cues(nodes)
    gap_before = _gaps_before(words, nodes, text_idx)
    gap_after = _gaps_before(words, nodes + 1, text_idx)
    is_plain_word = np.isin(family_ids[nodes], family_ids[is_candidate & ~is_salient])
    is_in_match = np.isin(family_ids[nodes], family_ids[match_labels > 0])
    shape_features = [
        shape * len(_GAPS) + gap_before,
        shape * len(_GAPS) + gap_after,
        shape * 4 + is_in_match * 2 + is_plain_word,
    ]
    contexts = np.array([cues[0] * len(_GAPS) + gap_before, *cues[1:]])
    case = np.where(is_salient[nodes], _STANDS_OUT, shape)
    matches_prev_shape = shapes[words.codes[nodes - 1]] == shape
    distant_case = np.where(is_salient[nodes] | matches_prev_shape, case, _PARTED)
    templates = [
        *(contexts * _N_CASES + [case, case, distant_case, distant_case]),
        *shape_features,
    ]
    features = (
        np.array(templates) + lengths_to_offsets(_template_sizes(vocabulary))[:-1, None]
    )
    edges, family_sizes = _build_skip_edges(words, nodes, family_ids[nodes], shape)
    # Normalise so that a token's shape and each distinct cue count once, however often it occurs.
    values = [
        *(
            _normalise_family_weights(family_ids[nodes], *rows)
            for rows in zip(features, cues < len(vocabulary))
        ),
        *[1 / family_sizes] * len(shape_features),
    ]

    is_adjacent = np.diff(nodes, prepend=-2) == 1
    # Chain only within a case class, or plain words next to a frequent name would outweigh its cue.
    is_chained = is_adjacent & (case == np.roll(case, 1))
    for gap in set(_GAPS) - {_BREAK}:
        targets = np.flatnonzero(is_chained & (gap_before == gap))
        edges.append(EdgeGroup(gap, targets - 1, targets))
    can_extend_span = is_adjacent & np.isin(gap_before, (_SPACE, _JOINER, _OTHER_GAP))
    allowed = _allowed_labels(shape, match_labels[nodes])
    graph = Graph(
        allowed, features, np.array(values), _assign_case_potentials(edges, case)
    )
    return TokenGraph(
        words, nodes, text_idx, matches, match_labels[nodes], can_extend_span, graph
    )


def label_tokens(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Label tokens from (label, start, end) spans. On overlap, the first listed takes precedence."""
    labels = np.zeros(len(starts), np.int64)
    first_tokens = np.searchsorted(ends, spans[:, 1], "right")
    stop_tokens = np.searchsorted(starts, spans[:, 2])
    for label, first, stop in zip(
        spans[::-1, 0], first_tokens[::-1], stop_tokens[::-1]
    ):
        labels[first:stop] = label
    return labels


def _template_sizes(vocabulary: pa.Array) -> list[int]:
    n_cue_features = (len(vocabulary) + 1) * _N_CASES
    n_gaps = len(_GAPS)
    return [
        n_cue_features * n_gaps,
        *[n_cue_features] * 3,
        *[_N_SHAPES * n_gaps] * 2,
        _N_SHAPES * 4,
    ]


def _allowed_labels(shape: np.ndarray, match_labels: np.ndarray) -> np.ndarray:
    """Return a mask of allowed labels: the pattern's label for matched tokens, otherwise by shape."""
    is_number = (shape >= _NUMBER) & (shape < _ALPHANUMERIC)
    allowed_by_shape = {
        "other": True,
        "card": is_number,
        "phone": is_number,
        "name": shape < _NUMBER,
        "secret": (shape <= _CASELESS) | (shape >= _MIXED_CASE),
    }
    return np.array(
        [
            np.where(
                match_labels > 0,
                match_labels == label_id,
                allowed_by_shape.get(label, False),
            )
            for label_id, label in enumerate(LABELS)
        ]
    )


def _assign_case_potentials(
    edges: list[EdgeGroup], case: np.ndarray
) -> list[EdgeGroup]:
    """Split edge groups by their endpoints' case classes and assign the matching potential set."""
    edge_groups = []
    for potential, sources, targets in edges:
        set_ids = np.where(
            case[sources] == case[targets], case[sources] != _STANDS_OUT, 2
        )
        for set_id in np.unique(set_ids):
            mask = set_ids == set_id
            edge_groups.append(
                EdgeGroup(
                    set_id * _N_POTENTIALS + potential, sources[mask], targets[mask]
                )
            )
    return edge_groups


def _normalise_family_weights(
    family_ids: np.ndarray, feature: np.ndarray, is_active: np.ndarray
) -> np.ndarray:
    """Return weights that sum to 1 over the active nodes of each (family, feature) group."""
    keys = family_ids[is_active] * (feature.max(initial=0) + 1) + feature[is_active]
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    weights = np.zeros(len(family_ids))
    weights[is_active] = 1 / counts[inverse]
    return weights


def _pattern_matches(texts: pa.Array, words: Words) -> np.ndarray:
    offsets = words.text_starts
    matches = [
        (
            text_idx,
            LABELS.index(kind),
            offsets[text_idx] + start,
            offsets[text_idx] + end,
        )
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist()
        for kind, start, end in find_pattern_spans(
            words.data[offsets[text_idx] : offsets[text_idx + 1]].tobytes()
        )
    ]
    return np.array(matches, np.int64).reshape(-1, 4)


def _shapes(vocabulary: pa.Array) -> np.ndarray:
    length_bin = np.searchsorted(_LENGTH_BIN_EDGES, pc.utf8_length(vocabulary), "right")
    rules = [
        (pc.ascii_is_decimal(vocabulary), _NUMBER + length_bin),
        (pc.match_substring_regex(vocabulary, "[0-9]"), _ALPHANUMERIC + length_bin),
        (pc.utf8_is_lower(vocabulary), _LOWER),
        (pc.equal(pc.utf8_lower(vocabulary), vocabulary), _CASELESS),
        (pc.utf8_is_title(vocabulary), _CAPITALISED),
        (pc.utf8_is_upper(vocabulary), _UPPER),
    ]
    conditions = [mask.to_numpy(zero_copy_only=False) for mask, _ in rules]
    return np.select(conditions, [shape for _, shape in rules], _MIXED_CASE)


def _gaps_before(words: Words, tokens: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    start = words.ends.take(tokens - 1, mode="clip")
    end = words.starts.take(tokens, mode="clip")
    first_byte = words.data.take(start, mode="clip")
    last_byte = words.data.take(end - 1, mode="clip")
    at_boundary = (tokens <= words.bounds[text_idx]) | (
        tokens >= words.bounds[text_idx + 1]
    )
    conditions = {
        _BREAK: at_boundary | (first_byte == ord("\n")) | (last_byte == ord("\n")),
        _SPACE: (end - start == 1) & (first_byte == ord(" ")),
        _QUOTE: last_byte == ord('"'),
        _COLON: np.isin(first_byte, list(b":=")),
        _JOINER: end - start == 1,
        _FULL_STOP: np.isin(first_byte, list(b".!?")),
        _COMMA: np.isin(first_byte, list(b",;")),
    }
    return np.select(list(conditions.values()), list(conditions), _OTHER_GAP)


def _build_skip_edges(
    words: Words, nodes: np.ndarray, family_ids: np.ndarray, shape: np.ndarray
) -> tuple:
    """Return the skip edges and each node's family size.

    Each family forms a binary tree in which the parent of occurrence k is occurrence (k - 1) // 2.
    """
    order = np.argsort(family_ids, kind="stable")
    root = np.searchsorted(family_ids[order], family_ids[order])
    rank = np.arange(len(order)) - root
    sources = order[(root + (rank - 1) // 2)[rank > 0]]
    targets = order[rank > 0]
    is_equal = words.codes[nodes[sources]] == words.codes[nodes[targets]]
    direction = np.where(shape[targets] < shape[sources], _TO_PLAINER, _FROM_PLAINER)
    potentials = np.where(is_equal, _EQUAL, direction)
    sides = rank[rank > 0] % 2
    edges = [
        EdgeGroup(potential, sources[mask], targets[mask])
        for potential in (_EQUAL, _TO_PLAINER, _FROM_PLAINER)
        for mask in ((potentials == potential) & (sides == side) for side in (0, 1))
    ]
    return edges, np.bincount(root)[root][np.argsort(order)]
