"""A robust-pruned proximity graph (Vamana) over one vector shard, built and searched in batches.

Follows Subramanya et al., "DiskANN: Fast Accurate Billion-point Nearest Neighbor Search on a
Single Node" (2019). In a graph of n nodes, the id n is a sentinel meaning "no node".
"""

from dataclasses import dataclass

import numpy as np

from starmill.functions.buckets import DEFAULT_SEED

_ENTRY_POINTS = 16
_EXPANDED_PER_STEP = 4
_NUMBERS_PER_BATCH = 2**13
_MAX_COORDINATE = 1e15

# A beam entry bit-packs its distance, node id and expanded flag, so a single integer sort orders
# the beam. This sentinel marks an empty slot: maximum distance and already expanded.
_EMPTY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphSettings:
    """Build parameters. Nodes are pruned to `degree` edges, and again above 1.5 * `degree`."""

    degree: int = 32
    build_beam: int = 48
    relaxation: float = 1.2


class ProximityGraph:
    """A graph with one adjacency row per vector in `edges`, fully reachable from `entries`."""

    def __init__(
        self, vectors: np.ndarray, edges: np.ndarray, entry_points: np.ndarray
    ):
        self.edges = edges
        self.entries = entry_points
        self.n = len(vectors)
        self._centre = np.median(vectors, axis=0)
        self._scale = np.median(np.abs(vectors - self._centre).max(1)) or 1.0
        self._points = self._compact(vectors)
        self.batch_size = int(np.clip(_NUMBERS_PER_BATCH // vectors.shape[1], 8, 128))

    @classmethod
    def build(cls, vectors: np.ndarray, settings: GraphSettings) -> "ProximityGraph":
        """Build a graph by inserting distinct vectors in random order, starting with the medoid."""
        n = len(vectors)
        graph = cls(
            vectors, np.full((n, settings.degree * 3 // 2), n, np.int32), np.arange(0)
        )
        order = np.random.default_rng(DEFAULT_SEED).permutation(n)
        medoid = np.argmin(_squared_norms(graph._points))
        order = np.append(medoid, order[order != medoid])
        n_inserted = 1
        while n_inserted < n:
            batch = order[
                n_inserted : n_inserted + min(n_inserted // 8 + 1, graph.batch_size)
            ]
            graph.entries = order[: min(n_inserted, _ENTRY_POINTS)]
            _, visited = graph._walk(graph._points[batch], settings.build_beam)
            graph._prune(batch, visited, settings)
            graph._link_back(batch, settings)
            n_inserted += len(batch)
        graph.entries = order[:_ENTRY_POINTS]
        graph.entries = np.append(graph.entries, graph._unreachable())
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the `beam_width` approximate nearest neighbours of each query."""
        return self._walk(self._compact(queries), beam_width)[0]

    def _compact(self, vectors: np.ndarray) -> np.ndarray:
        """Centre, scale and cast to float32, which is precise enough for search at unit scale."""
        scaled = (vectors - self._centre) / self._scale
        return scaled.clip(-_MAX_COORDINATE, _MAX_COORDINATE).astype(np.float32)

    def _walk(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run greedy beam search until no open nodes remain. Return the beams and search paths."""
        seen = np.zeros((len(queries), self.n + 1), bool)
        seen[:, self.n] = True
        beam = np.full((len(queries), beam_width), _EMPTY)
        rows, path = np.arange(len(queries))[:, None], []
        candidates = np.tile(self.entries, (len(queries), 1))
        while True:
            row, column = np.nonzero(~seen[rows, candidates])
            node = candidates[row, column].astype(np.int64)
            seen[row, node] = True
            distance = _squared_norms(
                self._points.take(node, axis=0) - queries.take(row, axis=0)
            )
            new_entries = np.full(candidates.shape, _EMPTY)
            new_entries[row, column] = (
                distance.view(np.int32).astype(np.int64) << 32 | node << 1
            )
            beam = np.sort(np.hstack([beam, new_entries]))[:, :beam_width]
            nearest_open = np.argsort(beam & 1 == 1, kind="stable")[
                :, :_EXPANDED_PER_STEP
            ]
            to_expand = beam[rows, nearest_open]
            if (to_expand & 1).all():
                return self._nodes(beam), np.hstack(path)
            beam[rows, nearest_open] |= 1
            path.append(np.where(to_expand & 1, self.n, self._nodes(to_expand)))
            neighbours = self.edges.take(path[-1], axis=0, mode="clip")
            neighbours[path[-1] == self.n] = self.n
            candidates = self._without_repeats(neighbours.reshape(len(queries), -1))

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> None:
        """Link each node to its nearest candidates, except any much closer to a selected neighbour.

        A strict pass runs first to prioritise edges in new directions. A relaxed pass then fills
        the remaining slots.
        """
        candidates = self._without_repeats(candidates)
        offsets = (
            self._points.take(candidates, axis=0, mode="clip")
            - self._points[nodes, None]
        )
        order = np.argsort(
            np.where(candidates < self.n, _squared_norms(offsets), np.inf)
        )
        rows = np.arange(len(nodes))[:, None]
        order = order[:, : (candidates < self.n).sum(1).max()]
        candidates = candidates[rows, order]
        offsets = offsets[rows, order]
        dist_to_node = _squared_norms(offsets)
        gram = offsets @ offsets.transpose(0, 2, 1)
        dist_to_selected = np.where(candidates < self.n, np.inf, -np.inf).astype(
            np.float32
        )
        self.edges[nodes], n_selected = self.n, np.zeros(len(nodes), np.int64)
        for relaxation in (1.0, settings.relaxation**2):
            for i in range(candidates.shape[1]):
                is_diverse = relaxation * dist_to_selected[:, i] > dist_to_node[:, i]
                if len(
                    active := np.flatnonzero(
                        is_diverse & (n_selected < settings.degree)
                    )
                ):
                    self.edges[nodes[active], n_selected[active]] = candidates[
                        active, i
                    ]
                    n_selected[active] += 1
                    pair_dist = (
                        dist_to_node[active, i, None]
                        + dist_to_node[active, i:]
                        - 2 * gram[active, i, i:]
                    )
                    pair_dist[:, 0] = -np.inf
                    dist_to_selected[active, i:] = np.minimum(
                        dist_to_selected[active, i:], pair_dist
                    )

    def _link_back(self, batch: np.ndarray, settings: GraphSettings) -> None:
        """Add reverse edges for the batch and prune nodes whose adjacency lists overflow."""
        targets = self.edges[batch].ravel()
        sources = np.repeat(batch, self.edges.shape[1])
        order = np.argsort(targets, kind="stable")[: np.count_nonzero(targets < self.n)]
        nodes, first, row = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        column = (
            (self.edges[nodes] < self.n).sum(1)[row]
            + np.arange(len(order))
            - first[row]
        )
        capacity = self.edges.shape[1]
        extended_edges = np.full(
            (len(nodes), max(column.max(), capacity) + 1), self.n, np.int32
        )
        extended_edges[:, :capacity] = self.edges[nodes]
        extended_edges[row, column] = sources[order]
        self.edges[nodes] = extended_edges[:, :capacity]
        overflow_rows = np.flatnonzero(extended_edges[:, capacity] < self.n)
        for start in range(0, len(overflow_rows), self.batch_size):
            chunk = overflow_rows[start : start + self.batch_size]
            self._prune(nodes[chunk], extended_edges[chunk], settings)

    def _unreachable(self) -> np.ndarray:
        visited = np.zeros(self.n + 1, bool)
        frontier = self.entries
        visited[self.n] = True
        while len(frontier):
            visited[frontier] = True
            neighbours = self.edges[frontier].ravel()
            frontier = np.unique(neighbours[~visited[neighbours]])
        return np.flatnonzero(~visited)

    def _nodes(self, beam: np.ndarray) -> np.ndarray:
        return np.minimum((beam & 0xFFFFFFFF) >> 1, self.n)

    def _without_repeats(self, nodes: np.ndarray) -> np.ndarray:
        nodes = np.sort(nodes)
        nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = self.n
        return nodes


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
