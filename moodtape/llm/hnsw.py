"""Hierarchical navigable small-world (HNSW) index (Malkov and Yashunin 2018) over one shard of unit vectors.

Searches and inserts are batched so that the inner loops are vectorised in NumPy.
"""

from typing import NamedTuple, Self

import numpy as np

NO_NEIGHBOUR = -1

# Limit on the size of the visited-node mask for one batch of queries.
_MAX_VISITED_FLAGS = 1 << 24

_MAX_BATCH_SIZE = 512


class HNSWIndex(NamedTuple):
    """An index of randomly ordered ``points``, with one neighbour matrix per layer, bottom layer first.

    Each layer contains a prefix of the points in the layer below, which replaces sampling a level per point.
    """

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam: int) -> Self:
        """Build the index, linking each new node to ``degree`` of its ``beam`` nearest candidates.

        Reverse links can bring a node up to ``2 * degree`` neighbours.
        """
        layer_sizes = [len(points)]
        while layer_sizes[-1] >= 2 * degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        graph = cls(points, [])
        for size in reversed(layer_sizes):
            links = np.full((size, 2 * degree), NO_NEIGHBOUR, np.int32)
            start = 1
            while start < size:
                end = min(start + min(start // 4 + 1, _MAX_BATCH_SIZE), size)
                graph._insert(links, np.arange(start, end), degree, beam)
                start = end
            graph.layers.insert(0, links)
        return graph

    def search(
        self, queries: np.ndarray, beam: int, floor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query and node indices for each query's top ``beam`` matches with cosine similarity >= ``floor``."""
        upper_graph = self._replace(layers=self.layers[1:])
        pairs = []
        batch_size = min(_MAX_VISITED_FLAGS // len(self.points) + 1, _MAX_BATCH_SIZE)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            nodes, cosines = self._search_layer(
                self.layers[0], batch, upper_graph._descend(batch), beam
            )
            query_idx, beam_idx = np.nonzero(cosines >= floor)
            pairs.append((start + query_idx, nodes[query_idx, beam_idx]))
        return tuple(map(np.concatenate, zip(*pairs)))

    def cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each query to its row of ``nodes``, with ``-inf`` for empty slots."""
        similarities = (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        similarities[nodes == NO_NEIGHBOUR] = -np.inf
        return similarities

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """Search greedily from the top layer down and return the final node for each query."""
        entry_points = np.zeros(len(queries), np.int32)
        for links in reversed(self.layers):
            entry_points = self._search_layer(links, queries, entry_points, beam=1)[0][
                :, 0
            ]
        return entry_points

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer, expanding each query's nearest unexpanded candidate until none remain."""
        nodes = np.full((len(queries), beam), NO_NEIGHBOUR, np.int32)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, 0], cosines[:, :1] = entry_points, self.cosines(
            queries, entry_points[:, None]
        )
        is_unexpanded = nodes != NO_NEIGHBOUR
        is_visited = np.zeros((len(queries), len(links) + 1), bool)
        is_visited[np.arange(len(queries)), entry_points] = True

        while len(active := np.flatnonzero(is_unexpanded.any(axis=1))):
            beam_idx = is_unexpanded[active].argmax(axis=1)
            is_unexpanded[active, beam_idx] = False
            neighbours = links[nodes[active, beam_idx]]
            neighbours[is_visited[active[:, None], neighbours]] = NO_NEIGHBOUR
            is_visited[active[:, None], neighbours] = True
            cosines[active], nodes[active], is_unexpanded[active] = _top_k(
                beam,
                np.hstack([cosines[active], self.cosines(queries[active], neighbours)]),
                np.hstack([nodes[active], neighbours]),
                np.hstack([is_unexpanded[active], neighbours != NO_NEIGHBOUR]),
            )
        return nodes, cosines

    def _insert(
        self, links: np.ndarray, new_nodes: np.ndarray, degree: int, beam: int
    ) -> None:
        """Insert ``new_nodes`` into the layer below the completed ones, which already contains all earlier nodes."""
        points = self.points[new_nodes]
        entry_points = self._descend(points)
        nodes, cosines = self._search_layer(
            links[: new_nodes[0]],
            points,
            np.where(entry_points < new_nodes[0], entry_points, 0),
            beam,
        )

        # Earlier nodes in the same batch aren't reachable through the graph yet, so compare with them directly.
        is_earlier = np.tri(len(new_nodes), k=-1, dtype=bool)
        cosines = np.hstack([cosines, np.where(is_earlier, points @ points.T, -np.inf)])
        nodes = np.hstack([nodes, np.where(is_earlier, new_nodes, NO_NEIGHBOUR)])
        selected = self._diverse(*_top_k(beam, cosines, nodes), degree)
        links[new_nodes, : selected.shape[1]] = selected
        self._link_back(
            links,
            selected[selected != NO_NEIGHBOUR],
            new_nodes[np.nonzero(selected != NO_NEIGHBOUR)[0]],
            degree,
        )

    def _link_back(
        self,
        links: np.ndarray,
        targets: np.ndarray,
        sources: np.ndarray,
        links_per_pass: int,
    ) -> None:
        """Add reverse links from ``targets`` to ``sources``, pruning neighbour lists that exceed the maximum degree."""
        max_degree = links.shape[1]
        order = np.argsort(targets, kind="stable")
        targets, sources = targets[order], sources[order]
        while len(targets):
            unique_targets, first_idx, row = np.unique(
                targets, return_index=True, return_inverse=True
            )
            rank = np.arange(len(targets)) - first_idx[row]
            in_pass = rank < links_per_pass
            padded = np.pad(
                links[unique_targets],
                [(0, 0), (0, rank[in_pass].max() + 1)],
                constant_values=NO_NEIGHBOUR,
            )
            next_slot = (padded != NO_NEIGHBOUR).sum(axis=1)
            padded[row[in_pass], next_slot[row[in_pass]] + rank[in_pass]] = sources[
                in_pass
            ]

            overflow_rows = np.flatnonzero(padded[:, max_degree] != NO_NEIGHBOUR)
            for batch in np.split(
                overflow_rows,
                range(_MAX_BATCH_SIZE, len(overflow_rows), _MAX_BATCH_SIZE),
            ):
                cosines = self.cosines(
                    self.points[unique_targets[batch]], padded[batch]
                )
                padded[batch, :max_degree] = self._diverse(
                    *_top_k(padded.shape[1], cosines, padded[batch]), max_degree
                )
            links[unique_targets] = padded[:, :max_degree]
            targets = targets[~in_pass]
            sources = sources[~in_pass]

    def _diverse(self, cosines: np.ndarray, nodes: np.ndarray, k: int) -> np.ndarray:
        """Select ``k`` diverse neighbours from each row of candidates, which must be sorted nearest first.

        Candidates closer to an already selected neighbour than to the query are ranked last. This preserves
        links out of clusters of near-duplicates.
        """
        points = self.points.take(nodes, axis=0)
        dominates = points @ points.transpose(0, 2, 1) > cosines[:, None, :]
        is_dominated = nodes == NO_NEIGHBOUR
        for i in range(nodes.shape[1] - 1):
            is_dominated[:, i + 1 :] |= (
                dominates[:, i, i + 1 :] & ~is_dominated[:, i, None]
            )
        return np.take_along_axis(
            nodes, np.argsort(is_dominated, axis=1, kind="stable")[:, :k], axis=1
        )


def _top_k(
    k: int, cosines: np.ndarray, *aligned_arrays: np.ndarray
) -> list[np.ndarray]:
    """Return the ``k`` largest ``cosines`` per row, descending, and the matching entries of ``aligned_arrays``."""
    flat_indices = (
        np.argsort(-cosines, axis=1)[:, :k]
        + np.arange(len(cosines))[:, None] * cosines.shape[1]
    )
    return [values.take(flat_indices) for values in (cosines, *aligned_arrays)]
