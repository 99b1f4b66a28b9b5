"""Burkhard-Keller trees over 64-bit fingerprints, with vectorized level-by-level construction and search."""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np

from moodtape.llm.arrays import spans

# Hamming distances range from 0 to 64.
_NUM_DISTANCES = 65

# Maximum (query, node) pairs visited per batch; the rest stay on the stack.
_VISIT_BATCH_SIZE = 1 << 16


class BKTrees(NamedTuple):
    """One BK-tree for each of the sorted ``buckets``. A child is keyed by its Hamming distance to its parent.

    ``nodes`` holds the fingerprints in level order, roots first. ``edges[i]`` is
    ``parent * 65 + distance`` for the i-th non-root node; this layout keeps ``edges`` sorted.
    """

    buckets: np.ndarray
    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> Self:
        """Build the trees. When fingerprints share an edge, the first becomes the child and the rest go below it."""
        buckets, inserted, parents = np.unique(
            buckets, return_index=True, return_inverse=True
        )
        nodes = [fingerprints[inserted]]
        edges = [np.empty(0, np.int64)]
        while len(inserted) < len(fingerprints):
            fingerprints = np.delete(fingerprints, inserted)
            parents = np.delete(parents, inserted)
            level_start = sum(map(len, nodes[:-1]))
            edge_keys = (level_start + parents) * _NUM_DISTANCES + _hamming_distance(
                fingerprints, nodes[-1][parents]
            )
            level_edges, inserted, parents = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            nodes.append(fingerprints[inserted])
            edges.append(level_edges)
        return cls(buckets, np.concatenate(nodes), np.concatenate(edges))

    def search(
        self,
        buckets: np.ndarray,
        queries: np.ndarray,
        radius: int,
        should_prune: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of indices into ``queries`` and ``nodes`` for all same-bucket pairs within ``radius``.

        ``should_prune`` takes query and node indices and returns a mask of pairs whose entire subtree can be skipped.
        """
        with_tree_idx = np.flatnonzero(np.isin(buckets, self.buckets))
        stack = [(with_tree_idx, np.searchsorted(self.buckets, buckets[with_tree_idx]))]
        while stack:
            query, node = stack.pop()
            if len(query) > _VISIT_BATCH_SIZE:
                stack.append((query[_VISIT_BATCH_SIZE:], node[_VISIT_BATCH_SIZE:]))
                query = query[:_VISIT_BATCH_SIZE]
                node = node[:_VISIT_BATCH_SIZE]
            if should_prune:
                visit_mask = ~should_prune(query, node)
                query, node = query[visit_mask], node[visit_mask]
            distance = _hamming_distance(queries[query], self.nodes[node])
            yield query[distance <= radius], node[distance <= radius]

            # By the triangle inequality, edges outside this range cannot lead to a match.
            start = np.searchsorted(
                self.edges, node * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            end = np.searchsorted(
                self.edges,
                node * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES),
            )
            if (child_counts := end - start).any():
                stack.append(
                    (
                        np.repeat(query, child_counts),
                        len(self.buckets) + spans(start, child_counts),
                    )
                )

    def shared_labels(self, labels: np.ndarray) -> np.ndarray:
        """Return each node's label if all its descendants share it, otherwise -1."""
        shared = labels.copy()
        parents = self.edges // _NUM_DISTANCES
        child_labels = shared[len(self.buckets) :]
        while len(
            mixed_parents := parents[
                (child_labels != shared[parents]) & (shared[parents] >= 0)
            ]
        ):
            shared[mixed_parents] = -1
        return shared


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
