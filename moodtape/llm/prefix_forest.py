"""An LSH forest (Bawa, Condie and Ganesan 2005) for maximum inner product search over one shard of vectors.

Each tree hashes a vector to 64 bits, each indicating which side of a random hyperplane the vector lies on.
A tree is stored as a sorted array of these hashes, so entries that share a prefix are contiguous.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from moodtape.llm.vectors import normalize_rows

HASH_BITS = 64

_ROWS_AT_ONCE = 1024

# Masks for the bits after a prefix, indexed by prefix length.
_SUFFIX_MASKS = np.array(
    [(1 << HASH_BITS - depth) - 1 for depth in range(HASH_BITS + 1)], np.uint64
)


class PrefixForest:
    """The hash-prefix trees for one shard. ``vectors`` is a matrix with one non-zero vector per row."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        rng = np.random.default_rng(seed)
        self._planes = np.hstack(
            [_random_hyperplanes(rng, vectors.shape[1] + 1) for _ in range(trees)]
        )

        # Add a component that gives all vectors the same norm, so that maximizing the inner product
        # is equivalent to minimizing the angle (Neyshabur and Srebro 2015).
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.einsum("ij,ij->i", scaled, scaled)
        self._hashes = self._hash(scaled, np.sqrt(squared_norms.max() - squared_norms))
        self._rows = np.argsort(self._hashes, axis=1).astype(np.int32)
        self._trees = np.take_along_axis(self._hashes, self._rows, axis=1)

    def candidates(
        self, queries: np.ndarray, budget: int, min_rows: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query indices and candidate row indices for each selected prefix in each tree.

        Starting from a query's longest match in any tree, the prefix is shortened in all trees together until it
        covers ``budget`` entries and ``min_rows`` distinct rows. All rows under the final prefixes are candidates.
        """
        hashes = self._hash_queries(queries)
        depth = self._descend(hashes)
        active = np.flatnonzero(depth)
        while len(active):
            _, sizes = self._under(hashes[:, active], depth[active])
            active = active[
                (sizes.sum(axis=0) < budget) | (sizes.max(axis=0) < min_rows)
            ]
            depth[active] -= 1
            active = active[depth[active] > 0]

        for row_indices, offsets, sizes in zip(self._rows, *self._under(hashes, depth)):
            prefix_keys = offsets * (len(row_indices) + 1) + sizes
            query_indices = np.argsort(prefix_keys)
            for start, end in pairwise(
                [
                    *np.flatnonzero(
                        np.diff(prefix_keys[query_indices], prepend=-1)
                    ).tolist(),
                    len(query_indices),
                ]
            ):
                offset = offsets[query_indices[start]]
                size = sizes[query_indices[start]]
                yield query_indices[start:end], row_indices[offset : offset + size]

    def budgets_to_find(self, query: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return, for each of ``row_indices``, a budget at or above which that row is a candidate for the query."""
        hashes = np.repeat(self._hash_queries(query[None]), len(row_indices), axis=1)
        match_depth = _common_prefix_length(
            (hashes ^ self._hashes[:, row_indices]).min(axis=0)
        )
        _, n_deeper_entries = self._under(
            hashes, np.minimum(match_depth + 1, HASH_BITS)
        )
        return np.where(match_depth < HASH_BITS, n_deeper_entries.sum(axis=0), 0) + 1

    def _hash(self, vectors: np.ndarray, last_components: np.ndarray) -> np.ndarray:
        """Hash the vectors, returning one row of hashes per tree."""
        augmented = np.column_stack(
            [vectors.astype(np.float32), last_components.astype(np.float32)]
        )
        batches = np.split(
            augmented, range(_ROWS_AT_ONCE, len(augmented), _ROWS_AT_ONCE)
        )
        return (
            np.vstack(
                [np.packbits(batch @ self._planes > 0, axis=1) for batch in batches]
            )
            .view(np.uint64)
            .T.copy()
        )

    def _hash_queries(self, queries: np.ndarray) -> np.ndarray:
        return self._hash(normalize_rows(queries), np.zeros(len(queries)))

    def _descend(self, hashes: np.ndarray) -> np.ndarray:
        """Return the length of each query's longest prefix match, which is always adjacent to its insertion point."""
        xor_diffs = []
        for tree, keys in zip(self._trees, hashes):
            insertion_points = np.searchsorted(tree, keys)
            xor_diffs += [
                tree.take(adjacent, mode="clip") ^ keys
                for adjacent in (insertion_points - 1, insertion_points)
            ]
        return _common_prefix_length(np.min(xor_diffs, axis=0))

    def _under(
        self, hashes: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and count of entries matching the first ``depth`` bits, per tree and query."""
        suffix_mask = _SUFFIX_MASKS[depth]
        start = np.array(
            [
                np.searchsorted(tree, keys & ~suffix_mask)
                for tree, keys in zip(self._trees, hashes)
            ]
        )
        end = np.array(
            [
                np.searchsorted(tree, keys | suffix_mask, "right")
                for tree, keys in zip(self._trees, hashes)
            ]
        )
        return start, end - start


def _random_hyperplanes(rng: np.random.Generator, dim: int) -> np.ndarray:
    """Return one normal per column. Orthogonal normals discriminate better than independent ones (Ji et al. 2012)."""
    bases = np.linalg.qr(
        rng.standard_normal((-(-HASH_BITS // dim), dim, min(dim, HASH_BITS)))
    ).Q
    return np.hstack(bases)[:, :HASH_BITS].astype(np.float32)


def _common_prefix_length(xor_diffs: np.ndarray) -> np.ndarray:
    """Count the leading zero bits in each XOR of two hashes."""
    return HASH_BITS - np.searchsorted(_SUFFIX_MASKS[::-1], xor_diffs)
