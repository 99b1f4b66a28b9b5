"""Top-k inner product search over each query's candidate rows within one shard.

Queries with the same candidates are scored in a single matrix multiplication. Its rounding error varies by
position, so it serves only as a prefilter: any candidate within rounding tolerance of a query's top k is rescored
individually, which ensures that identical vectors tie.
"""

from itertools import product

import numpy as np

# Approximate cap on the number of elements in a matrix product or a gathered batch of vectors.
_MAX_CELLS = 1 << 20


class CandidatePool:
    """A shard's ``vectors``, sorted by ``ids``, from which each query selects ``k`` rows, excluding its own id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.largest = np.abs(vectors).max()
        # This many rows still leave k after excluding a query's id. Further duplicates of a vector lose every tiebreak.
        self.enough = k + np.unique_counts(ids).counts.max()
        vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
        order = np.argsort(vector_bytes, kind="stable")
        self.can_lead = np.empty(len(ids), bool)
        self.can_lead[order] = _rank_within_group(vector_bytes[order]) < self.enough


class TopKAccumulator:
    """Tracks the running top-k rows for a batch of queries, excluding rows below each query's minimum score."""

    def __init__(
        self,
        pool: CandidatePool,
        ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
    ):
        self._field = pool
        self._ids = ids
        self._queries = queries
        self._floors = min_scores
        float_info = np.finfo(float)
        score_bounds = np.abs(queries).sum(axis=1) * pool.largest
        self._rounding = (
            4 * queries.shape[1] * (float_info.eps * score_bounds + float_info.tiny)
        )
        self._bars = min_scores - self._rounding
        # Each (query, row) pair is encoded as query index * number of rows + row index.
        self._pairs = np.empty(0, np.int64)
        self._scores = np.empty(0)
        self._sifted, self._n_sifted = [], 0

    def offer(self, query_indices: np.ndarray, rows: np.ndarray) -> None:
        """Add ``rows`` as candidates for every query in ``query_indices``. Repeated candidates are allowed."""
        rows = rows[self._field.can_lead[rows]]
        batch_size = min(1 << 10, self._vectors_at_once())
        for query_start, row_start in product(
            range(0, len(query_indices), batch_size), range(0, len(rows), batch_size)
        ):
            self._sift(
                query_indices[query_start : query_start + batch_size],
                rows[row_start : row_start + batch_size],
            )
            if self._n_sifted > 2 * self._field.k * len(self._queries):
                self._settle()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, row indices and scores of the top k, sorted by query, descending score, then row."""
        self._settle()
        return *np.divmod(self._pairs, len(self._field.ids)), self._scores

    def _sift(self, query_indices: np.ndarray, rows: np.ndarray) -> None:
        pool = self._field
        thresholds = self._bars[query_indices]
        products = (
            self._queries.take(query_indices, axis=0)
            @ pool.vectors.take(rows, axis=0).T
        )
        if len(rows) > pool.enough and thresholds.min() == -np.inf:
            batch_thresholds = (
                np.partition(products, -pool.enough)[:, -pool.enough]
                - self._rounding[query_indices]
            )
            thresholds = self._bars[query_indices] = np.fmax(
                thresholds, batch_thresholds
            )
        query, row = np.divmod(
            np.flatnonzero(~(products < thresholds[:, None])), len(rows)
        )
        self._sifted.append(query_indices[query] * len(pool.ids) + rows[row])
        self._n_sifted += len(row)

    def _settle(self) -> None:
        """Rescore the prefiltered pairs, keep each query's top k, and raise its threshold to the k-th score."""
        pool = self._field
        batch_size = self._vectors_at_once()
        candidates = np.sort(np.concatenate([self._pairs[:0], *self._sifted]))
        new_pairs = np.setdiff1d(
            candidates[_rank_within_group(candidates) == 0],
            self._pairs,
            assume_unique=True,
        )
        new_scores = (
            self._score(new_pairs[i : i + batch_size])
            for i in range(0, len(new_pairs), batch_size)
        )
        pairs = np.concatenate([self._pairs, new_pairs])
        scores = np.concatenate([self._scores, *new_scores])

        query, row = np.divmod(pairs, len(pool.ids))
        eligible = np.flatnonzero(
            (pool.ids[row] != self._ids[query]) & ~(scores < self._floors[query])
        )
        order = eligible[
            np.lexsort((row[eligible], -scores[eligible], query[eligible]))
        ]
        ranks = _rank_within_group(query[order])
        top_k = order[ranks < pool.k]
        kth = order[ranks == pool.k - 1]
        self._bars[query[kth]] = scores[kth] - self._rounding[query[kth]]
        self._pairs, self._scores, self._sifted, self._n_sifted = (
            pairs[top_k],
            scores[top_k],
            [],
            0,
        )

    def _score(self, pairs: np.ndarray) -> np.ndarray:
        query, row = np.divmod(pairs, len(self._field.ids))
        return np.einsum(
            "ij,ij->i",
            self._queries.take(query, axis=0),
            self._field.vectors.take(row, axis=0),
        )

    def _vectors_at_once(self) -> int:
        return max(_MAX_CELLS // self._queries.shape[1], 1)


def _rank_within_group(sorted_values: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run of equal values."""
    indices = np.arange(len(sorted_values))
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return indices - np.maximum.accumulate(indices * is_first)
