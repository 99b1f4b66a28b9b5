"""Batch byte-pair encoding (BPE) that uses a trie to encode each shared prefix only once.

Dropping the last token from a word's encoding gives the encoding of the remaining prefix. It is therefore enough
to store the last token of each prefix, which can be computed from those of shorter prefixes: a new symbol keeps
merging with tokens to its left as long as that merge takes priority over the merges already applied there.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from moodtape.llm.arrays import lengths_to_offsets, spans

# Maximum number of token pairs whose merge result is cached.
_PAIR_CACHE_SIZE = 1 << 19

_NO_MERGE = -1


class WordTrie:
    """A trie stored in depth-first order, built from the concatenated ``symbols`` of sorted, non-empty words.

    Each word adds one branch, which starts after its longest common prefix with the previous word.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        starts = lengths_to_offsets(lengths)[:-1]
        overlaps = np.minimum(lengths[:-1], lengths[1:])
        mismatches = np.flatnonzero(
            symbols[spans(starts[:-1], overlaps)]
            != symbols[spans(starts[1:], overlaps)]
        )
        overlap_offsets = lengths_to_offsets(overlaps)
        first_mismatch = np.append(mismatches, overlap_offsets[-1])[
            np.searchsorted(mismatches, overlap_offsets[:-1])
        ]
        self._depths = np.append(
            0, np.minimum(first_mismatch - overlap_offsets[:-1], overlaps)
        )[: len(lengths)]
        self._offsets = lengths_to_offsets(lengths - self._depths)
        self.nodes = symbols[spans(starts + self._depths, lengths - self._depths)]

    def branches(self) -> Iterator[tuple[int, list[int]]]:
        """Return an iterator of (depth to backtrack to, suffix symbols), with one pair per word."""
        nodes = self.nodes.tolist()
        return zip(
            self._depths.tolist(),
            (nodes[start:end] for start, end in pairwise(self._offsets.tolist())),
        )


class MergeTable:
    """BPE merge rules for a vocabulary of ``size`` token ids, given as (left, right, result) in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int):
        self._size = size
        self._result = {left * size + right: result for left, right, result in merges}
        self._rank = [-1] * size
        self._right = [None] * size
        self._length = [1] * size
        self._absorbed: dict[int, int] = {}
        for rank, (left, right, result) in enumerate(merges):
            self._rank[result], self._right[result] = rank, right
            self._length[result] = self._length[left] + self._length[right]
        for rank, (left, right, result) in enumerate(merges):
            if (
                not max(self._rank[left], self._rank[right])
                < rank
                == self._rank[result]
            ):
                raise ValueError(
                    "every token must come from one merge, which follows the merges of its parts"
                )

    def encode(self, trie: WordTrie) -> Iterator[list[int]]:
        """Yield each word's token ids, depth first. ``last_tokens[n]`` is the last token of the n-symbol prefix."""
        merge_cache = self._absorbed
        token_lengths = self._length
        size = self._size
        last_tokens = [_NO_MERGE]
        for depth, branch in trie.branches():
            del last_tokens[depth + 1 :]
            for token in branch:
                prefix_len, depth = depth, depth + 1
                while prefix_len:
                    merged = merge_cache.get(last_tokens[prefix_len] * size + token)
                    if merged is None:
                        merged = self._absorb(last_tokens[prefix_len], token)
                    if merged == _NO_MERGE:
                        break
                    token = merged
                    prefix_len = depth - token_lengths[merged]
                last_tokens.append(token)
            ids = []
            while depth:
                ids.append(last_tokens[depth])
                depth -= token_lengths[last_tokens[depth]]
            yield ids[::-1]

    def _absorb(self, left: int, token: int) -> int:
        """Compute and cache the first merge of ``token`` with a prefix whose encoding ends in ``left``.

        Checks ``left`` and its chain of right children, since each was the prefix's last token until its parent formed.
        """
        merged = _NO_MERGE
        suffix_token = left
        rank_limit = math.inf
        while suffix_token is not None:
            result = self._result.get(suffix_token * self._size + token)
            if result is not None and self._rank[result] < rank_limit:
                merged = result
            suffix_token, rank_limit = (
                self._right[suffix_token],
                self._rank[suffix_token],
            )
        if len(self._absorbed) >= _PAIR_CACHE_SIZE:
            self._absorbed.clear()
        self._absorbed[left * self._size + token] = merged
        return merged
