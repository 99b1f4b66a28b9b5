"""Brute-force reference implementations of the corpus operators."""

import math
import re
import string
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations

import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Return the unsigned 64-bit SimHash of the text's word shingles."""
    tokens = words(text)
    starts = range(max(len(tokens) - shingle_words + 1, 1)) if tokens else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(num_nodes: int, has_edge: Callable[[int, int], bool]) -> list[int]:
    """Label each node in ``range(num_nodes)`` with the smallest node in its connected component."""
    labels = list(range(num_nodes))
    for u, v in combinations(range(num_nodes), 2):
        if labels[u] != labels[v] and has_edge(u, v):
            low, high = sorted((labels[u], labels[v]))
            labels = [low if label == high else label for label in labels]
    return labels


def mix_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_repeats: int
) -> list[float]:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its repeat cap."""
    capped: set[int] = set()
    while True:
        remaining_budget = budget * sum(sizes) - sum(
            max_repeats * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weight for source, weight in enumerate(weights) if source not in capped
        )
        targets = [
            (
                max_repeats * size
                if source in capped
                else remaining_budget * weight / (uncapped_weight or 1)
            )
            for source, (size, weight) in enumerate(zip(sizes, weights))
        ]
        if not (
            over_cap := {
                source
                for source, size in enumerate(sizes)
                if targets[source] > max_repeats * size
            }
        ):
            return targets
        capped |= over_cap


class NgramCounts:
    """Unigram, bigram and trigram counts for a corpus, along with their context counts."""

    def __init__(self, texts: Sequence[str | None]):
        self.grams = Counter(
            gram[start:]
            for text in texts
            for gram in self.trigrams(text)
            for start in range(3)
        )
        self.contexts = Counter(gram[:-1] for gram in self.grams.elements())
        self.vocabulary = sum(len(gram) == 1 for gram in self.grams)

    @staticmethod
    def trigrams(text: str | None) -> list[tuple[str, str, str]]:
        tokens = ["START", "START", *words(text), "END"]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def base_score(self, text: str | None) -> float:
        total = self.contexts[()] + 0.1 * (self.vocabulary + 1)
        return sum(
            math.log10((self.grams[gram[2:]] + 0.1) / total)
            for gram in self.trigrams(text)
        )

    def estimates(
        self, trigram: tuple[str, str, str], vocab_size: int
    ) -> tuple[tuple[int, int], list[float]]:
        """Return the bucket and the probabilities: uniform first, then each n-gram order whose context was seen."""
        seen = [
            trigram[start:] for start in (2, 1, 0) if self.contexts[trigram[start:-1]]
        ]
        bucket = len(seen), self.contexts[seen[-1][:-1]].bit_length() if seen else 0
        return bucket, [
            1 / (vocab_size + 1),
            *(self.grams[gram] / self.contexts[gram[:-1]] for gram in seen),
        ]


def kneser_ney(texts: Sequence[str], order: int) -> Callable[[str], float]:
    """Fit a character-level Kneser-Ney model that maps an n-gram of length ``order`` to P(last character | prefix)."""
    padded = [" " * (order - 1) + text + " " for text in texts]
    counts = {
        order: Counter(
            text[i : i + order] for text in padded for i in range(len(text) - order + 1)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(gram[1:] for gram in counts[length + 1])

    def prob(window: str) -> float:
        if not window:
            return 1 / 0x110000
        ngram_counts = counts[len(window)]
        next_counts = [
            count for gram, count in ngram_counts.items() if gram[:-1] == window[:-1]
        ]
        if not next_counts:
            return prob(window[1:])
        n1, n2 = (
            list(ngram_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        return (
            max(ngram_counts[window] - discount, 0)
            + discount * len(next_counts) * prob(window[1:])
        ) / sum(next_counts)

    return prob
