"""Executor-side scorer that combines the trained text models and returns the hosted model's response format.

It is a drop-in replacement: its responses are stored, parsed and converted to sentiment rows in the same way.
"""

import math
import struct
from functools import lru_cache, partial
from itertools import groupby

import numpy as np

from moodtape.models.linear import INTERCEPT, LinearModel
from moodtape.models.text import LEARNED_MODEL_VERSION, NUM_HASH_BUCKETS
from moodtape.settings import ASPECTS
from moodtape.sources.model import BatchModel

# 32-bit MurmurHash3 constants, and the seed used by Spark ML's HashingTF.
_SEED = 42
_BLOCK_FACTORS = (0xCC9E2D51, 0x1B873593)
_STEP = 0xE6546B64
_FINAL_FACTORS = (0x85EBCA6B, 0xC2B2AE35)
_UINT32_MASK = 0xFFFFFFFF

# Maximum number of whitespace-delimited tokens whose hash buckets each scorer caches.
_TOKEN_CACHE_SIZE = 1 << 18


def build_learned_model(sentiment: LinearModel, relevance: LinearModel) -> BatchModel:
    """Build a model from ``train_sentiment`` and ``train_relevance`` weights. It takes article text, not prompts."""
    weights = [
        sentiment.weights["label"],
        *(relevance.weights[aspect] for aspect in ASPECTS),
    ]
    return BatchModel(
        LEARNED_MODEL_VERSION,
        partial(LearnedScorer, weights),
        batch_size=256,
        prompted=False,
    )


class LearnedScorer:
    """Text scorer backed by a dense weight matrix. The matrix takes 40 MB, so each task builds it only once."""

    def __init__(self, weights: list[dict[str, float]]):
        self._intercepts = np.array(
            [target_weights[INTERCEPT] for target_weights in weights]
        )
        self._table = np.zeros((NUM_HASH_BUCKETS, len(weights)))
        for column, target_weights in enumerate(weights):
            terms = [term for term in target_weights if term != INTERCEPT]
            self._table[list(map(int, terms)), column] = [
                target_weights[term] for term in terms
            ]
        self._slots = lru_cache(_TOKEN_CACHE_SIZE)(_hash_words)

    def __call__(self, texts: list[str]) -> list[dict]:
        """Score each text. Aspects reuse the overall sentiment, and its absolute value is the confidence."""
        responses = []
        for text in texts:
            buckets = [
                bucket for token in text.split() for bucket in self._slots(token)
            ]
            score, *logits = (
                self._intercepts
                + self._table[buckets].sum(0) / math.sqrt(len(buckets) or 1)
            ).tolist()
            score = max(-1.0, min(1.0, score))
            aspects = {
                name: {"sentiment": score, "relevant": logit > 0}
                for name, logit in zip(ASPECTS, logits)
            }
            responses.append(
                {
                    "overall_sentiment": score,
                    "confidence_score": abs(score),
                    "aspects": aspects,
                }
            )
        return responses


def _hash_words(stretch: str) -> list[int]:
    """Return the hash bucket of each alphanumeric run, matching the tokenization and hashing used in training."""
    runs = groupby(stretch, lambda char: char.isalpha() or char.isdecimal())
    return [
        _murmur3("".join(run).lower().encode()) % NUM_HASH_BUCKETS
        for is_word, run in runs
        if is_word
    ]


def _murmur3(data: bytes) -> int:
    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | (value & _UINT32_MASK) >> 32 - bits) & _UINT32_MASK

    def mix_block(block: int) -> int:
        return (
            rotate_left(block * _BLOCK_FACTORS[0], 15) * _BLOCK_FACTORS[1]
            & _UINT32_MASK
        )

    digest, num_blocks = _SEED, len(data) // 4
    for block in struct.unpack_from(f"<{num_blocks}I", data):
        digest = rotate_left(digest ^ mix_block(block), 13) * 5 + _STEP & _UINT32_MASK
    digest ^= mix_block(int.from_bytes(data[4 * num_blocks :], "little")) ^ len(data)
    for shift, factor in zip((16, 13), _FINAL_FACTORS):
        digest = (digest ^ digest >> shift) * factor & _UINT32_MASK
    return digest ^ digest >> 16
