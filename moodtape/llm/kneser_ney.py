"""Interpolated Kneser-Ney character models (Chen and Goodman 1998), stored as sorted arrays of n-gram hashes."""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from moodtape.llm.arrays import flatten_bytes, mix64

# Unigrams back off to a uniform distribution over all code points.
CODE_POINTS = 0x110000

_WINDOW_BATCH_SIZE = 1 << 21

# Map digits to 0 and ASCII whitespace to a space, since the exact character carries no language signal.
_NORMALIZATION_TABLE = bytes.maketrans(b"123456789\t\n\v\f\r", b"0" * 9 + b" " * 5)


class Windows(NamedTuple):
    """Sliding windows of code points, one ending at each character, with the text index of each window.

    Each text is padded with spaces, and one trailing space is also predicted. Windows that cross a
    text boundary get the sentinel index ``n_texts``.
    """

    points: np.ndarray
    text: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> Self:
        lowered = pc.utf8_lower(texts.fill_null("")).cast(pa.string())
        padded = pc.binary_join_element_wise(" " * (order - 1), lowered, " ", "")
        normalized = flatten_bytes(padded)[0].tobytes().translate(_NORMALIZATION_TABLE)
        points = sliding_window_view(
            np.frombuffer(normalized.decode().encode("utf-32-le"), "<u4"), order
        )
        text_ids = np.column_stack(
            [np.arange(len(texts)), np.full(len(texts), len(texts))]
        ).astype(np.int32)
        row_counts = np.column_stack(
            [pc.utf8_length(lowered).to_numpy() + 1, np.full(len(texts), order - 1)]
        )
        return cls(
            points,
            np.repeat(text_ids.ravel(), row_counts.ravel())[: len(points)],
            len(texts),
        )

    def only(self, text_mask: np.ndarray) -> Self:
        """Return the windows of the texts selected by ``text_mask``, reindexing those texts from 0."""
        row_mask = np.append(text_mask, False)[self.text]
        return type(self)(
            self.points[row_mask],
            (np.cumsum(text_mask) - 1)[self.text[row_mask]],
            int(text_mask.sum()),
        )

    def distinct_rows(self) -> np.ndarray:
        """Count the windows per text, weighting each by the inverse of its frequency across all texts."""
        _, inverse, counts = np.unique(
            _hash(self.points), return_inverse=True, return_counts=True
        )
        return np.bincount(self.text, 1 / counts[inverse], self.n_texts + 1)[:-1]


class CharacterModel(NamedTuple):
    """P(character | context) = discounted(n-gram) + backoff(context) * P(character | shorter context).

    ``grams`` and ``contexts`` are sorted hashes of all orders, with their values in parallel arrays.
    """

    grams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray

    @classmethod
    def fit(cls, windows: Windows) -> Self:
        """Fit a model using raw counts for the highest order and continuation counts for lower orders."""
        rows = windows.points[windows.text < windows.n_texts]
        tables = []
        while rows.shape[1]:
            grams, first_idx, counts = np.unique(
                _hash(rows), return_index=True, return_counts=True
            )
            rows = rows[first_idx]
            contexts, ctx_idx, n_successors = np.unique(
                _hash(rows[:, :-1]), return_inverse=True, return_counts=True
            )
            totals = np.bincount(ctx_idx, counts)
            n1 = np.sum(counts == 1) + 1
            n2 = np.sum(counts == 2) + 1
            discount = n1 / (n1 + 2 * n2)
            tables.append(
                (
                    grams,
                    (counts - discount) / totals[ctx_idx],
                    contexts,
                    discount * n_successors / totals,
                )
            )
            rows = rows[:, 1:]
        grams, discounted, contexts, backoff = map(np.concatenate, zip(*tables))
        by_gram = np.argsort(grams)
        by_context = np.argsort(contexts)
        return cls(
            grams[by_gram],
            discounted[by_gram],
            contexts[by_context],
            backoff[by_context],
        )


def character_bits(
    models: Sequence[CharacterModel], rows: np.ndarray
) -> list[np.ndarray]:
    """Return -log2 P(last code point | preceding code points) for each row, as one array per model."""
    probs = [1 / CODE_POINTS] * len(models)
    for start in reversed(range(rows.shape[1])):
        grams, gram_idx = np.unique(_hash(rows[:, start:]), return_inverse=True)
        contexts, ctx_idx = np.unique(_hash(rows[:, start:-1]), return_inverse=True)
        for i, model in enumerate(models):
            backoff = _look_up(model.contexts, model.backoff, contexts, 1.0)[ctx_idx]
            probs[i] = (
                _look_up(model.grams, model.discounted, grams, 0.0)[gram_idx]
                + backoff * probs[i]
            )
    return [-np.log2(prob) for prob in probs]


def cross_entropies(
    models: Sequence[CharacterModel], windows: Windows
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per character, with shape (n_models, n_texts), and the character count of each text.

    Windows are deduplicated within each batch before lookup.
    """
    totals = np.zeros((len(models), windows.n_texts + 1))
    lengths = np.zeros(windows.n_texts + 1)
    for start in range(0, len(windows.points), _WINDOW_BATCH_SIZE):
        rows, text_ids = (
            values[start : start + _WINDOW_BATCH_SIZE]
            for values in (windows.points, windows.text)
        )
        hashes = pa.array(_hash(rows)).dictionary_encode()
        inverse = hashes.indices.to_numpy().astype(np.int64)
        unique_idx = np.empty(len(hashes.dictionary), np.int64)
        unique_idx[inverse] = np.arange(len(rows))
        run_starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
        np.add.at(lengths, text_ids[run_starts], np.diff(run_starts, append=len(rows)))
        for total, bits in zip(totals, character_bits(models, rows[unique_idx])):
            np.add.at(
                total, text_ids[run_starts], np.add.reduceat(bits[inverse], run_starts)
            )
    return totals[:, :-1] / lengths[:-1], lengths[:-1]


def _hash(rows: np.ndarray) -> np.ndarray:
    """Hash each row as a linear combination of its code points, with different pseudorandom factors per width."""
    factors = mix64(
        np.arange(rows.shape[1] + 1, dtype=np.uint64) + np.uint64(rows.shape[1] << 8)
    ) | np.uint64(1)
    hashes = np.full(len(rows), factors[-1])
    for column, factor in zip(rows.T, factors):
        hashes += column * factor
    return hashes.view(np.int64)


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], np.float64(default))
