"""Text scoring with a word n-gram model smoothed by deleted interpolation (Jelinek and Mercer 1980).

A token's probability is a weighted sum of the maximum-likelihood estimates of every order and the
uniform distribution. The weights depend on a *bucket*: the longest observed context and the octave
(log2 bin) of its count. They are fitted by expectation-maximisation on the *deleted* fold, training texts
that are excluded from the counts for that purpose. The final model counts all training texts.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright, when, xxhash64

from moodtape.llm.ngram_counts import FOLDS, TokenBlock, CorpusCounts
from moodtape.llm.tasks import Columns, map_groups, workspace
from moodtape.operators.tuning import repartition_small_input
from moodtape.session import materialize

MAX_ORDER = 3

# Additive smoothing constant for the baseline unigram model.
BASELINE_SMOOTHING = 0.1

_RETAINED, _DELETED = FOLDS
_HELD_OUT_FOLD = len(FOLDS)

_OCTAVES = 64

# To fit the weights, tokens are grouped by their probability estimates, quantized to half an octave (one byte each).
# This bounds each bucket's histogram regardless of corpus size. Scoring uses the exact estimates.
_STEPS_PER_OCTAVE = 2
_ZERO_PROBABILITY_CODE = 255

# EM stops once an iteration improves the per-token log-likelihood by less than this.
_TOLERANCE = 1e-7

_SCORE_SCHEMA = (
    "is_training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, "
    "score_by_others double"
)


class _Totals(NamedTuple):
    documents: int
    tokens: int
    vocabulary: int


def score_texts(
    docs: DataFrame,
    is_training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = MAX_ORDER,
    delete_one_in: int = 10,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Train a model on all rows where ``is_training`` is true, and score the full text of every row.

    A text is tokenized into words, with A-Z lowercased, plus an end token; a null or blank text has only the end
    token. The output columns are ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, and the log10 probabilities ``base_score`` (baseline) and ``score`` (model). Duplicate rows
    are counted and scored separately. Without training rows, all scores are 0. Texts are never truncated, other
    columns are ignored, and empty input returns no rows.

    Training texts are included in the counts, so even junk scores well if it was trained on. Filter on the
    leave-one-out ``score_by_others`` instead: it is comparable across all rows, and duplicated texts stand out.

    One in ``delete_one_in`` training texts, along with its exact duplicates, is set aside to fit the weights.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}, not {order}")
    training_fold = when(xxhash64(text_col) % delete_one_in == 0, _DELETED).otherwise(
        _RETAINED
    )
    fold = when(is_training, training_fold).otherwise(_HELD_OUT_FOLD).cast("tinyint")
    texts = repartition_small_input(
        docs.select(id_col, fold, text_col).toDF("doc_id", "fold", "text")
    )
    with workspace(docs.sparkSession) as store:
        corpus = CorpusCounts(texts, order, block_bytes, store)
        totals = _Totals(sum(corpus.documents), sum(corpus.tokens), corpus.vocabulary)
        score_fn = partial(
            _score_block, totals=totals, weights=_learn_weights(corpus, order)
        )
        schema = (
            f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_SCORE_SCHEMA}"
        )
        return materialize(corpus.map_blocks(score_fn, schema), "lm-scores")


def _context_counts(
    block: TokenBlock, counts: list[np.ndarray], totals: _Totals
) -> Iterator[np.ndarray]:
    """Yield each token's context count (the count of the preceding (n-1)-gram) for every order from 1."""
    yield np.full(len(block.tokens), totals.tokens)
    for lower_order_count in counts[:-1]:
        context_count = np.roll(lower_order_count, 1)
        context_count[block.starts] = totals.documents
        yield context_count


def _ngram_probabilities(
    block: TokenBlock, counts: list[np.ndarray], totals: _Totals
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability at each order, where order 0 is the uniform distribution."""
    bucket = np.zeros(len(block.tokens), np.int32)
    estimates = [np.full(len(block.tokens), 1 / (totals.vocabulary + 1))]
    for order, (count, context_count) in enumerate(
        zip(counts, _context_counts(block, counts, totals)), 1
    ):
        estimates.append(count / np.maximum(context_count, 1))
        bucket = np.where(
            context_count > 0, order * _OCTAVES + np.frexp(context_count)[1], bucket
        )
    return bucket, estimates


def _learn_weights(corpus: CorpusCounts, order: int) -> np.ndarray:
    """Fit one row of interpolation weights per bucket. Buckets with no deleted-fold tokens use the nearest fitted one."""
    retained_totals = _Totals(
        corpus.documents[_RETAINED], corpus.tokens[_RETAINED], corpus.vocabulary
    )

    def fit_bucket(histogram: pa.Table) -> Columns:
        histogram = histogram.sort_by("cell")
        codes = histogram["cell"].to_numpy()[:, None] >> 8 * np.arange(order + 1) & 0xFF
        estimates = np.where(
            codes == _ZERO_PROBABILITY_CODE, 0, np.exp2(-codes / _STEPS_PER_OCTAVE)
        )
        bucket = histogram["bucket"][0].as_py()
        weights = fit_mixture_weights(
            estimates[:, : bucket // _OCTAVES + 1], histogram["tokens"].to_numpy()
        )
        return [bucket], [weights]

    cells = (
        corpus.map_blocks(
            partial(_count_deleted_tokens, totals=retained_totals),
            "cell bigint, tokens bigint",
            second_by_first=True,
        )
        .groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("bucket", shiftright("cell", 8 * (order + 1)))
    )
    fitted_weights = dict(
        map_groups(
            cells, "bucket", fit_bucket, "bucket bigint, weights array<double>"
        ).collect()
    )
    weights = np.zeros(((order + 1) * _OCTAVES, order + 1))
    for bucket, row in enumerate(weights):
        bucket_order = bucket // _OCTAVES
        candidates = [
            (abs(other - bucket), other)
            for other in fitted_weights
            if other // _OCTAVES == bucket_order
        ]
        row[: bucket_order + 1] = (
            fitted_weights[min(candidates)[1]] if candidates else 1 / (bucket_order + 1)
        )
    return weights


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of ``estimates`` by EM, weighting its rows by ``counts``.

    Add-one smoothing keeps every weight above 0.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    prev_objective = -np.inf
    while True:
        mixture_probs = estimates @ weights
        objective = (
            counts @ np.log(mixture_probs) + np.log(weights).sum()
        ) / counts.sum()
        if objective - prev_objective < _TOLERANCE:
            return weights
        expected_counts = (counts / mixture_probs) @ estimates * weights + 1
        weights = expected_counts / expected_counts.sum()
        prev_objective = objective


def _count_deleted_tokens(
    block: TokenBlock, counts: list[np.ndarray], totals: _Totals
) -> Columns:
    """Count deleted-fold tokens per histogram cell. A cell key packs the bucket followed by one byte per estimate."""
    bucket, estimates = _ngram_probabilities(block, counts, totals)
    cell = bucket.astype(np.int64)
    for estimate in reversed(estimates):
        with np.errstate(divide="ignore"):
            code = np.minimum(
                np.rint(-_STEPS_PER_OCTAVE * np.log2(estimate)), _ZERO_PROBABILITY_CODE
            )
        cell = cell << 8 | code.astype(np.int64)
    return np.unique(cell, return_counts=True)


def _log_likelihoods(
    block: TokenBlock, counts: list[np.ndarray], totals: _Totals, weights: np.ndarray
) -> np.ndarray:
    bucket, estimates = _ngram_probabilities(block, counts, totals)
    mixture_probs = sum(
        weight[bucket] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    return np.add.reduceat(np.log10(mixture_probs), block.starts)


def _leave_one_out_counts(
    block: TokenBlock, counts: list[np.ndarray], totals: _Totals
) -> tuple[list[np.ndarray], _Totals]:
    """Return counts and totals excluding each token's own document. Totals are per-document and per-token arrays."""
    lengths = block.docs.field("n_tokens").to_numpy()
    is_training = block.folds != _HELD_OUT_FOLD
    adjusted_counts = [
        count - is_training * block.own_counts(order)
        for order, count in enumerate(counts, 1)
    ]
    token_totals = totals.tokens - is_training * np.repeat(lengths, lengths)
    return adjusted_counts, _Totals(
        totals.documents - is_training[block.starts], token_totals, totals.vocabulary
    )


def _score_block(
    block: TokenBlock, counts: list[np.ndarray], totals: _Totals, weights: np.ndarray
) -> Columns:
    baseline = (counts[0] + BASELINE_SMOOTHING) / (
        totals.tokens + BASELINE_SMOOTHING * (totals.vocabulary + 1)
    )
    return (
        block.docs.field("doc_id"),
        block.docs.field("fold").to_numpy() != _HELD_OUT_FOLD,
        block.docs.field("n_tokens"),
        np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
        np.full(len(block.docs), totals.tokens),
        np.add.reduceat(np.log10(baseline), block.starts),
        _log_likelihoods(block, counts, totals, weights),
        _log_likelihoods(block, *_leave_one_out_counts(block, counts, totals), weights),
    )
