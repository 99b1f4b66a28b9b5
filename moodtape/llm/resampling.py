"""Importance resampling: sample the documents of a corpus that resemble a target corpus.

Word n-grams are hashed into a fixed number of buckets. A bucket's gain is the log ratio of its smoothed frequencies
in the target and the corpus. A document's weight is the mean gain of its n-grams, and its score adds Gumbel noise,
so the top scores form a sample without replacement. All three are fixed-point integers (thousandths), so sums and
comparisons are exact. Texts are processed map-side; only the numeric columns of sampled documents are sorted.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    floor,
    isnull,
    lit,
    ln,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    zeroifnull,
)

from moodtape.llm.addresses import address, ensure_addressable
from moodtape.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    segment_ids,
    slices_by_size,
    split_words,
)
from moodtape.llm.bisection import top_n_condition
from moodtape.llm.tasks import SLICE_BYTES, map_batches, map_text
from moodtape.operators.ranking import with_global_position
from moodtape.operators.tuning import repartition_small_input
from moodtape.session import run_concurrently, materialize, materialized

SCALE = 1000

# The gains array is sent to every task; this caps it at 32 MB.
MAX_BUCKETS = 1 << 22

# Words consist of ASCII alphanumerics and non-ASCII bytes. Lowercase ASCII letters and map non-word bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class NgramFeatures:
    """Hashed n-gram features: all n-grams of ``shortest`` to ``longest`` words, space-joined and bucketed by CRC-32."""

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (
            1 <= self.shortest <= self.longest and 1 <= self.buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"runs need at least one word, and there can be 1 to {MAX_BUCKETS} buckets"
            )

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bucket and text index of each n-gram, and the word count of each text."""
        data, offsets = flatten_bytes(texts)
        normalized = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        words, word_counts = split_words(
            to_binary_array(normalized, offsets).view(pa.large_string())
        )
        word_text_indices = segment_ids(word_counts)
        separator = pa.scalar(" ", words.type)
        buckets, ngram_text_indices = [], []
        for order in range(self.shortest, self.longest + 1):
            n_windows = max(len(words) - order + 1, 0)
            within_text = (
                word_text_indices[:n_windows] == word_text_indices[order - 1 :]
            )
            ngrams = pc.binary_join_element_wise(
                *(words.slice(shift, n_windows) for shift in range(order)), separator
            )
            encoded = (
                ngrams.filter(within_text).view(pa.large_binary()).dictionary_encode()
            )
            hashes = np.fromiter(
                map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)),
                np.int64,
            )
            buckets.append((hashes % self.buckets)[encoded.indices.to_numpy()])
            ngram_text_indices.append(word_text_indices[:n_windows][within_text])
        return np.concatenate(buckets), np.concatenate(ngram_text_indices), word_counts


@dataclass(frozen=True)
class SamplingConfig:
    """Sample ``percent`` of the documents with at least ``min_words``, rounded down. ``seed`` determines the noise."""

    percent: int = 10
    min_words: int = 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError(f"can't draw {self.percent} percent")


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    draw: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words`` for each row of ``docs``.

    Sampled rows are ranked from 1 by descending score, with ties going to the smaller id; other rows have a null rank.
    Null or wordless texts have weight 0, and long texts are not truncated. A null id gets the noise of an empty id and
    loses ties. Duplicate rows are counted and ranked separately, so the cutoff may fall between them. An empty target
    is treated as uniform, and empty ``docs`` returns no rows. Only ``doc_id`` and ``text`` are read.
    """
    docs = ensure_addressable(docs)
    sort_keys = _sampling_sort_keys()
    scored = materialize(
        _score_documents(
            docs, features, _estimate_log_ratios(docs, target, features), draw.seed
        ),
        "scores",
    )
    is_sampled = _is_sampled(scored, draw)
    sampled = with_global_position(
        scored.filter(is_sampled).withColumns(sort_keys), list(sort_keys)
    )
    all_docs = sampled.unionByName(scored.filter(~is_sampled), allowMissingColumns=True)
    return all_docs.selectExpr(
        "doc_id", "n_features", "weight", "score", "position + 1 as rank", "n_words"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    draw: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` that ``importance_ranks`` samples, preserving all columns regardless of name.

    Joining the sample back would shuffle every text to keep a few. Instead, the result rescores each row during the
    scan and filters on the cutoff, so write it once rather than querying it repeatedly.
    """
    docs = ensure_addressable(docs)
    score_docs = partial(
        _score_documents,
        docs,
        features,
        _estimate_log_ratios(docs, target, features),
        draw.seed,
    )
    with materialized(score_docs(), "scores") as scores:
        is_sampled = _is_sampled(scores, draw)
    return (
        score_docs(struct("*").alias("original"))
        .filter(is_sampled)
        .select("original.*")
    )


def bucket_counts(texts: DataFrame, features: NgramFeatures) -> np.ndarray:
    """Count the n-grams in each bucket across all texts, pre-aggregating within each batch."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        counts = np.zeros(features.buckets, np.int64)
        for part in slices_by_size(batch["text"], SLICE_BYTES):
            counts += np.bincount(
                features.of(batch["text"][part])[0], minlength=features.buckets
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    valid_texts = repartition_small_input(
        texts.select(make_valid_utf8("text").alias("text"))
    )
    counts_table = (
        map_batches(valid_texts, count_batch, "bucket bigint, runs bigint")
        .groupBy("bucket")
        .sum("runs")
        .toArrow()
    )
    totals = np.zeros(features.buckets, np.int64)
    totals[counts_table[0].to_numpy()] = counts_table[1].to_numpy()
    return totals


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's scaled target-to-corpus log probability ratio, with add-one smoothing."""
    corpus_total = float(corpus_counts.sum() + len(corpus_counts))
    target_total = float(target_counts.sum() + len(target_counts))
    ratios = (target_counts + 1) * corpus_total / ((corpus_counts + 1) * target_total)
    return np.array(
        [math.floor(SCALE * math.log(ratio)) for ratio in ratios.tolist()], np.int64
    )


def _estimate_log_ratios(
    docs: DataFrame, target: DataFrame, features: NgramFeatures
) -> np.ndarray:
    jobs = (partial(bucket_counts, texts, features) for texts in (docs, target))
    return bucket_log_ratios(*run_concurrently(docs.sparkSession, *jobs))


def _score_documents(
    docs: DataFrame,
    features: NgramFeatures,
    gains: np.ndarray,
    seed: int,
    *carried: Column,
) -> DataFrame:
    """Compute deterministic counts, weights and scores for ``docs``, which must come from ``ensure_addressable``."""
    texts = repartition_small_input(
        docs.select(
            address(docs), col("doc_id").cast("long").alias("doc_id"), "text", *carried
        )
    )
    weighted = (
        texts.withColumn("found", _importance_weight(features, gains))
        .select("*", "found.*")
        .drop("text", "found")
    )
    return weighted.withColumn("score", col("weight") + _gumbel_noise(seed))


def _sampling_sort_keys() -> dict[str, Column]:
    """Return integer sort keys that define the sampling order and together uniquely identify a row."""
    return {
        "worse": -col("score"),
        "has_no_id": isnull("doc_id").cast("int"),
        "id": zeroifnull("doc_id"),
        "words": col("n_words"),
        "file": col("address.file"),
        "row": col("address.row"),
    }


def _is_sampled(scored: DataFrame, draw: SamplingConfig) -> Column:
    """Build a predicate for sampled rows. The cutoff is found by counting the materialized ``scored`` rows."""
    has_min_words = col("n_words") >= draw.min_words
    eligible = scored.filter(has_min_words)
    return has_min_words & top_n_condition(
        eligible,
        list(_sampling_sort_keys().values()),
        eligible.count() * draw.percent // 100,
    )


def _importance_weight(features: NgramFeatures, gains: np.ndarray) -> Column:
    def compute_weights(texts: pa.Array) -> pa.Array:
        buckets, ngram_text_indices, word_counts = features.of(texts)
        ngram_counts = np.bincount(ngram_text_indices, minlength=len(texts))
        totals = np.bincount(ngram_text_indices, gains[buckets], len(texts)).astype(
            np.int64
        )
        fields = {
            "n_words": word_counts,
            "n_features": ngram_counts,
            "weight": totals // np.maximum(ngram_counts, 1),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return map_text(
        "text",
        compute_weights,
        "struct<n_words: bigint, n_features: bigint, weight: bigint>",
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the first 32 bits of the SHA-256 of ``seed:doc_id``."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-SCALE * ln(-ln(uniform)))
