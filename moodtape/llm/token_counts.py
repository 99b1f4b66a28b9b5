"""Count tokens per document without materializing the document's token ids.

Each distinct pre-token in the corpus is encoded once. Its token count is joined to the per-document
pre-token frequencies in two ways: frequent pre-tokens, which would be hot keys, use a size-limited
broadcast table, and the rest use a shuffle join.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from moodtape.llm.arrays import segment_ids, slices_by_size
from moodtape.llm.tasks import SLICE_BYTES, map_batches, map_text, workspace
from moodtape.llm.tokenizer import TwoStepTokenizer
from moodtape.operators.skew import lookup_join
from moodtape.operators.tuning import repartition_small_input
from moodtape.session import materialize

# Per-entry overhead in the broadcast table, excluding the text itself.
_ENTRY_BYTES = 12

_SUBTOTAL_SCHEMA = "struct<common_tokens: bigint, rare: array<struct<pre_token: string, frequency: int>>>"


def count_tokens(
    docs: DataFrame,
    tokenizer: TwoStepTokenizer,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, including duplicate rows.

    Both counts are 0 for null or empty text, and a special token counts as one token. Texts are never
    truncated, other columns are ignored, and empty input returns no rows. ``broadcast_bytes`` affects only
    how the work is distributed, not the results.
    """
    texts = repartition_small_input(
        docs.select(id_col, text_col).toDF("doc_id", "text")
    )
    with workspace(docs.sparkSession) as store:
        vocabulary = store(pre_token_vocabulary(texts, tokenizer), "pre-tokens")
        common = docs.sparkSession.sparkContext.broadcast(
            _most_common(vocabulary, broadcast_bytes)
        )
        subtotals = texts.select(
            "doc_id",
            zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
            map_text(
                "text",
                partial(_subtotals, tokenizer=tokenizer, common=common),
                _SUBTOTAL_SCHEMA,
            ).alias("subtotal"),
        )
        subtotals = store(
            subtotals.withColumn("row", monotonically_increasing_id()), "subtotals"
        )
        rare_counts = (
            lookup_join(
                subtotals.select("row", inline("subtotal.rare")),
                vocabulary,
                ["pre_token"],
                "inner",
            )
            .groupBy("row")
            .agg(F.sum(col("frequency") * col("pieces")).alias("rare_tokens"))
        )
        n_tokens = (col("subtotal.common_tokens") + zeroifnull("rare_tokens")).alias(
            "n_tokens"
        )
        return materialize(
            subtotals.join(rare_counts, "row", "left").select(
                "doc_id", "n_bytes", n_tokens
            ),
            "token-counts",
        )


def pre_token_vocabulary(
    docs: DataFrame, tokenizer: TwoStepTokenizer, text_col: str = "text"
) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``occurrences`` and its token count as ``pieces``."""

    def count_pre_tokens(batch: pa.RecordBatch):
        for chunk in slices_by_size(batch[0], 4 * SLICE_BYTES):
            pre_tokens, _ = tokenizer.split(batch[0][chunk])
            yield pre_tokens.dictionary, np.bincount(pre_tokens.indices.to_numpy())

    partial_counts = map_batches(
        docs.select(make_valid_utf8(text_col)),
        count_pre_tokens,
        "pre_token string, occurrences bigint",
    )
    n_pieces = map_text(
        "pre_token",
        lambda pre_tokens: pa.array(tokenizer.encode(pre_tokens.to_pylist())[1]),
        "bigint",
    )
    return (
        partial_counts.groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("pieces", n_pieces)
    )


def _most_common(vocabulary: DataFrame, byte_budget: int) -> pa.Table:
    """Collect the most frequent pre-tokens, taking as many half-octave frequency buckets as fit in ``byte_budget``."""
    frequency_bucket = floor(2 * log2("occurrences"))
    sizes = (
        vocabulary.groupBy(frequency_bucket)
        .agg(F.sum(octet_length("pre_token") + _ENTRY_BYTES))
        .collect()
    )
    selected_buckets = [
        bucket
        for bucket, size in sorted(sizes, reverse=True)
        if (byte_budget := byte_budget - size) >= 0
    ]
    return (
        vocabulary.filter(frequency_bucket.isin(selected_buckets))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _subtotals(
    texts: pa.Array, tokenizer: TwoStepTokenizer, common: Broadcast
) -> pa.Array:
    """Return each text's token count for common pre-tokens, and the frequencies of its rare pre-tokens."""
    pre_tokens, n_pre_tokens = tokenizer.split(texts)
    pairs, frequency = np.unique(
        segment_ids(n_pre_tokens) << 32 | pre_tokens.indices.to_numpy(),
        return_counts=True,
    )
    text_idx = pairs >> 32
    vocab_idx = pairs & 0xFFFFFFFF

    common_idx = pc.index_in(
        common.value["pre_token"], pre_tokens.dictionary.cast(pa.string())
    )
    n_pieces = np.zeros(len(pre_tokens.dictionary), np.int64)
    n_pieces[common_idx.drop_null().to_numpy()] = (
        common.value["pieces"].filter(common_idx.is_valid()).to_numpy()
    )
    common_tokens = np.bincount(
        text_idx, frequency * n_pieces[vocab_idx], len(texts)
    ).astype(np.int64)

    is_rare = n_pieces[vocab_idx] == 0
    rare_entries = pc.make_struct(
        pre_tokens.dictionary.take(vocab_idx[is_rare]),
        pa.array(frequency[is_rare]),
        field_names=["pre_token", "frequency"],
    )
    rare_per_text = pa.ListArray.from_arrays(
        np.searchsorted(text_idx[is_rare], np.arange(len(texts) + 1)), rare_entries
    )
    return pa.StructArray.from_arrays(
        [common_tokens, rare_per_text], ["common_tokens", "rare"]
    )
