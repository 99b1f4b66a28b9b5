"""Distributed lookup of corpus-wide counts for the n-grams ending at each token.

The count table grows with the corpus, so it is never collected in one place. Documents are stored in *blocks*.
Each block sends its distinct n-grams and local counts to *shards*, range-partitioned by hash, and each shard
responds with the global counts in the same order. A block requests each n-gram only once, however frequent it
is, so there are no hot keys. Each request or response between a block and a shard is packed into a single row.

Words and n-grams are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from moodtape.llm.arrays import (
    to_binary_array,
    distinct_hashes,
    flatten_bytes,
    from_varints,
    lengths_to_offsets,
    mix64,
    slices_by_size,
    split_words,
    to_varints,
)
from moodtape.llm.tasks import (
    Columns,
    ScratchStore,
    arrow_schema,
    map_batches,
    map_groups,
)
from moodtape.operators.tuning import get_shuffle_partitions
from moodtape.session import setting

# These two folds are counted separately. Documents in other folds look up counts without contributing to them.
FOLDS = (0, 1)

# The second fold has its own blocks, with odd ids, so a pass over it doesn't shuffle the other folds.
_IN_SECOND_FOLD = "block % 2 = 1"

# A task processes one shard at a time. Several shards per task balance the load, but every
# block sends a row to every shard, so shards also have a minimum size.
_TOKENS_PER_SHARD = 1 << 20
_FEWEST_TOKENS_PER_SHARD = 1 << 17
_SHARDS_PER_PARTITION = 8

_TOKEN_BATCH_SIZE = 1 << 15

# Words are never empty, so the empty string is a safe end-of-document marker.
_END_TOKEN = b""

_REQUEST_SCHEMA = "shard int, block bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "shard int, block bigint, counts binary, first_fold_counts binary, counted_grams bigint"


class TokenBlock(NamedTuple):
    """A block of ``docs`` (``doc_id``, ``fold``, ``n_tokens``) whose ``tokens`` index into the hashed ``words``."""

    docs: pa.StructArray
    words: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, table: pa.Table | pa.RecordBatch, row: int = 0) -> Self:
        words = np.frombuffer(table["words"][row].as_py(), np.uint64)
        tokens = from_varints(np.frombuffer(table["tokens"][row].as_buffer(), np.uint8))
        return cls(table["docs"][row].values, words, tokens)

    @property
    def starts(self) -> np.ndarray:
        """The offset of each document's first token."""
        return lengths_to_offsets(self.docs.field("n_tokens").to_numpy())[:-1]

    @property
    def folds(self) -> np.ndarray:
        """The fold of each token."""
        return np.repeat(
            self.docs.field("fold").to_numpy(), self.docs.field("n_tokens").to_numpy()
        )

    def distinct_grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and, for each token, the index of the n-gram ending at it."""
        if order > 1:
            return distinct_hashes(self._grams(order))
        keys, key_indices = distinct_hashes(self.words)
        return keys, key_indices[self.tokens]

    def own_counts(self, order: int) -> np.ndarray:
        """Return the within-document count of the n-gram ending at each token."""
        salts = mix64(np.arange(len(self.docs), dtype=np.uint64))
        _, ngram_indices = distinct_hashes(
            self._grams(order)
            + np.repeat(salts, self.docs.field("n_tokens").to_numpy())
        )
        return np.bincount(ngram_indices)[ngram_indices]

    def parts(self) -> Iterator[tuple[Self, slice]]:
        """Yield small batches of whole documents, each with its slice of the block's tokens."""
        offsets = lengths_to_offsets(self.docs.field("n_tokens").to_numpy())
        boundaries = np.searchsorted(
            offsets, [*range(0, offsets[-1], _TOKEN_BATCH_SIZE), offsets[-1]]
        )
        for start, end in pairwise(np.unique(boundaries).tolist()):
            token_slice = slice(offsets[start], offsets[end])
            yield type(self)(
                self.docs[start:end], self.words, self.tokens[token_slice]
            ), token_slice

    def _grams(self, order: int) -> np.ndarray:
        """Hash the n-gram ending at each token. Documents are left-padded."""
        keys = token_hashes = self.words[self.tokens]
        for _ in range(order - 1):
            prefix_hashes = np.roll(keys, 1)
            prefix_hashes[self.starts] = 0
            keys = mix64(prefix_hashes) ^ token_hashes
        return keys


class CorpusCounts:
    """Counts of all n-grams up to ``order`` in ``texts`` (``doc_id``, ``fold``, ``text``), which is scanned once.

    ``documents`` and ``tokens`` hold totals per counted fold. ``vocabulary`` counts the distinct tokens across both.
    """

    def __init__(
        self, texts: DataFrame, order: int, block_bytes: int, store: ScratchStore
    ):
        id_type = texts.schema["doc_id"].dataType.simpleString()
        ddl = f"docs array<struct<doc_id: {id_type}, fold: tinyint, n_tokens: bigint>>, words binary, tokens binary"
        blocks = map_batches(texts, partial(_pack_blocks, block_bytes=block_bytes), ddl)
        # Keep Arrow batches just under the block size so a task doesn't hold several blocks of text in memory.
        with setting(
            texts.sparkSession,
            "spark.sql.execution.arrow.maxBytesPerBatch",
            str(block_bytes * 15 // 16),
        ):
            block_id = 2 * monotonically_increasing_id() + (
                col("docs")[0]["fold"] == FOLDS[1]
            ).cast("int")
            self._blocks = store(blocks.withColumn("block", block_id), "token-blocks")

        fold_stats = (
            self._blocks.select(inline("docs"))
            .groupBy("fold")
            .agg(count("*"), F.sum("n_tokens"))
            .collect()
        )
        fold_sizes = {fold: (n_docs, n_tokens) for fold, n_docs, n_tokens in fold_stats}
        self.documents, self.tokens = zip(
            *(fold_sizes.get(fold, (0, 0)) for fold in FOLDS)
        )
        total_tokens = sum(n_tokens for _, n_tokens in fold_sizes.values())
        n_balanced_shards = min(
            _SHARDS_PER_PARTITION * get_shuffle_partitions(texts),
            total_tokens // _FEWEST_TOKENS_PER_SHARD,
        )
        shards = max(
            total_tokens // _TOKENS_PER_SHARD, n_balanced_shards, _SHARDS_PER_PARTITION
        )

        # Process one order at a time, largest shuffle first, to minimize peak disk usage.
        responses = []
        for ngram_order in range(order, 0, -1):
            requests = map_batches(
                self._blocks,
                partial(_build_count_requests, order=ngram_order, shards=shards),
                _REQUEST_SCHEMA,
            )
            order_responses = store(
                map_groups(
                    requests, "shard", _resolve_count_requests, _RESPONSE_SCHEMA
                ),
                "ngram-counts",
            )
            responses.append(order_responses.withColumn("order", lit(ngram_order)))
        shard_vocab_sizes = responses[-1].select("shard", "counted_grams").distinct()
        (self.vocabulary,) = shard_vocab_sizes.agg(
            zeroifnull(F.sum("counted_grams"))
        ).first()
        self._answers = reduce(DataFrame.union, responses)

    def map_blocks(
        self,
        func: Callable[[TokenBlock, list[np.ndarray]], Columns],
        ddl: str,
        second_by_first: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to each part of each block and its per-token n-gram counts, one array per order from 1.

        With ``second_by_first``, process only second-fold documents, using only first-fold counts.
        """
        counts_col, block_filter = (
            ("first_fold_counts", _IN_SECOND_FOLD)
            if second_by_first
            else ("counts", "true")
        )
        schema = arrow_schema(ddl)

        def process_block(packed_block: pa.Table, responses: pa.Table) -> pa.Table:
            block = TokenBlock.read(packed_block)
            counts_by_order = []
            for order in np.unique(responses["order"]):
                encoded_counts = responses.filter(pc.field("order") == order).sort_by(
                    "shard"
                )[counts_col]
                counts_by_order.append(
                    from_varints(flatten_bytes(encoded_counts)[0])[
                        block.distinct_grams(order)[1]
                    ]
                )
            results = (
                func(part, [counts[token_slice] for counts in counts_by_order])
                for part, token_slice in block.parts()
            )
            return pa.concat_tables(
                pa.table(list(columns), schema=schema) for columns in results
            ).combine_chunks()

        inputs = self._blocks, self._answers.select(
            "block", "order", "shard", counts_col
        )
        blocks, responses = (df.filter(block_filter).groupBy("block") for df in inputs)
        return blocks.cogroup(responses).applyInArrow(process_block, ddl)


def _pack_blocks(batch: pa.RecordBatch, block_bytes: int) -> Iterator[Columns]:
    """Dictionary-encode texts into blocks: word hashes by descending frequency, and tokens as indices into them."""
    fold_batches = (
        batch.filter(compare(batch["fold"], FOLDS[1]))
        for compare in (pc.equal, pc.not_equal)
    )
    for rows in (
        fold_batch[part]
        for fold_batch in fold_batches
        for part in slices_by_size(fold_batch["text"], block_bytes)
    ):
        words, n_words = split_words(rows["text"])
        words = words.cast(pa.binary()).dictionary_encode()
        vocab = [*words.dictionary.to_numpy(zero_copy_only=False), _END_TOKEN]
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        tokens = np.insert(
            words.indices.to_numpy(), lengths_to_offsets(n_words)[1:], len(vocab) - 1
        )
        by_frequency = np.argsort(-np.bincount(tokens), kind="stable")
        encoded_tokens, _ = to_varints(np.argsort(by_frequency)[tokens])
        docs = pa.StructArray.from_arrays(
            [rows["doc_id"], rows["fold"], n_words + 1], ["doc_id", "fold", "n_tokens"]
        )
        yield pa.ListArray.from_arrays([0, len(docs)], docs), [
            hashes[by_frequency].tobytes()
        ], [encoded_tokens.tobytes()]


def _build_count_requests(
    blocks: pa.RecordBatch, order: int, shards: int
) -> Iterator[Columns]:
    for row, block_id in enumerate(blocks["block"].to_pylist()):
        block = TokenBlock.read(blocks, row)
        keys, ngram_indices = block.distinct_grams(order)
        counts = np.bincount(
            ngram_indices[block.folds == FOLDS[block_id % 2]], minlength=len(keys)
        )
        shard_ids = (
            (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
        ).astype(np.int32)
        boundaries = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=shards))
        yield shard_ids[boundaries[:-1]], np.full(
            len(boundaries) - 1, block_id
        ), to_binary_array(keys, boundaries), _encode_counts(counts, boundaries)


def _resolve_count_requests(questions: pa.Table) -> Columns:
    """Return counts summed over both folds for every block, plus first-fold counts for second-fold blocks."""
    keys, offsets = flatten_bytes(questions["keys"])
    _, ngram_indices = distinct_hashes(keys.view(np.uint64))
    counts = from_varints(flatten_bytes(questions["counts"])[0])
    totals = np.bincount(ngram_indices, counts).astype(np.int64)

    keys_per_request = np.diff(offsets) // 8
    is_second_fold = questions["block"].to_numpy() % 2 == 1
    second_fold_mask = np.repeat(is_second_fold, keys_per_request)
    second_fold_indices = ngram_indices[second_fold_mask]
    first_fold_counts = totals[second_fold_indices] - np.bincount(
        second_fold_indices, counts[second_fold_mask]
    )[second_fold_indices].astype(np.int64)
    return (
        questions["shard"],
        questions["block"],
        _encode_counts(totals[ngram_indices], lengths_to_offsets(keys_per_request)),
        _encode_counts(
            first_fold_counts, lengths_to_offsets(keys_per_request * is_second_fold)
        ),
        np.full(len(questions), np.count_nonzero(totals)),
    )


def _encode_counts(counts: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    data, offsets = to_varints(counts)
    return to_binary_array(data, offsets[boundaries])
