"""Pack tokenized documents into training sequences using minimum bin slack (Gupta and Ho 1999).

Chunks of equal length are interchangeable, so packing for the whole corpus is planned from a histogram
of chunk lengths, which has one entry per length regardless of corpus size. Each chunk is then assigned
a slot in the plan by its rank among chunks of the same length.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    reduce,
    struct,
    when,
    xxhash64,
)

from moodtape.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
    slices_by_size,
    spans,
)
from moodtape.llm.tasks import SLICE_BYTES, Columns, ScratchStore, map_batches
from moodtape.llm.tokenizer import TwoStepTokenizer
from moodtape.llm.totals import running_totals_by_hash
from moodtape.operators.tuning import repartition_small_input
from moodtape.session import materialize

# Memory limit for each task's cache of pre-token ids. The cache is cleared once it exceeds this.
_MEMO_BYTES = 128 << 20
_MEMO_ENTRY_BYTES = 150

# (longest_first, allowed slack as a fraction of capacity). Both tie-breaking rules are tried first, then
# increasing slack to save short chunks for later bins (Fleszar and Hindi 2002).
_PACKING_STRATEGIES = [
    (False, 0),
    (True, 0),
    (False, 1 / 256),
    (False, 1 / 64),
    (False, 1 / 32),
]

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def chunk_documents(
    docs: DataFrame,
    tokenizer: TwoStepTokenizer,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit) for each document chunk.

    Each document is tokenized in full and terminated with ``end_id``; null or empty text yields only ``end_id``.
    Only documents longer than ``capacity`` are split. All their chunks are full except possibly the first.
    Duplicate rows are separate documents. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    texts = repartition_small_input(
        docs.select(id_col, make_valid_utf8(text_col)).toDF("doc_id", "text")
    )
    encoder = _Encoder(tokenizer, end_id)

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for part in slices_by_size(batch["text"], SLICE_BYTES):
            ids, n_ids = encoder.encode(batch["text"][part])
            n_chunks = -(-n_ids // capacity)
            doc_indices = segment_ids(n_chunks)
            chunk_indices = spans(np.zeros_like(n_chunks), n_chunks)
            ends = (
                n_ids[doc_indices]
                - (n_chunks[doc_indices] - 1 - chunk_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield batch["doc_id"][part].take(
                doc_indices
            ), chunk_indices, ends - lengths, lengths, to_binary_array(
                ids, lengths_to_offsets(lengths)
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return map_batches(
        texts,
        chunk_batch,
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, store: ScratchStore | None = None
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both zero-based.

    Sequences have no gaps and hold at most ``capacity`` tokens. A null or out-of-range ``length`` raises ValueError.
    Chunks of equal length are ordered by row hash, so reruns are deterministic. Existing ``sequence_id`` and
    ``offset`` columns are replaced and all others kept. Empty input returns no rows. The result reads a materialized
    copy of the chunks; to have it cleaned up, pass a workspace's ``store`` and write the result inside that workspace.
    """
    chunk_struct = struct(chunks.colRegex("`(?!sequence_id$|offset$).*`")).alias(
        "piece"
    )
    hashable_cols = [
        chunks[i] for i, (_, dtype) in enumerate(chunks.dtypes) if "map<" not in dtype
    ]
    chunks = (store or materialize)(
        chunks.select(chunk_struct, "length", xxhash64(*hashable_cols).alias("draw")),
        "pieces",
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slots = np.array(list(_slots(histogram, capacity)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = chunks.sparkSession.createDataFrame(pa.table(list(slots.T), _SLOT_COLUMNS))
    return (
        running_totals_by_hash(chunks, "length", rank=lit(1))
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank and rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) div per_sequence as sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length as offset",
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with the concatenated ``ids`` and start ``offsets`` of its chunks."""
    sorted_chunks = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = reduce("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Run ``fill_bins`` with each of ``_PACKING_STRATEGIES`` and return the plan with the fewest bins.

    Filling early bins perfectly can exhaust the short chunks that later bins need, and no single strategy
    avoids that for all histograms. The search stops early if a plan reaches the lower bound.
    """
    total_tokens = sum(length * count for length, count in histogram.items())
    lower_bound = max(
        -(-total_tokens // capacity),
        sum(n for length, n in histogram.items() if 2 * length > capacity),
    )
    plans = {}
    for longest_first, allowance in _PACKING_STRATEGIES:
        plan = list(
            fill_bins(histogram, capacity, longest_first, int(allowance * capacity))
        )
        plans.setdefault(sum(n_bins for _, n_bins in plan), plan)
        if lower_bound in plans:
            break
    return plans[min(plans)]


def fill_bins(
    histogram: Mapping[int, int],
    capacity: int,
    longest_first: bool = False,
    allowance: int = 0,
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (counts per length) that cover the histogram, each with the number of bins using it.

    Each bin takes the longest remaining chunk, since those are the hardest to place, plus the combination that best
    fills the remaining space. Repeating a pattern as often as possible at least halves the remaining count of one of
    its lengths, so a plan has at most about capacity * log2(capacity) entries.
    """
    available = Counter(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        available[longest] -= 1
        pattern = Counter(
            [
                longest,
                *_best_subset_sum(
                    lengths, available, capacity - longest, longest_first, allowance
                ),
            ]
        )
        available[longest] += 1
        n_bins = min(available[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            available[length] -= n_bins * count
            if not available[length]:
                lengths.remove(length)
        yield pattern, n_bins


def _best_subset_sum(
    lengths: list[int],
    available: Counter,
    max_sum: int,
    longest_first: bool,
    allowance: int,
) -> list[int]:
    """Select available lengths with the largest sum up to ``max_sum``, or a sum at most ``allowance`` below it.

    Ties go to the combination with the longest chunks at its start if ``longest_first`` is set, otherwise
    at its end. Bit s of the ``reachable`` bitset is set if a subset of the chunks seen so far sums to s.
    """
    if available[max_sum]:
        return [max_sum]
    candidates = lengths[: bisect_right(lengths, max_sum)]
    reachable = 1
    sum_mask = (2 << max_sum) - 1
    steps = []
    for length in candidates if longest_first else reversed(candidates):
        for _ in range(min(available[length], max_sum // length)):
            steps.append((length, reachable))
            reachable = (reachable | reachable << length) & sum_mask
        if not longest_first and reachable.bit_length() > max_sum - allowance:
            break

    selected = []
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        is_required = not prev_reachable >> remaining & 1
        is_feasible = length <= remaining and prev_reachable >> remaining - length & 1
        if is_required or (is_feasible and longest_first):
            selected.append(length)
            remaining -= length
    return selected


def _slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield a slot row for each length in each packing pattern, with the one-based rank range of its chunks."""
    assigned, sequence_id = Counter(), 0
    for pattern, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, assigned[length] + 1, assigned[
                length
            ] + 1 + n_bins * count, count, sequence_id, offset
            assigned[length] += n_bins * count
            offset += length * count
        sequence_id += n_bins


class _Encoder:
    """Encodes the documents of one task, caching the ids of each distinct pre-token."""

    def __init__(self, tokenizer: TwoStepTokenizer, end_id: int):
        self._tokenizer, self._end_id = tokenizer, end_id
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all documents and the token count per document."""
        pre_tokens, pre_token_counts = self._tokenizer.split(texts)
        data, offsets = flatten_bytes(
            self._ids_of(pre_tokens.dictionary).take(pre_tokens.indices)
        )
        doc_offsets = offsets[lengths_to_offsets(pre_token_counts)] // 4
        return (
            np.insert(data.view("<u4"), doc_offsets[1:], self._end_id),
            np.diff(doc_offsets) + 1,
        )

    def _ids_of(self, distinct_pre_tokens: pa.Array) -> pa.Array:
        if self._memo_bytes > _MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        pre_tokens = distinct_pre_tokens.to_numpy(zero_copy_only=False).tolist()
        uncached = [
            pre_token for pre_token in pre_tokens if pre_token not in self._memo
        ]
        ids, counts = self._tokenizer.encode(uncached)
        self._memo.update(
            zip(
                uncached,
                to_binary_array(ids, lengths_to_offsets(counts)).to_numpy(
                    zero_copy_only=False
                ),
            )
        )
        self._memo_bytes += ids.nbytes + _MEMO_ENTRY_BYTES * len(uncached)
        return pa.array(
            [self._memo[pre_token] for pre_token in pre_tokens], pa.large_binary()
        )
