"""Tests for token counting and sequence packing, compared with encoding each full text with the reference tokenizer."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import ByteLevel

from moodtape.llm import jobs
from moodtape.llm.packing import (
    assemble_sequences,
    chunk_documents,
    fill_bins,
    pack_chunks,
    plan_bins,
)
from moodtape.llm.token_counts import count_tokens
from moodtape.llm.tokenizer import BytePairTokenizer
from tests.builders import create_df
from tests.compare import assert_rows, collect_rows, collect_sql_rows
from tests.llm.corpus import documents, make_edge_case_documents

TEXT_FRAGMENTS = [
    *"  \n\t\x1c\x85\xa0\u2003\u3000''sStdm1²٣.!é\u0301語🙂\U00031350\x00",
    "re",
    "ll",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
    min_size=1,
)


def test_pre_tokens_and_ids_match_reference_tokenizer(tokenizer, library_ids):
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    @settings(database=None, deadline=None, max_examples=400)
    @given(TEXTS)
    def assert_matches_reference(texts):
        pre_tokens, counts = tokenizer.split(pa.array(texts, pa.string()))
        for text, end, count in zip(texts, accumulate(counts), counts, strict=True):
            text_pre_tokens = pre_tokens[end - count : end].to_pylist()
            assert tokenizer.encode(text_pre_tokens)[0].tolist() == library_ids(text)
            if text and "<|endoftext|>" not in text:
                assert text_pre_tokens == [
                    text[start:stop]
                    for _, (start, stop) in pre_tokenizer.pre_tokenize_str(text)
                ]

    assert_matches_reference()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.load("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_edge_case_counts_match_reference_regardless_of_broadcast_size(
    spark, tokenizer, library_ids, no_broadcasts, broadcast_bytes
):
    rows = make_edge_case_documents()
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text, *_ in rows
    ]
    assert_rows(
        count_tokens(
            documents(spark, rows), tokenizer, broadcast_bytes=broadcast_bytes
        ),
        expected,
    )


def test_token_count_job_matches_reference_on_sample(spark, sample_dir, library_ids):
    texts = collect_sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    counts = [(doc_id, len(library_ids(text))) for doc_id, text in texts]
    actual_df = jobs.document_token_counts(spark, sample_dir).drop("n_bytes")
    assert collect_rows(actual_df) == [
        (doc_id, count, count > 1024) for doc_id, count in counts
    ]


def expected_chunks(doc_id: int | None, ids: list[int], capacity: int) -> list[tuple]:
    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    chunks = [np.array(ids[max(end - capacity, 0) : end], "<u4") for end in ends]
    return [
        (doc_id, index, end - len(chunk), len(chunk), chunk.tobytes())
        for index, (end, chunk) in enumerate(zip(ends, chunks))
    ]


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def first_fit_decreasing(lengths: list[int], capacity: int) -> int:
    bins = []
    for length in sorted(lengths, reverse=True):
        bin_index = next(
            (i for i, load in enumerate(bins) if load + length <= capacity), len(bins)
        )
        bins[bin_index : bin_index + 1] = [
            sum(bins[bin_index : bin_index + 1]) + length
        ]
    return len(bins)


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer, library_ids):
    rows = make_edge_case_documents()
    packed_df = pack_chunks(
        chunk_documents(documents(spark, rows), tokenizer, capacity=200, end_id=2), 200
    )
    expected = [
        chunk
        for doc_id, text, *_ in rows
        for chunk in expected_chunks(doc_id, [*library_ids(text), 2], 200)
    ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)

    sequences = dict(collect_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert len(sequences) == validate_and_count_sequences(packed_df, 200)
    for sequence_id, offset, ids in collect_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_packing_job_matches_reference_on_sample(spark, sample_dir, library_ids):
    texts = collect_sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    chunks = [
        chunk
        for doc_id, text in texts
        for chunk in expected_chunks(doc_id, [*library_ids(text), 2], 1024)
    ]
    packed_df = jobs.packed_sequences(spark, sample_dir)
    assert collect_rows(packed_df.drop("sequence_id", "offset")) == [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    ]
    assert validate_and_count_sequences(packed_df, 1024) <= first_fit_decreasing(
        [chunk[3] for chunk in chunks], 1024
    )


@pytest.mark.parametrize("longest_first", [False, True])
@pytest.mark.parametrize("seed", range(20))
def test_each_bin_contains_longest_remaining_chunk_with_minimum_slack(
    seed, longest_first
):
    remaining = Counter(Random(seed).choices(range(3, 40), k=12))
    for pattern, num_bins in fill_bins(dict(remaining), 50, longest_first):
        longest, *others = sorted(remaining.elements(), reverse=True)
        sums = (
            longest + sum(subset)
            for count in range(len(others) + 1)
            for subset in combinations(others, count)
        )
        assert max(pattern) == longest
        assert sum(pattern.elements()) == max(total for total in sums if total <= 50)
        remaining.subtract(list(pattern.elements()) * num_bins)
    assert set(remaining.values()) == {0}


@pytest.mark.parametrize("seed", range(10))
def test_relaxed_bin_fill_is_within_allowance_of_optimum(seed):
    remaining = Counter(Random(seed).choices(range(3, 40), k=12))
    for pattern, num_bins in fill_bins(dict(remaining), 50, allowance=4):
        longest, *others = sorted(remaining.elements(), reverse=True)
        sums = (
            longest + sum(subset)
            for count in range(len(others) + 1)
            for subset in combinations(others, count)
        )
        assert (
            0
            <= max(total for total in sums if total <= 50) - sum(pattern.elements())
            <= 4
        )
        remaining.subtract(list(pattern.elements()) * num_bins)
    assert set(remaining.values()) == {0}


def test_minimum_slack_beats_first_fit_and_scales_to_billions_of_chunks():
    assert sum(num_bins for _, num_bins in plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == 2
    assert first_fit_decreasing([5, 4, 3, 3, 3, 2], 10) == 3
    histogram = {length: 10**9 // length for length in range(1, 1025)}
    plan = list(plan_bins(histogram, 1024))
    assert len(plan) < 5000
    assert (
        sum(num_bins for _, num_bins in plan)
        <= sum(length * count for length, count in histogram.items()) / 1024 * 1.0001
    )


def test_rejects_chunks_with_oversized_or_null_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            create_df(
                spark, "length bigint, offset string", [(11, ""), (None, ""), (10, "")]
            ),
            10,
        )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert count_tokens(documents(spark, []), tokenizer).isEmpty()
    assert jobs.sequence_layout(documents(spark, [])).isEmpty()
