"""Tests comparing the trie encoder with ``tiktoken`` on vocabularies loaded from rank files."""

import json
from base64 import b64decode, b64encode
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from moodtape.llm.bpe import BytePairCodec, encode_documents
from moodtape.llm.rank_files import definition_from_ranks
from moodtape.llm.tokenizer import vocabulary_path
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_edge_case_documents

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [*"aeths'!. \n\t1ßΣмы🙂中の한 　", "  ", "'re", "ing", "<|endoftext|>"]


@cache
def both() -> tuple[BytePairCodec, tiktoken.Encoding]:
    lines = vocabulary_path(RANK_FILE, None).read_text().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(str.split, lines)}
    return BytePairCodec.load(RANK_FILE), tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_merges_recovered_from_ranks_match_published_merges():
    def parse_merges(definition: str) -> list[str]:
        model = json.loads(definition)["model"]
        return [
            merge if isinstance(merge, str) else " ".join(merge)
            for merge in model["merges"]
        ]

    ranks, published = (
        vocabulary_path(f"byte_bpe_50k.{ext}", None).read_text("utf-8")
        for ext in ("tiktoken", "json")
    )
    assert parse_merges(definition_from_ranks(ranks)) == parse_merges(published)


def test_encoding_matches_tiktoken_for_every_vocabulary_token():
    codec, reference = both()
    texts = [token.decode(errors="ignore") for token in reference.token_byte_values()]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=4))
def test_encoding_matches_tiktoken_and_round_trips_for_arbitrary_text(texts):
    codec, reference = both()
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(reference.encode_ordinary, texts))
    assert codec.decode(ids).to_pylist() == texts


def test_edge_case_documents_round_trip_exactly(spark):
    (codec, reference), rows = both(), make_edge_case_documents()
    encoded_df = encode_documents(documents(spark, rows), codec, round_trip=True)
    assert_rows(
        encoded_df,
        [
            (doc_id, reference.encode_ordinary(text or ""), text or "")
            for doc_id, text, *_ in rows
        ],
    )


@pytest.mark.parametrize(
    ("single_bytes", "reason"), [(255, "every byte"), (256, "no two earlier tokens")]
)
def test_rejects_ranks_with_missing_bytes_or_unreachable_tokens(single_bytes, reason):
    tokens = [*(bytes([byte]) for byte in range(single_bytes)), b"abc"]
    with pytest.raises(ValueError, match=reason):
        definition_from_ranks(
            "\n".join(
                f"{b64encode(token).decode()} {rank}"
                for rank, token in enumerate(tokens)
            )
        )
