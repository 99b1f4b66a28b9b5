"""Tests for normalizing tokenizers against full-text encoding by their reference libraries. All texts are synthetic."""

import os
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from moodtape.llm.jobs import TOKENIZER_FILE
from moodtape.llm.packing import chunk_documents
from moodtape.llm.token_counts import count_tokens
from moodtape.llm.tokenizer import BytePairTokenizer
from moodtape.llm.word_tokenizers import load_tokenizer
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_edge_case_documents

FRAGMENTS = [
    *"   \n\t\xa0▁'sSΣİﬁ1.é語🙂\x00",
    "the",
    "<s>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    " " * 20,
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "piece_bpe_32k.model"])
def name(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def whole_ids(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: model.encode(text or "")
    hf_tokenizer = Tokenizer.from_file(path)
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_ids_match_reference_library(name, whole_ids):
    tokenizer = load_tokenizer(name)

    @settings(database=None, deadline=None, max_examples=400)
    @given(TEXTS)
    def assert_ids_match(texts):
        pre_tokens, counts_per_text = tokenizer.split(pa.array(texts, pa.string()))
        for text, end, count in zip(
            texts, accumulate(counts_per_text), counts_per_text, strict=True
        ):
            assert tokenizer.encode(pre_tokens[end - count : end].to_pylist())[
                0
            ].tolist() == whole_ids(text)

    assert_ids_match()


def test_counts_tokens_in_edge_case_documents(spark, name, whole_ids):
    rows = make_edge_case_documents()
    counts_df = count_tokens(
        documents(spark, rows), load_tokenizer(name), broadcast_bytes=2000
    )
    assert_rows(
        counts_df.drop("n_bytes"),
        [(doc_id, len(whole_ids(text))) for doc_id, text, *_ in rows],
    )


def test_encodes_edge_case_documents_for_packing(spark, name, whole_ids):
    rows = make_edge_case_documents()
    chunks_df = chunk_documents(
        documents(spark, rows), load_tokenizer(name), capacity=10**6, end_id=2
    )
    expected = [
        (doc_id, np.array([*whole_ids(text), 2], "<u4").tobytes())
        for doc_id, text, *_ in rows
    ]
    assert_rows(chunks_df.select("doc_id", "ids"), expected)


def test_tokenizer_type_is_inferred_from_file():
    assert isinstance(load_tokenizer(TOKENIZER_FILE), BytePairTokenizer)
    with pytest.raises(ValueError, match="neither"):
        load_tokenizer("byte_bpe_50k.tiktoken")
