import json
from functools import cache
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodtape.llm import jobs
from moodtape.llm.bpe import BytePairCodec, decode_ids, encode_documents
from moodtape.llm.tokenizer import vocabulary_path
from moodtape.llm.word_trie import MergeTable, WordTrie
from moodtape.session import setting
from tests.builders import create_df
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_documents

TOKENIZER_FILES = [jobs.WORD_TOKENIZER_FILE, jobs.TOKENIZER_FILE]
TEXT_FRAGMENTS = [*"aaeths'! \n\t1<|>İΣßJ🙂中", "  ", " ", "'re"]
TEXT_FRAGMENTS += ["\u030c", "\u0338", "\u00a0", "\u2003", "\u3000", "\x1c", "\x85"]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "ing",
    "tion",
    "...",
]


@cache
def both(name: str) -> tuple[BytePairCodec, Tokenizer]:
    return BytePairCodec.load(name), Tokenizer.from_file(
        str(vocabulary_path(name, None))
    )


def round_trip(reference: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def build_trie(words: list[list[int]]) -> WordTrie:
    return WordTrie(
        np.array(sum(words, []), np.int32), np.array(list(map(len, words)), np.int64)
    )


def test_trie_stores_shared_prefix_once():
    trie = build_trie(
        [list(word) for word in (b"car", b"card", b"care", b"cat", b"dog")]
    )
    branches = [(depth, bytes(branch)) for depth, branch in trie.branches()]
    assert branches == [(0, b"car"), (3, b"d"), (3, b"e"), (2, b"t"), (0, b"dog")]


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoding_matches_pairwise_merging(seed):
    rng, merges = Random(seed), {}
    while len(merges) < 25:
        merges.setdefault(
            tuple(rng.choices(range(2 + len(merges) // 2), k=2)), 2 + len(merges)
        )

    def apply_merges(ids):
        while candidates := [
            (merges[pair], pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if pair in merges
        ]:
            token, pos = min(candidates)
            ids = [*ids[:pos], token, *ids[pos + 2 :]]
        return ids

    words = sorted(rng.choices([0, 0, 1], k=rng.randint(1, 14)) for _ in range(300))
    table = MergeTable([(*pair, token) for pair, token in merges.items()], 27)
    assert list(table.encode(build_trie(words))) == list(map(apply_merges, words))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=4
    )
)
def test_round_trip_matches_reference_for_arbitrary_text(name, texts):
    codec, reference = both(name)
    ids = codec.encode(pa.array(texts, pa.string()))
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == [
        round_trip(reference, text) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoding_matches_reference_for_all_cased_letters(name):
    rng, (codec, reference) = Random(7), both(name)
    letters = [
        letter
        for letter in map(chr, range(0x20000))
        if letter.lower() != letter.upper()
    ] + list("\u1100\u1161")
    words = [
        f" {rng.choice(letters)}{letter}{rng.choice(['', 'e', 'Σ', *letters[-2:]])}"
        for letter in letters
    ]
    assert codec.encode(pa.array(words)).to_pylist() == [
        round_trip(reference, word)[0] for word in words
    ]


@pytest.mark.parametrize(
    ("name", "memory_bytes"),
    [
        (TOKENIZER_FILES[0], 1 << 20),
        (TOKENIZER_FILES[0], 0),
        (TOKENIZER_FILES[1], 5000),
    ],
)
def test_edge_case_documents_match_reference_for_any_cache_size(
    spark, name, memory_bytes
):
    rng, (codec, reference) = Random(4), both(name)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 40))) for _ in range(1000)
    ]
    long_words = ["a" * 100_001, "".join(rng.choices("etaoin", k=200_000))]
    rows = [
        *make_edge_case_documents(),
        *(
            (1000 + n, text, None, None)
            for n, text in enumerate(random_texts + long_words)
        ),
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
        encoded_df = encode_documents(
            documents(spark, rows), codec, round_trip=True, memory_bytes=memory_bytes
        )
        assert_rows(
            encoded_df,
            [(doc_id, *round_trip(reference, text)) for doc_id, text, *_ in rows],
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decoding_matches_reference_for_arbitrary_ids(spark, name):
    rng, (codec, reference) = Random(6), both(name)
    id_lists = [
        rng.choices([*range(300), 49406, 49407, 50256, 60000], k=rng.randint(0, 12))
        for _ in range(300)
    ]
    ids_df = create_df(
        spark,
        "number int, ids array<bigint>",
        [*enumerate(id_lists), (-1, None), (-2, [None, -5, 64])],
    )
    expected = [
        (number, reference.decode(ids, False))
        for number, ids in [*enumerate(id_lists), (-1, []), (-2, [64])]
    ]
    assert_rows(ids_df.select("number", decode_ids("ids", codec)), expected)


def test_round_trip_job_checksums_match_reference(spark, sample_dir):
    def compute_checksums(text):
        ids, decoded = round_trip(both(jobs.WORD_TOKENIZER_FILE)[1], text)
        return (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )

    docs = collect_rows(
        jobs.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert_rows(
        jobs.token_round_trips(spark, sample_dir),
        [(doc_id, *compute_checksums(text)) for doc_id, text in docs],
    )


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(documents(spark, []), both(TOKENIZER_FILES[0])[0]).isEmpty()


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["model"].update(dropout=0.1),
        lambda config: config["model"]["merges"].reverse(),
        lambda config: config["pre_tokenizer"].update(use_regex=False),
    ],
)
def test_rejects_unsupported_tokenizer_configs(change):
    config = json.loads(
        vocabulary_path(jobs.TOKENIZER_FILE, None).read_text(encoding="utf-8")
    )
    change(config)
    with pytest.raises(ValueError):
        BytePairCodec(json.dumps(config))
