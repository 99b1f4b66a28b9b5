"""Encode documents into byte-pair encoding (BPE) token ids and decode ids back into text.

Each task splits its texts into segments (see ``stretches``) and encodes only the distinct, uncached ones. Their
distinct words are inserted into a trie and encoded in one traversal (see ``word_trie``); other occurrences reuse
the results. Encoding needs no shuffle, so duplicates and frequent words speed a task up and never cause skew.
"""

import json
from collections.abc import Iterator
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers.pre_tokenizers import ByteLevel

from moodtape.functions.columns import ColumnOrName
from moodtape.llm.arrays import lengths_to_offsets, slices_by_size
from moodtape.llm.rank_files import definition_from_ranks
from moodtape.llm.stretches import (
    SegmentPreTokenizer,
    split_segments,
    supports_segmentation,
)
from moodtape.llm.tasks import SLICE_BYTES, arrow_schema
from moodtape.llm.tokenizer import BYTE_TO_UNICODE, flatten_ids, vocabulary_path
from moodtape.llm.word_trie import MergeTable, WordTrie
from moodtape.operators.tuning import repartition_small_input

# A task clears its cache once the cached segments and their token ids exceed this size.
MEMORY_BYTES = 32 << 20


class BytePairCodec:
    """Byte-level BPE encoder and decoder that matches the ``tokenizers`` library for the same definition.

    BOS and EOS tokens are neither added nor skipped. Text is split into words by the definition's own normalizer
    and pre-tokenizer, and no word may span the space that precedes the next one.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        self._decoder = (config["decoder"] or {}).get("type")
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported))
            or self._decoder not in (None, "ByteLevel")
        ):
            raise ValueError(
                "only plain BPE with the byte-level decoder, or with none, will do"
            )
        if not supports_segmentation(definition):
            raise ValueError(
                "words must be spelled in bytes, and none may reach across a space or a full stop"
            )

        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        id_to_token = {
            token_id: token
            for token, token_id in (vocabulary | self._special_ids).items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._splitter = SegmentPreTokenizer(definition)
        self._merges = MergeTable(merges, max(id_to_token) + 1)
        self._inner_symbols, self._last_symbols = np.zeros(
            (2, max(BYTE_TO_UNICODE) + 1), np.int32
        )
        for character in ByteLevel.alphabet():
            self._inner_symbols[ord(character)] = vocabulary[character]
            self._last_symbols[ord(character)] = vocabulary[character + word_suffix]
        self._pieces = self._decoded_tokens(id_to_token)

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Self:
        """Load a ``tokenizers`` JSON or ``.tiktoken`` rank file from ``directory`` (default: ``TOKENIZER_DIR``)."""
        text = vocabulary_path(name, directory).read_text(encoding="utf-8")
        return cls(definition_from_ranks(text) if name.endswith(".tiktoken") else text)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text, using a single trie of all distinct words."""
        words, counts = self._splitter.split(texts)
        distinct_words = sorted(
            set(words.dictionary.to_numpy(zero_copy_only=False))
            - self._special_ids.keys()
        )
        lengths = np.fromiter(map(len, distinct_words), np.int64)
        characters = np.frombuffer("".join(distinct_words).encode("utf-16-le"), "<u2")
        symbols = self._inner_symbols[characters]
        ends = lengths_to_offsets(lengths)[1:] - 1
        symbols[ends] = self._last_symbols[characters[ends]]

        special_ids = [[token_id] for token_id in self._special_ids.values()]
        ids, sizes = flatten_ids(
            [*self._merges.encode(WordTrie(symbols, lengths)), *special_ids]
        )
        encoded = pa.LargeListArray.from_arrays(
            lengths_to_offsets(sizes), ids.view(np.int32)
        )
        indices = pc.index_in(
            words.dictionary,
            pa.array([*distinct_words, *self._special_ids], words.dictionary.type),
        )
        return _concat_lists(
            encoded.take(indices.take(words.indices)), lengths_to_offsets(counts)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids. Null lists decode to empty strings; null or unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        pieces = self._pieces.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._pieces)))
        )
        is_known = pieces.is_valid().to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        separator = pa.scalar(b"" if self._decoder else b" ", pa.large_binary())
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, pieces.drop_null()), separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _decoded_tokens(self, id_to_token: dict[int, str]) -> pa.Array:
        """Build the id-to-bytes lookup: raw bytes with the byte-level decoder, otherwise the token's UTF-8 text."""
        char_to_byte = {chr(code): byte for byte, code in enumerate(BYTE_TO_UNICODE)}
        pieces = [None] * (max(id_to_token) + 1)
        for token_id, token in id_to_token.items():
            is_byte_level = self._decoder and set(token) <= char_to_byte.keys()
            pieces[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        return pa.array(pieces, pa.large_binary())


class _CachingEncoder:
    """Encoder that caches token ids by segment so repeated segments are not re-encoded across batches."""

    def __init__(self, codec: BytePairCodec, memory_bytes: int):
        self._codec = codec
        self._memory_bytes = memory_bytes
        self._known = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.LargeListArray:
        segments, offsets = split_segments(texts)
        segments = segments.dictionary_encode()
        return _concat_lists(
            self._ids_of(segments.dictionary).take(segments.indices), offsets
        )

    def _ids_of(self, distinct_segments: pa.Array) -> pa.LargeListArray:
        if self._known.nbytes + self._ids.nbytes > self._memory_bytes:
            self._known, self._ids = self._known[:0], self._ids[:0]
        matches = pc.index_in(self._known, distinct_segments)
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._known = pa.concat_arrays(
            [self._known, distinct_segments.take(cache_misses)]
        )
        self._ids = pa.concat_arrays(
            [self._ids, self._codec.encode(distinct_segments.take(cache_misses))]
        )
        return self._ids.take(cache_indices)


def encode_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    round_trip: bool = False,
    memory_bytes: int = MEMORY_BYTES,
) -> DataFrame:
    """Tokenize each row's ``text``, returning ``doc_id``, ``ids`` and, if ``round_trip``, the ``decoded`` text.

    Null or empty text produces no token ids, and long text is never truncated. Rows are processed independently,
    so null and duplicate document ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    ddl = f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>{', decoded string' if round_trip else ''}"
    schema = arrow_schema(ddl)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _CachingEncoder(codec, memory_bytes)
        for batch in batches:
            for row_slice in slices_by_size(batch["text"], 2 * SLICE_BYTES):
                ids = encoder(batch["text"][row_slice])
                decoded = [codec.decode(ids)] if round_trip else []
                yield pa.record_batch(
                    [batch["doc_id"][row_slice], ids, *decoded], schema
                )

    return repartition_small_input(
        docs.select("doc_id", make_valid_utf8("text").alias("text"))
    ).mapInArrow(encode, ddl)


def decode_ids(ids: ColumnOrName, codec: BytePairCodec) -> Column:
    """Decode a column of token ids. Null lists decode to empty strings; null or unknown ids are skipped."""

    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return arrow_udf(decode, "string")(ids)


def _concat_lists(lists: pa.LargeListArray, offsets: np.ndarray) -> pa.LargeListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(lists.value_lengths().to_numpy())[offsets], lists.flatten()
    )
