"""Byte-level BPE with separate pre-tokenization and encoding steps, so each distinct pre-token is encoded once."""

import json
import os
import re
from collections.abc import Iterable, Sequence
from functools import cached_property
from pathlib import Path
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from moodtape.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets

# The English contractions that the byte-level pre-tokenizer keeps together.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# One sample per character class: letter, digit and symbol. A character that groups with none of them is whitespace.
_KIND_PROBES = "a1!"
_SPACE_KIND = len(_KIND_PROBES)

# The vocabulary maps printable bytes to themselves, and all other bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
BYTE_TO_UNICODE = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


class TwoStepTokenizer(Protocol):
    """Tokenizer interface required for token counting and sequence packing."""

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all pre-tokens in order and the pre-token count per text. No token spans two pre-tokens."""

    def encode(self, pre_tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per pre-token."""


def vocabulary_path(name: str, folder: str | None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def flatten_ids(encoded: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of token ids into one array, and return it with the length of each list."""
    ids, counts = [], []
    for token_ids in encoded:
        ids += token_ids
        counts.append(len(token_ids))
    return np.array(ids, "<u4"), np.array(counts, np.int64)


class BytePairTokenizer:
    """Produces the same token ids as the ``tokenizers`` library, without adding BOS or EOS tokens.

    The definition is serialized with the instance, so only the machine that loads it needs the file.
    """

    def __init__(self, definition: str):
        if not self.fits(definition):
            raise ValueError(
                "only byte-level tokenizers that split the unchanged text by their own pattern will do"
            )
        self._definition = definition
        self._special_ids = {
            token["content"]: [token["id"]]
            for token in json.loads(definition)["added_tokens"]
        }
        special_tokens = sorted(
            map(str.encode, self._special_ids), key=len, reverse=True
        )
        self._special = re.compile(
            b"|".join(map(re.escape, special_tokens)) or rb"(?!)"
        )
        self._kinds: dict[str, int] = {}

    @staticmethod
    def fits(definition: str) -> bool:
        """Check whether a ``tokenizers`` definition splits unmodified text using only the byte-level regex."""
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        return not (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in config["added_tokens"]
            )
        )

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Load a ``tokenizers`` JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(vocabulary_path(name, folder).read_text(encoding="utf-8"))

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize texts into special tokens, contractions, and runs of letters, digits, symbols or whitespace."""
        data, offsets = flatten_bytes(texts)
        raw = data.tobytes()
        char_classes = self._kinds_of(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        special_spans = _matches_within(self._special, raw, is_boundary)
        is_boundary[np.array(special_spans, np.int64).ravel()] = True

        is_start = is_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before other text. A plain space becomes that text's prefix.
        last_space = np.flatnonzero(
            (char_classes[:-1] == _SPACE_KIND)
            & (char_classes[1:] != _SPACE_KIND)
            & ~is_boundary[1:-1]
        )
        is_start[last_space + 1] = data[last_space] != ord(" ")
        while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
            last_space -= is_continuation_byte
        is_start[last_space] = True

        for start, end in (
            _matches_within(_CONTRACTION, raw, is_boundary) + special_spans
        ):
            if is_start[start]:
                is_start[start + 1 : end], is_start[end] = False, True
        split_offsets = np.flatnonzero(is_start)
        pre_tokens = (
            to_binary_array(data, split_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        return pre_tokens, np.diff(np.searchsorted(split_offsets, offsets))

    def encode(self, pre_tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        tokenize = self._library.model.tokenize

        def encode_pre_token(pre_token: str) -> list[int]:
            return [
                token.id
                for token in tokenize(
                    pre_token.encode().decode("latin-1").translate(BYTE_TO_UNICODE)
                )
            ]

        return flatten_ids(
            self._special_ids.get(pre_token) or encode_pre_token(pre_token)
            for pre_token in pre_tokens
        )

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def _kind(self, character: str) -> int:
        """Classify a character using the library's pre-tokenizer, so the result matches its Unicode version."""
        if character not in self._kinds:
            split_counts = [
                len(self._library.pre_tokenizer.pre_tokenize_str(probe + character))
                for probe in _KIND_PROBES
            ]
            self._kinds[character] = (
                split_counts.index(1) if 1 in split_counts else _SPACE_KIND
            )
        return self._kinds[character]

    def _kinds_of(self, data: np.ndarray) -> np.ndarray:
        """Return the character class for each byte of UTF-8 text."""
        char_classes = np.array(
            [self._kind(chr(code_point)) for code_point in range(128)], np.uint8
        )[data & 0x7F]
        non_ascii_idx = np.flatnonzero(data >= 0x80)
        byte_lengths = np.diff(
            np.flatnonzero(data[non_ascii_idx] >= 0xC0), append=len(non_ascii_idx)
        )
        characters = to_binary_array(
            data[non_ascii_idx], lengths_to_offsets(byte_lengths)
        ).dictionary_encode()
        class_lookup = np.array(
            [self._kind(char.decode()) for char in characters.dictionary.to_pylist()],
            np.uint8,
        )
        char_classes[non_ascii_idx] = np.repeat(
            class_lookup[characters.indices.to_numpy()], byte_lengths
        )
        return char_classes


def _matches_within(
    pattern: re.Pattern, raw: bytes, is_boundary: np.ndarray
) -> list[tuple[int, int]]:
    """Return the spans of matches that don't cross a text boundary."""
    return [
        match.span()
        for match in pattern.finditer(raw)
        if not is_boundary[match.start() + 1 : match.end()].any()
    ]
