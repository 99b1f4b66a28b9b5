"""Split texts into segments that can be pre-tokenized independently, so each distinct segment is processed once."""

import json
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa

from moodtape.llm.arrays import to_binary_array, flatten_bytes
from moodtape.llm.word_tokenizers import WordTokenizer

# Byte lookup tables: possible first byte of UTF-8 whitespace, ASCII letter, and clause-ending punctuation.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,!?"))

# Normalizers that transform a cased letter the same way regardless of its position.
_CHARWISE_NORMALIZERS = [
    *({"type": name} for name in ("NFC", "NFD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

_PROBE_TEXT = f"It's a Trial,  of 12 345 cuts.\n - -?! mIXed {'long' * 300} Ünd."

# Safe as a sentinel because the byte-level alphabet does not contain this character.
_FALLBACK_MARKER = "\0"


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened segments of all texts and the offset of each text's first segment.

    Texts are split before each space not followed by whitespace, and between a letter and clause-ending punctuation.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_BE_SPACE[data[1:]]
    punctuation_positions = np.flatnonzero(_IS_PUNCTUATION[data])
    is_boundary[punctuation_positions] = _IS_LETTER[data[punctuation_positions - 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, offsets
    )


def supports_segmentation(definition: str) -> bool:
    """Check whether a ``tokenizers`` definition yields the same byte-level words with and without segmentation."""
    config = json.loads(definition)
    normalizers = (
        config["normalizer"].get("normalizers", [config["normalizer"]])
        if config["normalizer"]
        else []
    )
    if "ByteLevel" not in json.dumps(config["pre_tokenizer"]) or any(
        step not in _CHARWISE_NORMALIZERS for step in normalizers
    ):
        return False
    sample = pa.array(
        [
            " ".join(
                [_PROBE_TEXT, *(token["content"] for token in config["added_tokens"])]
            )
        ]
    )
    pre_tokenizer = SegmentPreTokenizer(definition)
    return (
        pre_tokenizer.split(split_segments(sample)[0])[0].to_pylist()
        == pre_tokenizer.split(sample)[0].to_pylist()
    )


class SegmentPreTokenizer(WordTokenizer):
    """Pre-tokenizer with a lookup-table fast path for the common single-word segment: a space followed by letters."""

    def _words(self, text: str) -> list[str]:
        if (
            text[:1] == " "
            and text[1:].isalpha()
            and _FALLBACK_MARKER not in (word := text.translate(self._spellings))
        ):
            return [word]
        return super()._words(text)

    @cached_property
    def _spellings(self) -> dict[int, str]:
        return _CharacterMap(super()._words)


class _CharacterMap(dict):
    """Cache of the byte-level forms of a leading space and of cased letters. Calls the tokenizer once per character."""

    def __init__(self, pre_tokenize: Callable[[str], list[str]]):
        super().__init__({ord(" "): pre_tokenize(" a")[0].removesuffix("a")})
        self._words_of = pre_tokenize

    def __missing__(self, code_point: int) -> str:
        letter = chr(code_point)
        word, *extra_words = self._words_of(f"a{letter}a")
        return self.setdefault(
            code_point,
            (
                _FALLBACK_MARKER
                if extra_words or letter.lower() == letter.upper()
                else word[1:-1]
            ),
        )
