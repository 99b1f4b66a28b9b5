"""Tokenizers that normalize text before pre-tokenizing it, and a loader that picks one by vocabulary file."""

import json
import re
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from moodtape.llm.tokenizer import (
    BytePairTokenizer,
    TwoStepTokenizer,
    flatten_ids,
    vocabulary_path,
)

# SentencePiece represents a space as U+2581. A word is a run of these markers plus the text up to the next one.
_SPACE_MARK = "▁"
_MARKED_WORD = re.compile(f"{_SPACE_MARK}+[^{_SPACE_MARK}]*")


def load_tokenizer(name: str, directory: str | None = None) -> TwoStepTokenizer:
    """Load a SentencePiece ``.model`` or ``tokenizers`` ``.json`` from ``directory`` (default: ``TOKENIZER_DIR``)."""
    path = vocabulary_path(name, directory)
    if path.suffix == ".model":
        return PieceTokenizer(path.read_bytes())
    if path.suffix != ".json":
        raise ValueError(f"{name} is neither a .json nor a .model file")
    config_json = path.read_text(encoding="utf-8")
    return (
        BytePairTokenizer(config_json)
        if BytePairTokenizer.fits(config_json)
        else WordTokenizer(config_json)
    )


class WordTokenizer:
    """Tokenizer that splits text with the normalizer and pre-tokenizer from a ``tokenizers`` JSON config."""

    def __init__(self, config_json: str):
        config = json.loads(config_json)
        added_tokens = config["added_tokens"]
        flags = ("lstrip", "rstrip", "single_word", "normalized")
        if not config["pre_tokenizer"] or any(
            token[flag] for token in added_tokens for flag in flags
        ):
            raise ValueError(
                "a tokenizer needs a pre-tokenizer, and added tokens that match only as they are written"
            )
        self._definition = config_json
        self._special_ids = {token["content"]: [token["id"]] for token in added_tokens}
        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        return _pre_tokenize_batch(texts, self._words)

    def encode(self, pre_tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        tokenize = self._library.model.tokenize
        return flatten_ids(
            self._special_ids.get(word) or [token.id for token in tokenize(word)]
            for word in pre_tokens
        )

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def _words(self, text: str) -> list[str]:
        normalizer, words = self._library.normalizer, []
        for segment in self._special.split(text):
            if segment in self._special_ids:
                words.append(segment)
            elif segment:
                normalized = (
                    segment if normalizer is None else normalizer.normalize_str(segment)
                )
                words += (
                    word
                    for word, _ in self._library.pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                )
        return words


class PieceTokenizer:
    """SentencePiece tokenizer. The model must add a prefix space and have no pieces that cross word boundaries."""

    def __init__(self, model: bytes):
        self._library = SentencePieceProcessor(model_proto=model)
        pieces = self._library.id_to_piece(list(range(len(self._library))))
        spans_words = any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
        if spans_words or not self._library.normalize("a").startswith(_SPACE_MARK):
            raise ValueError(
                "the words of a text can't be encoded one by one with this model"
            )

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        return _pre_tokenize_batch(
            texts, lambda text: _MARKED_WORD.findall(self._library.normalize(text))
        )

    def encode(self, pre_tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word without its first space marker, which SentencePiece restores unless the rest is empty."""
        space_ids = [self._library.piece_to_id(_SPACE_MARK)]
        encoded = self._library.encode([word[1:] for word in pre_tokens], num_threads=1)
        return flatten_ids(ids or space_ids for ids in encoded)


def _pre_tokenize_batch(
    texts: pa.Array, split_fn: Callable[[str], list[str]]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    words = pa.array(
        [split_fn(text or "") for text in texts.to_pylist()],
        pa.large_list(pa.large_string()),
    )
    return words.flatten().dictionary_encode(), words.value_lengths().to_numpy()
