"""Parse byte-level BPE vocabularies from rank files: one line per token, with its base64-encoded bytes and its id.

Rank files don't list merges. A token's id is also its merge rank, so applying only lower-ranked merges to its
bytes recovers exactly the pair that it was merged from.
"""

from base64 import b64decode
from collections.abc import Mapping
from itertools import pairwise

from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from moodtape.llm.tokenizer import BYTE_TO_UNICODE


def definition_from_ranks(contents: str) -> str:
    """Convert a rank file to a ``tokenizers`` JSON definition, without special tokens.

    Rank files don't specify pre-tokenization, so the standard byte-level pattern is assumed: English
    contractions, and runs of letters, digits, symbols or whitespace.
    """
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(str.split, contents.strip().splitlines())
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a rank file needs a token for every byte")
    merges = [
        tuple(map(_bytes_to_unicode, _split_token(token, ranks)))
        for token in sorted(ranks, key=ranks.get)
        if len(token) > 1
    ]
    tokenizer = Tokenizer(
        models.BPE(
            {_bytes_to_unicode(token): rank for token, rank in ranks.items()}, merges
        )
    )
    tokenizer.pre_tokenizer, tokenizer.decoder = (
        pre_tokenizers.ByteLevel(add_prefix_space=False),
        decoders.ByteLevel(),
    )
    return tokenizer.to_str()


def _split_token(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    parts = [bytes([byte]) for byte in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        merge_rank, merge_index = min(
            (ranks.get(left + right, token_rank), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if merge_rank >= token_rank:
            raise ValueError(f"no two earlier tokens make {token!r}")
        parts[merge_index : merge_index + 2] = [
            parts[merge_index] + parts[merge_index + 1]
        ]
    return parts


def _bytes_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_UNICODE)
