"""Byte-level BPE tokenisation inside a task."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

#: How the vocabulary's tokenizer cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def byte_bpe(tokenizer_dir: str) -> tiktoken.Encoding:
    """The 50,257-token vocabulary from its rank file; gives the same ids as its tokenizer file, several times faster."""
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_bytes(encoding: tiktoken.Encoding, text: str) -> bytes:
    """Token ids of a text as little-endian 32-bit numbers."""
    return encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
