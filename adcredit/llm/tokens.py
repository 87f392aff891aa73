"""Byte-level BPE token ids, read from a file of ranks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoding(path: str | None = None) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once per Python process.

    The default is the 50k byte-level vocabulary in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=2)
def token_bytes(path: str | None = None) -> np.ndarray:
    """UTF-8 bytes of each token id."""
    known = encoding(path)
    return np.array([len(known.decode_single_token_bytes(i)) for i in range(known.n_vocab)])


def encode(text: str | None, path: str | None = None) -> np.ndarray:
    """Token ids of a whole text (null: none); the string of a special token gives that one token."""
    return np.array(encoding(path).encode(text, allowed_special="all") if text else [], np.uint32)
