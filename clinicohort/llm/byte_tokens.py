"""Byte-level BPE token ids of whole texts as packed little-endian 32-bit integers."""

from __future__ import annotations

import base64
import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken

#: How the vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokens:
    """``ids(text)`` for a rank file; the JSON file of the same name lists the tokens added to the ranks.

    An added token, such as the end-of-text mark, has its own id wherever a text spells it.
    """

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        added = json.loads(Path(rank_file).with_suffix(".json").read_text("utf-8"))["added_tokens"]
        special = {token["content"]: token["id"] for token in added}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()


@lru_cache(maxsize=2)
def byte_tokens(rank_file: str) -> ByteTokens:
    """The encoder of a rank file, loaded once per Python worker."""
    return ByteTokens(rank_file)
