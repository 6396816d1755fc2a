"""Byte-level BPE token ids."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the public byte-level BPE vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    """Encodes texts as `tokenizers` does with the same file, several times as fast.

    The merges of a byte-level BPE vocabulary are its ids in ascending order, so its file is read as ranks.
    Texts with the string of a special token go through `tokenizers` itself.
    """

    def __init__(self, path: str):
        self._slow = Tokenizer.from_file(path)
        with open(path) as file:
            spec = json.load(file)
        self._special = [t["content"] for t in spec["added_tokens"]]
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        shifted = [b for b in range(256) if b not in printable]
        to_byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(shifted)}
        ranks = {bytes(map(to_byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in self._special}
        self._fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if any(s in text for s in self._special):
            return np.array(self._slow.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self._fast.encode_ordinary(text), np.uint32)


@lru_cache(2)
def byte_bpe(path: str) -> ByteBpe:
    """The encoder of a vocabulary file, loaded once in each worker."""
    return ByteBpe(path)
