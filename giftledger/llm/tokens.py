"""Token ids of whole texts under a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

# How byte-level BPE vocabularies of this kind split text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Pieces whose ids a worker remembers (about 60 MB).
_REMEMBERED = 300_000

_ADJACENT_SPACES = re.compile(r"\s\s")


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write each byte as a printable letter: itself, or the next from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder(dict):
    """Encodes texts, remembering the ids of pieces between single spaces.

    A single space between two other characters always begins a token, so the
    pieces can be encoded apart. Texts with adjacent white space are encoded whole.
    """

    def __init__(self, vocabulary: bytes):
        content = json.loads(vocabulary)
        special = {t["content"] for t in content["added_tokens"] if t["special"]}
        self._special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in content["added_tokens"] if t["special"]}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        letters = _byte_of_letter()
        ranks = {bytes(letters[c] for c in word): i for word, i in content["model"]["vocab"].items() if word not in special}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _encode(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(" " + piece)
        if len(self) < _REMEMBERED:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit numbers.

        Where the text spells out a special token, that token's id stands for it.
        """
        if self._special_pattern and self._special_pattern.search(text):
            parts = self._special_pattern.split(text)
            return b"".join(self._special.get(part) or self._encode_plain(part) for part in parts if part)
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        if _ADJACENT_SPACES.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def encoder(vocabulary: bytes) -> Encoder:
    """The encoder of a vocabulary file's bytes, made once in each worker."""
    return Encoder(vocabulary)
