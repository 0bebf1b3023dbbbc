"""Words of many documents at once.

The functions here work on the UTF-8 bytes of an Arrow string column, so a task
splits and hashes millions of words with a handful of numpy calls. Every word
separator used by the operators is a single-byte character, and bytes of
multi-byte characters are never separators, so working on bytes gives the same
words as working on characters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time in a task; a longer document is handled on its own.
SLICE_BYTES = 1 << 20

_BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_BYTE_CODES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that marks the bytes of the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Everything but white space (space, tab, line feed, vertical tab, form feed, carriage return).
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Digits, lower-case ASCII letters and every non-ASCII character.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

#: Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass
class Words:
    """Words of consecutive documents: byte spans, and each document's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # document d holds words bounds[d] to bounds[d + 1]

    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def document_of(self, words: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, words, side="right") - 1


def text_slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES):
    """Cut a string column into runs of whole documents of about ``max_bytes``.

    Yields ``(first, last, data, offsets)``: the rows ``first`` to ``last - 1``,
    their bytes, and where each begins in them. NULL is an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes``; a run ends where its document ends."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.take(word_bytes, data, out=inside[:-1])
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    closes = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


@lru_cache(maxsize=4)
def _powers(step: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``step`` to the powers 0 to n - 1, and their inverses, modulo 2**64."""
    inverse = pow(step, -1, 2**64)
    out = []
    for base in (step, inverse):
        factors = np.full(n, base, dtype=np.uint64)
        factors[:1] = 1
        out.append(np.cumprod(factors, dtype=np.uint64))
    return out[0], out[1]


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: np.uint64) -> np.ndarray:
    """64-bit hashes of spans of ``values``; equal spans have equal hashes anywhere."""
    size = 1 << max(16, int(len(values)).bit_length())
    power, inverse = _powers(int(step), size)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    h = (total[ends] - total[starts]) * inverse[starts]
    h ^= h >> np.uint64(32)
    h *= _MIX
    h ^= h >> np.uint64(29)
    return h


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return _span_hashes(_BYTE_CODES[data], words.starts, words.ends, _BYTE_STEP)


def window_starts(words: Words, width: int) -> np.ndarray:
    """The words at which a run of ``width`` words of one document begins."""
    ok = np.zeros(len(words.starts) + 1, dtype=np.int32)
    has = words.lengths() >= width
    np.add.at(ok, words.bounds[:-1][has], 1)
    np.add.at(ok, words.bounds[1:][has] - width + 1, -1)
    return np.flatnonzero(np.cumsum(ok[:-1]))


def window_hashes(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` words from each of ``starts``."""
    return _span_hashes(hashes, starts, starts + width, _WORD_STEP)


def covered(spans: np.ndarray, size: int) -> np.ndarray:
    """Flags of ``size`` words: those within any of ``spans``, rows of first word and end."""
    change = np.zeros(size + 1, dtype=np.int32)
    np.add.at(change, spans[:, 0], 1)
    np.add.at(change, spans[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def merged(firsts: np.ndarray, width: int) -> np.ndarray:
    """The fewest spans that cover ``width`` words from each of ``firsts``."""
    firsts = np.unique(firsts)
    apart = np.flatnonzero(np.diff(firsts) > width)
    return np.stack([firsts[np.append(0, apart + 1)], firsts[np.append(apart, len(firsts) - 1)] + width], axis=1)
