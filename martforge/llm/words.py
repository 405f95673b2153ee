"""Word fingerprints of whole texts, computed on Arrow batches with numpy.

Texts are read as UTF-8 bytes. A word is a run of bytes of one class, so its
fingerprint is the difference of two running sums over the text, and no
Python object is made for a word. Long batches are worked through in blocks
of whole texts, which bounds the memory by the block or the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_SPACE = [0x20, *range(0x09, 0x0E)]
_ALPHANUMERIC = [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]


def _byte_class(members: list[int]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[members] = True
    return table


#: Words between white space, and words of ASCII letters, digits and any non-ASCII character.
BETWEEN_SPACES = ~_byte_class(_SPACE)
LETTERS_AND_DIGITS = _byte_class(_ALPHANUMERIC)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; NULL is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``most`` bytes together, or one longer text."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last


@dataclass
class Words:
    """Fingerprints of the words of consecutive texts; text i has the words
    ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of ``size`` consecutive words by the position of their
        first, and whether all of them belong to one text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        sums = np.zeros(n, np.uint64)
        for i, power in enumerate(_powers(_BASE, size)):
            sums += self.hashes[i : i + n] * power
        inside = np.ones(n, bool)
        for k in range(1, size):
            cut = self.bounds[1:-1] - k
            inside[cut[(cut >= 0) & (cut < n)]] = False
        return mix(sums), inside


def read_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """The words of texts in lower case (A to Z only)."""
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first = inside[1:-1] & ~inside[:-2]
    first[edges] = inside[1:-1][edges]
    last = inside[1:-1] & ~inside[2:]
    last[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    size = 1 << max(20, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, size)[: len(data)], out=sums[1:])
    return Words(mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts]), np.searchsorted(starts, offsets))
