"""Words of many texts at once, as NumPy arrays over the UTF-8 bytes of an Arrow string column.

Both word classes are bounded by ASCII characters only, so words can be found in the bytes without
decoding them. Everything works on slices of a column that hold about ``CHUNK_BYTES`` of text (or
one longer text), so a task's memory does not depend on how many rows an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256)
# Anything but ASCII white space (space, \t, \n, \v, \f, \r).
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
# ASCII letters and digits, and every byte of a non-ASCII character.
LETTER_DIGIT = (
    ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
)
# A-Z to a-z, other bytes as they are.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]))
        _powers = tuple(
            np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, x, np.uint64)])) for x in (_BASE, _INVERSE)
        )
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value (the finalizer of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each range, in time linear in values and ranges."""
    power, inverse = _base_powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[:-1], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of the texts of one slice; text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.start, self.end)

    def text_of_word(self) -> np.ndarray:
        """The index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, length: int) -> np.ndarray:
        """First words of all runs of ``length`` words inside one text."""
        at = np.arange(len(self.start))
        return at[at + length <= self.first[1:][self.text_of_word()]]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, and where each begins and ends in them; null is empty."""
    column = column.cast(pa.large_string()).fill_null("") if column.null_count else column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """The column in slices of at most ``size`` bytes, or of one text that is longer."""
    _, at = text_bytes(column)
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + size, "right")) - 1)
        yield column.slice(begin, end - begin)
        begin = end


def split_words(column: pa.Array, kind: np.ndarray, lower: bool = False) -> Words:
    """Find the maximal runs of ``kind`` bytes in each text, after lower-casing A-Z if ``lower``."""
    data, at = text_bytes(column)
    inside = kind[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[at[:-1][at[:-1] < len(data)]] = False  # a word never crosses from one text into the next
    after[at[1:][at[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    return Words(LOWER[data] if lower else data, start, np.flatnonzero(inside & ~after) + 1, np.searchsorted(start, at))
