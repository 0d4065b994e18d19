"""Words and word hashes of whole Arrow text columns, computed on their UTF-8 bytes.

A word is a run of characters other than space, tab and the line breaks
``\\x0A``-``\\x0D``. Separators are ASCII, so words can be found in the bytes
without decoding. A word's hash does not depend on its position, its document
or the process that computes it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
GATHERED_AT_ONCE = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Words(NamedTuple):
    """Words of a block of texts: byte ranges, hashes and each text's first word (with a final end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others (splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    values = np.full(size, np.uint64(base))
    values[0] = 1
    return np.cumprod(values, dtype=np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each text starts in them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a column into runs of whole texts of about ``size`` bytes: (from, to, bytes, offsets)."""
    data, offsets = text_bytes(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
        own = offsets[low : high + 1]
        yield low, high, data[own[0] : own[-1]], own - own[0]
        low = high


def words(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> Words:
    """Words of a block; ``fold`` treats A-Z as a-z."""
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inner = ~SPACE[data]
    cut = np.zeros(size + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inner[:-1])) & ~cut[:-1]
    after = np.concatenate((inner[1:], [False])) & ~cut[1:]
    starts, ends = np.flatnonzero(inner & ~before), np.flatnonzero(inner & ~after) + 1
    return Words(starts, ends, range_hashes(data, starts, ends, fold), np.searchsorted(starts, offsets))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """Hash of each byte range, equal wherever the same bytes stand; ``fold`` treats A-Z as a-z."""
    size = len(data)
    span = 1 << max(16, (size - 1).bit_length())
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((FOLDED_VALUES if fold else BYTE_VALUES)[data] * _powers(int(BASE), span)[:size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(int(BASE_INVERSE), span)[starts])


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Elements of the ranges ``starts`` to ``starts + lengths``, one range behind the other."""
    ends = np.cumsum(lengths)
    found = np.empty(int(ends[-1]) if len(ends) else 0, data.dtype)
    low = 0
    while low < len(ends):
        done = int(ends[low] - lengths[low])
        high = max(low + 1, int(np.searchsorted(ends, done + GATHERED_AT_ONCE, side="right")))
        part, own = slice(low, high), ends[low:high] - lengths[low:high]
        found[done : ends[high - 1]] = data[np.repeat(starts[part] - own, lengths[part]) + np.arange(done, int(ends[high - 1]))]
        low = high
    return found


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles.

    A text with fewer words has its whole word sequence as its only shingle;
    one without words has none.
    """
    found = words(data, offsets)
    hashes, first = found.hashes, found.first
    count = max(0, len(hashes) - size + 1)
    rolled = np.zeros(count, np.uint64)
    for k in range(size):
        rolled = rolled * BASE + hashes[k : k + count]
    rolled = mix(rolled)
    sets = []
    for low, high in zip(first[:-1], first[1:], strict=True):
        if high - low >= size:
            sets.append(np.unique(rolled[low : high - size + 1]))
        elif high > low:
            whole = np.array([high - low], np.uint64)
            for k in range(low, high):
                whole = mix(whole * BASE + hashes[k : k + 1])
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
