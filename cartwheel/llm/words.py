"""Words, shingles and byte strings of many texts at once, as numpy arrays.

A column of texts arrives from Arrow as one block of UTF-8 bytes, so words and
their hashes are found with a few array operations per block and no loop over
texts. Blocks are cut between texts to about `BLOCK_BYTES`; a longer text forms
a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_NONE = np.uint64(2**64 - 1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that white space separates.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of letters and digits; all bytes beyond ASCII count as letters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


@dataclass
class Texts:
    """Consecutive texts: their bytes, and where each begins (one more entry for the end)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Words of consecutive texts: byte range, hash and index of the text; `bounds` has each text's range of words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray
    bounds: np.ndarray


def blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column in blocks of about `size` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values, one for one."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


_powers: list[np.ndarray] = []


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < size:
        size = max(size, BLOCK_BYTES + 1)
        _powers[:] = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers.append(np.cumprod(factors, dtype=np.uint64))
    return _powers[0], _powers[1]


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes, or of the 64-bit hashes, from each start to its end; equal ranges have equal hashes."""
    powers, inverse = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    values = _BYTE_VALUES[data] if data.dtype == np.uint8 else data
    np.cumsum(values * powers[: len(data)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def words_of(texts: Texts, kinds: np.ndarray = SPACED, lower: np.ndarray = LOWER) -> Words:
    """The words of each text: runs of bytes of one kind, where kind 0 (or False) separates words.

    A-Z are lower-cased first, unless another table of bytes is given.
    """
    data = lower[texts.data]
    kind = kinds[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[texts.offsets] = True
    none = np.zeros(1, kind.dtype)
    before, after = np.concatenate((none, kind)), np.concatenate((kind, none))
    edge |= before != after
    start, end = np.flatnonzero(edge & (after != 0)), np.flatnonzero(edge & (before != 0))
    bounds = np.searchsorted(start, texts.offsets)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return Words(start, end, range_hashes(data, start, end), text, bounds)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the `size` words from each word on, and whether they all belong to one text."""
    n = len(words.hash)
    if n < size:
        return np.zeros(n, np.uint64), np.zeros(n, bool)
    values = np.zeros(n, np.uint64)
    total = mixed(words.hash[: n - size + 1] + np.uint64(size))
    for i in range(1, size):
        total = mixed(total * _MIX + words.hash[i : n - size + 1 + i])
    values[: n - size + 1] = total
    whole = np.arange(n) + size <= words.bounds[1:][words.text]
    return values, whole


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """Minimum or maximum of the `width` values from each place on; the last width - 1 places are left out."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = choose(values[: len(values) - step], values[step:])
        have += step
    return values


def winnowed(values: np.ndarray, whole: np.ndarray, width: int, ends: np.ndarray) -> np.ndarray:
    """Places whose value is the minimum of some `width` consecutive places of one text.

    `whole` marks places with a value, `ends` has for each place the end of its
    text's values. Ties count as minima, so equal stretches choose equal places.
    """
    n = len(values)
    if n < width:
        return np.zeros(0, np.int64)
    least = sliding(np.where(whole, values, _NONE), width, np.minimum)
    at = np.arange(len(least))
    least[at + width > ends[: len(least)]] = 0
    padded = np.zeros(n + width - 1, np.uint64)
    padded[width - 1 : width - 1 + len(least)] = least
    return np.flatnonzero(whole & (sliding(padded, width, np.maximum) == values) & (values != 0))
