"""Vectorised access to the bytes and words of a column of texts.

Tasks receive texts as Arrow batches. The helpers here view a batch as one
byte array and find and hash all of its words with numpy, so no Python object
is made for each word. Batches are handled in blocks of half a megabyte,
which bounds memory whatever the length of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 512 << 10

#: Upper-case ASCII letters folded to lower case; every other byte unchanged.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
SAME_BYTE = np.arange(256, dtype=np.uint8)
#: Bytes of words separated by white space: all but the space and \x09-\x0D.
NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
#: Bytes of words of letters and digits: 0-9, a-z and all bytes of non-ASCII characters.
LETTER_OR_DIGIT = np.array([0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser); one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _base_powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes; ``span_hashes`` turns it into hashes of spans."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _base_powers(len(data) + 1)[0][:len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same wherever the span stands."""
    return mix((prefix[ends] - prefix[starts]) * _base_powers(len(prefix))[1][starts])


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts as (first row, bytes, offsets); a null text is empty.

    A block has about ``block_bytes`` at most, unless a single text is longer.
    """
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Words(NamedTuple):
    """Words of a block: byte spans, hashes, and the first word of each text (with the total at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, fold: np.ndarray = LOWER) -> Words:
    """The words of each text: runs of ``word_bytes`` after folding; none crosses texts."""
    data = fold[data]
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(starts, ends, span_hashes(prefix_hashes(data), starts, ends), np.searchsorted(starts, offsets))
