"""Vectorised word scanning of Arrow text columns.

Texts are scanned as UTF-8 bytes with numpy, many at a time, so finding and
hashing every word of a table costs a few nanoseconds per byte.  A word class
is a table of 256 flags: which bytes belong to words.  Bytes from 0x80 up are
parts of characters outside ASCII and belong to words in every class here.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 19

#: Words are runs of anything but white space (space, tab to carriage return).
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Words are runs of ASCII letters, digits and characters outside ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Byte map that lower-cases A-Z and nothing else.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SALT = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass
class Words:
    """The words of a block of texts: byte range and hash of each, and where
    each text's words begin (``bounds`` has one entry more than texts)."""
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``n`` or more powers of an odd base and of its inverse, modulo 2**64;
    the latest few are kept for the next block."""
    if base not in _POWERS or not n <= len(_POWERS[base][0]) <= 4 * n + (1 << 20):
        size = -(-n // (1 << 16)) << 16
        up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        _POWERS.pop(base, None)
        if len(_POWERS) > 5:
            _POWERS.clear()
        _POWERS[base] = np.cumprod(up), np.cumprod(down)
    return _POWERS[base]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span, whatever its position."""
    up, down = powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``block_bytes``:
    first row, row after the last, bytes, and byte offset of each row (null
    counts as empty).  A longer text is a block of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offs, data = column.buffers()
    offsets = np.frombuffer(offs, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + block_bytes, "right")) - 1)
        yield lo, hi, raw[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def scan(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Find and hash the words of a block."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    fresh = np.ones(len(data) + 1, bool)  # no word goes on from the byte before
    fresh[1:] = ~inside[:-1]
    fresh[offsets] = True
    starts = np.flatnonzero(inside & fresh)
    # A word ends before the next byte that is outside a word or begins a text.
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | _begins(offsets, len(data))[1:])) + 1
    return Words(data, offsets, starts, ends, span_hashes(_SALT[data], starts, ends, int(_BASE)),
                 np.searchsorted(starts, offsets))


def _begins(offsets: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(n + 1, bool)
    out[offsets] = True
    return out


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Index of each word at which ``size`` words of one text begin."""
    n = int(bounds[-1])
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n)
    return np.flatnonzero(left >= size)


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in any span of ``size`` words at ``starts``."""
    step = np.zeros(n + size + 1, np.int32)
    np.add.at(step, starts, 1)
    np.add.at(step, starts + size, -1)
    return np.cumsum(step[:n]) > 0


def without_words(words: Words, gone: np.ndarray) -> pa.Array:
    """The texts without some of their words and the white space after these."""
    after = np.minimum(np.append(words.starts[1:], len(words.data)), words.offsets[1:][_text_of(words)])
    step = np.zeros(len(words.data) + 1, np.int32)
    np.add.at(step, words.starts[gone], 1)
    np.add.at(step, after[gone], -1)
    keep = np.cumsum(step[:-1]) == 0
    offsets = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(words.data[keep]))


def _text_of(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
