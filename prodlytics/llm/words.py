"""Vectorised word splitting and hashing of whole Arrow text columns.

A word is a maximal run of bytes other than space and the control characters 0x09 to
0x0D. All functions work on slices of a column that hold about ``SLICE_BYTES`` of text
and at most ``SLICE_ROWS`` texts (one longer text makes a slice of its own), so that memory
does not grow with the size of an Arrow batch. Null texts count as empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
SLICE_ROWS = 512
SPACES = b" \t\n\x0b\x0c\r"
BASE = 0x9E3779B97F4A7C15
U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def byte_set(members: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


IS_SPACE = byte_set(SPACES)
IS_CONTINUATION = (np.arange(256) & 0xC0) == 0x80
# Small letters for capitals, a space for ASCII punctuation.
PLAIN = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
PLAIN[65:91] += 32
BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * U64(BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    inverse = pow(BASE, -1, 1 << 64)
    out = []
    for b in (BASE, inverse):
        p = np.full(size, b, U64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class Texts:
    """The bytes of several texts; word positions are found when first asked for."""

    def __init__(self, column: pa.Array, fold: np.ndarray | None = None):
        """``fold`` replaces every byte before words are split, such as ``PLAIN``."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = column.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        self.data = data[offsets[0]:offsets[-1]]
        if fold is not None:
            self.data = fold[self.data]
        self._sums: np.ndarray | None = None

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        inside = ~IS_SPACE[self.data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[self.offsets[:-1][self.offsets[:-1] < len(inside)]] = False
        after[self.offsets[1:][self.offsets[1:] > 0] - 1] = False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    @property
    def starts(self) -> np.ndarray:
        return self._bounds[0]

    @property
    def ends(self) -> np.ndarray:
        return self._bounds[1]

    @cached_property
    def first(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.n_words)

    @property
    def words_left(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], self.n_words) - np.arange(len(self.starts))

    def count_bytes(self, chosen: np.ndarray) -> np.ndarray:
        """How many bytes of each text are true in ``chosen`` (one flag per byte)."""
        total = np.zeros(len(chosen) + 1, np.int64)
        np.cumsum(chosen, out=total[1:])
        return np.diff(total[self.offsets])

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range, equal for equal bytes."""
        size = 1 << max(SLICE_BYTES.bit_length(), int(len(self.data) - 1).bit_length())
        up, down = _powers(size)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, U64)
            np.cumsum(BYTE_CODES[self.data] * up[:len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def word_hashes(self) -> np.ndarray:
        return self.hash_ranges(self.starts, self.ends)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values; shorter than the input by width - 1."""
    out, have = None, 0
    part, size = hashes, 1
    while size <= width:
        if width & size:
            if out is None:
                out, have = part, size
            else:
                n = len(hashes) - have - size + 1
                out = mix(out[:max(n, 0)] * U64(BASE) + part[have:have + max(n, 0)])
                have += size
        n = max(len(part) - size, 0)
        part = mix(part[:n] * U64(BASE) + part[size:size + n])
        size *= 2
    return out[:max(len(hashes) - width + 1, 0)]


def release_memory() -> None:
    """Return freed memory to the system. Python workers live on after a task and share an executor's memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold at most ``limit`` bytes, or a single row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(column):
        done = ends[at - 1] if at else 0
        to = min(max(at + 1, int(np.searchsorted(ends, done + limit, "right"))), at + SLICE_ROWS)
        yield at, to
        at = to
    release_memory()


def by_slice(column: pa.Array, f: Callable[[Texts], pa.Array], kind: pa.DataType) -> pa.Array:
    """Apply ``f`` to each slice of a text column and join what it returns."""
    parts = [f(Texts(column.slice(a, b - a))) for a, b in slices(column)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)
