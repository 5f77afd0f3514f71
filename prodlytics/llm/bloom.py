"""Bloom filters over 64-bit hashes, built by Spark in segments of the hash space.

A filter has a fixed size whatever the corpus, so it can be broadcast. When it fills up, more
hashes pass that should not; callers check every hash that passes exactly.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from prodlytics.llm.words import U64

SEGMENTS = 256
PROBES = tuple(U64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB))


class BloomFilter:
    """One or all segments; ``segment_bits`` is a power of two."""

    def __init__(self, segment_bits: int, bits: np.ndarray | None = None, segments: int = SEGMENTS):
        self.segment_bits = segment_bits
        self.bits = np.zeros(segments * segment_bits // 8, np.uint8) if bits is None else bits

    def _places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        segment = (hashes >> U64(56)) % U64(len(self.bits) * 8 // self.segment_bits) * U64(self.segment_bits)
        shift = U64(64 - self.segment_bits.bit_length() + 1)
        for probe in PROBES:
            at = segment + ((hashes * probe) >> shift)
            yield (at >> U64(3)).astype(np.int64), np.uint8(1) << (at & U64(7)).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for byte, bit in self._places(hashes):
            np.bitwise_or.at(self.bits, byte, bit)

    def __contains__(self, value: int) -> bool:
        return bool(self.test(np.array([value], U64))[0])

    def test(self, hashes: np.ndarray) -> np.ndarray:
        out = np.ones(len(hashes), bool)
        for byte, bit in self._places(hashes):
            out &= (self.bits[byte] & bit) != 0
        return out


def by_segment(hashes: np.ndarray) -> pa.RecordBatch:
    """Rows ``segment, hashes`` (packed) that ``seen_filter`` reads."""
    hashes = np.sort(hashes)
    segments = (hashes >> U64(56)).astype(np.int64)
    found, starts = np.unique(segments, return_index=True)
    packed = [part.tobytes() for part in np.split(hashes, starts[1:])] if len(hashes) else []
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(packed, pa.binary())], ["segment", "hashes"])


def seen_filter(blocks: DataFrame, twice: bool, megabytes: int) -> BloomFilter:
    """A filter of the hashes in ``blocks`` (``segment, hashes``) that occur at all, or more than once.

    Each segment is filled by one task as its hashes stream by. For repeated hashes the task
    keeps two filters: a hash that the first already has goes into the second. The first never
    leaves the task and is sixteen times as large.
    """
    size = megabytes * (1 << 23) // SEGMENTS

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = defaultdict(lambda: BloomFilter(16 * size, segments=1))
        out = defaultdict(lambda: BloomFilter(size, segments=1))
        for batch in batches:
            parts = defaultdict(list)
            for segment, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts[segment].append(np.frombuffer(packed.as_buffer(), U64))
            for segment, found in parts.items():
                hashes = np.concatenate(found)
                if twice:
                    hashes, n = np.unique(hashes, return_counts=True)
                    again = once[segment].test(hashes) | (n > 1)
                    once[segment].add(hashes[~again])
                    hashes = hashes[again]
                out[segment].add(hashes)
        for segment, found in out.items():
            yield pa.RecordBatch.from_arrays([pa.array([segment]), pa.array([zlib.compress(found.bits, 1)])],
                                             ["segment", "bits"])

    whole = BloomFilter(size)
    parts = whole.bits.reshape(SEGMENTS, -1)
    # Collected at once: an iterator would run the tasks one after the other.
    for row in blocks.repartition("segment").mapInArrow(fold, "segment bigint, bits binary").collect():
        parts[row["segment"]] = np.frombuffer(zlib.decompress(row["bits"]), np.uint8)
    return whole
