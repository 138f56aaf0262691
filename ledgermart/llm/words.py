"""Words of many texts at once, as flat numpy arrays.

An Arrow text column already holds its texts as one UTF-8 buffer with offsets.
Words are found and hashed over that buffer directly, so no Python string is
made for a word. Separators are ASCII bytes, which never occur inside a
multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time; bounds a task's memory whatever the batch size.
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_K1, _K2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


def byte_table(separators: bytes | range | list[int]) -> np.ndarray:
    """True for each byte value that separates words."""
    table = np.zeros(256, dtype=bool)
    table[list(separators)] = True
    return table


# \t \n \v \f \r and the blank
BLANKS = byte_table([*range(0x09, 0x0E), 0x20])
# everything in ASCII but digits and lower-case letters
NOT_ALPHANUMERIC = byte_table([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(33))
    x *= _K1
    x ^= x >> np.uint64(33)
    x *= _K2
    x ^= x >> np.uint64(33)
    return x


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One value for the ordered pair (a, b)."""
    x = a * _K1
    x += b
    x ^= x >> np.uint64(32)
    x *= _K2
    x ^= x >> np.uint64(29)
    return x


def text_slices(batch: pa.RecordBatch, column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive zero-copy slices of about max_bytes of text; a
    longer text gets a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, where each text starts and the last one ends); a
    null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or len(offsets) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of some texts: byte spans, a hash each, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # len(texts) + 1 positions in the three arrays above


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """Words are maximal runs of bytes that separate nothing, within a text."""
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    head, tail = offsets[:-1][full], offsets[1:][full] - 1
    begins[head] = inside[head]
    stops[tail] = inside[tail]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(starts, ends, _hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


_powers: tuple[np.ndarray, np.ndarray] | None = None


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if _powers is None or len(_powers[0]) < size:
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = (tables[0], tables[1])
    return _powers


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                block: int = 1 << 18) -> np.ndarray:
    """A hash of each span's bytes and length: differences of running sums of
    byte times base**position, brought back to position 0."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, origin + block, side="right")))
        length = int(ends[stop - 1] - origin)
        power, inverse = _power_tables(max(block, length) + 1)
        sums = np.zeros(length + 1, dtype=np.uint64)
        np.cumsum((data[origin:origin + length].astype(np.uint64) + np.uint64(1)) * power[:length],
                  out=sums[1:])
        s, e = starts[at:stop] - origin, ends[at:stop] - origin
        out[at:stop] = (sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64) * _K1
        at = stop
    return mix(out)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of width consecutive words. Runs of 2, 4, 8 ... words
    combine two halves; the last step overlaps two runs to reach the width."""
    if len(hashes) < width:
        return np.zeros(0, dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        hashes = combine(hashes[:-span], hashes[span:])
        span *= 2
    rest = width - span
    return combine(hashes[:len(hashes) - rest], hashes[rest:])


def windows_inside(first: np.ndarray, width: int) -> np.ndarray:
    """Positions of windows that lie within one text, in the order of words."""
    total = int(first[-1])
    ok = np.zeros(total + 1, dtype=np.int32)
    counts = first[1:] - first[:-1]
    long = counts >= width
    np.add.at(ok, first[:-1][long], 1)
    np.add.at(ok, first[1:][long] - width + 1, -1)
    return np.flatnonzero(np.cumsum(ok[:total]) > 0)
