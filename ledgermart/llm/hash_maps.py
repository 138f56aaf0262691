"""Bit maps of fixed size over 64-bit hashes, built from a whole table.

A map notes which hashes occur often enough. It can err only by noting too much, so
it serves to skip work, never to decide a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgermart.llm.words import text_slices

MAP_BITS = 28  # 32 MB
PACKET_HASHES = 1 << 20
COUNT_ROWS = 64  # rows in which slot counts travel


def bucket_bits(df: DataFrame) -> int:
    """Hash space is dealt out in 2**bits buckets. Their number follows the session's
    shuffle partitions, and with them the size of the data; there are fewer buckets
    than partitions, so that what one sends to a document comes in fewer messages."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(4, min(20, (partitions - 1).bit_length() - 1))


def hash_map(df: DataFrame, hashes_of: Callable[[pa.RecordBatch], np.ndarray], least: int = 2,
             text: str | None = "text", map_bits: int = MAP_BITS) -> np.ndarray:
    """Bit map, of 2**map_bits bits, of the hashes that `hashes_of` finds `least` times (1 or
    2) or more in df. Batches come in slices by the size of the `text` column, if there is one."""
    bits = bucket_bits(df)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def packet() -> pa.RecordBatch:
            hashes, times = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            edges = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
            edges = np.append(edges, len(hashes))
            full = np.flatnonzero(np.diff(edges))
            cut = [slice(edges[b], edges[b + 1]) for b in full]
            return pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), pa.array([hashes[c].tobytes() for c in cut], pa.binary()),
                 pa.array([np.packbits(times[c] >= least).tobytes() for c in cut], pa.binary())],
                ["bucket", "hashes", "enough"])

        for batch in batches:
            for part in text_slices(batch, text) if text else [batch]:
                held.append(hashes_of(part))
                if sum(map(len, held)) > PACKET_HASHES:
                    yield packet()
        if sum(map(len, held)):
            yield packet()

    def meet(key: tuple, group: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(x.as_py(), np.uint64) for x in group["hashes"]]
        enough = np.concatenate([np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(h))
                                 for x, h in zip(group["enough"], hashes)]).astype(bool)
        merged = np.concatenate(hashes)
        ordered = np.sort(merged)
        noted = np.concatenate([ordered[1:][ordered[1:] == ordered[:-1]], merged[enough]])
        piece = np.zeros(1 << (map_bits - bits), dtype=bool)
        piece[((noted >> np.uint64(64 - map_bits)) & np.uint64(len(piece) - 1)).astype(np.int64)] = True
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()),
                         "bits": pa.array([np.packbits(piece).tobytes()], pa.binary())})

    found = (df.mapInArrow(count, "bucket int, hashes binary, enough binary")
             .groupBy("bucket").applyInArrow(meet, "bucket int, bits binary"))
    size = 1 << (map_bits - 3 - bits)
    out = np.zeros(1 << (map_bits - 3), dtype=np.uint8)
    pieces = found.toArrow()  # 2**map_bits bits in all, whatever the size of df
    for bucket, piece in zip(pieces["bucket"].to_pylist(), pieces["bits"]):
        out[bucket * size:(bucket + 1) * size] = np.frombuffer(piece.as_buffer(), np.uint8)
    return out


def slot_counts(df: DataFrame, hashes_of: Callable[[pa.RecordBatch], np.ndarray], slot_bits: int,
                text: str = "text") -> np.ndarray:
    """How many of the hashes that `hashes_of` finds in df fall in each of 2**slot_bits
    slots of the hash space. Each task adds up its own; the driver gets one array."""
    slots = 1 << slot_bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, dtype=np.uint32)
        for batch in batches:
            for part in text_slices(batch, text):
                at = (hashes_of(part) >> np.uint64(64 - slot_bits)).astype(np.int64)
                total += np.bincount(at, minlength=slots).astype(np.uint32)
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(COUNT_ROWS), pa.int32()),
                 pa.array([r.tobytes() for r in total.reshape(COUNT_ROWS, -1)], pa.binary())], ["part", "counts"])

    def add(key: tuple, group: pa.Table) -> pa.Table:
        total = np.zeros(slots // COUNT_ROWS, dtype=np.uint64)
        for x in group["counts"]:
            total += np.frombuffer(x.as_buffer(), np.uint32)
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()),
                         "counts": pa.array([total.tobytes()], pa.binary())})

    out = np.zeros((COUNT_ROWS, slots // COUNT_ROWS), dtype=np.uint64)
    added = (df.select(text).mapInArrow(count, "part int, counts binary")
             .groupBy("part").applyInArrow(add, "part int, counts binary").toArrow())
    for part, counts in zip(added["part"].to_pylist(), added["counts"]):
        out[part] = np.frombuffer(counts.as_buffer(), np.uint64)
    return out.ravel()


def noted(bit_map: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes the map notes."""
    slot = hashes >> np.uint64(65 - (8 * len(bit_map)).bit_length())
    byte = bit_map[(slot >> np.uint64(3)).astype(np.int64)]
    return ((byte >> (7 - (slot & np.uint64(7))).astype(np.uint8)) & 1).astype(bool)
