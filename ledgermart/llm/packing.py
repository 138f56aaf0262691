"""Packing tokenised documents into as few fixed-length sequences as possible.

What fits together depends only on lengths, and there are at most `length` of them.
So the whole corpus is packed by its histogram: how many pieces have each length.
Groupings that provably no other grouping beats (Martello and Toth's dominance
criterion) are fixed first, for all pieces of those lengths at once; best-fit
decreasing packs the rest. The plan says which ranks within a length go to which
sequences, and every piece looks its place up by its own rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.llm.tasks import stored
from ledgermart.llm.tokenization import encode_column
from ledgermart.llm.words import text_slices
from ledgermart.session import ship_package

# (piece length, first rank, ranks, first sequence, offset in the sequence)
Placement = tuple[int, int, int, int, int]


class _Plan:
    def __init__(self, counts: dict[int, int]) -> None:
        self.left = Counter({size: n for size, n in counts.items() if n})
        self.used: Counter[int] = Counter()
        self.placements: list[Placement] = []
        self.sequences = 0

    def place(self, size: int, times: int, sequence: int, offset: int) -> None:
        self.placements.append((size, self.used[size], times, sequence, offset))
        self.used[size] += times
        self.left[size] -= times
        if not self.left[size]:
            del self.left[size]

    def fix(self, sizes: list[int]) -> None:
        """Fill as many sequences as there are pieces for with these sizes."""
        times = min(self.left[s] // n for s, n in Counter(sizes).items())
        offset = 0
        for size in sizes:
            self.place(size, times, self.sequences, offset)
            offset += size
        self.sequences += times


def _dominant(left: Counter[int], largest: int, length: int) -> list[int] | None:
    """A set with a piece of size `largest` that dominates every other set with it:
    the pieces of any other could take the places of this one's. None if that
    can't be shown from sets of up to three pieces."""
    others = left.copy()
    others[largest] -= 1
    sizes = sorted(s for s, n in others.items() if n)
    room = length - largest
    fitting = bisect_left(sizes, room + 1)
    if not fitting:
        return [largest]
    best = sizes[fitting - 1]
    smallest = [s for s in sizes[:3] for _ in range(min(3, others[s]))][:3]
    if best == room or sum(smallest[:2]) > room or len(smallest) < 2:
        return [largest, best]
    if len(smallest) > 2 and sum(smallest) <= room:
        return None
    # at most two more pieces fit
    pairs = []
    for a in sizes[:fitting]:
        at = bisect_left(sizes, room - a + 1) - 1
        if at >= 0 and (b := sizes[at]) <= a and (b < a or others[a] > 1):
            pairs.append((a + b, a, b))
    total, a, b = max(pairs, default=(0, 0, 0))
    if best >= total:
        return [largest, best]
    half = sizes[bisect_left(sizes, room // 2 + 1) - 1] if sizes[0] <= room // 2 else 0
    return [largest, a, b] if a == best and half <= b else None


def plan_packing(counts: dict[int, int], length: int) -> list[Placement]:
    """Place counts[size] pieces of each size, at most length, into sequences."""
    plan = _Plan(counts)
    for size in sorted(plan.left, reverse=True):
        while plan.left[size] and (chosen := _dominant(plan.left, size, length)):
            plan.fix(chosen)
    rooms: list[int] = []  # free room of open sequences, ascending, without repeats
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, how many)

    def add(room: int, first: int, many: int) -> None:
        if room not in open_runs or not open_runs[room]:
            insort(rooms, room)
        open_runs[room].append((first, many))

    for size in sorted(plan.left, reverse=True):
        while left := plan.left[size]:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                new = -(-left // (length // size))
                add(length, plan.sequences, new)
                plan.sequences += new
                continue
            room = rooms[at]
            first, many = open_runs[room].pop()
            if not open_runs[room]:
                rooms.pop(at)
            times = min(left, many)
            plan.place(size, times, first, length - room)
            if times < many:
                add(room, first + times, many - times)
            if room > size:
                add(room - size, first, times)
    return plan.placements


def cut_documents(docs: DataFrame, tokenizer_json: str, end_id: int, length: int) -> DataFrame:
    """Pieces of at most length tokens. A longer document's first piece takes what
    whole pieces leave over. `rank` counts pieces of one length within a `block`."""
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                encoded = encode_column(part.column("text"), tokenizer_json, end_id)
                for doc, ids in zip(part.column("doc_id").to_pylist(), encoded):
                    n = len(ids) // 4
                    edges = [0, *range(n % length or length, n + 1, length)]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:] if n > length else [n])):
                        rows.append((doc, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]), block,
                                     seen[b - a]))
                        seen[b - a] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, block long, rank long")


_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), *(
    (name, pa.int64()) for name in ("start", "length", "ids_crc32", "block", "rank"))])


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 0,
                   length: int = 2048) -> DataFrame:
    """Every piece of every document of docs (doc_id, text) with its place: doc_id,
    piece, start, length, ids_crc32, sequence_id and offset.

    A document is its whole text's ids and end_id; a null text is empty, which still
    gives one token. Repeated rows are packed once each. An empty table gives no
    sequence."""
    pieces = stored(cut_documents(docs, tokenizer_json, end_id, length), "pieces")
    per_block = pieces.groupBy("length", "block").agg((F.max("rank") + 1).alias("n"))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = stored(per_block.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))),
                       "piece-counts")
    # at most `length` rows, whatever the size of the corpus
    counts = {r["length"]: r["n"] for r in per_block.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(
        plan_packing(counts, length),
        "length long, first long, times long, first_sequence long, offset long")
    place = F.col("before") + F.col("rank") - F.col("first")
    return (pieces.join(per_block.drop("n"), ["length", "block"])
            .join(F.broadcast(places), "length")  # a few rows per length
            .where((place >= 0) & (place < F.col("times")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + place).alias("sequence_id"), "offset"))
