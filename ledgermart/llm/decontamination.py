"""Benchmark passages in a corpus, found by greedy string tiling.

Rolling hashes of short word runs (Karp-Rabin) link places in a text to places in
benchmark items. Runs of links on one diagonal are matches. The longest match is
marked first, in the text and in the item, then the next longest among the words
still free, and so on. The share of an item's words that ends up marked tells how
much of it the text holds, in whatever order its parts stand there.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.tasks import map_texts, stored
from ledgermart.llm.words import LOWER, NOT_ALPHANUMERIC, find_words, text_buffer, window_hashes

SEED_WORDS = 4
MIN_COVERAGE = 0.6
BLOCK_WORDS = 2_000_000  # benchmark words sent to every task at a time


class Benchmark:
    """Word-run hashes of some items, sorted for lookup."""

    def __init__(self, items: list[tuple[int, np.ndarray]], seed_words: int) -> None:
        self.ids = [i for i, _ in items]
        self.sizes = np.array([len(w) for _, w in items], dtype=np.int64)
        runs = [window_hashes(w, min(seed_words, max(len(w), 1))) for _, w in items]
        self.short = {len(w) for _, w in items if 0 < len(w) < seed_words}
        hashes = np.concatenate(runs) if runs else np.zeros(0, np.uint64)
        item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        place = np.concatenate([np.arange(len(r)) for r in runs]) if runs else item
        order = np.lexsort((place, item, hashes))
        self.hashes, self.item, self.place = hashes[order], item[order], place[order]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[(hashes >> np.uint64(44)).astype(np.int64)] = True

    def links(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text place, item, item place) for every equal pair of runs."""
        at = np.flatnonzero(self.maybe[(runs >> np.uint64(44)).astype(np.int64)])
        low = np.searchsorted(self.hashes, runs[at], side="left")
        count = np.searchsorted(self.hashes, runs[at], side="right") - low
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        found = np.repeat(low, count) + within
        return np.repeat(at, count), self.item[found], self.place[found]


def tile(text_at: np.ndarray, item_at: np.ndarray, size: int, run: int) -> tuple[int, int]:
    """Greedy string tiling from links between runs of `run` words: (words of the
    item covered, number of tiles). Ties go to the match that starts first."""
    order = np.lexsort((text_at, text_at - item_at))
    t, p = text_at[order], item_at[order]
    new = np.ones(len(t), dtype=bool)
    new[1:] = (np.diff(t) != 1) | (np.diff(p) != 1)
    first = np.flatnonzero(new)
    lengths = np.diff(np.append(first, len(t))) + run - 1
    waiting = [(-int(n), int(a), int(b)) for n, a, b in zip(lengths, t[first], p[first])]
    heapq.heapify(waiting)
    item_free = np.ones(size, dtype=bool)
    taken: set[int] = set()  # marked words of the text
    tiles = 0
    while waiting and item_free.any():
        n, a, b = heapq.heappop(waiting)
        n = -n
        free = item_free[b:b + n] & np.array([a + i not in taken for i in range(n)])
        if free.all():
            item_free[b:b + n] = False
            taken.update(range(a, a + n))
            tiles += 1
            continue
        edge = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
        for s, e in zip(edge[::2], edge[1::2]):  # what is left of it competes again
            if e - s >= run:
                heapq.heappush(waiting, (-int(e - s), a + int(s), b + int(s)))
    return size - int(item_free.sum()), tiles


def _hashed(benchmark: DataFrame) -> DataFrame:
    """item_id and words, the hashes of its words, of each distinct item with words."""
    def hash_items(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_buffer(part.column("text"))
        words = find_words(LOWER[data], offsets, NOT_ALPHANUMERIC)
        return pa.RecordBatch.from_arrays(
            [part.column("item_id"),
             pa.array([x.tobytes() for x in np.split(words.hashes, words.first[1:-1])], pa.binary())],
            ["item_id", "words"])

    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.col("text").isNotNull()).distinct()
    return map_texts(items, hash_items, "item_id long, words binary").where(F.length("words") > 0)


def _blocks(items: DataFrame, block_words: int):
    """Items as word hashes, in blocks of bounded size; only one is in memory at a time."""
    block, words = [], 0
    for item, hashes in items.toLocalIterator():
        many = len(hashes) // 8
        if block and words + many > block_words:
            yield block
            block, words = [], 0
        block.append((item, np.frombuffer(bytes(hashes), np.uint64)))
        words += many
    yield block


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE,
                            seed_words: int = SEED_WORDS,
                            block_words: int = BLOCK_WORDS) -> DataFrame:
    """Rows of docs that hold at least min_coverage of a benchmark item's words in
    tiles of seed_words or more: doc_id, item_id, covered_words, n_tiles, coverage.

    Words are compared without case and punctuation. Every whole text is compared
    with every item; the benchmark is hashed in tasks and goes to all of them in blocks of
    block_words, with one pass over docs for each, whose result is stored before the next
    begins. So neither the benchmark's size nor the number of blocks adds to what the
    driver holds. Items shorter than
    seed_words match only as a whole. Null or empty texts and items match nothing;
    repeated docs each get their rows, repeated items count once."""
    items = stored(_hashed(benchmark), "benchmark-words")
    out = None
    for block in _blocks(items, block_words):
        sent = docs.sparkSession.sparkContext.broadcast(Benchmark(block, seed_words))
        found = stored(_pass(docs, sent, min_coverage, seed_words), "benchmark-passages", sent)
        out = found if out is None else out.unionByName(found)
    return out


def _pass(docs: DataFrame, sent: Broadcast, min_coverage: float, seed_words: int) -> DataFrame:
    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        items = sent.value
        data, offsets = text_buffer(batch.column("text"))
        words = find_words(LOWER[data], offsets, NOT_ALPHANUMERIC)
        rows = []
        for run in sorted({seed_words, *items.short}):
            at, item, place = items.links(window_hashes(words.hashes, run))
            text = np.searchsorted(words.first, at, side="right") - 1
            fits = (at + run <= words.first[text + 1]) & (np.minimum(items.sizes[item], seed_words) == run)
            at, item, place, text = at[fits], item[fits], place[fits], text[fits]
            order = np.lexsort((item, text))
            pair = text[order] * len(items.ids) + item[order]
            for group in np.split(order, np.flatnonzero(np.diff(pair)) + 1) if len(order) else []:
                size = int(items.sizes[item[group[0]]])
                distinct = np.zeros(size + 1, dtype=np.int32)  # words any link reaches
                np.add.at(distinct, place[group], 1)
                np.add.at(distinct, np.minimum(place[group] + run, size), -1)
                if np.count_nonzero(np.cumsum(distinct[:-1])) < min_coverage * size:
                    continue
                covered, tiles = tile(at[group], place[group], size, run)
                if covered >= min_coverage * size:
                    rows.append((int(text[group[0]]), items.ids[item[group[0]]], covered, tiles,
                                 covered / size))
        ids = batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))
        rest = [pa.array([r[k] for r in rows], kind) for k, kind in
                ((1, pa.int64()), (2, pa.int64()), (3, pa.int64()), (4, pa.float64()))]
        return pa.RecordBatch.from_arrays(
            [ids, *rest], ["doc_id", "item_id", "covered_words", "n_tiles", "coverage"])

    return map_texts(docs.select("doc_id", "text"), compare, "doc_id long, item_id long, "
                     "covered_words long, n_tiles long, coverage double")
