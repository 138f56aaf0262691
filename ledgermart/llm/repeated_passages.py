"""Removing passages that stand more than once in a corpus.

A passage is a run of `window` words. Two equal passages can start anywhere, so
comparing every run with every other seems to need a hash per word. A difference
cover saves most of that: it is a set of positions modulo a period such that any two
places share an offset, below the period, at which both stand on a cover position.
So equal passages share an equal, shorter run (an anchor) that starts on cover
positions in both, and only anchors need comparing at first.

1. Anchors of all texts are hashed and counted; a bit map of fixed size notes the
   hashes that occur more than once.
2. Around each noted anchor, the full windows that contain it are hashed and sent,
   with their places, to where equal windows meet.
3. Windows found in two places or more go back to their documents, which drop the
   words they cover.

The bit map only saves work. When a corpus fills it up, more windows are compared
in step 2, and the result stays the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.hash_maps import PACKET_HASHES, bucket_bits, hash_map, noted
from ledgermart.llm.tasks import stored
from ledgermart.llm.words import (
    BLANKS,
    combine,
    find_words,
    text_buffer,
    text_slices,
    window_hashes,
    windows_inside,
)
from ledgermart.session import ship_package

# Perfect difference covers: period and positions.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}


def choose_cover(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of two fifths of the window or more."""
    return max((p, c) for p, c in COVERS.items() if p == 1 or 5 * (window - p + 1) >= 2 * window)


class _Texts:
    """Words of a slice of texts and its anchors."""

    def __init__(self, part: pa.RecordBatch, window: int) -> None:
        period, cover = choose_cover(window)
        self.words = find_words(*text_buffer(part.column("text")), BLANKS)
        self.width = window - period + 1
        at = windows_inside(self.words.first, self.width)
        text = np.searchsorted(self.words.first, at, side="right") - 1
        on_cover = np.zeros(period, dtype=bool)
        on_cover[list(cover)] = True
        self.anchors = at[on_cover[(at - self.words.first[text]) % period]]
        self.hashes = window_hashes(self.words.hashes, self.width)[self.anchors]


def _repeated_places(docs: DataFrame, window: int) -> DataFrame:
    """(key, places): first words of windows that also start elsewhere."""
    bits = bucket_bits(docs)
    anchors_seen = docs.sparkSession.sparkContext.broadcast(
        hash_map(docs.select("text"), lambda part: _Texts(part, window).hashes))

    def candidates(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Hash, bucket, document key and place of each window with a noted anchor."""
        texts = _Texts(part, window)
        words = texts.words
        anchors = texts.anchors[noted(anchors_seen.value, texts.hashes)]
        near = np.zeros(len(words.hashes) + 1, dtype=np.int32)
        np.add.at(near, np.maximum(anchors - (window - texts.width), 0), 1)
        np.add.at(near, anchors + 1, -1)
        at = windows_inside(words.first, window)
        at = at[np.cumsum(near)[at] > 0]
        hashes = window_hashes(words.hashes, window)[at] if len(at) else np.zeros(0, np.uint64)
        # from other bits than the hash, so that a chance equality must hold in both
        bucket = combine(words.hashes[at], words.hashes[at + window - 1]) >> np.uint64(64 - bits)
        text = np.searchsorted(words.first, at, side="right") - 1
        keys = part.column("key").to_numpy(zero_copy_only=False)[text]
        return hashes, bucket.astype(np.int64), keys.astype(np.int64), (at - words.first[text]).astype(np.uint32)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        turn = 0

        def packet() -> pa.RecordBatch:
            """A row per bucket. A window repeated within the packet is sent on once;
            its places are known already and spread over all buckets."""
            nonlocal turn
            hashes, bucket, keys, places = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order = np.lexsort((hashes, bucket))
            hashes, bucket, keys, places = hashes[order], bucket[order], keys[order], places[order]
            same = (hashes[1:] == hashes[:-1]) & (bucket[1:] == bucket[:-1])
            again = np.append(False, same)
            known = again | np.append(same, False)
            turn += 1
            home = np.where(again, (keys + turn) & ((1 << bits) - 1), bucket)
            order = np.lexsort((places, keys, home))
            home, hashes, keys, places = home[order], hashes[order], keys[order], places[order]
            flags = (known.astype(np.uint8) + again)[order]  # 1: first of several, 2: a later one
            edges = np.searchsorted(home, np.arange((1 << bits) + 1))
            full = np.flatnonzero(np.diff(edges))
            cut = [slice(edges[b], edges[b + 1]) for b in full]
            return pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()),
                 pa.array([hashes[c][flags[c] < 2].tobytes() for c in cut], pa.binary()),
                 *(pa.array([x[c].tobytes() for c in cut], pa.binary()) for x in (flags, keys, places))],
                ["bucket", "hashes", "flags", "keys", "places"])

        for batch in batches:
            for part in text_slices(batch, "text"):
                found = candidates(part)
                if len(found[0]):
                    held.append(found)
                if sum(len(x[0]) for x in held) > PACKET_HASHES:
                    yield packet()
        if held:
            yield packet()

    def meet(group: pa.Table) -> pa.Table:
        def column(name: str, kind: type) -> np.ndarray:
            return np.concatenate([np.frombuffer(x.as_py(), kind) for x in group[name]])

        flags, keys, places = column("flags", np.uint8), column("keys", np.int64), column("places", np.uint32)
        hashes = column("hashes", np.uint64)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        repeated = np.zeros(len(hashes), dtype=bool)
        repeated[order] = np.append(False, same) | np.append(same, False)
        chosen = flags > 0
        chosen[flags < 2] |= repeated
        keys, places = keys[chosen], places[chosen]
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
        return pa.table({"key": pa.array(keys[first] if len(keys) else [], pa.int64()),
                         "places": pa.array([x.tobytes() for x in np.split(places, first[1:])]
                                            if len(keys) else [], pa.binary())})

    return stored(docs.select("key", "text")
                  .mapInArrow(send, "bucket int, hashes binary, flags binary, keys binary, places binary")
                  .groupBy("bucket").applyInArrow(meet, "key long, places binary"), "repeated-places", anchors_seen)


_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _without_words(text: bytes, kept: np.ndarray) -> bytes:
    """The text without its words where `kept` is false, and the blanks after each run of
    them. All else stays as it is, line breaks included."""
    starts = [m.start() for m in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(kept, prepend=True, append=True))  # where runs of cut words begin and end
    at, out = 0, []
    for begin, end in zip(edges[::2], edges[1::2]):
        out.append(text[at:starts[begin]])
        at = starts[end] if end < len(starts) else len(text)
    return b"".join([*out, text[at:]])


def remove_repeated_passages(docs: DataFrame, window: int = 35, keep: tuple[str, ...] = ("doc_id",),
                             layout: bool = False) -> DataFrame:
    """Every row of docs (doc_id, text) without the words of any run of `window`
    words that also starts elsewhere in docs, the same text included: the columns
    in `keep`, n_words, n_removed and kept_text, the other words joined by a blank. With
    `layout`, kept_text has them with the blanks and line breaks that stood between them.

    All places of a repeated passage go, the first one too. Words are separated by
    blanks, tabs and line breaks. A null or empty text has no words and gives an
    empty text; a text shorter than the window stays. Repeated rows count as separate
    documents, so their long texts go altogether."""
    ship_package(docs.sparkSession)
    columns = dict.fromkeys([*keep, "text"])
    rows = docs.select(*columns, F.xxhash64("doc_id", "text").alias("_key"))
    repeated = (_repeated_places(rows.select(F.col("_key").alias("key"), "text"), window)
                .groupBy(F.col("key").alias("_key")).agg(F.collect_list("places").alias("_places")))
    joined = rows.join(repeated, "_key", "left").select(*columns, "_places")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts, counts, removed = [], [], []
                for text, places in zip(part.column("text").to_pylist(), part.column("_places").to_pylist()):
                    whole = (text or "").encode()
                    words = whole.split()
                    gone, left = 0, None
                    counts.append(len(words))
                    if places:
                        starts = np.frombuffer(b"".join(places), np.uint32).astype(np.int64)
                        cover = np.zeros(len(words) + 1, dtype=np.int64)
                        np.add.at(cover, starts, 1)
                        np.add.at(cover, starts + window, -1)
                        kept = np.cumsum(cover[:-1]) == 0
                        gone = len(words) - int(kept.sum())
                        if layout:
                            left = _without_words(whole, kept)
                        words = [words[i] for i in np.flatnonzero(kept)]
                    removed.append(gone)
                    if left is None:
                        left = whole if layout else b" ".join(words)
                    texts.append(left.decode())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in keep), pa.array(counts, pa.int64()),
                     pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                    [*keep, "n_words", "n_removed", "kept_text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema)
    return joined.mapInArrow(cut, f"{schema}, n_words long, n_removed long, kept_text string")
