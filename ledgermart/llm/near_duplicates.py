"""Near duplicates: documents whose sets of word n-grams have a high Jaccard
similarity.

With its n-grams in one order for all documents, rarest first, a document can only
be similar enough to another if both share an n-gram among their first few (prefix
filter). Documents that do, meet there, and a pair goes on to be verified, once, only
if the sizes (length filter), the places of the shared n-gram (positional filter) and
how both sets spread over parts of the hash space (suffix filter) allow it.

When more than GROUP documents meet, they are a crowd: each is compared with one of them
only, as `ngram_links` describes. The order of n-grams comes from a table of counts of fixed
size over all documents; it need not be exact, only the same everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.llm.hash_maps import hash_map, noted, slot_counts
from ledgermart.llm.ngram_links import linked_groups, ngram_profiles, ngram_sets, set_names, sort_each, still_possible
from ledgermart.llm.tasks import map_texts, stored
from ledgermart.session import ship_package

SLOT_BITS = 19
MEETING_BITS = range(27, 30)  # 16 to 64 MB
GROUP = 64
PARTS = 16


def _prefixes(texts: pa.Array, n: int, percent: int, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, n-gram, its place in the order) of each text's prefix, and all sets."""
    hashes, first = ngram_sets(texts, n)
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    slot = hashes >> np.uint64(65 - len(counts).bit_length())
    often = np.minimum(counts[slot.astype(np.int64)], 0xFFFFFFFF).astype(np.uint64)
    # hashes ascend within a text, so their positions stand for them
    order = (often << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    sort_each(order, first)
    order = (order & np.uint64(0xFFFFFFFF)).astype(np.int64)
    place = np.arange(len(hashes)) - first[:-1][owner]
    length = sizes + (-percent * sizes // 100) + 1  # size - ceil(percent of size) + 1
    chosen = place < length[owner]
    return owner[chosen], hashes[order][chosen], place[chosen], hashes, first


def _spread(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many of each text's n-grams fall in each of PARTS parts of the hash space;
    65535 stands for that many or more."""
    texts = len(first) - 1
    part = (hashes & np.uint64(PARTS - 1)).astype(np.int64)
    owner = np.repeat(np.arange(texts), np.diff(first))
    counts = np.bincount(owner * PARTS + part, minlength=texts * PARTS).reshape(texts, PARTS)
    return np.minimum(counts, 65535).astype("<u2")


def _meeting_bits(ngrams: int, percent: int) -> int:
    """Size of the map of shared prefix n-grams. It follows their number, since a crowded map
    lets through n-grams that only one document has."""
    prefixes = ngrams * (100 - percent) // 100
    return min(max((4 * prefixes).bit_length(), MEETING_BITS[0]), MEETING_BITS[-1])


def _meetings(docs: DataFrame, n: int, percent: int, ngrams: int) -> DataFrame:
    """Prefix n-grams that more than one document has: token, doc, size, place, parts, how
    many documents, and one of them as pivot. `ngrams` is the size of all sets together."""
    context = docs.sparkSession.sparkContext
    counts = context.broadcast(slot_counts(
        docs, lambda part: ngram_sets(part.column("text"), n)[0], SLOT_BITS))
    shared = context.broadcast(hash_map(
        docs.select("text"), lambda part: _prefixes(part.column("text"), n, percent, counts.value)[1],
        map_bits=_meeting_bits(ngrams, percent)))

    def enter(part: pa.RecordBatch) -> pa.RecordBatch:
        text, tokens, place, hashes, first = _prefixes(part.column("text"), n, percent, counts.value)
        names = set_names(hashes, first)
        once = np.zeros(len(names), dtype=bool)  # equal sets enter once
        once[np.unique(names, return_index=True)[1]] = True
        chosen = noted(shared.value, tokens) & once[text]
        text, tokens, place = text[chosen], tokens[chosen], place[chosen]
        parts = [x.tobytes() for x in _spread(hashes, first)]
        return pa.RecordBatch.from_arrays(
            [pa.array(tokens.view(np.int64)), pa.array(names[text]),
             pa.array(np.diff(first)[text]), pa.array(place),
             pa.array(parts, pa.binary()).take(pa.array(text))],
            ["token", "doc", "size", "place", "parts"])

    rows = map_texts(docs, enter, "token long, doc long, size long, place long, parts binary")
    # one shuffle for this and for all that happens per token
    rows = rows.repartition("token").dropDuplicates(["token", "doc"])
    same = Window.partitionBy("token")
    return stored(rows.withColumn("many", F.count(F.lit(1)).over(same))
                  .withColumn("pivot", F.min(F.struct("place", "size", "doc")).over(same)["doc"])
                  .where("many > 1"), "ngram-meetings", counts, shared)


def _pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) within small groups that pass the length, positional and suffix
    filters. `members` holds doc, size, place and parts of each."""
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            sizes, flat = pc.list_value_length(members).to_numpy(zero_copy_only=False), members.flatten()
            start = np.cumsum(sizes) - sizes
            doc, size, place = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            parts = np.frombuffer(b"".join(flat.field(3).to_pylist()), "<u2").reshape(-1, PARTS)
            for many in np.unique(sizes):
                i, j = np.triu_indices(many, 1)
                heads = start[sizes == many]
                for at in range(0, len(heads), max(1, 200_000 // max(len(i), 1))):
                    some = heads[at:at + max(1, 200_000 // max(len(i), 1)), None]
                    a, b = (some + i).ravel(), (some + j).ravel()
                    need = -(-percent * (size[a] + size[b]) // (100 + percent))  # least intersection
                    rest = np.minimum(size[a] - place[a], size[b] - place[b])
                    ok = (rest >= need) & (doc[a] != doc[b])
                    a, b, need = a[ok], b[ok], need[ok]
                    least = np.minimum(parts[a], parts[b])
                    ok = (least.sum(axis=1, dtype=np.int64) >= need) | (least == 65535).any(axis=1)
                    a, b = doc[a[ok]], doc[b[ok]]
                    if len(a):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return groups.mapInArrow(pair, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles (size of the n-gram set) and component_id for every row of docs
    (doc_id, text): the smallest id that links lead to, its own included.

    Two documents are linked if their sets' intersection is at least `percent` of their
    union. Words are separated by blanks, with A-Z lower-cased. A null text, or one
    without words, has an empty set and no links. Repeated rows each get a row. A row
    without an id counts for links, but names no component unless all its members
    lack one."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = stored(ngram_profiles(docs, n), "ngram-profiles")

    ngrams = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    meetings = _meetings(docs, n, percent, ngrams)
    members = meetings.where(F.col("many") <= GROUP).groupBy("token").agg(
        F.collect_list(F.struct("doc", "size", "place", "parts")).alias("members"))
    pairs = stored(_pairs(members.select("members"), percent), "ngram-meeting-pairs")
    pairs = stored(still_possible(pairs, profiles, percent), "ngram-pairs")
    crowd = stored(meetings.where((F.col("many") > GROUP) & (F.col("doc") != F.col("pivot")))
                   .select(F.col("doc").alias("a"), F.col("pivot").alias("b")).distinct(), "ngram-crowds")
    return linked_groups(docs, profiles, pairs, crowd, n, percent)
