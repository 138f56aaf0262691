"""Near duplicates by fast similarity sketching.

A sketch has a fixed number of coordinates. In the first rounds, every n-gram of a
document is hashed into one bin a round, and a bin keeps the smallest value of the first
round that reached it. As many rounds again give one bin each all n-grams, so every
coordinate is filled, by ever so few n-grams. Large sets fill all bins in the first few
rounds, so most n-grams are hashed a few times only, not once a coordinate. Two sketches
agree in a coordinate about as often as the sets are similar, with deviations no larger
than those of independent coordinates.

Documents whose sketches agree in a whole band of coordinates are candidates. With BANDS
bands of ROWS, a pair that is similar enough to be linked at 80 % escapes all of them
about once in 200,000 cases, at 85 % once in 50 million. Links are confirmed on full sets.
Small groups form pairs, large ones are compared with one member first, as `ngram_links`
describes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.ngram_links import linked_groups, ngram_profiles, ngram_sets, set_names, still_possible
from ledgermart.llm.tasks import map_texts, stored
from ledgermart.llm.words import combine, mix

BANDS, ROWS = 24, 4
COORDINATES = BANDS * ROWS
GROUP = 32  # distinct sets in a band that are all paired


def sketches(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A line of COORDINATES values for each set of n-gram hashes; sets without n-grams
    have no meaning. A value is the round that filled it, then the smallest hash."""
    sizes = np.diff(first)
    out = np.full((len(sizes), COORDINATES), np.iinfo(np.uint64).max, np.uint64)
    flat = out.ravel()
    owner = np.repeat(np.arange(len(sizes)), sizes)
    open_sets = sizes > 0
    seeds = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))
    for turn in range(2 * COORDINATES):
        if not open_sets.any():
            break
        if turn:
            hashes, owner = hashes[open_sets[owner]], owner[open_sets[owner]]
        value = mix(hashes + seeds[turn])
        if turn < COORDINATES:
            place = ((value & np.uint64(0xFFFFFFFF)) * np.uint64(COORDINATES) >> np.uint64(32)).astype(np.int64)
        else:
            place = np.full(len(value), turn - COORDINATES)
        np.minimum.at(flat, owner * COORDINATES + place,
                      (np.uint64(turn) << np.uint64(56)) | (value >> np.uint64(8)))
        open_sets = (out == np.iinfo(np.uint64).max).any(axis=1) & (sizes > 0)
    return out


def _bands(docs: DataFrame, n: int) -> DataFrame:
    """band and doc: for each distinct set with n-grams, a hash of every band."""
    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        hashes, first = ngram_sets(part.column("text"), n)
        names = set_names(hashes, first)
        some = np.flatnonzero(np.diff(first))
        values = sketches(hashes, first)[some].reshape(len(some), BANDS, ROWS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
        for row in range(ROWS):
            keys = combine(keys, values[:, :, row])
        return pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(names[some], BANDS))], ["band", "doc"])

    return map_texts(docs, run, "band long, doc long").distinct()


def _pairs(groups: DataFrame) -> DataFrame:
    """Pairs (a, b) within the lists `members` of at most GROUP names."""
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            flat = members.flatten().to_numpy()
            edges = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy())])
            sizes = np.diff(edges)
            for many in np.unique(sizes):
                i, j = np.triu_indices(many, 1)
                heads = edges[:-1][sizes == many]
                for some in np.array_split(heads, len(heads) * len(i) // 200_000 + 1):
                    a, b = flat[some[:, None] + i].ravel(), flat[some[:, None] + j].ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return groups.mapInArrow(pair, "a long, b long").distinct()


def _crowds(bands: DataFrame, groups: DataFrame) -> DataFrame:
    """Each member a of the groups with the pivot b of its group. The pivot is the member with
    most company over all bands, which tends to be the same one, close to all others."""
    members = stored(bands.join(groups, "band"), "sketch-crowd-members")
    company = members.groupBy("doc").agg(F.sum("many").alias("company"))
    pivots = members.join(company, "doc").groupBy("band").agg(F.max(F.struct("company", "doc")).alias("pivot"))
    return (members.join(pivots, "band").where(F.col("doc") != F.col("pivot.doc"))
            .select(F.col("doc").alias("a"), F.col("pivot.doc").alias("b")).distinct())


def sketch_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles (size of the n-gram set), component_id and kept for every row of
    docs (doc_id, text). Component: the smallest id that links lead to, its own included;
    `kept` is true for that document.

    Two documents are linked if their sets' intersection is at least `percent` of their
    union; percent should be 80 or more. Words are separated by blanks, with A-Z lower-cased.
    A text of fewer than n words has its whole word sequence as its only n-gram. A null text,
    or one without words, has an empty set, no links, and is kept. Repeated rows each get a
    row. A row without an id counts for links, but names no component unless all its members
    lack one."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = stored(ngram_profiles(docs, n), "sketch-profiles")
    bands = stored(_bands(docs, n), "sketch-bands")
    groups = stored(bands.groupBy("band").agg(F.count(F.lit(1)).alias("many")).where("many > 1"), "sketch-groups")
    members = (bands.join(groups.where(F.col("many") <= GROUP).select("band"), "band")
               .groupBy("band").agg(F.collect_list("doc").alias("members")))
    pairs = stored(still_possible(_pairs(members.select("members")), profiles, percent), "sketch-pairs")
    crowd = stored(_crowds(bands, groups.where(F.col("many") > GROUP)), "sketch-crowds")
    found = linked_groups(docs, profiles, pairs, crowd, n, percent)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
