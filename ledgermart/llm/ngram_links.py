"""Word n-gram sets of documents, and groups of documents whose sets are similar.

Ways to find candidates differ, what follows does not. Candidates are pairs, which are
verified on full sets, and crowds. In a crowd of near copies all pairs would be far too
many, so each member is compared with one of them, the pivot. Two documents that are both
similar to the pivot belong together already. Of any other similar pair, both members
differ from the pivot in some same n-gram, so those differences, of which near copies have
few in common, serve to find such pairs.

Documents with equal sets count as one, named by a hash of the set, until the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.hash_maps import hash_map, noted, slot_counts
from ledgermart.llm.tasks import map_texts, stored
from ledgermart.llm.words import BLANKS, LOWER, combine, find_words, mix, text_buffer, window_hashes, windows_inside
from ledgermart.operators.graph import connected_components

DIFFERENCE_BITS = 20
NAME_BITS = 25
FINE_PART = 24  # n-grams per part when the spreads of two sets are compared


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, ascending, and where each text's begin. A
    text of fewer than n words has its whole word sequence as one n-gram, a text
    without words none."""
    data, offsets = text_buffer(texts)
    words = find_words(LOWER[data], offsets, BLANKS)
    at = windows_inside(words.first, n)
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    whole = [window_hashes(words.hashes[words.first[i]:words.first[i + 1]], sizes[i])[0] for i in short]
    counts = np.where(sizes < n, np.minimum(sizes, 1), sizes - n + 1)
    first = np.concatenate([[0], np.cumsum(counts)])
    hashes = np.empty(first[-1], np.uint64)
    from_short = np.repeat(sizes < n, counts)
    hashes[from_short] = np.array(whole, np.uint64)
    if len(at):
        hashes[~from_short] = window_hashes(words.hashes, n)[at]
    sort_each(hashes, first)
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][counts > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[first]


def sort_each(values: np.ndarray, first: np.ndarray) -> None:
    """Sort each text's values in place. Many short sorts take far less time than one
    of all values by text and value."""
    edges = first.tolist()
    for start, end in zip(edges, edges[1:]):
        values[start:end].sort()


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's values, modulo 2**64."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[first[1:]] - total[first[:-1]]


def set_names(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    return _sums(mix(hashes), first).view(np.int64)


def ngram_profiles(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles, the n-gram set's name, and how the set spreads over parts of
    the hash space of FINE_PART to 2 * FINE_PART n-grams on average."""
    def profile(part: pa.RecordBatch) -> pa.RecordBatch:
        hashes, first = ngram_sets(part.column("text"), n)
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(np.diff(first)), pa.array(set_names(hashes, first)),
             pa.array([_fine_spread(x) for x in np.split(hashes, first[1:-1])], pa.binary())],
            ["doc_id", "n_shingles", "name", "fine"])

    return map_texts(docs, profile, "doc_id long, n_shingles long, name long, fine binary")


def _fine_spread(ngrams: np.ndarray) -> bytes:
    bits = max(0, (len(ngrams) // FINE_PART).bit_length() - 1)
    part = (ngrams >> np.uint64(63 - bits)).astype(np.int64) >> 1
    return np.bincount(part, minlength=1 << bits).astype("<u4").tobytes()


def still_possible(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose fine spreads leave room for a large enough intersection."""
    fine = profiles.select("name", "n_shingles", "fine").dropDuplicates(["name"])
    for side in ("a", "b"):
        pairs = pairs.join(fine.toDF(side, f"{side}_size", f"{side}_fine"), side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for n, m, x, y in zip(*(batch.column(k).to_pylist() for k in ("a_size", "b_size", "a_fine", "b_fine"))):
                x, y = sorted((np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")), key=len)
                y = y.reshape(len(x), -1).sum(axis=1)  # the longer one has halved parts
                ok.append((100 + percent) * int(np.minimum(x, y).sum()) >= percent * (n + m))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    return pairs.select("a", "b", "a_size", "b_size", "a_fine", "b_fine").mapInArrow(compare, "a long, b long")


def _sets_of(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """doc, ngrams of the sets named in `wanted` (doc), and of a few more."""
    def names(part: pa.RecordBatch) -> np.ndarray:
        return mix(part.column("doc").to_numpy().view(np.uint64))

    some = docs.sparkSession.sparkContext.broadcast(hash_map(
        wanted, names, least=1, text=None, map_bits=NAME_BITS))

    def select(part: pa.RecordBatch) -> pa.RecordBatch:
        hashes, first = ngram_sets(part.column("text"), n)
        found = set_names(hashes, first)
        chosen = np.flatnonzero(noted(some.value, mix(found.view(np.uint64))) & (np.diff(first) > 0))
        return pa.RecordBatch.from_arrays(
            [pa.array(found[chosen]),
             pa.array([hashes[first[i]:first[i + 1]].tobytes() for i in chosen], pa.binary())],
            ["doc", "ngrams"])

    return stored(map_texts(docs, select, "doc long, ngrams binary").dropDuplicates(["doc"]), "ngram-sets", some)


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc").alias(side), F.col("ngrams").alias(f"{side}_set")), side)
    return pairs


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = [_similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                  for x, y in zip(batch.column("a_set"), batch.column("b_set"))]
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    return _with_sets(pairs, sets).select("a", "b", "a_set", "b_set").mapInArrow(verify, "a long, b long")


def _differences(crowd: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """For each (a, pivot b): a's set size, whether both are linked, and the n-grams that only
    one of both has, combined with the pivot's name."""
    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for b, x, y in zip(batch.column("b").to_numpy(), batch.column("a_set"), batch.column("b_set")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                apart = np.setxor1d(x, y, assume_unique=True)
                rows.append((len(x), _similar(x, y, percent),
                             combine(apart, np.full(1, b, np.int64).view(np.uint64)).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), *map(pa.array, zip(*rows))],
                ["doc", "pivot", "size", "linked", "apart"])

    return _with_sets(crowd, sets).select("a", "b", "a_set", "b_set").mapInArrow(
        differ, "doc long, pivot long, size long, linked boolean, apart binary")


def _pairs_beside_pivots(differences: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be similar though not both are similar to their pivot."""
    def hashes_of(part: pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(part.column("apart").to_pylist()), np.uint64)

    alone = differences.where("not linked")
    often = differences.sparkSession.sparkContext.broadcast(
        slot_counts(alone, hashes_of, DIFFERENCE_BITS, text="apart").astype(np.uint32))

    def first_ones(part: pa.RecordBatch) -> pa.RecordBatch:
        """A row for each of the rarest differences that a similar set must share one of."""
        out = []
        for doc, size, apart in zip(*(part.column(k).to_pylist() for k in ("doc", "size", "apart"))):
            apart = np.frombuffer(apart, np.uint64)
            known = often.value[(apart >> np.uint64(64 - DIFFERENCE_BITS)).astype(np.int64)]
            most = (100 - percent) * size // percent  # n-grams by which a similar set may differ
            order = np.lexsort((apart, known))[:most + 1]
            place = np.flatnonzero(known[order])  # what no unlinked document has, finds none
            out.append((apart[order[place]], np.full(len(place), doc), np.full(len(place), size), place,
                        np.full(len(place), len(apart))))
        token, *rest = (np.concatenate(x) for x in zip(*out))
        return pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), *(pa.array(x, pa.int64()) for x in rest)],
                                          ["token", "doc", "size", "place", "apart"])

    def rows_of(some: DataFrame, name: str) -> DataFrame:
        return map_texts(some.select("doc", "size", "apart"), first_ones,
                         "token long, doc long, size long, place long, apart long", text="apart").toDF(
            "token", name, f"{name}_size", f"{name}_place", f"{name}_apart")

    # sets of these sizes may differ by this many n-grams; more differences from the
    # pivot than that must be shared
    most = F.floor((100 - percent) * (F.col("a_size") + F.col("b_size")) / (100 + percent))
    shared = F.least(F.col("a_apart") - F.col("a_place"), F.col("b_apart") - F.col("b_place"))
    return stored(
        rows_of(alone, "a").join(rows_of(differences, "b"), "token")
        .where((F.col("a") != F.col("b")) & (2 * shared >= F.col("a_apart") + F.col("b_apart") - most)
               & (100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size")))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pivot-pairs", often)


def linked_groups(docs: DataFrame, profiles: DataFrame, pairs: DataFrame, crowd: DataFrame, n: int,
                  percent: int) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of docs, from its profiles: the
    smallest id that links lead to. Candidates are `pairs` (a, b) of set names, and for each
    member a of a crowd its pivot b."""
    both = pairs.union(crowd)
    sets = _sets_of(docs, both.select(F.col("a").alias("doc")).union(both.select("b")), n)
    differences = stored(_differences(crowd, sets, percent), "pivot-differences")
    beside = _pairs_beside_pivots(differences, percent).join(pairs, ["a", "b"], "left_anti")
    # components read the links several times
    links = stored(_verified(pairs, sets, percent).union(_verified(beside, sets, percent))
                   .union(differences.where("linked").select("doc", "pivot")), "ngram-links")
    components = connected_components(links, "a", "b").withColumnRenamed("vertex", "name")
    grouped = stored(profiles.join(components, "name", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "name").alias("component")), "ngram-components")
    smallest = grouped.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = grouped.where("n_shingles > 0").join(smallest, "component")
    return linked.select("doc_id", "n_shingles", "component_id").union(
        grouped.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))
