"""Ranked search: the documents that match each query best, for many queries at once.

A document's impact vector holds, for each query term in it, how much the term's number
of occurrences counts in a text of that length; a query's vector holds its terms'
weights. The score is their product. Documents are looked at in buckets of falling
vector length. By the Cauchy-Schwarz inequality a product is at most the product of both
lengths, so a query skips a bucket, and all after it, once that can't beat what it has.
Inside a bucket, a query first adds up the coordinates of its heaviest terms, and drops
a document if the lengths of what remains of both vectors can't make up for the rest.
What survives is scored in whole numbers, which alone decide the ranks.

Tasks start from the scores that the longest vectors of the whole corpus reach, and each
returns its best documents only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.llm.tasks import map_texts, stored
from ledgermart.llm.words import LOWER, NOT_ALPHANUMERIC, find_words, text_buffer

BLOCK_TERMS = 2_000_000  # query terms handled in one pass over the documents
BUCKET = 1024  # documents
BATCH = 32_768  # documents whose vectors are ordered by length together
FIRST = 4096  # documents with the longest vectors, which set the first thresholds
ONE = 1_000_000_000
NO_ID = (1 << 63) - 1  # stands for a missing id, so that it comes last


@dataclass
class _Queries:
    """Some queries: their ids, and each one's distinct terms as places in `terms`."""

    ids: list
    terms: np.ndarray  # hashes, ascending
    members: list[np.ndarray]


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and where each text's begin."""
    data, offsets = text_buffer(texts)
    words = find_words(LOWER[data], offsets, NOT_ALPHANUMERIC)
    return words.hashes, words.first


def _query_blocks(items: DataFrame) -> Iterator[_Queries]:
    """The queries (item_id, text), in blocks of at most about BLOCK_TERMS terms."""
    def split(part: pa.RecordBatch) -> pa.RecordBatch:
        hashes, first = _terms(part.column("text"))
        sets = [np.unique(x).tobytes() for x in np.split(hashes, first[1:-1])]
        return pa.RecordBatch.from_arrays([part.column("item_id"), pa.array(sets, pa.binary())],
                                          ["item_id", "terms"])

    rows = map_texts(items.select(F.col("item_id").cast("long"), "text"), split, "item_id long, terms binary")
    ids, sets, size = [], [], 0

    def block() -> _Queries:
        terms = np.unique(np.concatenate(sets))
        return _Queries(list(ids), terms, [np.searchsorted(terms, x) for x in sets])

    for row in stored(rows.where("length(terms) > 0"), "query-terms").toLocalIterator():
        ids.append(row["item_id"])
        sets.append(np.frombuffer(row["terms"], np.uint64))
        size += len(sets[-1])
        if size >= BLOCK_TERMS:
            yield block()
            ids, sets, size = [], [], 0
    if ids:
        yield block()


def _vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """doc_id, n (all terms), and the query terms of each document that has any term: their
    places in `terms` and their occurrences."""
    wanted = docs.sparkSession.sparkContext.broadcast(terms)

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        hashes, first = _terms(part.column("text"))
        known = wanted.value
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = np.flatnonzero(known[at] == hashes)
        owner = np.searchsorted(first, hit, side="right") - 1
        found, times = np.unique((owner << 32) + at[hit], return_counts=True)
        edges = np.searchsorted(found >> 32, np.arange(1, len(part)))
        places = np.split((found & 0xFFFFFFFF).astype("<u4"), edges)
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(np.diff(first)),
             pa.array([x.tobytes() for x in places], pa.binary()),
             pa.array([x.astype("<u4").tobytes() for x in np.split(times, edges)], pa.binary())],
            ["doc_id", "n", "places", "times"])

    return stored(map_texts(docs, count, "doc_id long, n long, places binary, times binary").where("n > 0"), "impact-vectors", wanted)


def _document_counts(vectors: DataFrame, terms: int) -> np.ndarray:
    """How many documents have each query term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            places = np.frombuffer(b"".join(batch.column("places").to_pylist()), "<u4")
            total += np.bincount(places, minlength=terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "df"])

    out = np.zeros(terms, np.int64)
    found = vectors.select("places").mapInArrow(count, "place long, df long").groupBy("place").agg(F.sum("df"))
    rows = found.toArrow()  # at most a row for each term of the block
    out[rows[0].to_numpy()] = rows[1].to_numpy()
    return out


@dataclass
class _Searcher:
    """Finds the best documents of each query in batches of vectors."""

    queries: _Queries
    weights: np.ndarray
    documents: int
    all_terms: int
    keep: int

    def lengths(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(document, place, impact) of every coordinate, and each vector's length."""
        places = np.frombuffer(b"".join(batch.column("places").to_pylist()), "<u4").astype(np.int64)
        times = np.frombuffer(b"".join(batch.column("times").to_pylist()), "<u4").astype(np.int64)
        sizes = np.array([len(x) // 4 for x in batch.column("places").to_pylist()], np.int64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        n = batch.column("n").to_numpy()
        # n * documents can pass 64 bits only beyond 10**17 terms
        norm = 100 - 50 + (50 * n * self.documents) // self.all_terms
        impact = ONE * times // (1000 * times + 20 * norm[owner])
        return owner, places, impact, np.sqrt(np.bincount(owner, impact.astype(float) ** 2, len(sizes)))

    def search(self, batch: pa.RecordBatch, best: list[tuple[np.ndarray, np.ndarray]],
               least: np.ndarray) -> None:
        """Merge the batch's documents into `best`, each query's (scores, ids). `least` holds
        a score that the last of each query's results has at any rate."""
        owner, places, impact, length = self.lengths(batch)
        rank = np.empty(len(length), np.int64)
        order = np.argsort(-length, kind="stable")
        rank[order] = np.arange(len(order))
        ids = np.array(batch.column("doc_id").to_pylist(), dtype=object)
        ids = np.array([NO_ID if i is None else i for i in ids], np.int64)[order]
        length = length[order]
        by_bucket = np.lexsort((rank[owner], places, rank[owner] // BUCKET))
        bucket, places, impact, document = (x[by_bucket] for x in (rank[owner] // BUCKET, places, impact, rank[owner]))
        edges = np.searchsorted(bucket, np.arange(-(-len(length) // BUCKET) + 1))
        for at, (start, stop) in enumerate(zip(edges, edges[1:])):
            head = at * BUCKET
            size = min(BUCKET, len(length) - head)
            terms = places[start:stop]
            for q, members in enumerate(self.queries.members):
                weights = self.weights[members].astype(float)
                if np.sqrt((weights ** 2).sum()) * length[head] < least[q]:
                    continue  # nor can anything in later buckets
                self._search_bucket(q, members, terms, impact[start:stop], document[start:stop] - head,
                                    length[head:head + size], ids[head:head + size], best, least)

    def _search_bucket(self, q: int, members: np.ndarray, terms: np.ndarray, impact: np.ndarray,
                       document: np.ndarray, length: np.ndarray, ids: np.ndarray,
                       best: list[tuple[np.ndarray, np.ndarray]], least: np.ndarray) -> None:
        members = members[np.argsort(-self.weights[members], kind="stable")]
        weights = self.weights[members]
        left = np.sqrt(np.append(np.cumsum((weights.astype(float) ** 2)[::-1])[::-1], 0))
        starts, stops = np.searchsorted(terms, members), np.searchsorted(terms, members, side="right")
        scores, squares = np.zeros(len(length), np.int64), np.zeros(len(length))
        alive = None
        for i, (a, b) in enumerate(zip(starts, stops)):
            if alive is None and i and i % 4 == 0 and least[q] > 0:
                # what the rest of both vectors can add at most
                bound = scores + left[i] * np.sqrt(np.maximum(length ** 2 * (1 + 1e-9) - squares, 0))
                possible = np.flatnonzero(bound * (1 + 1e-9) >= least[q])
                if not len(possible):
                    return
                if len(possible) < len(length) // 4:
                    alive = np.zeros(len(length), bool)
                    alive[possible] = True
            if a < b:
                at, x = document[a:b], impact[a:b]
                if alive is not None:
                    at, x = at[alive[at]], x[alive[at]]
                scores[at] += weights[i] * x  # a document has a term once
                squares[at] += x.astype(float) ** 2
        found = np.flatnonzero((scores >= max(least[q], 1)) & (True if alive is None else alive))
        if len(found):
            scores = np.concatenate([best[q][0], scores[found]])
            ids = np.concatenate([best[q][1], ids[found]])
            top = np.lexsort((ids, -scores))[:self.keep]
            best[q] = scores[top], ids[top]
            if len(top) == self.keep:
                least[q] = max(least[q], scores[top[-1]])

    def run(self, batches: Iterator[pa.RecordBatch], least: np.ndarray) -> pa.RecordBatch:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(self.queries.ids)
        least = least.astype(np.int64).copy()
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                self.search(batch.slice(at, BATCH), best, least)
        sizes = [len(x[0]) for x in best]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), sizes)),
             *(pa.array(np.concatenate([x[k] for x in best])) for k in (1, 0))], ["query", "doc_id", "score"])


def _search_block(docs: DataFrame, queries: _Queries, keep: int) -> DataFrame:
    """item_id, rank, doc_id and score of each query's best documents."""
    spark = docs.sparkSession
    vectors = _vectors(docs, queries.terms)
    documents, all_terms = vectors.agg(F.count(F.lit(1)), F.sum("n")).first()
    df = _document_counts(vectors, len(queries.terms))
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
    searcher = spark.sparkContext.broadcast(_Searcher(queries, weights, documents, all_terms or 1, keep))
    schema = "query long, doc_id long, score long"

    def search(rows: DataFrame, least: np.ndarray) -> DataFrame:
        return rows.mapInArrow(lambda batches: iter([searcher.value.run(batches, least)]), schema)

    # many distinct query terms make a long vector
    longest = vectors.orderBy(F.length("places").desc(), "doc_id").limit(FIRST)
    least = np.zeros(len(queries.ids), np.int64)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc_id")))
    for row in (search(longest, least).withColumn("place", place).where(F.col("place") == keep)
                .select("query", "score").toLocalIterator()):
        least[row["query"]] = row["score"]
    items = spark.createDataFrame(list(enumerate(queries.ids)), "query long, item_id long")
    return stored(
        search(vectors, least).withColumn("rank", place).where(F.col("rank") <= keep)
        .join(F.broadcast(items), "query")
        .select("item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"),
        "search-results", searcher)


def search_documents(docs: DataFrame, items: DataFrame, keep: int = 50) -> DataFrame:
    """For each of `items` (item_id, text), its `keep` best documents of docs (doc_id, text)
    with a score above 0: item_id, rank from 1, doc_id and score, a whole number.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII,
    with A-Z lower-cased. Rare terms weigh more, repeats in a document count less and
    less, and less in long documents. Equal scores rank by ascending id; a document
    without an id comes last and has a null id. Repeated rows each count, of items too.
    Items or documents without terms match nothing."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = [_search_block(docs, queries, keep) for queries in _query_blocks(items)]
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found, empty)
