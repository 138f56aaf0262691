"""Groups of spelling variants: rare words that are one edit away from a common one.

Comparing each word with every other is out of the question, and so is a join on short
grams, since thousands of words share each of those. So grams have variable length. The
dictionary holds the beginnings and ends of words, with how many words have each; those
that no second word has are pruned.

A word is cut into two grams that cover it. One edit affects only one of them, so a near
word has the other: it stands in the list of words that begin with the first gram, or of
those that end with the second. Only these two lists need merging, and of the cuts near
the middle a word takes the one with the shortest. What stands in them is compared first
by which letters occur an odd number of times, which an edit can change for two letters
at most, then in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.hash_maps import slot_counts
from ledgermart.llm.tasks import map_texts, stored
from ledgermart.llm.words import combine, mix, text_slices
from ledgermart.session import ship_package

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
SHORTEST = 7  # letters; grams of shorter words would be too common
COUNTED_WORDS = 200_000  # distinct words that a task holds before it passes them on
SLOT_BITS = 22
CUTS = 3  # places around the middle where a word may be cut


def count_words(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """word and n, its occurrences in the whole texts of docs (text), for words of at
    least `shortest` letters. Words are runs of Latin letters, with A-Z lower-cased."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()

        def packet() -> pa.RecordBatch:
            some = [w for w in words if len(w) >= shortest]
            rows = pa.RecordBatch.from_arrays(
                [pa.array(some, pa.string()), pa.array([words[w] for w in some], pa.int64())], ["word", "n"])
            words.clear()
            return rows

        for batch in batches:
            for part in text_slices(batch, "text"):
                for text in part.column("text").to_pylist():
                    # of bytes, lower() changes A-Z alone
                    words.update(LETTERS.findall((text or "").encode().lower().decode()))
                if len(words) > COUNTED_WORDS:
                    yield packet()
        yield packet()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, letters) of the words of each length; letters has a line per word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, codes[starts[rows, None] + np.arange(size)]


def _cuts(length: int) -> range:
    """How many letters the first gram of a word of this length may have."""
    return range(length // 2 - CUTS // 2, length // 2 - CUTS // 2 + CUTS)


def _grams(letters: np.ndarray) -> np.ndarray:
    """Hashes of the words' first 0, 1, 2 ... letters."""
    out = [np.zeros(len(letters), np.uint64)]
    for column in letters.T:
        out.append(combine(out[-1], column + np.uint64(1)))
    return np.stack(out)


def _lists(letters: np.ndarray, asking: int) -> np.ndarray:
    """Names of the lists of words of `asking` letters and their near words, that these
    words belong in: for each cut, that of the first gram and that of the second."""
    heads, tails = _grams(letters), _grams(letters[:, ::-1])
    return np.stack([combine(mix(grams[size]), np.full(1, 4096 * asking + 2 * size + side, np.uint64))
                     for cut in _cuts(asking)
                     for side, (grams, size) in enumerate(((heads, cut), (tails, asking - cut)))])


def _odd_letters(letters: np.ndarray) -> np.ndarray:
    """Bits of letters that occur an odd number of times."""
    return np.bitwise_xor.reduce(np.uint64(1) << (letters & np.uint64(63)), axis=1).view(np.int64)


def near_words(words: DataFrame) -> DataFrame:
    """a and b: all pairs of distinct words of `words` (word) that differ by exactly one
    inserted, deleted or replaced letter, each pair once, the longer word or the one later
    in order first. Words of fewer than SHORTEST letters are not looked at."""
    words = words.where(F.length("word") >= SHORTEST).select("word").distinct()
    context = words.sparkSession.sparkContext

    def listed(part: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(rows, lists, odd letters): words are near to ones as long or a letter longer."""
        return [(rows, lists, _odd_letters(letters))
                for rows, letters in _by_length(part.column("word").to_pylist())
                for asking in (letters.shape[1], letters.shape[1] + 1) for lists in _lists(letters, asking)]

    def sizes_of(part: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([lists for _, lists, _ in listed(part)])

    sizes = context.broadcast(slot_counts(words, sizes_of, SLOT_BITS, text="word").astype(np.uint32))

    def size(lists: np.ndarray) -> np.ndarray:
        return sizes.value[(lists >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]

    def ask(part: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(rows, lists, odd letters): the two lists of the best cut."""
        out = []
        for rows, letters in _by_length(part.column("word").to_pylist()):
            lists = _lists(letters, letters.shape[1])
            cost = size(lists).reshape(CUTS, 2, -1).sum(axis=1)
            best = 2 * cost.argmin(axis=0)
            out += [(rows, lists[best + side, np.arange(len(rows))], _odd_letters(letters)) for side in (0, 1)]
        return out

    def rows_of(find: Callable[[pa.RecordBatch], list[tuple[np.ndarray, ...]]], name: str) -> DataFrame:
        def run(part: pa.RecordBatch) -> pa.RecordBatch:
            rows, lists, odd = (np.concatenate(x) for x in zip(*find(part)))
            shared = size(lists) > 1
            return pa.RecordBatch.from_arrays(
                [pa.array(lists[shared].view(np.int64)), part.column("word").take(pa.array(rows[shared])),
                 pa.array(odd[shared])], ["list", "word", "odd"])

        return map_texts(words, run, "list long, word string, odd long", text="word").toDF("list", name, f"{name}_odd")

    later = (F.length("b") < F.length("a")) | (F.col("b") < F.col("a"))
    few = F.bit_count(F.col("a_odd").bitwiseXOR(F.col("b_odd"))) <= 2
    return stored(rows_of(ask, "a").join(rows_of(listed, "b"), "list")
                  .where(few & later & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct(),
                  "near-words", sizes)


def group_spellings(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """For every word of counts (word, n): form, its near word with the largest n (of
    equal ones, the first in code-point order) if that n is at least `ratio` times the
    word's; root, where forms lead from the word, itself if it has none; n; n_near, how
    many words are near; and form_n, the form's n.

    Near words differ by one letter inserted, deleted or replaced. Words without text are
    left out; of repeated ones, occurrences add up. An empty table gives an empty one."""
    counts = stored(counts.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    near = near_words(counts)
    both = near.union(near.select("b", "a")).toDF("word", "near")
    best = (both.join(counts.toDF("near", "near_n"), "near").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best")))
    common = F.col("best.col1") <= -ratio * F.col("n")
    forms = stored(counts.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.col1")).alias("form_n")), "word-forms")
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """word, root for words that have a form. Each step doubles how far a word looks; n
    grows tenfold along the way, so there are few."""
    ahead = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = stored(ahead, "word-roots")
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ahead.join(further, "root", "left_semi").isEmpty():
            return ahead
        ahead = ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
