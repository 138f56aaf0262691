"""Sketched duplicates, spelling variants and ranked search, each against a plain version
of itself on small rows made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from ledgermart.llm import minhash_duplicates, ranked_search, spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, n long, word string, band long, score long"


def _frame(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, 7, "x", 1, 2) for i, t in zip(ids, texts)], SCHEMA).repartition(4)


def _made_texts(seed=3):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 100))) for _ in range(50)]
    base = [word() for _ in range(120)]
    for changes in range(120):  # a crowd of near copies, larger than what is paired outright
        copy = list(base)
        for _ in range(changes % 7):
            copy[rng.randrange(120)] = word()
        texts.append(" ".join(copy))
    return texts + [texts[0], texts[0].upper(), None, "", " \n", "One", "one", "a b c d", " ".join(base * 300)]


def _shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_sketched_duplicates_equal_brute_force(spark):
    texts = _made_texts()
    sets = [_shingles(t, 5) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for j, b in enumerate(sets):
        for i, a in enumerate(sets[:j]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    got = minhash_duplicates.sketch_duplicates(_frame(spark, texts), 5, 85).collect()
    assert sorted(tuple(r) for r in got) == [
        (i, len(s), find(i), find(i) == i) for i, s in enumerate(sets)]


def test_sketches_agree_as_often_as_sets_are_similar():
    import numpy as np

    rng = np.random.default_rng(1)
    for size in (3, 40, 5000):  # fewer n-grams than coordinates, and many more
        agree = []
        for _ in range(60):
            both, a, b = (rng.integers(0, 1 << 63, k * size // 2 + 1).astype(np.uint64) for k in (4, 1, 1))
            one, two = (minhash_duplicates.sketches(np.concatenate([both, x]), np.array([0, len(both) + len(x)]))[0]
                        for x in (a, b))
            assert one.max() < np.iinfo(np.uint64).max
            agree.append((one == two).mean())
        assert abs(np.mean(agree) - len(both) / (len(both) + 2 * len(a))) < 0.05


def test_duplicates_without_ids_or_rows(spark):
    text = "one two three four five six"
    rows = minhash_duplicates.sketch_duplicates(_frame(spark, [text, text, text, None], [None, 4, 4, None])).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in rows), key=str) == [
        (4, 4, True), (4, 4, True), (None, 4, False), (None, None, True)]
    assert minhash_duplicates.sketch_duplicates(_frame(spark, [])).count() == 0


def _distance_is_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_groups_equal_brute_force(spark):
    rng = random.Random(8)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice(["ab", "cé", "d", "abc"]) for _ in range(rng.randint(3, 8)))
        for _ in range(12):  # chains of edits, made up
            counts.setdefault(word, rng.choice([1, 2, 10, 11, 200, 5000]))
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "é", word[at] + "b"]) + word[at + 1:]
    rows = [(w, n) for w, n in counts.items()] + [("short", 9), (None, 4)]
    got = {r.word: r for r in spelling_variants.group_spellings(
        spark.createDataFrame([*rows, ("repeated", 2), ("repeated", 3)], "word string, n long")).collect()}
    counts |= {"short": 9, "repeated": 5}
    form = {}
    for word, n in counts.items():
        near = [w for w in counts if min(len(w), len(word)) >= 7 and _distance_is_one(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 10 * n:
            form[word] = best
        assert (got[word].n, got[word].n_near, got[word].form) == (n, len(near), form.get(word)), word
        assert got[word].form_n == counts.get(form.get(word))
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        assert got[word].root == root
    assert len(got) == len(counts) and any(form.get(f) for f in form.values())


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße STRASSEN strassen", None, "", "strassen2strassen " * 40_000, "ÀÉÎÕÜÝÞ àéîõüýþ"]
    got = {r.word: r.n for r in spelling_variants.count_words(_frame(spark, texts)).collect()}
    assert got == {"strassen": 80_002, "ÀÉÎÕÜÝÞ": 1, "àéîõüýþ": 1}
    assert spelling_variants.group_spellings(spelling_variants.count_words(_frame(spark, []))).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _best(texts, ids, items, keep):
    """Every document scored for every item."""
    docs = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in zip(ids, texts)]
    docs = [(i, c) for i, c in docs if c]
    total, df = sum(sum(c.values()) for _, c in docs), Counter(t for _, c in docs for t in c)
    for item, text in items:
        scores = []
        for doc, c in docs:
            m = 50 + 50 * sum(c.values()) * len(docs) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(TERM.findall((text or "").translate(LOWER))) if t in c)
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        for rank, (score, none, doc) in enumerate(sorted(scores)[:keep], 1):
            yield item, rank, None if none else doc, -score


@pytest.mark.parametrize("bucket, block", [(1024, 2_000_000), (4, 10)])
def test_search_equals_scoring_everything(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(ranked_search, "BUCKET", bucket)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block)
    texts = _made_texts() + ["Éa éa 12 a_b", "tie tie", "tie tie"]
    ids = [*range(len(texts) - 1), None]
    items = [(1, texts[3]), (2, texts[60]), (3, "TIE"), (4, None), (5, "?"), (6, "nowhere"), (7, " ".join(texts[:9]))]
    got = ranked_search.search_documents(
        _frame(spark, texts, ids), spark.createDataFrame(items, "item_id long, text string"), keep=9)
    assert sorted(map(tuple, got.collect())) == sorted(_best(texts, ids, items, 9))


def test_search_without_documents_or_items(spark):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ranked_search.search_documents(_frame(spark, []), items).count() == 0
    assert ranked_search.search_documents(_frame(spark, ["word"]), items.limit(0)).count() == 0
