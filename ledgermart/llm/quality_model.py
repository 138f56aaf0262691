"""Text quality as a generalised additive model with pairwise interactions.

Every text gets a few numeric features. Each feature's range is cut into bins, and
the model is a table per feature (a value per bin) plus a small two-way table for
each of a few pairs of features. The tables are learned by cyclic boosting: round
after round, one shallow tree per table is fitted to what the model still gets
wrong and added, shrunk, to the table. A score is a sum of table entries, looked
up for a whole batch at once, so each feature's effect can be read off its table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.tasks import map_texts
from ledgermart.llm.words import BLANKS, byte_table, find_words, text_buffer, window_hashes

FEATURES = ["log_words", "word_bytes", "upper", "digits", "punctuation", "symbols", "bars",
            "exclamations", "non_ascii", "distinct_words", "repeated_neighbours",
            "repeated_windows", "line_words", "repeated_lines"]
BINS, PAIR_BINS, PAIRS = 48, 8, 6
_LINES = byte_table(b"\n")

# character classes counted per text
_CLASSES = {"upper": range(65, 91), "digits": range(48, 58), "bars": b"|", "exclamations": b"!",
            "symbols": b"#*$%&<>=@^~_\\{}[]", "punctuation": b".,;:?'\"()-/"}
_CLASS = np.zeros(256, dtype=np.uint8)
for _number, _bytes in enumerate(_CLASSES.values(), 1):
    _CLASS[list(_bytes)] = _number
_CLASS[128:] = len(_CLASSES) + 1


def text_features(column: pa.Array) -> np.ndarray:
    """One row of FEATURES per text. Shares are of bytes, words, or lines; a text
    without any has 0 there."""
    data, offsets = text_buffer(column)
    n, classes = len(column), len(_CLASSES) + 2
    texts = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.bincount(texts * classes + _CLASS[data], minlength=n * classes).reshape(n, classes)
    per_byte = counts / np.maximum(np.diff(offsets), 1)[:, None]
    words = find_words(data, offsets, BLANKS)
    lines = find_words(data, offsets, _LINES)
    n_words, n_lines = np.diff(words.first), np.diff(lines.first)
    some_words, some_lines = np.maximum(n_words, 1), np.maximum(n_lines, 1)
    owner = np.repeat(np.arange(n), n_words)
    neighbours = np.zeros(len(owner), dtype=bool)
    neighbours[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    windows = window_hashes(words.hashes, 5)
    by_name = dict(zip(_CLASSES, per_byte.T[1:]))
    by_name |= {
        "log_words": np.log1p(n_words),
        "word_bytes": np.bincount(owner, words.ends - words.starts, n) / some_words,
        "non_ascii": per_byte[:, -1],
        "distinct_words": _distinct(words.hashes, owner, n) / some_words,
        "repeated_neighbours": np.bincount(owner, neighbours, n) / some_words,
        "repeated_windows": 1 - _distinct(windows, owner[:len(windows)], n) / some_words,
        "line_words": np.log1p(n_words / some_lines),
        "repeated_lines": 1 - _distinct(lines.hashes, np.repeat(np.arange(n), n_lines), n) / some_lines,
    }
    return np.stack([by_name[name] for name in FEATURES], axis=1).astype(np.float64)


def _distinct(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes per owner; owners are in ascending order."""
    mixed = np.sort(((hashes >> np.uint64(24)) | (owner.astype(np.uint64) << np.uint64(40))))
    new = np.ones(len(mixed), dtype=bool)
    new[1:] = mixed[1:] != mixed[:-1]
    return np.bincount((mixed[new] >> np.uint64(40)).astype(np.int64), minlength=n)[:n]


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    intercept: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(features), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], features[:, j], side="right")]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[np.searchsorted(self.coarse[a], features[:, a], side="right"),
                           np.searchsorted(self.coarse[b], features[:, b], side="right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A step per bin: the bins are split where that explains most, up to
    `leaves` runs, each stepping by its Newton estimate."""
    bounds = [0, len(gradient)]
    g, w = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])

    def gain(a: int | np.ndarray, b: int | np.ndarray) -> np.ndarray:
        return (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1.0)

    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(bounds, bounds[1:]):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gains = gain(a, at) + gain(at, b) - gain(a, b)
                k = int(gains.argmax())
                best = max(best, (float(gains[k]), int(at[k])), key=lambda x: x[0])
        if best[1] is None:
            break
        bounds = sorted([*bounds, best[1]])
    step = np.zeros(len(gradient))
    for a, b in zip(bounds, bounds[1:]):
        step[a:b] = (g[b] - g[a]) / (w[b] - w[a] + 1.0)
    return step


def fit_additive_model(features: np.ndarray, labels: np.ndarray, rounds: int = 150,
                       rate: float = 0.2) -> AdditiveModel:
    """Boost the feature tables in turn, then the tables of the PAIRS pairs that
    explain most of what is left. Without both labels, a constant."""
    y = labels.astype(np.float64)
    width = features.shape[1]
    model = AdditiveModel([_cuts(features[:, j], BINS) if len(y) else np.zeros(0) for j in range(width)],
                          [_cuts(features[:, j], PAIR_BINS) if len(y) else np.zeros(0) for j in range(width)])
    share = (y.sum() + 1) / (len(y) + 2)
    model.intercept = float(np.log(share / (1 - share)))
    if not 0 < y.sum() < len(y):
        return model
    fine = [np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(model.edges)]
    rough = [np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(model.coarse)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(y), model.intercept)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            g, w = residual()
            step = rate * _tree(np.bincount(fine[j], g, len(table)), np.bincount(fine[j], w, len(table)))
            table += step
            total += step[fine[j]]

    def cells(a: int, b: int) -> tuple[np.ndarray, int, int]:
        high, wide = len(model.coarse[a]) + 1, len(model.coarse[b]) + 1
        return rough[a] * wide + rough[b], high, wide

    g, w = residual()
    gains = {}
    for a, b in combinations(range(width), 2):
        cell, high, wide = cells(a, b)
        gains[a, b] = (np.bincount(cell, g, high * wide) ** 2
                       / (np.bincount(cell, w, high * wide) + 1)).sum()
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    grids = [cells(a, b) for a, b in model.pairs]
    model.pair_tables = [np.zeros((high, wide)) for _, high, wide in grids]
    for _ in range(rounds // 5):
        for (cell, high, wide), table in zip(grids, model.pair_tables):
            g, w = residual()
            gs = np.bincount(cell, g, high * wide).reshape(high, wide)
            ws = np.bincount(cell, w, high * wide).reshape(high, wide)
            rows = np.cumsum(gs.sum(axis=1))[:-1]  # one split by the first feature, then one each by the second
            cut = 1 + int(np.abs(rows).argmax()) if len(rows) else high
            step = np.zeros((high, wide))
            for part in (slice(0, cut), slice(cut, high)):
                step[part] = rate * _tree(gs[part].sum(axis=0), ws[part].sum(axis=0), leaves=2)
            table += step
            total += step.ravel()[cell]
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Learn quality from labels (doc_id, quality 0 or 1) and the texts of docs.
    Above about max_rows labelled rows, an even sample of that size by a hash of
    the id is used; the driver gets its features, not its texts. Repeated label
    rows count once; ids labelled both ways and null labels are left out."""
    known = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("_other"))
             .where(F.col("quality") == F.col("_other")).select("doc_id", "quality"))
    share = min(1.0, max_rows / max(known.count(), 1))
    rank = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    known = known.where(rank < int(1_000_000 * share))

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = text_features(batch.column("text"))
        return pa.RecordBatch.from_arrays(
            [batch.column("quality"), pa.array(list(rows), pa.list_(pa.float64()))],
            ["quality", "features"])

    # at most max_rows ids of 16 bytes: small enough to send to every task
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    rows = map_texts(sample.select("text", F.col("quality").cast("int").alias("quality")), measure,
                     "quality int, features array<double>").collect()
    rows.sort()  # tasks end in any order
    return fit_additive_model(np.array([r["features"] for r in rows]).reshape(len(rows), len(FEATURES)),
                              np.array([r["quality"] for r in rows], dtype=np.int64))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id, score (0 to 1, higher: likelier good) and predicted (1 from 0.5 on)
    for every row of docs, from its whole text alone. A null text scores like an
    empty one."""
    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = model.score(text_features(batch.column("text")))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
            ["doc_id", "score", "predicted"])

    return map_texts(docs.select("doc_id", "text"), score, "doc_id long, score double, predicted int")
