"""Language identification: averaged subword embeddings with a linear softmax.

A text is the average of the embeddings of its subwords, the 2 to 4 byte pieces
of its lower-cased words with their boundaries, hashed into a fixed number of
buckets. A linear softmax on the average gives a probability per language.
Embeddings and weights are learned together by stochastic gradient descent on a
bounded sample of labelled texts. Scoring needs only the product of both, one
row of logits per bucket, so a text costs one table lookup per subword.

A held-out part of the sample sets a temperature, which makes the probability match how
often the prediction is right. The probability can't tell a text in none of the known
languages, since it only compares them. So the model also keeps how familiar each subword
is. A text is rejected if its subwords are less familiar, for their number, than those of
nearly all texts in the known languages. That cut-off comes from labelled texts that nothing
was learned from, scored on Spark; where they are too few to show the share that may be
rejected, the tail of their distribution is carried on.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.tasks import map_texts
from ledgermart.llm.words import text_buffer

BUCKET_BITS = 16
PIECE_BYTES = (2, 3, 4)
UNKNOWN = "und"
NO_TEXTS_CUTOFF = -10.0  # standard deviations, where no labelled text is left to measure by

_LETTER = regex.compile(r"\p{L}")
# lower-case letters; everything else in ASCII becomes the word boundary 0
_FOLD = np.zeros(256, dtype=np.uint8)
_FOLD[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    languages: list[str]
    logits: np.ndarray  # (buckets, languages); bucket 0 holds zeros
    bias: np.ndarray
    familiar: np.ndarray  # log frequency of each bucket in the language that has it most
    typical: np.ndarray  # for each language: mean of `familiar` over a text's subwords, its
    # variance for one subword, and its variance between long texts
    temperature: float = 1.0
    cutoff: float = -np.inf


def subword_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords, and where each text's begin. A text without
    letters has one subword, in bucket 0."""
    data, offsets = text_buffer(column)
    # a boundary before and after each text, then one boundary between words
    folded = np.zeros(len(data) + 2 * len(column), dtype=np.uint8)
    texts = np.repeat(np.arange(len(column)), np.diff(offsets))
    folded[np.arange(len(data)) + 2 * texts + 1] = _FOLD[data]
    heads = offsets[:-1] + 2 * np.arange(len(column))
    keep = folded != 0
    keep[1:] |= folded[:-1] != 0
    keep[heads] = True
    starts = np.concatenate([[0], np.cumsum(keep)])[heads]
    folded = np.concatenate([folded[keep], np.zeros(3, dtype=np.uint8)])
    n = len(folded) - 3
    key = folded[:n].astype(np.uint32)
    out = np.zeros((n, len(PIECE_BYTES)), dtype=np.uint16)
    inner = np.ones(n, dtype=bool)
    for size in range(2, max(PIECE_BYTES) + 1):
        last = folded[size - 1:size - 1 + n]
        key = key | (last.astype(np.uint32) << np.uint32(8 * (size - 1)))
        if size > 2:
            inner &= folded[size - 2:size - 2 + n] != 0  # a boundary only at an end
        if size in PIECE_BYTES:
            hashed = (key * np.uint32(2654435761) + np.uint32(size * 40503)) * np.uint32(2246822519)
            out[:, PIECE_BYTES.index(size)] = (hashed >> np.uint32(32 - BUCKET_BITS)) * (inner & (key != 0))
    return out.ravel(), starts * len(PIECE_BYTES)


def label_sample(labelled: DataFrame, rows_per_language: int) -> DataFrame:
    """About rows_per_language rows of each language, drawn evenly by a hash of
    the id over the whole table."""
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return labelled.limit(0)
    rank = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, int(1_000_000 * min(1.0, rows_per_language / n)))])
    return labelled.where(rank < share[F.col("lang")])


class _Sample:
    """Subword counts of labelled texts in a fixed order. They stay in the table's own
    buffers; each text's (buckets, shares, label) are made when asked for."""

    def __init__(self, rows: pa.Table) -> None:
        self._order = pc.sort_indices(
            rows, [(name, "ascending") for name in ("lang", "buckets", "counts")]).to_numpy()
        labels = rows["lang"].to_pylist()
        self.languages = sorted(set(labels))
        self._labels = [self.languages.index(lang) for lang in labels]
        self._buckets, self._counts = rows["buckets"], rows["counts"]

    def __len__(self) -> int:
        return len(self._labels)

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray, int]:
        i = int(self._order[i])
        buckets = np.frombuffer(self._buckets[i].as_buffer(), "<u2").astype(np.int64)
        counts = np.frombuffer(self._counts[i].as_buffer(), "<u4").astype(np.float32)
        return buckets, counts / counts.sum(), self._labels[i]


def fit_language_model(docs: DataFrame, rows_per_language: int = 1500, dimensions: int = 16,
                       epochs: int = 6, max_rejected: float = 0.001,
                       seed: int = 7) -> LanguageModel:
    """Learn from the text and lang columns of about rows_per_language rows of each language
    in docs (doc_id, text, lang). One task learns from their subword counts, whose size the
    number of buckets bounds whatever the length of the texts; the driver gets the model.
    As many other rows of each language, a fifth of the table's at most, set the cut-off."""
    def counted(batch: pa.RecordBatch) -> pa.RecordBatch:
        buckets, starts = subword_buckets(batch.column("text"))
        rows = [np.unique(b, return_counts=True) for b in np.split(buckets, starts[1:])]
        return pa.RecordBatch.from_arrays(
            [batch.column("lang"),
             pa.array([b[b > 0].astype("<u2").tobytes() for b, _ in rows], pa.binary()),
             pa.array([c[b > 0].astype("<u4").tobytes() for b, c in rows], pa.binary())],
            ["lang", "buckets", "counts"])

    def learn(sample: pa.Table) -> pa.Table:
        model = _learned(_Sample(sample), dimensions, epochs, seed)
        return pa.table({"model": pa.array([pickle.dumps(model)], pa.binary())})

    labelled = docs.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(5)) == 0
    sample = map_texts(label_sample(labelled.where(~held_out), rows_per_language),
                       counted, "lang string, buckets binary, counts binary")
    found = (sample.where("length(buckets) > 0").withColumn("all", F.lit(True))
             .groupBy("all").applyInArrow(learn, "model binary").first())
    if found is None:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0),
                             np.zeros(1 << BUCKET_BITS, np.float32), np.zeros((3, 0)))
    model = pickle.loads(found["model"])
    model.cutoff = _cutoff(predict_language(label_sample(labelled.where(held_out), rows_per_language), model)
                           .where("lang_pred <> 'und'"), max_rejected)
    return model


def _cutoff(scored: DataFrame, max_rejected: float) -> float:
    """The familiarity that all but a share of max_rejected reach. The least familiar
    twentieth shows how the tail falls off, at least as a normal distribution's does. The
    fewer texts there are, the less sure that is, and the further down the cut-off lies."""
    start, spread, texts = scored.agg(
        F.percentile("familiarity", 0.05), F.stddev("familiarity"), F.count(F.lit(1))).first()
    if start is None:
        return NO_TEXTS_CUTOFF
    excess = scored.where(F.col("familiarity") < start).agg(F.avg(start - F.col("familiarity"))).first()[0]
    falls_off = max(excess or 0, 0.42 * max(spread or 1, 1)) * (1 + 20 / texts)
    return start - falls_off * math.log(0.05 / max_rejected)


def _learned(texts: _Sample, dimensions: int, epochs: int, seed: int) -> LanguageModel:
    order = np.random.default_rng(seed).permutation(len(texts))
    held, learned = order[:len(texts) // 5], order[len(texts) // 5:]
    model = _descend(texts, learned, held, texts.languages, dimensions, epochs, seed)
    if len(held):
        _calibrate(model, texts, held)
    return model


def _familiarity(texts: _Sample, order: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`familiar` of a model, from the texts in `order`, each of which counts alike, however
    long, and `typical`, from the held-out ones where a language has any."""
    often = np.full((1 << BUCKET_BITS, len(texts.languages)), 0.01)
    for i in order:
        buckets, share, label = texts[i]
        often[buckets, label] += share
    familiar = np.log((often / often.sum(axis=0)).max(axis=1)).astype(np.float32)
    familiar[0] = 0
    seen: list[list] = [[] for _ in texts.languages]
    with_held = {texts[i][2] for i in held}
    for i in [*held, *(i for i in order if texts[i][2] not in with_held)]:
        buckets, share, label = texts[i]
        mean = share @ familiar[buckets]
        seen[label].append((mean, share @ (familiar[buckets] - mean) ** 2, 1 / share.min()))
    typical = np.zeros((3, len(seen)))
    for label, rows in enumerate(seen):
        if rows:
            mean, one, size = np.array(rows, np.float64).T  # size: subwords, if one occurs once
            typical[:, label] = mean.mean(), one.mean(), max(0, ((mean - mean.mean()) ** 2 - one / size).mean())
    return familiar, typical


def _descend(texts: _Sample, order: np.ndarray, held: np.ndarray, languages: list[str], dimensions: int, epochs: int,
             seed: int) -> LanguageModel:
    """Stochastic gradient descent, one text a step, with a falling rate."""
    rng = np.random.default_rng(seed)
    embeddings = rng.uniform(-1, 1, (1 << BUCKET_BITS, dimensions)).astype(np.float32) / dimensions
    weights = np.zeros((dimensions, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    steps, done = epochs * len(order), 0
    for _ in range(epochs):
        for i in rng.permutation(order):
            buckets, share, label = texts[i]
            rate = np.float32(1.0 * (1 - done / steps))
            hidden = share @ embeddings[buckets]
            error = _softmax(hidden @ weights + bias)
            error[label] -= 1
            step = weights @ error
            weights -= rate * np.outer(hidden, error)
            bias -= rate * np.float32(0.1) * error
            embeddings[buckets] -= (rate * 20) * share[:, None] * step
            done += 1
    logits = embeddings @ weights
    logits[0] = 0
    return LanguageModel(languages, logits.astype(np.float32), bias.astype(np.float64), *_familiarity(texts, order, held))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _calibrate(model: LanguageModel, texts: _Sample, held: np.ndarray) -> None:
    raw = np.array([share @ model.logits[buckets] for buckets, share, _ in map(texts.__getitem__, held)])
    raw += model.bias
    labels = np.array([texts[i][2] for i in held])

    def loss(t: float) -> float:
        return -np.log(_softmax(raw / t)[np.arange(len(raw)), labels] + 1e-12).mean()

    model.temperature = float(min(np.geomspace(0.1, 10, 81), key=loss))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (calibrated probability of lang_pred), familiarity (of its
    subwords: how far it is from the language's usual, in standard deviations) and accepted
    for every row, from its whole text alone.

    A text that is null or has no letter gets `und`, score 0, and is rejected, as
    does every text if the model saw no labelled text. Repeated rows each get a
    row; other columns are ignored."""
    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text")
        known = np.array([bool(model.languages) and t is not None and bool(_LETTER.search(t))
                          for t in texts.to_pylist()])
        names, scores = np.full(len(known), UNKNOWN, dtype=object), np.zeros(len(known))
        familiarity = np.zeros(len(known))
        if known.any():
            buckets, starts = subword_buckets(texts)
            sums = np.stack([np.add.reduceat(column[buckets], starts, dtype=np.float64)
                             for column in np.ascontiguousarray(model.logits.T)], axis=1)
            used = np.add.reduceat(buckets != 0, starts, dtype=np.int64)
            chance = _softmax((sums / np.maximum(used, 1)[:, None] + model.bias) / model.temperature)
            best = chance.argmax(axis=1)
            names[known] = np.array(model.languages, dtype=object)[best][known]
            mean, one, between = model.typical[:, best]
            apart = np.add.reduceat(model.familiar[buckets], starts, dtype=np.float64) / np.maximum(used, 1) - mean
            familiarity[known] = (apart / np.sqrt(one / np.maximum(used, 1) + between + 1e-6))[known]
            scores[known] = chance.max(axis=1)[known]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores),
             pa.array(familiarity), pa.array(known & (familiarity >= model.cutoff))],
            ["doc_id", "lang_pred", "score", "familiarity", "accepted"])

    return map_texts(docs.select("doc_id", "text"), predict,
                     "doc_id long, lang_pred string, score double, familiarity double, accepted boolean")
