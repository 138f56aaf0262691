"""A store of token ids with a shared compression dictionary.

A zstandard dictionary is trained once on the serialised id arrays of a sample of
documents. Each document is then compressed on its own with it, so that even a
short one compresses well and can be read without its neighbours.

On disk a store is two Parquet tables: `dictionary`, one row, and `segments`, whose
rows hold at most about SEGMENT_BYTES of consecutive documents' frames, and IDS_BYTES
of ids before compression (copies shrink to almost nothing), with an index of
document ids, token counts and byte offsets, and the dictionary's hash. Segments
are in ascending order of document id over the whole store.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermart.llm.tasks import map_texts
from ledgermart.llm.tokenization import encode_column
from ledgermart.llm.words import text_slices
from ledgermart.session import ship_package

SEGMENT_BYTES, IDS_BYTES = 1 << 20, 4 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS, SAMPLE_IDS = 2000, 4096

_SEGMENT = ("shard int, segment int, first_doc long, last_doc long, dictionary_hash string, "
            "id_bytes int, shard_start long, doc_ids array<long>, n_tokens array<long>, "
            "offsets array<long>, frames binary")


def train_dictionary(docs: DataFrame, tokenizer_json: str, end_id: int, id_bytes: int) -> bytes:
    """A dictionary from about SAMPLE_DOCUMENTS documents' first SAMPLE_IDS ids. It
    affects only how small the store gets. Few or no documents give a plain prefix
    of their ids."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(docs.count(), 1))
    rank = F.pmod(F.xxhash64("doc_id", F.lit("dictionary")), F.lit(1_000_000))

    def serialise(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [np.frombuffer(x, "<u4")[:SAMPLE_IDS].astype(f"<u{id_bytes}").tobytes()
                for x in encode_column(batch.column("text"), tokenizer_json, end_id)]
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["ids"])

    chosen = docs.where(rank < int(1_000_000 * share)).select("text")
    rows = sorted(bytes(r["ids"]) for r in map_texts(chosen, serialise, "ids binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, rows).as_bytes()
    except zstandard.ZstdError:  # too little to train on
        return b"".join(rows)[:DICTIONARY_BYTES]


def write_token_store(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every whole text of docs (doc_id, text), append end_id and write the ids
    to a new store at path, in ascending order of doc_id, nulls first. A null text is
    empty; repeated ids stay next to each other, each with its own entry. An empty
    table gives an empty store."""
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1)
    id_bytes = 2 if vocabulary <= 1 << 16 else 4
    dictionary = train_dictionary(docs, tokenizer_json, end_id, id_bytes)
    digest = hashlib.sha256(dictionary).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        shard, segment, start, before = TaskContext.get().partitionId(), 0, 0, 0
        ids, counts, frames, size, held = [], [], [], 0, 0

        def row() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            values = (shard, segment, ids[0], ids[-1], digest, id_bytes, before, ids, counts,
                      offsets, b"".join(frames))
            return pa.RecordBatch.from_arrays(
                [pa.array([v], f.type) for v, f in zip(values, _ARROW)], schema=_ARROW)

        for batch in batches:
            for part in text_slices(batch, "text"):
                encoded = encode_column(part.column("text"), tokenizer_json, end_id)
                for doc, raw in zip(part.column("doc_id").to_pylist(), encoded):
                    if id_bytes == 2:
                        raw = np.frombuffer(raw, "<u4").astype("<u2").tobytes()
                    frame = compressor.compress(raw)
                    if frames and (size + len(frame) > SEGMENT_BYTES or held + len(raw) > IDS_BYTES):
                        yield row()
                        segment, before = segment + 1, start
                        ids, counts, frames, size, held = [], [], [], 0, 0
                    ids.append(doc)
                    counts.append(len(raw) // id_bytes)
                    frames.append(frame)
                    size += len(frame)
                    held += len(raw)
                    start += counts[-1]
        if frames:
            yield row()

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(encode, _SEGMENT).write.parquet(f"{path}/segments")
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, dictionary binary").write.parquet(
        f"{path}/dictionary")


_ARROW = pa.schema([
    ("shard", pa.int32()), ("segment", pa.int32()), ("first_doc", pa.int64()),
    ("last_doc", pa.int64()), ("dictionary_hash", pa.string()), ("id_bytes", pa.int32()),
    ("shard_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("n_tokens", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("frames", pa.binary())])


def _dictionary(spark: SparkSession, path: str) -> bytes:
    row = spark.read.schema("hash string, dictionary binary").parquet(f"{path}/dictionary").collect()[0]
    found = bytes(row["dictionary"])
    if hashlib.sha256(found).hexdigest() != row["hash"]:
        raise ValueError(f"the dictionary of {path} is damaged")
    return found


def _unpack(segments: DataFrame, dictionary: bytes) -> DataFrame:
    """Documents of some segments; `shard_start` counts from `base`."""
    ship_package(segments.sparkSession)
    digest = hashlib.sha256(dictionary).hexdigest()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for at in range(batch.num_rows):
                row = {n: batch.column(n)[at].as_py() for n in batch.schema.names}
                if row["dictionary_hash"] != digest:
                    raise ValueError("a segment was written with another dictionary")
                starts = row["base"] + row["shard_start"] + np.cumsum([0, *row["n_tokens"]])[:-1]
                ids = [np.frombuffer(reader.decompress(row["frames"][a:b]), f"<u{row['id_bytes']}")
                       .astype("<u4").tobytes() for a, b in zip(row["offsets"], row["offsets"][1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(row["n_tokens"], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return segments.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (little-endian
    unsigned 32-bit) of every document."""
    segments = spark.read.schema(_SEGMENT).parquet(f"{path}/segments")
    # one row per written shard, so the running total is over few rows
    totals = segments.groupBy("shard").agg(
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    return _unpack(segments.join(F.broadcast(base), "shard"), _dictionary(spark, path))


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """doc_id, n_tokens and ids of a few documents. Only segments whose id range
    holds one of them are read."""
    segments = spark.read.schema(_SEGMENT).parquet(f"{path}/segments")
    wanted = F.lit(False)
    for doc in doc_ids:
        wanted = wanted | ((F.col("first_doc") <= doc) & (F.col("last_doc") >= doc))
    found = _unpack(segments.where(wanted).withColumn("base", F.lit(0).cast("long")),
                    _dictionary(spark, path))
    return found.where(F.col("doc_id").isin(doc_ids)).drop("start")
