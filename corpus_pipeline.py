"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, decides about all of them,
and passes on what stays. `run` applies the stages to a folder's documents table and
writes each stage's result, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.llm.decontamination import find_benchmark_passages
from ledgermart.llm.language_id import fit_language_model, predict_language
from ledgermart.llm.near_duplicates import near_duplicate_groups
from ledgermart.llm.packing import pack_documents
from ledgermart.llm.queries import tokenizer_json
from ledgermart.llm.repeated_passages import remove_repeated_passages
from ledgermart.llm.tasks import stored


def _key(docs: DataFrame) -> Column:
    """Names a row by its id and text. Ids may repeat or be missing, so stages decide by
    this key; rows with equal keys are the same document."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _keyed(docs: DataFrame, *more: str) -> DataFrame:
    """What operators need, with the key as doc_id. Other columns stay out of their way."""
    return docs.select(_key(docs).alias("doc_id"), "text", *more)


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of docs whose key is not in keys (doc_id)."""
    keys = keys.select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(keys, _key(docs) == keys["gone"], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, and those too unlike every language that the
    table's labels know."""
    model = fit_language_model(_keyed(docs, "lang"))
    return _without(docs, predict_language(_keyed(docs), model).where("not accepted"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates: linked
    ones share four fifths of their 5-word shingles. Repeated rows count as one."""
    groups = near_duplicate_groups(_keyed(docs)).select(F.col("doc_id").alias("key"), "component_id").distinct()
    ids = docs.select(_key(docs).alias("key"), F.col("doc_id").alias("id"))
    first = (ids.join(groups, "key").groupBy("component_id")
             .agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "key")).alias("first"))
             .select(F.col("first.key").alias("kept")))
    named = docs.select(F.struct(*docs.columns).alias("row"), _key(docs).alias("key"))
    return named.join(first, named["key"] == first["kept"], "left_semi").dropDuplicates(["key"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 35 words that occur more than once out of the texts; n_chars
    follows. Documents that consist of nothing else go, others stay as they are."""
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    cut = remove_repeated_passages(whole, keep=("row",), layout=True).where("n_removed = 0 or n_removed < n_words")
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    return cut.select(*[
        F.when(F.col("n_removed") > 0, changed[name]).otherwise(F.col("row")[name]).alias(name)
        if name in changed else F.col("row")[name].alias(name) for name in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, find_benchmark_passages(_keyed(docs), benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_json("byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table in tables_dir: the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
