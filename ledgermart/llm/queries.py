"""The corpus operators over a folder of Parquet tables, each as a function of
(spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.llm import (
    decontamination,
    language_id,
    license_scan,
    minhash_duplicates,
    near_duplicates,
    packing,
    page_text,
    quality_model,
    quality_rules,
    ranked_search,
    repeated_passages,
    token_store,
)
from ledgermart.session import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A number from 0 to folds - 1 per document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; one fold of five is kept out of learning."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.fit_language_model(docs.where(_fold(5) != 0))
    return language_id.predict_language(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "accepted")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names."""
    return license_scan.scan_licences(_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.find_benchmark_passages(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; one fold of three is kept out of learning."""
    docs = _table(spark, tables_dir, "documents")
    model = quality_model.fit_quality_model(docs, _table(spark, tables_dir, "labels").where(_fold(3) != 1))
    return quality_model.score_quality(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_pages(_table(spark, tables_dir, "pages"))


def tokenizer_json(name: str) -> str:
    """A tokenizer's JSON from the folder in TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to a token store, then read the store."""
    path = scratch_path(spark, "tokens")
    token_store.write_token_store(_table(spark, tables_dir, "documents"), path,
                                  tokenizer_json("word_bpe_49k.json"), end_id=1)
    return token_store.read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_json("byte_bpe_50k.json"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages of 35 words that stand elsewhere too."""
    return repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules over all documents, with cut-offs proven on the labelled ones."""
    return quality_rules.apply_quality_rules(_table(spark, tables_dir, "documents"),
                                             _table(spark, tables_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"), n=3, percent=90)


def sketched_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 5-word shingles, and which one to keep."""
    return minhash_duplicates.sketch_duplicates(_table(spark, tables_dir, "documents"), n=5, percent=85)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search_documents(_table(spark, tables_dir, "documents"),
                                          _table(spark, tables_dir, "benchmark"))
